from collections import Counter
from datetime import date

import pytest

from riskflow.functions.dates import date_range
from riskflow.operators.resampling import MockPeriod, extend_with_mock_period
from riskflow.plans import datasets
from riskflow.schemas import FEATURES
from tests.brute_force import is_within_binomial_tolerance
from tests.support import (
    assert_same_rows,
    get_column_values,
    collect_records,
    read_table_records,
)

PERIOD = date_range(date(2025, 1, 1), date(2026, 4, 30))


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_base_rows(data_dir):
    return [
        row
        for row in read_table_records(data_dir, "training_rows")
        if row["loan_date"] < PERIOD[0]
    ]


def filter_young_applicants(rows):
    return [row for row in rows if row["age_days"] < 9855]


def assert_uniform_sampling(sample, population, copied_columns):
    rows_by_id = {row["row_id"]: row for row in population}
    for draw in sample:
        assert all(
            draw[name] == rows_by_id[draw["source_row_id"]][name]
            for name in copied_columns
        )
    inclusion_probability = 1 - (1 - 1 / len(population)) ** len(sample)
    assert is_within_binomial_tolerance(
        len(set(get_column_values(sample, "source_row_id"))),
        len(population),
        inclusion_probability,
    )
    counts_by_year = Counter(
        rows_by_id[draw["source_row_id"]]["loan_date"].year for draw in sample
    )
    for year, size in Counter(row["loan_date"].year for row in population).items():
        assert is_within_binomial_tolerance(
            counts_by_year[year], len(sample), size / len(population)
        )


def assert_uniform_dates(sample):
    assert set(get_column_values(sample, "loan_date")) <= set(PERIOD)
    counts_by_month = Counter(draw["loan_date"].replace(day=1) for draw in sample)
    for month, days in Counter(day.replace(day=1) for day in PERIOD).items():
        assert is_within_binomial_tolerance(
            counts_by_month[month], len(sample), days / len(PERIOD)
        )


def test_bootstrap_resample_has_exact_size(spark, data_dir):
    population = read_table_records(data_dir, "training_rows")
    sample = collect_records(datasets.bootstrap_resample(spark, data_dir))
    assert sorted(get_column_values(sample, "draw_no")) == list(
        range(len(population) * 87000 // 106990)
    )
    assert_uniform_sampling(sample, population, [*FEATURES, "label"])


def test_young_cohort_gets_new_labels_and_dates(spark, data_dir):
    base_rows = read_base_rows(data_dir)
    sample = collect_records(datasets.inject_young_cohort(spark, data_dir))
    assert sorted(get_column_values(sample, "draw_no")) == list(
        range(len(base_rows) * 20000 // 106990)
    )
    assert is_within_binomial_tolerance(
        sum(get_column_values(sample, "label")), len(sample), 0.5
    )
    assert_uniform_sampling(sample, filter_young_applicants(base_rows), FEATURES)
    assert_uniform_dates(sample)


def test_mock_year_preserves_base_rows_and_assigns_ids_in_date_order(spark, data_dir):
    base_rows = read_base_rows(data_dir)
    rows = collect_records(datasets.build_mock_year(spark, data_dir).orderBy("row_id"))
    assert get_column_values(rows, "row_id") == list(range(len(rows)))
    assert get_column_values(rows, "loan_date") == sorted(
        get_column_values(rows, "loan_date")
    )

    retained, resampled, cohort = [
        [row for row in rows if row["origin"] == origin]
        for origin in ("base", "resampled", "young")
    ]
    originals = [
        {c: row[c] for c in base_rows[0]} | {"row_id": row["source_row_id"]}
        for row in retained
    ]
    assert_same_rows(originals, base_rows)
    assert len(resampled) == len(base_rows) * 87000 // 106990
    assert len(cohort) == len(base_rows) * 20000 // 106990
    assert_uniform_sampling(resampled, base_rows, [*FEATURES, "label"])
    assert_uniform_sampling(cohort, filter_young_applicants(base_rows), FEATURES)
    assert_uniform_dates(resampled + cohort)


def test_sampling_depends_on_seed_not_partitioning(training_rows):
    def collect_extended_rows(df, seed):
        return collect_records(
            extend_with_mock_period(df, MockPeriod(seed=seed)).orderBy("row_id")
        )

    baseline = collect_extended_rows(training_rows, 42)
    assert collect_extended_rows(training_rows.repartition(11), 42) == baseline
    assert collect_extended_rows(training_rows, 43) != baseline


def test_young_cohort_is_empty_without_young_applicants(training_rows):
    extended_df = extend_with_mock_period(
        training_rows.filter("age_days >= 9855"), MockPeriod()
    )
    assert set(get_column_values(collect_records(extended_df), "origin")) == {
        "base",
        "resampled",
    }
