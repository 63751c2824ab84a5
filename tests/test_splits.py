from datetime import date

import pytest

from riskflow.errors import UnusableTrainingData
from riskflow.operators import ordering
from riskflow.operators.splits import build_holdout_split, assign_stratified_fold
from riskflow.sources.tables import rows_before
from riskflow.workspace import create_local_dataframe
from tests import brute_force
from tests.support import get_column_values, get_physical_plan, collect_records

DAY, CUTOFF = date(2025, 1, 1), date(2026, 4, 1)


def create_single_day_df(spark, labels):
    rows = [
        {"row_id": i, "loan_date": DAY, "label": label}
        for i, label in enumerate(labels)
    ]
    return create_local_dataframe(
        spark, rows, "row_id bigint, loan_date date, label int"
    )


def test_holdout_is_last_ten_percent_rounded_down(spark):
    split = build_holdout_split(create_single_day_df(spark, [0, 1] * 12 + [1]), CUTOFF)
    assert sorted(get_column_values(collect_records(split.test.rows), "row_id")) == [
        23,
        24,
    ]
    assert (split.train.size, split.train.positives, split.test.positives) == (
        23,
        11,
        2,
    )


def test_finds_split_boundary_when_skewed_date_spans_multiple_ranges(
    training_rows, monkeypatch
):
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_RANGE", 10)
    _, expected = brute_force.split(collect_records(training_rows), CUTOFF)
    actual = collect_records(build_holdout_split(training_rows, CUTOFF).test.rows)
    assert sorted(get_column_values(actual, "row_id")) == get_column_values(
        expected, "row_id"
    )


def test_split_uses_predicate_pushdown_without_shuffle(training_rows):
    plan = get_physical_plan(build_holdout_split(training_rows, CUTOFF).test.rows)
    assert "Exchange" not in plan
    assert (
        "PushedFilters: [IsNotNull(loan_date), LessThan(loan_date,2026-04-01)" in plan
    )


@pytest.mark.parametrize("labels", [[], [0, 1] * 4 + [0], [0] * 30, [0] * 18 + [1, 1]])
def test_rejects_too_few_rows_or_single_class_training_set(spark, labels):
    with pytest.raises(UnusableTrainingData):
        build_holdout_split(
            create_single_day_df(spark, labels), CUTOFF
        ).require_trainable()


def test_class_with_fewer_rows_than_folds_is_absent_from_last_fold(spark):
    train = build_holdout_split(
        create_single_day_df(spark, [1, 0, 0, 1, 0, 0]), CUTOFF
    ).train
    folds_df = train.rows.orderBy("row_id").select(
        assign_stratified_fold(train).alias("fold")
    )
    assert get_column_values(collect_records(folds_df), "fold") == [0, 0, 0, 1, 1, 2]


def test_cutoff_date_is_exclusive(spark):
    with pytest.raises(UnusableTrainingData, match="2025-01-01"):
        rows_before(create_single_day_df(spark, [0, 1]), "2025-01-01")
