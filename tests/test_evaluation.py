"""Check metrics that cannot be expressed in SQL against reference implementations."""

import math
from collections import defaultdict

import numpy as np
import pytest

from riskflow.operators import ordering
from riskflow.operators.bootstrap import compute_gain_interval
from riskflow.operators.precision import estimate_average_precision
from riskflow.plans import evaluation
from riskflow.schemas import HOLDOUT_SCORES
from riskflow.sources.tables import read_table
from riskflow.workspace import create_local_dataframe
from tests.brute_force import average_precision, student_t_two_sided_p_value
from tests.support import (
    assert_same_rows,
    get_column_values,
    collect_records,
    read_table_records,
)


def group_scores_by_run(rows, paired_only=False):
    """Return arrays of labels, scores and champion scores, keyed by run ID."""
    runs = defaultdict(list)
    for row in rows:
        if row["champion_score"] is not None or not paired_only:
            runs[row["run_id"]].append(
                (row["label"], row["score"], row["champion_score"])
            )
    return {
        run_id: np.array(examples, dtype=float).T for run_id, examples in runs.items()
    }


def create_scores_df(spark, **runs):
    rows = [
        {
            "run_id": run_id,
            "label": int(label),
            "score": score,
            "champion_score": champion_score,
        }
        for run_id, columns in runs.items()
        for label, score, champion_score in zip(*columns, strict=True)
    ]
    return create_local_dataframe(spark, rows, HOLDOUT_SCORES)


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_approx_average_precision_is_accurate_for_every_run(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    runs = group_scores_by_run(read_table_records(data_dir, "holdout_scores"))
    estimates = collect_records(evaluation.approx_average_precision(spark, data_dir))
    assert sorted(get_column_values(estimates, "run_id")) == sorted(runs)
    for row in estimates:
        labels, scores, _ = runs[row["run_id"]]
        assert (row["row_count"], row["positives"]) == (len(labels), labels.sum())
        assert abs(row["average_precision"] - average_precision(labels, scores)) < 0.005


def test_approx_average_precision_is_accurate_when_positives_far_exceed_thresholds(
    spark,
):
    rng = np.random.default_rng(5)
    scores = rng.random(60_000)
    labels = rng.random(len(scores)) < scores**2
    distributions = {
        "wide": scores,
        "narrow": 0.5 + scores * 1e-9,
        "capped": np.minimum(scores, 0.7),
    }
    scores_df = create_scores_df(
        spark, **{name: (labels, s, s) for name, s in distributions.items()}
    )
    for row in estimate_average_precision(scores_df, ["run_id"]).collect():
        assert (
            abs(
                row.average_precision
                - average_precision(labels, distributions[row.run_id])
            )
            < 0.005
        )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_t_test_matches_reference_formula(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    runs = group_scores_by_run(
        read_table_records(data_dir, "holdout_scores"), paired_only=True
    )
    actual = {
        row.run_id: row for row in evaluation.score_t_test(spark, data_dir).collect()
    }
    assert actual.keys() == {
        run_id for run_id, run in runs.items() if run.shape[1] >= 2
    }
    for run_id, row in actual.items():
        _, scores, champion_scores = runs[run_id]
        assert (row.row_count, row.dof) == (len(scores), 2 * len(scores) - 2)
        assert (row.mean_score, row.mean_champion) == pytest.approx(
            (scores.mean(), champion_scores.mean())
        )
        if np.ptp(scores) == np.ptp(champion_scores) == 0:
            assert (row.t_value, row.p_value, row.significant) == (None, None, None)
            continue
        standard_error = math.sqrt(
            (scores.var(ddof=1) + champion_scores.var(ddof=1)) / len(scores)
        )
        assert row.t_value == pytest.approx(
            (scores.mean() - champion_scores.mean()) / standard_error
        )
        p_value = student_t_two_sided_p_value(row.t_value, row.dof)
        assert (row.p_value, row.significant) == (
            pytest.approx(p_value, abs=1e-6),
            p_value < 0.05,
        )


def test_bootstrap_interval_matches_naive_resampling(spark, awkward_dir):
    runs = group_scores_by_run(
        read_table_records(awkward_dir, "holdout_scores"), paired_only=True
    )
    intervals = evaluation.bootstrap_precision_interval(spark, awkward_dir).collect()
    actual = {row.run_id: row for row in intervals}

    def compute_gain(labels, scores, champion_scores):
        return average_precision(labels, scores) - average_precision(
            labels, champion_scores
        )

    assert actual.keys() == runs.keys()
    for run_id, run in runs.items():
        assert actual[run_id].row_count == run.shape[1]
        assert actual[run_id].gain == pytest.approx(compute_gain(*run), abs=1e-9)
    assert tuple(actual["run-10"])[2:] == (0, 0, 0)

    rng = np.random.default_rng(0)
    large_run = runs["run-9"]
    gains = [
        compute_gain(*rng.choice(large_run, large_run.shape[1], axis=1))
        for _ in range(3000)
    ]
    low, high = np.percentile(gains, [2.5, 97.5])
    bounds = (actual["run-9"].gain_low, actual["run-9"].gain_high)
    assert bounds == pytest.approx((low, high), abs=0.15 * (high - low))


def test_bootstrap_interval_is_independent_of_partitioning_and_range_size(
    spark, awkward_dir, monkeypatch
):
    scores_df = read_table(spark, awkward_dir, "holdout_scores")
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_RANGE", 10**9)
    single_range_result = collect_records(
        compute_gain_interval(scores_df, ["run_id"], resamples=50)
    )
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_RANGE", 1)
    monkeypatch.setattr(ordering, "MAX_ROWS_PER_RANGE", 40)
    multi_range_result = collect_records(
        compute_gain_interval(scores_df.repartition(5), ["run_id"], resamples=50)
    )
    assert_same_rows(multi_range_result, single_range_result)
