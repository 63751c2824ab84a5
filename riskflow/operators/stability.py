"""Histograms over reference bins, the population stability index (PSI), and drift status.

The input is scanned once and pre-aggregated to counts per group, feature and bin before any shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    expr,
    isnull,
    sort_array,
    struct,
    when,
)

from riskflow.functions.statistics import array_sum, population_stability_index
from riskflow.operators.deciles import (
    BIN_COUNT,
    FeatureBins,
    bins_to_dataframe,
    unpivot_features,
)
from riskflow.schemas import FEATURES
from riskflow.workspace import broadcast_if_small, collect_bounded

INSUFFICIENT = "insufficient"
FAILED = "failed"
DRIFT = "drift"
STABLE = "stable"

# Sentinel bin numbers for null and out-of-range values.
MISSING_BIN = -1
OUT_OF_RANGE_BIN = -2


@dataclass(frozen=True)
class DriftPolicy:
    """A feature has drifted if its PSI over ``bin_count`` bins exceeds ``threshold``.

    At least ``min_rows`` recent rows are required to evaluate drift.
    """

    threshold: float = 0.05
    min_rows: int = 1000
    bin_count: int = BIN_COUNT

    def drifted(self) -> Column:
        return col("psi") > self.threshold

    def feature_status(self) -> Column:
        """Return the drift status expression for a single feature."""
        return (
            when(col("n_recent") < self.min_rows, INSUFFICIENT)
            .when(self.drifted(), DRIFT)
            .otherwise(STABLE)
        )


def bin_counts(
    df: DataFrame, bins: Sequence[FeatureBins], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``value_count`` per group, ``feature_no`` and ``bin_no`` for batch or streaming input.

    Bins are left-closed and right-open, except the last, which includes both edges. If ``bins``
    cover multiple cutoffs, include ``cutoff`` in ``group_by`` so it becomes part of the join key.
    """
    features = list(dict.fromkeys(entry.feature for entry in bins)) or FEATURES
    join_keys = _get_bin_join_keys(group_by)
    bin_count = len(_get_bin_columns(bins))
    edges_df = bins_to_dataframe(df.sparkSession, bins).select(*join_keys, "edges")
    bin_index_sql = (
        " + ".join(f"CAST(value >= edges[{i}] AS int)" for i in range(1, bin_count))
        or "0"
    )
    bin_no = (
        when(isnull("value"), MISSING_BIN)
        .when(
            expr(f"value >= edges[0] AND value <= edges[{bin_count}]"),
            expr(bin_index_sql),
        )
        .otherwise(OUT_OF_RANGE_BIN)
    )
    return (
        unpivot_features(df, features, group_by)
        .join(broadcast_if_small(edges_df, len(bins) * (bin_count + 1)), join_keys)
        .groupBy(*group_by, "feature_no", bin_no.alias("bin_no"))
        .agg(count("*").alias("value_count"))
    )


def pivot_bin_counts(
    counts_df: DataFrame, bins: Sequence[FeatureBins], group_by: Sequence[str] = ()
) -> DataFrame:
    """Pivot the small ``bin_counts`` result into ``get_count_columns`` per group and feature."""

    def sum_bin(bin_no: int, name: str) -> Column:
        return expr(f"sum(IF(bin_no = {bin_no}, value_count, 0)) AS {name}")

    return counts_df.groupBy(*group_by, "feature_no").agg(
        F.sum("value_count").alias("n_recent"),
        sum_bin(MISSING_BIN, "n_missing"),
        *[sum_bin(bin_no, name) for bin_no, name in enumerate(_get_bin_columns(bins))],
    )


def compute_histograms(
    df: DataFrame, bins: Sequence[FeatureBins], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute a histogram per group and ``feature_no``, with the columns from ``get_count_columns``."""
    return pivot_bin_counts(bin_counts(df, bins, group_by), bins, group_by)


def get_count_columns(bins: Sequence[FeatureBins]) -> list[str]:
    """Return the histogram column names for the total, null and per-bin counts."""
    return ["n_recent", "n_missing", *_get_bin_columns(bins)]


def with_reference_counts(
    reference_df: DataFrame, bins: Sequence[FeatureBins]
) -> list[FeatureBins]:
    """Populate ``reference_counts`` from the reference data for bins that only have edges."""
    histograms = collect_bounded(
        compute_histograms(reference_df, bins), len(bins), "features"
    )
    counts = {
        row.feature_no: [row[name] for name in _get_bin_columns(bins)]
        for row in histograms
    }
    return [
        entry._replace(reference_counts=counts.get(entry.feature_no)) for entry in bins
    ]


def compare_histograms(
    histograms_df: DataFrame, bins: Sequence[FeatureBins], group_by: Sequence[str] = ()
) -> DataFrame:
    """Join histograms to their bins and add ``psi``, ``null_rate`` and ``out_of_range_rate``.

    PSI is 0 if the reference or recent data is empty. It ignores nulls and values outside the
    reference range, so their rates are reported separately. Unless ``group_by`` has columns beyond
    the join keys, features with no recent rows are retained with counts of 0.
    """
    join_keys = _get_bin_join_keys(group_by)
    join_type = "inner" if set(group_by) - set(join_keys) else "left"
    joined_df = bins_to_dataframe(histograms_df.sparkSession, bins).join(
        histograms_df, join_keys, join_type
    )
    n_recent = col("n_recent")
    n_missing = col("n_missing")
    recent_counts = array(*_get_bin_columns(bins))
    is_comparable = (col("n_reference") > 0) & (n_recent > 0)
    psi = population_stability_index(col("reference_counts"), recent_counts)
    n_out_of_range = n_recent - n_missing - array_sum(recent_counts)
    return joined_df.fillna(0, get_count_columns(bins)).withColumns(
        {
            "recent_counts": recent_counts,
            "psi": when(is_comparable, psi).otherwise(0.0),
            "null_rate": when(is_comparable, n_missing / n_recent),
            "out_of_range_rate": when(is_comparable, n_out_of_range / n_recent),
        }
    )


def compute_stability(
    df: DataFrame, bins: Sequence[FeatureBins], group_by: Sequence[str] = ()
) -> DataFrame:
    """Bin ``df`` and compare it with the reference distribution, per group and feature."""
    return compare_histograms(compute_histograms(df, bins, group_by), bins, group_by)


def compute_drift_status(
    stability_df: DataFrame, policy: DriftPolicy, group_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per-feature results into one drift status per group.

    ``status`` is the first match of: insufficient (too few rows), failed (an all-null feature), drift,
    stable. On drift, ``first_feature`` and ``first_psi`` report the first drifted feature.
    """
    summary_df = stability_df.groupBy(*group_by).agg(
        F.max("n_reference").alias("n_reference"),
        F.max("n_recent").alias("n_recent"),
        bool_or(col("n_missing") == col("n_recent")).alias("lacks_a_feature"),
        F.min(when(policy.drifted(), struct("feature_no", "feature", "psi"))).alias(
            "first"
        ),
        F.max("psi").alias("max_psi"),
        sort_array(collect_list(struct("feature_no", "feature", "psi"))).alias(
            "features"
        ),
    )
    status = (
        when(col("n_recent") < policy.min_rows, INSUFFICIENT)
        .when(col("lacks_a_feature"), FAILED)
        .when(col("first").isNotNull(), DRIFT)
        .otherwise(STABLE)
    )
    return summary_df.select(
        *group_by,
        "n_reference",
        "n_recent",
        status.alias("status"),
        when(status == DRIFT, col("first.feature")).alias("first_feature"),
        when(status == DRIFT, col("first.psi")).alias("first_psi"),
        when(status.isin(DRIFT, STABLE), col("max_psi")).alias("max_psi"),
        "features",
    )


def _get_bin_columns(bins: Sequence[FeatureBins]) -> list[str]:
    bin_count = next((len(entry.edges) - 1 for entry in bins if entry.edges), BIN_COUNT)
    return [f"bin_{bin_no}" for bin_no in range(bin_count)]


def _get_bin_join_keys(group_by: Sequence[str]) -> list[str]:
    return ["cutoff", "feature_no"] if "cutoff" in group_by else ["feature_no"]
