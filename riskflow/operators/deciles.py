"""Compute exact or approximate decile bins for reference data.

Spark's exact ``percentile`` collects every distinct value of a column in a single task. To avoid
this, a first pass counts values in narrow logarithmic buckets to find the few that contain a
decile, and a second pass counts individual values in those buckets only. Values are 32-bit floats,
so there are at most about 36,000 buckets of 200,000 distinct values each, regardless of table size.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    date_sub,
    explode,
    expr,
    lead,
    lit,
    percentile_approx,
    sequence,
    split,
    struct,
)

from riskflow.functions.cells import is_finite
from riskflow.operators.ordering import with_insertion_point
from riskflow.workspace import (
    broadcast_if_small,
    collect_bounded,
    materialize,
    create_local_dataframe,
)

BIN_COUNT = 10
SKETCH_RANK_ERROR = 0.0005

BINS_SCHEMA = (
    "cutoff date, feature_no int, feature string, n_reference bigint, "
    "edges array<double>, reference_counts array<bigint>"
)

# 64 buckets per power of two. The offset makes the logarithm of the smallest float positive.
_LOG_BUCKET_EXPR = (
    "IF(value = 0, 0, CAST(sign(value) * floor((log2(abs(value)) + 150) * 64) AS int))"
)


class FeatureBins(NamedTuple):
    """Bins for one feature of a reference dataset. Edges and counts are None if it is empty."""

    cutoff: date | None
    feature_no: int
    feature: str
    n_reference: int = 0
    edges: list[float] | None = None
    reference_counts: list[int] | None = None


def bins_to_dataframe(spark: SparkSession, bins: Sequence[FeatureBins]) -> DataFrame:
    """Convert feature bins to a DataFrame with ``BINS_SCHEMA``."""
    return create_local_dataframe(
        spark, [entry._asdict() for entry in bins], BINS_SCHEMA
    )


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features into a 1-based ``feature_no`` and a ``value`` with float32 precision."""
    # Cast to double first: Spark treats an int-to-float cast as lossless and would optimize it away.
    stack_args = ", ".join(
        f"{feature_no}, double(float(double(`{feature}`)))"
        for feature_no, feature in enumerate(features, start=1)
    )
    return df.select(
        *id_cols, expr(f"stack({len(features)}, {stack_args}) AS (feature_no, value)")
    )


def compute_decile_bins(
    df: DataFrame, features: Sequence[str], bin_count: int = BIN_COUNT
) -> list[FeatureBins]:
    """Compute exact, linearly interpolated deciles per feature, including the minimum and maximum.

    Set ``bin_count`` to use a different number of evenly spaced quantiles.
    """
    return _compute_cumulative_bins(
        df.withColumn("since", lit(0)), features, [None], bin_count
    )


def compute_decile_bins_by_cutoff(
    df: DataFrame,
    features: Sequence[str],
    cutoffs: Iterable[date],
    bin_count: int = BIN_COUNT,
) -> list[FeatureBins]:
    """Compute bins for the rows dated on or before each cutoff, in two passes overall."""
    loan_date = col("loan_date")
    cutoffs = sorted(set(cutoffs))
    if not cutoffs:
        return []
    cutoff_array = split(lit(",".join(map(str, cutoffs))), ",").cast("array<date>")
    indexed_df = with_insertion_point(
        df.filter(loan_date <= cutoffs[-1]),
        "since",
        date_sub(loan_date, 1),
        cutoff_array,
        len(cutoffs) - 1,
    )
    return _compute_cumulative_bins(indexed_df, features, cutoffs, bin_count)


def estimate_decile_bins(
    df: DataFrame, features: Sequence[str], rank_error: float = SKETCH_RANK_ERROR
) -> list[FeatureBins]:
    """Estimate bin edges in a single pass with a quantile sketch, omitting bin counts.

    The outer edges are exact. Inner edges have a relative rank error of at most ``rank_error``.
    """
    quantile_levels = [edge_no / BIN_COUNT for edge_no in range(1, BIN_COUNT)]
    inner_edges = percentile_approx("value", quantile_levels, round(1 / rank_error))
    edges = concat(array(F.min("value")), inner_edges, array(F.max("value")))
    quantiles_df = (
        unpivot_features(df, features)
        .groupBy("feature_no")
        .agg(struct(F.count("value"), edges))
    )
    bins_by_feature = dict(collect_bounded(quantiles_df, len(features), "features"))
    return [
        FeatureBins(None, feature_no, feature, *bins_by_feature.get(feature_no, ()))
        for feature_no, feature in enumerate(features, start=1)
    ]


def _compute_cumulative_bins(
    df: DataFrame,
    features: Sequence[str],
    cutoffs: Sequence[date | None],
    bin_count: int,
) -> list[FeatureBins]:
    """Compute bins per cutoff, counting each row toward cutoff index ``since`` and all later ones."""
    values_df = unpivot_features(df, features, ["since"]).filter(
        is_finite(col("value"))
    )
    values_df = values_df.withColumn("band", expr(_LOG_BUCKET_EXPR))
    bucket_keys = ["feature_no", "band"]

    reference_window = Window.partitionBy("cutoff_no", "feature_no")
    quantile_buckets_df = (
        _count_by_cutoff_range(values_df, bucket_keys, len(cutoffs))
        .withColumn("cutoff_no", explode(sequence("since", "through")))
        .withColumn("n_reference", F.sum("size").over(reference_window))
        .withColumn(
            "below", F.sum("size").over(reference_window.orderBy("band")) - col("size")
        )
        .filter(_contains_quantile_rank(bin_count))
        .select(
            "cutoff_no", *bucket_keys, "n_reference", col("below").alias("below_band")
        )
    )

    # Each edge is interpolated between two values, so it needs at most two buckets.
    max_buckets = 2 * (bin_count + 1) * len(cutoffs) * len(features)
    value_count = max_buckets * len(quantile_buckets_df.columns)
    quantile_buckets_df = broadcast_if_small(
        materialize(quantile_buckets_df), value_count
    )
    candidates_df = values_df.join(quantile_buckets_df, bucket_keys, "left_semi")
    bucket_window = Window.partitionBy("cutoff_no", *bucket_keys).orderBy("value")
    edge_values_df = (
        _count_by_cutoff_range(candidates_df, [*bucket_keys, "value"], len(cutoffs))
        .join(quantile_buckets_df, bucket_keys)
        .filter(col("cutoff_no").between(col("since"), col("through")))
        .withColumn(
            "below", col("below_band") + F.sum("size").over(bucket_window) - col("size")
        )
        .filter(_contains_quantile_rank(bin_count))
        .groupBy("cutoff_no", "feature_no", "n_reference")
        .agg(collect_list(struct("value", "below", "size")).alias("ties"))
    )
    bins_by_key = {
        (row.cutoff_no, row.feature_no): _interpolate_bins(
            row.n_reference, row.ties, bin_count
        )
        for row in collect_bounded(
            edge_values_df, len(cutoffs) * len(features), "bin sets"
        )
    }
    return [
        FeatureBins(
            cutoff, feature_no, feature, *bins_by_key.get((cutoff_no, feature_no), ())
        )
        for cutoff_no, cutoff in enumerate(cutoffs)
        for feature_no, feature in enumerate(features, start=1)
    ]


def _count_by_cutoff_range(
    values_df: DataFrame, keys: list[str], cutoff_count: int
) -> DataFrame:
    """Compute each key's cumulative count (``size``), valid for cutoffs ``since`` to ``through``."""
    counts_df = values_df.groupBy(*keys, "since").agg(F.count("*").alias("size"))
    if cutoff_count == 1:
        return counts_df.withColumn("through", col("since"))
    cumulative_window = Window.partitionBy(*keys).orderBy("since")
    return counts_df.withColumns(
        {
            "size": F.sum("size").over(cumulative_window),
            "through": lead("since", default=cutoff_count).over(cumulative_window) - 1,
        }
    )


def _contains_quantile_rank(bin_count: int) -> Column:
    """Check whether ``[below, below + size)`` contains a rank needed to interpolate a quantile."""
    scaled_rank = "(n_reference - 1) * {0}"
    condition = f"({scaled_rank} > {bin_count} * (below - 1) AND {scaled_rank} < {bin_count} * (below + size))"
    return expr(
        " OR ".join(condition.format(edge_no) for edge_no in range(bin_count + 1))
    )


def _interpolate_bins(
    row_count: int, ranked_values: Sequence[Row], bin_count: int
) -> tuple[int, list[float], list[int]]:
    """Return the row count, edges and bin counts, given the ranked values around each quantile."""

    def lookup_rank(rank: int) -> tuple[float, int]:
        return next(
            (value, min_rank)
            for value, min_rank, count in ranked_values
            if 0 <= rank - min_rank < count
        )

    edges, counts_below = [], []
    for edge_no in range(bin_count + 1):
        rank, remainder = divmod((row_count - 1) * edge_no, bin_count)
        low, count_below_low = lookup_rank(rank)
        high = lookup_rank(rank + 1)[0] if remainder else low
        # Divide last so the edge stays exact whenever it can equal a data value.
        edges.append(low + (high - low) * remainder / bin_count)
        counts_below.append(count_below_low if high == low else rank + 1)
    counts = [
        upper - lower for lower, upper in pairwise([*counts_below[:-1], row_count])
    ]
    return row_count, edges, counts
