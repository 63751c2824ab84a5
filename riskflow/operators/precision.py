"""Precision, recall and average precision for rows with a ``score`` and a 0/1 ``label``.

Average precision is the sum of the precision at each distinct score, in descending order, weighted
by the increase in recall. It differs from MLlib's area under the precision-recall curve, which
interpolates between thresholds and bins the scores.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    from_json,
    get,
    lit,
    ln,
    percentile_approx,
    try_divide,
    when,
)

from riskflow.operators.ordering import with_insertion_point, with_running_totals
from riskflow.workspace import broadcast_if_small, materialize, stage

SKETCH_THRESHOLDS = 2_000
_SKETCH_ACCURACY_PER_THRESHOLD = 10


def compute_threshold_counts(
    scored_df: DataFrame, group_by: Sequence[str], with_group_positives: bool = False
) -> DataFrame:
    """Count predicted and true positives per group, using each distinct score as a threshold.

    ``step_rows`` and ``step_positives`` are the counts at each ``score``. ``step_no``, ``flagged``
    and ``true_positives`` are cumulative in descending score order. Tied scores are aggregated
    before the shuffle, and large groups are ranked across multiple tasks.
    """
    score_counts_df = scored_df.groupBy(*group_by, "score").agg(
        F.count("*").alias("step_rows"), F.sum("label").alias("step_positives")
    )
    positives = col("step_positives")
    return with_running_totals(
        stage(score_counts_df).withColumn("descending", -col("score")),
        order_by=["descending"],
        running={
            "step_no": lit(1),
            "flagged": col("step_rows"),
            "true_positives": positives,
        },
        overall={"group_positives": positives} if with_group_positives else None,
        group_by=group_by,
    ).drop("descending")


def compute_precision_recall(
    scored_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Compute each group's full precision-recall curve. Recall is null if it has no positives."""
    return compute_threshold_counts(
        scored_df, group_by, with_group_positives=True
    ).select(
        *group_by,
        "step_no",
        col("score").alias("threshold"),
        "flagged",
        "true_positives",
        (col("true_positives") / col("flagged")).alias("precision_at"),
        try_divide("true_positives", "group_positives").alias("recall_at"),
    )


def compute_score_metrics(scored_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute row_count, positives, mean_score, average_precision and log_loss per group."""
    row_count = col("step_rows")
    positives = col("step_positives")
    score = col("score")
    # Decimal sums are order-independent, so two models with the same ranking get identical
    # average precision and floating-point error cannot break the tie.
    weighted_precision = (positives * (col("true_positives") / col("flagged"))).cast(
        "decimal(38, 20)"
    )
    avg_precision = try_divide(
        F.sum(when(positives > 0, weighted_precision)).cast("double"), F.sum(positives)
    )
    loss = _log_loss_term(positives, score) + _log_loss_term(
        row_count - positives, 1 - score
    )
    return (
        compute_threshold_counts(scored_df, group_by)
        .groupBy(*group_by)
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(positives).alias("positives"),
            (F.sum(row_count * score) / F.sum(row_count)).alias("mean_score"),
            coalesce(avg_precision, lit(0.0)).alias("average_precision"),
            (F.sum(loss) / F.sum(row_count)).alias("log_loss"),
        )
    )


def estimate_average_precision(
    scored_df: DataFrame,
    group_by: Sequence[str],
    threshold_count: int = SKETCH_THRESHOLDS,
) -> DataFrame:
    """Estimate average_precision per group from a bounded histogram of scores.

    Thresholds are quantiles of the positive rows' scores, so they adapt to narrow distributions.
    Each bucket counts the rows either exactly at a threshold or between two adjacent thresholds.
    Buckets at a threshold are exact and capture all heavily tied scores. The others each hold
    about ``1 / threshold_count`` of the positives and are evaluated at their midpoint, which keeps
    the error on the order of ``ln(threshold_count) / threshold_count``. Only counts are shuffled.
    The returned row_count and positives are exact.
    """
    score = col("score")
    positives = col("cell_positives")
    quantile_levels = from_json(
        lit(str([step / threshold_count for step in range(threshold_count + 1)])),
        "array<double>",
    )
    quantiles = percentile_approx(
        when(col("label") == 1, score),
        quantile_levels,
        threshold_count * _SKETCH_ACCURACY_PER_THRESHOLD,
    )
    thresholds_df = materialize(
        scored_df.groupBy(*group_by).agg(quantiles.alias("thresholds"))
    )
    lookup_df = broadcast_if_small(
        thresholds_df, thresholds_df.count() * threshold_count
    )
    joined_df = scored_df.join(lookup_df, list(group_by))
    bucketed_df = with_insertion_point(
        joined_df, "passed", score, col("thresholds"), threshold_count + 1
    )
    at_threshold = get("thresholds", col("passed") - 1).eqNullSafe(score)
    histogram_df = bucketed_df.groupBy(
        *group_by, "passed", at_threshold.alias("at_threshold")
    ).agg(F.count("*").alias("cell_rows"), F.sum("label").alias("cell_positives"))

    descending_window = Window.partitionBy(*group_by).orderBy(
        desc("passed"), "at_threshold"
    )
    excluded_fraction = when(col("at_threshold"), 0.0).otherwise(0.5)
    true_positives = (
        F.sum(positives).over(descending_window) - excluded_fraction * positives
    )
    predicted_positives = F.sum("cell_rows").over(
        descending_window
    ) - excluded_fraction * col("cell_rows")
    avg_precision = try_divide(F.sum(positives * col("precision")), F.sum(positives))
    return (
        histogram_df.withColumn("precision", true_positives / predicted_positives)
        .groupBy(*group_by)
        .agg(
            F.sum("cell_rows").alias("row_count"),
            F.sum(positives).alias("positives"),
            coalesce(avg_precision, lit(0.0)).alias("average_precision"),
        )
    )


def _log_loss_term(count: Column, probability: Column) -> Column:
    """Return ``-count * ln(probability)``, or infinity if an observed outcome has probability 0."""
    return when(
        count > 0, count * coalesce(-ln(probability), lit(float("inf")))
    ).otherwise(0.0)
