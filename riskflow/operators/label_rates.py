"""Compute positive label rates by year or by other groupings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    try_divide,
    year,
)


def compute_yearly_label_rates(
    df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``label_rate`` and ``row_count`` per group and ``loan_year``.

    The rate uses decimal division so that rounding half up to six places is exact.
    """
    rate = F.sum("label").cast("decimal(19, 0)") / count("*")
    return df.groupBy(*group_by, year("loan_date").alias("loan_year")).agg(
        F.round(rate, 6).cast("double").alias("label_rate"),
        count("*").alias("row_count"),
    )


def compute_calibration(scored_df: DataFrame, bin_count: int = 20) -> DataFrame:
    """Compare mean ``probability`` with the observed label rate in equal-width probability bins.

    Class weights make a model overestimate risk, so this shows the actual rate for a prediction.
    """
    bin_index = least(floor(col("probability") * bin_count), lit(bin_count - 1))
    return scored_df.groupBy((bin_index / bin_count).alias("band_start")).agg(
        count("*").alias("row_count"),
        F.sum("label").alias("positives"),
        avg("probability").alias("mean_probability"),
        avg("label").alias("label_rate"),
    )


def compute_class_balance(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute each group's positive ratio and the positive weight that balances its classes."""
    row_count = count("*")
    positives = count_if(col("label") == 1)
    return df.groupBy(*group_by).agg(
        row_count.alias("row_count"),
        positives.alias("positives"),
        (positives / row_count).alias("positive_ratio"),
        try_divide(row_count - positives, positives).alias("positive_weight"),
        ((positives > 0).cast("int") + (positives < row_count).cast("int")).alias(
            "n_classes"
        ),
    )
