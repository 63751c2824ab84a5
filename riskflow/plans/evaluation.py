"""Evaluate past training runs using their stored holdout scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from riskflow.operators.bootstrap import compute_gain_interval
from riskflow.operators.comparison import (
    FAILED,
    NOT_PROMOTED,
    PROMOTED,
    contest,
    mean_score_t_test,
)
from riskflow.operators.precision import (
    estimate_average_precision,
    compute_precision_recall,
)
from riskflow.sources.registry import Registry
from riskflow.sources.sinks import replace_table
from riskflow.sources.tables import read_table
from riskflow.workspace import new_work_folder

_BY_RUN = ["run_id"]


def average_precision_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision of the challenger and champion for each run."""
    return contest(_read_holdout_scores(spark, data_dir), _BY_RUN).select(
        "run_id", "row_count", "positives", "average_precision", "champion_precision"
    )


def approx_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate average precision per run from a bounded-size summary, without ranking rows."""
    return estimate_average_precision(_read_holdout_scores(spark, data_dir), _BY_RUN)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at each distinct score per run, for threshold selection."""
    return compute_precision_recall(_read_holdout_scores(spark, data_dir), _BY_RUN)


def bootstrap_precision_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% CI for each challenger's gain in average precision over its champion."""
    return compute_gain_interval(_read_holdout_scores(spark, data_dir), _BY_RUN)


def score_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the challenger's and champion's mean probabilities differ in each run."""
    t_test_df = mean_score_t_test(_read_holdout_scores(spark, data_dir), _BY_RUN)
    return t_test_df.withColumn("p_value", F.round("p_value", 6))


def promotion_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the promotion rule to every past run and write one record per run."""
    status = (
        when((col("run_state") == "FAILED") | col("row_count").isNull(), FAILED)
        .when(col("challenger_wins"), PROMOTED)
        .otherwise(NOT_PROMOTED)
    )
    runs_df = (
        Registry(spark, data_dir)
        .runs()
        .select("run_id", "run_state", "training_cutoff")
    )
    decisions_df = runs_df.join(
        contest(_read_holdout_scores(spark, data_dir), _BY_RUN), "run_id", "left"
    ).select(
        "run_id",
        "training_cutoff",
        zeroifnull("row_count").alias("test_size"),
        (col("positives") / col("row_count")).alias("test_ratio"),
        "average_precision",
        "champion_precision",
        "comparison",
        status.alias("status"),
    )
    return replace_table(decisions_df, new_work_folder(spark, "run-records"))


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")
