"""Read and summarise the prediction log."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskflow.operators import log_analysis
from riskflow.operators.scoring import with_probability
from riskflow.schemas import FEATURES
from riskflow.sources.prediction_log import filter_by_date_range
from riskflow.sources.registry import Registry
from riskflow.sources.tables import read_table

# Named (since, until) date ranges. None leaves that side unbounded.
DATE_RANGES = {
    "since": (date(2026, 1, 1), None),
    "until": (None, date(2025, 10, 1)),
    "both": (date(2025, 10, 1), date(2026, 3, 1)),
}


def logs_between_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log rows in each of the ``DATE_RANGES``, with the range name in ``bounds``."""
    logs_df = _read_prediction_logs(spark, data_dir)
    filtered_dfs = [
        filter_by_date_range(logs_df, *bounds).select(lit(name).alias("bounds"), "*")
        for name, bounds in DATE_RANGES.items()
    ]
    return reduce(DataFrame.unionByName, filtered_dfs)


def flatten_logged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each log row's JSON features into numeric columns."""
    parsed_df = log_analysis.with_parsed_features(
        _read_prediction_logs(spark, data_dir)
    )
    return parsed_df.select("log_id", "logged_at", "model_version", *FEATURES)


def logged_feature_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields logged per model version, using dotted paths for nested fields."""
    return log_analysis.profile_logged_fields(_read_prediction_logs(spark, data_dir))


def number_logged_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the predictions within each request so that responses can be rebuilt in order."""
    logs_df = _read_prediction_logs(spark, data_dir).select(
        "log_id", "request_id", "probability"
    )
    numbered_df = log_analysis.with_instance_numbers(logs_df)
    return numbered_df.select(
        "log_id", "request_id", "instance_no", "request_size", "probability"
    )


def daily_serving_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and scores by day, model version and endpoint."""
    return log_analysis.summarize_daily_traffic(_read_prediction_logs(spark, data_dir))


def stale_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions from versions not in production at the time, e.g. after a missed reload."""
    production_version = Registry(spark, data_dir).history().at("logged_at")
    return log_analysis.count_stale_predictions(
        _read_prediction_logs(spark, data_dir), production_version
    )


def rescore_logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the log with the current production model, returning the logged and new scores."""
    registry = Registry(spark, data_dir)
    version = registry.production_version()
    parsed_df = log_analysis.with_parsed_features(
        _read_prediction_logs(spark, data_dir)
    )
    return with_probability(
        parsed_df, registry.load(version), "new_probability"
    ).select(
        "log_id",
        col("model_version").alias("logged_version"),
        col("probability").alias("logged_probability"),
        lit(version).alias("new_version"),
        "new_probability",
    )


def _read_prediction_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_logs")
