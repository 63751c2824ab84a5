"""Query the model registry and evaluate registered models on the training table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from riskflow.jobs import backtests
from riskflow.jobs.lifecycle import roll_back
from riskflow.model import Model
from riskflow.operators.label_rates import compute_calibration
from riskflow.operators.scoring import evaluate_by_tree_count, with_probability
from riskflow.plans.periods import LATEST_CUTOFF
from riskflow.sources.registry import PRODUCTION, Registry
from riskflow.sources.sinks import replace_table
from riskflow.sources.tables import between, read_table
from riskflow.workspace import new_work_folder


def current_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alias's current version, assignment time, run ID and training cutoff."""
    return _load_aliased_versions(spark, data_dir).select(
        "alias_name", "model_version", "since_time", "run_id", "training_cutoff"
    )


def production_model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production version's run, cutoff and features, or no rows if there is none."""
    production_df = _load_aliased_versions(spark, data_dir).filter(
        col("alias_name") == PRODUCTION
    )
    return production_df.select(
        "model_version",
        "run_id",
        "created_at",
        "training_cutoff",
        array_join("feature_names", ",").alias("feature_list"),
        col("scaler").isNotNull().alias("has_scaler"),
    )


def promote_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the latest version in a registry copy (idempotent) and return the copy's aliases."""
    registry = Registry(spark, data_dir).copy_to(new_work_folder(spark, "registry"))
    latest_version = registry.newest_version()
    registry.promote(latest_version)
    registry.promote(latest_version)
    return registry.alias_table().select("alias_name", "model_version")


def roll_back_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back to the deprecated version in a registry copy.

    Rescore the predictions that the withdrawn version served since its last promotion.
    """
    registry = Registry(spark, data_dir).copy_to(new_work_folder(spark, "registry"))
    logs_df = read_table(spark, data_dir, "prediction_logs")
    return roll_back(logs_df, registry, registry.production_version())


def score_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every training row with the production model and write the probabilities."""
    registry = Registry(spark, data_dir)
    version = registry.production_version()
    scored_df = with_probability(
        read_table(spark, data_dir, "training_rows"), registry.load(version)
    )
    output_df = scored_df.select(
        "row_id", lit(version).alias("model_version"), "probability"
    )
    return replace_table(output_df, new_work_folder(spark, "scores"))


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the production model at each boosting round, using rows on or after its cutoff."""
    curve_df = evaluate_by_tree_count(*_load_production_eval_inputs(spark, data_dir))
    return curve_df.select("n_trees", "log_loss", "average_precision")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label rate per score bin for the production model, from its cutoff onward."""
    return compute_calibration(
        with_probability(*_load_production_eval_inputs(spark, data_dir))
    )


def backtest_versions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each registered version by month from its cutoff onward to track model decay."""
    training_df = read_table(spark, data_dir, "training_rows")
    return backtests.evaluate_by_month(training_df, Registry(spark, data_dir)).select(
        "model_version",
        "loan_month",
        "row_count",
        "positives",
        col("mean_score").alias("mean_probability"),
        "average_precision",
    )


def compare_aliased_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each aliased version on the latest holdout set with its own scaler and features."""
    training_df = read_table(spark, data_dir, "training_rows")
    return backtests.compare_aliases(
        training_df, Registry(spark, data_dir), LATEST_CUTOFF
    )


def replay_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the promotion rule to find which registered versions would have been promoted."""
    training_df = read_table(spark, data_dir, "training_rows")
    return backtests.replay_champion_challenger(training_df, Registry(spark, data_dir))


def _load_production_eval_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Model]:
    """Return the out-of-time rows (on or after the training cutoff) and the production model."""
    registry = Registry(spark, data_dir)
    training_df = read_table(spark, data_dir, "training_rows")
    version = registry.production_version()
    return between(
        training_df, "loan_date", since=registry.cutoff_of(version)
    ), registry.load(version)


def _load_aliased_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    registry = Registry(spark, data_dir)
    return registry.alias_table().join(registry.catalogue(), "model_version")
