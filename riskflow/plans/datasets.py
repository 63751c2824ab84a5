"""Queries on the training table: reports, splits, scaling, resampling and exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskflow.jobs.preparation import (
    DRIFT_BATCH_FILE,
    select_drift_batch_rows,
    write_training_table,
)
from riskflow.operators import resampling, scaling
from riskflow.operators.label_rates import (
    compute_class_balance,
    compute_yearly_label_rates,
)
from riskflow.operators.ordering import with_ordinal
from riskflow.operators.splits import (
    HoldoutSplit,
    build_holdout_split,
    build_holdout_splits,
    assign_stratified_fold,
)
from riskflow.plans.periods import LATEST_CUTOFF, MONTHLY_CUTOFFS
from riskflow.schemas import FEATURES
from riskflow.sources import request_files
from riskflow.sources.database import Database
from riskflow.sources.sinks import replace_table
from riskflow.sources.tables import read_table, rows_before
from riskflow.workspace import new_work_folder, create_local_dataframe


def yearly_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and label rate per calendar year."""
    return compute_yearly_label_rates(_read_training_rows(spark, data_dir))


def rows_before_cutoff(
    spark: SparkSession, data_dir: str, cutoff: date | str | None = LATEST_CUTOFF
) -> DataFrame:
    """Return the features, cast to 32-bit floats, and label for rows dated before the cutoff."""
    feature_exprs = [f"CAST({name} AS float) AS {name}" for name in FEATURES]
    training_df = rows_before(_read_training_rows(spark, data_dir), cutoff)
    return training_df.selectExpr("row_id", "loan_date", "label", *feature_exprs)


def chronological_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, zero-based ordinals to rows in chronological order."""
    keys_df = _read_training_rows(spark, data_dir).select("row_id", "loan_date")
    return with_ordinal(keys_df, "ordinal", ["loan_date", "row_id"])


def time_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's train or holdout assignment for the latest run."""
    split = _build_latest_split(spark, data_dir)
    split.require_holdout()
    split.whole.require_both_classes()
    return split.named_rows().select("row_id", "loan_date", "label", "split_name")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to chronological cross-validation folds, stratified by label."""
    train = _build_latest_split(spark, data_dir).train
    return train.rows.select(
        "row_id", "label", assign_stratified_fold(train).alias("fold")
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the training and holdout sets."""
    return compute_class_balance(
        _build_latest_split(spark, data_dir).named_rows(), ["split_name"]
    )


def holdout_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout rows that duplicate training rows, a form of leakage that resampling introduces."""
    return _build_latest_split(spark, data_dir).overlap(FEATURES)


def walk_forward_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report split sizes, class ratios and class weight per monthly run, without training a model."""
    splits = build_holdout_splits(_read_training_rows(spark, data_dir), MONTHLY_CUTOFFS)
    return create_local_dataframe(
        spark,
        [
            {
                "training_cutoff": cutoff,
                "train_size": split.train.size,
                "test_size": split.test.size,
                "train_ratio": split.train.positive_ratio,
                "test_ratio": split.test.positive_ratio,
                "positive_weight": split.train.positive_weight,
                "test_start": split.test_start and split.test_start.day,
            }
            for cutoff, split in splits.items()
        ],
        "training_cutoff date, train_size bigint, test_size bigint, train_ratio double, "
        "test_ratio double, positive_weight double, test_start date",
    )


def fit_feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each feature's mean and standard deviation on the training set and save them in feature order."""
    moments = scaling.feature_moments(_build_latest_split(spark, data_dir).train.rows)
    scaler_df = create_local_dataframe(
        spark,
        [
            {
                "feature": feature,
                "feature_no": feature_no,
                "mean_value": stats.mean,
                "std_value": stats.deviation,
                "scale_value": stats.scale().scale,
            }
            for feature_no, (feature, stats) in enumerate(moments.items(), start=1)
        ],
        "feature string, feature_no int, mean_value double, std_value double, scale_value double",
    )
    return replace_table(scaler_df.coalesce(1), new_work_folder(spark, "scaler"))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the training and holdout sets using training set statistics."""
    split = _build_latest_split(spark, data_dir)
    scaler = (
        scaling.fit_scaler(split.train.rows) if split.train.size else scaling.UNSCALED
    )
    return scaling.standardize(split.named_rows(), scaler).select(
        "row_id", "split_name", *FEATURES
    )


def bootstrap_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, exact-size sample with replacement from the full table."""
    training_df = _read_training_rows(spark, data_dir)
    period = resampling.MockPeriod()
    row_count = training_df.count()
    sample_size = int(row_count * period.resampled_share)
    return resampling.sample_with_replacement(
        training_df, row_count, sample_size, period.seed
    )


def inject_young_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate drift by sampling young applicants from the base period with new labels and dates."""
    period = resampling.MockPeriod()
    return resampling.sample_young_cohort(
        _read_base_rows(spark, data_dir, period), period
    )


def build_mock_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the base period extended with resampled rows and the young, high-risk cohort."""
    period = resampling.MockPeriod()
    extended_df = resampling.extend_with_mock_period(
        _read_base_rows(spark, data_dir, period), period
    )
    return write_training_table(extended_df, new_work_folder(spark, "mock-year"))


def export_drift_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the batch request that tests the drift monitor, and read its instances back."""
    path = f"{new_work_folder(spark, 'export')}/{DRIFT_BATCH_FILE}"
    request_files.write_first_batch(
        select_drift_batch_rows(_read_training_rows(spark, data_dir)), path
    )
    return request_files.read_instances(spark, path).drop("batch_no")


def export_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole drifted period as batch requests, and read their instances back."""
    output_dir = new_work_folder(spark, "export")
    request_files.write_all_batches(
        select_drift_batch_rows(_read_training_rows(spark, data_dir)), output_dir
    )
    return request_files.read_instances(spark, output_dir)


def database_load_and_fetch(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Overwrite the database's training table, then fetch 2025-01-01 through 2026-01-01 inclusive."""
    database = database or Database.of_session(spark, or_embedded=True)
    database.replace_table(_read_training_rows(spark, data_dir), "training_rows")
    return database.fetch(
        spark, "training_rows", "loan_date", date(2025, 1, 1), date(2026, 1, 1)
    )


def _read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_rows")


def _build_latest_split(spark: SparkSession, data_dir: str) -> HoldoutSplit:
    return build_holdout_split(_read_training_rows(spark, data_dir), LATEST_CUTOFF)


def _read_base_rows(
    spark: SparkSession, data_dir: str, period: resampling.MockPeriod
) -> DataFrame:
    training_df = _read_training_rows(spark, data_dir)
    return training_df.filter(training_df["loan_date"] < period.first_day)
