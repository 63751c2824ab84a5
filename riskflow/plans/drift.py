"""Queries for feature and score drift, measured by the population stability index (PSI).

Unless noted otherwise, the reference data is the training rows up to and including the
production model's cutoff, and the recent data is all predictions logged on or after that cutoff.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    date_add,
    date_sub,
    explode,
    lit,
    posexplode,
    trunc,
)

from riskflow.functions.dates import ONE_DAY, start_of_day, to_utc_month
from riskflow.jobs import monitoring
from riskflow.operators import deciles
from riskflow.operators.drift_history import retrain_schedule
from riskflow.operators.log_analysis import with_parsed_features
from riskflow.operators.stability import (
    DriftPolicy,
    compare_histograms,
    compute_histograms,
    compute_stability,
    with_reference_counts,
)
from riskflow.plans.periods import (
    FIRST_CHECK_DATE,
    FIRST_CUTOFF,
    LAST_CHECK_DATE,
    MONTHLY_CUTOFFS,
)
from riskflow.schemas import FEATURES
from riskflow.sources.prediction_log import filter_by_date_range
from riskflow.sources.registry import Registry
from riskflow.sources.tables import between, read_table, stream_table
from riskflow.streaming.monitors import DailyBinCounts, DriftMonitor, DriftStatus
from riskflow.workspace import (
    broadcast_if_small,
    new_work_folder,
    create_local_dataframe,
)

_POLICY = DriftPolicy()


def drift_check(
    spark: SparkSession, data_dir: str, policy: DriftPolicy = _POLICY
) -> DataFrame:
    """Check the production model's inputs for drift and return the status and exit code."""
    report = monitoring.check_drift(*_load_inputs(spark, data_dir), policy)
    return create_local_dataframe(
        spark,
        [vars(report) | {"exit_code": report.exit_code}],
        "model_version string, training_cutoff date, n_reference bigint, n_recent bigint, "
        "status string, first_feature string, psi double, exit_code int",
    )


def psi_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI per feature, plus the null and out-of-range rates that PSI does not capture."""
    return _compute_production_stability(spark, data_dir).select(
        "feature",
        "feature_no",
        "psi",
        _POLICY.drifted().alias("drifted"),
        "n_reference",
        "n_recent",
        "null_rate",
        "out_of_range_rate",
    )


def psi_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI per feature for each day of recent data."""
    status = _POLICY.feature_status().alias("status")
    daily_df = _compute_production_stability(spark, data_dir, "log_date")
    return daily_df.select("log_date", "feature", "n_recent", "psi", status)


def drift_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference and recent counts per feature and bin."""
    exploded_counts = posexplode("reference_counts").alias("bin_no", "reference_count")
    return (
        _compute_production_stability(spark, data_dir)
        .select("*", exploded_counts)
        .selectExpr(
            "feature",
            "bin_no",
            "edges[bin_no] AS low_edge",
            "edges[bin_no + 1] AS high_edge",
            "reference_count",
            "recent_counts[bin_no] AS recent_count",
        )
    )


def reference_decile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact decile bin edges for each feature."""
    bins = deciles.compute_decile_bins(
        _load_production_reference(spark, data_dir)[0], FEATURES
    )
    return _explode_bin_edges(spark, bins).drop("n_reference")


def approx_decile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bin edges with a single-pass quantile sketch; the minimum and maximum are exact."""
    bins = deciles.estimate_decile_bins(
        _load_production_reference(spark, data_dir)[0], FEATURES
    )
    return _explode_bin_edges(spark, bins)


def approx_psi_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact PSI per feature over approximate edges; return no rows if either dataset is empty."""
    reference_df, cutoff = _load_production_reference(spark, data_dir)
    bins = with_reference_counts(
        reference_df, deciles.estimate_decile_bins(reference_df, FEATURES)
    )
    stability_df = compute_stability(
        monitoring.served_inputs(_read_prediction_logs(spark, data_dir), cutoff), bins
    )
    return stability_df.filter("n_reference > 0 AND n_recent > 0").select(
        "feature", "edges", "psi", "n_reference", "n_recent"
    )


def psi_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI of all traffic served by each version against the training rows up to its cutoff."""
    training_df, log_df, registry = _load_inputs(spark, data_dir)
    cutoffs = registry.cutoffs()
    bins = deciles.compute_decile_bins_by_cutoff(
        training_df, FEATURES, cutoffs.values()
    )
    group_by = ["model_version", "cutoff"]
    versions_df = create_local_dataframe(
        spark,
        [dict(zip(group_by, pair, strict=True)) for pair in cutoffs.items()],
        "model_version string, cutoff date",
    )
    features_df = registry.versions().select(
        "model_version", explode("feature_names").alias("name")
    )
    feature_no = array_position(lit(list(FEATURES)), col("name")).cast("int")
    expected_df = features_df.join(versions_df, "model_version").select(
        *group_by, feature_no.alias("feature_no")
    )
    cutoff_lookup_df = broadcast_if_small(versions_df, len(group_by) * len(cutoffs))
    served_df = with_parsed_features(log_df.join(cutoff_lookup_df, "model_version"))
    histograms_df = expected_df.join(
        compute_histograms(served_df, bins, group_by), expected_df.columns, "left"
    )
    return compare_histograms(histograms_df, bins, group_by).select(
        "model_version",
        "feature",
        "n_reference",
        col("n_recent").alias("n_served"),
        "psi",
        _POLICY.feature_status().alias("status"),
    )


def walk_forward_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI of applications in the month after each monthly cutoff against all earlier ones."""
    training_df = read_table(spark, data_dir, "training_rows")
    bins = deciles.compute_decile_bins_by_cutoff(
        training_df, FEATURES, [day - ONE_DAY for day in MONTHLY_CUTOFFS]
    )
    previous_month_end = date_sub(trunc("loan_date", "month"), 1)
    recent_df = between(training_df, "loan_date", FIRST_CUTOFF).withColumn(
        "cutoff", previous_month_end
    )
    return compute_stability(recent_df, bins, ["cutoff"]).select(
        date_add("cutoff", 1).alias("training_cutoff"),
        "feature",
        "n_reference",
        col("n_recent").alias("n_next"),
        "psi",
        _POLICY.drifted().alias("drifted"),
    )


def score_psi_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly PSI of recent predicted probabilities against those logged before the cutoff."""
    cutoff = Registry(spark, data_dir).production_cutoff()
    log_df = _read_prediction_logs(spark, data_dir)
    bins = deciles.compute_decile_bins(
        log_df.filter(col("logged_at") < start_of_day(cutoff)), ["probability"]
    )
    recent_df = filter_by_date_range(log_df, cutoff).withColumn(
        "log_month", to_utc_month("logged_at")
    )
    monthly_means_df = recent_df.groupBy("log_month").agg(
        avg("probability").alias("mean_probability")
    )
    drifted = _POLICY.drifted().alias("drifted")
    return (
        compute_stability(recent_df, bins, ["log_month"])
        .join(monthly_means_df, "log_month")
        .select(
            "log_month", "n_reference", "n_recent", "mean_probability", "psi", drifted
        )
    )


def daily_drift_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a year of nightly drift checks, each against the version in production at the time."""
    output_dir = new_work_folder(spark, "nightly-checks")
    return monitoring.backfill_checks(
        *_load_inputs(spark, data_dir), FIRST_CHECK_DATE, LAST_CHECK_DATE, output_dir
    )


def drift_retrain_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first year's dates on which drift would have triggered retraining and advanced the cutoff."""
    training_df = read_table(spark, data_dir, "training_rows")
    recent_df = monitoring.served_inputs(
        _read_prediction_logs(spark, data_dir), FIRST_CUTOFF, LAST_CHECK_DATE
    )
    return retrain_schedule(
        training_df, recent_df, FIRST_CUTOFF, LAST_CHECK_DATE, _POLICY
    )


def drift_alarm_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the monitor end to end with a batch of drifted rows; return one row per feature."""
    training_df = read_table(spark, data_dir, "training_rows")
    output_dir = new_work_folder(spark, "drill")
    report, log_df = monitoring.alarm_drill(
        training_df, Registry(spark, data_dir), output_dir
    )
    (mean_probability,) = log_df.agg(avg("probability")).first()
    return create_local_dataframe(
        spark,
        [
            vars(report)
            | {"feature": feature, "psi": psi, "mean_probability": mean_probability}
            for feature, psi in report.psi_by_feature.items()
        ],
        "feature string, psi double, n_recent bigint, mean_probability double, status string",
    )


def stream_daily_bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily drift histograms from the prediction log stream."""
    return _run_streaming_monitor(spark, data_dir, DailyBinCounts)


def stream_drift_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each feature's drift status from the prediction log stream."""
    return _run_streaming_monitor(spark, data_dir, DriftStatus)


def _run_streaming_monitor(
    spark: SparkSession, data_dir: str, kind: type[DriftMonitor]
) -> DataFrame:
    monitor = kind(Registry(spark, data_dir), new_work_folder(spark, "drift-monitor"))
    log_stream = stream_table(spark, data_dir, "prediction_logs")
    monitor.start(
        log_stream, lambda: read_table(spark, data_dir, "training_rows")
    ).awaitTermination()
    return monitor.read().drop("training_cutoff")


def _read_prediction_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_logs")


def _load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, Registry]:
    training_df = read_table(spark, data_dir, "training_rows")
    return (
        training_df,
        _read_prediction_logs(spark, data_dir),
        Registry(spark, data_dir),
    )


def _load_production_reference(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, date]:
    cutoff = Registry(spark, data_dir).production_cutoff()
    return (
        monitoring.reference_rows(read_table(spark, data_dir, "training_rows"), cutoff),
        cutoff,
    )


def _compute_production_stability(
    spark: SparkSession, data_dir: str, *group_by: str
) -> DataFrame:
    reference_df, cutoff = _load_production_reference(spark, data_dir)
    recent_df = monitoring.served_inputs(_read_prediction_logs(spark, data_dir), cutoff)
    return compute_stability(
        recent_df, deciles.compute_decile_bins(reference_df, FEATURES), group_by
    )


def _explode_bin_edges(
    spark: SparkSession, bins: list[deciles.FeatureBins]
) -> DataFrame:
    exploded_edges = posexplode("edges").alias("edge_no", "edge")
    return deciles.bins_to_dataframe(spark, bins).select(
        "feature", exploded_edges, "n_reference"
    )
