"""Build the training table from raw application files."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskflow.errors import RiskflowError
from riskflow.operators import cleaning
from riskflow.operators.label_rates import compute_yearly_label_rates
from riskflow.operators.resampling import MockPeriod, extend_with_mock_period
from riskflow.sources.application_files import (
    CsvLayout,
    RawApplications,
    read_raw_files,
)
from riskflow.sources.request_files import write_first_batch
from riskflow.sources.sinks import replace_table
from riskflow.sources.tables import get_table_path
from riskflow.workspace import collect_bounded, stage

logger = logging.getLogger(__name__)

# The drift monitor's test batch is drawn from rows dated after this cutoff.
DRIFT_BATCH_AFTER = date(2025, 6, 1)
DRIFT_BATCH_FILE = "drift_batch.json"

_MAX_REJECTION_REASONS = 3 * len(cleaning.VALIDATED_COLUMNS) + 1
_MAX_YEARS = 1_000_000


def clean_applications(raw: RawApplications) -> DataFrame:
    """Return valid applications with row IDs and dates, and log rejection counts by reason."""
    candidates_df = cleaning.label_and_union(*raw)
    validated_df = stage(
        cleaning.select_cleaned_columns(cleaning.validate_candidates(candidates_df))
    )
    counts = dict(
        collect_bounded(
            validated_df.groupBy("fault").count(), _MAX_REJECTION_REASONS, "faults"
        )
    )
    valid_count = counts.pop(None, 0)
    logger.info("kept %d applications, dropped %d", valid_count, sum(counts.values()))
    for (column_name, reason), count in sorted(counts.items()):
        logger.info("dropped %d for %s: %s", count, column_name, reason)
    return cleaning.assign_row_ids_and_dates(
        validated_df.filter(col("fault").isNull()), valid_count
    )


def prepare_raw_files(
    spark: SparkSession, source_dir: str, path: str, layout: CsvLayout = CsvLayout()
) -> DataFrame:
    """Clean the raw files, overwrite the table at ``path`` with the result, and return it."""
    raw = read_raw_files(spark, source_dir, layout)
    return write_training_table(clean_applications(raw), path)


def quarantine(raw: RawApplications, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the rejected applications and return it."""
    validated_df = cleaning.validate_candidates(cleaning.label_and_union(*raw))
    return replace_table(cleaning.get_rejected_rows(validated_df), path)


def write_training_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a training table, log its yearly row counts and label rates, and return it.

    Rows are sorted by date within partitions (no shuffle) so date filters can skip row groups.
    """
    written_df = replace_table(df.sortWithinPartitions("loan_date", "row_id"), path)
    _log_yearly_stats(_collect_yearly_stats(written_df), path)
    return written_df


def write_and_verify(df: DataFrame, path: str) -> DataFrame:
    """Like ``write_training_table``, but raise if the table's yearly stats differ from ``df``'s."""
    expected = _collect_yearly_stats(df)
    written_df = replace_table(df.sortWithinPartitions("loan_date", "row_id"), path)
    actual = _collect_yearly_stats(written_df)
    if actual != expected:
        raise RiskflowError(f"{path} holds {actual} after loading {expected}")
    _log_yearly_stats(actual, path)
    return written_df


def select_drift_batch_rows(
    training_rows: DataFrame, cutoff_date: date = DRIFT_BATCH_AFTER
) -> DataFrame:
    """Select the rows used to build test requests for the drift monitor."""
    return training_rows.filter(col("loan_date") > cutoff_date)


def build_training_table(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    period: MockPeriod = MockPeriod(),
    layout: CsvLayout = CsvLayout(),
) -> DataFrame:
    """Clean the raw files, add the mock period, and write the table and the drift test batch.

    Returns the written table's row count and label rate by origin and year. Both outputs are
    fully overwritten, so an interrupted job is safe to rerun.
    """
    cleaned_df = stage(clean_applications(read_raw_files(spark, source_dir, layout)))
    extended_df = extend_with_mock_period(cleaned_df, period)
    written_df = write_training_table(
        extended_df, get_table_path(output_dir, "training_rows")
    )
    write_first_batch(
        select_drift_batch_rows(written_df), f"{output_dir}/{DRIFT_BATCH_FILE}"
    )
    return compute_yearly_label_rates(written_df, ["origin"])


def _collect_yearly_stats(df: DataFrame) -> list[tuple[int, float, int]]:
    return sorted(
        map(tuple, collect_bounded(compute_yearly_label_rates(df), _MAX_YEARS, "years"))
    )


def _log_yearly_stats(yearly_stats: list[tuple[int, float, int]], path: str) -> None:
    logger.info(
        "%s holds %d rows", path, sum(row_count for _, _, row_count in yearly_stats)
    )
    for year, label_rate, row_count in yearly_stats:
        logger.info("%d: %d rows, label rate %.6f", year, row_count, label_rate)
