"""Batch readers, streaming readers and date filters for the standard Parquet tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType

from riskflow.errors import UnusableTrainingData
from riskflow.functions.dates import start_of_day, resolve_cutoff
from riskflow.schemas import TABLES
from riskflow.sources import files

# Split a large backlog into micro-batches so a restart only reprocesses the in-flight batch.
MAX_BATCH_BYTES = 256 * 2**30


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its declared schema from ``schemas.TABLES``."""
    return spark.read.schema(TABLES[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training table with all stored columns, including any added features."""
    return spark.read.parquet(get_table_path(data_dir, "training_rows"))


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each standard table found in ``data_dir`` as a temp view of the same name."""
    for table_name in TABLES:
        if files.exists(spark, get_table_path(data_dir, table_name)):
            read_table(spark, data_dir, table_name).createOrReplaceTempView(table_name)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table declared in ``schemas.TABLES`` as a stream."""
    return stream_files(spark, get_table_path(data_dir, table_name), TABLES[table_name])


def stream_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a path."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    # The file stream source requires a directory or a glob, so pass a single file as a glob.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
    )


def between(
    df: DataFrame, column: str, since: date | None = None, until: date | None = None
) -> DataFrame:
    """Filter rows to an inclusive range. Both bounds are optional.

    For a timestamp column, a date bound means midnight UTC. Filters are pushed down to the scan.
    """

    def coerce_bound(bound: date) -> date:
        is_date_column = isinstance(df.schema[column].dataType, DateType)
        if isinstance(bound, datetime):
            return bound.date() if is_date_column else bound
        return bound if is_date_column else start_of_day(bound)

    if since is not None:
        df = df.filter(col(column) >= coerce_bound(since))
    if until is not None:
        df = df.filter(col(column) <= coerce_bound(until))
    return df


def rows_before(training_df: DataFrame, cutoff: date | str | None) -> DataFrame:
    """Return rows dated strictly before the cutoff (default: today). Raise if there are none."""
    cutoff_date = resolve_cutoff(cutoff)
    filtered_df = training_df.filter(col("loan_date") < cutoff_date)
    if filtered_df.isEmpty():
        raise UnusableTrainingData(f"no training row is dated before {cutoff_date}")
    return filtered_df
