"""Read and write the three raw CSV exports: train applications, test applications, test labels."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StringType

from riskflow import schemas
from riskflow.functions.cells import is_missing
from riskflow.operators.ordering import with_ordinal
from riskflow.sources.tables import read_table
from riskflow.workspace import stage

# Standard CSV: a header row, with quotes escaped by doubling. Without charToEscapeQuoteEscaping,
# Spark's parser treats NUL as a second escape character and drops it.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_RECORDS_PER_FILE = 250_000

_TABLE_NAMES = ("applications_train", "applications_test", "application_labels")


class RawApplications(NamedTuple):
    """The three raw datasets. Train rows include their label; test labels are in ``labels``."""

    train: DataFrame
    test: DataFrame
    labels: DataFrame


class CsvLayout(NamedTuple):
    """Format options for a CSV export.

    If ``numbered`` is false, the file has no ``line_no`` and its label column is named ``Default``.
    If ``line_breaks`` is true, values may span lines, so each file is read by a single task
    instead of being split across tasks.
    """

    numbered: bool = True
    line_breaks: bool = True


def read_csv(
    spark: SparkSession, path: str, schema: str, layout: CsvLayout = CsvLayout()
) -> DataFrame:
    """Read a CSV file or directory, nulling missing-value markers and preserving all other text.

    Fails if a record or the header (ignoring case) does not match the schema. Unnumbered records
    are assigned a ``line_no`` ordered by file name, then by position within the file.
    """
    if layout.numbered:
        return _read_csv_with_nulls(spark, path, schema, layout)
    export_schema = schema.removeprefix("line_no bigint, ").replace(
        "defaulted", "`default`"
    )
    df = _read_csv_with_nulls(spark, path, export_schema, layout).withColumnRenamed(
        "default", "defaulted"
    )
    order_columns = {
        "file": input_file_name(),
        "block": input_file_block_start(),
        "place": monotonically_increasing_id(),
    }
    numbered_df = with_ordinal(
        stage(df.withColumns(order_columns)), "line_no", list(order_columns)
    )
    return numbered_df.select("line_no", *df.columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files that round-trip exactly through ``read_csv``."""
    df.write.options(
        **_CSV_OPTIONS,
        **_PRESERVE_WHITESPACE_OPTIONS,
        maxRecordsPerFile=_RECORDS_PER_FILE,
    ).csv(path)


def read_raw_files(
    spark: SparkSession, source_dir: str, layout: CsvLayout = CsvLayout()
) -> RawApplications:
    """Read ``applications_train.csv``, ``applications_test.csv``, ``application_labels.csv``."""
    return RawApplications._make(
        read_csv(spark, f"{source_dir}/{name}.csv", schemas.TABLES[name], layout)
        for name in _TABLE_NAMES
    )


def write_raw_files(raw: RawApplications, source_dir: str) -> None:
    """Export applications in the layout that ``read_raw_files`` expects."""
    for name, df in zip(_TABLE_NAMES, raw, strict=True):
        write_csv(df, f"{source_dir}/{name}.csv")


def read_raw_tables(spark: SparkSession, data_dir: str) -> RawApplications:
    """Read the raw datasets from Parquet tables that preserve the original CSV text."""
    return RawApplications(
        *[read_table(spark, data_dir, name) for name in _TABLE_NAMES]
    )


def _read_csv_with_nulls(
    spark: SparkSession, path: str, schema: str, layout: CsvLayout
) -> DataFrame:
    df = (
        spark.read.schema(schema)
        .options(
            **_CSV_OPTIONS, **_PRESERVE_WHITESPACE_OPTIONS, multiLine=layout.line_breaks
        )
        .options(enforceSchema=False, columnPruning=False, mode="FAILFAST")
        .csv(path)
    )
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: when(~is_missing(name), col(name)) for name in string_columns}
    )
