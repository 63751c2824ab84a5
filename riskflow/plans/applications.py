"""Queries that read, audit and clean the raw application files."""

from pyspark.sql import DataFrame, SparkSession

from riskflow import schemas
from riskflow.jobs import preparation
from riskflow.jobs.file_scoring import score_export
from riskflow.operators import cleaning
from riskflow.sources.application_files import (
    read_csv,
    read_raw_tables,
    write_csv,
    write_raw_files,
)
from riskflow.sources.registry import Registry
from riskflow.sources.tables import read_table
from riskflow.workspace import new_work_folder


def read_application_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip train applications through CSV, nulling missing-value markers and keeping other text."""
    csv_dir = new_work_folder(spark, "csv")
    write_csv(read_table(spark, data_dir, "applications_train"), csv_dir)
    return read_csv(spark, csv_dir, schemas.APPLICATIONS_TRAIN)


def combine_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the train and labelled test applications, leaving values unparsed."""
    return cleaning.label_and_union(*read_raw_tables(spark, data_dir))


def audit_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find application ids that combining the files would silently drop or duplicate."""
    return cleaning.find_label_join_anomalies(*read_raw_tables(spark, data_dir))


def coerce_numeric_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric columns of both application files; unparseable values become null."""
    train_df, test_df, _ = read_raw_tables(spark, data_dir)
    parsed_df = cleaning.coerce_numbers(
        cleaning.union_application_files(train_df, test_df)
    )
    return parsed_df.select("source_file", "line_no", *schemas.NUMERIC_COLUMNS)


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column per file: missing and invalid counts, and the range of valid values."""
    train_df, test_df, _ = read_raw_tables(spark, data_dir)
    return cleaning.profile_numeric_columns(train_df, test_df)


def map_education_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each education level spelling to days of schooling, or null if the level is unknown."""
    train_df, test_df, _ = read_raw_tables(spark, data_dir)
    return cleaning.count_education_spellings(
        cleaning.union_application_files(train_df, test_df)
    )


def quarantine_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine applications that fail validation and return the first rejection reason for each."""
    output_dir = new_work_folder(spark, "quarantine")
    quarantined_df = preparation.quarantine(
        read_raw_tables(spark, data_dir), output_dir
    )
    return quarantined_df.select(*cleaning.CANDIDATE_KEY, "id", "column_name", "reason")


def prepare_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned training table, with row ids and loan dates, from the three CSV files."""
    output_dir = new_work_folder(spark, "prepared")
    return preparation.prepare_raw_files(
        spark, _export_as_csv(spark, data_dir), output_dir
    )


def raw_files_to_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full preparation pipeline and report row count and label rate per origin and year."""
    output_dir = new_work_folder(spark, "training-table")
    report_df = preparation.build_training_table(
        spark, _export_as_csv(spark, data_dir), output_dir
    )
    return report_df.select("origin", "loan_year", "row_count", "label_rate")


def score_application_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each unlabelled application with the production model, or list its invalid features."""
    csv_dir = new_work_folder(spark, "csv")
    write_csv(read_table(spark, data_dir, "applications_test"), csv_dir)
    return score_export(
        csv_dir, Registry(spark, data_dir), new_work_folder(spark, "scores")
    )


def _export_as_csv(spark: SparkSession, data_dir: str) -> str:
    """Export the raw Parquet tables as CSV, the input format the preparation jobs expect."""
    csv_dir = new_work_folder(spark, "raw-files")
    write_raw_files(read_raw_tables(spark, data_dir), csv_dir)
    return csv_dir
