"""Export training rows as JSON batch requests for the scorer, and read them back."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    get_json_object,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    zeroifnull,
)

from riskflow.operators.ordering import with_ordinal
from riskflow.schemas import FEATURES, build_columns_ddl
from riskflow.sources import files
from riskflow.sources.sinks import replace_table

# One above the drift check's minimum sample size, so a single batch is enough to evaluate drift.
BATCH_SIZE = 1001

_TIME_ORDER = ("loan_date", "row_id")
_BATCH_SCHEMA = (
    f"batch_no bigint, instances array<struct<{build_columns_ddl(FEATURES, 'int')}>>"
)


def write_first_batch(df: DataFrame, path: str, batch_size: int = BATCH_SIZE) -> None:
    """Write the earliest rows to a single file as a batch request body."""
    first_batch_df = df.orderBy(*_TIME_ORDER).limit(batch_size)
    body = first_batch_df.agg(to_json(struct(_collect_ordered_instances()))).first()[0]
    files.write_text(df.sparkSession, path, body)


def write_all_batches(
    df: DataFrame, output_dir: str, batch_size: int = BATCH_SIZE
) -> None:
    """Overwrite ``output_dir`` with all rows in consecutive batches, one request body per line.

    Each body also includes a ``batch_no`` field, which the scorer ignores.
    """
    numbered_df = with_ordinal(df, "ordinal", _TIME_ORDER)
    batch_no = expr(f"ordinal DIV {batch_size}").alias("batch_no")
    replace_table(
        numbered_df.groupBy(batch_no).agg(_collect_ordered_instances()),
        output_dir,
        file_format="json",
    )


def read_instances(spark: SparkSession, path: str) -> DataFrame:
    """Read exported batches as rows of ``batch_no`` (if present), ``instance_no`` and features."""
    batches_df = spark.read.schema(_BATCH_SCHEMA).option("mode", "FAILFAST").json(path)
    instances_df = batches_df.select(
        "batch_no", posexplode("instances").alias("instance_no", "one")
    )
    return instances_df.select("batch_no", "instance_no", "one.*")


def read_as_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read exported batches as batch endpoint requests, using the file mtime as ``received_at``."""
    batch_no = get_json_object("value", "$.batch_no").cast("bigint")
    return spark.read.text(path).select(
        zeroifnull(batch_no).alias("request_no"),
        col("_metadata.file_modification_time").alias("received_at"),
        lit("batch").alias("endpoint"),
        col("value").alias("body"),
    )


def _collect_ordered_instances() -> Column:
    sorted_records = sort_array(
        collect_list(struct(*_TIME_ORDER, struct(*FEATURES).alias("one")))
    )
    return sorted_records["one"].alias("instances")
