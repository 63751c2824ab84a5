"""Helpers to store large intermediate results in shared storage and size-check small ones.

No result is stored only on an executor, so jobs tolerate executor loss.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from statistics import median_low
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskflow.errors import InvalidInput, SizeLimitExceeded
from riskflow.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_VALUES = 2_000_000

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks share one disk and one JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_storage_memory_bytes(spark: SparkSession) -> int:
    """Estimate the total storage memory available for caching across all executors.

    On a cluster, Spark lists the driver among the executors even though it runs no tasks.
    """
    executor_infos = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    sizes = [info.totalOnHeapStorageMemory() for info in executor_infos] or [0]
    return median_low(sizes) * max(len(sizes) - 1, 1)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, making it the checkpoint directory if unset.

    The folder must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise InvalidInput(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="riskflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/riskflow/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``. Spark can clean up the checkpoint once it is unreferenced."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder for the tables this thread stages, and delete it on exit.

    Results must be collected or written elsewhere within the block. Blocks may be nested.
    """
    folder = new_work_folder(spark, "scratch")
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    reset_token = _scratch_folder.set(folder)
    try:
        yield folder
    finally:
        _scratch_folder.reset(reset_token)
        file_system.delete(hadoop_path, True)


def stage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, for cheap counts and column-pruned scans.

    The table is deleted when the enclosing ``scratch_space`` exits. Without one, it is retained.
    """
    return _write_and_reread(rows, _new_staging_folder(rows.sparkSession))


def stage_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``job`` and delete the intermediate tables it staged."""
    folder = _new_staging_folder(spark)
    with scratch_space(spark):
        return _write_and_reread(job(), folder)


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising an error if it exceeds ``max_rows``."""
    collected = rows.take(max_rows + 1)
    if len(collected) > max_rows:
        raise SizeLimitExceeded(f"expected at most {max_rows} {description}")
    return collected


def broadcast_if_small(rows: DataFrame, value_count: int) -> DataFrame:
    """Hint a broadcast join if ``value_count`` is within the limit, otherwise a sort-merge join."""
    return (
        broadcast(rows) if value_count <= MAX_BROADCAST_VALUES else rows.hint("merge")
    )


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from records. Missing fields are null and extra fields are ignored.

    Converting through Arrow produces a local relation, which Spark reads without Python workers.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)


def _new_staging_folder(spark: SparkSession) -> str:
    scratch = _scratch_folder.get()
    return (
        f"{scratch}/{uuid.uuid4().hex}" if scratch else new_work_folder(spark, "staged")
    )


def _write_and_reread(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
