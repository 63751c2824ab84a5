"""Parquet writes that can be retried after an interruption. Assumes a single writer per table."""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, substring_index, zeroifnull
from pyspark.sql.types import StructType

from riskflow.errors import InvalidInput
from riskflow.sources import files
from riskflow.sources.tables import stream_files
from riskflow.workspace import (
    broadcast_if_small,
    collect_bounded,
    materialize,
    create_local_dataframe,
)

MIN_ROWS_PER_WRITER = 1_000
MAX_ROWS_PER_WRITER = 2_000_000
# Cost of opening a partition's output file, expressed in rows. Used to balance write tasks.
ROWS_PER_NEW_FILE = 200
MAX_PARTITIONS_PER_APPEND = 100_000
MAX_UNINDEXED_FILES = 64

# The default committer stages task output until job commit. If the job is killed, the next append
# would commit those leftover files along with its own, duplicating the rows.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

_TABLE_FILE_PATTERN = re.compile(r"\.?(part-|_SUCCESS|_temporary)")


def replace_table(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite a table with ``df`` and return a DataFrame that reads the result.

    To prevent accidental data loss, the path is rejected if it contains anything other than table
    files, or if ``df`` reads from it.
    """
    _validate_overwrite(df, path)
    df.write.save(path, file_format, mode="overwrite")
    return df.sparkSession.read.load(path, file_format, df.schema)


def replace_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Upsert into a small table by overwriting only the partitions present in ``df``."""
    num_writers = df.sparkSession.sparkContext.defaultParallelism
    writer = df.repartition(num_writers, partition).write.partitionBy(partition)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def append_one_file(df: DataFrame, path: str) -> None:
    """Atomically append a small DataFrame to a table by writing a single file."""
    df.coalesce(1).write.options(**_COMMITTER_V2_OPTIONS).parquet(path, "append")


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table with columns in schema order, or return an empty DataFrame if it is missing."""
    if not files.exists(spark, path):
        return create_local_dataframe(spark, [], schema)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .selectExpr(*StructType.fromDDL(schema).names)
    )


@dataclass(frozen=True)
class KeyedTable:
    """A partitioned, append-only table in which each key's rows are written once.

    A key must always have the same value in the first partition column. Deduplication then only
    scans the key column of a few partitions and needs no state, however late a duplicate arrives.
    All rows for a key go into one file, so an interrupted append never leaves a key partially
    written, and a retry adds only the missing keys.

    Frequent appends create many small files. These are never rewritten, because streaming readers
    would treat the rewritten files as new data. Instead, their keys are compacted into an index
    under ``_keys`` whenever a partition has more than ``MAX_UNINDEXED_FILES`` unindexed files.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    partition_by: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, self.schema)

    def stream(self) -> DataFrame:
        """Stream the table's existing and future rows. Requires at least one prior append."""
        return stream_files(self.spark, self.path, self.schema)

    def keys_within(self, key_ranges: Sequence[Row]) -> DataFrame | None:
        """Return the stored keys in the given partitions, or None if none of the partitions exist.

        Each range has a ``partition`` value and ``lowest`` and ``highest`` keys. Keys are filtered
        to the overall bounds of the ranges whose partition exists.
        """
        existing_dirs = files.list_entry_names(self.spark, self.path)
        matching_ranges = [
            (name, key_range.lowest, key_range.highest)
            for key_range in key_ranges
            if (name := f"{self.partition_by[0]}={key_range.partition}")
            in existing_dirs
        ]
        if not matching_ranges:
            return None
        partition_dirs, min_keys, max_keys = zip(*matching_ranges, strict=True)
        paths_to_index, paths_to_scan = [], []
        for paths in self._unindexed_files(partition_dirs).values():
            (
                paths_to_index if len(paths) > MAX_UNINDEXED_FILES else paths_to_scan
            ).extend(paths)
        if paths_to_index:
            self._add_to_index(paths_to_index)
        keys_df = (
            self._index(partition_dirs)
            .select(self.key)
            .union(self._scan(paths_to_scan).select(self.key))
        )
        return keys_df.filter(col(self.key).between(min(min_keys), max(max_keys)))

    def append(self, df: DataFrame) -> None:
        """Append new rows. The caller must exclude keys that are already stored (see ``unseen``).

        Partitions are mapped to consecutive offset ranges, and the total range is split evenly
        across write tasks. Small partitions share a task, while skewed partitions are spread
        across several tasks by key hash.
        """
        partition_column = self.partition_by[0]
        partition_sizes = dict(
            _collect_partition_summary(df.groupBy(partition_column).count())
        )
        if not partition_sizes:
            return
        *offsets, total_cost = accumulate(
            (n + ROWS_PER_NEW_FILE for n in partition_sizes.values()), initial=0
        )
        offsets_df = create_local_dataframe(
            self.spark,
            [
                {partition_column: value, "start": offset, "size": size}
                for (value, size), offset in zip(
                    partition_sizes.items(), offsets, strict=True
                )
            ],
            f"{partition_column} {df.schema[partition_column].dataType.simpleString()}, start long, size long",
        )
        avg_writer_cost = math.ceil(
            total_cost / self.spark.sparkContext.defaultParallelism
        )
        rows_per_writer = min(
            max(avg_writer_cost, MIN_ROWS_PER_WRITER), MAX_ROWS_PER_WRITER
        )
        writer_id = expr(
            f"int((start + pmod(xxhash64({self.key}), size)) DIV {rows_per_writer})"
        )
        (
            df.join(
                broadcast_if_small(offsets_df, 3 * len(partition_sizes)),
                partition_column,
                "left",
            )
            .repartitionById(
                math.ceil(total_cost / rows_per_writer), zeroifnull(writer_id)
            )
            .select(*self.columns)
            .sortWithinPartitions(*self.partition_by, self.key)
            .write.options(**_COMMITTER_V2_OPTIONS)
            .parquet(self.path, "append", list(self.partition_by))
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _index(self, partition_dirs: Sequence[str]) -> DataFrame:
        """Read the index: each key with its ``file``, plus one null-key marker row per file."""
        schema = StructType.fromDDL("file string").add(
            StructType.fromDDL(self.schema)[self.key]
        )
        index_dir = f"{self.path}/_keys"
        indexed_partitions = files.list_entry_names(self.spark, index_dir).intersection(
            partition_dirs
        )
        if not indexed_partitions:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{index_dir}/{name}" for name in indexed_partitions]
        )

    def _unindexed_files(self, partition_dirs: Sequence[str]) -> dict[str, list[str]]:
        """Return the paths of unindexed files in the given partitions, grouped by partition."""
        file_uris = self._scan(
            [f"{self.path}/{name}" for name in partition_dirs]
        ).inputFiles()
        markers_df = (
            self._index(partition_dirs)
            .filter(isnull(self.key))
            .select("file")
            .distinct()
        )
        indexed_files = {
            row.file
            for row in collect_bounded(markers_df, len(file_uris), "indexed files")
        }
        unindexed_files = defaultdict(list)
        for uri in file_uris:
            relative_parts = uri.split("/")[-len(self.partition_by) - 1 :]
            if "/".join(relative_parts) not in indexed_files:
                unindexed_files[relative_parts[0]].append(unquote(uri))
        return unindexed_files

    def _add_to_index(self, paths: Sequence[str]) -> None:
        """Index each data file atomically by writing its keys and marker to the same index file."""
        partition_column = self.partition_by[0]
        relative_path = substring_index(
            "_metadata.file_path", "/", -len(self.partition_by) - 1
        )
        keys_df = self._scan(paths).select(
            partition_column, relative_path.alias("file"), self.key
        )
        (
            keys_df.unionByName(
                keys_df.drop(self.key).distinct(), allowMissingColumns=True
            )
            .repartition("file")
            .sortWithinPartitions(partition_column, self.key)
            .write.options(**_COMMITTER_V2_OPTIONS)
            .parquet(f"{self.path}/_keys", "append", partition_column)
        )


def unseen(df: DataFrame, *tables: KeyedTable) -> DataFrame:
    """Return the rows whose key does not exist in any of the tables.

    The tables must share the same key and first partition column. Duplicates are detected using
    only the key column. There are usually few, so full rows are rarely shuffled, and for a small
    batch the stored keys are not shuffled either.
    """
    key = tables[0].key
    partition_column = tables[0].partition_by[0]
    existing_tables = [
        table for table in tables if files.exists(table.spark, table.path)
    ]
    if not existing_tables:
        return df
    key_ranges = _collect_partition_summary(
        df.groupBy(col(partition_column).alias("partition")).agg(
            F.min(key).alias("lowest"),
            F.max(key).alias("highest"),
            count("*").alias("size"),
        )
    )
    stored_key_dfs = [
        keys_df
        for table in existing_tables
        if (keys_df := table.keys_within(key_ranges)) is not None
    ]
    if not stored_key_dfs:
        return df
    incoming_keys_df = broadcast_if_small(
        df.select(key), sum(key_range.size for key_range in key_ranges)
    )
    duplicate_keys_df = materialize(
        reduce(DataFrame.union, stored_key_dfs).join(incoming_keys_df, key, "left_semi")
    )
    duplicate_count = duplicate_keys_df.count()
    return (
        df.join(
            broadcast_if_small(duplicate_keys_df, duplicate_count), key, "left_anti"
        )
        if duplicate_count
        else df
    )


def _collect_partition_summary(summary_df: DataFrame) -> list[Row]:
    return collect_bounded(
        summary_df, MAX_PARTITIONS_PER_APPEND, "partitions in one append"
    )


def _validate_overwrite(df: DataFrame, path: str) -> None:
    entry_names = files.list_entry_names(df.sparkSession, path)
    unexpected_entries = sorted(
        name for name in entry_names if not _TABLE_FILE_PATTERN.match(name)
    )
    if unexpected_entries or files.is_file(df.sparkSession, path):
        raise InvalidInput(
            f"refusing to replace {path}: it is not a table folder ({unexpected_entries})"
        )
    if entry_names and entry_names & {
        uri.rpartition("/")[2] for uri in df.inputFiles()
    }:
        raise InvalidInput(f"refusing to replace {path} by rows that are read from it")
