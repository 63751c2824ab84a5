"""Tests for sinks, the log archive, the database and the shared folder."""

from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql.functions import col, expr

from riskflow import workspace
from riskflow.errors import InvalidInput, SizeLimitExceeded
from riskflow.functions.dates import to_utc_date
from riskflow.sources import sinks
from riskflow.sources.prediction_log import LogArchive
from riskflow.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    simulate_uncommitted_write,
    get_physical_plan,
    collect_records,
)


@pytest.fixture
def log(spark, awkward_dir):
    """Return ten days of prediction logs, skewed so that one day holds most of the rows."""
    start = datetime(2025, 11, 20, tzinfo=UTC)
    end = datetime(2025, 11, 30, tzinfo=UTC)
    df = read_table(spark, awkward_dir, "prediction_logs")
    return df.filter(col("logged_at").between(start, end))


@pytest.fixture
def archive(spark, tmp_path):
    return LogArchive(spark, str(tmp_path / "archive"))


def test_append_deduplicates_across_overlapping_batches(archive, log):
    for batch_filter in (
        "log_id % 3 = 0",
        "log_id % 2 = 0",
        "false",
        "true",
        "log_id % 3 = 0",
    ):
        archive.append(log.filter(batch_filter))
    assert_same_rows(
        collect_records(archive.read().drop("log_date")), collect_records(log)
    )


def test_append_deduplicates_within_batch(archive, log):
    archive.append(log.union(log))
    assert archive.read().count() == log.count()


def test_key_lookup_file_count_stays_bounded_as_batches_accumulate(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "MAX_UNINDEXED_FILES", 3)
    table = sinks.KeyedTable(
        spark, f"{tmp_path}/a table", "no bigint, day date", "no", ("day",)
    )
    add_to_index = sinks.KeyedTable._add_to_index

    def get_partition_date(key):
        return date(2026, 1, 1 + key // 10)

    def append_batch(*keys):
        rows = [{"no": key, "day": get_partition_date(key)} for key in keys]
        table.append(
            sinks.unseen(
                workspace.create_local_dataframe(spark, rows, table.schema), table
            )
        )

    def fail_after_partial_indexing(self, paths):
        add_to_index(self, paths[::2])
        raise RuntimeError("stopped by the test")

    file_counts = []
    for key in range(23):
        append_batch(key)
        keys_df = table.keys_within(
            [Row(partition=get_partition_date(key), lowest=0, highest=99)]
        )
        file_counts.append(len(keys_df.inputFiles()))
    assert file_counts[:10] == file_counts[10:20] and max(file_counts) <= 4

    append_batch(23)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(sinks.KeyedTable, "_add_to_index", fail_after_partial_indexing)
        append_batch(24)
    append_batch(*range(26))
    assert sorted(row.no for row in table.read().collect()) == list(range(26))


def test_append_does_not_publish_earlier_uncommitted_files(archive, log, tmp_path):
    dated_df = log.withColumn("log_date", to_utc_date("logged_at"))
    simulate_uncommitted_write(
        dated_df.write.partitionBy("log_date"), tmp_path / "archive"
    )
    archive.append(log)
    assert archive.read().count() == log.count()


def test_skewed_date_partition_is_written_by_multiple_tasks(
    archive, log, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "MAX_ROWS_PER_WRITER", 200)
    archive.append(log)
    files = {
        path.name: list(path.glob("*.parquet"))
        for path in (tmp_path / "archive").glob("log*")
    }
    rows_per_file = [
        pq.read_metadata(file).num_rows for file in files.pop("log_date=2025-11-25")
    ]
    assert len(rows_per_file) > 5 and max(rows_per_file) < 260
    assert sum(map(len, files.values())) <= len(files) + 2


def test_date_range_read_prunes_partitions(archive, log, tmp_path):
    archive.append(log)
    (out_of_range_file,) = (tmp_path / "archive" / "log_date=2025-11-21").glob(
        "*.parquet"
    )
    out_of_range_file.write_text(
        "made-up damage, which only a read of this day would notice"
    )
    start = datetime(2025, 11, 25, tzinfo=UTC)
    end = datetime(2025, 11, 27, tzinfo=UTC)
    result_df = archive.read(start.date(), end.date()).drop("log_date")
    assert_same_rows(
        collect_records(result_df),
        collect_records(log.filter(col("logged_at").between(start, end))),
    )


def test_append_rejects_entire_batch_with_null_in_required_column(archive, log):
    with pytest.raises(InvalidInput, match="endpoint"):
        archive.append(
            log.withColumn("endpoint", expr("IF(log_id % 50 = 0, NULL, endpoint)"))
        )
    assert archive.read().isEmpty()


@pytest.mark.parametrize("name", ["notes.txt", ".settings", "log_date=2026-01-01"])
def test_replace_table_rejects_path_with_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("keep me")
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(InvalidInput, match="refusing"):
            sinks.replace_table(spark.range(1), str(path))
    assert (tmp_path / name).read_text() == "keep me"


def test_replace_table_rejects_overwriting_its_own_source(spark, tmp_path):
    stored_df = sinks.replace_table(spark.range(5), str(tmp_path))
    with pytest.raises(InvalidInput, match="read from it"):
        sinks.replace_table(stored_df.filter("id > 1"), str(tmp_path))
    assert stored_df.count() == 5


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert workspace.new_work_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(InvalidInput):
        workspace.get_shared_folder(spark)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(workspace.collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(SizeLimitExceeded):
        workspace.collect_bounded(spark.range(6), 5, "rows")


def test_join_side_is_broadcast_only_within_size_limit(spark):
    def get_join_plan(value_count):
        right_df = workspace.broadcast_if_small(spark.range(10), value_count)
        return get_physical_plan(spark.range(100).join(right_df, "id"))

    assert "BroadcastHashJoin" in get_join_plan(workspace.MAX_BROADCAST_VALUES)
    assert "Broadcast" not in get_join_plan(workspace.MAX_BROADCAST_VALUES + 1)
