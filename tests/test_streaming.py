"""Tests for streaming queries with multi-file input, mid-stream failures and restarts."""

import random
import time
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from riskflow.plans import drift_sql, requests_sql
from riskflow.plans.shared_sql import ALIASES
from riskflow.schemas import API_REQUESTS
from riskflow.sources.sinks import KeyedTable
from riskflow.sources.tables import stream_table
from riskflow.streaming import monitors
from riskflow.streaming.scorer import start_scorer
from tests.awkward_tables import make_instance_json
from tests.support import (
    assert_matches_sql,
    append_parquet_file,
    fail_once,
    read_table_records,
)


@pytest.fixture
def bumpy_run(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a runner that streams a table out of order in three files.

    The runner injects a failure while processing the second file, then restarts the query.
    """

    def run(table_name, start_query, *failure_target):
        rows = read_table_records(awkward_dir, table_name)
        input_dir = str(tmp_path / "inbox")
        append_parquet_file(input_dir, table_name, rows[0::3])
        start_query(stream_table(spark, input_dir, table_name)).awaitTermination()
        append_parquet_file(input_dir, table_name, rows[1::3])
        fail_once(monkeypatch, *failure_target)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            start_query(stream_table(spark, input_dir, table_name)).awaitTermination()
        append_parquet_file(input_dir, table_name, rows[2::3])
        start_query(stream_table(spark, input_dir, table_name)).awaitTermination()

    return run


def make_prediction_log(request_no, received_at, **raw_values):
    rng = random.Random(request_no)
    instances = ", ".join(make_instance_json(rng, **raw_values) for _ in range(20))
    body = f'{{"instances": [{instances}]}}'
    return {
        "request_no": request_no,
        "received_at": received_at,
        "endpoint": "batch",
        "body": body,
    }


def test_running_scorer_loads_newly_promoted_version(spark, registry, store, tmp_path):
    input_dir = str(tmp_path / "inbox")
    append_parquet_file(
        input_dir, "api_requests", [make_prediction_log(1, datetime.now(UTC))]
    )
    requests_df = stream_table(spark, input_dir, "api_requests")
    query = start_scorer(requests_df, registry, store, every="100 milliseconds")
    try:
        query.processAllAvailable()
        registry.promote(registry.store_version("new", registry.load("11")))
        append_parquet_file(
            input_dir,
            "api_requests",
            [make_prediction_log(2, datetime.now(UTC), age_days=None)],
        )
        # Let any file listing started before the append finish, so that processAllAvailable()
        # waits for the next one.
        time.sleep(0.5)
        query.processAllAvailable()
    finally:
        query.stop()
    served_versions_df = (
        store.predictions.read().select("request_no", "model_version").distinct()
    )
    assert sorted(served_versions_df.collect()) == [(1, "9"), (2, "12")]


@pytest.mark.parametrize(
    "failure", [(monitors, "append_one_file"), (KeyedTable, "append")]
)
def test_request_counts_are_correct_after_late_data_and_restart(
    spark, awkward_dir, tmp_path, bumpy_run, failure
):
    monitor = monitors.RequestOutcomeCounts(spark, str(tmp_path / "monitor"))
    bumpy_run("api_requests", monitor.start, *failure)
    assert_matches_sql(monitor.read(), awkward_dir, requests_sql.DAILY_STATUS_COUNTS)


def assert_matches_recomputation(monitor, data_dir, statement, version):
    """Assert that the monitor's table matches a SQL recomputation with `version` in production."""
    cutoff = monitor.registry.cutoff_of(version)
    actual_df = (
        monitor.read().filter(f"training_cutoff = '{cutoff}'").drop("training_cutoff")
    )
    aliases_sql = f"(SELECT 'production' AS alias_name, '{version}' AS model_version)"
    assert ALIASES in statement
    assert_matches_sql(actual_df, data_dir, statement.replace(ALIASES, aliases_sql))


parametrize_drift_monitors = pytest.mark.parametrize(
    ("kind", "write", "statement"),
    [
        (monitors.DailyBinCounts, "replace_partitions", drift_sql.DAILY_BIN_COUNTS),
        (monitors.DriftStatus, "replace_table", drift_sql.FEATURE_DRIFT_STATUS),
    ],
    ids=["bin_counts", "status"],
)


@parametrize_drift_monitors
def test_restarted_drift_monitors_handle_late_data_failure_promotion_and_rollback(
    spark,
    awkward_dir,
    training_rows,
    registry,
    tmp_path,
    bumpy_run,
    kind,
    write,
    statement,
):
    monitor = kind(registry, str(tmp_path / "monitor"))
    versions = iter(["9", "11", "11", "9"])

    def promote_and_start(logs_df):
        registry.promote(next(versions))
        return monitor.start(logs_df, lambda: training_rows)

    bumpy_run("prediction_logs", promote_and_start, monitors, write)
    assert_matches_recomputation(monitor, awkward_dir, statement, "11")
    promote_and_start(
        stream_table(spark, str(tmp_path / "inbox"), "prediction_logs")
    ).awaitTermination()
    assert_matches_recomputation(monitor, awkward_dir, statement, "9")
