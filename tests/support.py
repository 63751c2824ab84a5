"""Helpers for building test inputs and comparing results."""

from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskflow.schemas import TABLES


def collect_records(df):
    """Collect a DataFrame as a list of dictionaries, preserving timestamp time zones."""
    return df.toArrow().to_pylist()


def query_duckdb(data_dir, sql):
    """Run SQL over the Parquet tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def read_table_records(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def get_column_values(rows, column_name):
    return [row[column_name] for row in rows]


def append_parquet_file(data_dir, table_name, rows):
    """Append one Parquet file to a table to simulate an upstream delivery."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLES[table_name]))
    file_name = f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / file_name)


def fail_once(monkeypatch, target, name, should_fail=lambda *args: True):
    """Patch a function to raise on its first matching call, simulating an interrupted job."""
    original = getattr(target, name)

    def inject_failure(*args):
        if not should_fail(*args):
            return original(*args)
        monkeypatch.setattr(target, name, original)
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(target, name, inject_failure)


def simulate_uncommitted_write(writer, table_dir):
    """Write the temporary files left by a job killed between task completion and job commit."""
    writer.parquet(f"{table_dir}/_temporary/0/task_202601010000000000_0001_m_000000")


def assert_same_rows(actual, expected):
    """Assert that records match, ignoring row order and comparing floats with a tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order), strict=True
    ):
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx_if_float(value) for name, value in expected_row.items()
            }


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame's column names, types and rows match the DuckDB query result."""
    actual = df.toArrow()
    expected = query_duckdb(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _get_column_types(table):
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def _order(record):
    values = [record[name] for name in sorted(record)]
    exact_values = [
        str(value) for value in values if not isinstance(value, float | datetime)
    ]
    return exact_values, [value for value in values if isinstance(value, float)]


def list_work_folders(spark):
    """Return riskflow's working directories under the session's checkpoint directory."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("riskflow/*"))
