"""Named queries: functions that take ``(spark, data_dir)`` and read the standard tables in ``data_dir``.

Queries never modify ``data_dir``. Any output is written to a new folder under the shared folder.
Each ``*_sql`` module defines the expected results of its query module in DuckDB SQL, for testing.
"""
