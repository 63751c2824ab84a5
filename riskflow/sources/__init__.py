"""Readers and writers for tables, raw files, a database, the model registry and logs."""
