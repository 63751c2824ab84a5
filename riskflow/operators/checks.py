"""Fail-fast input validation with descriptive error messages."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from riskflow.errors import InvalidInput


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Raise ``InvalidInput`` if ``df`` is missing any of the given columns."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise InvalidInput(f"{input_name} lacks the columns {', '.join(missing)}")
