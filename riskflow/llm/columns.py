"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    sha2,
    transform,
    translate,
    unhex,
)

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"


def normalize_text(column: str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def sha256_digest(value: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a value, for use as a join key."""
    return unhex(sha2(value, 256))


def cast_to_long(column: str) -> Column:
    """Cast an ID column to a 64-bit integer, preserving its name."""
    return col(column).cast("long").alias(column)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def url_host(column: str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return translate(_extract_url_part(column, 1), ascii_uppercase, ascii_lowercase)


def url_path(column: str) -> Column:
    """Extract the path, up to ``?`` or ``#``. Like the host, it is empty if ``://`` is missing."""
    return _extract_url_part(column, 2)


def url_query(column: str) -> Column:
    """Extract the query string, including the leading ``?``, up to ``#``."""
    return _extract_url_part(column, 3)


def _extract_url_part(column: str, group: int) -> Column:
    return regexp_extract(normalize_text(column), _HOST_PATH_QUERY, group)
