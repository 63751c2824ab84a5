"""Parse raw text fields: missing-value markers, numbers and education levels."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    create_map,
    expr,
    lit,
    lower,
    replace,
    try_element_at,
    when,
)

# Strings that data exports use for missing values, matched against the entire cell.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Days of schooling for each education level.
EDUCATION_DAYS = {
    "junior_secondary": 3285,
    "secondary": 4380,
    "graduation_dropout": 5110,
    "graduation": 5840,
    "post_grad": 6570,
}

# Spark's cast alone is too lenient: it also accepts "1.0d", "1f", "0x1p3" and "NaN".
_DECIMAL_PATTERN = (
    r"[ \t\r\n]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[ \t\r\n]*"
)
_INFINITY_PATTERN = r"[+-]?(?i:inf|infinity)"


def is_missing(column_name: str) -> Column:
    """Check whether a cell is null or exactly matches a missing-value marker."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return expr(f"`{column_name}` IS NULL OR `{column_name}` IN ({markers})")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid."""
    return _parse_double_if_matches(text, _DECIMAL_PATTERN)


def parse_numeric_cell(cell: Column) -> Column:
    """Parse a decimal or infinity literal as a double. Invalid input returns null, never NaN."""
    return _parse_double_if_matches(cell, f"{_DECIMAL_PATTERN}|{_INFINITY_PATTERN}")


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < float("inf")


def fits_int32(value: Column) -> Column:
    """Check whether a value fits in a 32-bit integer after truncation toward zero."""
    return (value > -(2.0**31) - 1) & (value < 2.0**31)


def normalize_education_level(cell: Column) -> Column:
    """Normalize an education level to its lookup key: lowercase, with underscores for spaces."""
    return replace(lower(cell), lit(" "), lit("_"))


def education_days(level: Column) -> Column:
    """Map a normalized education level to days of schooling, or null if it is unknown."""
    lookup = create_map(*map(lit, chain.from_iterable(EDUCATION_DAYS.items())))
    return try_element_at(lookup, level)


def _parse_double_if_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast("double"))
