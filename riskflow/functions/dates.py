"""UTC date utilities that are independent of the session time zone."""

import logging
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, lit, pmod, trunc, unix_micros

logger = logging.getLogger(__name__)

ONE_DAY = timedelta(days=1)
_MICROS_PER_DAY = 86_400_000_000


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    days = (micros - pmod(micros, lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY
    return date_from_unix_date(days.cast("int"))


def to_utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(to_utc_date(timestamp), "month")


def start_of_day(day: date) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime.combine(day, time.min, UTC)


def start_of_day_micros(day: date) -> int:
    """Return midnight UTC on the given date in microseconds since the epoch."""
    return (day - date(1970, 1, 1)).days * _MICROS_PER_DAY


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + offset * ONE_DAY
        for offset in range((end_date - start_date).days + 1)
    ]


def month_starts(start_date: date, end_date: date) -> list[date]:
    """Return all month start dates from ``start_date`` to ``end_date``, inclusive."""
    return [day for day in date_range(start_date, end_date) if day.day == 1]


def resolve_cutoff(cutoff: date | str | None) -> date:
    """Resolve a date or ISO string to a date, defaulting to today (UTC) if missing or invalid."""
    if isinstance(cutoff, date):
        return cutoff
    try:
        return date.fromisoformat(cutoff or "")
    except ValueError:
        today = datetime.now(UTC).date()
        logger.warning("cutoff %r is not an ISO date; using today, %s", cutoff, today)
        return today
