"""Date and timestamp helpers. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.names import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal, which Spark can push down to Parquet and databases."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def truncate_to_day(value: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(value).cast("date")


def truncate_to_month(value: ColumnOrName) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(truncate_to_day(value), "month")


def as_timestamp(value: ColumnOrName) -> Column:
    """Cast a date or timestamp to ``timestamp_ntz``. Dates map to midnight."""
    return as_column(value).cast("timestamp_ntz")


def date_key_of(day: date) -> int:
    """Return the date dimension key (yyyyMMdd) for a date."""
    return day.year * 10000 + day.month * 100 + day.day


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def epoch_micros(value: ColumnOrName) -> Column:
    """Return the wall-clock microseconds since 1970-01-01, with no time zone conversion."""
    return (seconds_between(timestamp_literal(EPOCH), value) * 1_000_000).cast("long")
