"""Date and time arithmetic in UTC, independent of the session and system time zones."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    struct,
    timestamp_micros,
    timestamp_seconds,
    to_csv,
    trunc,
    try_add,
    try_multiply,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import DataType, TimestampType

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime.

    Timestamps are collected as microseconds to avoid PySpark's conversion to local time.
    """
    return EPOCH + micros * MICROSECOND


def to_utc_instant(value: Column, data_type: DataType) -> Column:
    """Convert a date or timestamp to ``TimestampType``, assuming UTC if it has no time zone."""
    if isinstance(data_type, TimestampType):
        return value
    return concat(value.cast("timestamp_ntz").cast("string"), lit("Z")).cast(
        "timestamp"
    )


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the timestamp's bucket index since the epoch. ``width`` must be whole seconds."""
    return floor(unix_seconds(timestamp) / width.total_seconds())


def utc_hour(timestamp: Column | str) -> Column:
    return timestamp_seconds(time_bucket(timestamp, HOUR) * HOUR.seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_date(timestamp), "month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the duration from ``start`` to ``end`` as a fractional number of units."""
    return micros_between(start, end) / (unit // MICROSECOND)


def shift(
    timestamp: Column | str, days: Column | int = 0, hours: Column | int = 0
) -> Column:
    """Add 24-hour days and hours. Return null if the result is outside the years 1 to 9999."""
    total_hours = lit(days).cast("long") * 24 + hours
    micros = try_add(
        unix_micros(timestamp), try_multiply(total_hours, lit(HOUR // MICROSECOND))
    )
    min_micros, max_micros = (
        to_micros(limit.replace(tzinfo=UTC)) for limit in (datetime.min, datetime.max)
    )
    return when(micros.between(min_micros, max_micros), timestamp_micros(micros))


def batch_label(table_name: Column, ingested_at: Column | str) -> Column:
    """Return a human-readable batch label, such as ``orders_20250701_000000``."""
    # Unlike date_format, the CSV encoder takes the time zone as an argument.
    formatted_time = to_csv(
        struct(ingested_at), {"timestampFormat": "yyyyMMdd_HHmmss", "timeZone": "UTC"}
    )
    return concat_ws("_", table_name, formatted_time)
