"""UTC date and time expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(value: date | datetime) -> datetime:
    """Return a timezone-aware datetime, treating dates as midnight and naive values as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return value if value.tzinfo else value.replace(tzinfo=UTC)


def timestamp_literal(value: date | datetime) -> Column:
    """Return the result of :func:`as_utc` as a timestamp literal."""
    return F.lit(as_utc(value))


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` since the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(micros(interval)))
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return floor_time(timestamp, HOUR)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / DAY.total_seconds())
    return F.date_from_unix_date(epoch_days.cast("int"))


def shift_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration, unaffected by daylight saving changes in the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_millis(microseconds: Column) -> Column:
    """Convert non-negative microseconds to milliseconds, rounding down."""
    return F.call_function("div", microseconds, F.lit(1000))
