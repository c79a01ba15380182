"""Time arithmetic on epoch milliseconds, so that results are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_millis,
    trunc,
    unix_millis,
    when,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def to_millis(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_millis(duration)} milliseconds"


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_millis(end) - unix_millis(start)


def invalid_ingest_ts_reason(allowed_lag: timedelta) -> Column:
    """Validate the producer's `ingest_ts` against `read_ts`, returning "ahead", "too_old", or null if valid."""
    lag = millis_between("ingest_ts", "read_ts")
    return when(lag < 0, "ahead").when(lag > to_millis(allowed_lag), "too_old")


def validated_ingest_ts(allowed_lag: timedelta) -> Column:
    """Return `ingest_ts` if it is in `[read_ts - allowed_lag, read_ts]`, otherwise fall back to `read_ts`."""
    return when(
        invalid_ingest_ts_reason(allowed_lag).isNull(), col("ingest_ts")
    ).otherwise(col("read_ts"))


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned period containing `timestamp`, negative before 1970."""
    return floor(unix_millis(timestamp) / to_millis(duration))


def period_start(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_millis(index * to_millis(duration))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the start date (Monday) of the UTC week containing `timestamp`."""
    return trunc(utc_day(timestamp), "week")


def minute_of_day(timestamp: Column | str, time_zone: Column | str = "UTC") -> Column:
    """Return wall-clock minutes since midnight in `time_zone`, a zone name or a column of zone names."""
    if isinstance(time_zone, Column) or time_zone != "UTC":
        timestamp = from_utc_timestamp(timestamp, time_zone)
    return pmod(period_index(timestamp, MINUTE), lit(DAY // MINUTE)).cast("int")
