"""UTC time arithmetic.

Spark's calendar functions depend on the session time zone. These helpers use epoch microseconds
instead, so window, hour and day boundaries are the same in every session.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
WINDOW = timedelta(minutes=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are ambiguous and raise `ValueError`."""
    if dt.utcoffset() is None:
        raise ValueError(f"{dt} has no time zone")
    return timestamp_micros(lit(micros(dt - EPOCH)))


def floor_datetime(dt: datetime, width: timedelta) -> datetime:
    """Floor a Python datetime to the start of its epoch-aligned period."""
    return EPOCH + (dt - EPOCH) // width * width


def floor_timestamp(at: Column | str, width: timedelta) -> Column:
    """Floor `at` to the start of its epoch-aligned period. Timestamps before 1970 also round down."""
    epoch_micros = unix_micros(at)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(micros(width))))


def period_index(at: Column | str, width: timedelta) -> Column:
    """Return the index of the period containing `at`, where period 0 starts at the epoch."""
    return call_function(
        "div", unix_micros(floor_timestamp(at, width)), lit(micros(width))
    )


def period_start(index: Column, width: timedelta) -> Column:
    """Return the start timestamp of the period at `index`. Inverse of `period_index`."""
    return timestamp_micros(index.cast("bigint") * micros(width))


def shift_timestamp(at: Column | str, duration: timedelta) -> Column:
    """Shift `at` by an exact duration, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(at) + micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference `end - start` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference `end - start` in fractional seconds."""
    return micros_between(start, end) / micros(SECOND)


def window_start(at: Column | str = "timestamp", width: timedelta = WINDOW) -> Column:
    """Return the start of the metric window containing `at`, aliased as `window_start`."""
    return floor_timestamp(at, width).alias("window_start")


def hour_start(at: Column | str = "timestamp") -> Column:
    """Truncate `at` to the UTC hour, aliased as `hour_start`."""
    return floor_timestamp(at, HOUR).alias("hour_start")


def utc_day(at: Column | str = "timestamp") -> Column:
    """Return the UTC date of `at`, aliased as `day`."""
    return date_from_unix_date(period_index(at, DAY).cast("int")).alias("day")


def hour_of_day(at: Column | str = "timestamp") -> Column:
    """Return the UTC hour of `at` (0-23), aliased as `hour_of_day`."""
    return pmod(period_index(at, HOUR), lit(24)).cast("int").alias("hour_of_day")


def day_label(at: Column | str) -> Column:
    """Format the UTC date as a string such as `2024-02-29`."""
    return utc_day(at).cast("string")


def hour_label(at: Column | str) -> Column:
    """Format the UTC hour as a path-safe string that sorts chronologically, such as `2024-02-29T07`."""
    return concat(day_label(at), lit("T"), lpad(hour_of_day(at).cast("string"), 2, "0"))


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a `timestamp_ntz` to a timestamp, interpreting it as UTC."""
    since_epoch = timestamp_ntz - lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return timestamp_seconds(since_epoch.cast("decimal(18,6)"))
