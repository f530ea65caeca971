"""Timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000

# Durations in seconds.
LINE_BATCH_SECONDS = 1
RECORD_BATCH_SECONDS = 5
MINUTE = 60
HOUR = 3_600
DAY = 86_400


def floor_div(value: Column, divisor: int) -> Column:
    """Divide 64-bit integers without precision loss, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def to_period_index(time: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing `time`, counted from the epoch."""
    return floor_div(unix_micros(time), period_seconds * MICROS_PER_SECOND)


def to_period_start(period_index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_micros(
        period_index.cast("long") * (period_seconds * MICROS_PER_SECOND)
    )


def floor_time(time: Column | str, period_seconds: int) -> Column:
    """Floor `time` to a multiple of `period_seconds`."""
    micros = unix_micros(time)
    return timestamp_micros(
        micros - pmod(micros, lit(period_seconds * MICROS_PER_SECOND))
    )


def batch_start(batch_seconds: int = RECORD_BATCH_SECONDS) -> Column:
    """Return the start of the batch interval containing a row's `arrived_at`."""
    return floor_time("arrived_at", batch_seconds).alias("batch_start")


def minute_start(time: str = "arrived_at") -> Column:
    """Truncate `time` to the minute."""
    return floor_time(time, MINUTE).alias("minute_start")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def utc_date(time: Column | str) -> Column:
    """Return the calendar date of `time` in UTC."""
    return date_from_unix_date(to_period_index(time, DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the hour of the day of `time` in UTC, from 0 to 23."""
    return pmod(to_period_index(time, HOUR), lit(24)).cast("int")
