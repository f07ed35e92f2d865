"""UTC time bucketing using epoch arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_S = 3600
DAY_S = 24 * HOUR_S
SECOND_US = 1_000_000


def floor_to_multiple(value: Column, step: int | Column) -> Column:
    """Round ``value`` toward negative infinity to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Floor-divide ``value`` by ``divisor`` without casting to double."""
    return F.call_function("div", floor_to_multiple(value, divisor), F.lit(divisor))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour and return it as epoch seconds."""
    return floor_to_multiple(F.unix_seconds(timestamp), HOUR_S)


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(floor_div(epoch_seconds, DAY_S).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_to_micros(seconds: Column) -> Column:
    """Convert seconds to microseconds, casting to bigint first to avoid overflow."""
    return seconds.cast("bigint") * SECOND_US
