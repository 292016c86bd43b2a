"""Arithmetic on epoch milliseconds.

Timestamps come from device clocks and may be any 64-bit value. These functions never overflow on such values or depend
on the session time zone, so a message with an extreme timestamp cannot fail a job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    try_subtract,
    unix_millis,
    when,
)
from pyspark.sql.types import IntegralType, TimestampNTZType, TimestampType

from clicktide.functions.columns import as_column

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

EARLIEST_MS = -(2**63)
LATEST_MS = 2**63 - 1


def clamp(value: Column | str, low: int, high: int) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    value = as_column(value)
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def saturating_add(time_ms: Column | str, delta_ms: Column | int) -> Column:
    """Return ``time_ms + delta_ms`` for a non-negative ``delta_ms``, clamped to the 64-bit maximum."""
    time_ms = as_column(time_ms).cast("bigint")
    return when(time_ms > LATEST_MS - delta_ms, LATEST_MS).otherwise(time_ms + delta_ms)


def saturating_subtract(time_ms: Column | str, delta_ms: Column | int) -> Column:
    """Return ``time_ms - delta_ms`` for a non-negative ``delta_ms``, clamped to the 64-bit minimum."""
    time_ms = as_column(time_ms).cast("bigint")
    return when(time_ms < EARLIEST_MS + delta_ms, EARLIEST_MS).otherwise(
        time_ms - delta_ms
    )


def elapsed(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start``, clamped to the 64-bit range."""
    start, end = as_column(start), as_column(end)
    return coalesce(
        try_subtract(end, start),
        when(end > start, LATEST_MS).when(end < start, EARLIEST_MS),
    )


@dataclass(frozen=True)
class TumblingWindow:
    """Tumbling windows ``[start, end)`` with boundaries at multiples of ``size_ms`` plus ``offset_ms``."""

    size_ms: int
    offset_ms: int = 0

    def __post_init__(self) -> None:
        if self.size_ms <= 0:
            raise ValueError(f"A window needs a positive length, not {self.size_ms} ms")

    def end(self, time_ms: Column | str) -> Column:
        """Return the exclusive end of the window containing ``time_ms``."""
        ms_since_start = pmod(
            pmod(as_column(time_ms), self.size_ms) - self.offset_ms % self.size_ms,
            self.size_ms,
        )
        return saturating_add(time_ms, self.size_ms - ms_since_start)


HOURS = TumblingWindow(HOUR_MS)
DAYS = TumblingWindow(DAY_MS)


def local_day_window(utc_offset_hours: float) -> TumblingWindow:
    """Return a calendar-day window for a time zone a fixed number of hours ahead of UTC."""
    return TumblingWindow(DAY_MS, -int(utc_offset_hours * HOUR_MS))


def utc_date(time_ms: Column | str) -> Column:
    """Return the UTC date of ``time_ms``, or null if it is outside the supported date range."""
    return date_from_unix_date(floor_div(time_ms, DAY_MS).try_cast("int"))


def partition_day(time_ms: Column | str) -> Column:
    """Return the partition key as UTC days since the epoch, because the date type cannot represent every timestamp."""
    return floor_div(time_ms, DAY_MS)


def to_epoch_ms(df: DataFrame, column: str) -> Column:
    """Convert a timestamp or integer column to whole epoch milliseconds. TIMESTAMP_NTZ values are treated as UTC."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, TimestampType):
        return unix_millis(column)
    if isinstance(data_type, TimestampNTZType):
        seconds = (col(column) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
            "decimal(20, 6)"
        )
        return floor(seconds * SECOND_MS).cast("bigint")
    if isinstance(data_type, IntegralType):
        return col(column).cast("bigint")
    raise TypeError(
        f"Column {column} holds {data_type.simpleString()}, not timestamps or epoch milliseconds"
    )
