"""Timestamp column expressions.

Every expression here is a built-in Spark expression, so it stays inside
whole-stage code generation. Epoch values are floored (not truncated toward
zero), which matters only for instants before 1970.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MILLI = 1_000

# Units accepted wherever a precision is chosen: seconds or milliseconds.
PRECISIONS = ("s", "ms")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward negative infinity, exact for longs."""
    d = F.lit(divisor)
    return ((value - F.pmod(value, d)) / d).cast("long")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    return floor_div(F.unix_micros(_col(ts)), MICROS_PER_SECOND)


def epoch_millis(ts: Column | str) -> Column:
    """Whole epoch milliseconds of a timestamp, rounded down."""
    return floor_div(F.unix_micros(_col(ts)), MICROS_PER_MILLI)


def epoch_ticks(ts: Column | str, precision: str = "s") -> Column:
    """Epoch seconds (``"s"``) or milliseconds (``"ms"``), rounded down."""
    if precision == "s":
        return epoch_seconds(ts)
    if precision == "ms":
        return epoch_millis(ts)
    raise ValueError(f"precision must be one of {PRECISIONS}, got {precision!r}")


def ticks_per_second(precision: str) -> int:
    if precision not in PRECISIONS:
        raise ValueError(f"precision must be one of {PRECISIONS}, got {precision!r}")
    return 1 if precision == "s" else 1000


def from_epoch_millis(ms: Column | str) -> Column:
    """The instant of an epoch-millisecond count."""
    return F.timestamp_millis(_col(ms))


def utc_text(ts: Column | str) -> Column:
    """UTC wall-clock text ``yyyy-MM-dd HH:mm:ss``; any fraction is dropped.

    The session time zone must be UTC (see ``playlog.session``).
    """
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


def tuple_time_text(ts: Column | str) -> Column:
    """Text of a timestamp as a JVM ``Timestamp.toString`` prints it, in UTC.

    ``yyyy-MM-dd HH:mm:ss`` then ``.`` and the milliseconds without trailing
    zeros, keeping at least one digit: ``...:14.0``, ``...:14.25``.
    """
    millis = F.date_format(_col(ts), "SSS")
    frac = F.regexp_replace(millis, "0+$", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    return F.concat(utc_text(ts), F.lit("."), frac)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant (session zone UTC)."""
    return F.to_date(_col(ts))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(F.to_date(_col(ts)), "month")
