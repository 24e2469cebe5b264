"""Time columns: epoch conversions and epoch-aligned window arithmetic.

Window arithmetic is done on whole microseconds so that window bounds are
exact and never depend on the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"ms": 1_000, "s": 1_000_000}

_UNITS = {
    "ms": 1_000,
    "millisecond": 1_000,
    "milliseconds": 1_000,
    "s": 1_000_000,
    "sec": 1_000_000,
    "second": 1_000_000,
    "seconds": 1_000_000,
    "min": 60_000_000,
    "minute": 60_000_000,
    "minutes": 60_000_000,
    "h": 3_600_000_000,
    "hour": 3_600_000_000,
    "hours": 3_600_000_000,
    "day": 86_400_000_000,
    "days": 86_400_000_000,
}


def duration_micros(duration: str | int) -> int:
    """'1 hour', '5 minutes', '900 s' -> microseconds. An int is taken as seconds."""
    if isinstance(duration, int):
        return duration * 1_000_000
    m = re.fullmatch(r"\s*(-?\d+)\s*([a-zA-Z]+)\s*", duration)
    if not m or m.group(2).lower() not in _UNITS:
        raise ValueError(f"cannot read duration {duration!r}")
    return int(m.group(1)) * _UNITS[m.group(2).lower()]


def epoch_to_ts(col: Column | str, unit: str = "s") -> Column:
    """Epoch seconds or milliseconds to a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_seconds(c) if unit == "s" else F.timestamp_millis(c)


def ts_micros(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c)


def utc_text(ts: Column, fmt: str) -> Column:
    """A timestamp written as UTC wall-clock text, whatever the session time zone."""
    zone = F.current_timezone()
    return F.date_format(F.to_utc_timestamp(ts, zone), fmt)


def utc_date(epoch_seconds: Column, offset_seconds: int = 0) -> Column:
    """The calendar date of an epoch-seconds time at a fixed UTC offset (no session zone)."""
    days = F.floor((epoch_seconds + F.lit(offset_seconds)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def bucket_of(ts: Column | str, size_micros: int) -> Column:
    """Index of the epoch-aligned bucket of ``size_micros`` holding ``ts``."""
    x = ts_micros(ts)
    return ((x - F.pmod(x, F.lit(size_micros))) / F.lit(size_micros)).cast("long")


def bucket_start(bucket: Column, size_micros: int) -> Column:
    return F.timestamp_micros(bucket * F.lit(size_micros))


def bucket_end(bucket: Column, size_micros: int) -> Column:
    return F.timestamp_micros((bucket + 1) * F.lit(size_micros))
