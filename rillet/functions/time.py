"""Event-time helpers.  All rendering is in UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
# The last epoch millisecond that a timestamp, in 64-bit microseconds, can hold.
MAX_MILLIS = (2**63 - 1) // 1000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_time(ms: Column | str) -> Column:
    """Epoch milliseconds as an event-time timestamp."""
    return F.timestamp_millis(_col(ms))


def floor_millis(ms: Column | str, size_ms: int, offset_ms: int = 0) -> Column:
    """Start (epoch ms) of the ``size_ms`` bucket holding ``ms``, buckets shifted by ``offset_ms``."""
    m = _col(ms)
    return F.floor((m - F.lit(offset_ms)) / F.lit(size_ms)).cast("long") * F.lit(size_ms) + F.lit(offset_ms)


def time_to_millis(ts: Column | str) -> Column:
    return F.unix_millis(_col(ts))


def time_to_micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def floor_time(ts: Column | str, size_seconds: int, offset_seconds: int = 0) -> Column:
    """Round a timestamp down to a multiple of ``size_seconds`` from the epoch (plus offset)."""
    us = F.unix_micros(_col(ts))
    size = size_seconds * 1_000_000
    off = offset_seconds * 1_000_000
    return F.timestamp_micros(F.floor((us - F.lit(off)) / F.lit(size)).cast("long") * F.lit(size) + F.lit(off))


def utc_clock(ms: Column | str) -> Column:
    """``HH:mm:ss`` (24-hour, zero-padded) of an epoch-millisecond time, in UTC."""
    m = _col(ms)
    sec_of_day = F.pmod(F.floor(m / F.lit(1000)).cast("long"), F.lit(86_400))
    return F.format_string("%02d:%02d:%02d",
                           (sec_of_day / 3600).cast("int"),
                           ((sec_of_day % 3600) / 60).cast("int"),
                           (sec_of_day % 60).cast("int"))


def utc_date_string(ms: Column | str, pattern: str) -> Column:
    """Format the UTC calendar date of an epoch-millisecond time, e.g. ``yy-MM-dd``."""
    days = F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_format(F.date_from_unix_date(days), pattern)


def utc_hhmm(ms: Column | str) -> Column:
    """``HHmm`` of an epoch-millisecond time, in UTC."""
    m = _col(ms)
    min_of_day = F.pmod(F.floor(m / F.lit(60_000)).cast("long"), F.lit(1440))
    return F.format_string("%02d%02d", (min_of_day / 60).cast("int"), (min_of_day % 60).cast("int"))


def digits_to_long(s: Column | str) -> Column:
    """A string of decimal digits (no sign, no spaces) as a long; anything else gives null."""
    c = _col(s)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("long"))


def signed_integer(s: Column | str, type_name: str = "long") -> Column:
    """A base-10 integer with an optional sign, within the type's range; else null."""
    c = _col(s)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast(type_name))
