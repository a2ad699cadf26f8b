"""Time boundaries in UTC by epoch arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_floor(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long UTC interval holding ``ts`` (aligned to the epoch)."""
    us = F.unix_micros(ts)
    step = F.lit(int(seconds) * 1_000_000).cast("long")
    return F.timestamp_micros(us - F.pmod(us, step))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def calendar_millis(ms: Column) -> Column:
    """Epoch milliseconds within the years 1 to 9999, null for all others."""
    return F.when(ms.between(-62_135_596_800_000, 253_402_300_799_999), ms)


def time_of_millis(ms: str | Column) -> Column:
    """Epoch milliseconds as a timestamp; null for a number that is no time of the years 1 to 9999."""
    return F.timestamp_millis(calendar_millis(F.col(ms) if isinstance(ms, str) else ms))
