"""Calendar fields of an instant, always in UTC.

They are computed from microseconds since the epoch, so the result never depends on the
session time zone of whoever runs the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_floor(ts: str | Column, unit_micros: int) -> Column:
    """Whole units of ``unit_micros`` since the epoch, rounded toward negative infinity."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(unit_micros)).cast("long")


def utc_hour(ts: str | Column) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.pmod(epoch_floor(ts, MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_dayofweek(ts: str | Column) -> Column:
    """Day of week in UTC, 1 for Sunday to 7 for Saturday (1970-01-01 was a Thursday)."""
    return (F.pmod(epoch_floor(ts, MICROS_PER_DAY) + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of the instant in UTC."""
    return F.date_from_unix_date(epoch_floor(ts, MICROS_PER_DAY).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """Month 1-12 in UTC."""
    return F.month(utc_date(ts)).cast("int")
