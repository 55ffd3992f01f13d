"""Normalisation of free-text codes (country, device type, category)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_if_blank(c: str | Column) -> Column:
    """Null when the value is null or empty."""
    c = _col(c)
    return F.when(F.length(c) > 0, c)


def clean_upper(c: str | Column) -> Column:
    """Trimmed, upper-cased code; null when null or empty (country codes)."""
    return missing_if_blank(F.upper(F.trim(_col(c))))


def clean_lower(c: str | Column) -> Column:
    """Trimmed, lower-cased code; null when null or empty (device types, categories)."""
    return missing_if_blank(F.lower(F.trim(_col(c))))


def strip_ws(c: str | Column) -> Column:
    """Removes surrounding white space of any kind (spaces, tabs, line ends)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")
