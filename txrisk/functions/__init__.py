"""Column expressions shared by the operators (JVM-side, codegen friendly)."""

from txrisk.functions.keys import hash_unit, salted_hash
from txrisk.functions.text import clean_lower, clean_upper, missing_if_blank, strip_ws
from txrisk.functions.time import (
    utc_date,
    utc_dayofweek,
    utc_hour,
    utc_month,
)

__all__ = [
    "clean_lower",
    "clean_upper",
    "hash_unit",
    "missing_if_blank",
    "salted_hash",
    "strip_ws",
    "utc_date",
    "utc_dayofweek",
    "utc_hour",
    "utc_month",
]
