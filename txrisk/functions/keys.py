"""Reproducible pseudo-random draws derived from a key.

A draw depends only on the key and a seed, never on partitioning, task order or run,
which is what makes splits and samples repeatable on any cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_BITS = 53


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def salted_hash(key: str | Column, seed: int) -> Column:
    """64-bit xxHash of the key salted with the seed."""
    return F.xxhash64(F.lit(int(seed)), _col(key))


def hash_unit(key: str | Column, seed: int) -> Column:
    """A uniform number in [0, 1) for each key."""
    h = F.pmod(salted_hash(key, seed), F.lit(1 << _UNIT_BITS))
    return h.cast("double") / F.lit(float(1 << _UNIT_BITS))
