"""Approximate summaries with stated error bounds, built in one pass.

The count-min sketch is a table of ``depth x width`` counters, a size fixed by the error
parameters and independent of the data, which is what makes broadcasting it safe.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_min_dimensions(eps: float, confidence: float) -> tuple[int, int]:
    """(depth, width): width = ceil(e / eps), depth = ceil(ln(1 / (1 - confidence)))."""
    width = math.ceil(math.e / eps)
    depth = max(1, math.ceil(math.log(1.0 / (1.0 - confidence))))
    return depth, width


def _cells(df: DataFrame, col: str, depth: int, width: int, seed: int) -> DataFrame:
    rows = df.select(col, F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
    return rows.withColumn(
        "cell", F.pmod(F.xxhash64(F.lit(seed) + F.col("row"), F.col(col)), F.lit(width))
    )


def count_min_sketch(df: DataFrame, col: str, eps: float, confidence: float, seed: int) -> DataFrame:
    """The sketch as (row, cell, count): one hashed counter per row of the sketch, with
    map-side combined counting."""
    depth, width = count_min_dimensions(eps, confidence)
    return _cells(df.where(F.col(col).isNotNull()), col, depth, width, seed).groupBy("row", "cell").agg(
        F.count(F.lit(1)).alias("count")
    )


def estimate_counts(
    keys: DataFrame, sketch: DataFrame, col: str, eps: float, confidence: float, seed: int
) -> DataFrame:
    """``est_count`` per key: the minimum of its counters, never below the true count.
    The sketch has at most depth x width rows, so it is broadcast."""
    depth, width = count_min_dimensions(eps, confidence)
    probes = _cells(keys.select(col).distinct(), col, depth, width, seed)
    joined = probes.join(F.broadcast(sketch), ["row", "cell"], "left")
    return joined.groupBy(col).agg(F.min(F.coalesce(F.col("count"), F.lit(0))).cast("long").alias("est_count"))


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float], relative_error: float) -> DataFrame:
    """One row per probability with a data value whose rank is within
    ``relative_error * n`` of ``p * n`` (Greenwald-Khanna summaries merged across
    partitions by ``percentile_approx``)."""
    accuracy = int(math.ceil(1.0 / relative_error))
    q = df.where(F.col(col).isNotNull()).agg(
        F.percentile_approx(F.col(col), list(probs), accuracy).alias("__q")
    )
    return q.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("__q").alias("v")))
    ).select(F.col("col.p").alias("p"), F.col("col.v").alias("amount"))
