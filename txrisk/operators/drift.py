"""Population stability index between a baseline and a current period.

Every row is fanned out once into (feature, bin) pairs; counts per period and bin are a
small aggregate, so the index for all features comes from one pass over the rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLOOR = 1e-6


def bin_key(value: Column) -> Column:
    """Text key of a bin; null is a bin of its own, distinct from every value."""
    return F.when(value.isNull(), F.lit("null")).otherwise(F.concat(F.lit("v:"), value.cast("string")))


def edge_bin(value: Column, edges: list[Column]) -> Column:
    """Index of the bin (-inf, e1], (e1, e2], ..., (e_last, inf) holding ``value``: the number
    of edges strictly below it. Equal edges leave the bins between them empty."""
    below = F.lit(0)
    for e in edges:
        below = below + F.when(value > e, 1).otherwise(0)
    return below


def population_stability(binned: DataFrame, period: str = "period", floor: float = FLOOR) -> DataFrame:
    """PSI per feature from rows of (``period`` in baseline/current, feature, bin):
    sum over bins present in either period of (c - b) ln(c / b), shares floored at ``floor``."""
    counts = binned.groupBy(period, "feature", "bin").agg(F.count(F.lit(1)).alias("n"))
    totals = binned.groupBy(period, "feature").agg(F.count(F.lit(1)).alias("total"))
    shares = counts.join(totals, [period, "feature"]).withColumn("share", F.col("n") / F.col("total"))
    base = shares.where(F.col(period) == "baseline").select("feature", "bin", F.col("share").alias("b"))
    cur = shares.where(F.col(period) == "current").select("feature", "bin", F.col("share").alias("c"))
    j = base.join(cur, ["feature", "bin"], "full_outer")
    b = F.greatest(F.coalesce(F.col("b"), F.lit(0.0)), F.lit(floor))
    c = F.greatest(F.coalesce(F.col("c"), F.lit(0.0)), F.lit(floor))
    return j.groupBy("feature").agg(F.sum((c - b) * F.log(c / b)).alias("psi"))


def fan_out(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """One (feature, bin) row per input row and feature, keeping ``period``."""
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), bin_key(c).alias("bin")) for n, c in features.items()])
    return df.select("period", F.inline(pairs))
