"""Approximate jobs: merchant frequencies from a count-min sketch and amount quantiles
with a bounded rank error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import sketches
from txrisk.plans.common import payments_once

EPS, CONFIDENCE, SEED = 0.001, 0.99, 7
QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
RANK_ERROR = 0.001


def approx_merchant_frequency(
    spark: SparkSession, tables_dir: str, eps: float = EPS, confidence: float = CONFIDENCE, seed: int = SEED
) -> DataFrame:
    """Count-min estimates of each merchant's transaction count."""
    p = payments_once(spark, tables_dir).select("merchant_id").where(F.col("merchant_id").isNotNull())
    sketch = sketches.count_min_sketch(p, "merchant_id", eps, confidence, seed)
    return sketches.estimate_counts(p, sketch, "merchant_id", eps, confidence, seed)


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount quantiles whose rank error is at most 0.001 of the row count (a tighter
    summary is used so the bound holds with margin)."""
    p = payments_once(spark, tables_dir)
    return sketches.approx_quantiles(p, "transaction_amount", QUANTILE_PROBS, RANK_ERROR / 10)
