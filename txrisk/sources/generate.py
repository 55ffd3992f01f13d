"""A distributed source of simulated card transactions, for demos and load tests.

Rows come from ``spark.range`` and one projection; every draw is a salted hash of the row
id, so the table is the same for a given seed on any cluster size. Shares follow the
simulation this library was designed around: countries US 30 %, GB 42 %, CA 28 %; devices
mobile 50 %, desktop 40 %, tablet 10 %; amounts uniform in [5, 1005); users uniform below
100,000 and merchants below 1,000; event times uniform over the 30 days before ``end_ts``;
the label is 1 with probability ``fraud_rate``, independent of everything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.keys import hash_unit

THIRTY_DAYS_SECONDS = 30 * 24 * 3600


def _u(seed: int, salt: int) -> Column:
    return hash_unit(F.col("id"), seed * 1_000_003 + salt)


def generate_transactions(
    spark: SparkSession,
    num_rows: int = 1_000_000,
    fraud_rate: float = 0.005,
    *,
    seed: int,
    end_ts: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """``num_rows`` simulated transactions with unique ids, ending at ``end_ts`` (ISO)."""
    rows = spark.range(0, num_rows, 1, num_partitions)
    end = F.unix_seconds(F.to_timestamp(F.lit(end_ts)))
    country, device = _u(seed, 4), _u(seed, 5)
    return rows.select(
        F.col("id").cast("string").alias("transaction_id"),
        F.floor(_u(seed, 1) * 100_000).cast("string").alias("user_id"),
        F.timestamp_seconds(end - F.floor(_u(seed, 2) * THIRTY_DAYS_SECONDS)).alias("timestamp"),
        (F.lit(5.0) + _u(seed, 3) * 1000.0).alias("transaction_amount"),
        F.floor(_u(seed, 6) * 1_000).cast("string").alias("merchant_id"),
        F.when(country < 0.30, "US").when(country < 0.72, "GB").otherwise("CA").alias("location_country"),
        F.when(device < 0.50, "mobile").when(device < 0.90, "desktop").otherwise("tablet").alias("device_type"),
        (_u(seed, 7) < F.lit(float(fraud_rate))).cast("int").alias("is_fraud"),
    )
