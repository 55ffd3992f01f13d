"""Cleaning jobs: first delivery, explicit missing categories, incomplete rows, median
imputation and per-category outlier flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.clean import (
    category_or_unknown,
    drop_incomplete,
    fill_missing,
    first_delivery,
)
from txrisk.operators.prefix import exact_quantiles
from txrisk.plans.common import DEFAULT_TRAIN_END, instant, payments_once
from txrisk.plans.exploration import PAYMENTS_ONCE_SQL
from txrisk.sources import tables

DEDUPLICATE_PAYMENTS_SQL = PAYMENTS_ONCE_SQL + """
SELECT * FROM p
"""

STREAM_DEDUPLICATE_PAYMENTS_SQL = DEDUPLICATE_PAYMENTS_SQL

FILL_MISSING_CATEGORIES_SQL = PAYMENTS_ONCE_SQL + """
SELECT transaction_id, "timestamp", transaction_amount, user_id,
       CASE WHEN length(trim(merchant_id)) > 0 THEN merchant_id ELSE 'missing' END AS merchant_id,
       ip_address, device_id,
       CASE WHEN length(trim(location_country)) > 0 THEN location_country ELSE 'missing' END AS location_country,
       CASE WHEN length(trim(device_type)) > 0 THEN device_type ELSE 'missing' END AS device_type,
       is_fraud, ingested_at
FROM p
"""

DROP_INCOMPLETE_PAYMENTS_SQL = PAYMENTS_ONCE_SQL + """
SELECT * FROM p
WHERE transaction_amount IS NOT NULL AND merchant_id IS NOT NULL AND location_country IS NOT NULL
"""

IMPUTE_AMOUNT_MEDIAN_SQL = PAYMENTS_ONCE_SQL + """
, m AS (
  SELECT quantile_cont(transaction_amount, 0.5) AS med FROM p
  WHERE "timestamp" < TIMESTAMPTZ '2026-05-24 00:00:00+00'
)
SELECT transaction_id, coalesce(transaction_amount, m.med) AS amount,
       transaction_amount IS NULL AS was_imputed
FROM p, m
"""

AMOUNT_OUTLIERS_IQR_SQL = PAYMENTS_ONCE_SQL + """
, c AS (
  SELECT p.transaction_id, coalesce(nullif(lower(trim(m.category)), ''), 'unknown') AS category,
         p.transaction_amount
  FROM p LEFT JOIN merchants m USING (merchant_id)
), q AS (
  SELECT category, quantile_cont(transaction_amount, 0.25) AS q1,
         quantile_cont(transaction_amount, 0.75) AS q3
  FROM c GROUP BY category
)
SELECT c.transaction_id, c.category, c.transaction_amount, q.q1, q.q3,
       q.q1 - 1.5 * (q.q3 - q.q1) AS lower, q.q3 + 1.5 * (q.q3 - q.q1) AS upper,
       CASE WHEN c.transaction_amount IS NULL THEN NULL
            ELSE c.transaction_amount < q.q1 - 1.5 * (q.q3 - q.q1)
              OR c.transaction_amount > q.q3 + 1.5 * (q.q3 - q.q1) END AS is_outlier
FROM c LEFT JOIN q USING (category)
"""

CATEGORICAL = ["merchant_id", "location_country", "device_type"]


def deduplicate_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per transaction: its first delivery, all columns unchanged."""
    return first_delivery(tables.payments(spark, tables_dir))


def fill_missing_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or blank merchant, country and device type become the category ``missing``."""
    return fill_missing(payments_once(spark, tables_dir), CATEGORICAL)


def drop_incomplete_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with amount, merchant and country all present."""
    return drop_incomplete(
        payments_once(spark, tables_dir), ["transaction_amount", "merchant_id", "location_country"]
    )


def training_median(payments: DataFrame, train_end: str, col: str = "transaction_amount") -> DataFrame:
    """One-row table with the exact median of ``col`` over rows before ``train_end``."""
    train = payments.where(F.col("timestamp") < instant(train_end))
    return exact_quantiles(train, col, {"median": 0.5})


def impute_amount_median(
    spark: SparkSession, tables_dir: str, train_end: str = DEFAULT_TRAIN_END
) -> DataFrame:
    """Missing amounts filled with the exact training-period median, flagged."""
    p = payments_once(spark, tables_dir)
    med = training_median(p, train_end)
    return p.crossJoin(F.broadcast(med)).select(
        "transaction_id",
        F.coalesce(F.col("transaction_amount"), F.col("median")).alias("amount"),
        F.col("transaction_amount").isNull().alias("was_imputed"),
    )


def amount_outliers_iqr(spark: SparkSession, tables_dir: str, k: float = 1.5) -> DataFrame:
    """Amounts outside the interquartile fences of their merchant category."""
    p = payments_once(spark, tables_dir)
    m = tables.merchants(spark, tables_dir).select("merchant_id", "category")
    with_cat = p.join(m, "merchant_id", "left").select(
        "transaction_id", category_or_unknown(F.col("category")).alias("category"), "transaction_amount"
    )
    fences = exact_quantiles(with_cat, "transaction_amount", {"q1": 0.25, "q3": 0.75}, ["category"])
    iqr = F.col("q3") - F.col("q1")
    fences = fences.withColumns(
        {"lower": F.col("q1") - F.lit(k) * iqr, "upper": F.col("q3") + F.lit(k) * iqr}
    )
    out = with_cat.join(fences, "category", "left")
    v = F.col("transaction_amount")
    return out.select(
        "transaction_id",
        "category",
        "transaction_amount",
        "q1",
        "q3",
        "lower",
        "upper",
        F.when(v.isNotNull(), (v < F.col("lower")) | (v > F.col("upper"))).alias("is_outlier"),
    )

