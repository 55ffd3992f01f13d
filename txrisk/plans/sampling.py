"""Splitting and rebalancing jobs over first deliveries of payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.time import utc_dayofweek, utc_hour
from txrisk.operators import sampling
from txrisk.plans.common import DEFAULT_TRAIN_END, instant, payments_once
from txrisk.sources.tables import PAYMENT_COLUMNS


def _training(spark: SparkSession, tables_dir: str, train_end: str) -> DataFrame:
    return payments_once(spark, tables_dir).where(F.col("timestamp") < instant(train_end))


def random_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """train or test, about 80/20, decided by a salted hash of the transaction id."""
    p = payments_once(spark, tables_dir)
    return sampling.keyed_split(p, "transaction_id", (0.8, 0.2), seed).select("transaction_id", "split")


def stratified_split(spark: SparkSession, tables_dir: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Exactly round(0.2 n) test rows per class."""
    p = payments_once(spark, tables_dir).select("transaction_id", "is_fraud")
    return sampling.stratified_split(p, "is_fraud", "transaction_id", test_fraction, seed).select(
        "transaction_id", "is_fraud", "split"
    )


def undersample_negatives(
    spark: SparkSession, tables_dir: str, ratio: float = 10, seed: int = 42,
    train_end: str = DEFAULT_TRAIN_END,
) -> DataFrame:
    """All training positives and min(negatives, ratio * positives) negatives."""
    t = _training(spark, tables_dir, train_end)
    return sampling.undersample_negatives(t, "is_fraud", "transaction_id", ratio, seed).select(*PAYMENT_COLUMNS)


def oversample_positives(
    spark: SparkSession, tables_dir: str, target: float = 0.25, train_end: str = DEFAULT_TRAIN_END
) -> DataFrame:
    """Training positives repeated toward ``target`` positives per negative."""
    t = _training(spark, tables_dir, train_end)
    return sampling.oversample_positives(t, "is_fraud", target).select(
        "transaction_id", "copy", "timestamp", "transaction_amount", "user_id", "merchant_id",
        "location_country", "device_type", "is_fraud",
    )


def sample_rows(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the transactions."""
    return sampling.sample_by_key(payments_once(spark, tables_dir), "transaction_id", fraction, seed)


def smote_positives(spark: SparkSession, tables_dir: str, k: int = 5, per_row: int = 1, seed: int = 42) -> DataFrame:
    """One synthetic fraud row for each fraud transaction with an amount.

    It lies between the transaction and one of its ``k`` nearest fraud neighbours by amount, UTC
    hour and day of week; country and device type are the transaction's own. ``synthetic_id``
    joins the transaction's id and the number of the copy.
    """
    p = payments_once(spark, tables_dir).where("is_fraud = 1").select(
        "transaction_id", "transaction_amount", utc_hour("timestamp").alias("tx_hour"), utc_dayofweek("timestamp").alias("tx_dayofweek"),
        "location_country", "device_type", "is_fraud",
    )
    made = sampling.smote(p, "transaction_id", ["transaction_amount", "tx_hour", "tx_dayofweek"], k, per_row, seed)
    return made.select(F.concat_ws("-", "transaction_id", "copy").alias("synthetic_id"), *p.columns, "neighbour_id", "share")
