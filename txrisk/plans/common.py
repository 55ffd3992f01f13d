"""Inputs shared by many jobs: first deliveries of payments and the labelled scorer log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.clean import first_delivery, label_per_transaction
from txrisk.sources import tables

DEFAULT_TRAIN_END = "2026-05-24T00:00:00Z"
PRODUCTION_MODEL = "rs-2026.04"


def payments_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """payments, one row per transaction_id: its first delivery (earliest ingested_at)."""
    return first_delivery(tables.payments(spark, tables_dir))


def instant(text: str):
    """A timestamp literal given in ISO form with a zone (for example ...T00:00:00Z)."""
    return F.to_timestamp(F.lit(text))


def scored_labelled(spark: SparkSession, tables_dir: str, keep_null_scores: bool = False) -> DataFrame:
    """The scorer log, one row per (transaction_id, model_version), with the fraud label.

    Logged repeats are exact copies, so a distinct over the needed columns removes them
    with a map-side-combined hash aggregate; unlabelled transactions drop out in the join.
    """
    rs = tables.risk_scores(spark, tables_dir)
    if not keep_null_scores:
        rs = rs.where(F.col("score").isNotNull())
    rs = rs.select("transaction_id", "model_version", "score", "decision", "scored_at").distinct()
    labels = label_per_transaction(tables.payments(spark, tables_dir))
    return rs.join(labels, "transaction_id", "inner")
