"""Declared schemas of the card-payment tables and readers that enforce them.

Every table is read with its declared schema instead of an inferred one, so a file whose
columns drift fails at the scan rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, TS, D, I, L, B = (
    T.StringType(),
    T.TimestampType(),
    T.DoubleType(),
    T.IntegerType(),
    T.LongType(),
    T.BooleanType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PAYMENTS = _schema(
    ("transaction_id", S),
    ("timestamp", TS),
    ("transaction_amount", D),
    ("user_id", S),
    ("merchant_id", S),
    ("ip_address", S),
    ("device_id", S),
    ("location_country", S),
    ("device_type", S),
    ("is_fraud", I),
    ("ingested_at", TS),
)

ACCOUNTS = _schema(
    ("user_id", S),
    ("created_at", TS),
    ("home_country", S),
    ("birth_year", I),
    ("email", S),
    ("segment", S),
    ("kyc_level", I),
    ("credit_limit", D),
)

ACCOUNT_UPDATES = _schema(
    ("change_id", L),
    ("user_id", S),
    ("op", S),
    ("changed_at", TS),
    ("home_country", S),
    ("segment", S),
    ("kyc_level", I),
    ("credit_limit", D),
)

MERCHANTS = _schema(
    ("merchant_id", S),
    ("merchant_name", S),
    ("category", S),
    ("mcc", S),
    ("country", S),
    ("risk_tier", S),
    ("onboarded_at", TS),
    ("is_marketplace", B),
)

PAYMENT_LINES = _schema(
    ("line_id", L),
    ("source_file", S),
    ("line_no", I),
    ("fmt", S),
    ("received_at", TS),
    ("line", S),
)

PAYLOADS = _schema(
    ("payload_id", L),
    ("transaction_id", S),
    ("received_at", TS),
    ("content_type", S),
    ("body", S),
)

RISK_SCORES = _schema(
    ("transaction_id", S),
    ("model_version", S),
    ("scored_at", TS),
    ("score", D),
    ("decision", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "payments": PAYMENTS,
    "accounts": ACCOUNTS,
    "account_updates": ACCOUNT_UPDATES,
    "merchants": MERCHANTS,
    "payment_lines": PAYMENT_LINES,
    "payloads": PAYLOADS,
    "risk_scores": RISK_SCORES,
}

PAYMENT_COLUMNS = [f.name for f in PAYMENTS.fields]


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (one Parquet dataset per table)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payments")


def accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "accounts")


def account_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "account_updates")


def merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "merchants")


def payment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payment_lines")


def payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payloads")


def risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "risk_scores")
