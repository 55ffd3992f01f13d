"""Storage jobs: landing-file ingestion, date-partitioned layout with partition pruning,
and format round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from txrisk.sources import files, landing, tables
from txrisk.sources.workspace import run_dir

INGEST_PAYMENT_FILES_SQL = """
WITH l AS (
  SELECT line_id, source_file, fmt, line,
         regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t
  FROM payment_lines
), c AS (
  SELECT *, CASE WHEN fmt = 'csv' THEN string_split(t, ',') END AS parts,
         CASE WHEN fmt <> 'csv' AND json_valid(t) THEN t END AS vj
  FROM l WHERE NOT (fmt = 'csv' AND starts_with(t, 'transaction_id,'))
), c2 AS (
  SELECT *, CASE WHEN fmt = 'csv' THEN len(parts) = 9
                 ELSE json_type(vj) = 'OBJECT' AND starts_with(t, '{') END AS shape_ok,
         CASE WHEN json_type(vj) = 'OBJECT' THEN vj END AS j
  FROM c
), f AS (
  SELECT line_id, source_file, coalesce(shape_ok, false) AS shape_ok,
    nullif(CASE WHEN fmt = 'csv' THEN CASE WHEN shape_ok THEN parts[1] END ELSE json_extract_string(j, '$.transaction_id') END, '') AS transaction_id,
    nullif(CASE WHEN fmt = 'csv' THEN CASE WHEN shape_ok THEN parts[2] END ELSE json_extract_string(j, '$.timestamp') END, '') AS ts,
    nullif(CASE WHEN fmt = 'csv' THEN CASE WHEN shape_ok THEN parts[3] END ELSE json_extract_string(j, '$.transaction_amount') END, '') AS amt,
    nullif(CASE WHEN fmt = 'csv' THEN CASE WHEN shape_ok THEN parts[4] END ELSE json_extract_string(j, '$.user_id') END, '') AS user_id,
    nullif(CASE WHEN fmt = 'csv' THEN CASE WHEN shape_ok THEN parts[5] END ELSE json_extract_string(j, '$.merchant_id') END, '') AS merchant_id,
    nullif(CASE WHEN fmt = 'csv' THEN CASE WHEN shape_ok THEN parts[6] END ELSE json_extract_string(j, '$.ip_address') END, '') AS ip_address,
    nullif(CASE WHEN fmt = 'csv' THEN CASE WHEN shape_ok THEN parts[7] END ELSE json_extract_string(j, '$.device_id') END, '') AS device_id,
    nullif(CASE WHEN fmt = 'csv' THEN CASE WHEN shape_ok THEN parts[8] END ELSE json_extract_string(j, '$.location_country') END, '') AS location_country,
    nullif(CASE WHEN fmt = 'csv' THEN CASE WHEN shape_ok THEN parts[9] END ELSE json_extract_string(j, '$.is_fraud') END, '') AS label
  FROM c2
), v AS (
  SELECT * FROM f
  WHERE shape_ok AND transaction_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
    AND regexp_full_match(ts, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?Z')
    AND TRY_CAST(ts AS TIMESTAMPTZ) IS NOT NULL
    AND (amt IS NULL OR regexp_full_match(amt, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)'))
    AND label IN ('0', '1')
), d AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_id) = 1
)
SELECT transaction_id, CAST(ts AS TIMESTAMPTZ) AS "timestamp", CAST(amt AS DOUBLE) AS transaction_amount,
       user_id, merchant_id, ip_address, device_id, location_country, CAST(label AS INTEGER) AS is_fraud,
       CAST(timezone('UTC', CAST(ts AS TIMESTAMPTZ)) AS DATE) AS event_date, source_file
FROM d
"""

READ_DATE_RANGE_SQL = """
SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date FROM payments
WHERE CAST(timezone('UTC', "timestamp") AS DATE) BETWEEN DATE '2026-05-10' AND DATE '2026-05-12'
"""

AVRO_ROUND_TRIP_CHANGES_SQL = "SELECT * FROM account_updates"
STORED_PAYMENTS_SQL = "SELECT * FROM payments"
XML_ROUND_TRIP_MERCHANTS_SQL = "SELECT * FROM merchants"

INGEST_COLUMNS = [*landing.FIELDS, "event_date", "source_file"]


def ingest(
    spark: SparkSession, lines: DataFrame, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Parses landed lines, writes valid rows by event date to ``out_dir/payments`` and
    malformed lines to ``out_dir/quarantine``; returns both as read back. Overwriting the
    same target makes a rerun on the same files store the same rows."""
    valid, quarantine = landing.ingest_lines(lines)
    files.write_by_date(valid, f"{out_dir}/payments", ts_col="timestamp", date_col="event_date")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return (
        spark.read.parquet(f"{out_dir}/payments").select(*INGEST_COLUMNS),
        spark.read.parquet(f"{out_dir}/quarantine"),
    )


def ingest_payment_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid landed payment records, typed, de-duplicated and stored by event date."""
    stored, _ = ingest(spark, tables.payment_lines(spark, tables_dir), run_dir(spark, "ingest"))
    return stored


def read_date_range(
    spark: SparkSession, tables_dir: str, start: str = "2026-05-10", end: str = "2026-05-12"
) -> DataFrame:
    """Stores payments by event date and reads back only the partitions in the range."""
    path = f"{run_dir(spark, 'payments_by_date')}/payments"
    files.write_by_date(tables.payments(spark, tables_dir), path, ts_col="timestamp", date_col="event_date")
    schema = T.StructType([*tables.PAYMENTS.fields, T.StructField("event_date", T.DateType())])
    return files.read_date_range(spark, path, start, end, schema=schema).select(
        *tables.PAYMENT_COLUMNS, "event_date"
    )


def avro_round_trip_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account change feed written as Avro and read back with the declared schema."""
    path = f"{run_dir(spark, 'avro')}/account_updates"
    files.write_avro(tables.account_updates(spark, tables_dir), path)
    return files.read_avro(spark, path, tables.ACCOUNT_UPDATES)


def orc_round_trip_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments written as ORC and read back unchanged."""
    path = f"{run_dir(spark, 'orc')}/payments"
    files.write_orc(tables.payments(spark, tables_dir), path)
    return files.read_orc(spark, path, tables.PAYMENTS)


def csv_round_trip_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments written as CSV with a header line and read back unchanged."""
    path = f"{run_dir(spark, 'csv')}/payments"
    files.write_csv(tables.payments(spark, tables_dir), path)
    return files.read_csv(spark, path, tables.PAYMENTS, mode="FAILFAST")


def json_round_trip_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments written as JSON lines and read back unchanged."""
    path = f"{run_dir(spark, 'json')}/payments"
    files.write_json(tables.payments(spark, tables_dir), path)
    return files.read_json(spark, path, tables.PAYMENTS, mode="FAILFAST")


def xml_round_trip_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merchant dimension written as XML and read back with the declared schema."""
    merchants = tables.merchants(spark, tables_dir)
    path = files.write_xml(merchants, f"{run_dir(spark, 'xml')}/merchants", "merchant")
    return files.read_xml(spark, path, merchants.schema, "merchant", "FAILFAST")
