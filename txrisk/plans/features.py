"""Feature jobs: calendar fields, per-user and per-merchant history, dimension lookups
and the stored per-transaction feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.text import strip_ws
from txrisk.functions.time import utc_date, utc_dayofweek, utc_hour, utc_month
from txrisk.operators import history
from txrisk.operators.enrich import account_age_days, enrich, join_entity_summary
from txrisk.plans.common import instant, payments_once
from txrisk.plans.exploration import PAYMENTS_ONCE_SQL
from txrisk.sources import files, tables
from txrisk.sources.workspace import run_dir, stored

HOUR, DAY = 3_600, 86_400
DEFAULT_SUMMARY_CUTOFF = "2026-05-15T00:00:00Z"

TIME_FEATURES_SQL = PAYMENTS_ONCE_SQL + """
SELECT transaction_id,
       CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS tx_hour,
       CAST(dayofweek(timezone('UTC', "timestamp")) + 1 AS INTEGER) AS tx_dayofweek,
       CAST(month(timezone('UTC', "timestamp")) AS INTEGER) AS tx_month
FROM p
"""

USER_VELOCITY_SQL = PAYMENTS_ONCE_SQL + """
SELECT transaction_id, user_id, "timestamp",
  count(*) OVER (PARTITION BY user_id ORDER BY "timestamp"
                 RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS user_count_1h,
  sum(transaction_amount) OVER (PARTITION BY user_id ORDER BY "timestamp"
                 RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS user_sum_1h,
  count(*) OVER (PARTITION BY user_id ORDER BY "timestamp"
                 RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW) AS user_count_24h,
  sum(transaction_amount) OVER (PARTITION BY user_id ORDER BY "timestamp"
                 RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW) AS user_sum_24h
FROM p
"""

MERCHANT_VELOCITY_SQL = PAYMENTS_ONCE_SQL + """
SELECT transaction_id, merchant_id, "timestamp",
  CASE WHEN merchant_id IS NOT NULL THEN count(*) OVER (PARTITION BY merchant_id ORDER BY "timestamp"
                 RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) END AS merchant_count_1h,
  CASE WHEN merchant_id IS NOT NULL THEN sum(transaction_amount) OVER (PARTITION BY merchant_id ORDER BY "timestamp"
                 RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) END AS merchant_sum_1h,
  CASE WHEN merchant_id IS NOT NULL THEN count(*) OVER (PARTITION BY merchant_id ORDER BY "timestamp"
                 RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW) END AS merchant_count_24h,
  CASE WHEN merchant_id IS NOT NULL THEN sum(transaction_amount) OVER (PARTITION BY merchant_id ORDER BY "timestamp"
                 RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW) END AS merchant_sum_24h
FROM p
"""

ROLLING_AVERAGE_AMOUNT_SQL = PAYMENTS_ONCE_SQL + """
SELECT transaction_id, user_id, "timestamp",
  avg(transaction_amount) OVER (PARTITION BY user_id ORDER BY "timestamp", transaction_id
                                ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS rolling_avg_amount
FROM p
"""

AMOUNT_TO_USER_AVERAGE_SQL = PAYMENTS_ONCE_SQL + """
, a AS (
  SELECT transaction_id, user_id, transaction_amount,
    avg(transaction_amount) OVER (PARTITION BY user_id ORDER BY "timestamp", transaction_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_avg_amount
  FROM p
)
SELECT transaction_id, user_id, prior_avg_amount,
       CASE WHEN prior_avg_amount <> 0 THEN transaction_amount / prior_avg_amount END AS amount_to_avg
FROM a
"""

USER_MERCHANT_FREQUENCY_SQL = PAYMENTS_ONCE_SQL + """
, a AS (
  SELECT transaction_id, user_id, merchant_id,
    count(*) OVER (PARTITION BY user_id ORDER BY "timestamp", transaction_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_user_count,
    CASE WHEN merchant_id IS NOT NULL THEN
      count(*) OVER (PARTITION BY user_id, merchant_id ORDER BY "timestamp", transaction_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS prior_user_merchant_count
  FROM p
)
SELECT transaction_id, user_id, merchant_id, prior_user_count, prior_user_merchant_count,
       CASE WHEN prior_user_count > 0 THEN prior_user_merchant_count / prior_user_count END
         AS prior_user_merchant_share
FROM a
"""

ENRICH_WITH_MERCHANT_SQL = PAYMENTS_ONCE_SQL + """
SELECT p.transaction_id, p.merchant_id, m.merchant_name, lower(trim(m.category)) AS category,
       m.mcc, m.risk_tier, m.is_marketplace
FROM p LEFT JOIN merchants m USING (merchant_id)
"""

ENRICH_WITH_ACCOUNT_SQL = PAYMENTS_ONCE_SQL + """
, j AS (
  SELECT p.transaction_id, p.user_id, upper(trim(a.home_country)) AS home_country,
         a.segment, a.kyc_level, p."timestamp", a.created_at,
         upper(trim(p.location_country)) AS ctry
  FROM p LEFT JOIN accounts a USING (user_id)
)
SELECT transaction_id, user_id, home_country, segment, kyc_level,
       CAST(floor((epoch_us("timestamp") - epoch_us(created_at)) / 86400000000.0) AS INTEGER) AS account_age_days,
       ctry <> home_country AS is_foreign
FROM j
"""

JOIN_USER_SUMMARY_SQL = PAYMENTS_ONCE_SQL + """
, h AS (
  SELECT user_id, count(*) AS hist_n_tx, avg(transaction_amount) AS hist_avg_amount,
         max("timestamp") AS hist_last_ts
  FROM p WHERE "timestamp" < TIMESTAMPTZ '2026-05-15 00:00:00+00' GROUP BY user_id
)
SELECT p.transaction_id, p.user_id, h.hist_n_tx, h.hist_avg_amount, h.hist_last_ts
FROM p LEFT JOIN h USING (user_id)
"""


def add_time_features(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """tx_hour (0-23), tx_dayofweek (1 = Sunday) and tx_month, all in UTC."""
    return df.withColumns(
        {"tx_hour": utc_hour(ts), "tx_dayofweek": utc_dayofweek(ts), "tx_month": utc_month(ts)}
    )


def time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour of day, day of week and month of each transaction's event time."""
    p = payments_once(spark, tables_dir)
    return add_time_features(p).select("transaction_id", "tx_hour", "tx_dayofweek", "tx_month")


def _velocity(p: DataFrame, key: str, prefix: str) -> DataFrame:
    totals = history.trailing_window_totals(p, key, {"1h": HOUR, "24h": DAY})
    return totals.select(
        "transaction_id",
        key,
        "timestamp",
        F.col("count_1h").alias(f"{prefix}_count_1h"),
        F.col("sum_1h").alias(f"{prefix}_sum_1h"),
        F.col("count_24h").alias(f"{prefix}_count_24h"),
        F.col("sum_24h").alias(f"{prefix}_sum_24h"),
    )


def user_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's payment count and amount in the last hour and 24 hours, inclusive."""
    return _velocity(payments_once(spark, tables_dir), "user_id", "user")


def merchant_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each merchant's payment count and amount in the last hour and 24 hours; the very
    large marketplace merchant is split by time slice like any other."""
    return _velocity(payments_once(spark, tables_dir), "merchant_id", "merchant")


def rolling_average_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean amount over the user's current and 30 preceding transactions."""
    p = payments_once(spark, tables_dir)
    return history.rolling_mean(p, "user_id", preceding=30).select(
        "transaction_id", "user_id", "timestamp", "rolling_avg_amount"
    )


def amount_to_user_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount relative to the user's average over strictly earlier payments."""
    p = payments_once(spark, tables_dir)
    return history.prior_mean(p, "user_id").select(
        "transaction_id", "user_id", "prior_avg_amount", "amount_to_avg"
    )


def user_merchant_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the user paid this merchant before, as a count and a share."""
    p = payments_once(spark, tables_dir)
    out = history.prior_pair_frequency(p, "user_id", "merchant_id")
    return out.select(
        "transaction_id",
        "user_id",
        "merchant_id",
        "prior_user_count",
        F.when(F.col("merchant_id").isNotNull(), F.col("prior_user_merchant_count")).alias(
            "prior_user_merchant_count"
        ),
        F.when(F.col("merchant_id").isNotNull(), F.col("prior_user_merchant_share")).alias(
            "prior_user_merchant_share"
        ),
    )


def merchant_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = tables.merchants(spark, tables_dir)
    return m.select(
        "merchant_id",
        "merchant_name",
        F.lower(F.trim("category")).alias("category"),
        "mcc",
        "risk_tier",
        "is_marketplace",
    )


def enrich_with_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant name, category, MCC, risk tier and marketplace flag per transaction."""
    p = payments_once(spark, tables_dir).select("transaction_id", "merchant_id")
    m = merchant_attributes(spark, tables_dir)
    out = enrich(p, m, "merchant_id", [c for c in m.columns if c != "merchant_id"])
    return out.select("transaction_id", *m.columns)


def enrich_with_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cardholder attributes with account age in days and a foreign-country flag."""
    p = payments_once(spark, tables_dir).select(
        "transaction_id", "user_id", "timestamp", "location_country"
    )
    a = tables.accounts(spark, tables_dir).select(
        "user_id",
        F.upper(strip_ws("home_country")).alias("home_country"),
        "segment",
        "kyc_level",
        "created_at",
    )
    j = enrich(p, a, "user_id", ["home_country", "segment", "kyc_level", "created_at"])
    return j.select(
        "transaction_id",
        "user_id",
        "home_country",
        "segment",
        "kyc_level",
        account_age_days("timestamp", "created_at").alias("account_age_days"),
        (F.upper(strip_ws("location_country")) != F.col("home_country")).alias("is_foreign"),
    )


def user_history_summary(p: DataFrame, cutoff: str) -> DataFrame:
    """Per user over rows before ``cutoff``: hist_n_tx, hist_avg_amount, hist_last_ts."""
    return (
        p.where(F.col("timestamp") < instant(cutoff))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("hist_n_tx"),
            F.avg("transaction_amount").alias("hist_avg_amount"),
            F.max("timestamp").alias("hist_last_ts"),
        )
    )


def join_user_summary(
    spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_SUMMARY_CUTOFF
) -> DataFrame:
    """Every transaction with its user's pre-aggregated history up to the cutoff."""
    p = payments_once(spark, tables_dir)
    summary = user_history_summary(p, cutoff)
    out = join_entity_summary(p.select("transaction_id", "user_id"), summary, "user_id")
    return out.select("transaction_id", "user_id", "hist_n_tx", "hist_avg_amount", "hist_last_ts")


BUILD_FEATURE_TABLE_SQL = PAYMENTS_ONCE_SQL + """
, f AS (
  SELECT p.*,
    count(*) OVER (PARTITION BY user_id ORDER BY "timestamp"
                   RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS user_count_1h,
    sum(transaction_amount) OVER (PARTITION BY user_id ORDER BY "timestamp"
                   RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS user_sum_1h,
    count(*) OVER (PARTITION BY user_id ORDER BY "timestamp"
                   RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW) AS user_count_24h,
    sum(transaction_amount) OVER (PARTITION BY user_id ORDER BY "timestamp"
                   RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW) AS user_sum_24h,
    avg(transaction_amount) OVER (PARTITION BY user_id ORDER BY "timestamp", transaction_id
                   ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS rolling_avg_amount,
    avg(transaction_amount) OVER (PARTITION BY user_id ORDER BY "timestamp", transaction_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_avg,
    count(*) OVER (PARTITION BY user_id ORDER BY "timestamp", transaction_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_n,
    CASE WHEN merchant_id IS NOT NULL THEN
      count(*) OVER (PARTITION BY user_id, merchant_id ORDER BY "timestamp", transaction_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS prior_user_merchant_count
  FROM p
)
SELECT f.transaction_id, CAST(timezone('UTC', f."timestamp") AS DATE) AS event_date,
       f.transaction_amount, f.is_fraud,
       CAST(hour(timezone('UTC', f."timestamp")) AS INTEGER) AS tx_hour,
       CAST(dayofweek(timezone('UTC', f."timestamp")) + 1 AS INTEGER) AS tx_dayofweek,
       CAST(month(timezone('UTC', f."timestamp")) AS INTEGER) AS tx_month,
       f.user_count_1h, f.user_sum_1h, f.user_count_24h, f.user_sum_24h, f.rolling_avg_amount,
       CASE WHEN f.prior_avg <> 0 THEN f.transaction_amount / f.prior_avg END AS amount_to_avg,
       f.prior_user_merchant_count,
       CASE WHEN f.merchant_id IS NOT NULL AND f.prior_n > 0 THEN f.prior_user_merchant_count / f.prior_n END
         AS prior_user_merchant_share,
       lower(trim(m.category)) AS category, m.risk_tier
FROM f LEFT JOIN merchants m USING (merchant_id)
"""

FEATURE_COLUMNS = [
    "transaction_id", "event_date", "transaction_amount", "is_fraud", "tx_hour", "tx_dayofweek",
    "tx_month", "user_count_1h", "user_sum_1h", "user_count_24h", "user_sum_24h",
    "rolling_avg_amount", "amount_to_avg", "prior_user_merchant_count",
    "prior_user_merchant_share", "category", "risk_tier",
]


USER_WINDOWS = {"1h": HOUR, "24h": DAY}


def _sliced_history(p: DataFrame) -> DataFrame:
    """The history columns of :func:`history.whole_key_history` for users with very many payments,
    whose time slices are spread over tasks. The families are joined by transaction_id."""
    vel = history.trailing_window_totals(p, "user_id", USER_WINDOWS).drop("user_id", "timestamp")
    roll = history.rolling_mean(p, "user_id", 30).select("transaction_id", "rolling_avg_amount")
    # Both look at the user's earlier payments, so they share one pass along them.
    prior = history.prior_mean(p, "user_id")
    freq = history.prior_pair_frequency(p, "user_id", "merchant_id", by_key=prior)
    known = F.col("merchant_id").isNotNull()
    freq = freq.withColumns({c: F.when(known, F.col(c)) for c in ("prior_user_merchant_count", "prior_user_merchant_share")})
    return freq.join(vel, "transaction_id", "left").join(roll, "transaction_id", "left")


def feature_table(
    p: DataFrame, merchants: DataFrame, keep: Sequence[str] = (), whole_user_rows: int = history.WHOLE_KEY_ROWS
) -> DataFrame:
    """The per-transaction feature rows: time, history and merchant features, and the columns of
    ``p`` named in ``keep``.

    All history features only look at earlier (or simultaneous) rows, so adding later payments
    changes no existing row. Users with more than ``whole_user_rows`` payments are spread over tasks.
    """
    usual, large = history.split_by_size(p, "user_id", whole_user_rows)
    known = history.whole_key_history(usual, "user_id", "merchant_id", USER_WINDOWS)
    if large is not None:
        known = known.unionByName(_sliced_history(large).select(known.columns))
    known = known.withColumnsRenamed({f"{what}_{name}": f"user_{what}_{name}" for what in ("count", "sum") for name in USER_WINDOWS})
    base = add_time_features(known).withColumn("event_date", utc_date("timestamp"))
    m = merchants.select("merchant_id", F.lower(F.trim("category")).alias("category"), "risk_tier")
    return enrich(base, m, "merchant_id", ["category", "risk_tier"]).select(*FEATURE_COLUMNS, *keep)


def build_feature_table(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Builds the feature table, stores it partitioned by event_date and reads it back.

    The first deliveries are read several times; they are stored once, compressed, in the shared
    checkpoint folder, so the de-duplication shuffle runs once.
    """
    cols = ["transaction_id", "timestamp", "transaction_amount", "user_id", "merchant_id", "is_fraud"]
    p = stored(payments_once(spark, tables_dir).select(*cols), "first_deliveries")
    feats = feature_table(p, tables.merchants(spark, tables_dir))
    path = out_path or f"{run_dir(spark, 'feature_table')}/features"
    files.write_by_date(feats, path, date_col="event_date")
    return spark.read.parquet(path).select(*FEATURE_COLUMNS)


def expression_features(
    spark: SparkSession, tables_dir: str, expressions: dict[str, str] | None = None
) -> DataFrame:
    """Applies SQL feature expressions as a saved-and-reloaded pipeline stage."""
    from pyspark.ml import Pipeline, PipelineModel

    from txrisk.operators.expressions import DEFAULT_EXPRESSIONS, expression_stage

    exprs = expressions or DEFAULT_EXPRESSIONS
    p = payments_once(spark, tables_dir)
    path = f"{run_dir(spark, 'expression_stage')}/stage"
    Pipeline(stages=[expression_stage(exprs)]).fit(p).write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    return reloaded.transform(p).select("transaction_id", *exprs)


DEVICE_NOVELTY_SQL = PAYMENTS_ONCE_SQL + """
, a AS (
  SELECT transaction_id, user_id, device_id,
    count(*) OVER (PARTITION BY user_id ORDER BY "timestamp", transaction_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_user_count,
    CASE WHEN device_id IS NOT NULL THEN
      count(*) OVER (PARTITION BY user_id, device_id ORDER BY "timestamp", transaction_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS prior_device_count
  FROM p
)
SELECT transaction_id, user_id, device_id, prior_user_count, prior_device_count,
       prior_device_count = 0 AS is_new_device
FROM a
"""


def device_novelty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each payment comes from a device the user has not used before.

    ``prior_device_count`` counts the user's strictly earlier payments (timestamp, then id
    order) from the same device; ``is_new_device`` is true when it is 0. A missing device
    id gives nulls. Only earlier rows are read, so the flag is the same at training and at
    scoring time.
    """
    p = payments_once(spark, tables_dir)
    out = history.prior_pair_frequency(p, "user_id", "device_id")
    known = F.col("device_id").isNotNull()
    return out.select(
        "transaction_id",
        "user_id",
        "device_id",
        "prior_user_count",
        F.when(known, F.col("prior_user_merchant_count")).alias("prior_device_count"),
        F.when(known, F.col("prior_user_merchant_count") == 0).alias("is_new_device"),
    )
