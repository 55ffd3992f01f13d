"""Incremental jobs that keep state in stored tables: the account change-feed upsert,
per-day maintenance of user summaries and a logistic model updated one day at a time.

Each job records its progress next to its state, so a rerun skips work already applied
and a stopped job resumes where it left off.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from txrisk.functions.time import utc_date, utc_hour
from txrisk.operators.profile import entity_summary
from txrisk.operators.upsert import apply_changes
from txrisk.plans.common import payments_once
from txrisk.sources import files, tables
from txrisk.sources.workspace import run_dir

ACCOUNT_VALUES = ["home_country", "segment", "kyc_level", "credit_limit"]
ACCOUNT_COLUMNS = [
    "user_id", "created_at", "home_country", "birth_year", "email", "segment", "kyc_level",
    "credit_limit", "last_change_id",
]

APPLY_ACCOUNT_CHANGES_SQL = """
WITH ch AS (SELECT DISTINCT * FROM account_updates),
l AS (
  SELECT user_id,
         arg_max({'op': op, 'home_country': home_country, 'segment': segment,
                  'kyc_level': kyc_level, 'credit_limit': credit_limit}, change_id) AS lst,
         max(change_id) AS lid, max(change_id) FILTER (WHERE op = 'delete') AS ldel
  FROM ch GROUP BY user_id
), f AS (
  SELECT c.user_id, arg_min(c.changed_at, c.change_id) AS born
  FROM ch c JOIN l USING (user_id)
  WHERE l.ldel IS NULL OR c.change_id > l.ldel GROUP BY c.user_id
), j AS (
  SELECT coalesce(a.user_id, l.user_id) AS user_id, a.user_id IS NOT NULL AS had_row, a.*, l.lst, l.lid, l.ldel, f.born
  FROM accounts a FULL OUTER JOIN l ON a.user_id = l.user_id LEFT JOIN f ON f.user_id = l.user_id
), k AS (
  SELECT *, lid IS NOT NULL AS changed, lid IS NOT NULL AND (ldel IS NOT NULL OR NOT had_row) AS reborn FROM j
)
SELECT user_id,
  CASE WHEN reborn THEN born ELSE created_at END AS created_at,
  CASE WHEN changed THEN lst.home_country ELSE home_country END AS home_country,
  CASE WHEN reborn THEN NULL ELSE birth_year END AS birth_year,
  CASE WHEN reborn THEN NULL ELSE email END AS email,
  CASE WHEN changed THEN lst.segment ELSE segment END AS segment,
  CASE WHEN changed THEN lst.kyc_level ELSE kyc_level END AS kyc_level,
  CASE WHEN changed THEN lst.credit_limit ELSE credit_limit END AS credit_limit,
  lid AS last_change_id
FROM k WHERE NOT changed OR lst.op <> 'delete'
"""

UPDATE_USER_SUMMARIES_SQL = """
WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) = 1
)
SELECT user_id, count(*) AS n_tx, count(transaction_amount) AS n_amount,
       sum(transaction_amount) AS total_amount, avg(transaction_amount) AS avg_amount,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(*) FILTER (WHERE is_fraud = 1) AS n_fraud,
       max(CAST(timezone('UTC', "timestamp") AS DATE)) AS last_day
FROM p GROUP BY user_id
"""


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``; None only if nothing was ever written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class AccountStore:
    """The stored accounts table with the id of the last change applied to it.

    Versions are written side by side (``v=<n>``); a version becomes current only once
    its progress record is written, so a stop in the middle of a merge is harmless.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _progress(self) -> DataFrame | None:
        return _read_or_none(self.spark, f"{self.root}/progress")

    def state(self) -> tuple[int, int | None]:
        prog = self._progress()
        if prog is None:
            return 0, None
        row = prog.orderBy(F.col("version").desc()).first()
        return int(row["version"]), (None if row["last_change_id"] is None else int(row["last_change_id"]))

    def current(self) -> DataFrame:
        version, _ = self.state()
        return self.spark.read.parquet(f"{self.root}/v={version}")

    def initialise(self, accounts: DataFrame) -> None:
        if self._progress() is not None:
            return
        accounts.withColumn("last_change_id", F.lit(None).cast("long")).select(*ACCOUNT_COLUMNS).write.mode(
            "overwrite"
        ).parquet(f"{self.root}/v=0")
        self._record(0, None)

    def _record(self, version: int, last_change_id: int | None) -> None:
        schema = "version int, last_change_id bigint"
        self.spark.createDataFrame([(version, last_change_id)], schema).write.mode("append").parquet(
            f"{self.root}/progress"
        )

    def apply(self, changes: DataFrame) -> DataFrame:
        """Merges the changes not applied yet and records progress."""
        version, last = self.state()
        pending = changes if last is None else changes.where(F.col("change_id") > F.lit(last))
        top = pending.agg(F.max("change_id").alias("m")).first()["m"]
        if top is None:
            return self.current()
        merged = apply_changes(
            self.current(), pending, "user_id", "change_id", "op", "changed_at", ACCOUNT_VALUES,
            "created_at", ["birth_year", "email"], "last_change_id",
        ).select(*ACCOUNT_COLUMNS)
        merged.write.mode("overwrite").parquet(f"{self.root}/v={version + 1}")
        self._record(version + 1, int(top))
        return self.current()


def apply_account_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accounts table with the whole change feed upserted in commit order.

    The feed is applied in two steps (the changes up to the median id, then the rest) to
    exercise resumption; the result equals a single application.
    """
    store = AccountStore(spark, run_dir(spark, "accounts_store"))
    store.initialise(tables.accounts(spark, tables_dir))
    feed = tables.account_updates(spark, tables_dir)
    middle = feed.agg(F.percentile_approx("change_id", 0.5).alias("m")).first()["m"]
    if middle is not None:
        store.apply(feed.where(F.col("change_id") <= F.lit(middle)))
    return store.apply(feed).select(*ACCOUNT_COLUMNS)


SUMMARY_COLUMNS = [
    "user_id", "n_tx", "n_amount", "total_amount", "avg_amount", "first_ts", "last_ts", "n_fraud",
    "last_day",
]


def merge_summaries(stored: DataFrame, day: DataFrame) -> DataFrame:
    """Folds one day's per-user summary into the stored summary by user_id."""
    s = stored.select("user_id", *[F.col(c).alias(f"s_{c}") for c in SUMMARY_COLUMNS[1:]])
    d = day.select("user_id", *[F.col(c).alias(f"d_{c}") for c in SUMMARY_COLUMNS[1:]])
    j = s.join(d, "user_id", "full_outer")

    def add(c: str):
        return F.coalesce(F.col(f"s_{c}"), F.lit(0)) + F.coalesce(F.col(f"d_{c}"), F.lit(0))

    total = F.when(
        F.col("s_total_amount").isNull() & F.col("d_total_amount").isNull(), F.lit(None).cast("double")
    ).otherwise(
        F.coalesce(F.col("s_total_amount"), F.lit(0.0)) + F.coalesce(F.col("d_total_amount"), F.lit(0.0))
    )
    out = j.select(
        "user_id",
        add("n_tx").alias("n_tx"),
        add("n_amount").alias("n_amount"),
        total.alias("total_amount"),
        F.least("s_first_ts", "d_first_ts").alias("first_ts"),
        F.greatest("s_last_ts", "d_last_ts").alias("last_ts"),
        add("n_fraud").alias("n_fraud"),
        F.greatest("s_last_day", "d_last_day").alias("last_day"),
    )
    return out.withColumn(
        "avg_amount", F.when(F.col("n_amount") > 0, F.col("total_amount") / F.col("n_amount"))
    ).select(*SUMMARY_COLUMNS)


class SummaryStore:
    """The stored per-user summary with the event days already merged into it.

    Each merge writes a new version of the table and then records (day, version); the
    record is what makes a version current, so a stop between the two writes leaves the
    previous version in force and the day is merged again on resume.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        done = _read_or_none(spark, f"{root}/merged_days")
        rows = [] if done is None else done.select("day", "version").collect()
        self.days = {r["day"] for r in rows}
        self.version = max((int(r["version"]) for r in rows), default=0)

    def merged_days(self) -> list:
        return sorted(self.days)

    def current(self) -> DataFrame:
        if self.version == 0:
            schema = T.StructType(
                [
                    T.StructField("user_id", T.StringType()), T.StructField("n_tx", T.LongType()),
                    T.StructField("n_amount", T.LongType()), T.StructField("total_amount", T.DoubleType()),
                    T.StructField("avg_amount", T.DoubleType()), T.StructField("first_ts", T.TimestampType()),
                    T.StructField("last_ts", T.TimestampType()), T.StructField("n_fraud", T.LongType()),
                    T.StructField("last_day", T.DateType()),
                ]
            )
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self.root}/v={self.version}")

    def merge_day(self, day, rows: DataFrame) -> None:
        if day in self.days:
            return
        day_summary = entity_summary(rows, "user_id").withColumn("last_day", F.lit(day))
        v = self.version + 1
        merge_summaries(self.current(), day_summary).write.mode("overwrite").parquet(f"{self.root}/v={v}")
        self.spark.createDataFrame([(day, v)], "day date, version int").write.mode("append").parquet(
            f"{self.root}/merged_days"
        )
        self.days.add(day)
        self.version = v


def update_user_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folds payments into the stored user summary one UTC event day at a time.

    First deliveries are laid out by event date once, so each day's merge reads only its
    own partition.
    """
    root = run_dir(spark, "user_summaries")
    staged = f"{root}/payments_by_date"
    files.write_by_date(payments_once(spark, tables_dir), staged, ts_col="timestamp", date_col="event_date")
    by_date = spark.read.parquet(staged)
    days = sorted(r["event_date"] for r in by_date.select("event_date").distinct().collect())
    store = SummaryStore(spark, f"{root}/store")
    for day in days:
        store.merge_day(day, by_date.where(F.col("event_date") == F.lit(day)))
    return store.current()


def logistic_features(df: DataFrame) -> DataFrame:
    """x = (1, a, h): a = min(amount, 10000) / 1000 (null as 0), h = 1 before 05:00 UTC."""
    return df.select(
        F.col("is_fraud").cast("double").alias("y"),
        (F.least(F.coalesce(F.col("transaction_amount"), F.lit(0.0)), F.lit(10000.0)) / 1000.0).alias("a"),
        F.when(utc_hour("timestamp") < 5, 1.0).otherwise(0.0).alias("h"),
    )


def gradient_step(batch: DataFrame, w: tuple[float, float, float], rate: float = 0.5) -> tuple[int, tuple]:
    """One class-weighted logistic gradient step over a batch, as a single aggregate.

    Positives carry weight N / P (1 without positives), negatives 1; the step is
    w - rate / n * sum c (sigmoid(w.x) - y) x.
    """
    z = F.lit(w[0]) + F.lit(w[1]) * F.col("a") + F.lit(w[2]) * F.col("h")
    sig = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    pos = F.col("y") == 1.0
    r = logistic_features(batch).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pos).alias("p"),
        F.sum(F.when(pos, sig - 1.0).otherwise(0.0)).alias("gp0"),
        F.sum(F.when(pos, (sig - 1.0) * F.col("a")).otherwise(0.0)).alias("gp1"),
        F.sum(F.when(pos, (sig - 1.0) * F.col("h")).otherwise(0.0)).alias("gp2"),
        F.sum(F.when(~pos, sig).otherwise(0.0)).alias("gn0"),
        F.sum(F.when(~pos, sig * F.col("a")).otherwise(0.0)).alias("gn1"),
        F.sum(F.when(~pos, sig * F.col("h")).otherwise(0.0)).alias("gn2"),
    ).first()
    n, p = int(r["n"]), int(r["p"])
    if n == 0:
        return 0, w
    c = (n - p) / p if p > 0 else 1.0
    g = [c * r[f"gp{i}"] + r[f"gn{i}"] for i in range(3)]
    return n, tuple(w[i] - rate / n * g[i] for i in range(3))


def incremental_model_update(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """A class-weighted logistic model updated with one gradient step per UTC event day.

    The coefficients after each day are stored under that day. A later call with the same
    ``state_dir`` resumes from the last stored day, reads the payments as they are then and works on
    the days after it; payments that arrive for a stored day no longer change it.
    """
    root = state_dir or run_dir(spark, "incremental_model")
    coef_path = f"{root}/coefficients"
    stored = _read_or_none(spark, coef_path)
    # One row per day.
    last = None if stored is None else stored.orderBy(F.col("day").desc()).first()
    w = (last.w0, last.w1, last.w2) if last else (0.0, 0.0, 0.0)
    new = payments_once(spark, tables_dir)
    if last:
        new = new.where(utc_date("timestamp") > F.lit(last.day))
    staged = f"{run_dir(spark, 'incremental_days')}/payments_by_date"
    files.write_by_date(new, staged, ts_col="timestamp", date_col="event_date")
    by_date = spark.read.schema(T.StructType([*new.schema.fields, T.StructField("event_date", T.DateType())])).parquet(staged)
    for day in sorted(r["event_date"] for r in by_date.select("event_date").distinct().collect()):
        n, w = gradient_step(by_date.where(F.col("event_date") == F.lit(day)), w)
        if any(math.isnan(v) for v in w):
            raise ArithmeticError(f"coefficients diverged on {day}")
        spark.createDataFrame([(day, n, *w)], "day date, n bigint, w0 double, w1 double, w2 double").write.mode(
            "overwrite"
        ).parquet(f"{coef_path}/batch={day.isoformat()}")
    return spark.read.parquet(coef_path).select("day", "n", "w0", "w1", "w2")
