"""Streaming jobs over the payment and scorer tables, each read as a file stream."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import history, model
from txrisk.plans.modeling import fraud_pipeline_path
from txrisk.sources import tables
from txrisk.sources.workspace import run_dir
from txrisk.streaming import runner, stateful

HOUR, DAY = 3_600, 86_400


class StreamJob:
    """Folders of one streaming job: sink and checkpoint."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.spark = spark
        self.root = root or run_dir(spark, name)
        self.sink = f"{self.root}/sink"
        self.checkpoint = f"{self.root}/checkpoint"

    def output(self) -> DataFrame:
        return self.spark.read.parquet(self.sink)


def deduplicate_payment_stream(spark: SparkSession, source: str, job: StreamJob) -> DataFrame:
    """First delivery of every transaction from a payment stream (72-hour state bound)."""
    stream = runner.file_stream(spark, source, tables.PAYMENTS)
    step = stateful.FirstDeliveryDeduplicator(job.root, "transaction_id", "ingested_at", 72 * HOUR)
    runner.run_batches(stream, step, job.checkpoint)
    return spark.read.schema(tables.PAYMENTS).parquet(step.sink).select(*tables.PAYMENT_COLUMNS)


def stream_deduplicate_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payments table read as a stream and reduced to first deliveries."""
    job = StreamJob(spark, "stream_dedup")
    return deduplicate_payment_stream(spark, tables.table_path(tables_dir, "payments"), job)


def user_velocity_stream(spark: SparkSession, source: str, job: StreamJob, close: bool = True) -> DataFrame:
    """Per-user 1-hour and 24-hour counts and sums from a payment stream; rows may arrive
    up to 96 hours late. With ``close`` the input counts as ended, which adds the rows still
    waiting for late ones; the job can go on later all the same."""

    def compute(rows: DataFrame) -> DataFrame:
        totals = history.trailing_window_totals(rows, "user_id", {"1h": HOUR, "24h": DAY})
        names = {f"{what}_{span}": f"user_{what}_{span}" for span in ("1h", "24h") for what in ("count", "sum")}
        return totals.select("transaction_id", "user_id", "timestamp", *[F.col(c).alias(n) for c, n in names.items()])

    step = stateful.EventTimeStep(
        job.root, tables.PAYMENTS, ["transaction_id"], "timestamp", "ingested_at", 96 * HOUR, compute, "timestamp", lookback_seconds=DAY
    )
    runner.run_batches(runner.file_stream(spark, source, tables.PAYMENTS), step, job.checkpoint)
    return step.output(spark, close)


def stream_user_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User velocity computed on the payments table read as a stream."""
    job = StreamJob(spark, "stream_velocity")
    return user_velocity_stream(spark, tables.table_path(tables_dir, "payments"), job)


def score_stream(stream: DataFrame, fitted: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """Stateless scoring of every arriving row with the saved pipeline. Rows without an
    amount are scored on a placeholder and their results masked to null, which keeps
    the operator a single row-local projection."""
    has_amount = F.col("transaction_amount").isNotNull() & ~F.isnan("transaction_amount")
    filled = stream.withColumn("__has_amount", has_amount).withColumn(
        "transaction_amount", F.coalesce(F.col("transaction_amount"), F.lit(0.0))
    )
    scored = model.score(fitted, filled, threshold)
    return scored.select(
        "transaction_id",
        "ingested_at",
        F.when(F.col("__has_amount"), F.col("fraud_probability")).alias("fraud_probability"),
        F.when(F.col("__has_amount"), F.col("prediction")).alias("prediction"),
    )


def score_payment_stream(
    spark: SparkSession, source: str, pipeline_path: str, job: StreamJob
) -> DataFrame:
    stream = runner.file_stream(spark, source, tables.PAYMENTS)
    out = score_stream(stream, PipelineModel.load(pipeline_path))
    runner.run_available(out, job.sink, job.checkpoint)
    return job.output()


def stream_score_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the payment stream scored with the saved fraud pipeline."""
    path = fraud_pipeline_path(spark, tables_dir)
    job = StreamJob(spark, "stream_score")
    return score_payment_stream(spark, tables.table_path(tables_dir, "payments"), path, job)


def alert_windows(rows: DataFrame) -> DataFrame:
    """Scored rows, alerts and errors per model version and hour."""
    counts = rows.groupBy("model_version", F.window("scored_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("volume"),
        F.count_if(F.col("decision").isin("review", "decline")).alias("alerts"),
        F.count_if(F.col("decision") == "error").alias("errors"),
    )
    return counts.select(
        "model_version", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "volume", "alerts", "errors", (F.col("alerts") / F.col("volume")).alias("alert_rate"),
    )


def monitor_alert_stream(spark: SparkSession, source: str, job: StreamJob, close: bool = True) -> DataFrame:
    """Hourly event-time windows of scored rows, alerts and errors per model version,
    each emitted once closed (10 minutes of lateness); repeats count once. With ``close`` the
    open windows are added; the job can go on later all the same."""
    step = stateful.EventTimeStep(
        job.root, tables.RISK_SCORES, ["transaction_id", "model_version"], "scored_at", "scored_at", 600, alert_windows, "window_start",
        align_seconds=HOUR,
    )
    runner.run_batches(runner.file_stream(spark, source, tables.RISK_SCORES), step, job.checkpoint)
    return step.output(spark, close)


def stream_monitor_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed hourly alert windows over the scorer log read as a stream."""
    job = StreamJob(spark, "stream_monitor")
    return monitor_alert_stream(spark, tables.table_path(tables_dir, "risk_scores"), job)
