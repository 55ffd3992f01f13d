"""Stateful steps over micro-batches that keep what they still need in time-partitioned storage.

A step writes under its micro-batch id and reads only what earlier batches wrote, so a batch
replayed after a failure overwrites exactly what it wrote before. It adds rows and never rewrites
older ones. Hours that can no longer matter are not read again and can be deleted at any time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND, epoch_floor
from txrisk.operators.clean import first_delivery


def _written(df: DataFrame, path: str, batch_id: int, hour_of: str) -> None:
    """Writes ``df`` by hour. Each task gets a stretch of hours, or a part of a large one, so that it
    writes few files."""
    hours = df.withColumn("hour", epoch_floor(hour_of, MICROS_PER_HOUR))
    spread = hours.repartitionByRange(F.col("hour"), F.xxhash64(*df.columns))
    spread.write.mode("overwrite").partitionBy("hour").parquet(f"{path}/batch={batch_id}")


def _with_longs(schema: T.StructType, *names: str) -> T.StructType:
    return T.StructType([*schema.fields, *(T.StructField(n, T.LongType()) for n in names)])


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """What all batches wrote to ``path``, with the partition columns ``batch`` and ``hour``; None
    before the first batch."""
    try:
        return spark.read.schema(_with_longs(schema, "batch", "hour")).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class FirstDeliveryDeduplicator:
    """``foreachBatch`` step that emits each key once, as its earliest arrival.

    The earliest copy inside a micro-batch is chosen exactly. Keys that earlier batches emitted
    within ``bound_seconds`` before this batch's first arrival are then removed. The sink is laid out
    by arrival hour and serves as the only state, so a batch writes nothing but its own new rows.
    """

    def __init__(self, root: str, key: str, arrival: str, bound_seconds: int):
        self.sink = f"{root.rstrip('/')}/sink"
        self.key = key
        self.arrival = arrival
        self.bound = bound_seconds * MICROS_PER_SECOND

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        first = first_delivery(batch, self.key, [self.arrival]).persist()
        try:
            earliest = first.agg(F.min(F.unix_micros(self.arrival))).first()[0]
            known = _stored(batch.sparkSession, self.sink, batch.schema)
            if known is not None and earliest is not None:
                recent = (F.col("batch") < batch_id) & (F.col("hour") >= (earliest - self.bound) // MICROS_PER_HOUR)
                first = first.join(known.where(recent).select(self.key), self.key, "left_anti")
            _written(first, self.sink, batch_id, self.arrival)
        finally:
            first.unpersist()


class EventTimeStep:
    """``foreachBatch`` step that computes results once late rows can no longer change them.

    Rows wait in storage by event hour. When ``arrival`` has passed an event time by
    ``lateness_seconds``, nothing older is expected: ``compute``, an ordinary batch function, then
    gets the rows up to there and ``lookback_seconds`` back, and its rows whose ``result_time`` has
    not been emitted yet go to the sink. Rows that arrive later than that are dropped, and repeats
    of ``keys`` count once, as their first arrival. ``align_seconds`` keeps whole windows together.
    """

    def __init__(
        self, root: str, schema: T.StructType, keys: Sequence[str], time: str, arrival: str, lateness_seconds: int,
        compute: Callable[[DataFrame], DataFrame], result_time: str, lookback_seconds: int = 0, align_seconds: int = 1,
    ):
        self.rows, self.sink, self.progress = (f"{root.rstrip('/')}/{name}" for name in ("rows", "sink", "progress"))
        self.schema, self.keys, self.time, self.arrival = schema, list(keys), time, arrival
        self.compute, self.result_time = compute, result_time
        self.lateness, self.lookback, self.align = (s * MICROS_PER_SECOND for s in (lateness_seconds, lookback_seconds, align_seconds))

    def _reached(self, spark: SparkSession, before: int | None = None) -> tuple[int | None, int | None]:
        """Up to which event time results were emitted, and the latest arrival, in microseconds."""
        reached = _stored(spark, self.progress, _with_longs(T.StructType(), "emitted", "latest"))
        if reached is None:
            return None, None
        if before is not None:
            reached = reached.where(F.col("batch") < before)
        last = reached.orderBy(F.col("batch").desc()).first()
        return (last.emitted, last.latest) if last else (None, None)

    def _since(self, micros: int | None, column: str) -> Column:
        return F.lit(True) if micros is None else F.unix_micros(column) >= micros

    def _held(self, spark: SparkSession, since: int | None) -> DataFrame:
        rows = _stored(spark, self.rows, self.schema)
        if rows is None:
            return spark.createDataFrame([], _with_longs(self.schema, "batch"))
        hours = F.lit(True) if since is None else F.col("hour") >= since // MICROS_PER_HOUR
        return rows.where(hours & self._since(since, self.time)).drop("hour")

    def _results(self, held: DataFrame, since: int | None) -> DataFrame:
        return self.compute(held.drop("batch")).where(self._since(since, self.result_time))

    def _back(self, since: int | None) -> int | None:
        return None if since is None else since - self.lookback

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        emitted, latest = self._reached(spark, batch_id)
        earlier = self._held(spark, emitted).where(F.col("batch") < batch_id)
        fresh = first_delivery(batch, self.keys, [self.arrival]).where(self._since(emitted, self.time))
        _written(fresh.join(earlier.select(*self.keys), self.keys, "left_anti"), self.rows, batch_id, self.time)
        arrived = batch.agg(F.max(F.unix_micros(self.arrival))).first()[0]
        latest = max((t for t in (latest, arrived) if t is not None), default=None)
        if latest is not None:
            ready = (latest - self.lateness) // self.align * self.align
            ready = ready if emitted is None else max(ready, emitted)
            due = self._held(spark, self._back(emitted)).where((F.col("batch") <= batch_id) & (F.unix_micros(self.time) < ready))
            self._results(due, emitted).write.mode("overwrite").parquet(f"{self.sink}/batch={batch_id}")
            emitted = ready
        spark.createDataFrame([(emitted, latest)], "emitted long, latest long").write.mode("overwrite").parquet(
            f"{self.progress}/batch={batch_id}/hour=0"
        )

    def output(self, spark: SparkSession, closed: bool) -> DataFrame:
        """The emitted results and, if the input is ``closed``, those of the rows that still wait.

        Closing changes nothing that is stored: input that follows after all still counts, and the
        results of waiting rows are then computed again.
        """
        emitted, _ = self._reached(spark)
        waiting = self._results(self._held(spark, self._back(emitted)), emitted)
        try:
            final = spark.read.schema(waiting.schema).parquet(self.sink).select(waiting.columns)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            final = waiting.limit(0)
        return final.unionByName(waiting) if closed else final
