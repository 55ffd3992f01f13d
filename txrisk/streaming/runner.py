"""Stream sources, sinks and the run loop shared by the streaming jobs.

A job reads its table as a file stream, writes to a file sink with a checkpoint (an
exactly-once pair: a restart from the checkpoint neither loses nor repeats output), and
runs with ``availableNow`` so it processes what has arrived and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path`` (file or folder). A file stream over a single
    file needs a glob, otherwise the file itself is taken for the base folder."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def file_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(exact_glob(path))


def run_available(stream: DataFrame, sink: str, checkpoint: str, name: str | None = None) -> None:
    """Processes everything available into a Parquet sink, then stops."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    _await(writer.start())


def _await(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def run_batches(stream: DataFrame, step, checkpoint: str) -> None:
    """Processes everything available with ``step(batch_df, batch_id)``, then stops."""
    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    _await(writer.trigger(availableNow=True).start())
