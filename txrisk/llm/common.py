"""Shared helpers of the corpus operators: reading tables, cutting lineage, bounded batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.sources.workspace import stored

__all__ = ["read", "steps", "stored", "text_or_empty", "with_fields"]

#: Text bytes one step of a Python task works on at a time; a single longer text is one step.
STEP_BYTES = 2 << 20


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def with_fields(df: DataFrame, **types: str) -> T.StructType:
    """The schema of ``df`` followed by new nullable fields."""
    return T.StructType([*df.schema.fields, *(T.StructField(n, T.DataType.fromDDL(t), True) for n, t in types.items())])


def steps(batch: pa.RecordBatch, column: str = "text", limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of an Arrow batch that hold at most ``limit`` bytes of text, or one row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, size = 0, 0
    for row, length in enumerate(lengths):
        if size and size + length > limit:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += int(length)
    if start < batch.num_rows:
        yield batch.slice(start)
