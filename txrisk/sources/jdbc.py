"""Parallel reads of a relational table, sliced by ranges of a numeric key.

The bounds are asked from the database itself (one tiny aggregate query), then Spark
issues one range query per slice, so every row is read exactly once whatever the number
of slices. A text id holding digits is cast to a number inside the database query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key_expr: str, properties: dict) -> tuple[int, int]:
    query = f"(SELECT MIN({key_expr}) AS lo, MAX({key_expr}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return int(row[0]), int(row[1])


def read_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    num_partitions: int,
    properties: dict | None = None,
    numeric_type: str = "BIGINT",
) -> DataFrame:
    """Reads ``table`` in ``num_partitions`` slices over ranges of ``CAST(key AS numeric)``.

    Slices cover [lower, upper] with open-ended first and last slices, so rows outside
    the bounds (or with a null key, which go to the first slice) are still read once.
    """
    props = dict(properties or {})
    key_num = f"CAST({key} AS {numeric_type})"
    lo, hi = key_bounds(spark, url, table, key_num, props)
    sliced = f"(SELECT t.*, {key_num} AS slice_key__ FROM {table} t) src"
    df = spark.read.jdbc(
        url,
        sliced,
        column="slice_key__",
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, num_partitions),
        properties=props,
    )
    return df.drop("slice_key__")
