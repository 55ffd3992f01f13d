"""Validation and cleaning: first delivery, missing values, rule checks, outliers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.text import clean_lower


def first_delivery(
    df: DataFrame, key: str = "transaction_id", order_by: Sequence[str] = ("ingested_at",)
) -> DataFrame:
    """One row per ``key``: the one first in ``order_by`` (earliest delivery).

    A ``row_number() = 1`` filter lets Spark keep only the best row per key inside each
    input partition before the shuffle (a partial window group limit), so repeats cost
    little network. Keys are near-unique, so no partition grows hot.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def label_per_transaction(
    payments: DataFrame, key: str = "transaction_id", label: str = "is_fraud"
) -> DataFrame:
    """The label of each transaction's first delivery, as a two-column table.

    ``min_by`` has a fixed-width buffer, so this is a hash aggregate with map-side combine.
    """
    return payments.groupBy(key).agg(F.min_by(label, "ingested_at").alias(label))


class MissingColumnsError(ValueError):
    """Raised when a table lacks columns its declared schema requires."""


def enforce_schema(df: DataFrame, schema) -> tuple[DataFrame, DataFrame]:
    """Casts every declared column with ``try_cast`` and reports values that do not fit.

    Returns (typed rows in schema order, violations per column: ``column_name`` and
    ``violations``, the count of non-null values that became null). Raises
    :class:`MissingColumnsError` when a declared column is absent. All counts come from one
    aggregate.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing columns: {', '.join(missing)}")
    typed = df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    checks = [
        F.count_if(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()).alias(f.name)
        for f in schema.fields
    ]
    wide = df.agg(*checks)
    stack = ", ".join(f"'{f.name}', `{f.name}`" for f in schema.fields)
    report = wide.selectExpr(f"stack({len(schema.fields)}, {stack}) as (column_name, violations)")
    return typed, report


def fill_missing(df: DataFrame, cols: Iterable[str], value: str = "missing") -> DataFrame:
    """Null or blank (after trimming) text becomes ``value``; other values are unchanged."""
    return df.withColumns(
        {c: F.when(F.length(F.trim(F.col(c))) > 0, F.col(c)).otherwise(F.lit(value)) for c in cols}
    )


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Removes rows with a null in any of ``cols``."""
    return df.na.drop(how="any", subset=list(cols))


def category_or_unknown(c: Column) -> Column:
    return F.coalesce(clean_lower(c), F.lit("unknown"))


def quality_report(df: DataFrame, rules: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Violations per rule in one pass: ``rules`` are (rule, column, violated predicate).

    All rules are evaluated as conditional counts of a single aggregate and then unpivoted,
    so the table is scanned once however many rules there are.
    """
    aggs = [F.count_if(F.coalesce(pred, F.lit(False))).alias(f"r{i}") for i, (_, _, pred) in enumerate(rules)]
    counts = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    stack = ", ".join(
        f"'{rule}', '{col}', r{i}" for i, (rule, col, _) in enumerate(rules)
    )
    return counts.selectExpr(
        f"stack({len(rules)}, {stack}) as (rule, column_name, violations)", "rows"
    )
