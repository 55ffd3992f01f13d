"""Exact de-duplication by most-significant-digit radix partitioning.

Documents are split by successive bytes of their text until every group is a single document
or has ended. The sorted key is the text's UTF-8 bytes written after their number, so its
first digit is the length and two texts that share all digits are the same text: equality is
established by comparing every byte, no digest decides it.

Digits widen from one level to the next. A level only aggregates small digit rows, and only
documents that still share a group with another move on; a group is never gathered in one
task, however many copies it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import read, stored, text_or_empty

#: Bytes of the first digit after the length, and of the widest digit.
FIRST_DIGIT, WIDEST_DIGIT = 64, 1 << 20


def copy_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``keep_id`` and ``group_size``.

    Rows whose texts are identical form a group; ``keep_id`` is its largest ``doc_id`` (null
    if all are null) and ``group_size`` counts its rows. A null text equals the empty text.
    Repeated rows count separately; other columns of ``docs`` pass through unchanged, except
    that columns named like the results are replaced.
    """
    rows = docs.drop("keep_id", "group_size").withColumn("_rest", text_or_empty().cast("binary"))
    rows = rows.withColumn("_group", F.octet_length("_rest").cast("long"))
    done, width = [], FIRST_DIGIT
    while True:
        rows = rows.withColumn("_digit", F.expr(f"substring(_rest, 1, {width})"))
        groups = (
            rows.groupBy("_group", "_digit")
            .agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"), F.max(F.octet_length("_rest")).alias("_left"))
            .where("group_size > 1")
            .withColumn("_next", F.monotonically_increasing_id())
        )
        # Stored, so that the numbers of the groups stay the same when a task is repeated.
        groups = stored(groups, "copy-groups")
        # The number of groups has no bound, so they are never sent to every task.
        split = rows.join(groups.hint("merge"), ["_group", "_digit"], "left")
        open_ = F.coalesce(F.col("_left"), F.lit(0)) > width
        if groups.where(F.col("_left") > width).isEmpty():
            done.append(split)
            break
        split = stored(
            split.withColumn("_rest", F.when(open_, F.expr(f"substring(_rest, {width + 1})"))), "copy-levels"
        )
        done.append(split.where(~open_))
        rows = split.where(open_).withColumn("_group", F.col("_next")).drop("group_size", "keep_id", "_left", "_next")
        width = min(width * 8, WIDEST_DIGIT)
    result = done[0]
    for level in done[1:]:
        result = result.unionByName(level)
    return (
        result.withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")))
        .withColumn("group_size", F.coalesce("group_size", F.lit(1)).cast("long"))
        .drop("_rest", "_group", "_digit", "_left", "_next")
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of identical texts: the one with the largest ``doc_id``.

    Rows repeated with their id are kept once. A document without an id stays only if no
    document with an id has its text.
    """
    own = {c: f"_own_{c}" for c in docs.columns if c in ("keep_id", "group_size")}
    grouped = copy_groups(docs.withColumnsRenamed(own))
    single = grouped.where((F.col("group_size") == 1) | F.col("doc_id").eqNullSafe(F.col("keep_id")))
    repeated = single.where("group_size > 1").dropDuplicates(["doc_id"])
    # Without an id nothing tells copies apart but their text.
    named = repeated.where("doc_id is not null")
    unnamed = single.where("group_size > 1 and doc_id is null").dropDuplicates(["text"])
    return single.where("group_size = 1").unionByName(named).unionByName(unnamed).select(
        *(F.col(own.get(c, c)).alias(c) for c in docs.columns)
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the id of the copy that stays, so that dropped rows can be traced."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", F.sha2(text_or_empty(), 256).alias("text_sha256"))
    return copy_groups(docs).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
