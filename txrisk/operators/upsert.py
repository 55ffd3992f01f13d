"""Change-feed merges into stored tables (upserts with deletes), applied in commit order.

A batch of changes is first folded into one row per key with grouped aggregates (last
change, last delete, first change after it); the result is then merged into the current
table with one outer join. Replaying changes already applied leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold_changes(
    changes: DataFrame,
    key: str,
    seq: str,
    op: str,
    changed_at: str,
    values: Sequence[str],
) -> DataFrame:
    """One row per key: ``__last`` (op and values of the last change), ``__last_seq``,
    ``__last_delete`` (sequence of the last delete, or null) and ``__born`` (time of the
    first change after the last delete, or of the first change when there is none)."""
    last = changes.groupBy(key).agg(
        F.max_by(F.struct(F.col(op).alias("op"), *[F.col(v) for v in values]), seq).alias("__last"),
        F.max(seq).alias("__last_seq"),
        F.max(F.when(F.col(op) == "delete", F.col(seq))).alias("__last_delete"),
    )
    after = (
        changes.join(last.select(key, "__last_delete"), key, "inner")
        .where(F.col("__last_delete").isNull() | (F.col(seq) > F.col("__last_delete")))
        .groupBy(key)
        .agg(F.min_by(F.col(changed_at), F.col(seq)).alias("__born"))
    )
    return last.join(after, key, "left")


def merge_folded(
    current: DataFrame,
    folded: DataFrame,
    key: str,
    values: Sequence[str],
    created: str,
    kept: Sequence[str],
    last_seq_col: str,
) -> DataFrame:
    """Applies folded changes to ``current``: a last delete removes the key; otherwise the
    values and ``last_seq_col`` come from the last change. ``created`` and the ``kept``
    columns survive from the current row unless the key is new or was deleted in this
    batch, in which case the row is born at ``__born`` with null ``kept`` columns."""
    j = current.join(folded, key, "full_outer")
    changed = F.col("__last_seq").isNotNull()
    reborn = changed & (F.col("__last_delete").isNotNull() | F.col(f"__cur_{created}").isNull())
    j = j.where(~changed | (F.col("__last.op") != "delete"))
    out = {
        created: F.when(reborn, F.col("__born")).otherwise(F.col(f"__cur_{created}")),
        **{c: F.when(reborn, F.lit(None)).otherwise(F.col(f"__cur_{c}")) for c in kept},
        **{v: F.when(changed, F.col(f"__last.{v}")).otherwise(F.col(f"__cur_{v}")) for v in values},
        last_seq_col: F.when(changed, F.col("__last_seq")).otherwise(F.col(f"__cur_{last_seq_col}")),
    }
    return j.select(key, *[c.alias(n) for n, c in out.items()])


def apply_changes(
    current: DataFrame,
    changes: DataFrame,
    key: str,
    seq: str,
    op: str,
    changed_at: str,
    values: Sequence[str],
    created: str,
    kept: Sequence[str],
    last_seq_col: str,
) -> DataFrame:
    """``current`` with ``changes`` applied in ``seq`` order (repeated deliveries of a
    change count once)."""
    distinct = changes.distinct()
    folded = fold_changes(distinct, key, seq, op, changed_at, values)
    cur = current.select(
        key, *[F.col(c).alias(f"__cur_{c}") for c in current.columns if c != key]
    )
    return merge_folded(cur, folded, key, values, created, kept, last_seq_col)
