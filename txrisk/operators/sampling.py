"""Reproducible splits and samples keyed on a row id.

Every decision is a function of the key and a seed, never of partitioning or run order.
Exact per-class counts come from ranking rows by their salted hash inside each class with
the skew-safe running totals, using the hash's top bits as ordered buckets, so the
majority class (99 % of rows) is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.keys import hash_unit, salted_hash
from txrisk.operators.neighbours import nearest
from txrisk.operators.prefix import running_totals

HASH_BUCKET_BITS = 10


def keyed_split(
    df: DataFrame, key: str, weights: Sequence[float] = (0.8, 0.2), seed: int = 42,
    names: Sequence[str] = ("train", "test"), out: str = "split",
) -> DataFrame:
    """Labels each row with one of ``names`` at random in proportion to ``weights``."""
    total = float(sum(weights))
    u = hash_unit(key, seed)
    expr: Column | None = None
    acc = 0.0
    for name, w in list(zip(names, weights))[:-1]:
        acc += w / total
        expr = (F.when(u < F.lit(acc), F.lit(name)) if expr is None else expr.when(u < F.lit(acc), F.lit(name)))
    last = F.lit(names[len(weights) - 1])
    return df.withColumn(out, last if expr is None else expr.otherwise(last))


def rank_within_class(df: DataFrame, label: str, key: str, seed: int) -> DataFrame:
    """Adds ``class_rank`` (1-based position of the row in its class, ordered by the salted
    hash of ``key``, ties by key) and ``class_size``."""
    h = salted_hash(key, seed)
    ranked_in = df.withColumns(
        {"__h": h, "__b": F.shiftrightunsigned(h, 64 - HASH_BUCKET_BITS).cast("long")}
    )
    # Signed hashes: shift the sign bit so buckets rise with the hash value.
    ranked_in = ranked_in.withColumn(
        "__b", F.pmod(F.col("__b") + F.lit(1 << (HASH_BUCKET_BITS - 1)), F.lit(1 << HASH_BUCKET_BITS))
    )
    ranked = running_totals(
        ranked_in, [label], "__b", [F.col("__h"), F.col(key)], {"class_rank": F.lit(1).cast("long")}
    )
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("class_size"))
    # One row per class, and a label has a handful of classes: rows need not move to meet it.
    return ranked.join(F.broadcast(sizes), label, "inner").drop("__h", "__b")


def round_half_up(fraction: float, n: Column) -> Column:
    """round(fraction * n) with halves rounded up, in exact integer arithmetic."""
    f = Fraction(fraction).limit_denominator(1_000_000)
    return F.floor((F.lit(2 * f.numerator) * n + F.lit(f.denominator)) / F.lit(2 * f.denominator)).cast("long")


def stratified_split(
    df: DataFrame, label: str, key: str, test_fraction: float = 0.2, seed: int = 42, out: str = "split"
) -> DataFrame:
    """Exactly round(test_fraction * n) rows of each class go to ``test``."""
    ranked = rank_within_class(df, label, key, seed)
    n_test = round_half_up(test_fraction, F.col("class_size"))
    return ranked.withColumn(
        out, F.when(F.col("class_rank") <= n_test, F.lit("test")).otherwise(F.lit("train"))
    ).drop("class_rank", "class_size")


def stratified_folds(df: DataFrame, label: str, key: str, folds: int = 3, seed: int = 42, out: str = "fold") -> DataFrame:
    """Fold 0..folds-1 per row; each fold holds a 1/folds share of every class (counts
    differ by at most one)."""
    ranked = rank_within_class(df, label, key, seed)
    return ranked.withColumn(out, F.pmod(F.col("class_rank") - 1, F.lit(folds)).cast("int")).drop(
        "class_rank", "class_size"
    )


def undersample_negatives(df: DataFrame, label: str, key: str, ratio: float = 10, seed: int = 42) -> DataFrame:
    """Every positive and exactly min(negatives, ratio * positives) negatives chosen by hash."""
    ranked = rank_within_class(df, label, key, seed)
    positives = df.agg(F.count_if(F.col(label) == 1).alias("__p"))
    j = ranked.crossJoin(F.broadcast(positives))
    keep = (F.col(label) == 1) | (F.col("class_rank") <= F.floor(F.lit(float(ratio)) * F.col("__p")))
    return j.where(keep).drop("class_rank", "class_size", "__p")


def oversample_positives(df: DataFrame, label: str, target: float = 0.25) -> DataFrame:
    """Each negative once and each positive c = max(1, round(target * N / P)) times (halves
    up), numbered ``copy`` 1..c; no positives gives no copies."""
    counts = df.agg(
        F.count_if(F.col(label) == 0).alias("__n"), F.count_if(F.col(label) == 1).alias("__p")
    )
    f = Fraction(target).limit_denominator(1_000_000)
    copies = F.greatest(
        F.lit(1),
        F.floor(
            (F.lit(2 * f.numerator) * F.col("__n") + F.lit(f.denominator) * F.col("__p"))
            / (F.lit(2 * f.denominator) * F.col("__p"))
        ),
    ).cast("int")
    j = df.crossJoin(F.broadcast(counts))
    n_copies = F.when(F.col(label) == 1, copies).otherwise(F.lit(1))
    return j.withColumn("copy", F.explode(F.sequence(F.lit(1), n_copies))).drop("__n", "__p")


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Rows whose salted-hash draw is below ``fraction``; a larger fraction's sample
    contains a smaller one's."""
    return df.where(hash_unit(key, seed) < F.lit(float(fraction)))


def smote(
    df: DataFrame, row_id: str, columns: Sequence[str], k: int = 5, per_row: int = 1, seed: int = 42
) -> DataFrame:
    """Synthetic rows on the lines between rows and their nearest neighbours.

    Each row of ``df`` gives ``per_row`` new ones. Each lies at a drawn share of the way to one of
    the row's ``k`` nearest neighbours, drawn too, over the numeric ``columns``, which count in
    units of their standard deviation; a constant column counts nothing. Returns the row's other
    columns as they are, ``columns`` as doubles, ``neighbour_id``, ``copy`` (from 1) and ``share``.
    Rows with a null in ``columns`` are left out, as is a row without any other.
    """
    columns = list(columns)
    rows = df.dropna(subset=columns).withColumns({c: F.col(c).cast("double") for c in columns})
    spread = rows.agg(*[F.stddev_samp(c).alias(c) for c in columns]).first()
    scaled = rows.select(row_id, *[(F.col(c) / F.lit(spread[c]) if spread[c] else F.lit(0.0)).alias(c) for c in columns])
    near = nearest(scaled, row_id, columns, k)
    count = near.groupBy(row_id).agg(F.max("rank").alias("__k"))
    copies = count.select(row_id, "__k", F.explode(F.sequence(F.lit(1), F.lit(per_row))).alias("copy"))
    draw = F.concat_ws(":", row_id, "copy")
    picked = copies.withColumns({
        "rank": (F.floor(hash_unit(draw, seed) * F.col("__k")) + 1).cast("int"), "share": hash_unit(draw, seed + 1),
    })
    pairs = picked.join(near, [row_id, "rank"]).select(row_id, "copy", "share", F.col("neighbour").alias("neighbour_id"))
    other = rows.select(F.col(row_id).alias("neighbour_id"), *[F.col(c).alias(f"__{c}") for c in columns])
    between = {c: F.col(c) + F.col("share") * (F.col(f"__{c}") - F.col(c)) for c in columns}
    return rows.join(pairs, row_id).join(other, "neighbour_id").withColumns(between).select(*df.columns, "neighbour_id", "copy", "share")
