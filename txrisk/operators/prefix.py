"""Skew-safe running totals and exact order statistics.

A window ordered over a whole key puts all of that key's rows into one task; a key that
holds a third of the data would stall the job. Here each key is cut into ordered buckets
(time slices, score ranges or hash ranges). Every (key, bucket) is an independent window
partition, and the totals of the key's earlier buckets come from a small per-bucket
aggregate, prefix-summed and joined back. The join and the window share the
(key, bucket) hash partitioning, so the large side is shuffled once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[Column],
    measures: Mapping[str, Column],
    frame: str = "rows",
) -> DataFrame:
    """Adds, for each measure ``m``, the column ``m`` holding its running total per key.

    ``bucket`` must be a long column that never decreases along ``order`` within a key.
    ``frame="rows"`` sums up to the current row; ``"range"`` also includes the rows that
    tie with it on every ``order`` expression. Measures must be non-null numbers.
    """
    keys = list(keys)
    tmp = {name: f"__m_{name}" for name in measures}
    m = df.withColumns({tmp[n]: c for n, c in measures.items()})
    totals = m.groupBy(*keys, bucket).agg(*[F.sum(tmp[n]).alias(f"__t_{n}") for n in measures])
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        bucket,
        *[F.coalesce(F.sum(f"__t_{n}").over(before), F.lit(0)).alias(f"__o_{n}") for n in measures],
    )
    joined = m.join(offsets, [*keys, bucket], "inner")
    w = Window.partitionBy(*keys, bucket).orderBy(*order)
    w = (
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        if frame == "rows"
        else w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = joined.withColumns(
        {n: F.col(f"__o_{n}") + F.sum(tmp[n]).over(w) for n in measures}
    )
    return out.drop(*tmp.values(), *[f"__o_{n}" for n in measures])


def running_max(
    df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[Column], value: Column, name: str,
    with_current: bool = True,
) -> DataFrame:
    """Adds ``name``: the greatest non-null ``value`` among the key's rows up to the current one.

    ``value`` may be a struct, which compares field by field: with its time as first field, the
    greatest is the latest. ``with_current=False`` looks at strictly earlier rows only, which
    gives the previous row. Null without such a value. ``bucket`` is as in :func:`running_totals`.
    """
    keys = list(keys)
    m = df.withColumn("__v", value)
    latest = m.groupBy(*keys, bucket).agg(F.max("__v").alias("__t"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = latest.select(*keys, bucket, F.max("__t").over(before).alias("__o"))
    last = Window.currentRow if with_current else -1
    w = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    joined = m.join(offsets, [*keys, bucket], "inner")
    return joined.withColumn(name, F.greatest("__o", F.max("__v").over(w))).drop("__v", "__o")


def quantile_buckets(
    df: DataFrame, keys: Sequence[str], value: str, buckets: int, accuracy: int = 10_000
) -> DataFrame:
    """Adds ``__bucket``: which of ``buckets`` approximate-quantile ranges of ``value``
    (per key) each row falls in. Bucket ids rise with the value.

    The edges come from ``percentile_approx``, a bounded-memory sketch merged across
    partitions, so no key's values are ever gathered in one place.
    """
    probs = [i / buckets for i in range(1, buckets)]
    if not probs:
        return df.withColumn("__bucket", F.lit(0).cast("long"))
    keys = list(keys)
    edge_agg = F.percentile_approx(F.col(value), probs, accuracy).alias("__edges")
    edges = df.groupBy(*keys).agg(edge_agg) if keys else df.agg(edge_agg)
    joined = df.join(edges, keys, "inner") if keys else df.crossJoin(F.broadcast(edges))
    return joined.withColumn(
        "__bucket",
        F.size(F.filter("__edges", lambda e: e < F.col(value))).cast("long"),
    ).drop("__edges")


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Distinct non-null values per key with their counts ``cnt``, checkpointed once: the
    counts feed several consumers (edges, slice totals, the window, key sizes)."""
    from txrisk.sources.workspace import materialize

    keys = list(keys)
    return materialize(
        df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt"))
    )


def rank_counts(vc: DataFrame, keys: Sequence[str], value: str, buckets: int = 64) -> DataFrame:
    """Adds ``cum`` (rows at or below the value) and ``n`` (rows of the key) to a table of
    distinct values with counts ``cnt``."""
    keys = list(keys)
    vb = quantile_buckets(vc, keys, value, buckets)
    cum = running_totals(vb, keys, "__bucket", [F.col(value)], {"cum": F.col("cnt")})
    n = vc.groupBy(*keys).agg(F.sum("cnt").alias("n")) if keys else vc.agg(F.sum("cnt").alias("n"))
    out = cum.join(n, keys, "inner") if keys else cum.crossJoin(F.broadcast(n))
    return out.drop("__bucket")


def value_counts_with_rank(
    df: DataFrame, keys: Sequence[str], value: str, buckets: int = 64
) -> DataFrame:
    """Distinct non-null values per key with ``cnt`` and ``cum`` (rows at or below the value)
    and ``n`` (non-null rows of the key). The value counts are checkpointed once."""
    return rank_counts(value_counts(df, keys, value), keys, value, buckets)


def quantiles_from_ranked(
    ranked: DataFrame, value: str, probs: Mapping[str, float], keys: Sequence[str] = ()
) -> DataFrame:
    """Interpolated quantiles (see :func:`exact_quantiles`) from :func:`rank_counts` output."""
    keys = list(keys)
    names = list(probs)
    targets = []
    for name in names:
        h = (F.col("n") - 1) * F.lit(float(probs[name]))
        targets.append(
            F.struct(F.lit(name).alias("q"), F.floor(h).alias("r"), F.lit(0).alias("side"), h.alias("h"))
        )
        targets.append(
            F.struct(F.lit(name).alias("q"), F.ceil(h).alias("r"), F.lit(1).alias("side"), h.alias("h"))
        )
    covered = ranked.withColumn(
        "__t",
        F.explode(
            F.filter(
                F.array(*targets),
                lambda t: (t["r"] >= F.col("cum") - F.col("cnt")) & (t["r"] < F.col("cum")),
            )
        ),
    )
    picks = covered.select(
        *keys,
        F.col("__t.q").alias("q"),
        F.col("__t.side").alias("side"),
        F.col("__t.h").alias("h"),
        F.col(value).alias("x"),
    )
    per_q = picks.groupBy(*keys, "q").agg(
        F.max(F.when(F.col("side") == 0, F.col("x"))).alias("lo"),
        F.max(F.when(F.col("side") == 1, F.col("x"))).alias("hi"),
        F.max("h").alias("h"),
    )
    interp = per_q.withColumn(
        "qv", F.col("lo") + (F.col("h") - F.floor("h")) * (F.col("hi") - F.col("lo"))
    )
    grouped = interp.groupBy(*keys) if keys else interp.groupBy()
    return grouped.agg(*[F.max(F.when(F.col("q") == n, F.col("qv"))).alias(n) for n in names])


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Mapping[str, float],
    keys: Sequence[str] = (),
    buckets: int = 64,
) -> DataFrame:
    """Exact quantiles by linear interpolation between order statistics, per key.

    For ``n`` values and probability ``p`` the result is at 0-based rank ``h = (n-1)p``:
    ``x[floor h] + (h - floor h) * (x[ceil h] - x[floor h])`` (the definition of
    ``percentile``). Only the distinct values with their counts are ranked, with the
    skew-safe running totals above; each value row then checks which target ranks it
    covers. Returns one row per key with one column per entry of ``probs``.
    """
    ranked = value_counts_with_rank(df, keys, value, buckets)
    return quantiles_from_ranked(ranked, value, probs, keys)


def smallest_at_share(
    df: DataFrame,
    value: str,
    shares: Mapping[str, tuple[int, int]],
    keys: Sequence[str] = (),
    buckets: int = 64,
) -> DataFrame:
    """Per key, for each share ``num/den``: the smallest value with at least that share of
    the non-null values at or below it. Shares are exact fractions, compared in integers."""
    keys = list(keys)
    ranked = value_counts_with_rank(df, keys, value, buckets)
    grouped = ranked.groupBy(*keys) if keys else ranked.groupBy()
    return grouped.agg(
        *[
            F.min(
                F.when(F.col("cum") * F.lit(den) >= F.lit(num) * F.col("n"), F.col(value))
            ).alias(name)
            for name, (num, den) in shares.items()
        ]
    )


POSITION_BITS = 33


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """1-based position of every row in ``order`` over the whole table, without a
    single-partition window.

    Rows are range-partitioned on the full sort key (Spark samples the key to balance the
    ranges) and sorted within each partition; a row's position inside its partition comes
    from ``monotonically_increasing_id`` (partition index in the high bits, position in
    the low bits). The numbered rows are checkpointed once. Partition sizes are
    prefix-summed into offsets, a table with one row per partition, which is what makes
    its broadcast safe. ``order`` must be a total order
    (end it with a unique column) for ranks to be reproducible.
    """
    from txrisk.sources.workspace import materialize

    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # Checkpointed once, so the partition sizes and the rows come from the same ranges
    # (range bounds are sampled, and a recomputation could draw different ones).
    numbered = materialize(ranged.withColumn("__mid", F.monotonically_increasing_id()))
    local = numbered.withColumns(
        {
            "__pid": F.shiftright(F.col("__mid"), POSITION_BITS),
            "__pos": F.col("__mid").bitwiseAND(F.lit((1 << POSITION_BITS) - 1)),
        }
    )
    sizes = local.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    out = local.join(F.broadcast(offsets), "__pid", "inner")
    return out.withColumn(name, (F.col("__off") + F.col("__pos") + 1)).drop("__mid", "__pid", "__pos", "__off")
