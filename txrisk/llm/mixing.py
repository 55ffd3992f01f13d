"""Mixing sources to target weights by Sainte-Laguë apportionment.

A training mix wants each source at a set weight, not at its size in the corpus. The mix is
made of blocks of equal length. Blocks go to the sources with the highest quotients
``target / (2 k + 1)``, where ``k`` is the number of blocks a source already has, and a source's
blocks go to its shards in the same way. Inside a shard, documents stand in a seeded order,
and evenly spaced blocks from a seeded start are taken; a shard with a larger quota than it has
blocks gives each of them more than once.

Only sizes are shuffled, never texts. A source is split into shards of bounded size, so one that
holds most of the corpus is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm.common import read, stored, text_or_empty
from txrisk.operators.prefix import global_rank

#: Words of a block, and about how many words of a source share a shard.
BLOCK_WORDS, SHARD_WORDS = 32, 1 << 20
#: A source, and so a document, enters the mix at most this many times.
MOST_REPEATS = 3
#: Weights that the sources take in turn, in the order of their names.
WEIGHTS = (5.0, 2.0, 1.0)
WORD, SPACE = r"[^\x20\x09-\x0D]+", r"[\x20\x09-\x0D]+"
PIECES = "array<struct<start:bigint,length:bigint,times:bigint>>"
ADDED = ("source_size", "target", "pieces", "taken")


def word_count() -> Column:
    """Words of ``text`` (stretches without ASCII white space); 0 for null."""
    return F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")


def targets(sources: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Adds ``target`` to ``sources`` (``source``, ``weight``, ``source_size``).

    The targets add up to the size of all sources and are in proportion to the weights, but
    none exceeds ``most_repeats`` times its source's size: what such a source can't take goes to
    the others by weight. A weight of null or 0 gives the target 0.
    """
    cap = F.col("source_size") * most_repeats
    weight = F.coalesce("weight", F.lit(0.0))
    # In the order in which rising targets meet their caps; one row per source.
    met = Window.orderBy(F.coalesce(F.try_divide(cap, weight), F.lit(float("inf"))), "source")
    after = met.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = met.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # What one unit of weight gets if exactly the sources before this one are at their caps.
    # It rises until the last source that is capped, and falls from there.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    unit = sources.withColumn("_unit", F.try_divide(left.cast("double"), F.sum(weight).over(after)))
    level = F.max("_unit").over(everything)
    return unit.withColumn("target", F.coalesce(F.least(cap.cast("double"), weight * level), F.lit(0.0))).drop("_unit")


def apportion(parties: DataFrame, group: str, party: str, votes: str, seats: str) -> DataFrame:
    """Adds ``quota``: the seats of each party of a group, by Sainte-Laguë's highest quotients.

    ``seats`` is the same on all rows of a group. Rounding each share for slightly fewer and
    slightly more seats than there are bounds each quota from both sides; only the few quotients
    in between, about one for each party, are ranked. Equal quotients go by ``party``.
    """
    total = parties.groupBy(group).agg(F.sum(votes).alias("_votes"), (F.count("*") / 2).alias("_half"))
    share = F.coalesce(F.try_divide(F.col(votes), F.col("_votes")), F.lit(0.0))
    bounded = parties.join(total, group).withColumns({
        "_low": F.floor(share * F.greatest(F.col(seats) - F.col("_half"), F.lit(0)) + 0.5),
        "_high": F.floor(share * (F.col(seats) + F.col("_half")) + 0.5),
    })
    open_ = bounded.where("_high > _low").select(
        group, party, votes, F.explode(F.sequence("_low", F.col("_high") - 1)).alias("_seat")
    )
    quotient = F.col(votes) / (2 * F.col("_seat") + 1)
    ranked = global_rank(open_, [F.col(group), quotient.desc(), F.col(party), F.col("_seat")], "_rank")
    first = ranked.groupBy(group).agg(F.min("_rank").alias("_first"))
    left = bounded.groupBy(group).agg((F.first(seats) - F.sum("_low")).alias("_left"))
    won = ranked.join(first, group).join(left, group).where("_rank - _first < _left").groupBy(group, party).agg(F.count("*").alias("_won"))
    return (
        bounded.join(won, [group, party], "left")
        .withColumn("quota", F.col("_low") + F.coalesce("_won", F.lit(0)))
        .drop("_votes", "_half", "_low", "_high", "_won")
    )


def mix(
    docs: DataFrame, weights: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS, most_repeats: int = MOST_REPEATS,
) -> DataFrame:
    """Which words of each document the mix takes, and how often.

    ``docs`` needs ``doc_id``, ``source`` and ``size`` (words; null counts as 0); ``weights`` has
    one row for each ``source``, which may be null, with its ``weight``. Adds ``source_size``,
    ``target`` (words its source should give), ``pieces`` (word ranges of the document with the
    number of times each is taken, 0 included) and ``taken`` (words taken, repeats counted).
    Input columns of these names are replaced, others pass through. Repeated rows count
    separately. Documents without words have no pieces. An empty table gives an empty one. The
    same input and seed give the same mix.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    rows = docs.drop(*ADDED).withColumns({
        "_source": name, "_size": F.coalesce("size", F.lit(0)).cast("long"), "_order": F.xxhash64(F.lit(seed), "doc_id", "size"),
    })
    rows = stored(rows, "mix-sizes")
    sizes = rows.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    sources = sizes.join(weights.select(name.alias("_source"), "weight"), "_source", "left").withColumnRenamed("_source", "source")
    sources = targets(sources, most_repeats).withColumns({
        "_all": F.lit(0), "_blocks": F.round(F.sum("source_size").over(Window.partitionBy()) / block_words).cast("long"),
    })
    sources = stored(apportion(sources, "_all", "source", "target", "_blocks"), "mix-sources").select(
        F.col("source").alias("_source"), "source_size", "target", F.col("quota").alias("_source_quota"),
        F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1)).alias("_shards"),
    )
    rows = rows.join(sources, "_source").withColumn("_shard", F.pmod("_order", "_shards"))
    shards = rows.groupBy("_source", "_shard").agg(
        F.sum("_size").cast("double").alias("_words"), F.first("_source_quota").alias("_source_quota")
    )
    count = F.ceil(F.col("_words") / block_words)
    shards = apportion(shards, "_source", "_shard", "_words", "_source_quota").select(
        "_source", "_shard", count.alias("_blocks"), F.least("quota", count * most_repeats).alias("_quota"),
        F.pmod(F.xxhash64(F.lit(seed), "_source", "_shard"), F.greatest(count, F.lit(1))).alias("_start"),
    )
    place = Window.partitionBy("_source", "_shard").orderBy("_order", "doc_id", "_size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.drop("_source_quota", "_shards").join(shards, ["_source", "_shard"]).withColumn(
        "_from", F.coalesce(F.sum("_size").over(place), F.lit(0))
    )
    # Block k of n is taken as often as (k * quota + start) / n passes whole numbers.
    pieces = f"""CASE WHEN _size = 0 THEN array() ELSE transform(
        sequence(_from div {block_words}, (_from + _size - 1) div {block_words}),
        k -> struct(
            greatest(k * {block_words} - _from, 0L) AS start,
            least((k + 1) * {block_words}, _from + _size) - greatest(k * {block_words}, _from) AS length,
            ((k + 1) * _quota + _start) div _blocks - (k * _quota + _start) div _blocks AS times)) END"""
    return placed.withColumn("pieces", F.expr(pieces).cast(PIECES)).withColumn(
        "taken", F.aggregate("pieces", F.lit(0).cast("long"), lambda sum_, p: sum_ + p["length"] * p["times"])
    ).select(*[c for c in docs.columns if c not in ADDED], *ADDED)


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The texts of the mix: one row per piece taken, with ``doc_id``, ``source``, ``start`` (the
    number of its first word), ``times`` and ``text`` (its words joined by one space).

    ``mixed`` is the result of :func:`mix` over documents with their ``text``.
    """
    words = mixed.where("taken > 0").withColumn("_words", F.filter(F.split("text", SPACE), lambda w: w != ""))
    piece = F.explode(F.filter("pieces", lambda p: p["times"] > 0)).alias("_piece")
    return words.select("doc_id", "source", "_words", piece).selectExpr(
        "doc_id", "source", "_piece.start", "_piece.times",
        "array_join(slice(_words, int(_piece.start) + 1, int(_piece.length)), ' ') AS text",
    )


def weighted_mix(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """How many words of each document enter a mix as large as the corpus.

    The sources, in the order of their names and null last, weigh 5, 2 and 1 in turn.
    """
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", word_count().alias("size"))
    names = docs.select("source").distinct()
    # One row per source.
    turn = (F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1) % len(WEIGHTS)
    weights = names.select("source", F.element_at(F.array(*map(F.lit, WEIGHTS)), turn + 1).alias("weight"))
    return mix(docs, weights, seed).select("doc_id", "size", "source_size", "target", "taken")
