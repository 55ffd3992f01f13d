"""Near-duplicate documents by SetSketch registers, with exact confirmation.

A document is the set of its distinct five-word shingles. A sketch holds, for many hash
functions, the smallest hash value of the set, truncated on an exponentially spaced scale:
two sketches merge by taking the larger register, and two registers agree about as often as
the sets overlap.

1. Sets that are identical form one class; everything below works on classes.
2. Bands of registers put similar classes into common buckets.
3. In every bucket, each class is compared with the most central one, which shares buckets with
   the most others. A link is first estimated from both sketches by maximum likelihood and then
   confirmed on the full sets.
4. In buckets whose classes are still in different components, pairs between components are
   compared too, so no link depends on the choice made in step 3. Heavily edited copies of one
   text fill such buckets without being linked; nearly all of their pairs are ruled out inside
   the join by parity maps, small bitmaps that never rule out a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import read, stored, text_or_empty
from txrisk.llm.graph import components
from txrisk.llm.tokens import mix, shingle_sets, text_steps

#: Registers of a sketch; bands, and registers per band.
REGISTERS, BANDS, WIDTH = 96, 56, 6
#: Ratio between neighbouring register values, and the largest value.
BASE, LARGEST = 1.001, 65534
#: Estimates this far below the threshold (seven standard errors) are not confirmed.
MARGIN = 0.3
#: 64-bit words of a parity map.
PARITY_WORDS = 16
#: Classes of a bucket that one task compares with the whole bucket.
SPLIT = 2000

_RANDOM = np.random.default_rng(20240229)
FACTORS = _RANDOM.integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _RANDOM.integers(0, 1 << 63, REGISTERS, dtype=np.uint64)
BAND_REGISTERS = np.stack([np.sort(_RANDOM.choice(REGISTERS, WIDTH, replace=False)) for _ in range(BANDS)])


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch registers of a non-empty set of 64-bit hashes."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 1024):
        part = shingles[start : start + 1024, None]
        least = np.minimum(least, ((part ^ SHIFTS) * FACTORS).min(axis=0))
    exponential = -np.log1p(-np.minimum((least.astype(np.float64) + 1) / 2.0**64, 1 - 1e-16))
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LARGEST).astype(np.uint16)


def parity_map(shingles: np.ndarray) -> np.ndarray:
    """A bitmap of a set: bit ``i`` tells whether an odd number of its hashes falls on place ``i``.

    A shingle that only one of two sets has changes one bit, so the maps differ in at most as
    many bits as the sets differ in shingles.
    """
    places = (mix(shingles) % np.uint64(64 * PARITY_WORDS)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=64 * PARITY_WORDS) & 1).view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of sets of known sizes, from rows of their registers.

    With ``u`` and ``v`` the sizes' shares, a register is larger in the first set with
    probability ``u - v J``, in the second with ``v - u J``, and equal with ``J``; the
    likelihood of the three counts has its maximum at the smaller root of a quadratic.
    """
    u = size_a / (size_a + size_b)
    v = 1 - u
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    same = a.shape[1] - more - less
    linear = u**2 * (same + less) + v**2 * (same + more)
    square = u * v * a.shape[1]
    return (linear - np.sqrt(np.maximum(linear**2 - 4 * square * u * v * same, 0))) / (2 * square)


def sketches(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_shingles``, ``set_id`` (equal for equal
    sets, null for the empty set), ``registers`` and ``parity`` (see :func:`parity_map`)."""
    words = [f"p{i}" for i in range(PARITY_WORDS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_steps(batches):
            sets = shingle_sets(part.column("text"))
            ids = [int(mix(s + np.uint64(len(s))).sum(dtype=np.uint64).astype(np.int64)) if len(s) else None for s in sets]
            maps = np.stack([parity_map(s) for s in sets])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("text_hash"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(ids, pa.int64()),
                    pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                    pa.StructArray.from_arrays([pa.array(word) for word in maps.T], words),
                ],
                names=["doc_id", "text_hash", "n_shingles", "set_id", "registers", "parity"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")).withColumn("text_hash", F.xxhash64("text"))
    parity = ", ".join(f"{word}: long" for word in words)
    return rows.mapInArrow(
        run, f"doc_id long, text_hash long, n_shingles long, set_id long, registers binary, parity struct<{parity}>"
    )


def buckets(classes: DataFrame) -> DataFrame:
    """Rows ``bucket``, ``set_id``: the buckets of each class, one per band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = FACTORS[:WIDTH]
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
            bands = (mix(rows[:, BAND_REGISTERS].astype(np.uint64) + np.uint64(1)) * factors).sum(axis=2, dtype=np.uint64)
            keys = mix(bands + np.arange(1, BANDS + 1, dtype=np.uint64)).astype(np.int64)
            ids = np.repeat(batch.column("set_id").to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(ids)], names=["bucket", "set_id"])

    return classes.select("set_id", "registers").mapInArrow(run, "bucket long, set_id long")


def likely(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose sketches don't rule out a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("ra", "rb"))
            found = similarity(a, b, batch.column("na").to_numpy(), batch.column("nb").to_numpy())
            yield batch.filter(pa.array(found >= threshold - MARGIN)).select(["a", "b"])

    sides = [
        classes.select(F.col("set_id").alias(s), F.col("registers").alias(f"r{s}"), F.col("n_shingles").alias(f"n{s}")) for s in "ab"
    ]
    return pairs.join(sides[0], "a").join(sides[1], "b").where(
        (F.col("na") >= F.col("nb") * threshold) & (F.col("nb") >= F.col("na") * threshold)
    ).select("a", "b", "ra", "rb", "na", "nb").mapInArrow(run, "a long, b long")


def confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    percent = round(threshold * 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("sa"), batch.column("sb")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    sides = [sets.select(F.col("set_id").alias(s), F.col("shingles").alias(f"s{s}")) for s in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "sa", "sb").mapInArrow(run, "a long, b long")


def full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_id`` and packed ``shingles`` of the documents in ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_steps(batches):
            sets = pa.array([s.tobytes() for s in shingle_sets(part.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("set_id"), sets], names=["set_id", "shingles"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")).withColumn("text_hash", F.xxhash64("text"))
    same = rows["doc_id"].eqNullSafe(wanted["doc_id"]) & (rows["text_hash"] == wanted["text_hash"])
    found = rows.join(wanted, same).select("set_id", "text")
    return found.mapInArrow(run, "set_id long, shingles binary").dropDuplicates(["set_id"])


def open_pairs(placed: DataFrame, groups: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Pairs (``a``, ``b``) that share a bucket, are in different components and may reach the threshold.

    Sets differ by at least as many shingles as their parity maps differ by bits, which bounds
    their similarity from above. A pair comes from the first bucket it shares. Large buckets are
    dealt to several tasks: one side is split, the other copied.
    """
    percent = round(threshold * 100)
    named = placed.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "bucket", "set_id", F.coalesce("component", "set_id").alias("component")
    )
    mixed = (
        named.groupBy("bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count("*") / SPLIT).alias("parts"))
        .where("low <> high")
    )
    named = stored(named.join(mixed.select("bucket", "parts"), "bucket"), "open-buckets")
    members = named.groupBy("set_id").agg(F.sort_array(F.collect_list("bucket")).alias("places"))
    members = members.join(classes.select("set_id", "n_shingles", "parity"), "set_id")
    named = stored(named.join(members, "set_id"), "open-classes")
    a = named.withColumn("part", F.pmod(F.xxhash64("set_id"), "parts")).alias("a")
    b = named.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).alias("b")
    bits = (F.bit_count(F.col(f"a.parity.p{i}").bitwiseXOR(F.col(f"b.parity.p{i}"))) for i in range(PARITY_WORDS))
    different = F.greatest(reduce(Column.__add__, bits), F.abs(F.col("a.n_shingles") - F.col("b.n_shingles")))
    return a.join(
        b,
        (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.part") == F.col("b.part"))
        & (F.col("a.component") < F.col("b.component"))
        & (different * (100 + percent) <= (F.col("a.n_shingles") + F.col("b.n_shingles")) * (100 - percent))
        & (F.array_intersect("a.places", "b.places")[0] == F.col("a.bucket")),
    ).select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))


def near_duplicates(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Groups of similar documents: ``doc_id``, ``n_shingles``, ``component_id``, one row per row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``; ``component_id`` is the smallest ``doc_id`` that links lead to. A text with
    one to four words has one shingle, all its words; null, empty and blank texts have none
    and are linked with nothing. Rows without an id belong to groups but never name them.
    """
    rows = stored(sketches(docs), "sketches")
    classes = stored(
        rows.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "text_hash", "n_shingles")).alias("one"), F.first("registers").alias("registers"), F.first("parity").alias("parity"))
        .select("set_id", "one.*", "registers", "parity"),
        "set-classes",
    )
    placed = buckets(classes)
    shared = placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    placed = stored(placed.join(shared, "bucket"), "buckets")

    # The original of many edited copies is closer to them than they are to each other.
    weights = placed.groupBy("set_id").agg(F.sum("size").alias("weight"))
    leaders = placed.join(weights, "set_id").groupBy("bucket").agg(F.max(F.struct("weight", "set_id")).alias("top"))
    first = placed.join(leaders, "bucket").select(F.col("set_id").alias("a"), F.col("top.set_id").alias("b")).where("a <> b").distinct()
    wanted = classes.join(weights, "set_id", "left_semi")
    sets = stored(full_sets(docs, wanted.select("set_id", "doc_id", "text_hash")), "shingle-sets")
    links = stored(confirmed(likely(first, classes, threshold), sets, threshold), "links")

    groups = components(links)
    pairs = open_pairs(placed, groups, classes, threshold)
    more = confirmed(likely(pairs, classes, threshold), sets, threshold)
    groups = components(groups.toDF("a", "b").unionByName(more))

    labelled = rows.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    names = labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Rows without an id stay, as nothing tells them apart from each other.
    """
    dropped = near_duplicates(docs, threshold).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates and whether it stays."""
    return near_duplicates(read(spark, tables_dir, "documents")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
