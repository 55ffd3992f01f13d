"""Removal of lines that many documents share, by a sharded minimal perfect hash.

The distinct line hashes that reach the threshold are dealt to shards. Each shard places its
keys with a minimal perfect hash into two compact arrays: a fingerprint and a document count
per key. Lines then probe those arrays: a line's hash selects its shard and slot, and the
fingerprint says whether the slot is the line's own. A shard streams past its probes, so
neither side is ever held whole, and a line that stands in every document is probed in many
tasks at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import read, stored, text_or_empty

#: Keys that one shard holds on average (about 1 MB), and the fewest copies of a shard that share its probes.
SHARD_KEYS, COPIES = 50_000, 16


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit keys."""
    x = keys ^ np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """A minimal perfect hash: distinct keys to the slots 0 to n - 1.

    Level by level, keys that land alone in a bit array keep that bit; the others go on to the
    next level. A key's slot is the number of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        sizes = [int(level.sum()) for level in levels]
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])
        self.before = [np.cumsum(level) - level for level in levels]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            spots = mixed(keys, len(levels)) % np.uint64(2 * len(keys))
            alone = np.bincount(spots.astype(np.int64), minlength=2 * len(keys)) == 1
            levels.append(alone)
            keys = keys[~alone[spots.astype(np.int64)]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; some slot or -1 for keys that the hash was not built from."""
        found = np.full(len(keys), -1)
        for number, level in enumerate(self.levels):
            rest = np.flatnonzero(found < 0)
            spots = (mixed(keys[rest], number) % np.uint64(len(level))).astype(np.int64)
            hit = level[spots]
            found[rest[hit]] = self.offsets[number] + self.before[number][spots[hit]]
        return found

    def packed(self) -> bytes:
        sizes = np.array([len(self.levels), *map(len, self.levels)], np.int64)
        return sizes.tobytes() + b"".join(np.packbits(level).tobytes() for level in self.levels)

    @classmethod
    def unpacked(cls, data: bytes) -> PerfectHash:
        count = int(np.frombuffer(data, np.int64, 1)[0])
        sizes, at, levels = np.frombuffer(data, np.int64, count, 8), 8 * (count + 1), []
        for size in sizes.tolist():
            length = -(-size // 8)
            levels.append(np.unpackbits(np.frombuffer(data, np.uint8, length, at), count=size).astype(bool))
            at += length
        return cls(levels)


def build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """The arrays of one shard from its keys (``hash``, ``print``, ``n_docs``)."""
    keys = rows["hash"].to_numpy(np.int64).view(np.uint64)
    index = PerfectHash.of(keys)
    slots = index.slots(keys)
    prints, counts = np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
    prints[slots], counts[slots] = rows["print"], rows["n_docs"]
    shard = rows["shard"].iloc[0]
    return pd.DataFrame([(shard, index.packed(), prints.tobytes(), counts.tobytes())], columns=["shard", "index", "prints", "counts"])


def probe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Answers probes with the shard that precedes them; returns those that hit, with counts."""
    shard, index, prints, counts = None, None, None, None
    for frame in frames:
        for number, rows in frame.groupby("shard", sort=False):
            if rows["index"].iloc[0] is not None:
                row, rows = rows.iloc[0], rows.iloc[1:]
                shard, index = number, PerfectHash.unpacked(row["index"])
                prints, counts = np.frombuffer(row["prints"], np.int64), np.frombuffer(row["counts"], np.int64)
            if shard != number or not len(rows):
                continue
            slots = index.slots(rows["hash"].to_numpy(np.int64).view(np.uint64))
            hit = (slots >= 0) & (prints[slots] == rows["print"].to_numpy(np.int64))
            yield rows.loc[hit, ["text_key", "line"]].assign(n_docs=counts[slots[hit]])


def copies_of(shards: int, tasks: int) -> int:
    """Copies of each shard, so that all ``tasks`` have probes to answer."""
    return max(COPIES, -(-tasks // shards))


def line_key(line: Column) -> Column:
    """What makes two lines the same: ASCII white space stripped at both ends, A-Z lower-cased."""
    bare = F.btrim(line, F.lit(" \t\n\v\f\r"))
    return F.translate(bare, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shared_lines(docs: DataFrame, min_docs: int, min_chars: int = 1) -> DataFrame:
    """Positions of lines that at least ``min_docs`` rows of ``docs`` (``text``) contain.

    Columns: ``text_key`` (see :func:`text_key`), ``line`` (from 0) and ``n_docs``; one row per
    such line of each distinct text. Lines whose key has fewer than ``min_chars`` characters
    are never reported.
    """
    spark = docs.sparkSession
    keys = F.transform(F.split(text_or_empty(), "\n", -1), line_key)
    lines = docs.select(text_key().alias("text_key"), keys.alias("keys"))
    long_enough = lambda k: F.char_length(k) >= max(min_chars, 1)
    hashed = (F.xxhash64("key").alias("hash"), F.xxhash64(F.lit("print"), "key").alias("print"))
    counts = (
        lines.select(F.explode(F.array_distinct(F.filter("keys", long_enough))).alias("key"))
        .select(*hashed)
        .groupBy("hash", "print")
        .agg(F.count("*").alias("n_docs"))
        .where(F.col("n_docs") >= min_docs)
    )
    counts = stored(counts, "shared-lines")
    shards = max(1, counts.count() // SHARD_KEYS)
    shard = F.pmod(F.xxhash64(F.col("hash")), F.lit(shards))
    index = stored(
        counts.withColumn("shard", shard)
        .groupBy("shard")
        .applyInPandas(build_shard, "shard long, index binary, prints binary, counts binary"),
        "line-index",
    )
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    copies = copies_of(shards, parts)
    copy = F.pmod(F.xxhash64("text_key"), F.lit(copies))
    probes = (
        lines.select("text_key", F.posexplode("keys").alias("line", "key"))
        .where(long_enough(F.col("key")))
        .select("text_key", "line", *hashed)
        .select(shard.alias("shard"), copy.alias("copy"), "text_key", "line", "hash", "print")
    )
    arrays = index.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))
    # pandas would turn whole numbers beside nulls into floats.
    rows = probes.unionByName(arrays, allowMissingColumns=True).fillna(0, ["hash", "print", "line"])
    return (
        rows.withColumn("shard", F.col("shard") * copies + F.col("copy"))
        .repartition(parts, "shard")
        .sortWithinPartitions("shard", F.col("index").isNull())
        .mapInPandas(probe, "text_key string, line int, n_docs long")
        .dropDuplicates(["text_key", "line"])
    )


def text_key() -> Column:
    """Identifies a text, so that answers about its lines find their way back."""
    return F.concat_ws("-", F.xxhash64(text_or_empty()), F.xxhash64(F.lit("text"), text_or_empty()))


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share.

    Lines end at ``\\n``; two are the same if they differ only in surrounding white space and
    the case of A-Z. All occurrences go, in every document; the other lines stay as they are,
    joined by ``\\n``. Adds ``n_lines`` (before) and ``n_dropped``. Null counts as the empty
    text, which is one empty line. Every row counts as a document, repeated rows too; other
    columns pass through.
    """
    shared = shared_lines(docs, min_docs, min_chars).groupBy("text_key").agg(F.sort_array(F.collect_list("line")).alias("_drop"))
    lines = F.split(text_or_empty(), "\n", -1)
    # One mark per line up to the last dropped one, so that both lists are walked once, side by side.
    gap = lambda place, before: F.when(place.isNotNull(), F.concat(F.repeat(F.lit("0"), place - before - 1), F.lit("1")))
    marks = F.split(F.array_join(F.zip_with("_drop", F.concat(F.array(F.lit(-1)), "_drop"), gap), ""), "")
    kept = F.zip_with(lines, marks, lambda line, mark: F.when(mark.eqNullSafe("1"), None).otherwise(line))
    return (
        docs.withColumn("_key", text_key())
        .join(shared.withColumnRenamed("text_key", "_key"), "_key", "left")
        .withColumn("n_lines", F.size(lines).cast("long"))
        .withColumn("n_dropped", F.coalesce(F.size("_drop"), F.lit(0)).cast("long"))
        .withColumn("text", F.when(F.col("_drop").isNull(), text_or_empty()).otherwise(F.array_join(kept, "\n")))
        .drop("_key", "_drop")
    )


def line_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many lines it had and lost, and a digest of the text that stays."""
    cleaned = drop_shared_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: The same result computed with a plain join of lines.
LINE_CLEANUP_SQL = r"""
with numbered as (select row_number() over () as row_no, doc_id, string_split(coalesce(text, ''), chr(10)) as lines from documents),
lines as (
    select row_no, doc_id, unnest(lines) as line, generate_subscripts(lines, 1) as place from numbered
),
keyed as (
    select *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as key
    from lines
),
shared as (select key from keyed where key <> '' group by key having count(distinct row_no) >= 10)
select doc_id, count(*) as n_lines, count(s.key) as n_dropped,
       sha256(coalesce(string_agg(case when s.key is null then line end, chr(10) order by place), '')) as kept_sha256
from keyed left join shared s using (key) group by row_no, doc_id
"""
