"""Repeated passages by a sparse suffix array.

Instead of every suffix of every document, only those are kept that start at a minimiser: the
position with the smallest shingle hash of some window. A passage that two documents share
has its minimisers in both. The kept suffixes are sorted across the whole corpus by their
first words. Only where neighbours agree can a passage repeat: there every suffix is taken and
sorted by as many words as a passage needs, so that a text which shares a shorter part never
stands between two that share the whole. Agreeing suffixes in a row make up a passage, which
is extended until the words differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm.common import read, stored
from txrisk.llm.passages import neighbours, room_of, window_minima
from txrisk.llm.tokens import WORD_FACTOR, mix, powers, text_steps, word_hashes

#: Words by which the kept suffixes are sorted and compared.
PREFIX = 20


def sparse_suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """The kept suffixes: ``doc_id``, ``at`` and the sort keys ``k1`` to ``k3``.

    ``k1`` and ``k2`` hold sixteen bits of each of the first eight words in order, ``k3`` a
    hash of all ``PREFIX`` words.
    """
    width = min_words - PREFIX + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_steps(batches):
            words = word_hashes(part.column("text"))
            text, room = room_of(words)
            padded = np.concatenate([words.hashes, np.zeros(PREFIX, np.uint64)])
            shingle, whole = np.zeros(len(text), np.uint64), np.zeros(len(text), np.uint64)
            for i in range(PREFIX):
                whole += padded[i : i + len(text)] * np.uint64(pow(WORD_FACTOR, i + 1, 1 << 64))
                if i == 4:
                    shingle = mix(whole)
            at = window_minima(shingle, room - PREFIX + 1, width)
            keys = [np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)]
            for i in range(8):
                keys[i // 4] = keys[i // 4] << np.uint64(16) | padded[at + i] >> np.uint64(48)
            columns = [part.column("doc_id").to_numpy()[text[at]], at - words.starts[text[at]], *keys, mix(whole[at])]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["doc_id", "at", "k1", "k2", "k3"])

    rows = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, at long, k1 long, k2 long, k3 long")


def passage_starts(docs: DataFrame, places: DataFrame, min_words: int) -> DataFrame:
    """Every suffix whose first ``min_words`` words hold one of ``places`` (``doc_id``, ``at``).

    ``key`` is a hash of these words. ``at`` packs the suffix's first word with sixteen bits of
    the word before it and of the word after the ``min_words``, zero where the text ends.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_steps(batches):
            words = word_hashes(part.column("text"))
            text, room = room_of(words)
            size, ats = len(text), part.column("ats")
            first = np.repeat(words.starts[:-1], ats.value_lengths().to_numpy())
            at = first + ats.flatten().to_numpy()
            # Suffixes from ``min_words - PREFIX`` words before a place up to it hold its words.
            marks = np.bincount(np.maximum(first, at - min_words + PREFIX), minlength=size + 1)
            marks = np.cumsum(marks - np.bincount(at + 1, minlength=size + 1))[:size]
            start = np.flatnonzero((marks > 0) & (room >= min_words))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * powers(WORD_FACTOR, size))])
            keys = mix((sums[start + min_words] - sums[start]) * powers(pow(WORD_FACTOR, -1, 1 << 64), size + 1)[start])
            bits = np.concatenate([words.hashes >> np.uint64(48) | np.uint64(1), np.zeros(1, np.uint64)]).astype(np.int64)
            place = start - words.starts[text[start]]
            before = np.where(place > 0, bits[start - 1], 0)
            after = np.where(room[start] > min_words, bits[start + min_words], 0)
            columns = [keys, part.column("doc_id").to_numpy()[text[start]], place << 32 | before << 16 | after]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["key", "doc_id", "at"])

    wanted = places.groupBy("doc_id").agg(F.collect_set("at").alias("ats"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted.hint("merge"), "doc_id")
    return texts.mapInArrow(run, "key long, doc_id long, at long")


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Number of equal words from the start of both lists."""
    done, step, size = 0, 256, min(len(a), len(b))
    while done < size:
        differ = np.flatnonzero(a[done : min(done + step, size)] != b[done : min(done + step, size)])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return size


def extended(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``passages`` (``a``, ``b``, ``shift``, ``start``, ``stop``) as far as the words agree."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_steps(batches):
            hashes, starts = word_hashes(part.column("text"))
            short = hashes.astype(np.uint32)
            packed = pa.array([short[i:j].tobytes() for i, j in zip(starts, starts[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), packed], names=["doc_id", "words"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for a, b, found, *words in zip(*(batch.column(n).to_pylist() for n in ("a", "b", "found", "a_words", "b_words"))):
                left, right = (np.frombuffer(w, np.uint32) for w in words)
                last = (None, 0)
                for shift, start, stop in sorted((f["shift"], f["start"], f["stop"]) for f in found):
                    if last[0] == shift and start < last[1]:
                        continue
                    start -= common_words(left[: start - shift][::-1], right[:start][::-1])
                    stop += common_words(left[stop - shift :], right[stop:])
                    last = (shift, stop)
                    rows.append((a, b, shift, start, stop))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b", "shift", "start", "stop"])

    pairs = passages.groupBy("a", "b").agg(F.collect_list(F.struct("shift", "start", "stop")).alias("found"))
    ids = passages.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(ids, "doc_id")
    words = stored(texts.mapInArrow(hashed, "doc_id long, words binary").dropDuplicates(["doc_id"]), "passage-words")
    sides = [words.select(F.col("doc_id").alias(s), F.col("words").alias(f"{s}_words")) for s in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(run, "a long, b long, shift long, start long, stop long")


def linked_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """Stretches of ``min_words`` words or more that link each document to the next one by id.

    Columns: ``a``, ``b``, ``shift`` (first word in ``b`` less that in ``a``), ``start`` and
    ``stop`` in ``b``, and ``open``: whether the words around the stretch agree as well, as
    they do where a document between the two shares them.
    """
    pairs = neighbours(sparse_suffixes(docs, min_words), ["k1", "k2", "k3"], "suffix-pairs")
    places = pairs.select(F.explode(F.array(*(F.struct(F.col(s).alias("doc_id"), F.col(f"{s}_at").alias("at")) for s in "ab"))).alias("p"))
    same = neighbours(passage_starts(docs, places.select("p.*"), min_words), ["key"], "passage-pairs")

    # Agreeing suffixes that follow each other on one diagonal are one passage.
    a_start, start = F.shiftright("a_at", 32), F.shiftright("b_at", 32)
    agree = lambda low: (F.shiftright("a_at", low).bitwiseAND(0xFFFF) == F.shiftright("b_at", low).bitwiseAND(0xFFFF)) & (
        F.shiftright("a_at", low).bitwiseAND(0xFFFF) > 0
    )
    steps = same.select("a", "b", (start - a_start).alias("shift"), start.alias("start"), agree(16).alias("before"), agree(0).alias("after"))
    run = F.col("start") - F.dense_rank().over(Window.partitionBy("a", "b", "shift").orderBy("start"))
    ends = (F.min(F.struct("start", "before")).alias("first"), F.max(F.struct("start", "after")).alias("last"))
    found = steps.withColumn("run", run).groupBy("a", "b", "shift", "run").agg(*ends)
    return stored(
        found.select(
            "a", "b", "shift", "first.start", (F.col("last.start") + min_words).alias("stop"), (F.col("first.before") | F.col("last.after")).alias("open")
        ),
        "passages",
    )


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages of at least ``min_words`` words that stand in two documents.

    Columns: ``a``, ``a_start``, ``b``, ``b_start`` (document ids and first words, counted
    from 0) and ``n_words``. Words end at ASCII white space; the case of A-Z doesn't matter.
    A passage that many documents share links each of them to the next one by id, not all to
    all; each place of a passage that a document repeats is linked. Null and short texts have
    no passages, documents without an id are left out, and rows that repeat a document count
    once.
    """
    found = linked_passages(docs, min_words)
    # Where a document between the two by id shares a part, their own passage goes on there.
    whole = found.where("not open").drop("open").unionByName(extended(docs, found.where("open").drop("open")))
    return whole.select(
        "a", (F.col("start") - F.col("shift")).alias("a_start"), "b", F.col("start").alias("b_start"), (F.col("stop") - F.col("start")).alias("n_words")
    )


def passages_across_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of fifty words or more that a document shares with another one."""
    return repeated_passages(read(spark, tables_dir, "documents").select("doc_id", "text"))
