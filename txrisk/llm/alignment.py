"""Aligning the tokens of two tokenizers by interval coalescing.

Both tokenizers cut the same bytes, each in its own way. Sorting the tokens of both by their
start and keeping a running maximum of their ends shows where the cuts meet: a group ends where
the next start reaches that maximum. Inside a group, every pair of overlapping tokens is a link.

Counts of linked ids over the whole corpus tell which tokens correspond. Most links hold one of
few frequent pairs. Pairs that hold more than a fixed share of all links, of which there can
only be so many, are sent to the tasks that score documents; links of all other pairs meet their
counts in a join.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txrisk.llm.common import read, steps, stored, with_fields

#: At most so many pairs of ids are sent to every task.
FREQUENT_PAIRS = 1 << 19
#: Text bytes that are encoded at once, and id pairs that a task gathers before it counts them.
ENCODE_BYTES, COUNT_PAIRS = 1 << 19, 1 << 22
#: How byte-level vocabularies cut a text into words, and from how many characters a text is long.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_TEXT = 100_000
#: An id pair is ``a << 32 | b``.
SHIFT = 32
#: Columns that :func:`align` adds.
ALIGNED = {
    "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string", "groups_sha256": "string",
    "pairs": "array<long>", "times": "array<int>",
}


class Tokens(NamedTuple):
    """Token ids of consecutive texts, the bytes of each id, and the tokens of each text."""

    ids: np.ndarray
    counts: np.ndarray


class Pieces(NamedTuple):
    """The bytes of each token id: ``data[starts[i]:starts[i + 1]]``."""

    data: np.ndarray
    starts: np.ndarray

    def lengths(self, ids: np.ndarray) -> np.ndarray:
        return self.starts[ids + 1] - self.starts[ids]

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the tokens one after the other."""
        lengths = self.lengths(ids)
        return self.data[np.arange(lengths.sum()) + np.repeat(self.starts[ids] - (np.cumsum(lengths) - lengths), lengths)]


def pieces(tokens: list[bytes]) -> Pieces:
    return Pieces(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)]))


def _flat(ids: list[list[int]]) -> Tokens:
    counts = np.fromiter(map(len, ids), np.int64, len(ids))
    return Tokens(np.fromiter(itertools.chain.from_iterable(ids), np.int64, counts.sum()), counts)


def byte_level(path: str) -> tuple[Callable[[list[str]], Tokens], Pieces]:
    """Encoder and token bytes of a byte-level BPE file of the ``tokenizers`` library.

    Special tokens inside a text are ordinary text. Such a vocabulary writes printable Latin-1
    bytes as themselves and the others, in order, as the characters from U+0100 on. Where its
    ids follow the order of the merges, ``tiktoken`` gives the same ids in a fifth of the time;
    long texts are left to ``tokenizers``, as a long run of white space overflows the stack of
    ``tiktoken``'s pattern.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenizer.no_padding()
    tokenizer.no_truncation()
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    entries = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    tokens = [bytes(byte.get(c, 0) for c in entry) for entry in entries]
    with open(path, encoding="utf-8") as file:
        merges = json.load(file)["model"]["merges"]
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in merges]
    by_rank = None
    if merged == entries[256 : 256 + len(merged)]:
        ranks = {token: i for i, token in enumerate(tokens[: 256 + len(merged)])}
        by_rank = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(texts: list[str]) -> Tokens:
        if by_rank and max(map(len, texts), default=0) < LONG_TEXT:
            return _flat([by_rank.encode_ordinary(" " + t) for t in texts])
        return _flat([e.ids for e in tokenizer.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)])

    return encode, pieces(tokens)


def byte_fallback(path: str) -> tuple[Callable[[list[str]], Tokens], Pieces]:
    """Encoder and token bytes of a ``sentencepiece`` model that adds a space before the text."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def token(i: int) -> bytes:
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

    return lambda texts: _flat(model.encode(texts, num_threads=1)), pieces([token(i) for i in range(model.get_piece_size())])


class Groups(NamedTuple):
    """Tokens of two tokenizers in the order of their groups, and links between them.

    ``order`` numbers A's tokens from 0 and B's from the number of A's; ``group`` is the group of
    each of them. ``a`` and ``b`` are the numbers of linked tokens.
    """

    order: np.ndarray
    group: np.ndarray
    a: np.ndarray
    b: np.ndarray


def coalesce(a_lengths: np.ndarray, b_lengths: np.ndarray) -> Groups:
    """Groups and links of two series of tokens that cut the same bytes."""
    a_end, b_end = np.cumsum(a_lengths), np.cumsum(b_lengths)
    starts = np.concatenate([a_end - a_lengths, b_end - b_lengths])
    from_b = np.repeat([0, 1], [len(a_end), len(b_end)])
    order = np.lexsort([from_b, starts])
    reached = np.maximum.accumulate(np.concatenate([a_end, b_end])[order])
    group = np.cumsum(np.concatenate([[0], starts[order][1:] >= reached[:-1]])[: len(order)])
    # A's tokens of a group before B's.
    by_group = np.lexsort([from_b[order], group])
    first = np.searchsorted(b_end, a_end - a_lengths, "right")
    last = np.searchsorted(b_end - b_lengths, a_end, "left")
    links = last - first
    a = np.repeat(np.arange(len(a_end)), links)
    b = np.arange(links.sum()) + np.repeat(first - (np.cumsum(links) - links), links)
    return Groups(order[by_group], group[by_group], a, b)


def _align(texts: list[str], encode_a, a_pieces: Pieces, encode_b, b_pieces: Pieces, words: list[str]) -> list[tuple]:
    """The row of each text: number of A's and B's tokens, groups and links, the groups written
    out, the distinct linked id pairs and how many links hold each."""
    a, b = encode_a(texts), encode_b(texts)
    sizes = np.array([len(t.encode()) + 1 for t in texts])

    def cut_right(tokens: Tokens, of: Pieces) -> np.ndarray:
        """Which texts their tokens give back byte by byte."""
        got, text = of.joined(tokens.ids), np.repeat(np.arange(len(texts)), tokens.counts)
        lengths = np.bincount(text, of.lengths(tokens.ids), len(texts)).astype(np.int64)
        ends = np.cumsum(lengths)
        return np.array([
            t != "" and n == size and got[end - n : end].tobytes() == b" " + t.encode()
            for t, n, size, end in zip(texts, lengths.tolist(), sizes.tolist(), ends.tolist())
        ])

    right = cut_right(a, a_pieces) & cut_right(b, b_pieces)
    a_ids, b_ids = a.ids[np.repeat(right, a.counts)], b.ids[np.repeat(right, b.counts)]
    a_counts, b_counts = np.where(right, a.counts, 0), np.where(right, b.counts, 0)
    found = coalesce(a_pieces.lengths(a_ids), b_pieces.lengths(b_ids))
    # Texts end where both tokenizers have a cut, so no group or link spans two of them.
    token_text = np.concatenate([np.repeat(np.arange(len(texts)), a_counts), np.repeat(np.arange(len(texts)), b_counts)])[found.order]
    from_b, ids = found.order >= len(a_ids), np.concatenate([a_ids, b_ids])[found.order]
    # What follows each token: 0 "," inside, 1 "|" after A's last, 2 ";" after B's last, 3 nothing.
    side = np.append(from_b[1:] != from_b[:-1], True)
    mark = np.where(side, np.where(from_b, 2, 1), 0)
    ends = np.cumsum(a_counts + b_counts)
    mark[ends[right] - 1] = 3
    written = [words[i] for i in (ids * 4 + mark).tolist()]
    new_group = np.append(True, found.group[1:] != found.group[:-1])[: len(found.group)]
    groups = np.bincount(token_text[new_group], minlength=len(texts))
    link_text = np.repeat(np.arange(len(texts)), a_counts)[found.a]
    links = np.bincount(link_text, minlength=len(texts))
    bounds = np.concatenate([[0], np.cumsum(links)])
    codes = a_ids[found.a] << SHIFT | b_ids[found.b]
    rows = []
    for i, end in enumerate(ends.tolist()):
        pairs, times = np.unique(codes[bounds[i] : bounds[i + 1]], return_counts=True)
        text = "".join(written[end - int(a_counts[i] + b_counts[i]) : end])
        rows.append((int(a_counts[i]), int(b_counts[i]), int(groups[i]), int(links[i]), text, pairs, times))
    return rows


def align(docs: DataFrame, byte_file: str, piece_file: str, write_groups: bool = True) -> DataFrame:
    """Aligns the tokens of each ``text`` of ``docs`` under two vocabularies.

    ``byte_file`` is a byte-level BPE of the ``tokenizers`` library (A), ``piece_file`` a
    ``sentencepiece`` model (B); executors read them at the same paths. Both encode a space and
    the text. Adds ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` (A's and B's ids of
    each group, as ``a1,a2|b1;a3|b2,b3``; null without ``write_groups``), ``groups_sha256``,
    ``pairs`` (distinct linked ids, ``a << 32 | b``) and ``times`` (links that hold each pair).
    Input columns of these names are replaced, others pass through. A text that is null or
    empty, or that a tokenizer changes, has no tokens: zeros, empty texts and no pairs.
    """
    docs = docs.drop(*ALIGNED)
    schema = with_fields(docs, **ALIGNED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        a, b = byte_level(byte_file), byte_fallback(piece_file)
        words = [f"{i}{mark}" for i in range(max(len(a[1].starts), len(b[1].starts))) for mark in (",", "|", ";", "")]
        for batch in batches:
            for part in steps(batch, limit=ENCODE_BYTES):
                rows = _align([t or "" for t in part.column("text").to_pylist()], *a, *b, words)
                counts = [pa.array([r[k] for r in rows], pa.int64()) for k in range(4)]
                groups = pa.array([r[4] if write_groups else None for r in rows], pa.string())
                digests = pa.array([r[4] and hashlib.sha256(r[4].encode()).hexdigest() for r in rows], pa.string())
                offsets = pa.array(np.cumsum([0, *(len(r[5]) for r in rows)]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([r[k] for r in rows]), kind)) for k, kind in ((5, pa.int64()), (6, pa.int32()))]
                yield pa.RecordBatch.from_arrays([*part.columns, *counts, groups, digests, *lists], names=schema.names)

    return docs.mapInArrow(run, schema)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Links of the whole corpus by id pair: ``pair``, ``n`` and ``best``, whether no other pair
    with the same id of B has more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            pairs, place = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
            order = np.argsort(place, kind="stable")
            sums = np.concatenate([[0], np.cumsum(np.concatenate([t for _, t in held])[order], dtype=np.int64)])
            bounds = np.searchsorted(place[order], np.arange(len(pairs) + 1))
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(np.diff(sums[bounds]))], names=["pair", "n"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            held.append((batch.column("pairs").flatten().to_numpy(), batch.column("times").flatten().to_numpy()))
            if sum(len(p) for p, _ in held) >= COUNT_PAIRS:
                yield counted()
                held = []
        if held:
            yield counted()

    counts = aligned.select("pairs", "times").mapInArrow(run, "pair long, n long")
    counts = stored(counts.groupBy("pair").agg(F.sum("n").alias("n")), "aligned-pairs")
    b = F.col("pair").bitwiseAND(F.lit((1 << SHIFT) - 1))
    most = counts.groupBy(b.alias("_b")).agg(F.max("n").alias("_most"))
    return counts.withColumn("_b", b).join(most, "_b").select("pair", "n", (F.col("n") == F.col("_most")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Adds to the result of :func:`align` ``n_best``, the links whose pair is the most frequent of
    its B id (ties included), and ``count_sum``, the sum of the counts of all links.

    ``counts`` is the result of :func:`count_pairs`. Pairs that hold at least one in
    ``frequent_pairs`` of all links, so at most ``frequent_pairs`` of them, go to every task.
    """
    counts = stored(counts, "aligned-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = counts.where(F.col("n") >= F.lit(total / frequent_pairs)).toArrow().combine_chunks()
    columns = [np.asarray(frequent.column(c).to_numpy(), kind) for c, kind in (("pair", np.int64), ("n", np.int64), ("best", np.int64))]
    order = np.argsort(columns[0])
    table = aligned.sparkSession.sparkContext.broadcast([np.append(c[order], -1) for c in columns])
    docs = aligned.drop("n_best", "count_sum")
    schema = with_fields(docs.drop("pairs", "times"), _best="long", _sum="long", _rare="array<long>", _times="array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, best = table.value
        for batch in batches:
            pairs, times = (batch.column(c) for c in ("pairs", "times"))
            starts = pairs.offsets.to_numpy().astype(np.int64) - pairs.offsets[0].as_py()
            pairs, times = pairs.flatten().to_numpy(), times.flatten().to_numpy()
            at = np.searchsorted(keys[:-1], pairs)
            known = keys[at] == pairs

            def per_text(values: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[starts])

            offsets = pa.array(np.concatenate([[0], np.cumsum(per_text(~known))]), pa.int32())
            rare = [pa.ListArray.from_arrays(offsets, pa.array(v[~known], kind)) for v, kind in ((pairs, pa.int64()), (times, pa.int32()))]
            added = [pa.array(per_text(np.where(known, times * v[at], 0))) for v in (best, n)]
            kept = [c for c, name in zip(batch.columns, batch.schema.names) if name not in ("pairs", "times")]
            yield pa.RecordBatch.from_arrays([*kept, *added, *rare], names=schema.names)

    scored = stored(docs.mapInArrow(run, schema).withColumn("_row", F.monotonically_increasing_id()), "aligned-texts")
    links = scored.select("_row", F.explode(F.arrays_zip("_rare", "_times")).alias("_link")).select("_row", F.col("_link._rare").alias("pair"), "_link._times")
    rest = links.join(counts, "pair").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("_times")).otherwise(0)).alias("_more_best"), F.sum(F.col("_times") * F.col("n")).alias("_more_sum")
    )
    return (
        scored.join(rest, "_row", "left")
        .withColumn("n_best", F.col("_best") + F.coalesce("_more_best", F.lit(0)))
        .withColumn("count_sum", F.col("_sum") + F.coalesce("_more_sum", F.lit(0)))
        .drop("_row", "_best", "_sum", "_rare", "_times", "_more_best", "_more_sum")
    )


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How well the tokens of a byte-level and a byte-fallback vocabulary match in each document.

    A vocabulary can be replaced without training anew where most links are the best of their
    id. ``tokenizers`` is the folder of the vocabulary files, by default the one that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    aligned = stored(align(docs, *files, write_groups=False).drop("text", "groups"), "aligned")
    return score_links(aligned, count_pairs(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
