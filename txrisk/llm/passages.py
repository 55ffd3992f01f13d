"""Steps that searches for repeated passages share: rare positions, sorted neighbours, contexts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.common import stored
from txrisk.llm.tokens import Words, text_steps, word_hashes


def sliding(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` consecutive values, at the first of them;
    positions without a full window repeat the last full one's input."""
    have, found = 1, values
    while have < width:
        step = min(have, width - have)
        found = pick(found, np.concatenate([found[step:], found[-1:].repeat(step)])[: len(found)])
        have += step
    return found


def window_minima(hashes: np.ndarray, room: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest hash of some window of ``width`` positions.

    ``room`` is the number of positions from each one to the end of its text; windows don't
    cross texts. Of equal neighbours only the first counts. The choice depends on the content
    of the window alone, so a shared passage has the same positions in every text.
    """
    if not len(hashes):
        return np.zeros(0, np.int64)
    least = np.where(room >= width, sliding(hashes, width, np.minimum), np.uint64(0))
    best = sliding(np.concatenate([np.zeros(width - 1, np.uint64), least]), width, np.maximum)[: len(hashes)]
    repeated = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (room[1:] + 1 == room[:-1])])
    return np.flatnonzero((best == hashes) & ~repeated & (hashes > 0))


def room_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the number of its text and the positions left in it, itself included."""
    counts = np.diff(words.starts)
    text = np.repeat(np.arange(len(counts)), counts)
    return text, words.starts[1:][text] - np.arange(len(text))


def neighbours(rows: DataFrame, keys: list[str], job: str) -> DataFrame:
    """Pairs of rows of neighbouring documents that agree in ``keys``.

    ``rows`` has ``keys``, ``doc_id`` and ``at``, all whole numbers. Under each key, every
    place of a document is paired with the last place of the document before it by id and with
    the first place of the one after it, so no place is left out and no row is in more than
    two pairs of its own. The order is global: rows are range-partitioned by keys and document,
    so a key that very many documents share spreads over tasks.
    Columns: ``a``, ``a_at``, ``b``, ``b_at`` and the keys.
    """
    order = [*keys, "doc_id", "at"]
    names = [*keys, "a", "a_at", "b", "b_at", "task"]
    schema = ", ".join(f"{n} long" for n in names)

    def batch_of(left: np.ndarray, right: np.ndarray, task: np.ndarray) -> pa.RecordBatch:
        columns = [*right[: len(keys)], *left[len(keys) : len(order)], *right[len(keys) : len(order)], task]
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=names)

    def pairs(table: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        """Pairs between the groups (places of one document and key) that ``bounds`` delimit."""
        group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        at = np.arange(bounds[-1])
        back, ahead = at[group > 0], at[(group < len(bounds) - 2) & (at + 1 < bounds[group + 1])]
        left = np.concatenate([bounds[group[back]] - 1, ahead])
        right = np.concatenate([back, bounds[group[ahead] + 1]])
        # Rows from the borders of tasks name their task; inside one, its own pass pairs them.
        fits = (table[: len(keys), left] == table[: len(keys), right]).all(axis=0)
        fits &= (table[-1, left] != table[-1, right]) | (table[-1, left] < 0)
        return batch_of(table[:, left[fits]], table[:, right[fits]], np.full(fits.sum(), -1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        held, first = None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            inner = "task" not in batch.schema.names
            tasks = np.full(batch.num_rows, -1) if inner else batch.column("task").to_numpy()
            table = np.stack([*(batch.column(c).to_numpy() for c in order), tasks])
            table = table if held is None else np.hstack([held, table])
            # Rows that repeat a document bring its places again.
            table = table[:, np.concatenate([[True], (table[:, 1:] != table[:, :-1]).any(axis=0)])]
            changes = (table[: len(keys) + 1, 1:] != table[: len(keys) + 1, :-1]).any(axis=0)
            bounds = np.concatenate([[0], np.flatnonzero(changes) + 1, [table.shape[1]]])
            if first and inner and len(bounds) > 2:
                yield batch_of(table[:, : bounds[1]], table[:, : bounds[1]], np.full(bounds[1], task))
                first = False
            # The last group may go on in the next batch.
            if len(bounds) > 3:
                yield pairs(table, bounds[:-1])
            held = table[:, bounds[max(len(bounds) - 3, 0)] :]
            ends = bounds[max(len(bounds) - 3, 0) :] - bounds[max(len(bounds) - 3, 0)]
        if held is not None:
            if len(ends) > 2:
                yield pairs(held, ends)
            if inner:
                last = held[:, ends[-2] :]
                yield batch_of(last, last, np.full(last.shape[1], task))

    sorted_rows = rows.select(order).repartitionByRange(*keys, "doc_id").sortWithinPartitions(*order)
    found = stored(sorted_rows.mapInArrow(run, schema), job)
    # The first and last document of each task meet those of the next.
    edges = found.where("task >= 0").select(*keys, F.col("b").alias("doc_id"), F.col("b_at").alias("at"), "task").distinct()
    across = edges.repartition(1).sortWithinPartitions(*order).mapInArrow(run, schema)
    return found.where("task < 0").unionByName(across).drop("task")


def contexts(docs: DataFrame, places: DataFrame, before: int, after: int) -> DataFrame:
    """Packed word hashes around positions of documents.

    ``places`` has ``doc_id`` and ``at`` (a word's number). Adds ``left``, up to ``before``
    words in front of the position, and ``right``, up to ``after`` words from it on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_steps(batches):
            hashes, starts = word_hashes(part.column("text"))
            short = hashes.astype(np.uint32)
            rows = []
            for doc, ats, a, b in zip(part.column("doc_id").to_pylist(), part.column("ats").to_pylist(), starts, starts[1:]):
                words = short[a:b]
                rows += [(doc, at, words[max(0, at - before) : at].tobytes(), words[at : at + after].tobytes()) for at in ats]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                names=["doc_id", "at", "left", "right"],
            )

    wanted = places.groupBy("doc_id").agg(F.collect_set("at").alias("ats"))
    # Rows that repeat a document are read once.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted.hint("merge"), "doc_id")
    found = texts.mapInArrow(run, "doc_id long, at long, left binary, right binary")
    return found.dropDuplicates(["doc_id", "at"])
