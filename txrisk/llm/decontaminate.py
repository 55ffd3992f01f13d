"""Finds benchmark items in documents, exactly or with a few edits.

By the pigeonhole principle, an item that occurs with at most ``k`` edits leaves at least one
of its ``k + 1`` pieces untouched. All pieces of all items are searched in one pass over a
text; around each hit, Myers' bit-parallel algorithm computes the edit distance between the
item and its best place in the text. Short items have to stand literally, as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import read, steps

#: Characters of benchmark text that one pass over the documents searches; more take more passes.
BLOCK_CHARS = 5_000_000


def plain(text: str) -> str:
    """Lower-cased text with every stretch of white space as one space."""
    return " ".join(text.lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` consecutive pieces of nearly equal length, with their starts."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def place_masks(item: str) -> dict[str, int]:
    """For each character, the bits of its places in ``item``."""
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    return masks


def best_distance(masks: dict[str, int], length: int, text: str) -> int:
    """Smallest edit distance between an item and any substring of ``text`` (Myers)."""
    full, top = (1 << length) - 1, 1 << (length - 1)
    up, down, distance, best = full, 0, length, length
    for char in text:
        match = masks.get(char, 0)
        across = (((match & up) + up) ^ up) | match | down
        rise, fall = down | ~(across | up) & full, up & across
        distance += bool(rise & top) - bool(fall & top)
        best = min(best, distance)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(across | rise) & full, rise & across
    return best


def whole_words(text: str, start: int, stop: int) -> bool:
    """Whether no word of ``text`` is cut at ``start`` or at ``stop``."""
    return not any(0 < cut < len(text) and text[cut - 1].isalnum() and text[cut].isalnum() for cut in (start, stop))


class Searcher:
    """Searches texts for the items of one block."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, min_chars: int = 30):
        budget = lambda item: int(len(item) * error_rate) if len(item) >= min_chars else 0
        self.items = [(number, item, budget(item), place_masks(item)) for number, item in items]
        self.min_chars = min_chars
        places: dict[str, list[tuple[int, int]]] = {}
        for at, (_, item, edits, _) in enumerate(self.items):
            for start, piece in pieces(item, edits):
                places.setdefault(piece, []).append((at, start + len(piece)))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, found)
        if places:
            self.automaton.make_automaton()

    def search(self, text: str) -> dict[int, int]:
        """Smallest distance of each item that occurs in ``text`` within its error budget."""
        text = plain(text)
        found: dict[int, int] = {}
        searched: set[tuple[int, int]] = set()
        for end, places in self.automaton.iter(text) if len(self.automaton) else ():
            for at, piece_end in places:
                number, item, edits, masks = self.items[at]
                if len(item) < self.min_chars:
                    if whole_words(text, end + 1 - len(item), end + 1):
                        found[number] = 0
                    continue
                # Hits of one occurrence start within ``edits`` of each other, so starts are
                # taken in blocks of that size and each block is compared once. Its window holds
                # every occurrence that a hit in the block can belong to.
                block = (end + 1 - piece_end) // (edits + 1)
                if found.get(number) == 0 or (at, block) in searched:
                    continue
                searched.add((at, block))
                first = block * (edits + 1)
                window = text[max(0, first - edits) : first + len(item) + 2 * edits]
                distance = 0 if item in window else best_distance(masks, len(item), window)
                if distance <= edits:
                    found[number] = min(distance, found.get(number, distance))
        return found


def find_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.06, min_chars: int = 30) -> DataFrame:
    """Rows ``doc_id``, ``item_id``, ``distance``: which document holds which benchmark item.

    An item counts as held if some place of the text is at most ``error_rate`` times the
    item's length edits away from it; case and the amount of white space don't matter. Items
    shorter than ``min_chars`` after that clean-up have to stand there without edits and as
    whole words. Null and empty texts match nothing.
    Repeated documents each get their rows; repeated items are reported once.
    """
    blocks: list[list[tuple[int, str]]] = [[]]
    size = 0
    for row in benchmark.select("item_id", "text").where("text is not null and item_id is not null").distinct().toLocalIterator():
        item = plain(row["text"])
        if not item:
            continue
        if size + len(item) > BLOCK_CHARS:
            blocks.append([])
            size = 0
        blocks[-1].append((row["item_id"], item))
        size += len(item)

    def search_block(block: list[tuple[int, str]]) -> DataFrame:
        items = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(items.value, error_rate, min_chars)
            for batch in batches:
                for part in steps(batch):
                    rows = [
                        (doc, item, distance)
                        for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist())
                        for item, distance in searcher.search(text or "").items()
                    ]
                    columns = zip(*rows) if rows else ((), (), ())
                    types = (pa.int64(), pa.int64(), pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "item_id", "distance"]
                    )

        return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, distance int")

    return reduce(DataFrame.unionByName, map(search_block, blocks))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.06) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without an id stay."""
    held = find_items(docs, benchmark, error_rate).select("doc_id").distinct()
    return docs.join(held, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds, with the edit distance."""
    return find_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")).select(
        "doc_id", "item_id", F.col("distance")
    )
