"""Periodic runs: stretches of a text that repeat the same words over and over.

Suffix trees of the text and of its reversal, with constant-time lowest common ancestors, tell
how far two places of the text agree to the right and to the left. The root of every run is a
Lyndon word, the longest one that starts at its place, either in the usual order of words or in
the opposite one. So each place gives two candidates, and extending each to both sides finds all
runs.

A run repeats its words one period later. Stretches in which no eight words in a row do that are
passed over without building trees, which leaves little of ordinary prose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.common import steps, with_fields
from txrisk.llm.tokens import mix, powers

#: A run has at least so many words and repeats its period at least so many times.
LEAST_WORDS, LEAST_REPEATS = 24, 3
#: Follows the last word; smaller than all of them.
END = -1
GRAM_FACTOR = 0x9E3779B97F4A7C15
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class SuffixTree:
    """Ukkonen's suffix tree of a series of numbers that are 0 or more."""

    def __init__(self, series: list[int]):
        s = [*series, END]
        # Node 0 is the root. The leaf of suffix i is called ~i; its edge ends with the series.
        start, end, link, kids, leaf = [0], [0], [0], [{}], []
        node = edge = length = 0
        for i, c in enumerate(s):
            above = 0  # an inner node made in this step whose link is open
            first = len(leaf)  # suffixes before this one are in the tree
            while first <= i:
                if not length:
                    edge = i
                below = kids[node].get(s[edge])
                if below is None:
                    kids[node][c] = ~first
                    leaf.append(i)
                    if above:
                        link[above], above = node, 0
                else:
                    at = leaf[~below] if below < 0 else start[below]
                    if below > 0 and length >= end[below] - at:
                        size = end[below] - at
                        node, edge, length = below, edge + size, length - size
                        continue
                    if s[at + length] == c:
                        length += 1
                        if above:
                            link[above] = node
                        break
                    split = len(start)
                    kids[node][s[edge]] = split
                    start.append(at)
                    end.append(at + length)
                    link.append(0)
                    kids.append({s[at + length]: below, c: ~first})
                    if below < 0:
                        leaf[~below] += length
                    else:
                        start[below] += length
                    leaf.append(i)
                    if above:
                        link[above] = split
                    above = split
                first += 1
                if node:
                    node = link[node]
                elif length:
                    length, edge = length - 1, first
        self.start, self.end, self.kids = start, end, kids

    def tour(self, opposite: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in sorted order, and for each the depth of the lowest common ancestor of
        its leaf and the one before. ``opposite`` turns the order of the numbers round; the end of
        the series still comes first."""
        order, common, todo = [], [], [(0, 0, 0)]
        start, end, kids = self.start, self.end, self.kids
        while todo:
            node, depth, shared = todo.pop()
            below = kids[node]
            depth += end[node] - start[node]
            heads = sorted(below, reverse=not opposite)
            if opposite and heads[0] == END:
                heads = [*heads[1:], END]
            # Leaves that come first need no place on the stack.
            while heads and (child := below[heads[-1]]) < 0:
                order.append(~child)
                common.append(shared)
                shared = depth
                heads.pop()
            if heads:
                todo += [(below[h], depth, depth) for h in heads[:-1]]
                todo.append((child, depth, shared))
            while todo and todo[-1][0] < 0:
                leaf, _, shared = todo.pop()
                order.append(~leaf)
                common.append(shared)
        return np.array(order), np.array(common, np.int32)


class Agreement:
    """How many numbers agree from two places on, by range minima over the tour of a tree."""

    def __init__(self, order: np.ndarray, common: np.ndarray):
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.least = [common]
        while 2 << len(self.least) <= 2 * len(common):
            last, half = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """``i`` and ``j`` differ everywhere."""
        a, b = self.rank[i], self.rank[j]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b)
        level = np.frexp(high - low + 1)[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            here = level == k
            found[here] = np.minimum(self.least[k][low[here]], self.least[k][high[here] - (1 << int(k)) + 1])
        return found


def _next_smaller(rank: list[int]) -> np.ndarray:
    """For each suffix but the last, which is the smallest, the next one that is smaller."""
    found, n = [0] * len(rank), len(rank) - 1
    for i in range(n - 1, -1, -1):
        j = i + 1
        while rank[j] > rank[i]:
            j = found[j]
        found[i] = j
    return np.array(found[:n], np.int64)


def runs(series: np.ndarray, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """All maximal runs of a series of numbers: rows of start, length and smallest period, in
    the order of start and period. ``least_repeats`` is 2 or more."""
    n = len(series)
    if not n:
        return np.zeros((0, 3), np.int64)
    tree = SuffixTree(series.tolist())
    order, common = tree.tour()
    right = Agreement(order, common)
    left = Agreement(*SuffixTree(series[::-1].tolist()).tour())
    opposite = np.empty(n + 1, np.int64)
    opposite[tree.tour(opposite=True)[0]] = np.arange(n + 1)
    i = np.tile(np.arange(n), 2)
    j = np.concatenate([_next_smaller(right.rank.tolist()), _next_smaller(opposite.tolist())])
    start, end = i - left(n - i, n - j), j + right(i, j)
    found = np.stack([start, end - start, j - i], axis=1)
    found = found[found[:, 1] >= np.maximum(least_words, least_repeats * found[:, 2])]
    return np.unique(found[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def candidates(words: np.ndarray, starts: np.ndarray, least_words: int, least_repeats: int) -> list[tuple[int, int]]:
    """Stretches (start, end) outside which no text has a run.

    ``words`` are the numbers of the words of consecutive texts, ``starts`` the bounds of the
    texts. A run of period q is at least ``least_repeats - 1`` periods longer than q. So it has
    that many places in a row, less the length of a gram, whose gram also stands at most q words
    before. The periods are tried in ranges that double.
    """
    least = -(-least_words * (least_repeats - 1) // least_repeats)
    size = max(1, least // 2)
    places = len(words) - size + 1
    if places <= 0:
        return []
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    spread = mix(words.astype(np.uint64) + np.uint64(1))
    gram = sum(spread[k : k + places] * factor for k, factor in enumerate(powers(GRAM_FACTOR, size + 1)[1:]))
    gram = mix(gram + text[:places].astype(np.uint64) * np.uint64(GRAM_FACTOR))
    order = np.argsort(gram, kind="stable")
    same = np.flatnonzero(gram[order][1:] == gram[order][:-1])
    place = order[same + 1]
    sorted_ = np.argsort(place)
    place, back = place[sorted_], (order[same + 1] - order[same])[sorted_]
    inside = text[place] == text[place + size - 1]
    place, back = place[inside], back[inside]
    found, reach = [], 1
    while len(place) and reach < 2 * len(words):
        near = place[back <= reach]
        breaks = np.flatnonzero((np.diff(near) > 1) | (np.diff(text[near]) > 0)) + 1
        first, last = near[np.concatenate([[0], breaks])[: len(near)]], near[np.append(breaks, len(near))[: len(near)] - 1]
        enough = last - first + 1 >= max(least, (least_repeats - 1) * reach // 2) - size + 1
        for a, b in zip(first[enough].tolist(), last[enough].tolist()):
            found.append((max(a - reach - 1, int(starts[text[a]])), min(b + size + 1, int(starts[text[a] + 1]))))
        reach *= 2
    merged: list[tuple[int, int]] = []
    for a, b in sorted(found):
        if merged and a < merged[-1][1] and text[a] == text[merged[-1][0]]:
            merged[-1] = merged[-1][0], max(b, merged[-1][1])
        else:
            merged.append((a, b))
    return merged


def find_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """Adds ``runs`` and ``collapsed`` to ``docs`` (``text``).

    Words are the stretches between ASCII white space. ``runs`` lists each stretch of at least
    ``least_words`` words that repeats its first ``period`` words at least ``least_repeats``
    times, the last time perhaps in part, and that no neighbouring word continues: ``start``
    (number of its first word, from 0), ``length`` and smallest ``period``, in the order of start
    and period. ``collapsed`` is the text with only the first period of each run, its words
    joined by one space. Input columns of these names are replaced, others pass through. A text
    that is null or has no words has no runs and collapses to the empty text.
    """
    docs = docs.drop("runs", "collapsed")
    schema = with_fields(docs, runs=RUNS, collapsed="string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch):
                texts = [(t or "").encode().split() for t in part.column("text").to_pylist()]
                starts = np.cumsum([0, *map(len, texts)])
                words = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices.to_numpy()
                found = [
                    runs(words[a:b], least_words, least_repeats) + [a, 0, 0]
                    for a, b in candidates(words, starts, least_words, least_repeats)
                ]
                rows = np.concatenate([np.zeros((0, 3), np.int64), *found])
                bounds = np.searchsorted(rows[:, 0], starts)
                dropped = np.zeros(len(words) + 1, np.int64)
                np.add.at(dropped, rows[:, 0] + rows[:, 2], 1)
                np.add.at(dropped, rows[:, 0] + rows[:, 1], -1)
                kept = np.cumsum(dropped) == 0
                collapsed = []
                for k, text in enumerate(texts):
                    if bounds[k] < bounds[k + 1]:
                        text = [w for w, keep in zip(text, kept[starts[k] : starts[k + 1]].tolist()) if keep]
                    collapsed.append(b" ".join(text))
                rows[:, 0] -= np.repeat(starts[:-1], np.diff(bounds))
                structs = pa.StructArray.from_arrays([pa.array(c) for c in rows.T], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    names=schema.names,
                )

    return docs.mapInArrow(run, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): how many runs it has, the one that repeats its
    period most often, and digests of all runs and of the collapsed text.

    The strongest run has the greatest length in periods; of equal ones the first, then that with
    the shortest period. Rows without runs have nulls there.
    """
    strongest = """reduce(runs, CAST(NULL AS struct<start:bigint,length:bigint,period:bigint>), (best, r) ->
        CASE WHEN best IS NULL OR r.length * best.period > best.length * r.period THEN r ELSE best END)"""
    listed = F.array_join(F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n"))), "")
    return find_runs(docs.select("doc_id", "text")).withColumn("_best", F.expr(strongest)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_best.start", "_best.length", "_best.period",
        F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
