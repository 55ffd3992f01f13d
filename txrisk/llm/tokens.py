"""Word and shingle hashes of many texts at once, computed on their bytes.

Words are the stretches between ASCII white space, with A-Z lower-cased. Hashes are 64-bit
and depend only on the words themselves, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from txrisk.llm.common import steps

#: Odd multipliers of the polynomial hashes over bytes and over words.
BYTE_FACTOR, WORD_FACTOR = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
#: Words of a shingle.
SHINGLE = 5


class Words(NamedTuple):
    """Word hashes of consecutive texts; text ``i`` has words ``starts[i]`` to ``starts[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(factor: int, count: int) -> np.ndarray:
    """``factor`` to the powers 0 to count - 1, modulo 2**64."""
    found = np.full(count, factor, np.uint64)
    found[:1] = 1
    return np.cumprod(found, dtype=np.uint64)


def word_hashes(texts: pa.StringArray) -> Words:
    """Hashes of all words of ``texts``; null has no words."""
    texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data and bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = (raw != 32) & ((raw < 9) | (raw > 13))
    before = np.concatenate([[False], inside[:-1]]) if len(raw) else inside
    edges = bounds[:-1][bounds[:-1] < len(raw)]
    before[edges] = False
    first = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]]) if len(raw) else inside
    after[edges[edges > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    lower = raw + ((raw >= 65) & (raw <= 90)) * np.uint8(32)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * powers(BYTE_FACTOR, len(raw)))])
    shift = powers(pow(BYTE_FACTOR, -1, 1 << 64), len(raw) + 1)
    hashes = mix((sums[end] - sums[first]) * shift[first])
    return Words(hashes, np.searchsorted(first, bounds))


def shingle_hashes(words: Words, size: int = SHINGLE) -> Words:
    """Hashes of ``size`` consecutive words; a text with fewer has one hash, of all its words."""
    hashes, starts = words
    counts = np.diff(starts)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - starts[:-1][text]
    left = counts[text] - place
    total = np.zeros(len(hashes), np.uint64)
    for i in range(size):
        factor = np.uint64(pow(WORD_FACTOR, i + 1, 1 << 64))
        total += np.where(left > i, padded[i : i + len(hashes)] * factor, np.uint64(0))
    keep = (left >= size) | (place == 0)
    return Words(mix(total[keep]), np.concatenate([[0], np.cumsum(np.where(counts >= size, counts - size + 1, counts > 0))]))


def shingle_sets(texts: pa.StringArray) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    hashes, starts = shingle_hashes(word_hashes(texts))
    return [np.unique(hashes[a:b]) for a, b in zip(starts, starts[1:])]


def text_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of bounded text size."""
    for batch in batches:
        yield from steps(batch)
