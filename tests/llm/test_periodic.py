"""Periodic runs against a plain search over all periods."""

from __future__ import annotations

import hashlib
import random
import time

import numpy as np
import pytest

from txrisk.llm import periodic


def plain_runs(words: list, least_words: int = 24, least_repeats: int = 3) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(least_words, least_repeats * period):
                    # A shorter period comes first.
                    if not any(s <= start and start + length <= s + n for s, n in found):
                        found[start, length] = period
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up(seed: int) -> list[str]:
    """Words from a small vocabulary in which stretches repeat, some with a flaw."""
    r = random.Random(seed)
    words: list[str] = []
    while len(words) < r.choice([5, 40, 400]):
        base = [r.choice("abcdefgh"[: r.randint(1, 8)]) for _ in range(r.choice([1, 2, 3, 7, 20, 60]))]
        words += (base * r.choice([1, 3, 4, 9]))[: r.randint(1, 300)]
        if r.random() < 0.5:
            words.append(r.choice("abx"))
    return words


@pytest.mark.parametrize("least_words, least_repeats", [(1, 2), (24, 3), (10, 4)])
def test_runs_of_short_series(least_words, least_repeats):
    for seed in range(150):
        words = made_up(seed)[:200]
        series = np.array([ord(w) for w in words])
        got = [tuple(r) for r in periodic.runs(series, least_words, least_repeats).tolist()]
        assert got == plain_runs(words, least_words, least_repeats), words


def test_runs_of_documents(spark):
    texts = [" ".join(made_up(seed)) for seed in range(200)] + ["x " * 23, "\n".join(["X"] * 24), None, "", " \n", "a b c", "x y " * 12 + "x", "X x " * 12]
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in enumerate(texts)] + [(None, "a " * 30, 2.0)], "doc_id long, text string, runs double")
    found = periodic.find_runs(docs)
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    digests = {r.doc_id: r for r in periodic.run_digests(docs).collect()}
    rows = found.collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        words = (row.text or "").split()
        want = plain_runs(words)
        assert [tuple(r) for r in row.runs] == want
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in want)]
        assert row.collapsed == " ".join(kept)
        digest = digests[row.doc_id]
        best = max(want, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        assert (digest.n_runs, digest.start, digest.length, digest.period) == (len(want), *best)
        assert digest.exponent_milli == (best[0] is not None and 1000 * best[1] // best[2] or None)
        assert digest.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in want).encode()).hexdigest()
        assert digest.collapsed_sha256 == hashlib.sha256(row.collapsed.encode()).hexdigest()


def test_long_texts_take_time_in_proportion():
    began = time.monotonic()
    assert periodic.runs(np.zeros(200_000, np.int64)).tolist() == [[0, 200_000, 1]]
    assert periodic.runs(np.tile(np.arange(30_000), 4)).tolist() == [[0, 120_000, 30_000]]
    assert time.monotonic() - began < 60
