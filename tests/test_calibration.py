"""Calibrated probabilities against SQL, a plain regression and their laws."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from tests.oracle import assert_same
from txrisk.operators.calibration import isotonic
from txrisk.plans import evaluation


def test_matches_sql(spark, odd, sf001):
    for tables_dir in (odd, sf001):
        assert_same(evaluation.calibrate_scores(spark, tables_dir), tables_dir, evaluation.CALIBRATE_SCORES_SQL)


def plain(points: list[tuple[int, int]]) -> list[float]:
    """Merges the first pair that is out of order until there is none."""
    blocks = [([i], n, hits) for i, (n, hits) in enumerate(points)]
    while True:
        at = next((i for i in range(len(blocks) - 1) if Fraction(blocks[i][2], blocks[i][1]) > Fraction(blocks[i + 1][2], blocks[i + 1][1])), None)
        if at is None:
            return [hits / n for entries, n, hits in blocks for _ in entries]
        blocks[at : at + 2] = [tuple(a + b for a, b in zip(*blocks[at : at + 2]))]


@pytest.mark.parametrize("range_scores", [1, 7, 10_000])
def test_equals_a_plain_regression_whatever_the_ranges(spark, range_scores):
    r = random.Random(range_scores)
    models = {
        "noise": [(r.randint(1, 9), 0) for _ in range(60)], "falling": [(10, 9 - i // 6) for i in range(60)],
        "rising": [(100, i) for i in range(50)], "one": [(3, 1)], "example": [(1, 0), (1, 1), (1, 0)],
    }
    models["noise"] = [(n, r.randint(0, n)) for n, _ in models["noise"]]
    rows = [(m, i / 100, n, hits) for m, points in models.items() for i, (n, hits) in enumerate(points)]
    points = spark.createDataFrame(rows, "model string, score double, n long, hits long")
    got = {(g.model, g.score): g for g in isotonic(points, "model", "score", "n", "hits", range_scores).collect()}
    assert len(got) == len(rows)
    for model, points in models.items():
        found = [got[model, i / 100].probability for i in range(len(points))]
        assert found == pytest.approx(plain(points), abs=1e-12)
        assert found == sorted(found) and 0 <= found[0] and found[-1] <= 1
        assert sum(n * p for (n, _), p in zip(points, found)) == pytest.approx(sum(hits for _, hits in points))
