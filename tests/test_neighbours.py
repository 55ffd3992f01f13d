"""Nearest neighbours against a comparison of all pairs, and the synthetic rows made from them."""

from __future__ import annotations

import random

import pytest

from txrisk.operators.neighbours import nearest
from txrisk.plans import sampling


@pytest.mark.parametrize("cell_points, k", [(8, 3), (40, 5)])
def test_neighbours_equal_brute_force(spark, cell_points, k):
    r = random.Random(k)
    # A dense region, far points, a much repeated point and a line on which two dimensions are equal.
    points = [(r.gauss(0, 0.01), r.gauss(0, 0.01), float(r.randint(0, 2))) for _ in range(250)]
    points += [(r.uniform(-50, 50), r.uniform(-50, 50), 0.0) for _ in range(60)] + [(1.0, 1.0, 1.0)] * 90 + [(5.0, 5.0, float(i)) for i in range(40)]
    rows = [(i, *p) for i, p in enumerate(points)]
    found = nearest(spark.createDataFrame(rows, "id long, x double, y double, z double"), "id", ["x", "y", "z"], k, cell_points).collect()
    got = {}
    for f in sorted(found, key=lambda f: (f.id, f["rank"])):
        got.setdefault(f.id, []).append((f.neighbour, f.distance))
    for i, p in enumerate(points):
        squares = sorted((sum((a - b) ** 2 for a, b in zip(p, q)), j) for j, q in enumerate(points) if j != i)[:k]
        assert got[i] == [(j, pytest.approx(s**0.5)) for s, j in squares]


def test_few_points_have_fewer_neighbours(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", 1.0)], "id string, x double")
    assert [tuple(r) for r in nearest(df, "id", ["x"], 5).orderBy("id").collect()] == [("a", "b", 1.0, 1), ("b", "a", 1.0, 1)]
    assert nearest(df.where("id = 'a'"), "id", ["x"], 5).count() == 0
    assert nearest(df.where("id = 'c'"), "id", ["x"], 5).count() == 0


def test_synthetic_rows_lie_between_their_parents(spark, odd):
    numbers = ["transaction_amount", "tx_hour", "tx_dayofweek"]
    made = sampling.smote_positives(spark, odd, per_row=2).collect()
    single = {r.transaction_id: r for r in sampling.smote_positives(spark, odd).collect()}
    payments = sampling.payments_once(spark, odd).where("is_fraud = 1 AND transaction_amount IS NOT NULL")
    parents = {r.transaction_id: r for r in payments.select(
        "transaction_id", "transaction_amount", sampling.utc_hour("timestamp").alias("tx_hour"),
        sampling.utc_dayofweek("timestamp").alias("tx_dayofweek"), "location_country",
    ).collect()}
    assert len(made) == len({r.synthetic_id for r in made}) == 2 * len(parents) and single.keys() == parents.keys()
    for r in made:
        a, b = parents[r.transaction_id], parents[r.neighbour_id]
        assert r.transaction_id != r.neighbour_id and r.is_fraud == 1 and r.location_country == a.location_country
        assert all(min(a[c], b[c]) - 1e-9 <= r[c] <= max(a[c], b[c]) + 1e-9 for c in numbers)
        assert not r.synthetic_id.endswith("-1") or r == single[r.transaction_id]
