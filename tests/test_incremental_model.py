"""The daily model update against the same steps in plain Python, stopped and resumed."""

from __future__ import annotations

import collections
import math

import pytest
from pyspark.sql import functions as F

from txrisk.plans.common import payments_once
from txrisk.plans.incremental import incremental_model_update


def plain_steps(rows) -> list[tuple]:
    days = collections.defaultdict(list)
    for r in rows:
        days[r.timestamp.date()].append(((1.0, min(r.transaction_amount or 0.0, 10000.0) / 1000, float(r.timestamp.hour < 5)), r.is_fraud))
    w, found = [0.0] * 3, []
    for day in sorted(days):
        batch = days[day]
        positives = sum(y for _, y in batch)
        c = (len(batch) - positives) / positives if positives else 1.0
        error = [((c if y else 1.0) * (1 / (1 + math.exp(-sum(a * b for a, b in zip(w, x)))) - y), x) for x, y in batch]
        w = [w[i] - 0.5 / len(batch) * math.fsum(e * x[i] for e, x in error) for i in range(3)]
        found.append((day, len(batch), *w))
    return found


def test_model_resumes_with_the_days_that_came_since(spark, odd, tmp_path):
    spark.read.parquet(f"{odd}/payments.parquet").where(F.col("timestamp") < "2026-05-04").write.parquet(str(tmp_path / "t1/payments.parquet"))
    spark.read.parquet(f"{odd}/payments.parquet").where(F.col("timestamp") < "2026-05-08").write.parquet(str(tmp_path / "t2/payments.parquet"))
    want = plain_steps(payments_once(spark, str(tmp_path / "t2")).collect())
    state = str(tmp_path / "state")
    for folder, days in (("t1", 3), ("t1", 3), ("t2", 7)):
        got = sorted(map(tuple, incremental_model_update(spark, str(tmp_path / folder), state).collect()))
        assert len(got) == days
        for g, w in zip(got, want):
            assert g[:2] == w[:2] and g[2:] == pytest.approx(w[2:], rel=1e-9, abs=1e-12)
