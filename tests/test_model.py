"""The fraud classifier: what its trees are fitted on and how often rows are read."""

from __future__ import annotations

import datetime
import random
from collections import Counter

import pytest

from txrisk.operators import encode
from txrisk.plans import features


@pytest.fixture(scope="module")
def payments(spark):
    """Made-up payments: fraud is more likely at high amounts."""
    r = random.Random(5)
    rows = []
    for i in range(3000):
        amount = round(r.uniform(1, 100), 2)
        at = datetime.datetime(2026, 5, 1 + i % 2, 12, tzinfo=datetime.timezone.utc)
        rows.append((str(i), at, amount, r.choice(["GB", None]), "mobile", int(r.random() < (0.5 if amount > 70 else 0.05))))
    schema = "transaction_id string, timestamp timestamp, transaction_amount double, location_country string, device_type string, is_fraud int"
    return spark.createDataFrame(rows, schema).cache()


def test_user_history_is_joined_back_twice(spark, sf0001):
    p = spark.read.parquet(f"{sf0001}/payments.parquet")
    plan = features.feature_table(p, spark.read.parquet(f"{sf0001}/merchants.parquet"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") <= 5, "velocity, rolling mean with its earlier total, merchant counts, merchants"


def test_features_are_the_same_however_many_payments_one_task_holds(spark):
    """Made-up payments: ties in time, missing amounts and merchants, and users of many sizes."""
    start = datetime.datetime(2026, 5, 1, tzinfo=datetime.timezone.utc)
    r = random.Random(5)
    rows = [
        (f"{i:04}", start + datetime.timedelta(minutes=20 * r.randrange(300)), r.choice([None, 0.1, 7.25, 30.0]),
         f"u{int(r.random() ** 3 * 12)}", r.choice([None, "a", "b"]), 0)
        for i in range(600)
    ]
    p = spark.createDataFrame(rows, "transaction_id string, timestamp timestamp, transaction_amount double, user_id string, merchant_id string, is_fraud int")
    merchants = spark.createDataFrame([("a", " Food", "high")], "merchant_id string, category string, risk_tier string")
    whole = features.feature_table(p, merchants)
    assert "Join LeftOuter" in (plan := whole._jdf.queryExecution().optimizedPlan().toString())
    assert plan.count("Join ") == 1, "only merchants are joined; all history comes from one pass along each user"
    expected = sorted(whole.collect())
    for most in (40, 0):
        found = sorted(features.feature_table(p, merchants, whole_user_rows=most).collect())
        assert len(found) == len(expected) == 600
        for a, b in zip(found, expected):
            assert a.asDict() == pytest.approx(b.asDict())


def test_all_codes_are_learned_in_one_pass(spark):
    codes = spark.createDataFrame([("x", None), ("x", "q"), (None, "r"), ("y", "r")], "a string, b string")
    stages = encode.index_stages(["a", "b"])
    assert len(stages) == 1
    found = stages[0].fit(codes)
    assert [list(labels) for labels in found.labelsArray] == [["x", "y"], ["r", "q"]]
    assert [(r.a_index, r.b_index) for r in found.transform(codes).collect()] == [(0, 2), (0, 1), (2, 0), (1, 0)]
