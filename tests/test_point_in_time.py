"""Point-in-time features: hand-written cases, busy keys against plain Python, and SQL."""

from __future__ import annotations

import datetime
import random

import pytest

from tests.oracle import assert_same
from txrisk.plans import point_in_time

NOON = datetime.datetime(2026, 5, 1, 12)
JOBS = {
    "account_state": (point_in_time.account_state_at_payment, point_in_time.ACCOUNT_STATE_AT_PAYMENT_SQL),
    "ip_shared_users": (point_in_time.ip_shared_users, point_in_time.IP_SHARED_USERS_SQL),
    "impossible_travel": (point_in_time.impossible_travel, point_in_time.IMPOSSIBLE_TRAVEL_SQL),
}


def at(minutes: float) -> datetime.datetime:
    return NOON + datetime.timedelta(minutes=minutes)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, odd, sf001, name):
    job, sql = JOBS[name]
    for tables_dir in (odd, sf001):
        assert_same(job(spark, tables_dir), tables_dir, sql)


def test_travel(spark):
    rows = [("b", "u", at(0), 0.0, 1.0), ("a", "u", at(0), 0.0, 0.0), ("c", "u", at(60), 0.0, 1.0), ("d", "u", at(90), 0.0, -179.0), ("e", "v", at(0), 90.0, 0.0)]
    df = spark.createDataFrame(rows, "transaction_id string, user_id string, timestamp timestamp, lat double, lon double")
    got = {r.transaction_id: r for r in point_in_time.travel(df).collect()}
    assert tuple(got["a"])[3:] == tuple(got["e"])[3:] == (None,) * 5
    assert got["b"].previous_id == "a" and got["b"].distance_km == pytest.approx(111.195, abs=1e-3)
    assert (got["b"].hours, got["b"].speed_kmh, got["b"].impossible) == (0, None, True)
    assert (got["c"].previous_id, got["c"].distance_km, got["c"].speed_kmh, got["c"].impossible) == ("b", 0, 0, False)
    assert got["d"].distance_km == pytest.approx(20015.087, abs=1e-3) and got["d"].impossible
