"""Stateful streams: stopping, closing, adding input and going on gives the batch result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from txrisk.plans import features
from txrisk.sources import tables
from txrisk.streaming import jobs


def staged(spark, rows, order, path, parts, only):
    """Writes some of ``parts`` consecutive arrivals as files of a stream."""
    numbered = rows.selectExpr("*", f"ntile({parts}) OVER (ORDER BY {order}) AS part")
    for part in only:
        numbered.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(path)


def same(got, want):
    assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))


def test_velocity_goes_on_after_its_input_was_closed(spark, odd, tmp_path):
    source, job = str(tmp_path / "source"), jobs.StreamJob(spark, "t", str(tmp_path / "job"))
    p = tables.payments(spark, odd)
    staged(spark, p, "ingested_at", source, 4, [1])
    early = jobs.user_velocity_stream(spark, source, job)
    same(early, features_of(spark, source, tmp_path / "one"))
    staged(spark, p, "ingested_at", source, 4, [2, 3])
    open_ = jobs.user_velocity_stream(spark, source, job, close=False)
    final = {r.transaction_id: r for r in open_.collect()}
    staged(spark, p, "ingested_at", source, 4, [4])
    whole = jobs.user_velocity_stream(spark, source, job)
    want = features.user_velocity(spark, odd)
    same(whole, want)
    # What was emitted before the last part arrived has not changed.
    later = {r.transaction_id: r for r in whole.collect()}
    assert 0 < len(final) < len(later) and all(later[k] == r for k, r in final.items())


def features_of(spark, source, folder):
    """The batch result over what has arrived so far."""
    spark.read.parquet(source).write.parquet(f"{folder}/payments.parquet")
    return features.user_velocity(spark, str(folder))


@pytest.mark.parametrize("split", [3])
def test_alert_windows_go_on_after_their_input_was_closed(spark, odd, tmp_path, split):
    source, job = str(tmp_path / "source"), jobs.StreamJob(spark, "t", str(tmp_path / "job"))
    rows = tables.risk_scores(spark, odd)
    want = jobs.alert_windows(rows.dropDuplicates(["transaction_id", "model_version"]))
    for part in range(1, split + 1):
        staged(spark, rows, "scored_at", source, split, [part])
        got = jobs.monitor_alert_stream(spark, source, job)
    same(got, want)


def test_a_replayed_batch_changes_nothing(spark, odd, tmp_path):
    from txrisk.streaming.stateful import FirstDeliveryDeduplicator

    p = tables.payments(spark, odd).selectExpr("*", "ntile(3) OVER (ORDER BY ingested_at) AS part").cache()
    step = FirstDeliveryDeduplicator(str(tmp_path), "transaction_id", "ingested_at", 72 * 3600)
    for batch in (1, 2, 2, 3, 3):
        step(p.where(F.col("part") == batch).drop("part"), batch)
    out = spark.read.parquet(step.sink)
    assert out.count() == out.select("transaction_id").distinct().count() == p.select("transaction_id").distinct().count()
