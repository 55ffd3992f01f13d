"""Properties of the jobs whose results have no single SQL statement: splits, samples,
sketches, hashed vectors, models and multi-batch streams."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from txrisk.plans import encoding, sampling, sketches
from txrisk.plans.common import payments_once
from txrisk.sources import tables
from txrisk.streaming import jobs as streams


def _n(df) -> int:
    return df.count()


def test_random_split_share_and_stability(spark, sf001):
    out = sampling.random_split(spark, sf001)
    n = _n(out)
    test = _n(out.where("split = 'test'"))
    assert abs(test / n - 0.2) <= 4 * math.sqrt(0.16 / n)
    again = sampling.random_split(spark, sf001).repartition(3)
    assert out.exceptAll(again).count() == 0


def test_stratified_split_counts_per_class(spark, sf001):
    out = sampling.stratified_split(spark, sf001)
    for row in out.groupBy("is_fraud").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect():
        assert row["t"] == math.floor(0.2 * row["n"] + 0.5)


def test_sample_rows_nested_and_sized(spark, sf001):
    small = sampling.sample_rows(spark, sf001, fraction=0.01)
    big = sampling.sample_rows(spark, sf001, fraction=0.05)
    assert small.join(big, "transaction_id", "left_anti").count() == 0
    n = _n(payments_once(spark, sf001))
    for f, df in ((0.01, small), (0.05, big)):
        assert abs(_n(df) - f * n) <= 4 * math.sqrt(n * f * (1 - f))
    assert _n(small) == small.select("transaction_id").distinct().count()


def test_undersample_on_training_rows(spark, sf001):
    out = sampling.undersample_negatives(spark, sf001)
    pos = _n(out.where("is_fraud = 1"))
    neg = _n(out.where("is_fraud = 0"))
    assert neg == min(10 * pos, neg if neg < 10 * pos else 10 * pos)
    assert _n(out) == out.select("transaction_id").distinct().count()


def test_hash_features_laws(spark, sf0001):
    out = encoding.hash_id_features(spark, sf0001)
    p = payments_once(spark, sf0001)
    rows = out.join(p, "transaction_id").select("id_features", "user_id", "merchant_id", "device_id").collect()
    for r in rows:
        v = r["id_features"]
        expected = sum(x is not None for x in (r["user_id"], r["merchant_id"], r["device_id"]))
        assert v.size == 262144
        assert sum(v.values) == expected and all(x >= 0 and x == int(x) for x in v.values)


def test_count_min_never_underestimates(spark, sf001):
    est = sketches.approx_merchant_frequency(spark, sf001)
    true = payments_once(spark, sf001).where("merchant_id IS NOT NULL").groupBy("merchant_id").count()
    j = est.join(true, "merchant_id").collect()
    n = sum(r["count"] for r in j)
    assert all(r["est_count"] >= r["count"] for r in j)
    over = sum(r["est_count"] > r["count"] + 0.001 * n for r in j)
    assert over <= 0.01 * len(j) + 1


def test_quantile_rank_bound(spark, sf001):
    got = sketches.approx_amount_quantiles(spark, sf001).collect()
    amounts = [r["transaction_amount"] for r in payments_once(spark, sf001).where("transaction_amount IS NOT NULL").collect()]
    amounts.sort()
    n = len(amounts)
    assert len(got) == 7
    for r in got:
        below = sum(a < r["amount"] for a in amounts)
        at_or_below = sum(a <= r["amount"] for a in amounts)
        target = r["p"] * n
        assert below - 0.001 * n <= target <= at_or_below + 0.001 * n
        assert r["amount"] in set(amounts)


def test_preprocessing_ignores_rows_after_train_end(spark, sf0001, tmp_path):
    p = payments_once(spark, sf0001)
    fitted = encoding.fit_fraud_preprocessing(p, "2026-05-24T00:00:00Z")
    changed = p.withColumn(
        "transaction_amount",
        F.when(F.col("timestamp") >= F.to_timestamp(F.lit("2026-05-24T00:00:00Z")), F.lit(99999.0)).otherwise(
            F.col("transaction_amount")
        ),
    )
    refit = encoding.fit_fraud_preprocessing(changed, "2026-05-24T00:00:00Z")
    assert fitted.stages[-2].std.toArray().tolist() == refit.stages[-2].std.toArray().tolist()
    fitted.write().overwrite().save(str(tmp_path / "pre"))
    again = PipelineModel.load(str(tmp_path / "pre"))
    a = fitted.transform(p.where("transaction_amount IS NOT NULL")).select("transaction_id", "features")
    b = again.transform(p.where("transaction_amount IS NOT NULL")).select("transaction_id", "features")
    assert a.exceptAll(b).count() == 0


def _plain(v):
    """A pandas cell as a plain Python value, with missing values as None."""
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v.item() if hasattr(v, "item") else v


def _stage_batches(spark, tables_dir: str, folder: str, parts: int, only=None) -> None:
    """Lays the payments table out as ``parts`` files in arrival order, one per micro-batch."""
    p = tables.payments(spark, tables_dir).orderBy("ingested_at", "transaction_id").toPandas()
    size = math.ceil(len(p) / parts)
    for i in range(parts):
        if only is not None and i not in only:
            continue
        chunk = p.iloc[i * size:(i + 1) * size]
        rows = [tuple(_plain(v) for v in rec) for rec in chunk.itertuples(index=False)]
        spark.createDataFrame(rows, tables.PAYMENTS).coalesce(1).write.mode("append").parquet(folder)


def _expected(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW payments AS SELECT * FROM read_parquet('{tables_dir}/payments.parquet')")
    return con.execute(sql).df()


def test_stream_dedup_multi_batch_with_restart(spark, sf0001, tmp_path):
    src = str(tmp_path / "src")
    _stage_batches(spark, sf0001, src, 4, only={0, 1})
    job = streams.StreamJob(spark, "t", str(tmp_path / "job"))
    first = streams.deduplicate_payment_stream(spark, src, job).count()
    _stage_batches(spark, sf0001, src, 4, only={2, 3})
    out = streams.deduplicate_payment_stream(spark, src, job)
    want = tables.payments(spark, sf0001).select("transaction_id").distinct().count()
    assert first < out.count() == want == out.select("transaction_id").distinct().count()
    expected = spark.createDataFrame(
        _expected(sf0001, "SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) = 1")
    )
    assert out.select("transaction_id", "ingested_at").exceptAll(expected.select("transaction_id", "ingested_at")).count() == 0


def test_stream_velocity_multi_batch_equals_batch(spark, sf0001, tmp_path):
    src = str(tmp_path / "src")
    _stage_batches(spark, sf0001, src, 5)
    job = streams.StreamJob(spark, "t", str(tmp_path / "job"))
    out = streams.user_velocity_stream(spark, src, job)
    from txrisk.plans import features

    batch = features.user_velocity(spark, sf0001)
    assert out.count() == batch.count()
    cols = ["transaction_id", "user_count_1h", "user_count_24h"]
    assert out.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    diff = out.alias("s").join(batch.alias("b"), "transaction_id").where(
        F.abs(F.coalesce("s.user_sum_24h", F.lit(0.0)) - F.coalesce("b.user_sum_24h", F.lit(0.0))) > 1e-6
    )
    assert diff.count() == 0


def test_account_changes_prefix_then_rest_and_replay(spark, odd, tmp_path):
    from txrisk.plans.incremental import ACCOUNT_COLUMNS, AccountStore

    feed = tables.account_updates(spark, odd)
    whole = AccountStore(spark, str(tmp_path / "whole"))
    whole.initialise(tables.accounts(spark, odd))
    once = whole.apply(feed).select(*ACCOUNT_COLUMNS)
    split = AccountStore(spark, str(tmp_path / "split"))
    split.initialise(tables.accounts(spark, odd))
    cut = feed.agg(F.percentile_approx("change_id", 0.3)).first()[0]
    split.apply(feed.where(F.col("change_id") <= cut))
    stepped = split.apply(feed).select(*ACCOUNT_COLUMNS)
    replayed = split.apply(feed).select(*ACCOUNT_COLUMNS)
    assert once.exceptAll(stepped).count() == 0 and stepped.exceptAll(once).count() == 0
    assert replayed.exceptAll(stepped).count() == 0 and stepped.exceptAll(replayed).count() == 0


def test_incremental_model_resumes_identically(spark, sf0001, tmp_path):
    from txrisk.plans.incremental import incremental_model_update

    state = str(tmp_path / "state")
    full = incremental_model_update(spark, sf0001, state_dir=state).orderBy("day").collect()
    again = incremental_model_update(spark, sf0001, state_dir=state).orderBy("day").collect()
    assert full == again and len(full) == len({r["day"] for r in full})
    # A job stopped after ten days: its stored coefficients hold only those days.
    stopped = str(tmp_path / "stopped")
    for r in full[:10]:
        spark.createDataFrame([tuple(r)], "day date, n bigint, w0 double, w1 double, w2 double").write.parquet(
            f"{stopped}/coefficients/batch={r['day'].isoformat()}"
        )
    resumed = incremental_model_update(spark, sf0001, state_dir=stopped).orderBy("day").collect()
    assert [(r["day"], r["n"]) for r in resumed] == [(r["day"], r["n"]) for r in full]
    for a, b in zip(resumed, full):
        assert (a["w0"], a["w1"], a["w2"]) == pytest.approx((b["w0"], b["w1"], b["w2"]), abs=1e-12)
