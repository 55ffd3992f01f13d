"""Hand-sized cases for the operators, on small tables built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from txrisk.functions.time import utc_dayofweek, utc_hour, utc_month
from txrisk.operators import encode, prefix
from txrisk.operators.sampling import oversample_positives, stratified_split, undersample_negatives

UTC = dt.timezone.utc
TIES = [(0.9, 1), (0.9, 0), (0.7, 1), (0.4, 0), (0.4, 1), (0.1, 0), (0.1, 0), (0.05, 0)]


def scored(spark, rows):
    return spark.createDataFrame(rows, "score double, label int").repartition(3)


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (None,)], "x double")
    q = prefix.exact_quantiles(df, "x", {"q1": 0.25, "med": 0.5, "q3": 0.75}, buckets=2).first()
    assert (q["q1"], q["med"], q["q3"]) == (2.0, 3.0, 4.0)
    even = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    assert prefix.exact_quantiles(even, "x", {"m": 0.5}).first()["m"] == 2.5


def test_exact_quantiles_per_key_with_ties(spark):
    rows = [("a", float(v)) for v in [5, 5, 5, 1, 9]] + [("b", 7.0)]
    df = spark.createDataFrame(rows, "k string, x double").repartition(4)
    q = {r["k"]: r for r in prefix.exact_quantiles(df, "x", {"med": 0.5, "q3": 0.75}, ["k"], buckets=3).collect()}
    assert q["a"]["med"] == 5.0 and q["a"]["q3"] == 5.0 and q["b"]["med"] == 7.0


def test_weekday_hour_month_in_utc(spark):
    ts = dt.datetime(2024, 1, 7, 23, 30, tzinfo=UTC)
    r = spark.createDataFrame([(ts,)], "t timestamp").select(
        utc_dayofweek("t").alias("d"), utc_hour("t").alias("h"), utc_month("t").alias("m")
    ).first()
    assert (r["d"], r["h"], r["m"]) == (1, 23, 1)


def _payments(spark, rows):
    return spark.createDataFrame(
        rows, "transaction_id string, user_id string, timestamp timestamp, transaction_amount double"
    )


def test_index_and_one_hot_vocabulary(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "country_key string")
    model = Pipeline(stages=encode.category_stages(["country_key"])).fit(train)
    test = spark.createDataFrame([("c",), ("a",), ("b",), ("z",), (None,)], "country_key string")
    rows = model.transform(test).select(
        "country_key", "country_key_index", encode.vector_array("country_key_ohe").alias("v")
    ).collect()
    got = {r["country_key"]: (r["country_key_index"], list(r["v"])) for r in rows}
    assert got["c"] == (0.0, [1.0, 0.0, 0.0])
    assert got["a"] == (1.0, [0.0, 1.0, 0.0])
    assert got["b"] == (2.0, [0.0, 0.0, 1.0])
    assert got["z"] == (3.0, [0.0, 0.0, 0.0])
    assert got[None] == (3.0, [0.0, 0.0, 0.0])


def test_standard_scaler_not_centred(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "x double, k double")
    model = Pipeline(stages=encode.scaled_numeric_stages(["x", "k"])).fit(df)
    out = [list(encode_row) for encode_row in model.transform(df).select(encode.vector_array("numeric_scaled")).toPandas().iloc[:, 0]]
    assert [round(r[0], 9) for r in out] == [1.0, 2.0, 3.0]
    assert [r[1] for r in out] == [0.0, 0.0, 0.0]


def test_stratified_split_exact_counts(spark):
    rows = [(f"id{i}", 1 if i % 10 == 0 else 0) for i in range(1003)]
    df = spark.createDataFrame(rows, "transaction_id string, is_fraud int").repartition(5)
    out = stratified_split(df, "is_fraud", "transaction_id", 0.2, 42)
    counts = {(r["is_fraud"], r["split"]): r["count"] for r in out.groupBy("is_fraud", "split").count().collect()}
    # 101 positives -> round(20.2) = 20 test; 902 negatives -> round(180.4) = 180 test.
    assert counts[(1, "test")] == 20 and counts[(0, "test")] == 180
    again = stratified_split(df.repartition(2), "is_fraud", "transaction_id", 0.2, 42)
    assert sorted(out.collect()) == sorted(again.collect())


def test_undersample_and_oversample_counts(spark):
    rows = [(f"id{i}", 1 if i < 3 else 0) for i in range(100)]
    df = spark.createDataFrame(rows, "transaction_id string, is_fraud int")
    under = undersample_negatives(df, "is_fraud", "transaction_id", ratio=10, seed=1)
    assert under.where("is_fraud = 1").count() == 3 and under.where("is_fraud = 0").count() == 30
    over = oversample_positives(df, "is_fraud", target=0.25)
    # c = max(1, round(0.25 * 97 / 3)) = round(8.083) = 8
    assert over.where("is_fraud = 1").count() == 24 and over.where("is_fraud = 0").count() == 97
    none = oversample_positives(df.where("is_fraud = 0"), "is_fraud", 0.25)
    assert none.count() == 97


def test_enforce_schema_reports_and_raises(spark):
    from pyspark.sql import types as T

    from txrisk.operators.clean import MissingColumnsError, enforce_schema

    # Made-up text rows for the test: one amount does not parse.
    raw = spark.createDataFrame([("1", "12.5"), ("2", "n/a"), ("3", None)], "id string, amount string")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("amount", T.DoubleType())])
    typed, report = enforce_schema(raw, schema)
    assert [r["amount"] for r in typed.orderBy("id").collect()] == [12.5, None, None]
    assert {r["column_name"]: r["violations"] for r in report.collect()} == {"id": 0, "amount": 1}
    with pytest.raises(MissingColumnsError):
        enforce_schema(raw.drop("amount"), schema)


def test_generated_transactions_shares_and_reproducibility(spark):
    from txrisk.sources.generate import generate_transactions

    a = generate_transactions(spark, 20_000, seed=3, end_ts="2026-06-01T00:00:00Z", num_partitions=4)
    b = generate_transactions(spark, 20_000, seed=3, end_ts="2026-06-01T00:00:00Z", num_partitions=7)
    assert a.exceptAll(b).count() == 0
    shares = {r["location_country"]: r["count"] / 20_000 for r in a.groupBy("location_country").count().collect()}
    assert abs(shares["US"] - 0.30) < 0.02 and abs(shares["GB"] - 0.42) < 0.02
    r = a.agg(F.min("transaction_amount"), F.max("transaction_amount"), F.countDistinct("transaction_id")).first()
    assert r[0] >= 5.0 and r[1] < 1005.0 and r[2] == 20_000


def test_global_rank_matches_python_sort(spark):
    import random

    rng = random.Random(11)
    rows = [(f"m{i:04d}", rng.choice([0.0, 0.0, 0.0, 0.1, 0.5]), rng.randrange(1, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "id string, rate double, n long").repartition(7)
    ranked = prefix.global_rank(df, [F.col("rate").desc(), F.col("n").desc(), F.col("id").asc()], partitions=5)
    got = {r["id"]: r["rank"] for r in ranked.collect()}
    want = sorted(rows, key=lambda r: (-r[1], -r[2], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(want)}
