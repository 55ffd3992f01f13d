"""Hand-written edge cases of parsing, quality rules and the saved fraud model."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from txrisk.plans import modeling
from txrisk.sources import files, landing


def test_amounts_in_any_decimal_notation_are_numbers(spark):
    values = ["12345678.9", "1.23456789E7", "1.0E-4", "-5", "1\n", "n/a", "1e", ""]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(F.col("v").rlike(landing.DECIMAL)).collect()
    assert [r[0] for r in rows] == [True, True, True, True, False, False, False, False]


def test_scoring_uses_the_saved_model_and_leaves_it_unchanged(spark, sf0001):
    modeling.train_fraud_model(spark, sf0001)
    path = modeling.fraud_pipeline_path(spark, sf0001)
    saved = [r.value for r in spark.read.text(f"{path}/metadata").collect()]
    assert path.startswith(modeling.fraud_model_dir(spark, sf0001))
    scored = modeling.batch_score_payments(spark, sf0001)
    assert scored.where("fraud_probability is not null").count() > 0
    assert [r.value for r in spark.read.text(f"{path}/metadata").collect()] == saved


def test_text_formats_keep_every_value(spark, tmp_path):
    texts = [None, "", " a ", 'say "hi", ok', "back\\slash\\", '\\"', "two\nlines", "cr\rlf\r\n", "\u6f22\U0001f642", "007", "null", "#x", "'"]
    rows = [(t, 0.1 + i, datetime.datetime(2026, 5, 1, 1, 2, 3, i + 1), t) for i, t in enumerate(texts)] + [(None, None, None, None)]
    df = spark.createDataFrame(rows, "a string, b double, t timestamp, z string")
    want = sorted(map(str, df.collect()))
    for write, read in ((files.write_csv, files.read_csv), (files.write_json, files.read_json), (files.write_xml, files.read_xml)):
        path = write(df, str(tmp_path / write.__name__))
        assert sorted(map(str, read(spark, path, df.schema, mode="FAILFAST").collect())) == want


def test_landed_lines_hold_one_json_object(spark):
    # Made-up lines, most of them broken on purpose.
    good = '{"transaction_id": "1", "user_id": "2", "is_fraud": 0, "transaction_amount": 1.50}'
    lines = {good: True, f" {good}\t": True, f"{good} x": False, f"{good}, {good}": False, f"{good}] {good}": False, good.replace('"', "'"): False, good[:-1]: False, f"[{good}]": False, "7": False, "{}": True}
    rows = landing.parse_lines(spark.createDataFrame([(x, "json") for x in lines], "line string, fmt string")).collect()
    assert {r.line: r.shape_ok for r in rows} == lines
    assert {(r.transaction_id, float(r.transaction_amount), r.is_fraud) for r in rows if r.user_id} == {("1", 1.5, "0")}


def test_landed_lines_are_parsed_once(spark, sf0001):
    valid, quarantine = landing.ingest_lines(spark.read.parquet(f"{sf0001}/payment_lines.parquet"))
    for found in (valid, quarantine):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "from_json" not in plan and "split(" not in plan
        assert found.count() > 0
