"""Training, tuning, feature selection and batch scoring of the fraud classifier."""

from __future__ import annotations

import hashlib
import itertools
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.functions.keys import hash_unit
from txrisk.functions.time import utc_dayofweek, utc_hour
from txrisk.operators import metrics, model
from txrisk.operators.model import TreeParams
from txrisk.operators.sampling import stratified_folds, stratified_split
from txrisk.plans.common import payments_once
from txrisk.sources import tables
from txrisk.sources.workspace import run_dir, shared_root

#: What the classifier is trained on, and the id that splits the rows.
MODEL_COLUMNS = ["transaction_id", "timestamp", "transaction_amount", "location_country", "device_type", "is_fraud"]
SPLIT_SEED = 42
TRAIN_SHARE = 0.8
GRID = {"max_depth": [3, 5], "step_size": [0.05, 0.1], "num_trees": [20, 50]}
RANDOM_SPACE = {
    "max_depth": list(range(2, 9)),
    "step_size": [0.02, 0.05, 0.1, 0.2],
    "num_trees": [20, 50, 100],
}


def model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First deliveries with an amount, labelled train or test about 80/20 by a salted
    hash of the transaction id (seed 42)."""
    p = payments_once(spark, tables_dir).select(*MODEL_COLUMNS).where(F.col("transaction_amount").isNotNull())
    return p.withColumn(
        "is_train", hash_unit("transaction_id", SPLIT_SEED) < F.lit(TRAIN_SHARE)
    )


def evaluate_probabilities(scored: DataFrame) -> DataFrame:
    """One row: exact auprc and auroc of fraud_probability, and precision, recall, F1 at
    probability > 0.5. Each row of ``scored`` stands for ``n`` payments."""
    points = metrics.score_points(scored, (), "is_fraud", "fraud_probability", count="n")
    areas = metrics.curve_summary(metrics.curve_from_points(points))
    prf = metrics.with_precision_recall_f1(metrics.confusion_from_points(points, (), 0.5))
    return areas.crossJoin(prf).select("auprc", "auroc", "precision", "recall", "f1")


def train_and_save(
    spark: SparkSession, tables_dir: str, out_dir: str, params: TreeParams = TreeParams()
) -> DataFrame:
    """Trains on the training split, evaluates on the test split and saves the fitted
    preprocessing, the classifier and the whole pipeline under ``out_dir``."""
    data = model_input(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = data.where("is_train")
        test = data.where("NOT is_train")
        levels = model.amount_levels(train, "is_fraud", params.max_bins - 1)
        fitted, w = model.fit_fraud_pipeline(train, params, levels=levels)
        fitted.write().overwrite().save(f"{out_dir}/pipeline")
        model.preprocessing_of(fitted).write().overwrite().save(f"{out_dir}/preprocessing")
        fitted.stages[-1].write().overwrite().save(f"{out_dir}/classifier")
        quality = evaluate_probabilities(model.scored_cells(fitted, test, levels))
        sizes = data.agg(
            F.count_if("is_train").alias("n_train"), F.count_if(~F.col("is_train")).alias("n_test")
        )
        row = sizes.crossJoin(quality).withColumn("pos_weight", F.lit(float(w))).first()
    finally:
        data.unpersist()
    schema = T.StructType(
        [
            T.StructField("n_train", T.LongType()),
            T.StructField("n_test", T.LongType()),
            T.StructField("pos_weight", T.DoubleType()),
            T.StructField("auprc", T.DoubleType()),
            T.StructField("auroc", T.DoubleType()),
            T.StructField("precision", T.DoubleType()),
            T.StructField("recall", T.DoubleType()),
            T.StructField("f1", T.DoubleType()),
        ]
    )
    return spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema)


def train_fraud_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains the class-weighted boosted trees, evaluates on held-out rows and saves the
    preprocessing, classifier and pipeline; returns the one-row evaluation."""
    return train_and_save(spark, tables_dir, fraud_model_dir(spark, tables_dir))


def fraud_model_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the model of these tables is saved and where scoring finds it."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/txrisk/models/fraud-{tag}"


def fraud_pipeline_path(spark: SparkSession, tables_dir: str) -> str:
    """The pipeline that :func:`train_fraud_model` saved for these tables; it is trained now
    only if none was ever saved. An unreadable model is an error, never a reason to retrain."""
    path = f"{fraud_model_dir(spark, tables_dir)}/pipeline"
    try:
        spark.read.text(f"{path}/metadata")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        train_fraud_model(spark, tables_dir)
    return path


def batch_score(
    spark: SparkSession, pipeline_path: str, source: DataFrame, sink: str, threshold: float = 0.5
) -> DataFrame:
    """Loads the saved pipeline, scores ``source`` and writes the scored rows to ``sink``.

    Rows the pipeline cannot score (no amount) are kept with null probability and
    prediction; scoring is row-local, so any subset scores the same.
    """
    fitted = PipelineModel.load(pipeline_path)
    present = F.col("transaction_amount").isNotNull() & ~F.isnan("transaction_amount")
    # Any amount will do where the result is null; so the source is read once.
    amount = F.when(present, F.col("transaction_amount")).otherwise(0.0)
    scored = model.score(fitted, source.withColumns({"scorable": present, "transaction_amount": amount}), threshold)
    results = [F.when(F.col("scorable"), F.col(c)).alias(c) for c in ("fraud_probability", "prediction")]
    scored.select("transaction_id", *results).write.mode("overwrite").parquet(sink)
    return spark.read.parquet(sink)


def batch_score_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every transaction (first delivery) with the saved fraud pipeline."""
    path = fraud_pipeline_path(spark, tables_dir)
    source = payments_once(spark, tables_dir)
    return batch_score(spark, path, source, f"{run_dir(spark, 'batch_score')}/scores")


def _grid_points(grid: dict) -> list[TreeParams]:
    return [
        TreeParams(max_depth=d, step_size=s, num_trees=t)
        for d, s, t in itertools.product(grid["max_depth"], grid["step_size"], grid["num_trees"])
    ]


def _search_result(spark: SparkSession, scores: list[tuple[TreeParams, float]], metric: str) -> DataFrame:
    best = sorted(scores, key=lambda ps: (-ps[1], ps[0].max_depth, ps[0].step_size, ps[0].num_trees))[0][0]
    rows = [(p.max_depth, p.step_size, p.num_trees, float(v), p == best) for p, v in scores]
    schema = f"max_depth int, step_size double, num_trees int, {metric} double, is_best boolean"
    return spark.createDataFrame(rows, schema)


def _evaluate_points(folds: list[model.PreparedFold], points: list[TreeParams], parallelism: int):
    """Mean held-out AUPRC per point; the scores of all points and folds are ranked together."""
    # Points that differ in their number of trees alone share one fit.
    alike: dict[TreeParams, list[int]] = {}
    for i, p in enumerate(points):
        alike.setdefault(replace(p, num_trees=0), []).append(i)
    jobs = [(p, members, k) for p, members in alike.items() for k in range(len(folds))]
    # Trees grow one level after the other; the longest fits start first.
    jobs.sort(key=lambda job: -job[0].max_depth * max(points[i].num_trees for i in job[1]))

    def scored(job) -> list[DataFrame]:
        p, members, k = job
        found = folds[k].scored_by_size(p, [points[i].num_trees for i in members])
        return [rows.withColumns({"point": F.lit(i), "fold": F.lit(k)}) for i, rows in zip(members, found)]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        named = [rows for found in pool.map(scored, jobs) for rows in found]
    by = ["point", "fold"]
    ranked = metrics.score_points(reduce(DataFrame.unionByName, named), by, "is_fraud", "fraud_probability", count="n")
    curves = metrics.curve_from_points(ranked, by)
    found = {(r["point"], r["fold"]): r["auprc"] for r in metrics.curve_summary(curves, by).collect()}
    return [(p, sum(found[i, k] for k in range(len(folds))) / len(folds)) for i, p in enumerate(points)]


def cross_validate(
    spark: SparkSession,
    train: DataFrame,
    points: list[TreeParams],
    folds: int = 3,
    seed: int = SPLIT_SEED,
    parallelism: int = 8,
) -> list[tuple[TreeParams, float]]:
    """Mean held-out AUPRC per point over stratified folds. Preprocessing and class weight
    are fitted on each fold's training part (once per fold, shared by all points); tree
    fits run ``parallelism`` at a time."""
    with_folds = stratified_folds(train, "is_fraud", "transaction_id", folds, seed).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    prepared: dict[int, model.PreparedFold] = {}

    def prepare(k: int) -> None:
        prepared[k] = model.PreparedFold(with_folds.where(F.col("fold") != k), with_folds.where(F.col("fold") == k))

    try:
        with_folds.count()
        with ThreadPoolExecutor(max_workers=folds) as pool:
            list(pool.map(prepare, range(folds)))
        return _evaluate_points([prepared[k] for k in range(folds)], points, parallelism)
    finally:
        for f in prepared.values():
            f.release()
        with_folds.unpersist()


def _refit_best(spark: SparkSession, train: DataFrame, scores, name: str) -> None:
    best = sorted(scores, key=lambda ps: (-ps[1], ps[0].max_depth, ps[0].step_size, ps[0].num_trees))[0][0]
    fitted, _ = model.fit_fraud_pipeline(train, best)
    fitted.write().overwrite().save(f"{run_dir(spark, name)}/pipeline")


def tune_fraud_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-fold stratified cross-validation over the eight-point grid by mean AUPRC;
    the best point is refitted on all training rows and saved."""
    data = model_input(spark, tables_dir).where("is_train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scores = cross_validate(spark, data, _grid_points(GRID))
        _refit_best(spark, data, scores, "tuned_model")
    finally:
        data.unpersist()
    return _search_result(spark, scores, "mean_auprc")


def holdout_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grid scored on one stratified 75/25 split of the training rows by AUPRC; the
    best point is refitted on all training rows and saved."""
    data = model_input(spark, tables_dir).where("is_train")
    split = stratified_split(data, "is_fraud", "transaction_id", 0.25, SPLIT_SEED).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    fold = None
    try:
        fold = model.PreparedFold(split.where(F.col("split") == "train"), split.where(F.col("split") == "test"))
        scores = _evaluate_points([fold], _grid_points(GRID), 8)
        _refit_best(spark, split, scores, "holdout_model")
    finally:
        if fold is not None:
            fold.release()
        split.unpersist()
    return _search_result(spark, scores, "validation_auprc")


def draw_points(n: int, seed: int, space: dict = RANDOM_SPACE) -> list[TreeParams]:
    """``n`` distinct grid points drawn reproducibly from ``space``."""
    all_points = _grid_points(space)
    return random.Random(seed).sample(all_points, n)


def random_search(spark: SparkSession, tables_dir: str, n: int = 4, seed: int = SPLIT_SEED) -> DataFrame:
    """Cross-validates ``n`` seeded random points of the wider space instead of the grid."""
    data = model_input(spark, tables_dir).where("is_train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scores = cross_validate(spark, data, draw_points(n, seed))
        _refit_best(spark, data, scores, "random_search_model")
    finally:
        data.unpersist()
    return _search_result(spark, scores, "mean_auprc")


def feature_slot_names(fitted: PipelineModel) -> list[str]:
    """Names of the feature-vector slots: country and device codes, then the numerics."""
    names: list[str] = []
    vocabularies = [labels for s in fitted.stages if hasattr(s, "labelsArray") for labels in s.labelsArray]
    for labels, raw in zip(vocabularies, ["location_country", "device_type"]):
        names += [f"{raw}={v}" for v in labels]
    return names + ["transaction_amount", "tx_hour", "tx_dayofweek"]


def select_by_importance(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Feature slots ranked by the normalised importance of a preliminary model; the
    top ``k`` are selected."""
    train = model_input(spark, tables_dir).where("is_train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted, _ = model.fit_fraud_pipeline(train, TreeParams())
    finally:
        train.unpersist()
    imp = fitted.stages[-1].featureImportances.toArray().tolist()
    names = feature_slot_names(fitted)
    rows = sorted(zip(names, imp), key=lambda r: (-r[1], r[0]))
    out = [(n, float(v), i + 1, i < k) for i, (n, v) in enumerate(rows)]
    return spark.createDataFrame(out, "feature string, importance double, rank int, selected boolean")


SELECT_BY_CORRELATION_SQL = """
WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) = 1
), f AS (
  SELECT CAST(p.is_fraud AS DOUBLE) AS y,
         p.transaction_amount AS transaction_amount,
         CAST(hour(timezone('UTC', p."timestamp")) AS DOUBLE) AS tx_hour,
         CAST(dayofweek(timezone('UTC', p."timestamp")) + 1 AS DOUBLE) AS tx_dayofweek,
         CASE WHEN hour(timezone('UTC', p."timestamp")) < 5 THEN 1.0 ELSE 0.0 END AS is_night,
         CASE WHEN upper(trim(p.location_country)) IS NULL OR upper(trim(a.home_country)) IS NULL THEN NULL
              WHEN upper(trim(p.location_country)) <> upper(trim(a.home_country)) THEN 1.0 ELSE 0.0 END AS is_foreign,
         CASE WHEN m.merchant_id IS NULL THEN NULL WHEN m.risk_tier = 'high' THEN 1.0 ELSE 0.0 END AS high_risk_merchant
  FROM p LEFT JOIN accounts a USING (user_id) LEFT JOIN merchants m ON p.merchant_id = m.merchant_id
), c AS (
  SELECT 'transaction_amount' AS feature, corr(transaction_amount, y) AS correlation FROM f
  UNION ALL SELECT 'tx_hour', corr(tx_hour, y) FROM f
  UNION ALL SELECT 'tx_dayofweek', corr(tx_dayofweek, y) FROM f
  UNION ALL SELECT 'is_night', corr(is_night, y) FROM f
  UNION ALL SELECT 'is_foreign', corr(is_foreign, y) FROM f
  UNION ALL SELECT 'high_risk_merchant', corr(high_risk_merchant, y) FROM f
), c2 AS (
  SELECT feature, CASE WHEN isnan(correlation) THEN NULL ELSE correlation END AS correlation FROM c
)
SELECT feature, correlation,
       CAST(row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature) <= 3 AS selected
FROM c2
"""


def select_by_correlation(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Candidate numeric features ranked by absolute Pearson correlation with the label;
    all correlations come from one aggregate pass."""
    p = payments_once(spark, tables_dir)
    a = tables.accounts(spark, tables_dir).select("user_id", "home_country")
    m = tables.merchants(spark, tables_dir).select("merchant_id", "risk_tier").withColumn("__m", F.lit(1))
    j = p.join(a, "user_id", "left").join(m, "merchant_id", "left")
    ctry = F.upper(F.trim("location_country"))
    home = F.upper(F.trim("home_country"))
    feats = {
        "transaction_amount": F.col("transaction_amount"),
        "tx_hour": utc_hour("timestamp").cast("double"),
        "tx_dayofweek": utc_dayofweek("timestamp").cast("double"),
        "is_night": F.when(utc_hour("timestamp") < 5, 1.0).otherwise(0.0),
        "is_foreign": F.when(ctry.isNull() | home.isNull(), None).when(ctry != home, 1.0).otherwise(0.0),
        "high_risk_merchant": F.when(F.col("__m").isNull(), None)
        .when(F.col("risk_tier") == "high", 1.0)
        .otherwise(0.0),
    }
    y = F.col("is_fraud").cast("double")
    wide = j.select(y.alias("y"), *[c.alias(n) for n, c in feats.items()]).agg(
        *[F.corr(F.col(n), F.when(F.col(n).isNotNull(), F.col("y"))).alias(n) for n in feats]
    )
    stack = ", ".join(f"'{n}', `{n}`" for n in feats)
    long = wide.selectExpr(f"stack({len(feats)}, {stack}) as (feature, correlation)").withColumn(
        "correlation", F.when(~F.isnan("correlation"), F.col("correlation"))
    )
    w = Window.orderBy(F.abs("correlation").desc_nulls_last(), F.col("feature"))
    ranked = long.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("selected", F.col("rank") <= k)
