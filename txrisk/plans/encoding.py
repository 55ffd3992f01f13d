"""Encoding and scaling jobs: category indices and one-hot codes, hashed id counts,
assembled and scaled numeric features, and the two saved preprocessing pipelines."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import encode
from txrisk.operators.prefix import exact_quantiles
from txrisk.plans.common import DEFAULT_TRAIN_END, instant, payments_once
from txrisk.plans.exploration import PAYMENTS_ONCE_SQL
from txrisk.plans.features import add_time_features
from txrisk.sources.workspace import run_dir

HASH_WIDTH = 262_144

_KEYS_SQL = PAYMENTS_ONCE_SQL + """
, k AS (
  SELECT transaction_id, "timestamp", transaction_amount, is_fraud,
         upper(trim(location_country)) AS c, lower(trim(device_type)) AS d,
         CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS tx_hour,
         CAST(dayofweek(timezone('UTC', "timestamp")) + 1 AS INTEGER) AS tx_dayofweek,
         "timestamp" < TIMESTAMPTZ '2026-05-24 00:00:00+00' AS is_train
  FROM p
)"""

_VOCAB_SQL = """
, vc AS (SELECT c, row_number() OVER (ORDER BY count(*) DESC, c) - 1 AS ci
         FROM {src} WHERE is_train AND c IS NOT NULL GROUP BY c),
  vd AS (SELECT d, row_number() OVER (ORDER BY count(*) DESC, d) - 1 AS di
         FROM {src} WHERE is_train AND d IS NOT NULL GROUP BY d),
  kc AS (SELECT count(*) AS kc FROM vc),
  kd AS (SELECT count(*) AS kd FROM vd),
  idx AS (
    SELECT s.*, coalesce(vc.ci, kc.kc) AS ci, coalesce(vd.di, kd.kd) AS di, kc.kc, kd.kd
    FROM {src} s LEFT JOIN vc USING (c) LEFT JOIN vd USING (d), kc, kd
  ),
  ohe AS (
    SELECT *, list_transform(range(kc), lambda i: CASE WHEN i = ci THEN 1.0 ELSE 0.0 END) AS country_ohe,
              list_transform(range(kd), lambda i: CASE WHEN i = di THEN 1.0 ELSE 0.0 END) AS device_ohe
    FROM idx
  )"""

INDEX_CATEGORIES_SQL = _KEYS_SQL + _VOCAB_SQL.format(src="k") + """
SELECT transaction_id, CAST(ci AS DOUBLE) AS country_index, CAST(di AS DOUBLE) AS device_index FROM idx
"""

ONE_HOT_CATEGORIES_SQL = _KEYS_SQL + _VOCAB_SQL.format(src="k") + """
SELECT transaction_id, country_ohe, device_ohe FROM ohe
"""

ASSEMBLE_FEATURES_SQL = _KEYS_SQL + _VOCAB_SQL.format(src="k") + """
SELECT transaction_id,
       list_concat(country_ohe, device_ohe,
                   [transaction_amount, CAST(tx_hour AS DOUBLE), CAST(tx_dayofweek AS DOUBLE)]) AS features
FROM ohe WHERE transaction_amount IS NOT NULL
"""

STANDARD_SCALE_NUMERIC_SQL = _KEYS_SQL + """
, s AS (
  SELECT stddev_samp(transaction_amount) AS sa, stddev_samp(tx_hour) AS sh, stddev_samp(tx_dayofweek) AS sd
  FROM k WHERE is_train AND transaction_amount IS NOT NULL
)
SELECT transaction_id,
       CASE WHEN sa = 0 THEN 0.0 ELSE transaction_amount / sa END * CASE WHEN transaction_amount IS NULL THEN NULL ELSE 1 END AS amount_scaled,
       CASE WHEN sh = 0 THEN 0.0 ELSE tx_hour / sh END AS hour_scaled,
       CASE WHEN sd = 0 THEN 0.0 ELSE tx_dayofweek / sd END AS dayofweek_scaled
FROM k, s
"""

MINMAX_SCALE_NUMERIC_SQL = _KEYS_SQL + """
, s AS (
  SELECT min(transaction_amount) AS amin, max(transaction_amount) AS amax,
         min(tx_hour) AS hmin, max(tx_hour) AS hmax, min(tx_dayofweek) AS dmin, max(tx_dayofweek) AS dmax
  FROM k WHERE is_train AND transaction_amount IS NOT NULL
)
SELECT transaction_id,
       CASE WHEN transaction_amount IS NULL THEN NULL WHEN amax = amin THEN 0.5
            ELSE (transaction_amount - amin) / (amax - amin) END AS amount_mm,
       CASE WHEN hmax = hmin THEN 0.5 ELSE (tx_hour - hmin) / (hmax - hmin) END AS hour_mm,
       CASE WHEN dmax = dmin THEN 0.5 ELSE (tx_dayofweek - dmin) / (dmax - dmin) END AS dayofweek_mm
FROM k, s
"""

PREPROCESS_FEATURES_SQL = _KEYS_SQL + """
, kk AS (SELECT * FROM k WHERE transaction_amount IS NOT NULL)""" + _VOCAB_SQL.format(src="kk") + """
, s AS (
  SELECT stddev_samp(transaction_amount) AS sa, stddev_samp(tx_hour) AS sh, stddev_samp(tx_dayofweek) AS sd
  FROM kk WHERE is_train
)
SELECT transaction_id, is_fraud,
       list_concat(country_ohe, device_ohe, [
         CASE WHEN sa = 0 THEN 0.0 ELSE transaction_amount / sa END,
         CASE WHEN sh = 0 THEN 0.0 ELSE tx_hour / sh END,
         CASE WHEN sd = 0 THEN 0.0 ELSE tx_dayofweek / sd END]) AS features
FROM ohe, s
"""


def _keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = payments_once(spark, tables_dir)
    return encode.normalise_codes_stage().transform(add_time_features(p))


def _index_model(train: DataFrame) -> PipelineModel:
    return Pipeline(stages=encode.index_stages(encode.CATEGORY_KEYS)).fit(train)


def index_categories(
    spark: SparkSession, tables_dir: str, train_end: str = DEFAULT_TRAIN_END
) -> DataFrame:
    """Country and device indices learned on training rows by falling frequency."""
    keyed = _keyed(spark, tables_dir)
    model = _index_model(keyed.where(F.col("timestamp") < instant(train_end)))
    return model.transform(keyed).select(
        "transaction_id",
        F.col("country_key_index").alias("country_index"),
        F.col("device_key_index").alias("device_index"),
    )


def _one_hot(keyed: DataFrame, train: DataFrame) -> DataFrame:
    model = Pipeline(stages=encode.category_stages(encode.CATEGORY_KEYS)).fit(train)
    return model.transform(keyed)


def one_hot_categories(
    spark: SparkSession, tables_dir: str, train_end: str = DEFAULT_TRAIN_END
) -> DataFrame:
    """Training-vocabulary one-hot codes; unseen and missing values are all zeros."""
    keyed = _keyed(spark, tables_dir)
    coded = _one_hot(keyed, keyed.where(F.col("timestamp") < instant(train_end)))
    return coded.select(
        "transaction_id",
        encode.vector_array("country_key_ohe").alias("country_ohe"),
        encode.vector_array("device_key_ohe").alias("device_ohe"),
    )


def hash_id_features(spark: SparkSession, tables_dir: str, num_features: int = HASH_WIDTH) -> DataFrame:
    """User, merchant and device ids hashed into a fixed-width count vector."""
    p = payments_once(spark, tables_dir).select("transaction_id", "user_id", "merchant_id", "device_id")
    hashed = encode.hash_features(p, ["user_id", "merchant_id", "device_id"], num_features, "id_features")
    return hashed.select("transaction_id", "id_features")


def assemble_features(
    spark: SparkSession, tables_dir: str, train_end: str = DEFAULT_TRAIN_END
) -> DataFrame:
    """One-hot codes followed by raw amount, hour and day of week, as one vector."""
    keyed = _keyed(spark, tables_dir)
    coded = _one_hot(keyed, keyed.where(F.col("timestamp") < instant(train_end)))
    present = coded.where(F.col("transaction_amount").isNotNull())
    assembler = VectorAssembler(
        inputCols=["country_key_ohe", "device_key_ohe", *encode.NUMERIC], outputCol="features"
    )
    return assembler.transform(present).select(
        "transaction_id", encode.vector_array("features").alias("features")
    )


def _train_rows(keyed: DataFrame, train_end: str) -> DataFrame:
    return keyed.where(
        (F.col("timestamp") < instant(train_end)) & F.col("transaction_amount").isNotNull()
    )


def standard_scale_numeric(
    spark: SparkSession, tables_dir: str, train_end: str = DEFAULT_TRAIN_END
) -> DataFrame:
    """Amount, hour and day of week divided by their training sample standard deviation
    (not centred; 0 for a constant column; null stays null)."""
    keyed = _keyed(spark, tables_dir)
    cols = {"transaction_amount": "amount_scaled", "tx_hour": "hour_scaled", "tx_dayofweek": "dayofweek_scaled"}
    sd = _train_rows(keyed, train_end).agg(*[F.stddev_samp(c).alias(f"__s_{c}") for c in cols])
    j = keyed.crossJoin(F.broadcast(sd))
    return j.select(
        "transaction_id",
        *[
            F.when(F.col(c).isNotNull(), F.when(F.col(f"__s_{c}") == 0, 0.0).otherwise(F.col(c) / F.col(f"__s_{c}"))).alias(o)
            for c, o in cols.items()
        ],
    )


def minmax_scale_numeric(
    spark: SparkSession, tables_dir: str, train_end: str = DEFAULT_TRAIN_END
) -> DataFrame:
    """Amount, hour and day of week rescaled by the training range (0.5 when constant)."""
    keyed = _keyed(spark, tables_dir)
    cols = {"transaction_amount": "amount_mm", "tx_hour": "hour_mm", "tx_dayofweek": "dayofweek_mm"}
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"__lo_{c}"), F.max(c).alias(f"__hi_{c}")]
    rng = _train_rows(keyed, train_end).agg(*aggs)
    j = keyed.crossJoin(F.broadcast(rng))

    def scaled(c: str):
        lo, hi = F.col(f"__lo_{c}"), F.col(f"__hi_{c}")
        return F.when(F.col(c).isNotNull(), F.when(hi == lo, 0.5).otherwise((F.col(c) - lo) / (hi - lo)))

    return j.select("transaction_id", *[scaled(c).alias(o) for c, o in cols.items()])


def fit_fraud_preprocessing(payments: DataFrame, train_end: str) -> PipelineModel:
    """Fits the fraud model's preprocessing on training rows with an amount."""
    train = payments.where(
        (F.col("timestamp") < instant(train_end)) & F.col("transaction_amount").isNotNull()
    )
    return encode.fraud_preprocessing().fit(train)


def preprocess_features(
    spark: SparkSession,
    tables_dir: str,
    train_end: str = DEFAULT_TRAIN_END,
    model_path: str | None = None,
) -> DataFrame:
    """Fits the preprocessing on training rows, saves it, reloads it and turns every
    transaction with an amount into its model feature vector."""
    p = payments_once(spark, tables_dir)
    fitted = fit_fraud_preprocessing(p, train_end)
    path = model_path or f"{run_dir(spark, 'preprocessing')}/model"
    fitted.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    present = p.where(F.col("transaction_amount").isNotNull())
    return reloaded.transform(present).select(
        "transaction_id", "is_fraud", encode.vector_array("features").alias("features")
    )


def preprocess_with_imputation(
    spark: SparkSession, tables_dir: str, train_end: str = DEFAULT_TRAIN_END
) -> DataFrame:
    """The prototype's preprocessing: the amount is median-imputed and standardised, the
    merchant and country codes filled with ``missing`` and one-hot encoded; features are
    [z, merchant slots, country slots]."""
    p = payments_once(spark, tables_dir)
    train = p.where(F.col("timestamp") < instant(train_end))
    med = exact_quantiles(train, "transaction_amount", {"median": 0.5})
    filled = p.crossJoin(F.broadcast(med)).withColumns(
        {
            "amount_imputed": F.coalesce(F.col("transaction_amount"), F.col("median")),
            "merchant_key": F.coalesce(F.col("merchant_id"), F.lit("missing")),
            "country_key": F.coalesce(F.upper(F.trim("location_country")), F.lit("missing")),
        }
    )
    train_filled = filled.where(F.col("timestamp") < instant(train_end))
    stages = [
        *encode.index_stages(["merchant_key", "country_key"]),
        OneHotEncoder(
            inputCols=["merchant_key_index", "country_key_index"],
            outputCols=["merchant_ohe", "country_ohe"],
            dropLast=True,
        ),
        *encode.scaled_numeric_stages(["amount_imputed"], center=True),
        VectorAssembler(inputCols=["numeric_scaled", "merchant_ohe", "country_ohe"], outputCol="features"),
    ]
    model = Pipeline(stages=stages).fit(train_filled)
    return model.transform(filled).select("transaction_id", "is_fraud", "features")

