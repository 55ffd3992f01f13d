"""Encoders and scalers as MLlib pipeline stages.

Every stage that learns from data is fitted on training rows only and saved with the
pipeline, so training, batch scoring and streaming scoring apply the same transformation.
Calendar fields and code normalisation are ``SQLTransformer`` stages, which reload
anywhere and also run on streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    FeatureHasher,
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Calendar fields in UTC from microseconds since the epoch (1970-01-01 was a Thursday),
# so the stage gives the same values under any session time zone.
TIME_FEATURES_SQL = (
    "SELECT *, "
    "CAST(pmod(floor(unix_micros(`timestamp`) / 3600000000), 24) AS INT) AS tx_hour, "
    "CAST(pmod(floor(unix_micros(`timestamp`) / 86400000000) + 4, 7) + 1 AS INT) AS tx_dayofweek "
    "FROM __THIS__"
)

# Country codes compared trimmed and upper-cased, device types trimmed and lower-cased.
NORMALISE_CODES_SQL = (
    "SELECT *, upper(trim(location_country)) AS country_key, "
    "lower(trim(device_type)) AS device_key FROM __THIS__"
)

CATEGORY_KEYS = ["country_key", "device_key"]
NUMERIC = ["transaction_amount", "tx_hour", "tx_dayofweek"]


def time_features_stage() -> SQLTransformer:
    return SQLTransformer(statement=TIME_FEATURES_SQL)


def normalise_codes_stage() -> SQLTransformer:
    return SQLTransformer(statement=NORMALISE_CODES_SQL)


def index_stages(cols: Sequence[str]) -> list[StringIndexer]:
    """Index by falling training frequency, ties in code-point order; null and unseen map
    to the vocabulary size. One stage learns all columns in one pass over the rows."""
    return [
        StringIndexer(
            inputCols=list(cols), outputCols=[f"{c}_index" for c in cols], handleInvalid="keep", stringOrderType="frequencyDesc"
        )
    ]


def one_hot_stage(cols: Sequence[str]) -> OneHotEncoder:
    """One slot per vocabulary entry; the dropped last slot is the unseen/null index, so
    those rows are all zeros."""
    return OneHotEncoder(
        inputCols=[f"{c}_index" for c in cols],
        outputCols=[f"{c}_ohe" for c in cols],
        dropLast=True,
    )


def category_stages(cols: Sequence[str]) -> list:
    return [*index_stages(cols), one_hot_stage(cols)]


def scaled_numeric_stages(cols: Sequence[str], center: bool = False) -> list:
    """Numeric columns assembled and divided by their training sample standard deviation
    (a constant column gives 0); ``center=True`` also subtracts the mean."""
    return [
        VectorAssembler(inputCols=list(cols), outputCol="numeric_vec", handleInvalid="error"),
        StandardScaler(
            inputCol="numeric_vec", outputCol="numeric_scaled", withMean=center, withStd=True
        ),
    ]


def fraud_preprocessing(categorical: Sequence[str] = CATEGORY_KEYS, numeric: Sequence[str] = NUMERIC) -> Pipeline:
    """The preprocessing of the fraud model: calendar fields and code normalisation,
    one-hot categories, then numerics scaled by their standard deviation, concatenated
    into ``features`` in that order."""
    return Pipeline(
        stages=[
            time_features_stage(),
            normalise_codes_stage(),
            *category_stages(categorical),
            *scaled_numeric_stages(numeric),
            VectorAssembler(
                inputCols=[f"{c}_ohe" for c in categorical] + ["numeric_scaled"],
                outputCol="features",
            ),
        ]
    )


#: Numeric and categorical columns of the feature table that models with history use.
HISTORY_NUMERIC = [
    "transaction_amount", "tx_hour", "tx_dayofweek", "user_count_1h", "user_sum_1h", "user_count_24h", "user_sum_24h",
    "rolling_avg_amount", "amount_to_avg", "prior_user_merchant_count", "prior_user_merchant_share",
]
HISTORY_CATEGORIES = [*CATEGORY_KEYS, "category", "risk_tier"]
#: Stands for a missing number, far from every real one, so that a tree can split it off.
MISSING_NUMBER = -1e6


def history_preprocessing() -> Pipeline:
    """The preprocessing of models over the feature table with country and device type. Rows with
    missing values stay in."""
    numbers, names = [f"{c}_filled" for c in HISTORY_NUMERIC], [f"{c}_filled" for c in HISTORY_CATEGORIES]
    filled = [f"coalesce(CAST({c} AS DOUBLE), {MISSING_NUMBER}) AS {c}_filled" for c in HISTORY_NUMERIC]
    # A named missing value keeps a column usable that is missing in all training rows.
    filled += [f"coalesce({c}, 'missing') AS {c}_filled" for c in HISTORY_CATEGORIES]
    return Pipeline(
        stages=[
            normalise_codes_stage(),
            SQLTransformer(statement=f"SELECT *, {', '.join(filled)} FROM __THIS__"),
            *category_stages(names),
            *scaled_numeric_stages(numbers),
            VectorAssembler(inputCols=[f"{c}_ohe" for c in names] + ["numeric_scaled"], outputCol="features"),
        ]
    )


def hash_features(df: DataFrame, cols: Sequence[str], num_features: int, out: str) -> DataFrame:
    """Fixed-width count vector: each non-null id (treated as a category, keyed by its
    column name) adds 1 to a slot chosen by hashing; collisions add up."""
    as_text = df.withColumns({c: F.col(c).cast("string") for c in cols})
    hasher = FeatureHasher(inputCols=list(cols), outputCol=out, numFeatures=num_features)
    return hasher.transform(as_text)


def vector_array(col: str):
    return vector_to_array(F.col(col), "float64")


def fit_pipeline(stages: Sequence, train: DataFrame) -> PipelineModel:
    return Pipeline(stages=list(stages)).fit(train)
