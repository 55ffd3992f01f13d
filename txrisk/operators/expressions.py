"""User-supplied SQL expressions as a saveable feature stage.

The stage is a ``SQLTransformer``: it is saved and reloaded with a pipeline, runs inside
the JVM, and applies unchanged to batch and streaming DataFrames, so a feature defined
once is computed the same way in training, batch scoring and streaming scoring.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import SQLTransformer

# A starter set of row-local payment features, written in Spark SQL.
DEFAULT_EXPRESSIONS: dict[str, str] = {
    "log_amount": "ln(1 + greatest(coalesce(transaction_amount, 0), 0))",
    "is_round_amount": "coalesce(transaction_amount % 1 = 0, false)",
    "is_night": "pmod(floor(unix_micros(`timestamp`) / 3600000000), 24) < 5",
    "ingest_delay_s": "(unix_micros(ingested_at) - unix_micros(`timestamp`)) / 1000000.0",
    "country_code": "upper(trim(location_country))",
    "device_class": "lower(trim(device_type))",
}


def expression_stage(expressions: Mapping[str, str]) -> SQLTransformer:
    """A stage adding one column per ``name: expression`` to every row."""
    if not expressions:
        raise ValueError("at least one expression is required")
    cols = ", ".join(f"({expr}) AS `{name}`" for name, expr in expressions.items())
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")
