"""Landing-zone ingestion: raw CSV and JSON-lines records parsed against the declared
payment schema, with malformed lines quarantined together with their raw text.

Lines are parsed in the JVM (``split`` for CSV, ``from_json`` with a string schema for
JSON), validated with column expressions and typed with ``try_`` casts, so one bad line
never fails a job and every decision is visible per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.functions.text import strip_ws
from txrisk.functions.time import utc_date
from txrisk.sources.workspace import stored

FIELDS = [
    "transaction_id", "timestamp", "transaction_amount", "user_id", "merchant_id", "ip_address",
    "device_id", "location_country", "is_fraud",
]
TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in FIELDS])
#: Marks the end of a JSON line while it is parsed.
LAST = "end of line"
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z\z"
#: A number in decimal notation; bare JSON numbers that are very large or small are handed on with an exponent.
DECIMAL = r"\A[+-]?(\d+(\.\d*)?|\.\d+)(E-?\d+)?\z"
LABEL = r"\A[01]\z"


def _blank_to_null(c: Column) -> Column:
    return F.when(F.length(c) > 0, c)


def parse_lines(lines: DataFrame, line: str = "line", fmt: str = "fmt") -> DataFrame:
    """Adds the nine text fields, ``is_header``, ``shape_ok`` (the line parses in its
    format) and ``clean_line`` (the line without surrounding white space)."""
    clean = lines.withColumn("clean_line", strip_ws(F.col(line)))
    is_csv = F.col(fmt) == "csv"
    parts = F.split(F.col("clean_line"), ",", -1)
    # The line must be the first of exactly two elements: text after its object, or a second object,
    # either breaks the array or changes its length.
    both = F.concat(F.lit("["), F.col("clean_line"), F.lit(f',{{"{FIELDS[0]}":"{LAST}"}}]'))
    parsed_json = F.from_json(both, T.ArrayType(TEXT_SCHEMA), {"allowSingleQuotes": "false"})
    with_parsed = clean.withColumns(
        {
            "__parts": F.when(is_csv, parts),
            "__json": F.when(~is_csv, parsed_json),
        }
    )
    json_ok = (
        (F.size("__json") == 2)
        & (F.get("__json", F.lit(1))[FIELDS[0]] == LAST)
        & F.col("clean_line").startswith("{")
    )
    csv_ok = F.size("__parts") == len(FIELDS)
    fields = {}
    for i, name in enumerate(FIELDS):
        raw = F.when(is_csv, F.when(csv_ok, F.col("__parts")[i])).otherwise(
            F.when(json_ok, F.get("__json", F.lit(0))[name])
        )
        fields[name] = _blank_to_null(raw)
    return with_parsed.withColumns(
        {
            **fields,
            "is_header": is_csv & F.col("clean_line").startswith("transaction_id,"),
            "shape_ok": F.coalesce(F.when(is_csv, csv_ok).otherwise(json_ok), F.lit(False)),
        }
    ).drop("__parts", "__json")


def validate(parsed: DataFrame) -> DataFrame:
    """Adds ``reason``: null for a valid line, else the first rule it breaks."""
    ts = F.col("timestamp")
    reason = (
        F.when(~F.col("shape_ok"), F.lit("unparsable"))
        .when(F.col("transaction_id").isNull(), F.lit("missing_transaction_id"))
        .when(F.col("user_id").isNull(), F.lit("missing_user_id"))
        .when(ts.isNull(), F.lit("missing_timestamp"))
        .when(~ts.rlike(ISO_INSTANT) | F.try_to_timestamp(ts).isNull(), F.lit("bad_timestamp"))
        .when(
            F.col("transaction_amount").isNotNull() & ~F.col("transaction_amount").rlike(DECIMAL),
            F.lit("bad_amount"),
        )
        .when(F.col("is_fraud").isNull() | ~F.col("is_fraud").rlike(LABEL), F.lit("bad_label"))
    )
    return parsed.withColumn("reason", reason)


def typed(valid: DataFrame) -> DataFrame:
    """The nine fields with their declared types, plus ``event_date``."""
    return valid.withColumns(
        {
            "timestamp": F.try_to_timestamp(F.col("timestamp")),
            "transaction_amount": F.col("transaction_amount").try_cast("double"),
            "is_fraud": F.col("is_fraud").try_cast("int"),
        }
    ).withColumn("event_date", utc_date("timestamp"))


def ingest_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantine). Valid rows are one per transaction_id, taken from its
    smallest line_id; the quarantine holds every other non-header line that failed, with
    line_id, source_file, the raw line and the reason.

    Both come from one ranked table: valid lines are ranked within their transaction id,
    each failed line is keyed on its own line id (so failures never gather in one task).
    It is stored before it is filtered; otherwise the optimizer copies the parse into every
    filter condition of the quarantine, and each line is parsed many times.
    """
    checked = validate(parse_lines(lines))
    ok = F.col("reason").isNull()
    rank_key = F.when(ok, F.concat(F.lit("t:"), F.col("transaction_id"))).otherwise(
        F.concat(F.lit("l:"), F.col("line_id").cast("string"))
    )
    w = Window.partitionBy("__rank_key").orderBy("line_id")
    ranked = checked.withColumn("__rank_key", rank_key).withColumn("__rn", F.row_number().over(w))
    ranked = stored(ranked.select(*FIELDS, "line_id", "source_file", "line", "is_header", "reason", "__rn"), "ranked_lines")
    kept = ranked.where(~F.col("is_header"))
    valid = typed(kept.where(ok & (F.col("__rn") == 1))).select(*FIELDS, "event_date", "source_file")
    quarantine = kept.where(~ok).select("line_id", "source_file", "line", "reason")
    return valid, quarantine
