"""File formats as sources and sinks: Parquet, ORC, Avro, CSV, JSON and XML.

Readers take an explicit schema so nothing is inferred at scale; text formats keep
timestamps to the microsecond.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.functions.time import utc_date

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
MICROSECOND_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_orc(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).orc(path)
    return path


def read_orc(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.orc(path)


def write_avro(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).format(AVRO_FORMAT).save(path)
    return path


def read_avro(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Avro records read back with the declared Spark schema (no inference)."""
    return spark.read.format(AVRO_FORMAT).schema(schema).load(path)


#: CSV that keeps every text: quotes are doubled, spaces and backslashes stay as they are.
EXACT_CSV = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": MICROSECOND_TIMESTAMP,
}
#: Stands for an absent value while a CSV file is read; it never occurs as text.
ABSENT = "\x00absent\x00"


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """CSV with a header line; a null is written as nothing and an empty text as ``""``."""
    df.write.mode(mode).options(**EXACT_CSV).csv(path)
    return path


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, mode: str = "PERMISSIVE"
) -> DataFrame:
    """Headed CSV with a declared schema; ``mode`` is PERMISSIVE, DROPMALFORMED or FAILFAST.

    Texts may hold line breaks, so a file is read by one task; large tables come as many files.
    """
    return spark.read.schema(schema).options(**EXACT_CSV, mode=mode, multiLine=True, nullValue=ABSENT).csv(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """One JSON object per line; null fields are left out."""
    df.write.mode(mode).option("timestampFormat", MICROSECOND_TIMESTAMP).json(path)
    return path


def read_json(
    spark: SparkSession, path: str, schema: T.StructType, mode: str = "PERMISSIVE"
) -> DataFrame:
    """JSON lines with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("mode", mode)
        .option("timestampFormat", MICROSECOND_TIMESTAMP)
        .json(path)
    )


def write_xml(df: DataFrame, path: str, row_tag: str = "row", mode: str = "overwrite") -> str:
    """One element per row; a null field is left out, an empty text is an empty element."""
    options = {"rowTag": row_tag, "rootTag": f"{row_tag}s", "timestampFormat": MICROSECOND_TIMESTAMP}
    df.write.mode(mode).format("xml").options(**options).save(path)
    return path


def read_xml(
    spark: SparkSession, path: str, schema: T.StructType, row_tag: str = "row", mode: str = "PERMISSIVE"
) -> DataFrame:
    """XML elements named ``row_tag`` with a declared schema; texts keep their white space."""
    options = {"rowTag": row_tag, "timestampFormat": MICROSECOND_TIMESTAMP, "ignoreSurroundingSpaces": False, "mode": mode}
    return spark.read.format("xml").options(**options).schema(schema).load(path)


def write_by_date(
    df: DataFrame, path: str, ts_col: str = "timestamp", date_col: str = "event_date"
) -> str:
    """Lays rows out in one folder per UTC event date.

    Rows are range-partitioned on (date, a hash of the row) before the write: every task
    receives a contiguous slice of one date (so it writes one or two folders, not one small
    file per date), and a large date is spread over as many tasks as its size needs. The
    hash is deterministic, so a retried task after an executor loss gets the same rows.
    """
    dated = df.withColumn(date_col, utc_date(ts_col)) if date_col not in df.columns else df
    spread = F.xxhash64(*[F.col(c) for c in dated.columns])
    (
        dated.repartitionByRange(F.col(date_col), spread)
        .write.mode("overwrite")
        .partitionBy(date_col)
        .parquet(path)
    )
    return path


def read_date_range(
    spark: SparkSession,
    path: str,
    start: str,
    end: str,
    schema: T.StructType | None = None,
    date_col: str = "event_date",
) -> DataFrame:
    """Reads only the date partitions in [start, end]; the filter prunes folders at planning."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    cond: Column = F.col(date_col).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return df.where(cond)
