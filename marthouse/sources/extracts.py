"""Staged extracts in Parquet or CSV, and database reads and appends.

CSV is the fallback when columnar output is unavailable.  Its options are
fixed so that a round trip keeps every value: NULL is written as the marker
``\\N`` and read back as NULL, an empty string is written as ``""`` and stays
empty (Spark would read an empty field as NULL if both used the empty text),
quotes inside text are doubled,
blanks around text are kept, and timestamps keep their microseconds.  A text that
reads like the marker is written with one more backslash, which the read takes off.
Reads use FAILFAST, so a malformed file fails the job instead of yielding NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TS_FORMAT,
    "timestampFormat": TS_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    # NULL marker distinct from the quoted empty string
    "nullValue": "\\N",
}


def _options(extra: dict) -> dict:
    return {k: v for k, v in {**CSV_OPTIONS, **extra}.items() if v is not None}


def _replace_in_texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    return df.select([F.regexp_replace(F.col(f"`{f.name}`"), pattern, replacement).alias(f.name)
                      if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`") for f in df.schema])


def csv_write(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headed CSV extract with quoting that keeps NULL and '' apart."""
    marked = _replace_in_texts(df, r"\A(\\+N)\z", r"\\$1")
    marked.write.mode(mode).options(**_options({"quoteAll": "false"})).csv(path)


def csv_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV extract with its declared schema; malformed rows fail."""
    stored = (spark.read.schema(schema)
              .options(**_options({"mode": "FAILFAST", "multiLine": "true",
                                   "enforceSchema": "false"}))
              .csv(path))
    return _replace_in_texts(stored, r"\A\\(\\+N)\z", "$1")


def jdbc_scan(spark: SparkSession, url: str, query: str, fetch_size: int = 50_000,
              split_by: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Read a database query result.

    With ``split_by`` (a numeric column with known bounds) the query runs as
    ``partitions`` parallel range reads instead of one cursor.
    """
    reader = (spark.read.format("jdbc").option("url", url)
              .option("fetchsize", str(fetch_size))
              .option("dbtable", f"({query}) q"))
    if split_by is not None:
        reader = (reader.option("partitionColumn", split_by)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def jdbc_append(df: DataFrame, url: str, table: str, batch_size: int = 50_000,
                properties: dict | None = None) -> None:
    """Append rows to a database table in batches, one connection per task."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).mode("append"))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
