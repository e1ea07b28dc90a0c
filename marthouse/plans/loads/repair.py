"""Differences between a stored mart and its source found by checksums, and put right.

Rows are stored in parts by the hash of their key, with a checksum for each part.
Two tables are compared by these checksums; only parts that differ are read, and
only they are written again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.operators.allocation import allocate_evenly
from marthouse.plans.retail.base import sold, unique_lines

PART = "key_part"
PARTS = 64
LINE_KEY = ("order_id", "line_no")


def net_line_totals(heads: DataFrame, lines: DataFrame) -> DataFrame:
    """Sold lines of the given orders with their total less certificates, in whole cents."""
    valid = heads.where(F.col("created_at").isNotNull() & (F.col("certificate_amount") >= 0))
    net = allocate_evenly(sold(unique_lines(lines)).join(valid, "order_id"), "order_id", "certificate_amount",
                          "line_total", "item_id", "net")
    return net.select(*LINE_KEY, "created_at", "store", "seller_id",
                      F.bround("net", 2).cast("decimal(18,2)").alias("total"))


def _write(rows: DataFrame, folder: str, parts: Sequence[int] | None = None) -> None:
    """Write whole parts and then the checksums of what is stored; parts without rows stay as they are.

    ``parts`` are those of ``rows``, by default all that the folder holds.
    """
    (rows.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PART).parquet(f"{folder}/rows"))
    stored = rows.sparkSession.read.parquet(f"{folder}/rows")
    stored = stored if parts is None else stored.where(F.col(PART).isin(list(parts)))
    (checksums(stored).coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PART).parquet(f"{folder}/checksums"))


def checksums(rows: DataFrame) -> DataFrame:
    """Number of rows and sum of their hashes for each part; the order of rows does not count."""
    columns, held = sorted(c for c in rows.columns if c != PART), F.col(LINE_KEY[0]).isNotNull()
    return rows.groupBy(PART).agg(F.count_if(held).alias("n"),
                                  F.sum(F.when(held, F.xxhash64(*columns).cast("decimal(20,0)"))).alias("hashes"))


def store_in_parts(rows: DataFrame, folder: str, parts: int = PARTS) -> None:
    """Store ``rows`` by the hash of their order; both tables of a comparison have the same number of parts."""
    _write(rows.withColumn(PART, F.pmod(F.xxhash64(LINE_KEY[0]), F.lit(parts)).cast("int")), folder)


def read_parts(spark: SparkSession, folder: str, parts: Sequence[int] | None = None) -> DataFrame:
    rows = spark.read.parquet(f"{folder}/rows").where(F.col(LINE_KEY[0]).isNotNull())
    return rows if parts is None else rows.where(F.col(PART).isin(list(parts)))


def differing_parts(spark: SparkSession, source: str, mart: str) -> list[int]:
    """Parts whose checksums differ, read from the checksums alone."""
    one, other = (spark.read.parquet(f"{folder}/checksums").select(PART, F.struct("n", "hashes").alias(name))
                  for folder, name in ((source, "s"), (mart, "m")))
    same = ((F.coalesce("s.n", F.lit(0)) == F.coalesce("m.n", F.lit(0)))
            & F.col("s.hashes").eqNullSafe(F.col("m.hashes")))
    return sorted(r[0] for r in one.join(other, PART, "full").where(~same).select(PART).collect())


def line_differences(source: DataFrame, mart: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Rows that only one side has (missing from the mart, or extra there) or that differ (changed)."""
    one, other = (rows.select(*key, F.struct(*sorted(c for c in rows.columns if c not in (*key, PART))).alias(name))
                  for rows, name in ((source, "s"), (mart, "m")))
    kind = (F.when(F.col("m").isNull(), "missing").when(F.col("s").isNull(), "extra")
            .when(~F.col("s").eqNullSafe(F.col("m")), "changed"))
    return (one.join(other, list(key), "full").select(*key, kind.alias("difference"), F.col("s.total").alias("source_total"),
                                                      F.col("m.total").alias("mart_total"))
            .where(F.col("difference").isNotNull()))


def repair_mart(spark: SparkSession, source: str, mart: str, report: str) -> DataFrame:
    """Make the stored ``mart`` equal to the stored ``source``; the differences found are kept in ``report``.

    The report is complete before the mart changes.  A run that stopped half way
    is repeated as it is: what it had repaired no longer differs.
    """
    parts = differing_parts(spark, source, mart)
    fresh = read_parts(spark, source, parts)
    line_differences(fresh, read_parts(spark, mart, parts)).write.parquet(report)
    if parts:
        # a row without a key takes the place of a part that the source no longer has
        gone = set(parts) - {r[0] for r in fresh.select(PART).distinct().collect()}
        empty = spark.createDataFrame([(p,) for p in gone], f"{PART} int")
        _write(fresh.unionByName(empty, allowMissingColumns=True), mart, parts)
    return spark.read.parquet(report)
