"""Deduplication of exported tables: latest versions and exact repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version`` value.

    One ``max_by`` per column: the map side keeps one candidate per key before
    the shuffle, and columns that the caller never uses are not even read.  Rows
    tied on key and version are copies in these exports, so the pick is
    deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(*[F.max_by(c, version).alias(c) for c in others])
            .select(*df.columns))


def distinct_rows(df: DataFrame, cluster_by: str | None = None) -> DataFrame:
    """Drop exact repeated rows.

    With ``cluster_by`` the rows are first hash-partitioned on that column, so a
    later join or window on it reuses the partitioning instead of shuffling the
    table a second time.  Repeats are then found in rows sorted from that column
    on: a join on it needs this sort anyway, and no task keeps its rows in hash
    tables besides.
    """
    if cluster_by is None:
        return df.dropDuplicates()
    columns = [cluster_by, *(c for c in df.columns if c != cluster_by)]
    copies = Window.partitionBy(*columns).orderBy(cluster_by)
    return (df.repartition(cluster_by).withColumn("_copy", F.row_number().over(copies))
            .where(F.col("_copy") == 1).drop("_copy"))
