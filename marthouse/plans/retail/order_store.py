"""Orders and their lines stored in buckets by order, so that joining them moves no rows."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.plans.retail.base import latest_orders
from marthouse.session import new_work_dir
from marthouse.sources.tables import Sources

KEY = "order_id"


class OrderStore(NamedTuple):
    """Names of the stored tables in the session's catalog."""

    orders: str
    lines: str


def _store(rows: DataFrame, name: str, folder: str, buckets: int) -> None:
    # the rows come in the partitions of the buckets, so each bucket is one sorted file
    rows.write.bucketBy(buckets, KEY).sortBy(KEY).option("path", f"{folder}/{name}").saveAsTable(name)


def store_orders(orders: DataFrame, lines: DataFrame, folder: str, name: str, buckets: int | None = None) -> OrderStore:
    """Store the latest orders and the distinct lines whole, as tables ``<name>_orders`` and ``<name>_lines``.

    ``buckets`` defaults to the session's number of shuffle partitions, which suits
    the size of its data.  Each table is shuffled once, here.
    """
    buckets = buckets or int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stored = OrderStore(f"{name}_orders", f"{name}_lines")
    _store(latest_orders(orders.repartition(buckets, KEY)), stored.orders, folder, buckets)
    _store(lines.repartition(buckets, KEY).distinct(), stored.lines, folder, buckets)
    return stored


def check_totals(spark: SparkSession, stored: OrderStore) -> DataFrame:
    """Each order's total against the sum of its lines that are no returns; orders or lines may be missing."""
    kept = F.when(F.col("is_return") == 0, F.col("line_total"))
    sums = (spark.table(stored.lines).groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(kept), F.lit(0)).alias("lines_total")))
    lines, lines_total = F.coalesce("lines", F.lit(0)), F.coalesce("lines_total", F.lit(0)).cast("decimal(26,2)")
    return (spark.table(stored.orders).select(KEY, "order_total").join(sums, KEY, "full")
            .select(KEY, "order_total", lines.cast("bigint").alias("lines"), lines_total.alias("lines_total"),
                    (F.col("order_total") - lines_total).cast("decimal(26,2)").alias("gap")))


def order_lines_store_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = Sources(spark, sf_dir)
    name = f"receipts_{uuid.uuid4().hex[:12]}"
    return check_totals(spark, store_orders(src.sales_orders, src.sales_lines, new_work_dir(spark, "receipts"), name))
