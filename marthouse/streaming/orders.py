"""Streaming jobs over the order export: keyed upsert and daily store revenue.

The export delivers re-exports and later edits of an order in any order.
``run_orders_upsert`` keeps the newest version per order in a keyed table, which
holds one row per order once the stream has caught up.
``run_store_daily_revenue`` keeps daily order counts and revenue per store
current as edits arrive: each batch writes, per store and day, the change it
causes (the replaced version of an order is taken out, the new one put in),
and the report is the sum of those changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.sources.schemas import SALES_ORDERS
from marthouse.streaming.storage import (add_versions, merge_batches, newest_per_key, path_exists,
                                         read_keyed, stream_table)

ORDER_KEY = "order_id"
VERSION = "modified_at"


def run_orders_upsert(spark: SparkSession, base: str, target: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Stream the order export into the keyed table ``target`` until caught up."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        add_versions(batch, target, ORDER_KEY, VERSION, batch_id)

    query = (stream_table(spark, base, "sales_orders", max_files_per_trigger)
             .writeStream.foreachBatch(upsert)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    merge_batches(spark, target, ORDER_KEY, VERSION)


def read_orders(spark: SparkSession, target: str) -> DataFrame:
    columns = [f.name for f in SALES_ORDERS.fields]
    return read_keyed(spark, target, SALES_ORDERS.simpleString(), ORDER_KEY, VERSION).select(*columns)


def _contribution(df: DataFrame, sign: int) -> DataFrame:
    return (df.where(F.col("created_at").isNotNull())
            .select("store", F.to_date("created_at").alias("day"),
                    F.lit(sign).cast("bigint").alias("orders"),
                    (F.lit(sign) * F.col("order_total")).alias("revenue")))


def daily_changes(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Per store and day, how a batch of order versions changes counts and revenue.

    A version counts only when it is newer than the stored one; the stored
    version it replaces is taken out of its own store and day.
    """
    fresh = newest_per_key(batch, ORDER_KEY, VERSION)
    old = stored.select(ORDER_KEY, *[F.col(c).alias(f"_old_{c}")
                                     for c in ("store", "created_at", "order_total", VERSION)])
    paired = fresh.join(old, ORDER_KEY, "left")
    wins = paired.where(F.col(f"_old_{VERSION}").isNull()
                        | (F.col(VERSION) > F.col(f"_old_{VERSION}")))
    replaced = wins.where(F.col(f"_old_{VERSION}").isNotNull()).select(
        *[F.col(f"_old_{c}").alias(c) for c in ("store", "created_at", "order_total")])
    return (_contribution(wins, 1).unionByName(_contribution(replaced, -1))
            .groupBy("store", "day")
            .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")))


def run_store_daily_revenue(spark: SparkSession, base: str, root: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Stream the order export, keeping ``root``/changes and ``root``/orders current.

    Per batch: the changes are computed against the orders of earlier batches
    and written under the batch id, then the batch's versions are stored.  A
    replayed batch meets the same earlier orders, so it writes the same again.
    """
    orders_path = f"{root}/orders"

    def apply(batch: DataFrame, batch_id: int) -> None:
        stored = read_keyed(spark, orders_path, SALES_ORDERS.simpleString(), ORDER_KEY, VERSION,
                            before=batch_id, keys=batch.select(ORDER_KEY).distinct())
        daily_changes(batch, stored).write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")
        add_versions(batch, orders_path, ORDER_KEY, VERSION, batch_id)

    query = (stream_table(spark, base, "sales_orders", max_files_per_trigger)
             .writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_store_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The current report: all written changes summed per store and day."""
    if not path_exists(spark, f"{root}/changes"):
        return spark.createDataFrame([], "store string, day date, orders bigint, revenue double")
    changes = spark.read.parquet(f"{root}/changes")
    return (changes.groupBy("store", "day")
            .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
            .where(F.col("orders") > 0)
            .select("store", "day", "orders", F.col("revenue").cast("double").alias("revenue")))
