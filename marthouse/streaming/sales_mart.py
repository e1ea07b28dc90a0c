"""The net sales mart kept current from the streams of orders and of their lines.

Both exports run through one query, whose state holds the newest version and the
sold lines of each order.  Lines wait there for an order that comes later, and
any later version, however late, brings all rows of its order out again.  The
stored mart has one row per order with its lines in it, so a new version replaces
or removes them as one.  State and storage grow with the number of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.plans.retail.base import sold
from marthouse.streaming.storage import merge_batches, read_keyed, store_batch, stream_table

ORDER_KEY, BATCH = "order_id", "batch_id"
HEAD = "struct<modified_at timestamp_ntz, store string, created_at timestamp_ntz, seller_id bigint, " \
       "certificate_amount decimal(16,2)>"
LINE = "struct<line_no int, item_id bigint, line_total decimal(16,2)>"
MART_LINE = "struct<line_no int, item_id bigint, total_price double>"
MART_ORDER = (f"order_id string, store string, created_at timestamp_ntz, seller_id bigint, "
              f"lines array<{MART_LINE}>, {BATCH} bigint")


def changed_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """order_id, newest ``head`` and distinct sold ``lines`` of each order that a batch touches."""
    heads = orders.select(ORDER_KEY, F.struct("modified_at", "store", "created_at", "seller_id", "certificate_amount")
                          .alias("head"), F.lit(None).cast(LINE).alias("line"))
    rows = sold(lines).select(ORDER_KEY, F.lit(None).cast(HEAD).alias("head"),
                              F.struct("line_no", "item_id", "line_total").alias("line"))
    return (heads.unionByName(rows).groupBy(ORDER_KEY)
            .agg(F.max_by("head", "head.modified_at").alias("head"), F.collect_set("line").alias("lines")))


def _net_lines() -> Column:
    """Lines with their total less an equal share of a positive certificate; none without a valid certificate amount."""
    certificate = F.col("head.certificate_amount").cast("double")
    counted = F.size(F.filter("lines", lambda line: line["item_id"].isNotNull()))

    def net(line: Column) -> Column:
        total = line["line_total"].cast("double")
        less = F.coalesce(total - F.try_divide(certificate, counted), F.lit(0.0))
        return F.struct(line["line_no"].alias("line_no"), line["item_id"].alias("item_id"),
                        F.when(certificate > 0, less).otherwise(total).alias("total_price"))

    return F.when(certificate >= 0, F.transform("lines", net)).otherwise(F.array().cast(f"array<{MART_LINE}>"))


def run_sales_mart(spark: SparkSession, base: str, target: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Stream orders and lines into the mart ``target`` until caught up."""
    def store(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("head").isNotNull()).select(
            ORDER_KEY, "head.store", "head.created_at", "head.seller_id", _net_lines().alias("lines"),
            F.lit(batch_id).cast("bigint").alias(BATCH))
        store_batch(rows, target, ORDER_KEY, BATCH, batch_id)

    changes = changed_orders(stream_table(spark, base, "sales_orders", max_files_per_trigger),
                             stream_table(spark, base, "sales_lines", max_files_per_trigger))
    (changes.writeStream.outputMode("update").foreachBatch(store)
     .option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    merge_batches(spark, target, ORDER_KEY, BATCH)


def read_sales_mart(spark: SparkSession, target: str) -> DataFrame:
    """One row per stored line."""
    stored = read_keyed(spark, target, MART_ORDER, ORDER_KEY, BATCH)
    return (stored.select(ORDER_KEY, "store", "created_at", "seller_id", F.explode("lines").alias("line"))
            .select(ORDER_KEY, "line.line_no", "store", "created_at", "seller_id", "line.item_id", "line.total_price"))
