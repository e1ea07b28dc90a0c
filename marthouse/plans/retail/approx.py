"""Approximate dashboard figures: distinct clients, receipt-value quantiles, frequent items.

Each is one aggregation with map-side combining, so it scales with the data
and does not concentrate a store, a month or an item in one task:

* distinct clients per month use HyperLogLog++ (``approx_count_distinct``);
* receipt-value quantiles count receipts per store in logarithmic value
  buckets (relative error 1%) and read the quantile off the cumulative counts
  of at most a few thousand buckets per store;
* frequent items count lines per store and item (the number of groups is
  bounded by stores × catalog) and keep items over a share threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marthouse.functions.sketches import bucket_rank, bucket_value
from marthouse.plans.crosssell.purchases import valid_documents
from marthouse.plans.retail.base import latest_orders, sold_lines_with_orders
from marthouse.sources.tables import Sources

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Relative error of the quantile buckets.
QUANTILE_ERROR = 0.01
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Share of a store's sale lines that makes an item frequent.
FREQUENT_SHARE = 0.01


def approx_distinct_clients(docs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct clients with valid shipments per month."""
    valid = valid_documents(docs)
    return (valid.groupBy(F.trunc("day", "MM").alias("month"))
            .agg(F.approx_count_distinct("client_id", rsd).cast("double")
                 .alias("approx_clients")))


def approx_quantiles(df: DataFrame, group: str, value: str, quantiles: dict[str, float],
                     relative_error: float = QUANTILE_ERROR) -> DataFrame:
    """Nearest-rank quantiles of ``value`` per ``group`` within ``relative_error``.

    The q-quantile is the smallest value with at least q × n values at or below
    it; the bucket holding it is the first whose cumulative count reaches q × n.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(group, bucket_rank(F.col(value), relative_error).alias("_bucket"))
              .agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(group).orderBy("_bucket")
    cumulative = (counts.withColumn("_cum", F.sum("_n").over(
                      w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                  .withColumn("_total", F.sum("_n").over(Window.partitionBy(group))))
    picks = [F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_total"), F.col("_bucket")))
             .alias(name) for name, q in quantiles.items()]
    firsts = cumulative.groupBy(group).agg(*picks)
    return firsts.select(group, *[bucket_value(F.col(name), relative_error).alias(name)
                                  for name in quantiles])


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of receipt value per store (latest sale versions)."""
    sales = latest_orders(orders).where(F.col("order_type") == "sale")
    return approx_quantiles(sales, "store", "order_total", QUANTILES)


def frequent_items(orders: DataFrame, lines: DataFrame,
                   share: float = FREQUENT_SHARE) -> DataFrame:
    """Items on at least ``share`` of a store's sale lines, with their line counts."""
    sold = sold_lines_with_orders(orders, lines)
    per_item = sold.groupBy("store", "item_id").agg(F.count(F.lit(1)).alias("_lines"))
    totals = per_item.withColumn("_n", F.sum("_lines").over(Window.partitionBy("store")))
    return (totals.where(F.col("_lines") >= F.lit(share) * F.col("_n"))
            .select("store", "item_id", F.col("_lines").cast("double").alias("approx_lines")))


def approx_distinct_clients_monthly_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx_distinct_clients(Sources(spark, sf_dir).trade_docs)


def approx_order_value_quantiles_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return order_value_quantiles(Sources(spark, sf_dir).sales_orders)


def approx_top_items_by_store_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = Sources(spark, sf_dir)
    return frequent_items(src.sales_orders, src.sales_lines)
