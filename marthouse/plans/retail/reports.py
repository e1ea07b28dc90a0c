"""Stand-alone retail reports over sold receipt lines.

All of them start from deduplicated lines joined to the latest order
versions (one shuffle on ``order_id``) and then aggregate on small keys, so
the only wide exchange of the big table is the join itself; per-group
windows run after aggregation, where a group holds at most a few thousand
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marthouse import config
from marthouse.functions.columns import month_start, to_day
from marthouse.plans.retail.base import sold_lines_with_orders, unique_lines
from marthouse.sources.tables import Sources


def seller_monthly_ranking(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Sellers ranked within store and month by revenue; ties share a rank."""
    sold = sold_lines_with_orders(orders, lines).where(F.col("seller_id").isNotNull())
    per_seller = (sold.groupBy(month_start("created_at").alias("month"), "store", "seller_id")
                  .agg(F.sum("line_total").alias("revenue")))
    by_revenue = Window.partitionBy("month", "store").orderBy(F.col("revenue").desc())
    return per_seller.select("month", "store", "seller_id",
                             F.col("revenue").cast("double").alias("revenue"),
                             F.rank().over(by_revenue).cast("int").alias("rank"))


def store_daily_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per store and day: receipts, lines, revenue and average receipt."""
    per_order = (sold_lines_with_orders(orders, lines)
                 .groupBy("store", to_day("created_at").alias("day"), "order_id")
                 .agg(F.count("*").alias("n"), F.sum("line_total").alias("v")))
    return (per_order.groupBy("store", "day")
            .agg(F.count("*").alias("orders"), F.sum("n").alias("lines"),
                 F.sum("v").alias("revenue"))
            .select("store", "day", "orders", "lines",
                    F.col("revenue").cast("double").alias("revenue"),
                    (F.col("revenue").cast("double") / F.col("orders")).alias("avg_receipt")))


def item_return_rates(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Per item: all lines, returned lines and their share, with the item name."""
    returned = (F.coalesce(F.col("is_return") == 1, F.lit(False))
                | F.coalesce(F.col("is_return_sn") == 1, F.lit(False)))
    per_item = (unique_lines(lines).where(F.col("item_id").isNotNull())
                .groupBy("item_id")
                .agg(F.count("*").alias("lines"),
                     F.sum(returned.cast("long")).alias("returned")))
    return (per_item.join(items.select("item_id", "name"), "item_id", "left")
            .select("item_id", "name", "lines", "returned",
                    (F.col("returned") / F.col("lines")).alias("rate")))


def basket_size_by_store(orders: DataFrame, lines: DataFrame,
                         bag_item: int = config.CARRIER_BAG_ITEM) -> DataFrame:
    """Per store and month: receipts, mean lines and value per receipt, bag attach rate."""
    per_order = (sold_lines_with_orders(orders, lines)
                 .groupBy("store", month_start("created_at").alias("month"), "order_id")
                 .agg(F.count("*").alias("n"), F.sum("line_total").alias("v"),
                      F.max(F.coalesce(F.col("item_id") == bag_item, F.lit(False))
                            .cast("int")).alias("bag")))
    return (per_order.groupBy("store", "month")
            .agg(F.count("*").alias("orders"), F.sum("n").alias("n"),
                 F.sum("v").alias("v"), F.sum("bag").alias("bags"))
            .select("store", "month", "orders",
                    (F.col("n") / F.col("orders")).alias("mean_lines"),
                    (F.col("v").cast("double") / F.col("orders")).alias("mean_value"),
                    (F.col("bags") / F.col("orders")).alias("bag_rate")))


def top_items_per_store_month(orders: DataFrame, lines: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` items by revenue per store and month, ties broken by item id."""
    per_item = (sold_lines_with_orders(orders, lines).where(F.col("item_id").isNotNull())
                .groupBy("store", month_start("created_at").alias("month"), "item_id")
                .agg(F.sum("line_total").alias("revenue")))
    order = Window.partitionBy("store", "month").orderBy(F.col("revenue").desc(), "item_id")
    return (per_item.withColumn("position", F.row_number().over(order).cast("int"))
            .where(F.col("position") <= top)
            .select("store", "month", "position", "item_id",
                    F.col("revenue").cast("double").alias("revenue")))


def sales_line_duplicates(lines: DataFrame) -> DataFrame:
    """Receipt lines exported more than once, with their number of copies.

    Copies are rows equal in every column; grouping treats NULL as equal to
    NULL, which is what a copy means here.
    """
    return (lines.groupBy(*lines.columns).agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1)
            .select("order_id", "line_no", "copies"))


def orphan_sales_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders that have lines but no header row yet, with line count and total."""
    heads = orders.select("order_id")
    return (lines.join(heads, "order_id", "left_anti")
            .groupBy("order_id")
            .agg(F.count("*").alias("lines"),
                 F.sum("line_total").cast("double").alias("total")))


# --- registered queries --------------------------------------------------------

def seller_monthly_ranking_query(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return seller_monthly_ranking(s.sales_orders, s.sales_lines)


def store_daily_sales_query(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return store_daily_sales(s.sales_orders, s.sales_lines)


def item_return_rates_query(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return item_return_rates(s.sales_lines, s.catalog_items)


def basket_size_by_store_query(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return basket_size_by_store(s.sales_orders, s.sales_lines)


def top_items_per_store_month_query(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return top_items_per_store_month(s.sales_orders, s.sales_lines)


def sales_line_duplicates_query(spark: SparkSession, base: str) -> DataFrame:
    return sales_line_duplicates(Sources(spark, base).sales_lines)


def orphan_sales_lines_query(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return orphan_sales_lines(s.sales_lines, s.sales_orders)
