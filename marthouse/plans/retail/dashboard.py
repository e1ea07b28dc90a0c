"""Monthly sales dashboard over four dimensions: the chain, its stores, item groups and items.

Distinct orders are counted without a table of orders and members.  The lines of
an order lie together, so sorting them shows which line is the first of its order,
item or item group, and the members add up these first lines.  The sums combine rows
before the shuffle, so the chain, a large store or a popular item never gathers its
lines in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marthouse.functions.columns import month_start, plain_name
from marthouse.plans.retail.base import sold_lines_with_orders
from marthouse.plans.retail.sales import item_root_group
from marthouse.sources.tables import Sources

CHAIN, STORE, GROUP, ITEM = "chain", "store", "group", "item"


def member_months(orders: DataFrame, lines: DataFrame, items: DataFrame) -> DataFrame:
    """month, dimension, member, orders and exact revenue."""
    groups = item_root_group(items).select("item_id", "root_name")
    joined = (sold_lines_with_orders(orders, lines, F.col("created_at").isNotNull())
              .select("order_id", month_start("created_at").alias("month"), "store", "item_id", "line_total")
              .join(groups, "item_id", "left"))

    def first(*of: str, by: list[str]) -> Column:
        return F.row_number().over(Window.partitionBy("order_id", *of).orderBy(*by)) == 1

    # the first two share one sort by order, item and group
    marked = (joined.withColumns({"first_of_item": first("item_id", by=["root_name"]),
                                  "first_of_order": first(by=["item_id", "root_name"])})
              .withColumn("first_of_group", first("root_name", by=["item_id"])))
    members = F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), member.cast("string").alias("member"), F.col(counted).alias("counted"))
        for name, member, counted in ((CHAIN, F.lit(None), "first_of_order"),
                                      (STORE, plain_name("store"), "first_of_order"),
                                      (GROUP, F.col("root_name"), "first_of_group"),
                                      (ITEM, F.col("item_id"), "first_of_item"))]))
    return (marked.select("month", "line_total", members.alias("of"))
            .groupBy("month", "of.dimension", "of.member")
            .agg(F.count_if("of.counted").alias("orders"), F.sum("line_total").alias("revenue")))


def sales_dashboard(orders: DataFrame, lines: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue and orders of every member and month with share, rank and earlier revenue."""
    number = F.year("month") * 12 + F.month("month")
    history = Window.partitionBy("dimension", "member").orderBy(number)
    peers = Window.partitionBy("month", "dimension").orderBy(F.desc("revenue"))

    def earlier(months: int) -> Column:
        return F.coalesce(F.sum("revenue").over(history.rangeBetween(-months, -months)), F.lit(0)).cast("double")

    revenue = F.col("revenue").cast("double")
    whole = F.max(F.when(F.col("dimension") == CHAIN, F.col("revenue"))).over(Window.partitionBy("month"))
    return (member_months(orders, lines, items)
            .withColumns({"previous_month": earlier(1), "previous_year": earlier(12)})
            .withColumns({"rank": F.rank().over(peers).cast("bigint"), "_whole": whole.cast("double")})
            .select("month", "dimension", "member", "orders", revenue.alias("revenue"),
                    F.try_divide(revenue, "_whole").alias("share"), "rank", "previous_month", "previous_year"))


def sales_dashboard_mart_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = Sources(spark, sf_dir)
    return sales_dashboard(src.sales_orders, src.sales_lines, src.catalog_items)
