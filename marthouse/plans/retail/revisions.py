"""How sellers' monthly figures changed after they were reported, as late orders and edits came in.

A version of an order takes effect with the first report after it.  There it adds
its own figures and takes out those of the version before, so the reports are
running sums of few changes and no report is computed anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marthouse.functions.columns import month_start
from marthouse.plans.retail.base import sold, unique_lines
from marthouse.sources.tables import Sources

FIGURES = {"orders": "bigint", "revenue": "decimal(26,2)", "certificates": "decimal(26,2)"}


def reported_versions(orders: DataFrame) -> DataFrame:
    """order_id, report_date, head and earlier: what a monthly report newly knows of an order, and knew before."""
    known = (orders.groupBy("order_id", F.add_months(month_start("modified_at"), 1).alias("report_date"))
             .agg(F.max_by(F.struct("created_at", "seller_id", "certificate_amount"), "modified_at").alias("head")))
    return known.withColumn("earlier", F.lag("head").over(Window.partitionBy("order_id").orderBy("report_date")))


def revenue_revisions(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """month, seller_id, report_date and the figures, wherever a report differs from the one before."""
    revenue = sold(unique_lines(lines)).groupBy("order_id").agg(F.sum("line_total").alias("revenue"))
    changes = F.explode(F.array(*[F.struct(F.lit(sign).alias("sign"), F.col(side).alias("of"))
                                  for side, sign in (("head", 1), ("earlier", -1))]))

    def change(value: Column) -> Column:
        return F.sum(F.col("change.sign") * value)

    certificate = F.coalesce("change.of.certificate_amount", F.lit(0))
    sums = (reported_versions(orders).join(revenue, "order_id").select("report_date", "revenue", changes.alias("change"))
            .where(F.col("change.of.created_at").isNotNull())
            .groupBy(month_start("change.of.created_at").alias("month"), F.col("change.of.seller_id").alias("seller_id"),
                     "report_date")
            .agg(change(F.lit(1)).alias("orders"), change(F.col("revenue")).alias("revenue"),
                 change(certificate).alias("certificates"))
            .where("orders <> 0 OR revenue <> 0 OR certificates <> 0"))
    upto = Window.partitionBy("month", "seller_id").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    return sums.select("month", "seller_id", "report_date",
                       *[F.sum(name).over(upto).cast(kind).alias(name) for name, kind in FIGURES.items()])


def seller_revenue_revisions_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = Sources(spark, sf_dir)
    return revenue_revisions(src.sales_orders, src.sales_lines)
