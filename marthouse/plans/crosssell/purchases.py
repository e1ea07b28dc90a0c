"""Client purchase history from shipped documents: tariff anchors and cross-sell.

A document line counts as a purchase when its document is a live shipment
(``is_shipment`` 1, ``deleted`` 0, status non-zero or NULL) with a shipment
date.  Lines are exploded from the document's ``lines`` array and reduced to
one earliest date per (client, item code) before any join, so the joins and
aggregations downstream see at most one row per client and code, and a hot
client is pre-aggregated map-side.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marthouse import config
from marthouse.functions.columns import whole_months_between
from marthouse.operators.numbering import number_rows
from marthouse.plans.crosssell.catalog import item_categories, subtree_walk
from marthouse.sources.tables import Sources


def valid_documents(docs: DataFrame) -> DataFrame:
    """Live shipments with a shipment date, as client_id, doc_id, day, lines."""
    status_ok = F.col("status").isNull() | (F.col("status") != 0)
    return (docs.where((F.col("is_shipment") == 1) & (F.col("deleted") == 0) & status_ok
                       & F.col("shipped_at").isNotNull())
            .select("client_id", "doc_id", F.to_date("shipped_at").alias("day"), "lines"))


def first_code_dates(docs: DataFrame) -> DataFrame:
    """Earliest purchase day per client and item code (client_id, item_code, first_date)."""
    lines = (valid_documents(docs)
             .select("client_id", "day", F.explode("lines").alias("line"))
             .select("client_id", "day", F.col("line.item_code").alias("item_code")))
    return lines.groupBy("client_id", "item_code").agg(F.min("day").alias("first_date"))


def anchor_purchases(code_dates: DataFrame,
                     anchors: Mapping[str, str] = config.ANCHOR_LABELS) -> DataFrame:
    """Per client the first day with an anchor line and the smallest anchor code of that day."""
    first = (code_dates.where(F.col("item_code").isin(list(anchors)))
             .groupBy("client_id")
             .agg(F.min(F.struct("first_date", "item_code")).alias("_first")))
    return first.select("client_id", F.col("_first.first_date").alias("anchor_date"),
                        F.col("_first.item_code").alias("anchor_code"))


def category_first_dates(code_dates: DataFrame, categories: DataFrame) -> DataFrame:
    """Earliest day per client and category; a code on several items counts for each."""
    by_code = categories.select("item_code", "category")
    return (code_dates.join(by_code, "item_code")
            .groupBy("client_id", "category")
            .agg(F.min("first_date").alias("first_date")))


def cross_sell(code_dates: DataFrame, categories: DataFrame,
               anchors: Mapping[str, str] = config.ANCHOR_LABELS) -> DataFrame:
    """First purchase of each category relative to the client's first tariff.

    Columns: client_id, anchor_date, anchor_label, category, first_sale_date,
    before_after, month_diff, row_id.
    """
    anchor = anchor_purchases(code_dates, anchors)
    labels = F.create_map(*[F.lit(x) for kv in anchors.items() for x in kv])
    others = code_dates.where(~F.col("item_code").isin(list(anchors)))
    firsts = category_first_dates(others, categories)
    rows = (firsts.join(anchor, "client_id")
            .select("client_id", "anchor_date",
                    labels[F.col("anchor_code")].alias("anchor_label"),
                    "category", F.col("first_date").alias("first_sale_date"))
            .withColumn("before_after",
                        F.when(F.col("anchor_date") > F.col("first_sale_date"), "before")
                        .when(F.col("anchor_date") < F.col("first_sale_date"), "after")
                        .otherwise("same_date"))
            .withColumn("month_diff", whole_months_between("anchor_date", "first_sale_date")))
    return number_rows(rows, [F.col("client_id").asc(), F.col("anchor_date").asc(),
                              F.col("anchor_label").asc_nulls_first(),
                              F.col("category").asc_nulls_first(),
                              F.col("first_sale_date").asc()])


def cohort_retention(docs: DataFrame) -> DataFrame:
    """Share of each monthly first-purchase cohort buying again k months later."""
    months = (valid_documents(docs)
              .select("client_id", F.trunc("day", "MM").alias("month")).distinct())
    cohorts = months.groupBy("client_id").agg(F.min("month").alias("cohort"))
    active = (months.join(cohorts, "client_id")
              .select("cohort", F.months_between("month", "cohort").cast("int").alias("offset"),
                      "client_id"))
    counts = active.groupBy("cohort", "offset").agg(F.count(F.lit(1)).alias("clients"))
    sizes = counts.where(F.col("offset") == 0).select("cohort", F.col("clients").alias("cohort_size"))
    return (counts.join(sizes, "cohort")
            .select("cohort", "offset", "clients", "cohort_size",
                    (F.col("clients") / F.col("cohort_size")).alias("share")))


def purchase_gaps(docs: DataFrame) -> DataFrame:
    """Gaps in days between a client's consecutive purchase days.

    The window runs over distinct (client, day) pairs, so even the busiest
    client contributes at most one row per calendar day.
    """
    days = valid_documents(docs).select("client_id", "day").distinct()
    w = Window.partitionBy("client_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
    return (gaps.groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.avg("gap").alias("mean_gap"),
                 F.max("gap").cast("bigint").alias("max_gap"))
            .where(F.col("purchases") >= 2))


def anchor_adoption(anchor: DataFrame) -> DataFrame:
    """New tariff clients per month of first tariff purchase and tariff code."""
    return (anchor.groupBy(F.trunc("anchor_date", "MM").alias("month"), "anchor_code")
            .agg(F.count(F.lit(1)).alias("clients")))


def category_penetration(rows: DataFrame) -> DataFrame:
    """Distinct tariff clients per category and timing, and their share of all tariff clients."""
    tariff_clients = (rows.where(F.col("anchor_date").isNotNull())
                      .agg(F.count_distinct("client_id")).first()[0])
    return (rows.groupBy("category", "before_after")
            .agg(F.count_distinct("client_id").alias("clients"))
            .withColumn("share", F.try_divide(F.col("clients").cast("double"),
                                              F.lit(float(tariff_clients or 0)))))


def _catalog_categories(src: Sources) -> DataFrame:
    items = src.catalog_items
    return item_categories(items, subtree_walk(items))


def client_anchor_purchase_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return anchor_purchases(first_code_dates(Sources(spark, sf_dir).trade_docs))


def client_category_first_purchase_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = Sources(spark, sf_dir)
    return category_first_dates(first_code_dates(src.trade_docs), _catalog_categories(src))


def first_purchase_cross_sell_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = Sources(spark, sf_dir)
    return cross_sell(first_code_dates(src.trade_docs), _catalog_categories(src))


def client_cohort_retention_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cohort_retention(Sources(spark, sf_dir).trade_docs)


def client_purchase_gaps_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return purchase_gaps(Sources(spark, sf_dir).trade_docs)


def anchor_adoption_by_month_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return anchor_adoption(client_anchor_purchase_query(spark, sf_dir))


def category_penetration_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return category_penetration(first_purchase_cross_sell_query(spark, sf_dir))
