"""Items that are bought together in one receipt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.plans.retail.base import sold
from marthouse.sources.tables import Sources

# First items of a basket whose pairs one task makes; the pairs of a larger basket go to several tasks.
BLOCK_ITEMS = 500


def baskets(lines: DataFrame) -> DataFrame:
    """order_id and the sorted distinct items of every order with a sold item."""
    return (sold(lines).where(F.col("item_id").isNotNull())
            .groupBy("order_id").agg(F.array_sort(F.collect_set("item_id")).alias("items")))


def item_pairs(baskets: DataFrame, block: int = BLOCK_ITEMS) -> DataFrame:
    """item_a and item_b, the smaller first, once for each basket with both."""
    size = F.size("items")
    usual = baskets.where(size <= block).select("items", F.lit(0).alias("first"))
    large = (baskets.where(size > block)
             .select("order_id", "items", F.explode(F.sequence(F.lit(0), size - 1, F.lit(block))).alias("first"))
             .repartition("order_id", "first").select("items", "first"))
    placed = (usual.unionByName(large)
              .select("items", "first", F.posexplode(F.slice("items", F.col("first") + 1, F.lit(block)))
                      .alias("place", "item_a")))
    after = F.slice("items", F.col("first") + F.col("place") + 2, size)
    return placed.select("item_a", F.explode(after).alias("item_b"))


def pair_affinity(lines: DataFrame, block: int = BLOCK_ITEMS) -> DataFrame:
    """Every pair of items with a common basket, and its lift over chance.

    Pairs are added up before they are shuffled, so an item on a large share of
    the receipts costs no more than others.
    """
    found = baskets(lines)
    pairs = item_pairs(found, block).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets"))
    single = found.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    total = found.agg(F.count(F.lit(1)).alias("_total"))  # one row
    return (pairs.join(single.select(F.col("item").alias("item_a"), F.col("n").alias("baskets_a")), "item_a")
            .join(single.select(F.col("item").alias("item_b"), F.col("n").alias("baskets_b")), "item_b")
            .crossJoin(total)
            .select("item_a", "item_b", "baskets", "baskets_a", "baskets_b",
                    (F.col("baskets").cast("double") * F.col("_total")
                     / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift")))


def item_pair_affinity_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pair_affinity(Sources(spark, sf_dir).sales_lines)
