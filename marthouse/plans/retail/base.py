"""Building blocks of the retail marts.

Every retail mart starts from the same two cleaned inputs:

* order headers reduced to their latest version (the export holds re-exported
  rows and later edits of an order), and
* receipt lines with exact repeats removed, hash-partitioned by ``order_id`` so
  that the dedupe, the order join and the per-order window share one shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marthouse import config
from marthouse.operators.allocation import count_name, partition_count
from marthouse.operators.versions import distinct_rows, latest_version
from marthouse.session import made_here, new_work_dir, remove_own


def latest_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id: the version with the greatest modified_at."""
    return latest_version(orders, "order_id", "modified_at")


def unique_lines(lines: DataFrame) -> DataFrame:
    """Receipt lines with exact repeats removed, clustered by order_id."""
    return distinct_rows(lines, cluster_by="order_id")


def sold(lines: DataFrame) -> DataFrame:
    """Lines that are not returns: both return flags equal 0 (NULL fails)."""
    return lines.where((F.col("is_return") == 0) & (F.col("is_return_sn") == 0))


def sold_lines_with_orders(orders: DataFrame | None, lines: DataFrame,
                           order_filter: Column | None = None,
                           created: Column | None = None, narrow: bool = True) -> DataFrame:
    """Sold, deduplicated lines inner-joined to the latest order versions.

    ``order_filter`` applies to the latest version of an order, and so does
    ``created``, a range of ``created_at``.  A ``narrow`` range is also a filter of
    the scan: orders without any version in it, and their lines, are left out
    before anything else is shuffled.  For a range over much of the history that
    would leave out little and cost two more joins.

    Without ``orders``, ``lines`` are those of ``stored_sold_lines``.
    """
    if orders is None:
        for kept in (created, order_filter):
            lines = lines if kept is None else lines.where(kept)
        return lines
    if created is None or not narrow:
        heads, rows = latest_orders(orders), unique_lines(lines)
        heads = heads if created is None else heads.where(created)
    else:
        ids = orders.where(created).select("order_id")
        heads = latest_orders(orders.join(ids, "order_id", "left_semi")).where(created)
        rows = distinct_rows(lines.join(ids, "order_id", "left_semi"))
    if order_filter is not None:
        heads = heads.where(order_filter)
    return sold(rows).join(heads, "order_id", "inner")


@contextmanager
def stored_sold_lines(orders: DataFrame, lines: DataFrame, created: Column | None = None,
                      narrow: bool = True) -> Iterator[DataFrame]:
    """Sold lines with their orders, stored once for all marts and checks that start from them.

    Both tables are shuffled here and not again for each mart.  The rows hold how many
    lines of their order have an item.  The stored copy is removed at the end, so
    results that read it must be stored before.
    """
    spark = orders.sparkSession
    folder = new_work_dir(spark, "sold-lines")
    rows = partition_count(sold_lines_with_orders(orders, lines, None, created, narrow),
                           "order_id", "item_id", count_name("item_id"))
    made_here(spark, folder)()
    try:
        rows.drop("modified_at", "order_total").write.option("compression", "zstd").parquet(folder)
        yield spark.read.parquet(folder)
    finally:
        remove_own(spark, folder)


def root_folder_ids(items: DataFrame, root_name: str) -> DataFrame:
    """item_id of top folders (no parent) carrying ``root_name``."""
    return (items.where(F.col("parent_id").isNull() & (F.col("name") == root_name))
            .select(F.col("item_id").alias("root_item_id")))


def litre_folders(items: DataFrame, draft_root: str = config.DRAFT_ROOT,
                  drop_lowest: bool = False) -> DataFrame:
    """Catalog rows directly under the draft-drinks root (column ``folder_id``).

    With ``drop_lowest`` the folder with the smallest id under each such root
    is left out.
    """
    roots = root_folder_ids(items, draft_root)
    folders = (items
               .join(roots, F.col("parent_id") == F.col("root_item_id"), "left_semi")
               .select(F.col("item_id").alias("folder_id"), "parent_id"))
    if drop_lowest:
        lowest = folders.groupBy("parent_id").agg(F.min("folder_id").alias("folder_id"))
        folders = folders.join(lowest, ["parent_id", "folder_id"], "left_anti")
    return folders.select("folder_id")


def item_segments(items: DataFrame, snack_root: str = config.SNACK_ROOT,
                  packaged_root: str = config.PACKAGED_ROOT,
                  draft_root: str = config.DRAFT_ROOT,
                  drop_lowest_litre_folder: bool = False) -> DataFrame:
    """Per catalog item: root folder name and segment flags.

    Columns: item_id, root_name, is_snack, is_packaged, is_litre.  The catalog
    is a dimension: this frame is small and Spark broadcasts it by its size
    estimate when it is below the broadcast threshold.
    """
    roots = items.select(F.col("item_id").alias("root_id"), F.col("name").alias("root_name"))
    litres = litre_folders(items, draft_root, drop_lowest_litre_folder).withColumn("is_litre", F.lit(True))
    return (items.select("item_id", "parent_id", "root_id")
            .join(roots, "root_id", "left")
            .join(litres, F.col("parent_id") == F.col("folder_id"), "left")
            .select("item_id", "root_name",
                    F.coalesce(F.col("root_name") == snack_root, F.lit(False)).alias("is_snack"),
                    F.coalesce(F.col("root_name") == packaged_root, F.lit(False)).alias("is_packaged"),
                    F.coalesce(F.col("is_litre"), F.lit(False)).alias("is_litre")))
