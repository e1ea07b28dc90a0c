"""The software catalog as a tree: folder walks, item categories, code checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse import config
from marthouse.operators.hierarchy import ancestor_chains, walk_down
from marthouse.sources.tables import Sources


def _live_folder() -> F.Column:
    return F.coalesce((F.col("is_folder") == 1) & (F.col("deleted") == 0), F.lit(False))


def subtree_walk(items: DataFrame, root: int = config.SOFTWARE_ROOT,
                 max_depth: int = config.WALK_MAX_DEPTH) -> DataFrame:
    """Live folders from ``root`` (level 1) down to ``max_depth``.

    The root itself must be a live folder.  A deleted folder hides its whole
    subtree.  Columns: item_id, parent_id, level, path (names root first).
    """
    roots = items.where((F.col("item_id") == root) & _live_folder()).select("item_id")
    walked = walk_down(items, roots, child_filter=_live_folder(), max_depth=max_depth)
    return walked.select("item_id", "parent_id", F.col("level").cast("int"), "path")


def item_categories(items: DataFrame, walk: DataFrame,
                    level: int = config.CATEGORY_LEVEL) -> DataFrame:
    """Live items directly inside a walked folder, labelled with the folder name at ``level``.

    category is NULL when the parent's path is shorter than ``level``.
    Columns: item_id, item_code, category.
    """
    live_items = items.where(F.col("is_folder").isNull()
                             & F.coalesce(F.col("deleted") == 0, F.lit(False)))
    folders = walk.select(F.col("item_id").alias("parent_id"),
                          F.when(F.size("path") >= level, F.element_at("path", level))
                          .alias("category"))
    return live_items.join(folders, "parent_id").select("item_id", "item_code", "category")


def item_code_conflicts(items: DataFrame) -> DataFrame:
    """Item codes carried by two or more catalog rows (NULL codes ignored)."""
    return (items.where(F.col("item_code").isNotNull())
            .groupBy("item_code")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("deleted") == 0, 1)).alias("live_rows"),
                 F.sort_array(F.collect_list("item_id")).alias("item_ids"))
            .where(F.col("rows") >= 2))


def catalog_subtree_walk_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return subtree_walk(Sources(spark, sf_dir).catalog_items)


def item_category_at_level_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    items = Sources(spark, sf_dir).catalog_items
    return item_categories(items, subtree_walk(items))


def catalog_folder_paths_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    chains = ancestor_chains(Sources(spark, sf_dir).catalog_items)
    return chains.select("item_id", F.col("depth").cast("int"), "top_id", "path_ids", "cycle")


def item_code_conflicts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return item_code_conflicts(Sources(spark, sf_dir).catalog_items)
