"""Dense row numbers over a whole table in a global order, without one-task windows.

``row_number() over (order by ...)`` with no partition moves every row into a
single task.  Here the table is range-partitioned, sorted and stored once; each
row keeps its partition and its place there, and gets the number of rows in all
earlier partitions on top.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marthouse.session import cut_lineage


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_id") -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... in the given order; ties are numbered in any order.

    The sorted rows are checkpointed before they are counted: a second sort may
    cut its partitions elsewhere, and counts and places must be of the same ones.
    """
    placed = cut_lineage(df.sort(*order).withColumn("_place", F.monotonically_increasing_id()))
    # the id holds the partition above its lower 33 bits and the place in it below
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    before = (placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
              .selectExpr("_part", "sum(_n) OVER (ORDER BY _part) - _n AS _before"))
    place = F.col("_place") - F.shiftleft("_part", 33)
    return (placed.join(before, "_part")
            .select(*df.columns, (F.col("_before") + place + 1).cast("bigint").alias(name)))
