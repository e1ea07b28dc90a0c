"""Running totals and carried-forward values along an order within each key, for keys of any size.

A window over a key moves all of its rows into one task.  Here the rows are
range-partitioned by key and order and stored once, so a large key lies in
several partitions.  A window runs over each partition's part of a key, and what
the earlier parts of the key leave behind comes from one row for each part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marthouse.session import cut_lineage


def _in_parts(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows with the number of their range partition; stored, as a second sort may cut elsewhere."""
    return cut_lineage(df.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()))


def _with_earlier(parts: DataFrame, keys: Sequence[str], left_behind: dict[str, Column],
                  over_parts: dict[str, Column]) -> DataFrame:
    """``parts`` with columns from the earlier parts of each key."""
    earlier = (parts.groupBy("_part", *keys).agg(*[c.alias(n) for n, c in left_behind.items()])
               .select("_part", *keys, *[c.alias(n) for n, c in over_parts.items()]))
    return parts.join(earlier, ["_part", *keys])


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], amount: str, name: str) -> DataFrame:
    """``df`` with ``name``, the sum of ``amount`` over all earlier rows of the key, its own left out.

    ``keys`` are never null, ``order`` tells all rows of a key apart and
    ``amount`` is a decimal.
    """
    parts = _in_parts(df, keys, order)
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    own = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = (F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.sum(amount).over(own), F.lit(0)))
    return (_with_earlier(parts, keys, {"_sum": F.sum(amount)}, {"_before": F.sum("_sum").over(before)})
            .withColumn(name, total.cast("decimal(38,2)")).select(*df.columns, name))


def carry_forward(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """``df`` with nulls in ``columns`` replaced by the last value before them in the key's ``order``.

    ``keys`` are never null and ``order`` tells all rows of a key apart.
    """
    parts = _in_parts(df, keys, [order])
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    own = Window.partitionBy("_part", *keys).orderBy(order)
    last = {f"_last_{c}": F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))) for c in columns}
    seen = {f"_seen_{c}": F.last(f"_last_{c}", ignorenulls=True).over(before) for c in columns}
    filled = {c: F.coalesce(F.last(c, ignorenulls=True).over(own), F.col(f"_seen_{c}")) for c in columns}
    return _with_earlier(parts, keys, last, seen).withColumns(filled).select(*df.columns)
