"""What the loads choose, what they shuffle, and what a stop leaves for the next run."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from marthouse.functions.columns import moment
from marthouse.plans.retail import base
from marthouse.sources.schemas import SALES_LINES, SALES_ORDERS
from marthouse.sources.tables import MissingColumnsError, Sources, conform_to_schema

FLOOR = dt.date(2024, 1, 1)


def daily_rows(spark):
    def build(first, end):
        return (spark.range((end - first).days)
                .select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day")))
    return build


def test_a_source_without_a_declared_column_fails(spark, sf_dir):
    with pytest.raises(MissingColumnsError, match="store"):
        conform_to_schema(Sources(spark, sf_dir).sales_orders.drop("store"), "sales_orders")


def test_the_latest_version_decides_whether_an_order_is_in_range(spark):
    """Made-up orders: one moves out of the range with its edit, one moves into it."""
    def table(schema, rows):
        names = list(rows[0])
        made = spark.createDataFrame([tuple(r.values()) for r in rows],
                                     ", ".join(f"{n} {schema[n].dataType.simpleString()}" for n in names))
        return made.select([F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name)
                            for f in schema.fields])

    early, late = dt.datetime(2025, 10, 5), dt.datetime(2025, 11, 5)
    versions = [("out", late, 1), ("out", early, 2), ("in", early, 1), ("in", late, 2), ("old", early, 1)]
    orders = table(SALES_ORDERS, [{"order_id": i, "created_at": at, "modified_at": dt.datetime(2025, 12, v)}
                                  for i, at, v in versions])
    lines = table(SALES_LINES, [{"order_id": i, "line_no": 1, "is_return": 0, "is_return_sn": 0}
                                for i in ("out", "in", "in", "old")])
    kept = base.sold_lines_with_orders(orders, lines, created=F.col("created_at") >= moment("2025-11-01 00:00:00"))
    assert [r["order_id"] for r in kept.collect()] == ["in"]
