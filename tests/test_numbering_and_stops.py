"""Row numbers on larger tables, overwrites that stop half way, and time literals in other zones."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from marthouse.functions.columns import moment
from marthouse.operators.numbering import number_rows


def test_every_row_gets_its_own_number(spark):
    rows = spark.range(3_000_000).select(F.xxhash64("id").alias("key"))
    numbered = number_rows(rows, [F.col("key").asc()])
    later = F.expr("lead(key) OVER (PARTITION BY row_id DIV 1000 ORDER BY row_id)")
    n, distinct, low, high, unordered = (numbered.withColumn("later", later).agg(
        F.count("*"), F.count_distinct("row_id"), F.min("row_id"), F.max("row_id"),
        F.count_if(F.col("later") < F.col("key"))).first())
    assert (n, distinct, low, high, unordered) == (3_000_000, 3_000_000, 1, 3_000_000, 0)


def test_time_literals_do_not_follow_the_process(spark, monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        shown = spark.range(1).select(moment(dt.datetime(2025, 12, 15, 3)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert shown == "2025-12-15 03:00:00"
