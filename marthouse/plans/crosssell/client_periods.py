"""Exact number of distinct clients in any range of months, from one stored set of clients per month.

A set is kept as bitmaps: client ids are cut into blocks of neighbouring ids, and
a month has one bit for each id of a block in which it has a client.  The union
of months is the bitwise or of their bitmaps, so a period never needs the
documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marthouse.plans.crosssell.purchases import valid_documents
from marthouse.session import new_work_dir
from marthouse.sources.tables import Sources


def monthly_client_sets(docs: DataFrame) -> DataFrame:
    """month, block of ids and the bitmap of the clients with a valid document."""
    return (valid_documents(docs).where(F.col("client_id").isNotNull())
            .select(F.trunc("day", "MM").alias("month"), "client_id").distinct()
            .groupBy("month", F.bitmap_bucket_number("client_id").alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("client_id")).alias("clients")))


def clients_by_period(sets: DataFrame) -> DataFrame:
    """first_month, last_month and distinct clients of every period that begins and ends in a stored month.

    For each first month the sets of the following months are joined one after
    another.  A block without clients in some month keeps its last union there.
    """
    months = sets.select("month").distinct()
    periods = (months.withColumnRenamed("month", "first_month")
               .join(months.withColumnRenamed("month", "last_month"), F.col("first_month") <= F.col("last_month")))
    grown = Window.partitionBy("first_month", "block").orderBy("month")
    unions = (months.withColumnRenamed("month", "first_month").join(sets, F.col("first_month") <= F.col("month"))
              .select("first_month", "block", "month", F.bitmap_or_agg("clients").over(grown).alias("_union"))
              .withColumn("_n", F.bitmap_count("_union")))
    # clients that a month adds to the period, summed up to the last month
    added = (unions.withColumn("_new", F.col("_n") - F.coalesce(F.lag("_n").over(grown), F.lit(0)))
             .groupBy("first_month", "month").agg(F.sum("_new").alias("_new")))
    return (periods.join(added, ["first_month"]).where(F.col("month") <= F.col("last_month"))
            .groupBy("first_month", "last_month").agg(F.sum("_new").cast("bigint").alias("clients")))


def distinct_clients_any_period_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    folder = new_work_dir(spark, "client-sets")
    monthly_client_sets(Sources(spark, sf_dir).trade_docs).write.parquet(folder)
    return clients_by_period(spark.read.parquet(folder))
