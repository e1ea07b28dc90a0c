"""Streaming jobs run over a data folder until caught up, returning their result table.

Each run gets fresh output and checkpoint folders under the shared work
folder; a production deployment passes fixed folders to the ``run_*``
functions instead, so that a restarted job resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marthouse.session import new_work_dir
from marthouse.streaming import counts, orders, sales_mart


def orders_upsert_stream_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = new_work_dir(spark, "orders-upsert")
    orders.run_orders_upsert(spark, sf_dir, f"{root}/orders", f"{root}/_checkpoint")
    return orders.read_orders(spark, f"{root}/orders")


def store_daily_revenue_stream_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = new_work_dir(spark, "store-daily-revenue")
    orders.run_store_daily_revenue(spark, sf_dir, root, f"{root}/_checkpoint")
    return orders.read_store_daily_revenue(spark, root)


def sales_mart_stream_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = new_work_dir(spark, "sales-mart")
    sales_mart.run_sales_mart(spark, sf_dir, f"{root}/mart", f"{root}/_checkpoint")
    return sales_mart.read_sales_mart(spark, f"{root}/mart")


def staff_message_counts_stream_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = new_work_dir(spark, "staff-message-counts")
    counts.run_staff_message_counts(spark, sf_dir, root)
    return counts.read_staff_message_counts(spark, root)


def payment_daily_totals_stream_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = new_work_dir(spark, "payment-daily-totals")
    counts.run_payment_daily_totals(spark, sf_dir, root)
    return counts.read_payment_daily_totals(spark, root)
