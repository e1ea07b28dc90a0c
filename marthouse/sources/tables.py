"""Readers for the source tables of one data folder.

``read_table`` reads ``<base>/<name>.parquet`` (a file or a folder of part
files), checks that every declared column is present and casts to the declared
type.  A missing column fails the job instead of silently reading NULLs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.sources.schemas import SCHEMAS


class MissingColumnsError(ValueError):
    """A source lacks columns that its declared schema requires."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` with their declared types."""
    schema = SCHEMAS[name]
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"{name}: missing columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return conform_to_schema(spark.read.parquet(table_path(base, name)), name)


class Sources:
    """Lazily read source tables of one folder; each table is read once per object."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def sales_orders(self) -> DataFrame:
        return self.table("sales_orders")

    @cached_property
    def sales_lines(self) -> DataFrame:
        return self.table("sales_lines")

    @cached_property
    def catalog_items(self) -> DataFrame:
        return self.table("catalog_items")

    @cached_property
    def employees(self) -> DataFrame:
        return self.table("employees")

    @cached_property
    def sales_plans(self) -> DataFrame:
        return self.table("sales_plans")

    @cached_property
    def trade_docs(self) -> DataFrame:
        return self.table("trade_docs")

    @cached_property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @cached_property
    def chat_messages(self) -> DataFrame:
        return self.table("chat_messages")

    @cached_property
    def pnl_ledgers(self) -> DataFrame:
        return self.table("pnl_ledgers")

    @cached_property
    def fin_articles(self) -> DataFrame:
        return self.table("fin_articles")

    @cached_property
    def cash_movements(self) -> DataFrame:
        return self.table("cash_movements")

    @cached_property
    def cash_balances(self) -> DataFrame:
        return self.table("cash_balances")
