"""Audit of the references between source tables before a load.

Every value that refers to another table and every key that it may refer to is
stacked into one table of (column, value).  One aggregation of it shows for each
value who uses it and whether it exists, in place of a join for each reference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.sources.tables import Sources

# Each reference and the column in which its values must occur.
REFERENCES = {
    "sales_lines.order_id": "sales_orders.order_id",
    "sales_lines.item_id": "catalog_items.item_id",
    "catalog_items.parent_id": "catalog_items.item_id",
    "catalog_items.root_id": "catalog_items.item_id",
    "sales_orders.seller_id": "employees.employee_id",
    "trade_docs.employee_id": "employees.employee_id",
    "trade_docs.lines.item_code": "catalog_items.item_code",
    "trade_docs.invoice_keys": "trade_docs.doc_key",
    "payments.doc_key": "trade_docs.doc_key",
    "cash_movements.article_id": "fin_articles.article_id",
}


def _values(column: str) -> Column:
    """All values of a column, or of the elements of a list, as an array of texts."""
    path = column.partition(".")[2]
    if path in ("lines.item_code", "invoice_keys"):
        return F.coalesce(F.col(path), F.array()).cast("array<string>")
    return F.array(F.col(path).cast("string"))


def _rows(column: str, target: str, number: int | None) -> Column:
    return F.transform(_values(column), lambda value: F.struct(
        F.lit(target).alias("target"), value.alias("value"), F.lit(number).cast("int").alias("reference")))


def stacked_values(source: Sources) -> DataFrame:
    """target, value and number of the reference (null for keys of the target); each table is read once."""
    roles = [(reference, target, number) for number, (reference, target) in enumerate(REFERENCES.items())]
    roles += [(target, target, None) for target in dict.fromkeys(REFERENCES.values())]
    parts = []
    for table in dict.fromkeys(column.partition(".")[0] for column, _, _ in roles):
        stacked = F.flatten(F.array(*[_rows(*role) for role in roles if role[0].partition(".")[0] == table]))
        parts.append(source.table(table).select(F.inline(stacked)))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked


def audit_references(source: Sources) -> DataFrame:
    """One row for each reference: its values, nulls, and values that occur nowhere in the target."""
    names = list(REFERENCES)
    uses = [F.count(F.when(F.col("reference") == k, 1)).alias(f"_{k}") for k in range(len(names))]
    values = (stacked_values(source).groupBy("target", "value")
              .agg(F.max(F.col("reference").isNull()).alias("exists"), *uses))
    missing = F.col("value").isNotNull() & ~F.col("exists")
    figures = []
    for k in range(len(names)):
        n = F.col(f"_{k}")
        figures += [F.sum(n), F.sum(F.when(F.col("value").isNull(), n)), F.sum(F.when(missing, n)),
                    F.count(F.when(missing & (n > 0), 1))]
    whole = values.agg(*[F.coalesce(f, F.lit(0)).alias(f"f{k}") for k, f in enumerate(figures)])
    rows = [f"'{name}', f{4 * k}, f{4 * k + 1}, f{4 * k + 2}, f{4 * k + 3}" for k, name in enumerate(names)]
    return whole.selectExpr(f"stack({len(names)}, {', '.join(rows)}) AS "
                            "(reference, total, nulls, unmatched, unmatched_keys)")


def source_reference_audit_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit_references(Sources(spark, sf_dir))
