"""Declared schemas of the source tables.

Money is decimal(16,2), quantities decimal(16,4), timestamps carry no zone and
0/1 flags are integers.  Every reader casts to these types, so a job never
depends on what a file happens to infer.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType,
                               IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

MONEY = DecimalType(16, 2)
QUANTITY = DecimalType(16, 4)
PERCENT = DecimalType(5, 2)
TS = TimestampNTZType()


def _schema(*fields) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


SALES_ORDERS = _schema(
    ("order_id", StringType()), ("order_type", StringType()), ("store", StringType()),
    ("created_at", TS), ("modified_at", TS), ("seller_id", LongType()),
    ("order_total", MONEY), ("certificate_amount", MONEY), ("fiscal_number", StringType()))

SALES_LINES = _schema(
    ("order_id", StringType()), ("line_no", IntegerType()), ("item_id", LongType()),
    ("quantity", QUANTITY), ("unit_name", StringType()), ("unit_price", MONEY),
    ("line_total", MONEY), ("line_discount", MONEY), ("is_return", IntegerType()),
    ("is_return_sn", IntegerType()))

CATALOG_ITEMS = _schema(
    ("item_id", LongType()), ("item_code", StringType()), ("name", StringType()),
    ("parent_id", LongType()), ("root_id", LongType()), ("is_folder", IntegerType()),
    ("deleted", IntegerType()))

EMPLOYEES = _schema(
    ("employee_id", LongType()), ("last_name", StringType()), ("first_name", StringType()),
    ("patronymic", StringType()), ("hired_on", DateType()))

SALES_PLANS = _schema(
    ("plan_date", DateType()), ("plan_level", StringType()), ("store", StringType()),
    ("employee", StringType()), ("revenue", MONEY), ("checks", LongType()),
    ("liters", MONEY), ("revenue_snacks", MONEY), ("revenue_packaging", MONEY),
    ("snacks_pct", PERCENT), ("packaging_pct", PERCENT))

DOC_LINE = StructType([
    StructField("item_code", StringType(), True),
    StructField("quantity", QUANTITY, True),
    StructField("amount", MONEY, True)])

TRADE_DOCS = _schema(
    ("doc_id", LongType()), ("doc_key", StringType()), ("doc_type", StringType()),
    ("client_id", LongType()), ("employee_id", LongType()), ("doc_date", TS),
    ("shipped_at", TS), ("is_shipment", IntegerType()), ("deleted", IntegerType()),
    ("status", IntegerType()), ("invoice_total", MONEY),
    ("lines", ArrayType(DOC_LINE, True)), ("invoice_keys", ArrayType(StringType(), True)))

PAYMENTS = _schema(
    ("payment_id", LongType()), ("doc_key", StringType()), ("paid_at", TS),
    ("payment_type", StringType()), ("amount", MONEY), ("status", IntegerType()))

CHAT_MESSAGES = _schema(
    ("message_id", LongType()), ("chat_id", LongType()), ("sent_at", TS),
    ("received_at", TS), ("author_name", StringType()), ("message_type", StringType()),
    ("service_type", StringType()), ("body", StringType()))

PNL_LEDGERS = _schema(
    ("ledger", StringType()), ("period_start", DateType()), ("period_end", DateType()),
    ("org", StringType()), ("line", StringType()), ("amount", MONEY))

FIN_ARTICLES = _schema(
    ("article_id", LongType()), ("chart", StringType()), ("name", StringType()),
    ("parent_name", StringType()), ("root_name", StringType()))

CASH_MOVEMENTS = _schema(
    ("movement_id", LongType()), ("moved_at", TS), ("org", StringType()),
    ("account", StringType()), ("is_deposit", BooleanType()), ("is_inflow", BooleanType()),
    ("article_id", LongType()), ("article", StringType()), ("amount", MONEY))

CASH_BALANCES = _schema(
    ("snapshot_at", TS), ("org", StringType()), ("account", StringType()),
    ("is_deposit", BooleanType()), ("balance", MONEY))

SCHEMAS: dict[str, StructType] = {
    "sales_orders": SALES_ORDERS,
    "sales_lines": SALES_LINES,
    "catalog_items": CATALOG_ITEMS,
    "employees": EMPLOYEES,
    "sales_plans": SALES_PLANS,
    "trade_docs": TRADE_DOCS,
    "payments": PAYMENTS,
    "chat_messages": CHAT_MESSAGES,
    "pnl_ledgers": PNL_LEDGERS,
    "fin_articles": FIN_ARTICLES,
    "cash_movements": CASH_MOVEMENTS,
    "cash_balances": CASH_BALANCES,
}
