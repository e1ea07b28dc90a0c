"""Retail reports against their reference SQL at sf0.01 and on the odd tables."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from marthouse.plans import sql
from marthouse.plans.retail import baskets, dashboard, order_store, reports, revisions
from marthouse.sources.tables import Sources
from tests.support import assert_same

CASES = {
    "seller_monthly_ranking": reports.seller_monthly_ranking_query,
    "store_daily_sales": reports.store_daily_sales_query,
    "item_return_rates": reports.item_return_rates_query,
    "basket_size_by_store": reports.basket_size_by_store_query,
    "top_items_per_store_month": reports.top_items_per_store_month_query,
    "sales_line_duplicates": reports.sales_line_duplicates_query,
    "orphan_sales_lines": reports.orphan_sales_lines_query,
    "sales_dashboard_mart": dashboard.sales_dashboard_mart_query,
    "order_lines_store": order_store.order_lines_store_query,
    "seller_revenue_revisions": revisions.seller_revenue_revisions_query,
    "item_pair_affinity": baskets.item_pair_affinity_query,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf_dir, duck, name):
    assert_same(CASES[name](spark, sf_dir), duck, sql.sql_text("retail", name))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    assert_same(CASES[name](spark, odd_dir), duck_odd, sql.sql_text("retail", name))


def test_large_baskets_are_paired_in_blocks(spark, small_dir, duck_small):
    lines = Sources(spark, small_dir).sales_lines
    assert_same(baskets.pair_affinity(lines, block=2), duck_small, sql.sql_text("retail", "item_pair_affinity"))


def test_dashboard_counts_orders_once_without_a_table_of_orders(spark):
    day = dt.datetime(2025, 3, 5)
    orders = spark.createDataFrame(
        [Row(order_id=k, store="Store 1", created_at=day, modified_at=day) for k in ("a", "b")])
    items = spark.createDataFrame(
        [(1, "Drinks", None), (2, "Drinks", None), (11, "Cola", 1), (12, "Beer", 1), (21, "Tea", 2)],
        "item_id long, name string, root_id long")
    # order a: a repeated line, one item on two lines, two groups of one name, and a line without an item
    lines = spark.createDataFrame(
        [("a", 1, 11), ("a", 1, 11), ("a", 2, 12), ("a", 3, 11), ("a", 4, 21), ("a", 5, None), ("b", 1, 11)],
        "order_id string, line_no int, item_id long").withColumns(
            {"line_total": F.lit(10).cast("decimal(16,2)"), "is_return": F.lit(0), "is_return_sn": F.lit(0)})
    members = dashboard.member_months(orders, lines, items)
    assert {(r.dimension, r.member): (r.orders, r.revenue) for r in members.collect()} == {
        ("chain", None): (2, 60), ("store", "store 1"): (2, 60), ("group", "Drinks"): (2, 50), ("group", None): (1, 10),
        ("item", "11"): (2, 30), ("item", "12"): (1, 10), ("item", "21"): (1, 10), ("item", None): (1, 10)}
    assert "HashAggregate(keys=[order_id" not in members._jdf.queryExecution().executedPlan().toString()


def test_stored_orders_and_lines_join_without_a_shuffle(spark, sf_dir):
    checked = order_store.order_lines_store_query(spark, sf_dir)
    checked.collect()
    assert "Exchange" not in checked._jdf.queryExecution().executedPlan().toString()
