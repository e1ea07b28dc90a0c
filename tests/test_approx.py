"""Approximate reports against exact answers computed by brute force in SQL."""

import math

import pytest
from pyspark.sql import functions as F

from marthouse.functions.sketches import bucket_rank, bucket_value
from marthouse.plans.retail import approx
from tests.conftest import duck_over

EXACT_CLIENTS = """
SELECT date_trunc('month', shipped_at)::DATE AS month, count(DISTINCT client_id) AS clients
FROM trade_docs
WHERE is_shipment = 1 AND deleted = 0 AND (status IS NULL OR status <> 0)
  AND shipped_at IS NOT NULL
GROUP BY 1
"""

EXACT_QUANTILES = """
WITH latest AS (
    SELECT * FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1
),
ranked AS (
    SELECT store, order_total::DOUBLE AS v,
           count(*) OVER (PARTITION BY store ORDER BY order_total
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_or_below,
           count(*) OVER (PARTITION BY store) AS n
    FROM latest WHERE order_type = 'sale'
)
SELECT store,
       min(v) FILTER (WHERE at_or_below >= 0.5 * n) AS p50,
       min(v) FILTER (WHERE at_or_below >= 0.9 * n) AS p90,
       min(v) FILTER (WHERE at_or_below >= 0.99 * n) AS p99
FROM ranked GROUP BY store
"""

EXACT_ITEMS = """
WITH latest AS (
    SELECT * FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1
),
lines AS (SELECT DISTINCT * FROM sales_lines WHERE is_return = 0 AND is_return_sn = 0),
joined AS (SELECT o.store, l.item_id FROM lines l JOIN latest o USING (order_id)),
per_item AS (SELECT store, item_id, count(*) AS c FROM joined GROUP BY ALL)
SELECT store, item_id, c, sum(c) OVER (PARTITION BY store) AS n FROM per_item
"""


def _within(got, want, rel):
    return abs(got - want) <= rel * abs(want) + 1e-9


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_distinct_clients_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    want = {r[0]: r[1] for r in duck_over(path).execute(EXACT_CLIENTS).fetchall()}
    got = {r["month"]: r["approx_clients"]
           for r in approx.approx_distinct_clients_monthly_query(spark, path).collect()}
    assert got.keys() == want.keys()
    assert all(_within(got[m], want[m], 0.05) for m in want)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_order_value_quantiles_within_two_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    want = {r[0]: r[1:] for r in duck_over(path).execute(EXACT_QUANTILES).fetchall()}
    got = {r["store"]: (r["p50"], r["p90"], r["p99"])
           for r in approx.approx_order_value_quantiles_query(spark, path).collect()}
    assert got.keys() == want.keys()
    for store, values in want.items():
        assert all(_within(g, w, 0.02) for g, w in zip(got[store], values)), store


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_frequent_items_threshold_and_counts(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = duck_over(path).execute(EXACT_ITEMS).fetchall()
    must = {(s, i) for s, i, c, n in exact if c >= 0.01 * n}
    may = {(s, i): c for s, i, c, n in exact if c >= 0.009 * n}
    got = {(r["store"], r["item_id"]): r["approx_lines"]
           for r in approx.approx_top_items_by_store_query(spark, path).collect()}
    assert must <= got.keys() <= may.keys()
    assert all(_within(v, may[k], 0.01) for k, v in got.items())


def test_bucket_representative_error(spark):
    # made-up values across signs and magnitudes, including zero and tiny/huge ones
    values = [-1e9, -12.5, -0.01, 0.0, 0.003, 1.0, 1.01, 99.99, 12345.67, 7.5e11]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = df.select("v", bucket_value(bucket_rank(F.col("v"), 0.01), 0.01).alias("r"),
                     bucket_rank(F.col("v"), 0.01).alias("b")).collect()
    for row in rows:
        assert _within(row["r"], row["v"], 0.0100001), row
    ranks = [row["b"] for row in sorted(rows, key=lambda r: r["v"])]
    assert ranks == sorted(ranks)
    assert math.isclose(rows[3]["r"], 0.0)
