"""Held-out accuracy of the learned store revenue forecast.

The forecast is made at a date inside the history and compared with what the
stores then sold; its weighted absolute percentage error must not exceed that
of the month-to-date run rate.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marthouse.plans.retail import forecast
from marthouse.sources.tables import Sources


def _wape(spark, folder, as_of):
    src = Sources(spark, folder)
    daily = forecast.daily_store_revenue(src.sales_orders, src.sales_lines)
    result = forecast.store_revenue_forecast(src.sales_orders, src.sales_lines, src.sales_plans, as_of)
    month = F.trunc(F.lit(as_of), "MM")
    actual = (daily.where(F.trunc("day", "MM") == month)
              .groupBy("store").agg(F.sum("revenue").alias("actual")))
    joined = result.join(actual, "store", "full").fillna(0.0)
    row = joined.agg(F.sum("actual").alias("total"),
                     F.sum(F.abs(F.col("forecast_month_end") - F.col("actual"))).alias("learned"),
                     F.sum(F.abs(F.col("run_rate_month_end") - F.col("actual"))).alias("rate"),
                     F.count(F.lit(1)).alias("stores"),
                     F.min("daily_rate").alias("lowest_rate")).first()
    return row


@pytest.mark.parametrize("as_of", [dt.date(2025, 7, 15), dt.date(2025, 10, 8)])
def test_learned_forecast_beats_run_rate_on_held_out_month(spark, sf_dir, as_of):
    row = _wape(spark, sf_dir, as_of)
    assert row["stores"] > 0 and row["total"] > 0
    assert row["lowest_rate"] >= 0
    assert row["learned"] / row["total"] <= row["rate"] / row["total"]


def test_forecast_columns_and_one_row_per_store(spark, sf_dir):
    result = forecast.store_revenue_forecast_query(spark, sf_dir)
    assert result.columns == ["store", "as_of", "month_end", "mtd_revenue", "daily_rate",
                              "forecast_month_end", "forecast_next_month",
                              "run_rate_month_end"]
    assert result.count() == result.select("store").distinct().count()


def test_short_history_is_forecast_from_the_days_there_are(spark, sf_dir):
    src = Sources(spark, sf_dir)
    as_of = dt.date(2024, 1, 11)
    rows = forecast.store_revenue_forecast(src.sales_orders, src.sales_lines, src.sales_plans, as_of).collect()
    daily = forecast.daily_store_revenue(src.sales_orders, src.sales_lines).where(F.col("day") < F.lit(as_of))
    want = {r["store"]: r["total"] / (as_of - r["first"]).days
            for r in daily.groupBy("store").agg(F.sum("revenue").alias("total"), F.min("day").alias("first")).collect()}
    assert {r["store"]: r["daily_rate"] for r in rows} == pytest.approx(want)
