"""Ranges of daily cash flows against the days that followed and the plain percentiles."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marthouse.plans.cash import forecast
from marthouse.sources.tables import Sources
from tests.conftest import data_root


def penalty(low, high, net):
    return high - low + forecast.MISS_COST * np.maximum(0, np.maximum(low - net, net - high))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_ranges_hold_most_days_at_no_more_cost_than_percentiles(spark, folder):
    movements = Sources(spark, os.path.join(data_root(), folder)).cash_movements
    nets = forecast.daily_nets(movements).toPandas()
    rows = forecast.cash_flow_forecast(movements).toPandas()
    assert not rows.duplicated(["org", "day"]).any() and (rows["low"] <= rows["high"]).all()
    assert len(rows) == 184 * nets["org"].nunique()
    rows = rows.merge(nets, "left", ["org", "day"]).fillna({"net": 0.0})
    plain = []
    for org, day in zip(rows["org"], rows["day"]):
        past = nets["net"][(nets["org"] == org) & (nets["day"] < day.replace(day=1))]
        plain.append(np.percentile(past, [10, 90]))
    low, high = np.array(plain).T
    ratio = penalty(rows["low"], rows["high"], rows["net"]).mean() / penalty(low, high, rows["net"]).mean()
    inside = rows["net"].between(rows["low"], rows["high"]).mean()
    print(folder, ratio, inside)
    assert inside >= 0.7 and ratio <= 1.05


def test_later_movements_have_no_influence_and_a_weekly_rhythm_is_learned(spark, odd_dir):
    movements = Sources(spark, odd_dir).cash_movements
    known = movements.where("moved_at < TIMESTAMP_NTZ '2025-09-01 00:00:00'")
    until = F.col("day") < "2025-10-01"
    both = [sorted(map(tuple, forecast.cash_flow_forecast(m).where(until & (F.col("day") >= "2025-09-01")).collect()))
            for m in (movements, known)]
    assert both[0] == both[1] and both[0]
    assert forecast.cash_flow_forecast(movements.limit(0)).count() == 0

    # made up for the test: 1000 comes in on Mondays, 10 goes out on other days
    days = spark.sql("SELECT explode(sequence(DATE'2024-10-01', DATE'2025-06-30')) AS day")
    monday = F.dayofweek("day") == 2
    weekly = days.select(F.date_format("day", "yyyyMMdd").cast("long").alias("movement_id"),
                         F.col("day").cast("timestamp_ntz").alias("moved_at"), F.lit("shop").alias("org"),
                         monday.alias("is_inflow"), F.when(monday, 1000).otherwise(10).cast("decimal(16,2)").alias("amount"))
    for row in forecast.cash_flow_forecast(weekly, last=forecast.FIRST_MONTH).collect():
        assert row["low"] == row["high"] == (1000 if row["day"].weekday() == 0 else -10)
