"""Learned range of each legal entity's net cash flow on every day of the coming months.

A range runs from the 10th to the 90th percentile of the daily nets of comparable
earlier days.  Which days compare best (all of them, only recent ones, the same
weekday, the same part of a month) is learned: each choice is tried on the months
before the one to forecast, and the one with the least penalty there is taken.  So a
month's ranges rest only on movements before its first day.

Movements are summed by entity and day first; all further work has the size of the
calendar, not of the movements.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.functions.columns import moment
from marthouse.plans.cash.flows import unique_movements
from marthouse.session import cut_lineage
from marthouse.sources.tables import Sources

FIRST_MONTH, LAST_MONTH = dt.date(2025, 7, 1), dt.date(2025, 12, 1)
LOW, HIGH = 0.1, 0.9
# Cost of a net outside its range, for each unit of distance, against one unit of width.
MISS_COST = 10.0
# Months before a forecast on which the choices are tried.
TRIAL_MONTHS = 6
# Share by which a choice must beat the range over all earlier days.
MARGIN = 0.02
PLAIN = "all"


def comparable_days(day: Column) -> Column:
    """The choices for a day: name, group of days that compare with it, and how many days they reach back."""
    whole = 1_000_000
    choices = [(PLAIN, F.lit(0), whole), ("half_year", F.lit(0), 182), ("quarter", F.lit(0), 91),
               ("weekday", F.dayofweek(day), whole), ("weekend", F.dayofweek(day).isin(1, 7).cast("int"), whole),
               ("month_part", F.least(F.floor((F.dayofmonth(day) - 1) / 10), F.lit(2)).cast("int"), whole)]
    return F.array(*[F.struct(F.lit(name).alias("choice"), group.alias("group"), F.lit(reach).alias("reach"))
                     for name, group, reach in choices])


def daily_nets(movements: DataFrame, last: dt.date = LAST_MONTH) -> DataFrame:
    """org, day and net from the entity's first movement through the month ``last``; days without movements have 0."""
    end = F.last_day(moment(last).cast("date"))
    signed = F.when(F.col("is_inflow"), F.col("amount")).otherwise(-F.col("amount"))
    nets = cut_lineage(unique_movements(movements)
                       .where(F.col("is_inflow").isNotNull() & F.col("amount").isNotNull())
                       .groupBy("org", F.to_date("moved_at").alias("day")).agg(F.sum(signed).cast("double").alias("net"))
                       .where(F.col("day") <= end))
    days = nets.groupBy("org").agg(F.min("day").alias("_first")).select(
        "org", F.explode(F.sequence("_first", end)).alias("day"))
    return days.join(nets, ["org", "day"], "left").select("org", "day", F.coalesce("net", F.lit(0.0)).alias("net"))


def _ranges(nets: DataFrame, months: Column) -> DataFrame:
    """Percentiles of the days before each month, by entity, month, choice and group."""
    return (nets.select("org", "day", "net", F.explode(F.filter(months, lambda m: m > F.col("day"))).alias("month"))
            .select("*", F.inline(comparable_days(F.col("day"))))
            .where(F.datediff("month", "day") <= F.col("reach"))
            .groupBy("org", "month", "choice", "group")
            .agg(F.percentile("net", F.array(F.lit(LOW), F.lit(HIGH))).alias("range")))


def cash_flow_forecast(movements: DataFrame, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """org, day, low and high for the months ``first`` to ``last`` of every entity with a movement before the month."""
    nets = cut_lineage(daily_nets(movements, last))
    start, end = (moment(m).cast("date") for m in (first, last))
    months = F.sequence(F.add_months(start, -TRIAL_MONTHS), end, F.expr("INTERVAL 1 MONTH"))
    ranges = cut_lineage(_ranges(nets, months))
    plain = ranges.where(F.col("choice") == PLAIN).select("org", "month", F.col("range").alias("plain"))
    days = (plain.select("*", F.explode(F.sequence("month", F.last_day("month"))).alias("day"))
            .select("*", F.inline(comparable_days(F.col("day"))))
            .join(ranges, ["org", "month", "choice", "group"], "left")
            .withColumn("range", F.coalesce("range", "plain"))  # no earlier day compares
            .select("org", "month", "day", "choice", "plain", F.col("range")[0].alias("low"), F.col("range")[1].alias("high")))

    miss = F.greatest(F.col("low") - F.col("net"), F.col("net") - F.col("high"), F.lit(0.0))
    cost = F.try_divide(F.col("high") - F.col("low") + MISS_COST * miss, F.col("plain")[1] - F.col("plain")[0])
    tried = days.join(nets, ["org", "day"]).groupBy("month", "choice").agg(F.sum(cost).alias("cost"), F.count(cost).alias("n"))
    handicap = F.when(F.col("choice") == PLAIN, 1 - MARGIN).otherwise(1.0)
    chosen = (tried.select("choice", "cost", "n", F.explode(F.transform(
                  F.sequence(F.lit(1), F.lit(TRIAL_MONTHS)), lambda k: F.add_months("month", k))).alias("month"))
              .groupBy("month", "choice").agg((F.sum("cost") / F.sum("n") * handicap).alias("cost"))
              .groupBy("month").agg(F.min_by("choice", F.struct("cost", "choice")).alias("best")))
    return (days.where(F.col("month") >= start).join(chosen, "month", "left")
            .where(F.col("choice") == F.coalesce("best", F.lit(PLAIN))).select("org", "day", "low", "high"))


def cash_flow_forecast_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cash_flow_forecast(Sources(spark, sf_dir).cash_movements)
