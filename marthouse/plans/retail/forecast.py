"""Learned month-end and next-month revenue forecast per store.

The run-rate projection extrapolates the month-to-date figure, which is noisy
early in a month and blind to a store's history.  This forecast learns from
the daily sales history instead:

1. Daily net revenue per store (certificates spread over kept lines, as in
   the monthly marts) on a dense calendar, so days without sales count 0.
2. For every store and day, the mean daily revenue over the trailing 28, 91
   and 365 days, or since the store's first sale, read off a running sum with
   ``lag`` (O(1) per day), and the daily revenue planned for the month.
3. Training examples are (store, complete past month) pairs: the features at
   the month's first day and, as label, the month's mean daily revenue.  A
   linear regression (Spark ML) learns how to blend trailing and planned rates.
   With too few examples the trailing 28 days are the forecast.
4. At ``as_of`` the model gives each store's expected daily rate; the month
   end is month-to-date plus the rate over the remaining days, and the next
   month is the rate over its days.

The heavy step is the daily aggregation, which is stored once; the
calendar has stores × days rows and the model sees stores × months examples,
both independent of the number of receipts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marthouse.functions.columns import moment, month_start
from marthouse.operators.allocation import allocate_evenly
from marthouse.plans.retail.base import sold_lines_with_orders
from marthouse.plans.retail.monthly import DEFAULT_AS_OF_DATE
from marthouse.sources.marts import stage
from marthouse.sources.tables import Sources

# Trailing windows (days) whose mean daily revenue feeds the model.
TRAILING_DAYS = (28, 91, 365)
FEATURES = [*(f"rate_{k}" for k in TRAILING_DAYS), "planned"]
MIN_EXAMPLES = 10 * len(FEATURES)
# Ridge penalty of the regression; keeps the blend stable on short histories.
RIDGE = 0.01


def daily_store_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Net revenue per store and day of order creation."""
    keep = F.coalesce(F.col("certificate_amount"), F.lit(0)) >= 0
    net = allocate_evenly(sold_lines_with_orders(orders, lines, keep), "order_id",
                          "certificate_amount", "line_total", "item_id", "net",
                          null_amount_as_zero=True)
    return (net.where(F.col("created_at").isNotNull() & F.col("store").isNotNull())
            .groupBy("store", F.to_date("created_at").alias("day"))
            .agg(F.sum("net").cast("double").alias("revenue")))


def planned_revenue(plans: DataFrame) -> DataFrame:
    """Mean planned revenue of a day per store and month; a day uploaded twice hardly moves it."""
    return (plans.where(F.col("plan_level") == "store")
            .groupBy("store", month_start("plan_date").alias("month"))
            .agg(F.avg("revenue").cast("double").alias("planned")))


def dense_history(daily: DataFrame, plans: DataFrame, as_of: dt.date) -> DataFrame:
    """Every store's days from its first sale through ``as_of`` with revenue (0 on days
    without sales) and the features known that morning.

    Only sales before ``as_of`` count.  A trailing window that reaches back beyond the
    first sale is cut there, and a month without a plan takes the trailing 28 days for it.
    """
    last = moment(as_of).cast("date")
    past = daily.where(F.col("day") < last)
    spans = past.groupBy("store").agg(F.min("day").alias("_first"))
    calendar = spans.select("store", F.explode(F.sequence("_first", last)).alias("day"))
    w = Window.partitionBy("store").orderBy("day")
    series = (calendar.join(past, ["store", "day"], "left")
              .withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
              .withColumn("age", F.row_number().over(w) - 1)
              .withColumn("_before", F.sum("revenue").over(w) - F.col("revenue")))
    for k in TRAILING_DAYS:
        sold = F.col("_before") - F.coalesce(F.lag("_before", k).over(w), F.lit(0.0))
        series = series.withColumn(f"rate_{k}", F.try_divide(sold, F.least("age", F.lit(k))))
    return (series.withColumn("month", F.trunc("day", "MM"))
            .join(planned_revenue(plans), ["store", "month"], "left")
            .withColumn("planned", F.coalesce("planned", "rate_28")))


def training_examples(history: DataFrame, as_of: dt.date) -> DataFrame:
    """(store, complete month) examples: the features at the month's first day, with at
    least the shortest window behind it, and the month's mean daily revenue."""
    label = (history.where(F.col("month") < F.trunc(moment(as_of), "MM"))
             .groupBy("store", "month").agg(F.avg("revenue").alias("label")))
    starts = history.where((F.col("day") == F.col("month")) & (F.col("age") >= min(TRAILING_DAYS)))
    return starts.join(label, ["store", "month"]).select("store", "month", *FEATURES, "label")


def fit_rate_model(examples: DataFrame):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LinearRegression(regParam=RIDGE, elasticNetParam=0.0,
                             standardization=True).fit(assembler.transform(examples))
    return assembler, model


def store_revenue_forecast(orders: DataFrame, lines: DataFrame, plans: DataFrame,
                           as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Per store: month-to-date revenue, learned daily rate, month-end and
    next-month forecasts, and the run-rate month end for comparison."""
    daily = stage(daily_store_revenue(orders, lines), "daily-revenue")
    history = dense_history(daily, plans, as_of)
    day = moment(as_of).cast("date")
    first = F.trunc(day, "MM")
    month_end = F.last_day(day)
    next_end = F.last_day(F.add_months(first, 1))
    current = history.where(F.col("day") == day)
    examples = training_examples(history, as_of)
    if examples.count() < MIN_EXAMPLES:
        rated = current.select("store", F.col("rate_28").alias("daily_rate"))
    else:
        assembler, model = fit_rate_model(examples)
        rated = (model.transform(assembler.transform(current))
                 .select("store", F.greatest(F.col("prediction"), F.lit(0.0)).alias("daily_rate")))
    mtd = (daily.where((F.col("day") >= first) & (F.col("day") < day))
           .groupBy("store").agg(F.sum("revenue").alias("mtd_revenue")))
    elapsed = F.datediff(day, first)
    remaining = F.datediff(month_end, day) + 1
    joined = rated.join(mtd, "store", "left").withColumn(
        "mtd_revenue", F.coalesce("mtd_revenue", F.lit(0.0)))
    return joined.select(
        "store", day.alias("as_of"), month_end.alias("month_end"), "mtd_revenue", "daily_rate",
        (F.col("mtd_revenue") + F.col("daily_rate") * remaining).alias("forecast_month_end"),
        (F.col("daily_rate") * F.dayofmonth(next_end)).alias("forecast_next_month"),
        F.when(elapsed > 0, F.col("mtd_revenue") / elapsed * F.dayofmonth(month_end))
        .otherwise(F.lit(0.0)).alias("run_rate_month_end"))


def store_revenue_forecast_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = Sources(spark, sf_dir)
    return store_revenue_forecast(src.sales_orders, src.sales_lines, src.sales_plans)
