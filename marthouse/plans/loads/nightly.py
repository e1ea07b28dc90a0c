"""The nightly run: the sales, employee and store marts from one state of the sources.

The files of every source are listed once, before anything is computed, so rows that
arrive during the run are in none of the marts.  The sales mart's daily totals must
equal the source's before readers get to see the three new marts, all at once.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse import config
from marthouse.functions.columns import moment, month_start
from marthouse.plans.loads import quality, refresh
from marthouse.plans.retail import monthly, sales
from marthouse.plans.retail.base import stored_sold_lines
from marthouse.session import new_work_dir
from marthouse.sources import releases
from marthouse.sources.releases import NewMonths
from marthouse.sources.tables import Sources

log = logging.getLogger(__name__)

DEFAULT_AS_OF = dt.datetime(2025, 12, 31)
SALES, EMPLOYEES, STORES = "sales", "employees", "stores"
# Date and amount that the report of a run sums up.
REPORTED = {SALES: ("created_at", "total_price"), EMPLOYEES: ("month", "total_revenue_fact"),
            STORES: ("month_end", "fact_revenue")}


class MartDiffersError(RuntimeError):
    """A new mart does not hold what its source does."""


def _sales_months(spark: SparkSession, root: str, fresh: DataFrame, cutoff: dt.datetime) -> NewMonths:
    """The trailing window, with the rows of its first month that are older and stay."""
    first = refresh.month_of(cutoff.date())
    stored = releases.read_released(spark, releases.current_release(spark, root), SALES, [first])
    if stored is not None:
        fresh = fresh.unionByName(stored.where(F.col("created_at") < moment(cutoff)))
    return NewMonths(SALES, fresh, "created_at", first, ("created_at", "order_id", "line_no"))


def refresh_daily_marts(s: Sources, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        employees_from: dt.date = config.EMPLOYEE_MART_FLOOR,
                        stores_from: dt.date = config.STORE_MART_FLOOR) -> DataFrame:
    """Load and publish the three marts under ``root``; returns rows and total of each stored month.

    The sales mart gets its trailing window anew, the others their months from the
    given ones through that of ``as_of``.  Earlier months stay as they were published.
    """
    tables = (s.sales_orders, s.sales_lines, s.catalog_items, s.employees, s.sales_plans)  # lists the files of all five
    first = min(sales.window_cutoff(as_of), *(dt.datetime.combine(refresh.month_of(day), dt.time())
                                              for day in (employees_from, stores_from)))
    with stored_sold_lines(*tables[:2], F.col("created_at") >= moment(first), narrow=False) as sold:
        release = _publish_marts(s.spark, root, sold, *tables[2:], as_of, employees_from, stores_from)
    log.info("marts under %s: published as of %s", root, as_of)
    return stored_totals(s.spark, release)


def _publish_marts(spark: SparkSession, root: str, sold: DataFrame, items: DataFrame, staff: DataFrame,
                   plans: DataFrame, as_of: dt.datetime, employees_from: dt.date, stores_from: dt.date) -> list:
    cutoff, end = sales.window_cutoff(as_of), refresh.add_months(as_of.date(), 1)

    def stamped(rows: DataFrame) -> DataFrame:
        return refresh.stamp_batch(rows, as_of, as_of)

    parts = [
        _sales_months(spark, root, stamped(sales.sales_lines_mart(None, sold, items, staff, as_of)), cutoff),
        NewMonths(EMPLOYEES, stamped(monthly.employee_plan_actual(None, sold, items, staff, plans,
                                                                  employees_from, end)),
                  "month", refresh.month_of(employees_from), ("month", "store", "seller_name")),
        NewMonths(STORES, stamped(monthly.store_plan_trend(None, sold, items, plans, as_of.date(),
                                                           stores_from, end)),
                  "month_end", refresh.month_of(stores_from), ("month_end", "store"))]

    def reconcile(release: list) -> None:
        source = sales.window_revenue(None, sold, as_of).withColumn("net", F.bround("net", 2))
        stored = (releases.read_released(spark, release, SALES).where(F.col("created_at") >= moment(cutoff))
                  .withColumnRenamed("total_price", "net"))
        bad = quality.flagged_days(quality.reconcile(source, stored, "created_at", "net")).count()
        if bad:
            raise MartDiffersError(f"{bad} days of the new sales mart differ from the source; nothing was published")

    return releases.publish(spark, root, parts, reconcile)


def stored_totals(spark: SparkSession, release: list) -> DataFrame:
    """mart, month, rows and total of every month that a release holds."""
    report = None
    for mart, (date_col, amount) in REPORTED.items():
        sums = (releases.read_released(spark, release, mart).groupBy(month_start(date_col).alias("month"))
                .agg(F.count("*").alias("rows"), F.sum(amount).cast("double").alias("total"))
                .select(F.lit(mart).alias("mart"), "month", "rows", "total"))
        report = sums if report is None else report.unionByName(sums)
    return report


def daily_marts_refresh_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return refresh_daily_marts(Sources(spark, sf_dir), new_work_dir(spark, "daily-marts"))
