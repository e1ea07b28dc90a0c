"""Cash flows by category, daily account balances and the balance/flow check.

Movements are fact-sized; the article chart and the list of accounts are
dimensions.  Flows are aggregated straight from the movements (partial
aggregation map-side, one shuffle on day, org and category).  Balances come
from sparse snapshots: each snapshot value holds until the next snapshot, so
the dense calendar is produced by exploding each snapshot's validity range
rather than by sorting a dense grid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marthouse import config
from marthouse.functions.columns import moment
from marthouse.sources.tables import Sources


def unique_movements(movements: DataFrame) -> DataFrame:
    """One row per movement id (the export repeats rows)."""
    return movements.dropDuplicates(["movement_id"])


def movement_category(movements: DataFrame, articles: DataFrame,
                      chart: str = config.CASH_CHART) -> DataFrame:
    """Movements with a ``category``: the internal-transfer article itself, else the
    root of their article in the cash chart, else ``unknown``."""
    roots = (articles.where(F.col("chart") == chart)
             .select("article_id", F.col("root_name").alias("_root")))
    return (movements.join(roots, "article_id", "left")
            .withColumn("category",
                        F.when(F.col("article") == config.INTERNAL_TRANSFER,
                               F.lit(config.INTERNAL_TRANSFER))
                        .when(F.col("_root").isNotNull(), F.col("_root"))
                        .otherwise(F.lit(config.UNKNOWN_CATEGORY)))
            .drop("_root"))


def _flow_sums(categorised: DataFrame) -> DataFrame:
    amount = F.col("amount").cast("double")
    inflow = F.sum(F.when(F.col("is_inflow"), amount))
    outflow = F.sum(F.when(~F.col("is_inflow"), amount))
    return (categorised.where(F.col("is_inflow").isNotNull() & F.col("amount").isNotNull())
            .groupBy(F.to_date("moved_at").alias("day"), "org", "category")
            .agg(F.coalesce(inflow, F.lit(0.0)).alias("inflow"),
                 F.coalesce(outflow, F.lit(0.0)).alias("outflow"))
            .withColumn("net", F.col("inflow") - F.col("outflow")))


def cash_flow_classification(movements: DataFrame, articles: DataFrame) -> DataFrame:
    """Inflow, outflow and net per day, org and category (existing groups only)."""
    flows = _flow_sums(movement_category(unique_movements(movements), articles))
    return flows.select("day", "org", "category", "inflow", "outflow", "net")


def merged_account(col: str = "account", deposit: str = "is_deposit") -> Column:
    """The account a balance is kept under: every deposit of an org becomes one account."""
    return F.when(F.col(deposit), F.lit(config.DEPOSITS_ACCOUNT)).otherwise(F.col(col))


def calendar_end(movements: DataFrame, balances: DataFrame) -> dt.date:
    """The last day seen in either table (default end of the calendar)."""
    last = (movements.select(F.max(F.to_date("moved_at")).alias("d"))
            .unionByName(balances.select(F.max(F.to_date("snapshot_at")).alias("d")))
            .agg(F.max("d")).first()[0])
    return last or config.CASH_START


def account_daily_balances(balances: DataFrame, movements: DataFrame,
                           start: dt.date = config.CASH_START,
                           end: dt.date | None = None) -> DataFrame:
    """Opening and closing balance of every (merged) account for every day start..end.

    Closing is the summed snapshot of the latest snapshot day between start and
    the day (0 before the first); opening is the previous day's closing (0 on
    start).  Each snapshot day holds its value until the next one, so rows are
    produced by exploding those ranges: no dense sort, no per-day self-join.
    """
    end = end or calendar_end(movements, balances)
    first, last = moment(start).cast("date"), moment(end).cast("date")
    accounts = (balances.select("org", merged_account().alias("account"))
                .unionByName(movements.select("org", merged_account().alias("account")))
                .distinct())
    snaps = (balances.withColumn("day", F.to_date("snapshot_at"))
             .where(F.col("day").between(first, last))
             .groupBy("org", merged_account().alias("account"), "day")
             .agg(F.sum("balance").cast("double").alias("value")))
    # a zero value from the start day, overridden by a snapshot taken on it
    seed = accounts.select("org", "account", first.alias("day"), F.lit(0.0).alias("value"),
                           F.lit(1).alias("_seed"))
    points = (snaps.withColumn("_seed", F.lit(0)).unionByName(seed)
              .withColumn("_rank", F.row_number().over(
                  Window.partitionBy("org", "account", "day").orderBy("_seed")))
              .where(F.col("_rank") == 1))
    w = Window.partitionBy("org", "account").orderBy("day")
    spans = (points
             .withColumn("_until", F.coalesce(F.date_sub(F.lead("day").over(w), 1), last))
             .withColumn("_before", F.coalesce(F.lag("value").over(w), F.lit(0.0))))
    days = spans.select("org", "account", "value", "_before", "day",
                        F.explode(F.sequence("day", "_until")).alias("_d"))
    return days.select(
        F.col("_d").alias("day"), "org", "account",
        F.when(F.col("_d") == F.col("day"), F.col("_before")).otherwise(F.col("value"))
        .alias("opening"),
        F.col("value").alias("closing"))


def cash_flow_and_balances(movements: DataFrame, balances: DataFrame, articles: DataFrame,
                           start: dt.date = config.CASH_START,
                           end: dt.date | None = None) -> DataFrame:
    """Dense daily cash statement per org: inflow, outflow and net per category and
    type for every day, plus the org's opening and closing balances.

    The grid is days start..end × orgs × categories × flow types.  Categories
    are those of all movements; they come from the bounded article chart, so the
    list is aggregated into one array row and attached to each org (a one-row
    side), and the days are generated per row with ``sequence``.  Finally
    categories containing a configured fragment are relabelled operating
    without being merged.
    """
    end = end or calendar_end(movements, balances)
    first, last = moment(start).cast("date"), moment(end).cast("date")
    categorised = movement_category(unique_movements(movements), articles)
    flows = (_flow_sums(categorised.where(F.to_date("moved_at").between(first, last)))
             .select("day", "org", "category",
                     F.stack(F.lit(3), F.lit(config.FLOW_INFLOW), "inflow",
                             F.lit(config.FLOW_OUTFLOW), "outflow",
                             F.lit(config.FLOW_NET), "net").alias("flow_type", "amount")))
    orgs = (movements.select("org").unionByName(balances.select("org")).distinct())
    categories = categorised.agg(F.sort_array(F.collect_set("category")).alias("_cats"))
    types = F.array(*[F.lit(t) for t in (config.FLOW_INFLOW, config.FLOW_OUTFLOW,
                                         config.FLOW_NET)])
    grid = (orgs.crossJoin(categories)
            .select("org", F.explode("_cats").alias("category"))
            .select("org", "category", F.explode(types).alias("flow_type"))
            .select("org", "category", "flow_type",
                    F.explode(F.sequence(first, last)).alias("day")))
    dense = (grid.join(flows, ["day", "org", "category", "flow_type"], "left")
             .select("day", "category", "org", "flow_type",
                     F.coalesce("amount", F.lit(0.0)).alias("amount")))
    per_org = (account_daily_balances(balances, movements, start, end)
               .groupBy("day", "org")
               .agg(F.sum("opening").alias("opening"), F.sum("closing").alias("closing")))
    balance_rows = per_org.select(
        "day",
        F.stack(F.lit(2), F.lit(config.BALANCE_OPENING), "opening",
                F.lit(config.BALANCE_CLOSING), "closing").alias("category", "amount"),
        "org", F.lit(config.BALANCE_FLOW_TYPE).alias("flow_type"))
    both = dense.unionByName(balance_rows.select("day", "category", "org", "flow_type", "amount"))
    relabel = None
    for fragment in config.OPERATING_FRAGMENTS:
        hit = F.col("category").contains(fragment)
        relabel = hit if relabel is None else relabel | hit
    return both.withColumn("category", F.when(relabel, F.lit(config.OPERATING))
                           .otherwise(F.col("category")))


def cash_balance_flow_mismatch(balances: DataFrame, movements: DataFrame) -> DataFrame:
    """Consecutive snapshots of an account whose balance change differs from the
    net of the movements between them.

    Snapshots are deduplicated and ordered by time (then balance), so two
    different balances at one instant form a pair with an empty interval.
    Each movement is assigned to the snapshot interval ``(previous, current]``
    that contains it through an equi-join on (org, account, day) with the days
    each interval covers; a busy account is therefore spread over its days
    instead of being sorted in one task, and the flow per interval is summed
    map-side before the pairs are compared.
    """
    snaps = balances.select("org", "account", "snapshot_at", "balance").distinct()
    w = Window.partitionBy("org", "account").orderBy("snapshot_at", "balance")
    pairs = (snaps.withColumn("_prev_at", F.lag("snapshot_at").over(w))
             .withColumn("_prev_balance", F.lag("balance").over(w))
             .where(F.col("_prev_at").isNotNull()))
    times = snaps.select("org", "account", "snapshot_at").distinct()
    tw = Window.partitionBy("org", "account").orderBy("snapshot_at")
    intervals = (times.withColumn("_from", F.lag("snapshot_at").over(tw))
                 .where(F.col("_from").isNotNull())
                 .select("org", "account", "_from", F.col("snapshot_at").alias("_to")))
    interval_days = intervals.select(
        "org", "account", "_from", "_to",
        F.explode(F.sequence(F.to_date("_from"), F.to_date("_to"))).alias("_day"))
    signed = (unique_movements(movements)
              .where(F.col("is_inflow").isNotNull() & F.col("amount").isNotNull())
              .select("org", "account", "moved_at", F.to_date("moved_at").alias("_day"),
                      F.when(F.col("is_inflow"), F.col("amount"))
                      .otherwise(-F.col("amount")).alias("_signed")))
    flow = (signed.join(interval_days, ["org", "account", "_day"])
            .where((F.col("moved_at") > F.col("_from")) & (F.col("moved_at") <= F.col("_to")))
            .groupBy("org", "account", "_from", "_to")
            .agg(F.sum("_signed").alias("_flow")))
    checked = (pairs.join(flow, (pairs.org == flow.org) & (pairs.account == flow.account)
                          & (pairs._prev_at == flow._from) & (pairs.snapshot_at == flow._to),
                          "left")
               .select(pairs.org, pairs.account, pairs._prev_at, pairs.snapshot_at,
                       pairs.balance, pairs._prev_balance,
                       F.when(pairs._prev_at == pairs.snapshot_at, F.lit(0))
                       .otherwise(F.coalesce(flow._flow, F.lit(0))).alias("_expected")))
    diff = F.col("balance") - F.col("_prev_balance") - F.col("_expected")
    return (checked.where(diff != 0)
            .select("org", "account",
                    F.col("_prev_at").cast("timestamp_ntz").alias("gap_start"),
                    F.col("snapshot_at").cast("timestamp_ntz").alias("gap_end"),
                    F.col("_expected").cast("double").alias("expected"),
                    diff.cast("double").alias("diff")))


def cash_flow_classification_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = Sources(spark, sf_dir)
    return cash_flow_classification(src.cash_movements, src.fin_articles)


def account_daily_balances_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = Sources(spark, sf_dir)
    return account_daily_balances(src.cash_balances, src.cash_movements)


def cash_flow_and_balances_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = Sources(spark, sf_dir)
    return cash_flow_and_balances(src.cash_movements, src.cash_balances, src.fin_articles)


def cash_balance_flow_mismatch_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = Sources(spark, sf_dir)
    return cash_balance_flow_mismatch(src.cash_balances, src.cash_movements)
