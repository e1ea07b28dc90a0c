"""Learned risk that a client of the software reseller buys nothing in the coming weeks.

The history before ``as_of`` is cut at earlier dates.  At each cut a client's
purchases so far are the features, and whether it bought again within the horizon
is the label, so only purchases before ``as_of`` are ever used.  Features are
counts and dates that add up before the shuffle, however large a client is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.functions.columns import moment
from marthouse.plans.crosssell.purchases import valid_documents
from marthouse.session import cut_lineage
from marthouse.sources.tables import Sources

DEFAULT_AS_OF = dt.date(2025, 10, 1)
HORIZON_DAYS = 90
# Earlier dates to learn from, one horizon apart.
CUTS = 4
RECENT_DAYS = (30, 90, 180, 365)
FEATURES = ["silence", "tenure", "purchases", "rhythm", *(f"last_{k}" for k in RECENT_DAYS)]
RIDGE = 0.001


def client_histories(docs: DataFrame, as_of: dt.date = DEFAULT_AS_OF, horizon: int = HORIZON_DAYS,
                     cuts: int = CUTS) -> DataFrame:
    """client_id, cut, features at the cut and ``lost`` (1 if nothing was bought within the horizon after it).

    The last cut is ``as_of`` itself, where ``lost`` is null.
    """
    end = moment(as_of).cast("date")
    days = valid_documents(docs).where(F.col("day") < end).select("client_id", "day").distinct()
    dated = days.select("client_id", "day", F.explode(F.array(*[
        F.date_sub(end, horizon * k) for k in range(cuts + 1)])).alias("cut"))
    before, age = F.col("day") < F.col("cut"), F.datediff("cut", "day")
    sums = (dated.groupBy("client_id", "cut")
            .agg(F.min(F.when(before, age)).alias("_silence"), F.max(F.when(before, age)).alias("_tenure"),
                 F.count_if(before).alias("_n"), F.count_if((age <= 0) & (age > -horizon)).alias("_back"),
                 *[F.log1p(F.count_if(before & (age <= k)).cast("double")).alias(f"last_{k}") for k in RECENT_DAYS])
            .where("_n > 0"))
    gap = F.when(F.col("_n") > 1, (F.col("_tenure") - F.col("_silence")) / (F.col("_n") - 1)).otherwise(F.col("_tenure"))
    return sums.select("client_id", "cut", F.log1p("_silence").alias("silence"), F.log1p("_tenure").alias("tenure"),
                       F.log1p("_n").alias("purchases"), F.log1p(F.col("_silence") / (gap + 1)).alias("rhythm"),
                       *[f"last_{k}" for k in RECENT_DAYS],
                       F.when(F.col("cut") < end, (F.col("_back") == 0).cast("double")).alias("lost"))


def churn_risk(docs: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """client_id and risk of every client that bought before ``as_of``.

    Where the past holds only lost or only returning clients their share is the
    risk, and without any past it is one half.
    """
    rows = cut_lineage(VectorAssembler(inputCols=FEATURES, outputCol="features")
                       .transform(client_histories(docs, as_of)).select("client_id", "features", "lost"))
    past, now = rows.where(F.col("lost").isNotNull()), rows.where(F.col("lost").isNull())
    share = past.agg(F.avg("lost")).first()[0]
    if share is None or share in (0.0, 1.0):
        return now.select("client_id", F.lit(0.5 if share is None else share).alias("risk"))
    model = LogisticRegression(labelCol="lost", regParam=RIDGE).fit(past)
    return model.transform(now).select("client_id", vector_to_array("probability")[1].alias("risk"))


def client_churn_risk_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return churn_risk(Sources(spark, sf_dir).trade_docs)
