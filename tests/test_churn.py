"""Churn risk on the months after its date, which it never sees."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from marthouse.plans.crosssell import churn
from marthouse.plans.crosssell.purchases import valid_documents
from marthouse.sources.tables import Sources
from tests.conftest import data_root


def area(score, lost):
    """Share of pairs of a lost and a returning client in which the lost one scores higher."""
    gone, back = np.sort(score[lost]), score[~lost]
    below, upto = np.searchsorted(gone, back, "left"), np.searchsorted(gone, back, "right")
    return 1 - (below + (upto - below) / 2).mean() / len(gone)


def test_risk_ranks_and_counts_the_lost_clients(spark):
    docs = Sources(spark, os.path.join(data_root(), "sf0.1")).trade_docs
    start, end = churn.DEFAULT_AS_OF, churn.DEFAULT_AS_OF + dt.timedelta(days=churn.HORIZON_DAYS)
    days = valid_documents(docs).groupBy("client_id").agg(
        F.max(F.when(F.col("day") < F.lit(start), F.col("day"))).alias("last"),
        F.count_if((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end))).alias("back"))
    rows = churn.churn_risk(docs).join(days, "client_id").toPandas()
    assert len(rows) == days.where("last IS NOT NULL").count() and rows["risk"].between(0, 1).all()
    lost, silence = (rows["back"] == 0).to_numpy(), np.array([(start - d).days for d in rows["last"]])
    assert lost.sum() >= 200 and (~lost).sum() >= 200
    assert area(rows["risk"].to_numpy(), lost) >= area(silence, lost) - 0.02
    assert abs(rows["risk"].mean() - lost.mean()) < 0.1


def test_later_documents_have_no_influence(spark, small_dir):
    docs = Sources(spark, small_dir).trade_docs
    known = docs.where(F.col("shipped_at") < F.lit(str(churn.DEFAULT_AS_OF)).cast("timestamp_ntz"))
    both = [{r["client_id"]: round(r["risk"], 9) for r in churn.churn_risk(d).collect()} for d in (docs, known)]
    assert both[0] == both[1] and both[0]
    assert churn.churn_risk(docs.limit(0)).count() == 0
