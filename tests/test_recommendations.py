"""Recommended items against the purchases that followed, which they never see."""

import datetime as dt
import os

from pyspark.sql import functions as F

from marthouse.plans.crosssell import recommendations as rec
from marthouse.sources.tables import Sources
from tests.conftest import data_root


def test_lists_hold_the_next_purchases_as_often_as_best_sellers(spark):
    s = Sources(spark, os.path.join(data_root(), "sf0.1"))
    lists = {}
    for r in rec.recommend_items(s.trade_docs, s.catalog_items).orderBy("client_id", "rank").collect():
        lists.setdefault(r["client_id"], []).append((r["rank"], r["item_code"]))
    start, end = rec.DEFAULT_AS_OF, rec.DEFAULT_AS_OF + dt.timedelta(days=rec.HORIZON_DAYS)
    held, later, buyers = {}, {}, {}
    for r in rec.first_purchases(s.trade_docs, rec.live_codes(s.catalog_items), end).collect():
        (held if r["day"] < start else later).setdefault(r["client_id"], set()).add(r["item_code"])
        buyers[r["item_code"]] = buyers.get(r["item_code"], 0) + (r["day"] < start)
    assert lists.keys() == held.keys()
    for client, codes in lists.items():
        assert [n for n, _ in codes] == [1, 2, 3, 4, 5] and len({c for _, c in codes} - held[client]) == 5
    best = sorted(buyers, key=lambda c: (-buyers[c], c))
    buying = held.keys() & later.keys()
    hits = sum(bool({c for _, c in lists[x]} & later[x]) for x in buying)
    plain = sum(bool(set([c for c in best if c not in held[x]][:5]) & later[x]) for x in buying)
    print(hits, plain, len(buying))
    assert len(buying) >= 200 and hits >= plain - 0.02 * len(buying)


def test_odd_rows_later_documents_and_short_catalogs(spark, odd_dir):
    s = Sources(spark, odd_dir)
    known = s.trade_docs.where(F.col("shipped_at") < F.lit(str(rec.DEFAULT_AS_OF)).cast("timestamp_ntz"))
    both = [sorted(map(tuple, rec.recommend_items(d, s.catalog_items).collect())) for d in (s.trade_docs, known)]
    assert both[0] == both[1] and both[0]
    assert rec.recommend_items(s.trade_docs.limit(0), s.catalog_items).count() == 0
    few = s.catalog_items.where(F.lower(F.trim("item_code")).startswith("tariff_"))
    rows = rec.recommend_items(s.trade_docs, few).collect()
    assert rows and max(r["rank"] for r in rows) <= 2
