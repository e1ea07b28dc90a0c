"""The software items that a client of the reseller is most likely to buy next.

Candidates for a client are the best-selling items that it lacks and those that
clients with the same items bought more often than by chance.  How much each sign
counts is learned: the candidates of earlier dates are labelled by whether the client
bought them within the horizon, and a logistic regression weighs the signs.

A client holds each item once, so its rows stay within the size of the catalog
however many documents it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marthouse import config
from marthouse.functions.columns import moment, plain_name
from marthouse.plans.crosssell.purchases import valid_documents
from marthouse.session import cut_lineage
from marthouse.sources.tables import Sources

DEFAULT_AS_OF = dt.date(2025, 10, 1)
HORIZON_DAYS = 90
# Earlier dates to learn from, one horizon apart.
CUTS = 2
LIST_LENGTH = 5
# Items followed from each item that a client has.
COMPANIONS = 20
# Buyers added to both sides of a ratio, so that rare pairs prove little.
PRIOR_BUYERS = 5.0
FEATURES = ["popularity", "momentum", "affinity"]
RIDGE = 0.001


def live_codes(items: DataFrame, root: int = config.SOFTWARE_ROOT) -> DataFrame:
    """Distinct plain codes of the live items under ``root``."""
    live = (F.col("root_id") == root) & (F.col("deleted") == 0) & F.col("is_folder").isNull()
    return items.where(live & F.col("item_code").isNotNull()).select(plain_name("item_code").alias("item_code")).distinct()


def first_purchases(docs: DataFrame, codes: DataFrame, as_of: dt.date) -> DataFrame:
    """client_id, item_code and the day of the first purchase, of those before ``as_of``."""
    return (valid_documents(docs).where(F.col("day") < moment(as_of).cast("date"))
            .select("client_id", "day", F.explode("lines").alias("line"))
            .select("client_id", "day", plain_name("line.item_code").alias("item_code"))
            .groupBy("client_id", "item_code").agg(F.min("day").alias("day"))
            .join(codes, "item_code", "left_semi"))


def ranked_codes(held: DataFrame, codes: DataFrame, cut: dt.date, clients: int) -> DataFrame:
    """Every code with its buyers, its place by them, and the logarithms of its share of all and of recent buyers."""
    recent = F.col("day") >= F.date_sub(moment(cut).cast("date"), HORIZON_DAYS)
    sold = held.groupBy("item_code").agg(F.count("*").alias("buyers"), F.count_if(recent).alias("lately"))
    buyers, lately = (F.coalesce(c, F.lit(0)) for c in ("buyers", "lately"))
    return codes.join(sold, "item_code", "left").select(
        "item_code", buyers.alias("buyers"),
        F.row_number().over(Window.orderBy(buyers.desc(), "item_code")).alias("place"),  # one row for each item
        F.log((buyers + 1) / (clients + 1)).alias("popularity"), F.log((lately + 1) / (clients + 1)).alias("momentum"))


def companions(held: DataFrame, ranked: DataFrame, clients: int) -> DataFrame:
    """For each item_code the ``other`` codes that its buyers have more often than by chance, with the log ratio."""
    pairs = (held.select("client_id", "item_code")
             .join(held.select("client_id", F.col("item_code").alias("other")), "client_id")
             .where("item_code != other").groupBy("item_code", "other").agg(F.count("*").alias("both")))
    sizes = ranked.select("item_code", "buyers")
    chance = F.col("buyers") * F.col("other_buyers") / clients
    ratio = F.log((F.col("both") + PRIOR_BUYERS) / (chance + PRIOR_BUYERS))
    best = Window.partitionBy("item_code").orderBy(F.col("affinity").desc(), "other")
    return (pairs.join(sizes, "item_code")
            .join(sizes.select(F.col("item_code").alias("other"), F.col("buyers").alias("other_buyers")), "other")
            .select("item_code", "other", ratio.alias("affinity")).where("affinity > 0")
            .withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= COMPANIONS).drop("_n"))


def candidates(bought: DataFrame, codes: DataFrame, cut: dt.date) -> DataFrame:
    """Codes that each client might buy next at ``cut``, with their place by sales and the features.

    A client that has n items gets the n + LIST_LENGTH best sellers, so that enough
    are left once its own are taken out.
    """
    held = bought.where(F.col("day") < moment(cut).cast("date"))
    clients = held.agg(F.count_distinct("client_id")).first()[0]
    ranked = cut_lineage(ranked_codes(held, codes, cut, clients))
    reach = held.groupBy("client_id").agg((F.count("*") + LIST_LENGTH).cast("int").alias("reach"))
    popular = (reach.select("client_id", F.explode(F.sequence(F.lit(1), "reach")).alias("place"))
               .join(ranked, "place").select("client_id", "item_code", F.lit(0.0).alias("affinity")))
    near = (held.join(companions(held, ranked, clients), "item_code")
            .select("client_id", F.col("other").alias("item_code"), "affinity"))
    return (popular.unionByName(near).groupBy("client_id", "item_code").agg(F.sum("affinity").alias("affinity"))
            .join(held, ["client_id", "item_code"], "left_anti")
            .join(ranked, "item_code").select("client_id", "item_code", "place", *FEATURES))


def recommend_items(docs: DataFrame, items: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                    root: int = config.SOFTWARE_ROOT) -> DataFrame:
    """client_id, rank and item_code: the likeliest new items of every client that bought before ``as_of``.

    Clients that lack fewer than LIST_LENGTH items get those.  Where no earlier
    candidate was bought, or every one was, the best sellers come first.
    """
    codes = cut_lineage(live_codes(items, root))
    bought = cut_lineage(first_purchases(docs, codes, as_of))
    features = VectorAssembler(inputCols=FEATURES, outputCol="features")
    now = features.transform(candidates(bought, codes, as_of))
    past = None
    for k in range(1, CUTS + 1):
        cut = as_of - dt.timedelta(days=HORIZON_DAYS * k)
        day, start = F.col("day"), moment(cut).cast("date")
        later = bought.where((day >= start) & (day < F.date_add(start, HORIZON_DAYS)))
        rows = (candidates(bought, codes, cut).join(later, ["client_id", "item_code"], "left")
                .select(*FEATURES, F.col("day").isNotNull().cast("double").alias("label")))
        past = rows if past is None else past.unionByName(rows)
    examples = cut_lineage(features.transform(past).select("features", "label"))
    if examples.agg(F.count_distinct("label")).first()[0] == 2:
        model = LogisticRegression(regParam=RIDGE).fit(examples)
        scored = model.transform(now).withColumn("chance", vector_to_array("probability")[1])
    else:
        scored = now.withColumn("chance", F.lit(0.0))
    order = Window.partitionBy("client_id").orderBy(F.col("chance").desc(), "place")
    return (scored.select("client_id", F.row_number().over(order).alias("rank"), "item_code")
            .where(F.col("rank") <= LIST_LENGTH))


def client_item_recommendations_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = Sources(spark, sf_dir)
    return recommend_items(s.trade_docs, s.catalog_items)
