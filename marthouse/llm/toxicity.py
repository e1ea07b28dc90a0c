"""Toxic text: logistic regression over hashed word n-grams and skip-grams, learned online.

The learner is FTRL-proximal: each weight has its own learning rate, and the L1
term keeps most weights at exactly zero, so the model that every task gets is a
short list of features.  The labelled sample is dealt into shards; each shard
learns on its own and the weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from marthouse.llm.labels import remainder, training_labels
from marthouse.llm.text import PLAIN_WORDS, add_columns, bound_batches, distinct, joined, word_hashes

BITS = 20
BIAS = 1 << BITS  # feature that every text has
FOLDS = 5
SCORED = StructType([StructField("score", DoubleType()), StructField("predicted", IntegerType())])


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hashed feature of every word, word pair and pair with one word between."""
    words, counts = word_hashes(texts, PLAIN_WORDS)
    text = np.repeat(np.arange(len(counts)), counts)
    found, owner = [words], [text]
    for gap in (1, 2):
        same = np.flatnonzero(text[gap:] == text[:-gap])
        found.append(joined(words[same] + np.uint64(gap), words[same + gap]))
        owner.append(text[same])
    return np.concatenate(owner), np.concatenate(found) >> np.uint64(64 - BITS)


class Ftrl:
    """Weights of a logistic regression with binary features."""

    def __init__(self, size: int, alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0,
                 l2: float = 0.1):
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        rate = (self.beta + np.sqrt(n)) / self.alpha + self.l2
        return np.where(np.abs(z) > self.l1, (np.sign(z) * self.l1 - z) / rate, 0.0)

    def learn(self, at: np.ndarray, label: int) -> None:
        """One row: the numbers of its features, each once."""
        w = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        n = self.n[at]
        self.z[at] += error - (np.sqrt(n + error * error) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + error * error


def learn_weights(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = 40_000,
                  shard_rows: int = 10_000, passes: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """Features with a weight other than zero, and the weights; the last feature is the bias.

    Learns from at most ``most`` labelled documents outside fold 0, in shards of
    about ``shard_rows``.
    """
    bound_batches(docs.sparkSession)
    known = training_labels(labels, label, FOLDS, most)
    shards = -(-known.count() // shard_rows) or 1
    rows = (docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(known), "doc_id")
            .withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards))))

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                found = np.append(distinct(features(row.column("text"))[1]), np.uint64(BIAS)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(row.column(n) for n in ("shard", "doc_id", "label")), pa.array([found], pa.list_(pa.int32()))],
                    names=["shard", "doc_id", "label", "features"])

    def learn(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id").combine_chunks()  # the same order on every run
        label, lists = rows["label"].to_numpy(), rows["features"].combine_chunks()
        found, at = lists.values.to_numpy(), lists.offsets.to_numpy()
        model, order = Ftrl(BIAS + 1), np.random.default_rng(7)
        for _ in range(passes):
            for k in order.permutation(len(label)):
                model.learn(found[at[k]:at[k + 1]], label[k])
        weights = model.weights()
        at = np.flatnonzero(weights)
        return pa.table([pa.array(at), pa.array(weights[at] / shards)], names=["feature", "weight"])

    found = (rows.mapInArrow(shorten, "shard long, doc_id long, label int, features array<int>")
             .groupBy("shard").applyInArrow(learn, "feature long, weight double")
             .groupBy("feature").agg(F.sum("weight").alias("weight")).orderBy("feature").toPandas())
    return found["feature"].to_numpy(), found["weight"].to_numpy()


def score_toxicity(docs: DataFrame, weights: tuple[np.ndarray, np.ndarray],
                   text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5).

    Whole texts are scored.  Null and empty texts, and those in which no feature
    has a weight, get the score of the bias alone.
    """
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def start():
        at, values = sent.value
        table = np.zeros(BIAS + 1)
        table[at] = values

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            texts = batch.column(text)
            owner, found = features(texts)
            hits = table[found] != 0
            # a feature counts once in a text
            once = distinct((owner[hits].astype(np.uint64) << np.uint64(BITS)) | found[hits])
            total = np.bincount((once >> np.uint64(BITS)).astype(np.int64),
                                table[once & np.uint64(BIAS - 1)], len(texts)) + table[-1]
            score = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
            return [pa.array(score), pa.array((score >= 0.5).astype(np.int32))]

        return compute

    return add_columns(docs, SCORED, text, start)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model of the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    weights = learn_weights(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return (score_toxicity(docs.select("doc_id", "text"), weights)
            .select("doc_id", (remainder("doc_id", FOLDS) == 0).alias("held_out"), "score", "predicted"))
