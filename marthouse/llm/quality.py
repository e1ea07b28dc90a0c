"""Text quality by vote of the nearest labelled documents in a latent-semantic space.

A document is described by its hashed byte trigrams, which hold word parts,
capitals, punctuation and layout, and by how often a word repeats at once.
Singular vectors of a labelled sample reduce this to a few dimensions.  Every
document is compared with every labelled vector, in blocks, and the most similar
ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from marthouse.llm.labels import remainder, training_labels
from marthouse.llm.text import add_columns, bound_batches, in_slices, utf8, word_hashes

BITS = 12
FOLDS = 5
# A document counts as good from this share of good votes.
GOOD_FROM = 0.3
SCORED = StructType([StructField("score", DoubleType()), StructField("predicted", IntegerType())])


class Voters(NamedTuple):
    """Weights of the terms, projection to the latent space, labelled unit vectors and their labels."""

    idf: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_counts(texts: pa.Array) -> np.ndarray:
    """A row for each text: logarithms of its trigram counts, then its share of repeated words."""
    data, offsets = utf8(texts)
    sizes = np.diff(offsets)
    data = np.frombuffer(data, np.uint8).astype(np.uint32)
    gram = (data[:-2] << np.uint32(16)) + (data[1:-1] << np.uint32(8)) + data[2:]
    gram = (gram * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    same = owner[2:] == owner[:-2]
    counts = np.bincount((owner[2:][same] << BITS) + gram[same].astype(np.int64),
                         minlength=len(sizes) << BITS).reshape(len(sizes), 1 << BITS)
    words, n = word_hashes(texts)
    owner = np.repeat(np.arange(len(n)), n)[1:]
    again = (words[1:] == words[:-1]) & (owner == np.repeat(np.arange(len(n)), n)[:-1])
    repeats = np.bincount(owner[again], minlength=len(n)) / np.maximum(n, 1)
    return np.column_stack([np.log1p(counts), repeats]).astype(np.float32)


def _weighted(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    terms = terms.copy()
    terms[:, :-1] *= idf
    terms[:, :-1] /= np.maximum(np.linalg.norm(terms[:, :-1], axis=1, keepdims=True), 1e-9)
    terms[:, -1] = np.sqrt(terms[:, -1])
    return terms


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fit_voters(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 4_000,
               dimensions: int = 64) -> Voters:
    """Latent space and labelled vectors of at most ``most`` labelled documents outside fold 0."""
    bound_batches(docs.sparkSession)
    known = training_labels(labels, label, FOLDS, most)
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch, "text"):
                terms = term_counts(part.column("text")).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [part.column("label"), pa.array([row.tobytes() for row in terms], pa.binary())],
                    names=["label", "terms"])

    sample = rows.mapInArrow(count, "label int, terms binary").toPandas().sort_values(["terms", "label"])
    if sample.empty:
        return Voters(np.ones(1 << BITS, np.float32), np.zeros(((1 << BITS) + 1, 1), np.float32),
                      np.zeros((1, 1), np.float32), np.zeros(1))
    terms = np.stack([np.frombuffer(x, np.float16) for x in sample["terms"]]).astype(np.float32)
    idf = np.log((len(terms) + 1) / ((terms[:, :-1] > 0).sum(axis=0) + 1)) + 1e-3
    terms = _weighted(terms, idf)
    # leading singular vectors by subspace iteration
    basis = np.random.default_rng(7).standard_normal((terms.shape[1], dimensions + 16))
    for _ in range(8):
        basis, _ = np.linalg.qr(terms.T @ (terms @ basis))
    _, strength, axes = np.linalg.svd(terms @ basis, full_matrices=False)
    projection = basis @ axes[:dimensions].T / np.sqrt(np.maximum(strength[:dimensions], 1e-6))
    return Voters(idf.astype(np.float32), projection.astype(np.float32),
                  _unit(terms @ projection).astype(np.float32), sample["label"].to_numpy(np.float64))


def score_quality(docs: DataFrame, voters: Voters, neighbours: int = 15,
                  text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the weighted share of good votes, and ``predicted``.

    Null and empty texts, and any text without a similar labelled one, get the
    share of good documents in the labelled sample.
    """
    sent = docs.sparkSession.sparkContext.broadcast(voters)

    def start():
        idf, projection, vectors, labels = sent.value
        k = min(neighbours, len(labels))

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            own = _unit(_weighted(term_counts(batch.column(text)), idf) @ projection)
            cosine = own @ vectors.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = np.take_along_axis(cosine, near, 1).clip(0).astype(np.float64) ** 4
            total = weight.sum(axis=1)
            score = np.where(total > 0, (weight * labels[near]).sum(axis=1)
                             / np.maximum(total, 1e-300), labels.mean()).clip(0, 1)
            return [pa.array(score), pa.array((score >= GOOD_FROM).astype(np.int32))]

        return compute

    return add_columns(docs, SCORED, text, start)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by vote of the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    voters = fit_voters(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return (score_quality(docs.select("doc_id", "text"), voters)
            .select("doc_id", (remainder("doc_id", FOLDS) == 0).alias("held_out"), "score", "predicted"))
