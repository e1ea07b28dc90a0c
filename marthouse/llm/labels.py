"""Labelled documents for training: one label for each document, held-out documents set apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: str | Column, folds: int) -> Column:
    """Fold of a document from the checksum of its id as text; a null id counts as empty text."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def training_labels(labels: DataFrame, label: str, folds: int, most: int) -> DataFrame:
    """doc_id and label of at most ``most`` documents outside fold 0.

    Where a document has several labels the highest counts; null ids and labels
    are left out.  Beyond ``most`` rows the sample is the same on every run: it
    takes the lowest hashes of the ids.  Its size has a bound, so it may be
    broadcast.
    """
    return (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()
                         & (remainder("doc_id", folds) != 0))
            .groupBy("doc_id").agg(F.max(F.col(label)).cast("int").alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
