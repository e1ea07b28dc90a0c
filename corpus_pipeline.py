"""Raw documents to packed training sequences, one written table after another.

Toxic documents go, one of each group of near duplicates stays, documents with
benchmark passages go, secrets are cut out of the texts, and what is left is
packed.  Each stage reads the table that the one before has written, so a stage
that fails is repeated alone and no plan grows over several stages.

Documents have doc_id, text and n_chars; further columns of any name pass through
unchanged up to the packing.  Null and empty texts are near duplicates of each
other, so one of them stays.  Of several rows with one id and text one stays, and
of near duplicates the one with the smallest id, null ids last.  No documents
make no sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.llm import credentials, decontamination, near_duplicates, packing, toxicity
from marthouse.session import new_work_dir


def _sealed(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all but the used columns in one, where no name can clash with those of a stage."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(0), *rest).alias("sealed_row"))


def _unsealed(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    return rows.select(*[F.col(c) if c in used else F.col("sealed_row").getField(c).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    weights = toxicity.learn_weights(docs.select("doc_id", "text"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = toxicity.score_toxicity(_sealed(docs, "doc_id", "text"), weights)
    return _unsealed(scored.where("predicted = 0"), docs, "doc_id", "text")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _unsealed(near_duplicates.drop_near_duplicates(_sealed(docs, "doc_id", "text")), docs, "doc_id", "text")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    marked = decontamination.mark_benchmark_words(_sealed(docs, "doc_id", "text"),
                                                  spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _unsealed(marked.where(F.size("hit_words") == 0), docs, "doc_id", "text")


def cut_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    used = ("doc_id", "text", "n_chars")
    cut = credentials.remove_secrets(_sealed(docs, *used), credentials.learn_formats(docs.select("doc_id", "text")))
    return _unsealed(cut, docs, *used)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_copies),
          ("benchmark passages", drop_benchmark_passages), ("secrets", cut_secrets), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the documents in ``sf_dir``."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
