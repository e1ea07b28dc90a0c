"""Token totals by source, language and tokenizer version, kept up to date by changes.

A change is signed: a new document counts +1, a deleted one -1, and a revised one
both, once with its old and once with its new count.  Each batch of changes is
stored as its sums by group under its own name.  A batch that is committed again is
stored beside its earlier sums, and only the last commit of each batch counts.  The
totals are the sums over all batches.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marthouse.llm.labels import remainder
from marthouse.llm.packing import ENCODED, encoder
from marthouse.llm.text import add_columns
from marthouse.session import cut_lineage, new_work_dir
from marthouse.streaming.storage import path_exists

GROUP = ["source", "lang", "tokenizer"]
STORED = "source string, lang string, tokenizer string, documents long, tokens long, commit string, batch string"


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with ``tokens`` of each whole text and the name of the tokenizer; null texts have none."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(encoder(tokenizer).encode(batch.column(text))[1].astype(np.int64))]

    version = os.path.splitext(os.path.basename(tokenizer))[0]
    return (add_columns(docs, StructType([StructField("tokens", LongType())]), text, lambda: compute, ENCODED)
            .withColumn("tokenizer", F.lit(version)))


def signed_changes(inserted: DataFrame | None = None, deleted: DataFrame | None = None,
                   revised: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Signed rows of counted documents; ``revised`` has the old rows and the new ones."""
    old, new = revised or (None, None)
    parts = [rows.select(*GROUP, "tokens", F.lit(sign).alias("sign"))
             for rows, sign in ((inserted, 1), (deleted, -1), (old, -1), (new, 1)) if rows is not None]
    return reduce(DataFrame.unionByName, parts)


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    """Sums of all commits; the names of later commits of a batch are greater."""
    return spark.read.schema(STORED).parquet(folder).withColumn("commit", F.coalesce("commit", F.lit("")))


def commit_batch(folder: str, batch: str, changes: DataFrame) -> None:
    """Store the sums of a batch; they replace those of earlier commits of the same name, even if there are none."""
    spark = changes.sparkSession
    last = None
    if path_exists(spark, folder):
        last = _stored(spark, folder).where(F.col("batch") == batch).agg(F.max("commit")).first()[0]
    number = int(last.split("-")[0]) + 1 if last else 1
    sums = changes.groupBy(*GROUP).agg(F.sum("sign").alias("documents"),
                                       F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
    # a row of zeros stands for the commit where no sums do
    mark = spark.range(1).select(*[F.lit(None).cast("string").alias(n) for n in GROUP],
                                 *[F.lit(0).cast("long").alias(n) for n in ("documents", "tokens")])
    (sums.unionByName(mark)
     .withColumns({"commit": F.lit(f"{number:09d}-{uuid.uuid4().hex}"), "batch": F.lit(batch)}).coalesce(1)
     .write.mode("append").partitionBy("batch").parquet(folder))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """source, lang, tokenizer, documents and tokens over all batches; groups without documents are gone."""
    stored = _stored(spark, folder)
    last = stored.groupBy("batch").agg(F.max("commit").alias("commit"))
    return (stored.join(last, ["batch", "commit"]).groupBy(*GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0 OR tokens != 0"))


def document_batches(docs: DataFrame, tokenizer: str) -> list[tuple[str, DataFrame]]:
    """Names and changes of batches that end at ``docs`` (doc_id, source, lang, text), in order of commit.

    A tenth of the documents arrives as drafts, the first half of the text without
    a language, and another tenth arrives twice.  The corrections revise the
    drafts and delete the second copies; they are delivered twice.
    """
    draft = (docs.where(remainder("doc_id", 10) == 0)
             .withColumns({"lang": F.lit(None).cast("string"),
                           "text": F.left("text", (F.length("text") / 2).cast("int"))}))
    versions = docs.withColumn("is_draft", F.lit(False)).unionByName(draft.withColumn("is_draft", F.lit(True)))
    counted = cut_lineage(count_tokens(versions, tokenizer).drop("text"))
    drafts, whole = counted.where("is_draft"), counted.where("NOT is_draft")
    revised, copies = (whole.where(remainder("doc_id", 10) == k) for k in (0, 1))
    corrections = signed_changes(deleted=copies, revised=(drafts, revised))
    return [("arrivals", signed_changes(inserted=drafts.unionByName(whole.where(remainder("doc_id", 10) != 0)))),
            ("copies", signed_changes(inserted=copies)),
            ("corrections", corrections), ("corrections", corrections)]


def document_token_totals(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Totals of all documents after they came into a new rollup in batches, with revisions and deletes.

    ``tokenizers`` is the folder of the tokenizer file; the environment variable
    TOKENIZER_DIR names it otherwise.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "lang", "text")
    rollup = new_work_dir(spark, "token-rollup")
    for batch, changes in document_batches(docs, path):
        commit_batch(rollup, batch, changes)
    return token_totals(spark, rollup)
