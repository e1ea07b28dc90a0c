"""Near-duplicate documents by SimHash fingerprints compared at anchor points.

Anchors are the code words of a covering code: no fingerprint is further than the
covering radius from its nearest anchor.  Two fingerprints within the distance
have a point halfway between them, so both lie within the covering radius plus
half the distance of the anchor nearest to that point.  A fingerprint is copied
to each such anchor, and only fingerprints at the same anchor are compared.

The code is three perfect binary Golay codes side by side (23 + 23 + 18 bits,
radius 3 each, 2^36 anchors), which puts a fingerprint at about 16 anchors
whatever the size of the corpus.  Where a family of copies crowds an anchor, its
members move on to the finest code, in which every point is an anchor: there two
fingerprints that share an anchor are linked without a comparison, and an anchor
holds 65 different ones at most.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marthouse.llm.text import SPACED_WORDS, add_columns, utf8
from marthouse.operators.components import component_labels
from marthouse.session import cut_lineage

SHINGLE_WORDS = 3
DISTANCE = 2
SEED = 42

# Bits of every byte value, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
# Generator polynomial of the binary Golay code of length 23.
_GOLAY, _LENGTH = 0b101011100011, 23


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text, of which A-Z are lower case and words stand between blanks.

    A text with fewer words than a shingle is one shingle; without words it is zero.
    """
    words = text.split()
    if not words:
        return 0
    spaced = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(spaced[a:b], SEED) for a, b in
                          zip(starts[:len(words) - last].tolist(), ends[last:].tolist())),
                         np.dtype("<u8"), len(words) - last)
    values = hashes.view(np.uint8).reshape(-1, 8) + np.arange(8) * 256
    votes = np.bincount(values.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(votes.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """``docs`` with the SimHash of each whole text as signed ``fingerprint``; null counts as empty."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        data, at = utf8(batch.column(text))
        data = data.translate(SPACED_WORDS)
        found = [simhash(data[a:b], shingle_words) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
        return [pa.array(np.array(found, np.uint64).view(np.int64))]

    return add_columns(docs, StructType([StructField("fingerprint", LongType())]), text, lambda: compute)


def _remainders() -> np.ndarray:
    """Remainder of each power of x up to the code length, divided by the generator."""
    out, value = [], 1
    for _ in range(_LENGTH):
        out.append(value)
        value <<= 1
        value ^= _GOLAY * (value >> 11)
    return np.array(out)


def _nearest() -> np.ndarray:
    """Number of the nearest code word of every 23-bit value: its leading 12 bits."""
    values = np.arange(1 << _LENGTH, dtype=np.int32)
    rest, powers = np.zeros(1 << _LENGTH, np.int16), _remainders()
    error = np.zeros(1 << 11, np.int32)
    for k in range(_LENGTH):
        rest[1 << k:2 << k] = rest[:1 << k] ^ powers[k]
    for weight in (1, 2, 3):
        for at in combinations(range(_LENGTH), weight):
            error[np.bitwise_xor.reduce(powers[list(at)])] = sum(1 << k for k in at)
    return ((values ^ error[rest]) >> 11).astype(np.int16)


def points_near(fingerprints: np.ndarray, distance: int) -> np.ndarray:
    """A row for each fingerprint: itself and all points within half the distance."""
    masks = [sum(1 << k for k in at) for n in range(distance // 2 + 1) for at in combinations(range(64), n)]
    return fingerprints[:, None] ^ np.array(masks, np.uint64)


def anchors_near(fingerprints: np.ndarray, distance: int, nearest: np.ndarray) -> np.ndarray:
    """A row for each fingerprint: the nearest anchor of each point within half the distance."""
    points, low = points_near(fingerprints, distance), np.uint64((1 << _LENGTH) - 1)
    out = np.zeros(points.shape, np.int64)
    for k in range(3):
        out |= nearest[(points >> np.uint64(_LENGTH * k)) & low].astype(np.int64) << (12 * k)
    return out


def _placed(prints: DataFrame, distance: int, finest: bool) -> DataFrame:
    """anchor, fingerprint: once for each anchor that a fingerprint is copied to."""

    def run(batches):
        nearest = None if finest else _nearest()
        for batch in batches:
            for low in range(0, batch.num_rows, 4096):
                own = batch.column(0).slice(low, 4096).to_numpy(zero_copy_only=False)
                points = own.view(np.uint64)
                at = (points_near(points, distance).view(np.int64) if finest
                      else anchors_near(points, distance, nearest))
                at = np.sort(at, axis=1)
                first = np.ones(at.shape, np.bool_)
                first[:, 1:] = at[:, 1:] != at[:, :-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at[first]), pa.array(np.repeat(own, first.sum(axis=1)))],
                    names=["anchor", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(run, "anchor long, fingerprint long")


def fingerprint_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """u, v: links that connect all fingerprints within ``distance`` bits, directly or over others.

    ``prints`` has distinct fingerprints.  The distance must be even, so that
    there is a point halfway.
    """
    if distance % 2:
        raise ValueError("the distance must be an even number of bits")
    placed = _placed(prints, distance, finest=False)
    anchors = cut_lineage(placed.groupBy("anchor")
                          .agg(F.count(F.lit(1)).alias("n"), F.min("fingerprint").alias("u"),
                               F.max("fingerprint").alias("v"))
                          .where("n > 1"))
    pairs = anchors.where((F.col("n") == 2) & (F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= distance))
    crowded = (placed.join(anchors.where("n > 2").select("anchor"), "anchor", "left_semi")
               .select("fingerprint").distinct())
    families = (_placed(crowded, distance, finest=True).groupBy("anchor")
                .agg(F.sort_array(F.collect_set("fingerprint")).alias("near")).where(F.size("near") > 1)
                .select(F.col("near")[0].alias("u"), F.explode(F.slice("near", 2, 1 << 30)).alias("v")))
    return pairs.select("u", "v").unionByName(families).distinct()


def duplicate_groups(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """fingerprint, family: the smallest connected fingerprint, for each distinct one of ``prints``."""
    distinct = cut_lineage(prints.select("fingerprint").distinct())
    return (component_labels(distinct.withColumnRenamed("fingerprint", "node"),
                             fingerprint_links(distinct, distance))
            .select(F.col("node").alias("fingerprint"), F.col("label").alias("family")))


def _as_hex(fingerprint: str) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    distance: int = DISTANCE) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row.

    component_id is the smallest doc_id that links lead to; null ids count only
    where a group has no other.  Null and empty texts have fingerprint zero and
    are linked like any other.
    """
    prints = cut_lineage(add_fingerprints(docs.select("doc_id", "text"), shingle_words)
                         .select("doc_id", "fingerprint"))
    groups = cut_lineage(duplicate_groups(prints, distance))
    smallest = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(groups, "fingerprint")
                .groupBy("family").agg(F.min("first").alias("component_id")))
    return (prints.join(groups.join(smallest, "family"), "fingerprint")
            .select("doc_id", _as_hex("fingerprint").alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         distance: int = DISTANCE) -> DataFrame:
    """One row of each group of near duplicates: that of the smallest doc_id, null ids last."""
    text_hash = F.xxhash64("text")
    prints = cut_lineage(add_fingerprints(docs.select("doc_id", "text", text_hash.alias("text_hash")),
                                          shingle_words).select("doc_id", "text_hash", "fingerprint"))
    row = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    kept = (prints.groupBy("fingerprint").agg(F.min(row).alias("row"))
            .join(duplicate_groups(prints, distance), "fingerprint")
            .groupBy("family").agg(F.min("row").alias("row"))
            .select(F.xxhash64("row.doc_id").alias("_id_hash"), F.col("row.text_hash").alias("_text_hash")))
    keys = ["_id_hash", "_text_hash"]
    return (docs.withColumns({"_id_hash": F.xxhash64("doc_id"), "_text_hash": text_hash})
            .join(kept, keys, "left_semi").dropDuplicates(keys).drop(*keys))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
