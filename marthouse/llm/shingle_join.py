"""Similarity join of documents by the Jaccard index of their word shingles.

All shingles have one global order: first those of a single document, then all
others by hash.  The order is cut into fragments.  A fragment knows only its own
part of each document, counts how much of it two documents share, and the sum
over the fragments decides about the pair.

Shingles of a single document are part of no overlap, so they only count.  That
leaves few documents, as most have more of them than similar ones may.  Two
similar documents share one of their first shingles in the global order.  The
documents behind such a shingle are compared with a central one of them; only
pairs that this leaves in different groups are compared themselves, so a large
group of near copies does not become all of its pairs.

64-bit hashes stand for words, shingles and whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marthouse.llm.text import add_columns, bound_batches, distinct, mix, runs, word_hashes
from marthouse.operators.components import component_labels
from marthouse.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 80  # percent
FRAGMENTS = 8
# Shingles that one task compares at once.
PART_SHINGLES = 1 << 22


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text in ascending order, and how many each text has.

    A text with fewer words is one shingle; without words it has none.
    """
    hashes, counts = word_hashes(texts)
    starts = np.cumsum(counts) - counts
    sizes = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    ends = np.cumsum(sizes)
    found = np.empty(int(sizes.sum()), np.uint64)
    for length in range(1, words):
        short = np.flatnonzero(counts == length)
        found[ends[short] - 1] = runs(hashes, length)[starts[short]]
    full = runs(hashes, words)
    new = np.ones(len(found), np.bool_)
    for k in np.flatnonzero(counts >= words):
        own = found[ends[k] - sizes[k]:ends[k]]
        own[:] = full[starts[k]:starts[k] + sizes[k]]
        own.sort()
        new[ends[k] - sizes[k] + 1:ends[k]] = own[1:] != own[:-1]
    total = np.concatenate([[0], np.cumsum(new)])
    return found[new], total[ends] - total[ends - sizes]


def set_keys(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A number for each set, equal for equal sets."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)))])
    ends = np.cumsum(sizes)
    return mix(total[ends] - total[ends - sizes]).view(np.int64)


def add_set_keys(docs: DataFrame, words: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """``docs`` with ``n_shingles`` and ``set_key`` of each whole text."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        shingles, sizes = shingle_sets(batch.column(text), words)
        return [pa.array(sizes), pa.array(set_keys(shingles, sizes))]

    added = StructType([StructField("n_shingles", LongType()), StructField("set_key", LongType())])
    return add_columns(docs, added, text, lambda: compute)


def _packed(part: np.ndarray, shingles: np.ndarray, keys: np.ndarray, sizes: np.ndarray,
            known: bool) -> Iterator[pa.RecordBatch]:
    """One row for each part: its shingles, and the key, size and number of shingles of their sets in turn."""
    order = np.argsort(part, kind="stable")
    part, shingles, keys, sizes = part[order], shingles[order], keys[order], sizes[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    rows = {"part": [], "known": [], "shingles": [], "sets": []}
    for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        first = low + np.flatnonzero(np.append(True, keys[low + 1:high] != keys[low:high - 1]))
        sets = np.stack([keys[first], sizes[first], np.diff(np.append(first, high))])
        for name, value in zip(rows, (int(part[low]), known, shingles[low:high].tobytes(), sets.tobytes())):
            rows[name].append(value)
    yield pa.RecordBatch.from_arrays(
        [pa.array(rows["part"], pa.int32()), pa.array(rows["known"], pa.bool_()),
         pa.array(rows["shingles"], pa.binary()), pa.array(rows["sets"], pa.binary())], names=list(rows))


PACKED = "part int, known boolean, shingles binary, sets binary"


def _unpacked(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle, key of its set and size of that set."""
    shingles = [np.frombuffer(x.as_py(), np.uint64) for x in rows["shingles"]]
    sets = [np.frombuffer(x.as_py(), np.int64).reshape(3, -1) for x in rows["sets"]]
    if not shingles:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    sets = np.concatenate(sets, axis=1)
    return np.concatenate(shingles), np.repeat(sets[0], sets[2]), np.repeat(sets[1], sets[2])


def shared_shingles(docs: DataFrame, parts: int, words: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """The shingles found in more than one set, packed by set into ``parts`` parts.

    A task passes each set on once, and of the sets that share a shingle within a
    batch no more than two need to show it to other tasks, so neither many
    copies nor a very common shingle gather in one place.
    """
    bound_batches(docs.sparkSession)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            shingles, sizes = shingle_sets(batch.column(0), words)
            keys = set_keys(shingles, sizes)
            fresh = np.zeros(len(keys), np.bool_)
            fresh[np.unique(keys, return_index=True)[1]] = True
            fresh &= ~np.isin(keys, seen)
            seen = distinct(np.concatenate([seen, keys[fresh]]))
            shingles, sizes, keys = shingles[np.repeat(fresh, sizes)], sizes[fresh], keys[fresh]
            keys, sizes = np.repeat(keys, sizes), np.repeat(sizes, sizes)
            order = np.argsort(shingles, kind="stable")
            third = np.zeros(len(order), np.bool_)
            third[order[2:]] = shingles[order[2:]] == shingles[order[:-2]]
            for known in (False, True):
                own = third == known
                if own.any():
                    part = _part(keys if known else shingles, parts)
                    yield from _packed(part[own], shingles[own], keys[own], sizes[own], known)

    def judge(rows: pa.Table) -> pa.Table:
        known = rows["known"]
        shingles, keys, sizes = _unpacked(rows.filter(pc.invert(known)))
        order = np.lexsort((keys, shingles))
        shingles, keys, sizes = shingles[order], keys[order], sizes[order]
        same = shingles[1:] == shingles[:-1]
        once = np.append(True, ~same | (keys[1:] != keys[:-1]))[:len(order)]  # a set may come from several tasks
        shingles, keys, sizes = shingles[once], keys[once], sizes[once]
        same = shingles[1:] == shingles[:-1]
        shared = (np.append(False, same) | np.append(same, False))[:len(shingles)]
        more = _unpacked(rows.filter(known))
        shingles, keys, sizes = (np.concatenate([x[shared], y]) for x, y in zip((shingles, keys, sizes), more))
        order = np.argsort(keys, kind="stable")
        shingles, keys, sizes = shingles[order], keys[order], sizes[order]
        return pa.Table.from_batches(_packed(_part(keys, parts), shingles, keys, sizes, True))

    return (docs.select(text).mapInArrow(spread, PACKED)
            .groupBy("part").applyInArrow(judge, PACKED))


def _part(values: np.ndarray, parts: int) -> np.ndarray:
    return ((mix(values.view(np.uint64)) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


SEGMENTS = ("set_key long, size long, single long, fragment int, before long, held long, marks long, "
            "shingles array<long>")


def fragment_segments(shared: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The part of each set in every fragment, for sets that can have a similar one.

    ``single`` counts the shingles of no other set and ``before`` those of
    earlier fragments; ``marks`` has a bit for each value of a small hash, set
    where an odd number of shingles has that value.
    """

    def cut(rows: pa.Table) -> pa.Table:
        shingles, keys, sizes = _unpacked(rows)
        order = np.lexsort((shingles, keys))
        shingles, keys, sizes = shingles[order], keys[order], sizes[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (shingles[1:] != shingles[:-1]))[:len(order)]
        shingles, keys, sizes = shingles[new], keys[new], sizes[new]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        own = np.diff(np.append(first, len(keys)))
        possible = np.repeat(100 * own >= similarity * sizes[first], own)
        first, own = np.repeat(first, own)[possible], np.repeat(own, own)[possible]
        place = np.flatnonzero(possible) - first
        shingles, keys, sizes = shingles[possible], keys[possible], sizes[possible]
        fragment = (shingles // np.uint64(-(-(1 << 64) // FRAGMENTS))).astype(np.int32)
        at = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (fragment[1:] != fragment[:-1]))[:len(keys)])
        bits = np.uint64(1) << (mix(shingles) & np.uint64(63))
        marks = np.bitwise_xor.reduceat(bits, at) if len(at) else bits
        ends = np.append(at, len(keys))
        return pa.Table.from_arrays(
            [pa.array(x) for x in (keys[at], sizes[at], (sizes - own)[at], fragment[at], place[at], np.diff(ends),
                                   marks.view(np.int64))]
            + [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(shingles.view(np.int64)))],
            names=["set_key", "size", "single", "fragment", "before", "held", "marks", "shingles"])

    return shared.groupBy("part").applyInArrow(cut, SEGMENTS)


def _enough(overlap: Column, one: Column, other: Column, similarity: int) -> Column:
    """Whether sets of these sizes are similar with this overlap."""
    return (100 + similarity) * overlap >= similarity * (one + other)


def similar_pairs(pairs: DataFrame, segments: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The pairs (u, v) of distinct sets that are similar, by the sum of their overlaps in all fragments.

    The marks bound each overlap from above, so most pairs go without a look at their shingles.
    """

    def summed(pairs: DataFrame, column: str, overlap: Column) -> DataFrame:
        own = segments.select("set_key", "fragment", "size", "held", column)
        one = own.select(F.col("set_key").alias("u"), "fragment", F.struct("size", "held", column).alias("a"))
        other = own.select(F.col("set_key").alias("v"), "fragment", F.struct("size", "held", column).alias("b"))
        return (pairs.join(one, "u").join(other, ["v", "fragment"]).groupBy("u", "v")
                .agg(F.sum(overlap).alias("overlap"), F.first("a.size").alias("one"), F.first("b.size").alias("other"))
                .where(_enough(F.col("overlap"), F.col("one"), F.col("other"), similarity)).select("u", "v"))

    apart = F.bit_count(F.col("a.marks").bitwiseXOR(F.col("b.marks")))
    most = F.least("a.held", "b.held", F.floor((F.col("a.held") + F.col("b.held") - apart) / 2))
    return summed(summed(pairs, "marks", most), "shingles", F.size(F.array_intersect("a.shingles", "b.shingles")))


def first_shingles(segments: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """set_key, size, share of single shingles, shingle and its place in the global order.

    These are the first shingles of each set; a set that lacks them all has too few of the others to be similar.
    """
    least = F.ceil(similarity * F.col("size") / F.lit(100))
    here = (F.col("size") - least + 1 - F.col("single") - F.col("before")).cast("int")
    return (segments.where(here > 0)
            .select("set_key", "size", (F.col("single") / F.col("size")).alias("alone"),
                    (F.col("single") + F.col("before")).alias("_before"),
                    F.posexplode(F.slice("shingles", F.lit(1), here)).alias("_place", "shingle"))
            .withColumn("place", F.col("_before") + F.col("_place")).drop("_before", "_place"))


def rarest_shingles(segments: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """set_key, label, size, shingle and its place, for the first shingles when those of the fewest sets come first.

    Only the sets of ``segments`` count.  A passage of many sets comes last in
    this order, so it seldom brings two of them together.
    """
    own = segments.select("set_key", "label", "size", "single", F.explode("shingles").alias("shingle"))
    shared = own.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rank = F.row_number().over(Window.partitionBy("set_key").orderBy(F.col("n").asc_nulls_first(), "shingle"))
    return (own.join(shared, "shingle", "left")
            .withColumn("place", F.col("single") + rank - 1)
            .where((F.col("place") <= F.col("size") - F.ceil(similarity * F.col("size") / F.lit(100))) & (F.col("n") > 1))
            .select("set_key", "label", "size", "shingle", "place"))


def set_groups(segments: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """set_key and label, equal for sets that links between similar sets connect."""
    firsts = first_shingles(segments, similarity)
    centre = F.min(F.struct("alone", "set_key", "size")).alias("centre")
    centres = firsts.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), centre).where("n > 1")
    pairs = (firsts.join(centres, "shingle").where(F.col("set_key") != F.col("centre.set_key"))
             .where(100 * F.least("size", "centre.size") >= similarity * F.greatest("size", "centre.size"))
             .select(F.col("set_key").alias("u"), F.col("centre.set_key").alias("v")).distinct())
    nodes = segments.select(F.col("set_key").alias("node")).distinct()
    labels = cut_lineage(component_labels(nodes, similar_pairs(pairs, segments, similarity)))

    # what is left: sets with a common first shingle in different groups
    placed = firsts.select("set_key", "shingle").join(labels.withColumnRenamed("node", "set_key"), "set_key")
    mixed = (placed.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"))
             .where("low < high").select("shingle"))
    left = cut_lineage(placed.join(mixed, "shingle").select("set_key", "label").distinct())
    rarest = cut_lineage(rarest_shingles(segments.join(left, "set_key"), similarity))
    a, b = rarest.alias("a"), rarest.alias("b")
    most = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    rest = (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.set_key") < F.col("b.set_key"))
                   & (F.col("a.label") != F.col("b.label"))
                   & _enough(most, F.col("a.size"), F.col("b.size"), similarity))
            .select(F.col("a.set_key").alias("u"), F.col("b.set_key").alias("v")).distinct())
    ends = [labels.select(F.col("node").alias(end), F.col("label").alias(f"of_{end}")) for end in ("u", "v")]
    joined = (similar_pairs(rest, segments, similarity).join(ends[0], "u").join(ends[1], "v")
              .select(F.col("of_u").alias("u"), F.col("of_v").alias("v")))
    groups = component_labels(labels.select(F.col("label").alias("node")), joined)
    return (labels.join(groups.select(F.col("node").alias("label"), F.col("label").alias("group")), "label")
            .select(F.col("node").alias("set_key"), F.col("group").alias("label")))


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links between similar documents lead
    to, its own included; null ids count only where a group has no other.  A
    document without words has no shingles and no links.
    """
    sets = cut_lineage(add_set_keys(docs.select("doc_id", "text"), words).select("doc_id", "n_shingles", "set_key"))
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    segments = cut_lineage(fragment_segments(shared_shingles(docs, 1 + total // PART_SHINGLES, words), similarity))
    firsts = (sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"))
              .join(set_groups(segments, similarity), "set_key", "left")
              .select("set_key", "first", F.coalesce("label", "set_key").alias("label")))
    smallest = firsts.groupBy("label").agg(F.min("first").alias("smallest"))
    return (sets.join(firsts.join(smallest, "label").select("set_key", "smallest"), "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id")))


def document_similarity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar documents."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
