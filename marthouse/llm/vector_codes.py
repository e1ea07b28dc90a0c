"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

A vector is cut into equal parts, and each part position has a codebook of its
own, learned in a few rounds of averaging.  The nearest entry is found in a
geometric near-neighbour access tree: a node compares a part with a few split
points, and knows how near to and how far from each of them the entries below
each other split point lie.  Where the best distance so far proves that no entry
of a subtree can be as near, the subtree is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marthouse.session import cut_lineage

PARTS, ENTRIES, ROUNDS = 16, 64, 2
SCALE = 256
SPLITS = 8
# Components beyond this size would overflow a squared distance.
LARGEST = 1 << 28
# Distances are square roots of exact integers; this share of them covers all rounding.
ROUNDING = 1e-12
ROWS = 4_096


class EntryTree:
    """Entries of one codebook below split points with the distance range of every subtree."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None):
        """``numbers`` are those of the entries in the codebook, in ascending order."""
        numbers = np.arange(len(entries)) if numbers is None else numbers
        chosen, gaps = [0], _squared(entries, entries[:1])
        while len(chosen) < min(SPLITS, len(entries)):  # the entry farthest from all split points so far
            rest = np.where(np.isin(np.arange(len(entries)), chosen), -1, gaps.min(axis=1))
            chosen.append(int(rest.argmax()))
            gaps = np.hstack([gaps, _squared(entries, entries[chosen[-1:]])])
        order = np.argsort(chosen)
        chosen, gaps = np.array(chosen)[order], gaps[:, order]
        self.splits, self.numbers = entries[chosen], numbers[chosen]
        rest = np.setdiff1d(np.arange(len(entries)), chosen)
        below = gaps[rest].argmin(axis=1)
        self.children = []
        for split in np.unique(below):
            members = rest[below == split]
            far = np.sqrt(gaps[members])
            self.children.append((far.min(axis=0), far.max(axis=0), EntryTree(entries[members], numbers[members])))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry of each point and its squared distance; ties go to the lower number."""
        best = np.full(len(points), np.iinfo(np.int64).max)
        number = np.full(len(points), np.iinfo(np.int64).max)
        self._visit(points, np.arange(len(points)), best, number)
        return number, best

    def _visit(self, points: np.ndarray, rows: np.ndarray, best: np.ndarray, number: np.ndarray) -> None:
        gaps = _squared(points[rows], self.splits)
        first = gaps.argmin(axis=1)  # numbers ascend, so this is the lowest of equals
        gap, own = gaps[np.arange(len(rows)), first], self.numbers[first]
        better = (gap < best[rows]) | ((gap == best[rows]) & (own < number[rows]))
        best[rows[better]], number[rows[better]] = gap[better], own[better]
        far = np.sqrt(gaps)
        for low, high, child in self.children:
            reach = np.sqrt(best[rows])[:, None]
            slack = ROUNDING * (far + reach)
            possible = ((far - reach <= high + slack) & (far + reach >= low - slack)).all(axis=1)
            if possible.any():
                child._visit(points, rows[possible], best, number)


def _squared(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    apart = points[:, None, :] - others
    return np.einsum("ijk,ijk->ij", apart, apart)


def complete_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is there and has only finite components."""
    x = F.col(column)
    return rows.where(x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))))


def whole_parts(vectors: pa.Array, parts: int = PARTS, scale: int = SCALE) -> np.ndarray:
    """floor(scale * x) of all components, as vector x part x position.

    All vectors must have one length that ``parts`` divides.
    """
    sizes = pc.unique(pc.list_value_length(vectors)).to_pylist()
    if len(sizes) > 1 or sizes[0] % parts:
        raise ValueError(f"vectors of lengths {sizes} cannot be cut into {parts} equal parts")
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if np.abs(flat).max(initial=0) > LARGEST:
        raise ValueError(f"components beyond {LARGEST // scale} are not supported")
    return flat.astype(np.int64).reshape(len(vectors), parts, sizes[0] // parts)


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, ROWS):
            yield batch.slice(low, ROWS)


def _trees(codebooks: np.ndarray) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    trees = [EntryTree(book) for book in codebooks]

    def nearest(cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = [tree.nearest(cut[:, k]) for k, tree in enumerate(trees)]
        return np.stack([n for n, _ in found], axis=1), np.stack([gap for _, gap in found], axis=1)

    return nearest


def learn_codebooks(rows: DataFrame, column: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as part x entry x position, learned from all complete vectors of ``rows``.

    They start as the parts of the vectors with the smallest vec_id (fewer
    vectors make fewer entries; null ids come last).  Each round replaces an
    entry by the mean, rounded down, of the parts nearest to it; an entry without
    any stays.
    """
    vectors = complete_vectors(rows, column).select("vec_id", F.col(column).alias("vector"))
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).toArrow()
    if not first.num_rows:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.ascontiguousarray(whole_parts(first["vector"].combine_chunks(), parts).transpose(1, 0, 2))
    for _ in range(rounds):
        books = _averaged(vectors, books)
    return books


def _averaged(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks after one round; tasks send one sum for each cell of the codebooks, not vectors."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = _trees(books)
        sums = np.zeros((parts * entries, width + 1), np.int64)  # the last column counts
        for batch in _in_blocks(batches):
            cut = whole_parts(batch.column(0), parts)
            cell = nearest(cut)[0] + np.arange(parts) * entries
            np.add.at(sums, cell.ravel(), np.concatenate([cut, np.ones_like(cut[..., :1])], axis=2)
                      .reshape(-1, width + 1))
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], names=["cell", "total"])

    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for row in (vectors.select("vector").mapInArrow(add_up, "cell long, total long")
                .groupBy("cell").agg(F.sum("total").alias("total")).collect()):
        sums[row["cell"]] = row["total"]
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[..., -1:]
    return np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), books)


def encode_vectors(rows: DataFrame, codebooks: np.ndarray, column: str = "embedding") -> DataFrame:
    """Complete rows with ``code``, two hex digits for each part, and ``error``, the squared distance to it.

    Columns of ``rows`` with these names are replaced.
    """
    kept = [f for f in rows.schema if f.name.lower() not in ("code", "error")]
    names = [f.name for f in kept] + ["code", "error"]
    parts = len(codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = _trees(codebooks)
        for batch in _in_blocks(batches):
            numbers, gaps = nearest(whole_parts(batch.column(len(kept)), parts))
            digits, size = numbers.astype(np.uint8).tobytes().hex(), 2 * parts
            codes = [digits[k:k + size] for k in range(0, len(digits), size)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(codes, pa.string()), pa.array(gaps.sum(axis=1))], names=names)

    out = StructType([*kept, StructField("code", StringType()), StructField("error", LongType())])
    return (complete_vectors(rows, column).select(*[F.col(f"`{f.name}`") for f in kept], F.col(column))
            .mapInArrow(encode, out))


def codebook_digest(codebooks: np.ndarray) -> str:
    """Checksum of all entries as decimal numbers."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def vector_codes(rows: DataFrame) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 of every complete vector.

    ``rows`` has vec_id, embedding and label.  label_error adds up the errors of
    all vectors with the same label; null labels count as one.  Repeated rows
    are coded each.
    """
    rows = rows.select("vec_id", "embedding", "label")
    books = learn_codebooks(rows)
    coded = cut_lineage(encode_vectors(rows, books).drop("embedding"))
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings."""
    return vector_codes(spark.read.parquet(f"{folder}/embeddings.parquet"))
