"""Exact search for the vectors with the highest inner product.

The index keeps the components of a block of vectors in segments of like impact, the
largest first: as postings (vector and value by component) where few are filled, else
as a matrix.  A query adds up the segments one after another, so every vector has a
score so far and, from the length of what is left of it, a bound on the rest.  The
search stops as soon as the bounds prove that no more than a few vectors can still be
among the best; those are scored again exactly.  The best of the blocks searched so
far raise the mark for the next one.

Each task holds a bounded number of blocks and reads the queries past them.  Vectors
are stored once, queries once for each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BEST = 5
SCALE = 256
# Vectors in a block of the index, and the most blocks that a task holds.
BLOCK_ROWS, TASK_BLOCKS = 4_096, 64
# Queries that search a block together.
QUERY_ROWS = 256
# Segments hold impacts from these shares of the largest one on.
SEGMENTS = (0.5, 0.3, 0.18, 0.1, 0.0)
# A segment goes together with the next one while this share of the length is left after it: its bound proves nothing.
OPEN_SHARE = 0.25
# From this share of filled entries on, a segment is multiplied as a matrix.
DENSE_SHARE = 0.05


class Segment:
    """The components of a block of vectors whose size is in [``low``, ``high``), without zeros."""

    def __init__(self, vectors: np.ndarray, low: float, high: float):
        self.vectors, self.low, self.high = vectors, low, high
        filled = np.count_nonzero(self._held())
        self.postings = None if filled > DENSE_SHARE * vectors.size else list(self)

    def _held(self) -> np.ndarray:
        size = np.abs(self.vectors.astype(np.float32))
        return (size >= self.low) & (size < self.high) & (size > 0)

    def __iter__(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Component, vectors that have it and their values."""
        component, vector = np.nonzero(self._held().T)
        value = self.vectors[vector, component].astype(np.float32)
        bounds = np.searchsorted(component, np.arange(self.vectors.shape[1] + 1))
        for c, (low, high) in enumerate(zip(bounds, bounds[1:])):
            if low < high:
                yield c, vector[low:high], value[low:high]

    def add_to(self, scores: np.ndarray, asked: np.ndarray) -> None:
        if self.postings is None:
            scores += np.where(self._held(), self.vectors, 0).astype(np.float32) @ asked
            return
        for component, vector, value in self.postings:
            scores[vector] += value[:, None] * asked[component]


class ImpactIndex:
    """Segments of a block of integer vectors by falling impact, with the length of what follows each segment."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        size = np.abs(vectors.astype(np.float32))
        self.length = np.linalg.norm(vectors.astype(np.float64), axis=1)
        self.segments, self.rest, high = [], [], np.inf
        for share in SEGMENTS:
            low = share * size.max(initial=0)
            rest = np.linalg.norm(np.where(size < low, vectors, 0).astype(np.float64), axis=1)
            if share and np.median(rest) > OPEN_SHARE * np.median(self.length):
                continue
            self.segments.append(Segment(vectors, low, high))
            self.rest.append(rest)
            high = low

    def search(self, queries: np.ndarray, best: int, own: np.ndarray | None = None,
               least: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Query and vector number of all that may be among the ``best`` of a query.

        ``own`` pairs are left out.  ``least`` is a score for each query that the best
        are known to reach; without it the vectors of this block set the mark.
        """
        length = np.linalg.norm(queries.astype(np.float64), axis=1).astype(np.float32)
        # most that single precision can be off, for each unit of the query's length
        rounding = (queries.shape[1] + 8) * 2.0 ** -23 * self.length
        asked = np.ascontiguousarray(queries.T, np.float32)
        open_ = np.arange(len(queries))
        own = None if own is None else own.T
        mark = None if least is None else np.nextafter(least.astype(np.float32), np.float32(-np.inf))
        scores = np.zeros((len(self.vectors), len(queries)), np.float32)  # columns are the open queries
        place = max(0, len(self.vectors) - best)
        found = []
        for segment, rest in zip(self.segments, self.rest):
            segment.add_to(scores, asked)
            slack = np.multiply.outer((rest + rounding).astype(np.float32), length[open_])
            if least is None:
                lower = scores - slack
                if own is not None:
                    lower[own] = -np.inf
                mark = np.partition(lower, place, axis=0)[place]
            slack += scores
            possible = slack >= mark
            if own is not None:
                possible &= ~own
            proven = possible.sum(axis=0) <= max(4 * best, len(self.vectors) // 64)
            if rest is self.rest[-1]:
                proven[:] = True
            possible &= proven
            vector, query = np.divmod(np.flatnonzero(possible), len(open_))
            found.append((open_[query], vector))
            if proven.all():
                break
            if proven.any():
                open_, scores, asked, mark = open_[~proven], scores[:, ~proven], asked[:, ~proven], mark[~proven]
                own = None if own is None else own[:, ~proven]
        return tuple(np.concatenate([x[k] for x in found]) for k in (0, 1))


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` (id, vector) as blocks: ids and one matrix of up to ``size`` rows, of integers of ``width`` bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, size):
                part = batch.slice(low, size)
                flat = part.column(1).flatten().to_numpy(zero_copy_only=False)
                ends = flat.min(initial=0), flat.max(initial=0)
                width = next(w for w in (2, 4, 8) if np.iinfo(f"i{w}").min <= ends[0] and ends[1] <= np.iinfo(f"i{w}").max)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
                     pa.array([flat.astype(f"<i{width}").tobytes()], pa.binary()), pa.array([width], pa.int32())],
                    names=["ids", "vectors", "width"])

    return rows.mapInArrow(run, "ids array<long>, vectors binary, width int")


def numbered_blocks(vectors: DataFrame, parts: int) -> DataFrame:
    """Blocks of the index; ``part`` is the partition of a block, so that blocks spread evenly over the tasks."""
    return _blocks(vectors.repartition(parts), BLOCK_ROWS).withColumn(
        "part", F.pmod(F.spark_partition_id(), F.lit(parts)))


def index_parts(rows: int, cores: int) -> int:
    """Parts of the index: one for each core as far as there are blocks, more where a task would hold too many."""
    blocks = max(1, -(-rows // BLOCK_ROWS))
    return max(min(blocks, cores), -(-blocks // TASK_BLOCKS))


class BestRows:
    """The best vectors of a group of queries over the blocks searched so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, best: int):
        self.ids, self.queries, self.best = ids, queries, best
        self.query, self.vec_id, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def search(self, ids: np.ndarray, index: ImpactIndex) -> None:
        full = len(self.query) == self.best * len(self.ids)
        query, vector = (index.search(self.queries, self.best, least=self.score[self.best - 1::self.best]) if full else
                         index.search(self.queries, self.best, self.ids[:, None] == ids))
        other = self.ids[query] != ids[vector]
        query, vector = query[other], vector[other]
        score = np.einsum("ij,ij->i", self.queries[query].astype(np.int64), index.vectors[vector].astype(np.int64))
        query, vec_id, score = (np.concatenate(x) for x in (
            (self.query, query), (self.vec_id, ids[vector]), (self.score, score)))
        order = np.lexsort((vec_id, -score, query))
        query = query[order]
        top = np.arange(len(query)) - np.searchsorted(query, query) < self.best
        self.query, self.vec_id, self.score = query[top], vec_id[order][top], score[order][top]


def nearest_vectors(vectors: DataFrame, queries: Column, best: int = BEST) -> DataFrame:
    """query_id, rank, vec_id, score: for each row that ``queries`` selects, the best other rows.

    ``vectors`` has vec_id and vector, an array of longs; all must have one
    length.  Equal scores go to the smaller vec_id.  Rows with the vec_id of the
    query are its own and left out; repeated rows of other ids count each, and a
    repeated query row is answered once.
    """
    parts = index_parts(vectors.count(), vectors.sparkSession.sparkContext.defaultParallelism)
    asked = _blocks(vectors.where(queries).dropDuplicates(["vec_id"]), QUERY_ROWS).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    # each task gets the blocks of its part first and then all queries, one after another
    rows = (numbered_blocks(vectors, parts).withColumn("asks", F.lit(False))
            .unionByName(asked.withColumn("asks", F.lit(True)))
            .repartitionById(parts, F.col("part")).sortWithinPartitions("part", "asks"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, index = None, []
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].as_py() for name in ("ids", "vectors", "width", "part", "asks")}
                ids = np.array(row["ids"], np.int64)
                data = np.frombuffer(row["vectors"], f"<i{row['width']}").reshape(len(ids), -1)
                if row["part"] != part:
                    part, index = row["part"], []
                if not row["asks"]:
                    index.append((ids, ImpactIndex(data)))
                    continue
                found = BestRows(ids, data, best)
                for block in index:
                    found.search(*block)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[found.query]), pa.array(found.vec_id), pa.array(found.score)],
                    names=["query_id", "vec_id", "score"])

    return (rows.mapInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"))
            .where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score"))


def whole_vectors(rows: DataFrame, column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """vec_id and vector: floor(scale * x) of each component; incomplete vectors are left out."""
    x = F.col(column)
    complete = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return (rows.where(complete & F.col("vec_id").isNotNull())
            .select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector")))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five best other embeddings of every fiftieth one."""
    return nearest_vectors(whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")),
                           F.col("vec_id") % 50 == 0)
