"""Benchmark passages in documents, by a prefix-filtered set join of word shingles.

Each window of ten benchmark words is a set of shingles.  A document that holds
the window holds all of them, so it is enough to look for the rarest one: the
shingles are ordered by how often the corpus has them.  Where it turns up, its
place in the window says where the window would start; windows that would not fit
into the document are left out, and the others are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from marthouse.llm.text import PLAIN_WORDS, add_columns, bound_batches, distinct, in_slices, runs, word_hashes

WINDOW = 10
SHINGLE = 5
# Benchmark words that are searched for in one pass; more take several passes.
PASS_WORDS = 2_000_000
# Slots of the table that rules out most shingles at once.
SLOTS = 1 << 20


class Windows(NamedTuple):
    """Distinct benchmark windows of one length and the items they stand in."""

    words: np.ndarray  # a row of word hashes for each window
    owners: np.ndarray  # item number of each occurrence, in the order of the windows
    starts: np.ndarray  # first owner of each window, and the end


class Prefixes(NamedTuple):
    """The rarest shingle of each window, sorted, with its place in the window."""

    shingles: np.ndarray
    windows: np.ndarray
    places: np.ndarray
    filled: np.ndarray


def item_windows(items: list[np.ndarray], window: int) -> dict[int, Windows]:
    """Windows of all items by length; an item with fewer words than a window is one of its own."""
    found: dict[int, tuple[list, list]] = {}
    for number, words in enumerate(items):
        if len(words):
            size = min(window, len(words))
            rows, owners = found.setdefault(size, ([], []))
            rows.append(np.lib.stride_tricks.sliding_window_view(words, size))
            owners.append(np.full(len(words) - size + 1, number))
    out = {}
    for size, (rows, owners) in found.items():
        words, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        which = which.ravel()
        order = np.argsort(which, kind="stable")
        out[size] = Windows(words, np.concatenate(owners)[order],
                            np.searchsorted(which[order], np.arange(len(words) + 1)))
    return out


def window_shingles(words: np.ndarray, shingle: int) -> np.ndarray:
    """A row for each window: the hashes of its shingles in order."""
    size = min(shingle, words.shape[1])
    count = words.shape[1] - size + 1
    return np.stack([runs(words[:, k:k + size].ravel(), size)[::size] for k in range(count)], axis=1)


def _filled(shingles: np.ndarray) -> np.ndarray:
    filled = np.zeros(SLOTS, np.bool_)
    filled[shingles & np.uint64(SLOTS - 1)] = True
    return filled


def count_shingles(docs: DataFrame, wanted: dict[int, np.ndarray]) -> dict[int, int]:
    """How often all documents together have each wanted shingle; ``wanted`` is by length."""
    bound_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast({k: (v, _filled(v)) for k, v in wanted.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {size: np.zeros(len(v), np.int64) for size, (v, _) in sent.value.items()}
        for batch in batches:
            for part in in_slices(batch, "text"):
                words, _ = word_hashes(part.column("text"), PLAIN_WORDS)
                for size, (shingles, filled) in sent.value.items():
                    found = runs(words, size)
                    found = found[filled[found & np.uint64(SLOTS - 1)]]
                    place = np.minimum(np.searchsorted(shingles, found), len(shingles) - 1)
                    counts[size] += np.bincount(place[shingles[place] == found], minlength=len(shingles))
        for size, (shingles, _) in sent.value.items():
            seen = counts[size] > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles[seen].view(np.int64)), pa.array(counts[size][seen])], names=["shingle", "n"])

    rows = (docs.select("text").mapInArrow(run, "shingle long, n long")
            .groupBy("shingle").agg(F.sum("n").alias("n")).toPandas())
    return dict(zip(rows["shingle"].to_numpy().view(np.uint64).tolist(), rows["n"].tolist()))


def rarest_shingles(windows: Windows, shingle: int, counts: dict[int, int]) -> Prefixes:
    """Windows whose shingles all occur, by their rarest one; others cannot be in any document."""
    shingles = window_shingles(windows.words, shingle)
    often = np.array([counts.get(x, 0) for x in shingles.ravel().tolist()]).reshape(shingles.shape)
    places = often.argmin(axis=1)
    keep = np.flatnonzero(often.min(axis=1) > 0)
    rarest = shingles[keep, places[keep]]
    order = np.argsort(rarest)
    return Prefixes(rarest[order], keep[order], places[keep][order], _filled(rarest))


def find_windows(words: np.ndarray, sizes: np.ndarray, windows: Windows,
                 prefixes: Prefixes, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and window number of every occurrence in the documents of ``sizes`` words."""
    length = windows.words.shape[1]
    found = runs(words, min(shingle, length))
    at = np.flatnonzero(prefixes.filled[found & np.uint64(SLOTS - 1)])
    low = np.searchsorted(prefixes.shingles, found[at])
    many = np.searchsorted(prefixes.shingles, found[at], side="right") - low
    at, low, many = at[many > 0], low[many > 0], many[many > 0]
    entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
    start = np.repeat(at, many) - prefixes.places[entry]
    ends = np.cumsum(sizes)
    own = np.searchsorted(ends, np.repeat(at, many), side="right")
    fits = (start >= (ends - sizes)[own]) & (start + length <= ends[own])
    start, window = start[fits], prefixes.windows[entry[fits]]
    same = np.ones(len(start), np.bool_)
    for k in range(length):
        same &= words[start + k] == windows.words[window, k]
    return start[same], window[same]


def _lists(owner: np.ndarray, values: pa.Array, rows: int) -> pa.Array:
    """A list for each row from values sorted by their row."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32()), values)


def mark_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                         shingle: int = SHINGLE, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` and ``items``.

    ``hit_words`` are the places of the words, from 0, inside any occurrence of a
    benchmark window; ``items`` the ids of the items they come from, as text (a
    null id is empty).  Null texts have no words, and items without words are
    never found.  Columns of ``docs`` with these names are replaced, others stay.
    """
    items = (benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
             .where(F.col("text").isNotNull()))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // (6 * PASS_WORDS)) or 1
    taken = {c.lower() for c in docs.columns}
    hits, found = (next(name for k in range(len(taken) + 1) if (name := f"_{kind}{k}") not in taken)
                   for kind in ("hits", "items"))
    added = StructType([StructField("n_words", LongType()), StructField(hits, ArrayType(LongType())),
                        StructField(found, ArrayType(StringType()))])
    corpus = docs.select(F.col(f"`{text}`").alias("text"))
    out = docs.withColumns({"hit_words": F.array().cast("array<long>"), "items": F.array().cast("array<string>")})
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).toPandas()
        index = _index(part["text"].tolist(), corpus, window, shingle)
        out = (add_columns(out, added, text, _search(docs.sparkSession, index, part["item"].tolist(), shingle, text))
               .withColumns({"hit_words": F.array_union("hit_words", hits),
                             "items": F.array_union("items", found)}).drop(hits, found))
    return out


def _index(texts: list[str], corpus: DataFrame, window: int, shingle: int) -> list[tuple[Windows, Prefixes]]:
    words, sizes = word_hashes(pa.array(texts, pa.string()), PLAIN_WORDS)
    windows = item_windows(np.split(words, np.cumsum(sizes)[:-1]) if len(sizes) else [], window)
    wanted: dict[int, list] = {}
    for size, found in windows.items():
        wanted.setdefault(min(shingle, size), []).append(window_shingles(found.words, shingle).ravel())
    if not wanted:
        return []
    counts = count_shingles(corpus, {size: distinct(np.concatenate(x)) for size, x in wanted.items()})
    return [(found, rarest_shingles(found, shingle, counts)) for found in windows.values()]


def _search(spark: SparkSession, index: list[tuple[Windows, Prefixes]], names: list[str], shingle: int, text: str):
    sent = spark.sparkContext.broadcast((index, names))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        index, names = sent.value
        words, sizes = word_hashes(batch.column(text), PLAIN_WORDS)
        ends = np.cumsum(sizes)
        edges, found = np.zeros(len(words) + 1, np.int64), []
        for windows, prefixes in index:
            start, window = find_windows(words, sizes, windows, prefixes, shingle)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + windows.words.shape[1], -1)
            own = np.searchsorted(ends, start, side="right")
            once = np.unique(own * len(windows.words) + window)  # a window counts once in a document
            own, window = np.divmod(once, len(windows.words))
            for k, low, high in zip(own.tolist(), windows.starts[window].tolist(), windows.starts[window + 1].tolist()):
                found += [(k, names[x]) for x in windows.owners[low:high].tolist()]
        hit = np.flatnonzero(np.cumsum(edges)[:-1])
        own = np.searchsorted(ends, hit, side="right")
        found = sorted(set(found))
        return [pa.array(sizes), _lists(own, pa.array(hit - (ends - sizes)[own], pa.int64()), len(sizes)),
                _lists(np.array([k for k, _ in found], np.int64), pa.array([x for _, x in found], pa.string()),
                       len(sizes))]

    return lambda: compute


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in benchmark passages, and a digest of the items."""
    found = mark_benchmark_words(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"),
                                 spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
