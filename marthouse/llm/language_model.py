"""Text scored by an interpolated modified Kneser-Ney model of word pairs.

Pairs are counted in Spark as sorted hash arrays: each task sends its distinct
pairs to blocks of a grid, rows by the left word and columns by the right one, so
the pairs of a very common word spread over many tasks.  Merged blocks are stored
as array files, which the scoring tasks map into memory and search.

The end of a text is a word of its own, which also stands before the first word.
Pair counts below four have their own discount, and what is taken off goes to the
words in proportion to the number of different words they follow.
"""

from __future__ import annotations

import os
import uuid
from collections import OrderedDict
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from marthouse.llm.labels import remainder
from marthouse.llm.text import add_columns, bound_batches, distinct, in_slices, joined, word_hashes
from marthouse.session import new_work_dir

FOLDS = 10
# Words are the leading 48 bits of their hashes.
WORD_BITS, WORD_BYTES = 48, 6
END = np.uint64(1)
# Pairs that a task counts before it sends them on, and pairs of text for each block, about.
FLUSH, BLOCK_PAIRS = 1 << 21, 3 << 20
# Bytes of text looked up together; sorted lookups touch neighbouring pages.
LOOKUP = 1 << 23
# Array files that a scoring task keeps open at once.
OPEN_FILES = 256
SCORED = StructType([StructField(n, LongType()) for n in ("n_tokens", "n_known", "train_tokens")]
                    + [StructField(n, DoubleType()) for n in ("base_score", "score")])
WORD = np.dtype([("tokens", "<u8"), ("types", "<u4"), ("follow", "<u4", 3)])
COUNTS = [f"n{k}" for k in range(1, 5)]


class Model(NamedTuple):
    """Folder of the array files, bits of a grid side, totals and discounts for counts of 1, 2 and more."""

    folder: str
    bits: int
    tokens: int
    words: int
    pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    rest: float  # share of probability that the discounts leave to all words alike


def shared_path(folder: str) -> str:
    """Path of a folder that every machine has mounted."""
    parts = urlparse(folder)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"a model needs a shared folder mounted on all machines, not {folder}")
    return parts.path


def neighbours(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Left and right word of every pair, ends included, and the number of pairs of each text."""
    hashes, counts = word_hashes(texts)
    words = np.maximum(hashes >> np.uint64(64 - WORD_BITS), np.uint64(2))
    ends = np.cumsum(counts)
    return np.insert(words, ends - counts, END), np.insert(words, ends, END), counts + 1


def pair_keys(left: np.ndarray, right: np.ndarray, bits: int) -> np.ndarray:
    """Hash of each pair, led by its row and column in the grid of blocks."""
    if not bits:
        return joined(left, right)
    shift, side = np.uint64(WORD_BITS - bits), np.uint64(bits)
    block = (left >> shift << side) | (right >> shift)
    return (block << np.uint64(64 - 2 * bits)) | (joined(left, right) >> np.uint64(2 * bits))


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts the keys, and where each distinct one starts in it."""
    order = np.argsort(keys)
    keys = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else keys)


def _packed(words: np.ndarray) -> bytes:
    """Sorted words byte by byte, highest bytes last, where equal ones compress well."""
    return words.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES].T.tobytes()


def _unpacked(data: list[bytes]) -> np.ndarray:
    parts = []
    for part in data:
        words = np.zeros((len(part) // WORD_BYTES, 8), np.uint8)
        words[:, :WORD_BYTES] = np.frombuffer(part, np.uint8).reshape(WORD_BYTES, -1).T
        parts.append(words.view("<u8").ravel())
    return np.concatenate(parts).astype(np.uint64)


def _store(folder: str, name: str, *parts: np.ndarray | list[int]) -> None:
    """Write an array file in one step, so that a repeated task leaves a whole one."""
    part = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with open(part, "wb") as file:
        np.save(file, np.concatenate([np.asarray(p, np.uint64) for p in parts]))
    os.replace(part, f"{folder}/{name}.npy")


def _by_block(blocks: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Runs of equal values in a sorted array."""
    starts = np.flatnonzero(np.diff(blocks, prepend=-1))
    for low, high in zip(starts.tolist(), [*starts[1:].tolist(), len(blocks)]):
        yield int(blocks[low]), slice(low, high)


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    types = [pa.int64()] + [pa.binary()] * (len(names) - 1)
    return pa.table([pa.array([row[k] for row in rows], t) for k, t in enumerate(types)], names=names)


def _count_pairs(bits: int):
    """Distinct pairs of the texts of a task with their counts, a row for each block."""

    def flush(found: list[tuple]) -> pa.RecordBatch:
        left, right = (np.concatenate([x[k] for x in found]) for k in (0, 1))
        order, starts = _groups(pair_keys(left, right, bits))
        counts = np.diff(starts, append=len(order)).astype(np.uint32)
        left, right = left[order[starts]], right[order[starts]]
        block = ((left >> np.uint64(WORD_BITS - bits) << np.uint64(bits))
                 | (right >> np.uint64(WORD_BITS - bits))).astype(np.int64)
        rows = []
        for number, at in _by_block(block):
            by_left = np.argsort(left[at])
            rows.append((number, _packed(left[at][by_left]), _packed(right[at][by_left]),
                         counts[at][by_left].tobytes()))
        return _table(rows, ["block", "left", "right", "n"]).combine_chunks().to_batches()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for part in in_slices(batch, "text"):
                left, right, _ = neighbours(part.column("text"))
                found.append((left, right))
                size += len(left)
                if size >= FLUSH:
                    yield flush(found)
                    found, size = [], 0
        if found:
            yield flush(found)

    return run


def _merge_pairs(folder: str, bits: int):
    """Store a block of pairs; return what it adds to the statistics of its words."""

    def run(rows: pa.Table) -> pa.Table:
        block = rows["block"][0].as_py()
        left, right = _unpacked(rows["left"].to_pylist()), _unpacked(rows["right"].to_pylist())
        counts = np.frombuffer(b"".join(rows["n"].to_pylist()), np.uint32).astype(np.uint64)
        keys = pair_keys(left, right, bits)
        order, starts = _groups(keys)
        counts = np.add.reduceat(counts[order], starts)
        keys, left, right = (x[order[starts]] for x in (keys, left, right))
        once = counts == 1
        _store(folder, f"pairs-{block}", [once.sum(), (~once).sum()], keys[once], keys[~once], counts[~once])
        out = [(-1, b"", np.array([(counts == k).sum() for k in range(1, 5)]).tobytes())]
        for words, is_left in ((left, True), (right, False)):
            order, starts = _groups(words)
            added = np.zeros(len(starts), WORD)
            if is_left:
                for k in range(3):
                    added["follow"][:, k] = np.add.reduceat(
                        (np.minimum(counts, 3) == k + 1)[order].astype(np.uint32), starts)
            else:
                added["tokens"] = np.add.reduceat(counts[order], starts)
                added["types"] = np.diff(starts, append=len(order))
            words = words[order[starts]]
            for number, at in _by_block((words >> np.uint64(WORD_BITS - 2 * bits)).astype(np.int64)):
                out.append((number, _packed(words[at]),
                            added[at].view(np.uint8).reshape(-1, WORD.itemsize).T.tobytes()))
        return _table(out, ["block", "words", "stats"])

    return run


def _merge_words(folder: str):
    """Store the words of a block; return totals and how many words follow 1, 2, 3 and 4 others."""

    def run(rows: pa.Table) -> pa.Table:
        block = rows["block"][0].as_py()
        if block < 0:
            sums = np.sum([np.frombuffer(x, np.int64) for x in rows["stats"].to_pylist()], axis=0)
            totals = [0, 0, 0]
        else:
            words = _unpacked(rows["words"].to_pylist())
            stats = np.concatenate([np.frombuffer(x, np.uint8).reshape(WORD.itemsize, -1).T
                                    for x in rows["stats"].to_pylist()]).copy().view(WORD).ravel()
            order, starts = _groups(words)
            merged = np.zeros(len(starts), WORD)
            for name in WORD.names:
                merged[name] = np.add.reduceat(stats[name][order], starts, axis=0)
            _store(folder, f"words-{block}", [len(merged)], words[order[starts]], merged.view(np.uint64))
            sums = [(merged["types"] == k).sum() for k in range(1, 5)]
            totals = [merged["tokens"].sum(), len(merged), merged["types"].sum()]
        return pa.table([pa.array([int(x)], pa.int64()) for x in [block, *totals, *sums]],
                        names=["block", "tokens", "words", "pairs", *COUNTS])

    return run


def discounts(counts: np.ndarray) -> np.ndarray:
    """Discounts for counts of 1, 2 and more, from how many things were counted 1 to 4 times."""
    n = np.maximum(np.asarray(counts, np.float64), 1e-9)
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)], 0, [1, 2, 3])


def train_model(texts: DataFrame, folder: str) -> Model:
    """Count all pairs of the column ``text`` and store the model in ``folder``, which must be shared."""
    bound_batches(texts.sparkSession)
    folder = shared_path(folder)
    os.makedirs(folder, exist_ok=True)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = 0
    while size / 6 > BLOCK_PAIRS * 4**bits:
        bits += 1
    # every block gets a row without words, so that all of them are stored and a missing file is a fault
    blocks, none = texts.sparkSession.range(1 << (2 * bits)).withColumnRenamed("id", "block"), F.lit(b"")
    stats = (texts.select("text")
             .mapInArrow(_count_pairs(bits), "block long, left binary, right binary, n binary")
             .union(blocks.select("block", none, none, none))
             .groupBy("block").applyInArrow(_merge_pairs(folder, bits), "block long, words binary, stats binary")
             .union(blocks.select("block", none, none))
             .groupBy("block").applyInArrow(
                 _merge_words(folder),
                 ", ".join(f"{n} long" for n in ["block", "tokens", "words", "pairs", *COUNTS]))
             .groupBy((F.col("block") < 0).alias("of_pairs"))
             .agg(*[F.sum(n).alias(n) for n in ["tokens", "words", "pairs", *COUNTS]]).collect())
    of = {row["of_pairs"]: row for row in stats}
    words, pairs = of[False], of[True]
    if not words["words"]:
        return Model(folder, bits, 0, 0, 0, np.zeros(3), np.zeros(3), 1.0)
    by_type = discounts([words[n] for n in COUNTS])
    counts = [words["n1"], words["n2"], words["words"] - words["n1"] - words["n2"]]
    return Model(folder, bits, words["tokens"], words["words"], words["pairs"],
                 discounts([pairs[n] for n in COUNTS]), by_type,
                 float(by_type @ counts) / words["pairs"])


class Reader:
    """The stored arrays, mapped into memory when needed; those not used for longest are closed again."""

    def __init__(self, model: Model):
        self.model, self.files = model, OrderedDict()

    def _file(self, name: str) -> np.ndarray:
        if name not in self.files:
            if len(self.files) >= OPEN_FILES:
                self.files.popitem(last=False)
            self.files[name] = np.load(f"{self.model.folder}/{name}.npy", mmap_mode="r")
        self.files.move_to_end(name)
        return self.files[name]

    def _blocks(self, keys: np.ndarray, name: str, key_bits: int) -> Iterator[tuple[slice, np.ndarray]]:
        """Places of the sorted ``keys`` in each block, and the block's file."""
        shift = key_bits - 2 * self.model.bits
        blocks = (keys >> np.uint64(shift)).astype(np.int64) if shift < 64 else np.zeros(len(keys), np.int64)
        for block, at in _by_block(blocks):
            yield at, self._file(f"{name}-{block}")

    def pair_counts(self, keys: np.ndarray) -> np.ndarray:
        """How often each of the sorted pair keys was counted."""
        out = np.zeros(len(keys))
        for at, file in self._blocks(keys, "pairs", 64):
            once, more = 2 + int(file[0]), 2 + int(file[0]) + int(file[1])
            hit, _ = _found(keys[at], file[2:once])
            out[at.start + hit] = 1
            hit, place = _found(keys[at], file[once:more])
            out[at.start + hit] = file[more:][place]
        return out

    def word_stats(self, words: np.ndarray) -> np.ndarray:
        """Statistics of each of the sorted words."""
        out = np.zeros(len(words), WORD)
        for at, file in self._blocks(words, "words", WORD_BITS):
            last = 1 + int(file[0])
            hit, place = _found(words[at], file[1:last])
            out[at.start + hit] = file[last:].view(WORD)[place]
        return out


def _found(keys: np.ndarray, stored: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted keys are stored, and where."""
    if not len(stored):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(stored, keys), len(stored) - 1)
    hit = np.flatnonzero(stored[place] == keys)
    return hit, place[hit]


def _discounted(counts: np.ndarray, by: np.ndarray) -> np.ndarray:
    return np.maximum(counts - np.concatenate([[0], by])[np.minimum(counts, 3).astype(np.int64)], 0)


def score_texts(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with the log10 probability of each whole text, its end included.

    ``score`` is that of the model; ``base_score`` that of single words with 0.1
    added to each count.  A null or empty text is its end alone.
    """

    def start():
        reader = Reader(model)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            left, right, sizes = neighbours(batch.column(text))
            words = distinct(right)
            stats = reader.word_stats(words)
            total = max(model.pairs, 1)
            alone = (_discounted(stats["types"], model.word_discounts) / total
                     + model.rest / (model.words + 1))
            saved = stats["follow"] @ model.pair_discounts
            after, before = np.searchsorted(words, right), np.searchsorted(words, left)
            order, starts = _groups(keys := pair_keys(left, right, model.bits))
            seen = np.empty(len(keys))
            seen[order] = np.repeat(_discounted(reader.pair_counts(keys[order[starts]]), model.pair_discounts),
                                    np.diff(starts, append=len(order)))
            context = stats["tokens"][before].astype(np.float64)
            chance = np.where(context > 0, (seen + saved[before] * alone[after]) / np.maximum(context, 1),
                              alone[after])
            known = stats["tokens"][after]
            base = np.log10((known + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
            first = np.cumsum(sizes) - sizes
            return [pa.array(sizes), pa.array(np.add.reduceat((known > 0).astype(np.int64), first)),
                    pa.array(np.full(len(sizes), model.tokens)), pa.array(np.add.reduceat(base, first)),
                    pa.array(np.add.reduceat(np.log10(chance), first))]

        return compute

    return add_columns(docs, SCORED, text, start, LOOKUP)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document by a model of those outside fold 0 of ten."""
    docs = (spark.read.parquet(f"{folder}/documents.parquet")
            .select("doc_id", "text", (remainder("doc_id", FOLDS) == 0).alias("held_out")))
    model = train_model(docs.where(~F.col("held_out")), new_work_dir(spark, "language-model"))
    return score_texts(docs, model).drop("text")
