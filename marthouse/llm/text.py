"""Columns of text as arrays: words as 64-bit hashes, and row-wise functions over Arrow batches.

A batch of texts is read as one run of UTF-8 bytes, so words are found and
hashed with a few array operations instead of one Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Bytes of text handled at once; a longer text is still read whole, in blocks of this size.
BLOCK = 1 << 18

# Rows with whole texts that go to a Python worker at once, at most; Spark's default
# of 10,000 would hold tens of MB in the JVM and in the worker for each task.
BATCH_ROWS = 2_500
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_SPACE = b" \t\n\r\x0b\x0c"
# Translation tables: A-Z become a-z and every byte between words becomes a blank.
SPACED_WORDS = _LOWER.translate(bytes.maketrans(_SPACE, b" " * len(_SPACE)))
CASED_WORDS = bytes.maketrans(_SPACE, b" " * len(_SPACE))  # the same words in their own case
_MARKS = bytes(b for b in range(128) if not chr(b).isalnum())
PLAIN_WORDS = _LOWER.translate(bytes.maketrans(_MARKS, b" " * len(_MARKS)))

_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.diff(values, prepend=values[:1] - 1) != 0] if len(values) else values


def utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """All bytes of a string column, and where each text starts, with the end as last entry."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    start, end = int(offsets[0]), int(offsets[-1])
    return (data[start:end].to_pybytes() if end > start else b""), offsets - start


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a pair from the hashes of its parts; the order counts."""
    return mix(left * np.uint64(3) + right + np.uint64(1))


def _powers_to(size: int) -> list[np.ndarray]:
    if len(_powers[0]) < size:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in translated bytes; no word runs on into the next text."""
    inside = np.zeros(len(data) + 2, np.bool_)
    inside[1:-1] = data != 32
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])
    change = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = change[::2], change[1::2]
    if len(cuts):
        starts = np.insert(starts, np.searchsorted(starts, cuts), cuts)
        ends = np.insert(ends, np.searchsorted(ends, cuts), cuts)
    return starts, ends


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span; spans are in order and do not overlap."""
    hashes, k = np.empty(len(starts), np.uint64), 0
    while k < len(starts):  # blocks end between spans
        last = max(k + 1, int(np.searchsorted(ends, starts[k] + BLOCK)))
        low, high = starts[k], ends[last - 1]
        power, inverse = _powers_to(int(high - low) + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high] + np.uint64(1)) * power[:high - low], out=sums[1:])
        at = starts[k:last] - low
        hashes[k:last] = (sums[ends[k:last] - low] - sums[at]) * inverse[at]
        k = last
    return mix(hashes)


def word_hashes(texts: pa.Array, table: bytes = SPACED_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text in order, and the number of words of each text.

    A null text has no words.
    """
    data, offsets = utf8(texts)
    data = np.frombuffer(data.translate(table), np.uint8)
    starts, ends = word_bounds(data, offsets)
    return span_hashes(data, starts, ends), np.diff(np.searchsorted(starts, offsets))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` neighbouring words; one that crosses texts is included."""
    out = hashes[:max(0, len(hashes) - length + 1)]
    for k in range(1, length):
        out = joined(out, hashes[k:len(hashes) - length + 1 + k])
    return out


def in_slices(batch: pa.RecordBatch, column: str, most: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """Rows of a batch in parts of about ``most`` bytes of text; a longer text stands alone."""
    texts = batch.column(column)
    sizes = np.diff(utf8_offsets(texts))
    part = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for low, high in zip(cuts, cuts[1:]):
        if high > low:
            yield batch.slice(low, high - low)


def utf8_offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], kind)
    return offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's number of rows in an Arrow batch to what suits whole texts."""
    if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, BATCH_ROWS)


def add_columns(docs: DataFrame, added: StructType, text: str,
                start: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]],
                most: int = BLOCK) -> DataFrame:
    """``docs`` with columns computed from batches of rows.

    ``start`` runs once in each task and returns the function that makes the new
    columns of a batch of about ``most`` bytes of text.  A column of ``docs`` with the name of a new one, in
    upper or lower case, is replaced.
    """
    bound_batches(docs.sparkSession)
    new = {f.name.lower() for f in added}
    kept = [f for f in docs.schema if f.name.lower() not in new]
    names = [f.name for f in kept] + added.names
    # the text is read even where a new column takes its place
    source = docs.select(*[F.col(f"`{f.name}`") for f in kept],
                         *([F.col(f"`{text}`")] if text.lower() in new else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in in_slices(batch, text, most):
                columns = part.columns[:len(kept)] + compute(part)
                yield pa.RecordBatch.from_arrays(columns, names=names)

    out = StructType([StructField(f.name, f.dataType, True) for f in [*kept, *added]])
    return source.mapInArrow(run, out)
