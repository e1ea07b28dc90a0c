"""Documents packed into sequences of fixed length, neighbours in content side by side.

Each document is tokenized and described by a hashed projection of its tokens to a
few dimensions.  Its place on a Hilbert curve through that space is its sort key,
so documents near each other on the curve are alike.  They are laid end to end in
that order and the line is cut at every full sequence; only the last one needs
padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from marthouse.llm.text import add_columns, mix, span_hashes, utf8
from marthouse.session import new_work_dir

SEQUENCE = 2048
END_ID = 1
DIMENSIONS, DIGITS = 4, 8
# Documents that are put in order in one partition, about.
PARTITION_ROWS = 100_000
# Distinct pieces of text whose ids a task keeps at hand.
KEPT_PIECES = 700_000
# Bytes of text tokenized at once; the more, the fewer pieces come up twice.
ENCODED = 1 << 22

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
# Classes of bytes: 1 letters a-z, 2 digits, 3 marks, 4 white space; 0 joins with its neighbours.
_CLASS = np.zeros(256, np.uint8)
_CLASS[[b for b in range(33, 127) if not chr(b).isalnum()]] = 3
_CLASS[list(b"abcdefghijklmnopqrstuvwxyz")] = 1
_CLASS[list(b"0123456789")] = 2
_CLASS[list(b" \t\n\r")] = 4
_CLASS[ord("'")] = 0


@cache
def _tokenizers(path: str) -> tuple[Tokenizer, Tokenizer]:
    """The tokenizer, and one without its preparation of texts, for pieces that are plain words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    whole, bare = Tokenizer.from_file(path), Tokenizer.from_file(path)
    bare.normalizer, bare.pre_tokenizer = None, ByteLevel(add_prefix_space=False, use_regex=False)
    return whole, bare


def _encoded(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in order, and the number of ids of each text."""
    encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return np.fromiter(chain.from_iterable(x.ids for x in encoded), np.uint32, int(sizes.sum())), sizes


def _is_word(piece: str) -> bool:
    """Lower-case Latin letters only, which the tokenizer leaves as they are and never splits."""
    return piece.isalpha() and (piece.isascii() or piece.islower() and max(piece) < "\u0250")


class Encoder:
    """Token ids of whole texts from ids of their pieces, each tokenized once.

    The tokenizer splits text wherever letters, digits, marks and white space
    meet, and case does not count, so pieces cut there can be tokenized apart.
    """

    def __init__(self, path: str):
        self.tokenizer, self.bare = _tokenizers(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        """Known pieces: their sorted hashes, and where in the pool the ids of each begin and how many there are."""
        self.keys, self.pool = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self.first, self.sizes = np.empty(0, np.int64), np.empty(0, np.int64)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        """Tokenize pieces and add them under their sorted hashes."""
        words = np.fromiter(map(_is_word, pieces), np.bool_, len(pieces))
        first, sizes = np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
        for tokenizer, at in ((self.bare, words), (self.tokenizer, ~words)):
            ids, sizes[at] = _encoded(tokenizer, [pieces[k] for k in np.flatnonzero(at).tolist()])
            first[at] = len(self.pool) + np.cumsum(sizes[at]) - sizes[at]
            self.pool = np.concatenate([self.pool, ids])
        at = np.searchsorted(self.keys, keys)
        self.keys, self.first, self.sizes = (np.insert(a, at, b) for a, b in (
            (self.keys, keys), (self.first, first), (self.sizes, sizes)))

    def _known(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), np.bool_)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] == keys

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text; null texts have none."""
        data, offsets = utf8(texts)
        if any(mark in data for mark in self.special):  # a special token is one id and is never cut
            return _encoded(self.tokenizer, [x or "" for x in texts.to_pylist()])
        data = np.frombuffer(data.translate(_LOWER), np.uint8)
        kind = _CLASS[data]
        cut = np.zeros(len(data) + 1, np.bool_)
        left, right = kind[:-1], kind[1:]
        cut[1:-1] = (left != right) & ((np.minimum(left, right) > 0) | (np.maximum(left, right) == 4))
        cut[offsets] = True
        kept = kind != 4  # white space only separates
        bounds = np.flatnonzero(cut)
        places = np.concatenate([[0], np.cumsum(kept, dtype=np.int32)])[bounds].astype(np.int64)
        full = np.flatnonzero(np.diff(places))
        data, starts, ends = data[kept], places[full], places[full + 1]
        keys = span_hashes(data, starts, ends)
        order = np.argsort(keys)
        groups = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        distinct = keys[order[groups]]
        if len(self.keys) > KEPT_PIECES:
            self._forget()
        new = np.flatnonzero(~self._known(distinct))
        raw, at = data.tobytes(), order[groups[new]]
        self._learn(distinct[new], [raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        which = np.empty(len(keys), np.int64)
        which[order] = np.repeat(np.searchsorted(self.keys, distinct), np.diff(groups, append=len(keys)))
        sizes = self.sizes[which]
        ends = np.cumsum(sizes)
        out = self.pool[np.repeat(self.first[which] - ends + sizes, sizes) + np.arange(int(sizes.sum()))]
        total = np.concatenate([[0], ends])
        return out, np.diff(total[np.searchsorted(bounds[full], offsets)])


@cache
def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a worker, so that pieces stay known."""
    return Encoder(path)


@cache
def _directions() -> np.ndarray:
    """A fixed direction for each token id: +1 or -1 in every dimension, by its hash."""
    ids = mix(np.arange(1 << 16, dtype=np.uint64) + np.uint64(1))
    return ((ids[:, None] >> np.arange(DIMENSIONS, dtype=np.uint64)) & np.uint64(1)).astype(np.float32) * 2 - 1


def hilbert_keys(points: np.ndarray, digits: int = DIGITS) -> np.ndarray:
    """Place of each point on the Hilbert curve; coordinates are integers of ``digits`` bits.

    Follows Skilling, "Programming the Hilbert curve" (2004).
    """
    x = points.astype(np.int64).T.copy()
    bit = 1 << (digits - 1)
    while bit > 1:
        low = bit - 1
        for k in range(len(x)):
            high = (x[k] & bit) > 0
            swap = np.where(high, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(high, low, swap)
            x[k] ^= swap
        bit >>= 1
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn, bit = np.zeros_like(x[0]), 1 << (digits - 1)
    while bit > 1:
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    keys = np.zeros_like(x[0])
    for digit in range(digits - 1, -1, -1):
        for row in x:
            keys = (keys << 1) | ((row >> digit) & 1)
    return keys


def content_keys(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hilbert keys of documents by the mean direction of their tokens; empty ones are in the middle."""
    ends = np.cumsum(sizes)
    sums = np.concatenate([np.zeros((1, DIMENSIONS)), np.cumsum(_directions()[ids & 0xFFFF], axis=0, dtype=np.float64)])
    mean = (sums[ends] - sums[ends - sizes]) / np.maximum(sizes, 1)[:, None]
    return hilbert_keys(np.clip((mean + 0.5) * (1 << DIGITS), 0, (1 << DIGITS) - 1))


def tokenized(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (16 bits each, an end id last), ``doc_tokens`` and ``place`` on the curve."""
    added = StructType([StructField("ids", BinaryType()), StructField("doc_tokens", LongType()),
                        StructField("place", LongType())])
    if _tokenizers(tokenizer)[0].get_vocab_size() > 1 << 16:
        raise ValueError("token ids must fit into 16 bits")

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        ids, sizes = encoder(tokenizer).encode(batch.column(text))
        places = content_keys(ids, sizes)
        ids, sizes = np.insert(ids, np.cumsum(sizes), END_ID).astype("<u2"), sizes + 1
        offsets = np.concatenate([[0], np.cumsum(sizes) * 2]).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
        return [packed, pa.array(sizes), pa.array(places)]

    return add_columns(docs, added, text, lambda: compute, ENCODED)


def lay_out(rows: DataFrame, folder: str) -> DataFrame:
    """row and first, the tokens of all documents before it along the curve.

    ``rows`` has row, doc_tokens and place.  Copies share a place; a hash beside
    it spreads them over partitions.
    """
    (rows.withColumn("tie", F.xxhash64("row"))
     .repartitionByRange(-(-rows.count() // PARTITION_ROWS) or 1, "place", "tie")
     .sortWithinPartitions("place", "tie").select("row", "doc_tokens")
     .withColumn("number", F.monotonically_increasing_id()).write.parquet(folder))
    ordered = rows.sparkSession.read.parquet(folder).withColumn("part", F.shiftright("number", 33))
    before = "sum({0}) OVER (PARTITION BY {1} ORDER BY {2} ROWS UNBOUNDED PRECEDING) - {0}"
    parts = (ordered.groupBy("part").agg(F.sum("doc_tokens").alias("n"))
             .selectExpr("part", before.format("n", "1", "part") + " AS part_first"))
    return (ordered.selectExpr("row", "part", before.format("doc_tokens", "part", "number") + " AS first")
            .join(parts, "part").selectExpr("row", "first + part_first AS first"))


def pack_documents(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """A row for each piece of a document in a sequence.

    Returns doc_id, start (tokens of the document before it), length, ids (32
    bits each, little-endian), doc_tokens, sequence_id and offset (place in the
    sequence).  Null and empty texts are their end id alone.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "packing")
    (tokenized(docs.select("doc_id", "text"), tokenizer).drop("text")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/tokens"))
    tokens = spark.read.parquet(f"{folder}/tokens")
    first = lay_out(tokens.select("row", "doc_tokens", "place"), f"{folder}/order")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, first = (batch.column(n).to_numpy() for n in ("doc_tokens", "first"))
            pieces = (first + size - 1) // sequence - first // sequence + 1
            row = np.repeat(np.arange(len(size)), pieces)
            number = first[row] // sequence + np.arange(len(row)) - (np.cumsum(pieces) - pieces)[row]
            start = np.maximum(number * sequence - first[row], 0)
            end = np.minimum((number + 1) * sequence - first[row], size[row])
            ids = [np.frombuffer(x.as_buffer(), "<u2") for x in batch.column("ids")]
            parts = [ids[k][a:b].astype("<u4").tobytes() for k, a, b in zip(row.tolist(), start.tolist(), end.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(end - start),
                 pa.array(parts, pa.binary()), pa.array(size[row]), pa.array(number),
                 pa.array(first[row] + start - number * sequence)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return (tokens.select("doc_id", "ids", "doc_tokens", "row").join(first, "row").drop("row")
            .mapInArrow(cut, f"doc_id {dict(docs.dtypes)['doc_id']}, start long, length long, ids binary, "
                             "doc_tokens long, sequence_id long, offset long"))


def document_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens, with a checksum of each piece.

    ``tokenizers`` is the folder of the tokenizer file; the environment variable
    TOKENIZER_DIR names it otherwise.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
