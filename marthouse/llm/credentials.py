"""Secrets in text: known notations, and further strings of the formats that these teach.

Credentials in a known notation carry a label, their kind.  From a sample of each
kind a probabilistic automaton is inferred: a tree of all beginnings, whose states
are merged where what follows them is statistically alike (the ALERGIA test).
Characters that are equally frequent at every place count as one symbol of the
tree, since random digits would otherwise leave each branch too few strings to tell
anything, such as the length.  Every other long string of letters and digits is then
scored by its likelihood in each format, and counts as a secret if it is as likely as
the labelled ones are.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from marthouse.llm.text import add_columns, bound_batches, in_slices
from marthouse.session import cut_lineage

ASSIGN, ACCESS, HEX, FORMAT = KINDS = ("assign", "access", "hex", "format")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Strings that may be credentials in no known notation.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_LETTER, _DIGIT = re.compile(r"[A-Za-z]"), re.compile(r"[0-9]")

SPAN = StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                   StructField("end", IntegerType())])


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    value: str


def known_secrets(text: str) -> list[Secret]:
    """Secrets in known notations by start, then in the order of the kinds; matches that are too short drop out."""
    found = []
    if "=" in text or ":" in text:
        found += [Secret(ASSIGN, *m.span(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [Secret(ACCESS, *m.span(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [Secret(HEX, *m.span(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


class Automaton(NamedTuple):
    """Next state and its log2 chance by state and character, log2 chance of the end, least mean likelihood."""

    steps: list[dict[str, tuple[int, float]]]
    ends: list[float]
    least: float

    def likelihood(self, value: str) -> float:
        """Mean log2 chance of a character, the end included; minus infinity outside the format."""
        state, total = 0, 0.0
        for char in value:
            if char not in self.steps[state]:
                return -math.inf
            state, chance = self.steps[state][char]
            total += chance
        return (total + self.ends[state]) / (len(value) + 1)


def symbols(values: list[str], slack: float) -> dict[str, str]:
    """For each character the first of those that may be as frequent as it at every place."""
    longest = max(map(len, values), default=0)
    reached = np.zeros(longest)
    counts: dict[str, np.ndarray] = {}
    for value in values:
        reached[:len(value)] += 1
        for place, char in enumerate(value):
            counts.setdefault(char, np.zeros(longest))[place] += 1
    bound, out = 2 * slack / np.sqrt(reached), {}
    for char in sorted(counts):
        alike = (first for first in out if out[first] == first
                 and (np.abs(counts[first] - counts[char]) / reached <= bound).all())
        out[char] = next(alike, char)
    return out


class _Tree:
    """Counted beginnings of strings, whose states can be merged."""

    def __init__(self, values: Iterable[Iterable[str]]):
        self.next: list[dict[str, int]] = [{}]
        self.passed, self.ended, self.depth = [0], [0], [0]
        for value in values:
            state = 0
            self.passed[0] += 1
            for char in value:
                if char not in self.next[state]:
                    self.next[state][char] = len(self.next)
                    self.next.append({})
                    self.passed.append(0)
                    self.ended.append(0)
                    self.depth.append(self.depth[state] + 1)
                state = self.next[state][char]
                self.passed[state] += 1
            self.ended[state] += 1

    def alike(self, a: int, b: int, slack: float) -> bool:
        """Whether the next characters and ends of two states, and of all that follow, may be one distribution."""
        open_ = [(a, b)]
        while open_:
            a, b = open_.pop()
            n, m = self.passed[a], self.passed[b]
            bound = slack * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if bound >= 1:  # too few strings to tell, here and further on
                continue
            if abs(self.ended[a] / n - self.ended[b] / m) > bound:
                return False
            for char in self.next[a].keys() | self.next[b].keys():
                x, y = self.next[a].get(char), self.next[b].get(char)
                if abs((self.passed[x] if x else 0) / n - (self.passed[y] if y else 0) / m) > bound:
                    return False
                if x and y:
                    open_.append((x, y))
        return True

    def fold(self, into: int, state: int) -> None:
        """Add the counts of a state and of all that follow to another."""
        open_ = [(into, state)]
        while open_:
            into, state = open_.pop()
            self.passed[into] += self.passed[state]
            self.ended[into] += self.ended[state]
            for char, child in self.next[state].items():
                if char in self.next[into]:
                    open_.append((self.next[into][char], child))
                else:
                    self.next[into][char] = child


def infer_format(values: list[str], confidence: float = 0.05, accepted: float = 0.99) -> Automaton:
    """Automaton of a list of credentials; ``accepted`` of them reach its least likelihood."""
    slack = math.sqrt(0.5 * math.log(2 / confidence))
    symbol = symbols(values, slack)
    tree = _Tree([symbol[char] for char in value] for value in values)
    kept, border = [0], deque((0, char) for char in sorted(tree.next[0]))
    while border:
        parent, char = border.popleft()
        state = tree.next[parent][char]
        if state in kept:
            continue
        # a rare branch is like any state, so those at its own place come first
        for old in sorted(kept, key=lambda k: abs(tree.depth[k] - tree.depth[state])):
            if tree.alike(old, state, slack):
                tree.next[parent][char] = old
                tree.fold(old, state)
                waiting = set(border)
                border += [(s, c) for s in kept for c in sorted(tree.next[s])
                           if tree.next[s][c] not in kept and (s, c) not in waiting]
                break
        else:
            kept.append(state)
            border += [(state, c) for c in sorted(tree.next[state])]
    return _with_chances(tree, kept, symbol, values, accepted)


def _with_chances(tree: _Tree, kept: list[int], symbol: dict[str, str], values: list[str],
                  accepted: float) -> Automaton:
    """Chances of a merged tree, counted by running the strings through it once more.

    A character's chance is that of its symbol in the state times its share of the symbol.
    """
    number = {state: k for k, state in enumerate(kept)}
    taken, ended = [Counter() for _ in kept], [0] * len(kept)
    for value in values:
        state = 0
        for char in value:
            taken[state][symbol[char]] += 1
            state = number[tree.next[kept[state]][symbol[char]]]
        ended[state] += 1
    chars = Counter(char for value in values for char in value)
    shared = Counter()
    for char, n in chars.items():
        shared[symbol[char]] += n
    steps, ends = [], []
    for k, state in enumerate(kept):
        total = ended[k] + sum(taken[k].values())
        steps.append({c: (number[tree.next[state][s]], math.log2(taken[k][s] / total * chars[c] / shared[s]))
                      for c, s in symbol.items() if taken[k][s]})
        ends.append(math.log2(ended[k] / total) if ended[k] else -math.inf)
    out = Automaton(steps, ends, -math.inf)
    scores = sorted(out.likelihood(value) for value in values)
    return out._replace(least=scores[int(len(scores) * (1 - accepted))])


def learn_formats(docs: DataFrame, most: int = 2_000, text: str = "text",
                  longest: int = 128) -> dict[str, Automaton]:
    """A format for each kind that the texts have in known notation, from ``most`` credentials of it at most.

    All texts are searched; beyond ``most`` the sample takes the lowest hashes.  Credentials of
    more than ``longest`` characters teach nothing, since an automaton has a state for each place.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch, text):
                found = {(s.kind, s.value) for x in part.column(text).to_pylist() if x for s in known_secrets(x)}
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.string()) for k in (0, 1)],
                                                 names=["kind", "value"])

    bound_batches(docs.sparkSession)
    labelled = cut_lineage(docs.select(F.col(f"`{text}`")).mapInArrow(run, "kind string, value string").distinct())
    out = {}
    for kind in (ASSIGN, ACCESS, HEX):
        rows = (labelled.where((F.col("kind") == kind) & (F.length("value") <= longest))
                .orderBy(F.xxhash64("value"), "value").limit(most).collect())
        if rows:
            out[kind] = infer_format([row["value"] for row in rows])
    return out


def find_secrets(text: str, formats: dict[str, Automaton]) -> list[Secret]:
    """Known secrets of a text and, apart from them, strings that fit a learned format."""
    known = known_secrets(text)
    found, passed, taken = list(known), 0, 0  # known secrets that begin before a string ends, and their last end
    for m in _CANDIDATE.finditer(text):
        value = m[0]
        while passed < len(known) and known[passed].start < m.end():
            taken = max(taken, known[passed].end)
            passed += 1
        if (taken <= m.start() and _DIGIT.search(value) and _LETTER.search(value)
                and any(f.likelihood(value) >= f.least > -math.inf for f in formats.values())):
            found.append(Secret(FORMAT, *m.span(), value))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def mark_secrets(docs: DataFrame, formats: dict[str, Automaton], text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (code points) of each in order; null texts have none."""
    sent = docs.sparkSession.sparkContext.broadcast(formats)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = [[s._asdict() for s in find_secrets(x or "", sent.value)] for x in batch.column(text).to_pylist()]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return [pa.array([[{k: s[k] for k in SPAN.names} for s in row] for row in rows], kind)]

    return add_columns(docs, StructType([StructField("secrets", ArrayType(SPAN))]), text, lambda: compute)


def without_secrets(text: str, formats: dict[str, Automaton], mark: str = "[secret]") -> str:
    """The text with ``mark`` in place of each secret; secrets that overlap share one."""
    parts, end = [], 0
    for secret in find_secrets(text, formats):
        if secret.start >= end:
            parts += [text[end:secret.start], mark]
        end = max(end, secret.end)
    return "".join([*parts, text[end:]])


def remove_secrets(docs: DataFrame, formats: dict[str, Automaton], text: str = "text",
                   length: str = "n_chars") -> DataFrame:
    """``docs`` without the secrets in their texts; ``length`` counts the characters left."""
    sent = docs.sparkSession.sparkContext.broadcast(formats)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = [None if x is None else without_secrets(x, sent.value) for x in batch.column(text).to_pylist()]
        return [pa.array(rows, pa.string()), pa.array([None if x is None else len(x) for x in rows], pa.int64())]

    added = StructType([StructField(text, StringType()), StructField(length, LongType())])
    return add_columns(docs, added, text, lambda: compute).select(*docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the known notations, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = mark_secrets(docs, learn_formats(docs))

    def spans(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != FORMAT)
    return found.select("doc_id", *[number(kind) for kind in (ASSIGN, ACCESS, HEX)],
                        F.sha2(spans(known), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"))
