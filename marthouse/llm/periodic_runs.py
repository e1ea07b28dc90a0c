"""Runs in texts: stretches of words that repeat with a period at least three times.

The words of a few texts are compressed into a grammar by pairing: neighbours
that occur together again become one symbol, round after round, and what occurs
only once is paired off in halves.  A run lies across the border between the two
parts of some symbol, so the runs at each symbol's border are found once, in its
first place, and carried over to all places of that symbol.  Of the intervals
with one period that then overlap, the longest is the run.

Stretches are compared by name: equal stretches of 1, 2, 4, 8... words have equal
numbers, so two places are compared over any length in a few steps, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from marthouse.llm.text import CASED_WORDS, add_columns, mix, utf8, word_hashes

REPEATS = 3
LEAST_WORDS = 24
# Texts that are compressed together, in bytes; a longer text stands alone.
TOGETHER = 1 << 20

# A run of three periods and 24 words has at least 12 words and 1.5 periods on one side of
# any border in it, so the first words there occur again one period further on: at least 4
# of them for periods under 16, and 8, 16, 32... for periods from 16, 32, 64... on.
_SHORTEST = 4

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


class Symbols:
    """Where the symbols of the grammar stand: start, border and end of every place, and which symbol it is."""

    def __init__(self, words: np.ndarray):
        places = list(_paired(words))
        self.start, self.border, self.end, self.symbol = (
            np.concatenate([p[k] for p in places]) if places else np.zeros(0, np.int64) for k in range(4))
        order = np.argsort(self.symbol, kind="stable")
        self.start, self.border, self.end, self.symbol = (
            x[order] for x in (self.start, self.border, self.end, self.symbol))
        self.first = np.flatnonzero(np.diff(self.symbol, prepend=-1))
        self.places = np.diff(np.append(self.first, len(self.symbol)))


def _paired(words: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """start, border, end and symbol of all pairs replaced in each round, until one symbol is left."""
    symbols, at = words.astype(np.int64), np.arange(len(words) + 1)
    fresh = int(symbols.max(initial=0)) + 1
    again = np.ones(max(len(symbols) - 1, 0), np.bool_)  # pairs that may occur twice; no other ever will
    while len(symbols) > 1:
        open_ = np.flatnonzero(again)
        _, pair, count = np.unique(symbols[open_] * fresh + symbols[open_ + 1],
                                   return_inverse=True, return_counts=True)
        again[open_] = count[pair] > 1
        if again.any():
            # frequent pairs first: one is replaced where no overlapping pair ranks higher
            rank = np.zeros(len(symbols) + 1)
            number = np.full(len(symbols) + 1, -1)
            number[open_ + 1] = pair
            rank[open_ + 1] = np.where(count > 1, count + mix(np.arange(1, len(count) + 1, dtype=np.uint64)) / 2.0**64,
                                       0)[pair]
            k = np.arange(1, len(symbols))
            new_stretch = number[1:-1] != number[:-2]  # of equal pairs in a row, every second one is replaced
            stretch = np.maximum.accumulate(np.where(new_stretch, k, 0))
            take = again & (rank[1:-1] >= rank[:-2]) & (rank[1:-1] >= rank[2:]) & ((k - stretch) % 2 == 0)
            take[1:] &= ~take[:-1]
            left = np.flatnonzero(take)
            made = fresh + number[left + 1]
            fresh += len(count)
        else:
            left = np.arange(0, len(symbols) - 1, 2)
            made = fresh + np.arange(len(left))
            fresh += len(left)
        yield at[left], at[left + 1], at[left + 2], made
        symbols[left] = made
        stay = np.ones(len(symbols), np.bool_)
        stay[left + 1] = False
        symbols, at = symbols[stay], at[np.append(stay, True)]
        again = again[stay[1:]]  # the border between two symbols that stay


class Names:
    """Numbers of all stretches of 1, 2, 4... symbols, equal for equal ones; those that occur once are negative."""

    def __init__(self, words: np.ndarray):
        self.levels = []
        names, size = words.astype(np.int64), 1
        while True:
            names = self._single(names)
            self.levels.append(names.astype(np.int32))
            known = np.flatnonzero(names[:max(len(names) - size, 0)] >= 0)
            known = known[names[known + size] >= 0]
            if not len(known):
                break
            _, both = np.unique(names[known] * (len(words) + 1) + names[known + size], return_inverse=True)
            names, size = np.full(len(words), -1), 2 * size
            names[known] = both

    @staticmethod
    def _single(names: np.ndarray) -> np.ndarray:
        """Names with -1 minus the place where a name is the only one."""
        own = -1 - np.arange(len(names))
        count = np.bincount(names[names >= 0], minlength=1)
        return np.where((names >= 0) & (count[np.maximum(names, 0)] > 1), names, own)

    def agree(self, one: np.ndarray, other: np.ndarray, back: bool = False) -> np.ndarray:
        """Number of equal symbols from two places on, or before them."""
        length, last = np.zeros(len(one), np.int64), len(self.levels[0])
        for level in range(len(self.levels) - 1, -1, -1):
            size, names = 1 << level, self.levels[level]
            shift = -length - size if back else length
            a, b = one + shift, other + shift
            inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < last)
            a, b = np.where(inside, a, 0), np.where(inside, b, 0)
            length += np.where(inside & (names[a] == names[b]), size, 0)
        return length


def _candidates(names: Names, low: np.ndarray, border: np.ndarray,
                high: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Number of a border, a period with which a run may cross it, and a place that agrees with one a period later."""
    total = len(names.levels[0])
    for level in range(_SHORTEST.bit_length() - 1, len(names.levels)):
        size, own = 1 << level, names.levels[level].astype(np.int64)
        least, most = (1 if size == _SHORTEST else 2 * size), 4 * size - 1
        places = np.flatnonzero(own >= 0)
        keys = np.sort(own[places] * total + places)
        for back in (False, True):
            at = border - size if back else border
            room = at - low if back else high - size - at  # how far the stretch can move and stay inside
            near = np.flatnonzero((room >= least) & (at >= 0) & (at < total))
            near = near[own[at[near]] >= 0]
            key, room = own[at[near]] * total + at[near], np.minimum(room[near], most)
            first = np.searchsorted(keys, key - room if back else key + least)
            last = np.searchsorted(keys, key - least if back else key + room, side="right")
            count = np.maximum(last - first, 0)
            found = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            near, period = np.repeat(near, count), np.abs(keys[found] - np.repeat(key, count))
            yield near, border[near] - period if back else border[near], period


def find_runs(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """start, end and period of all runs, by start and period.

    ``words`` are small numbers, equal for equal words; ``ends`` are the places
    of symbols that end a text, which occur once each.
    """
    names, symbols = Names(words), Symbols(words)
    start, border, end = (x[symbols.first] for x in (symbols.start, symbols.border, symbols.end))
    # a symbol over several texts has its border in one of them
    text = np.searchsorted(ends, border)
    low = np.maximum(start, np.append(-1, ends)[text] + 1)
    high = np.minimum(end, np.append(ends, len(words))[text])
    wide = np.flatnonzero(high - low >= LEAST_WORDS)
    low, border, high = low[wide], border[wide], high[wide]
    found = []
    for k, one, period in _candidates(names, low, border, high):
        left = np.maximum(one - names.agree(one, one + period, back=True), low[k])
        right = np.minimum(one + period + names.agree(one, one + period), high[k])
        long = right - left >= np.maximum(LEAST_WORDS, REPEATS * period)
        found.append(np.stack([wide[k[long]], left[long], right[long], period[long]]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    symbol, a, b, period = _smallest(np.concatenate(found, axis=1), 3)
    # to all places of the symbol
    count = symbols.places[symbol]
    place = (np.repeat(symbols.first[symbol] - np.cumsum(count) + count, count) + np.arange(count.sum()))
    move = symbols.start[place] - np.repeat(start[symbol], count)
    a, b, period = np.repeat(a, count) + move, np.repeat(b, count) + move, np.repeat(period, count)
    # an interval inside another one of the same period is a part of that run
    order = np.lexsort((-b, a, period))
    a, b, period = a[order], b[order], period[order]
    reach = np.maximum.accumulate(b + period * (len(words) + 1)) if len(b) else b
    whole = np.diff(reach, prepend=-1) > 0
    return tuple(_smallest(np.stack([a[whole], b[whole], period[whole]]), 2))


def _smallest(rows: np.ndarray, keys: int) -> np.ndarray:
    """Columns with the smallest last value of all with the same first ``keys`` values."""
    rows = rows[:, np.lexsort(rows[::-1])]
    return rows[:, np.append(True, (rows[:keys, 1:] != rows[:keys, :-1]).any(axis=0))[:rows.shape[1]]]


def text_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and period of all runs of a string column; words are numbered from 0 in each text."""
    hashes, counts = word_hashes(texts, CASED_WORDS)
    ends = np.cumsum(counts + 1) - 1
    words = np.empty(len(hashes) + len(counts), np.int64)
    inside = np.ones(len(words), np.bool_)
    inside[ends] = False
    distinct, words[inside] = np.unique(hashes, return_inverse=True)
    words[ends] = len(distinct) + np.arange(len(ends))
    start, end, period = find_runs(words, ends)
    text = np.searchsorted(ends, start)
    return text, start - (ends - counts)[text], end - start, period


def add_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` (start, length, period, by start and period) and the ``collapsed`` text.

    The collapsed text has the words outside of runs and the first period of each
    run, with single blanks between them.  Null and empty texts have no runs and
    collapse to an empty one.  Words are compared by 64-bit hashes.  Columns of
    ``docs`` with these names are replaced.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        own, start, length, period = text_runs(batch.column(text))
        cuts = np.searchsorted(own, np.arange(batch.num_rows + 1))
        data, at = utf8(batch.column(text))
        collapsed = []
        for k in range(batch.num_rows):
            words = data[at[k]:at[k + 1]].split()
            runs = slice(cuts[k], cuts[k + 1])
            if cuts[k] < cuts[k + 1]:
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, start[runs] + period[runs], 1)
                np.add.at(depth, start[runs] + length[runs], -1)
                words = compress(words, np.cumsum(depth[:-1]) == 0)
            collapsed.append(b" ".join(words))
        values = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], names=RUN.names)
        return [pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), values),
                pa.array(collapsed, pa.binary()).cast(pa.string())]

    added = StructType([StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])
    return add_columns(docs, added, text, lambda: compute, TOGETHER)


def _digest(runs: str) -> Column:
    lines = F.transform(runs, lambda r: F.concat_ws(",", *[r[name].cast("string") for name in RUN.names]))
    return F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size(runs) > 0, "\n").otherwise("")), 256)


def run_report(docs: DataFrame) -> DataFrame:
    """Runs of every row of ``docs`` (doc_id, text) in short: their number, the one repeated most, and checksums.

    The run repeated most has the greatest length / period; ties go to the
    smallest start, then period.
    """
    # these quotients are exact enough to tell any two apart for texts of up to 2^25 words
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    return (add_runs(docs.select("doc_id", "text")).withColumn("most", most)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"),
                    "most.length", (-F.col("most.period")).alias("period"),
                    F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
                    _digest("runs").alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
