"""Periodic runs, vector codes and groups of similar texts against plain versions, on invented rows."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from marthouse.llm import periodic_runs, shingle_join, vector_codes


def plain_runs(words):
    """All maximal stretches of 24 words and three periods or more, by trying every period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        k = 0
        while k + period < len(words):
            start = k
            while k + period < len(words) and words[k] == words[k + period]:
                k += 1
            if k > start and k + period - start >= max(24, 3 * period):
                found.setdefault((start, k + period - start), period)
            k += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_words(rng):
    words, letters = [], rng.choice([1, 2, 3, 5, 50])
    while len(words) < rng.randint(1, 250):
        if rng.random() < 0.5 or not words:
            words += [str(rng.randrange(letters)) for _ in range(rng.randint(1, 30))]
        else:
            again = words[-rng.randint(1, 40):] * rng.randint(1, 9)
            words += again[:rng.randint(1, len(again))]
    return words


@pytest.mark.parametrize("seed", range(5))
def test_runs_are_those_of_every_period(seed):
    rng = random.Random(seed)
    for _ in range(40):
        texts = [repetitive_words(rng) for _ in range(rng.randint(1, 6))] + [[]]
        own, *runs = periodic_runs.text_runs(pa.array([*map(" ".join, texts), None]))
        for k, words in enumerate([*texts, []]):
            assert [tuple(int(x[i]) for x in runs) for i in np.flatnonzero(own == k)] == plain_runs(words)


def test_collapsed_texts_keep_the_first_period(spark):
    docs = spark.createDataFrame(
        [(1, "start " + "la  mer\t" * 20 + "end"), (2, None), (3, " \n"), (4, "La la " * 12), (4, "la " * 23)],
        "doc_id long, text string").selectExpr("*", "'kept' AS Runs", "1 AS extra")
    rows = sorted(periodic_runs.add_runs(docs).select("doc_id", "runs", "collapsed", "extra").collect())
    assert [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in rows] == [
        (1, [(1, 40, 2)], "start la mer end"), (2, [], ""), (3, [], ""),
        (4, [], " ".join(["la"] * 23)), (4, [(0, 24, 2)], "La la")]
    report = {r["doc_id"]: r for r in periodic_runs.run_report(docs.where("doc_id < 4")).collect()}
    assert (report[1]["start"], report[1]["length"], report[1]["exponent_milli"]) == (1, 40, 20_000)
    assert report[2]["n_runs"] == 0 and report[2]["period"] is None
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


def test_a_very_long_text_needs_little_memory_and_time():
    rng = np.random.default_rng(1)
    part = " ".join(map(str, rng.integers(0, 9_999, 70_000)))
    text = pa.array([" ".join([part] * 4 + ["la"] * 100_000)])
    tracemalloc.start()
    _, start, length, period = periodic_runs.text_runs(text)
    assert tracemalloc.get_traced_memory()[1] < 400 << 20
    tracemalloc.stop()
    assert list(zip(start.tolist(), length.tolist(), period.tolist())) == [(0, 280_000, 70_000), (280_000, 100_000, 1)]


@pytest.mark.parametrize("spread", [2, 9, 10_000])
def test_nearest_entries_with_ties(spread):
    rng = np.random.default_rng(spread)
    entries, points = (rng.integers(-spread, spread + 1, (n, 4)) for n in (64, 3_000))
    gaps = ((points[:, None] - entries) ** 2).sum(axis=2)
    number, gap = vector_codes.EntryTree(entries).nearest(points)
    assert (number == gaps.argmin(axis=1)).all() and (gap == gaps.min(axis=1)).all()


def test_codes_match_plain_averaging(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(300, 32)).round(1)
    data[200:220] = data[200]
    rows = [(k, v, None if k % 7 == 0 else k % 3) for k, v in enumerate(data.tolist())]
    odd = [(900, None, 1), (901, [None] * 32, 1), (902, [float("nan")] * 32, None), (-1, rows[5][1], 0)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in vector_codes.vector_codes(table.selectExpr("*", "'x' AS code")).collect()}

    ids = [-1, *range(300)]
    whole = np.floor(np.array([rows[5][1], *data.tolist()]) * 256).astype(int).reshape(301, 16, 2)
    books = whole[:64].transpose(1, 0, 2).copy()
    for last in (False, False, True):
        gaps = ((whole[:, :, None] - books) ** 2).sum(axis=3)
        code = gaps.argmin(axis=2)
        for part, entry in [] if last else np.ndindex(16, 64):
            own = whole[code[:, part] == entry, part]
            books[part, entry] = own.sum(axis=0) // len(own) if len(own) else books[part, entry]
    error, label = gaps.min(axis=2).sum(axis=1), [0, *[r[2] for r in rows]]
    assert sorted(got) == ids
    for k, vec_id in enumerate(ids):
        row = got[vec_id]
        assert row["code"] == bytes(code[k].tolist()).hex() and row["error"] == error[k]
        assert row["label_error"] == sum(e for e, x in zip(error, label) if x == label[k])
        assert row["codebooks_sha256"] == vector_codes.codebook_digest(books)
    assert vector_codes.vector_codes(table.limit(0)).count() == 0


def plain_groups(texts):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return [(k, len(sets[k]), group[k]) for k in range(len(texts))]


def test_groups_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "PART_SHINGLES", 2_000)
    rng = random.Random(7)
    texts = [None, "", " \t", "la", "LA", "la mer", "a b c d", "a b c d e", "a b c d e f"]
    line = " ".join(f"common{k}" for k in range(12))  # an invented line that many texts share
    for family in range(6):
        words = [f"w{rng.randrange(3_000)}" for _ in range(rng.choice([9, 30, 120]))]
        for _ in range(40):
            own = list(words)
            for _ in range(rng.randrange(4)):
                own[rng.randrange(len(own))] = f"w{rng.randrange(60)}"
            texts.append(" ".join(own) + (" " + line if rng.random() < 0.5 else ""))
    texts += [f"{line} own{k} {k}" for k in range(60)] + texts[20:40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS set_key")
    got = sorted(tuple(r) for r in shingle_join.similar_documents(docs.repartition(5)).collect())
    assert got == plain_groups(texts)
    assert shingle_join.similar_documents(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids_keep_their_rows(spark):
    docs = spark.createDataFrame([(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (None, "x"), (7, None)],
                                 "doc_id long, text string")
    assert sorted(map(str, shingle_join.similar_documents(docs).toPandas().values.tolist())) == sorted(map(str, [
        [5.0, 2.0, 5.0], [5.0, 2.0, 5.0], [float("nan"), 2.0, 5.0], [float("nan"), 1.0, float("nan")],
        [7.0, 0.0, 7.0]]))
