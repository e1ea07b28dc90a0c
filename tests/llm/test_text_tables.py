"""Near duplicates, language model, shards, vector search, rollups and packing against plain versions."""

import collections
import math
import os
import random
import resource

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marthouse.llm import (language_model, near_duplicates, packing, sharding, token_rollups,
                           vector_search)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts_of(spark, texts):
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, row string")


def odd_texts():
    rng = random.Random(4)
    words = ["la", "Mer", "don't", "été", "x1", "!!", "AND", "漢字"]
    return [" ".join(rng.choice(words) for _ in range(rng.randint(1, 50))) for _ in range(60)] + [
        None, "", " \n ", "la " * 30_000, "<|endoftext|> la", "la", "la"]


def test_links_join_fingerprints_within_two_bits(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = set(centres)
    for centre in centres[:10]:
        for _ in range(60):
            prints.add(centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    prints = np.array(sorted(prints), np.uint64)
    rows = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint long")
    got = {r["fingerprint"]: r["family"] for r in near_duplicates.duplicate_groups(rows).collect()}
    near, signed = np.bitwise_count(prints[:, None] ^ prints) <= 2, prints.view(np.int64)
    family = signed.copy()
    while True:
        smaller = np.array([family[row].min() for row in near])
        if (smaller == family).all():
            break
        family = smaller
    assert got == dict(zip(signed.tolist(), family.tolist()))


def test_one_row_of_each_group_of_copies_stays(spark):
    docs = texts_of(spark, odd_texts())
    kept = near_duplicates.drop_near_duplicates(docs.unionByName(docs))
    groups = near_duplicates.near_duplicates(docs).select("component_id").distinct().collect()
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r["component_id"] for r in groups)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def plain_kneser_ney(tokens):
    """Chance of a word after another, by the textbook formulas; None stands for a word never seen."""
    pairs = collections.Counter((a, b) for t in tokens for a, b in zip(["\n", *t], t))
    before = collections.Counter(b for _, b in pairs)

    def discount(counts):
        n = [max(sum(c == k for c in counts), 1e-9) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        by = [0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0), k) for k in (1, 2, 3)]
        return lambda c: by[min(c, 3)]

    of_pair, of_word = discount(pairs.values()), discount(before.values())
    rest = sum(map(of_word, before.values())) / len(pairs)
    context, saved = collections.Counter(), collections.Counter()
    for (a, _), n in pairs.items():
        context[a] += n
        saved[a] += of_pair(n)

    def chance(a, b):
        alone = (before[b] - of_word(before[b])) / len(pairs) + rest / (len(before) + 1)
        return (pairs[a, b] - of_pair(pairs[a, b]) + saved[a] * alone) / context[a] if context[a] else alone

    return chance


def test_model_is_a_distribution_and_matches_plain_counts(spark, tmp_path):
    texts = odd_texts()
    docs = texts_of(spark, texts)
    model = language_model.train_model(docs, str(tmp_path / "model"))
    tokens = [[*(t or "").lower().split(), "\n"] for t in texts]
    counts = collections.Counter(w for t in tokens for w in t)
    assert (model.tokens, model.words) == (counts.total(), len(counts))
    total = model.tokens + 0.1 * (model.words + 1)
    for row in language_model.score_texts(docs, model).collect():
        own = tokens[row["doc_id"]]
        assert row["n_tokens"] == row["n_known"] == len(own)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / total) for w in own))
    chance = plain_kneser_ney(tokens)
    for word in counts:
        assert sum(chance(word, w) for w in [*counts, None]) == pytest.approx(1)
    probes = [*texts, "la neverseen mer", "neverseen", "x1 x1 AND"]
    for row in language_model.score_texts(texts_of(spark, probes), model).collect():
        own = [*(probes[row["doc_id"]] or "").lower().split(), "\n"]
        assert row["score"] == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip(["\n", *own], own)))
    assert language_model.train_model(docs.limit(0), str(tmp_path / "none")).tokens == 0


def test_a_model_of_many_blocks_needs_few_open_files_and_all_of_them(spark, tmp_path, monkeypatch):
    docs = texts_of(spark, odd_texts())
    want = {r["doc_id"]: r["score"] for r in
            language_model.score_texts(docs, language_model.train_model(docs, str(tmp_path / "one"))).collect()}
    monkeypatch.setattr(language_model, "BLOCK_PAIRS", 1e-9 + docs.agg(F.sum(F.octet_length("text"))).first()[0] / 6 / 1024)
    model = language_model.train_model(docs, str(tmp_path / "many"))
    assert model.bits == 5 and len(list((tmp_path / "many").iterdir())) == 2 * 1024
    soft, hard = resource.getrlimit(resource.RLIMIT_NOFILE)
    used = len(os.listdir("/proc/self/fd"))
    resource.setrlimit(resource.RLIMIT_NOFILE, (used + language_model.OPEN_FILES + 8, hard))
    try:
        every = np.sort(np.random.default_rng(1).integers(0, 1 << 63, 20_000, dtype=np.uint64) * np.uint64(2))
        assert not language_model.Reader(model).pair_counts(every).any()
    finally:
        resource.setrlimit(resource.RLIMIT_NOFILE, (soft, hard))
    assert {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, model).collect()} == pytest.approx(want)
    for file in (tmp_path / "many").glob("words-*"):
        file.unlink()
    with pytest.raises(Exception, match="No such file"):
        language_model.score_texts(docs, model).collect()


def test_shards_are_even_and_slots_have_no_gaps(spark):
    docs = texts_of(spark, ["a" * (k % 50) for k in range(2000)] + ["copy"] * 1000 + [None] * 3)
    rows = sharding.shard_rows(docs, "text", F.coalesce(F.length("text"), F.lit(0)) + 1, shards=8).collect()
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for row in rows:
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    mean = sum(sizes.values()) / 8
    assert len(rows) == 3003 and len(sizes) == 8
    assert max(abs(x - mean) for x in sizes.values()) <= 60
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sharding.shard_rows(docs.limit(0), "text", F.lit(1)).count() == 0


def test_whole_rows_are_stored_in_their_shards(spark):
    docs = texts_of(spark, odd_texts() * 5)
    rows = sharding.shard_rows(docs, "text", F.coalesce(F.octet_length("text"), F.lit(0)) + 1, shards=4)
    got = {r["doc_id"]: r for r in rows.collect()}
    assert {k: (r["text"], r["row"]) for k, r in got.items()} == {
        r["doc_id"]: (r["text"], r["row"]) for r in docs.collect()}
    assert all(r["size"] == len((r["text"] or "").encode()) + 1 for r in got.values())
    folder = rows.inputFiles()[0].split("/shard=")[0]
    for shard in range(4):
        stored = spark.read.parquet(f"{folder}/shard={shard}").select("doc_id", "text").collect()
        assert {r["doc_id"]: r["text"] for r in stored} == {
            k: r["text"] for k, r in got.items() if r["shard"] == shard}


def test_search_matches_all_products_with_ties(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(6)
    data = rng.integers(-40, 40, (400, 8))
    data[100:140] = data[100]
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(data.tolist())], "vec_id long, vector array<long>")
    got = sorted(tuple(r) for r in vector_search.nearest_vectors(rows, F.col("vec_id") % 20 == 0).collect())
    want = []
    for q in range(0, 400, 20):
        scores = data @ data[q]
        best = [k for k in np.lexsort((np.arange(400), -scores)) if k != q][:5]
        want += [(q, n + 1, int(k), int(scores[k])) for n, k in enumerate(best)]
    assert got == want


def test_queries_are_copied_to_few_parts_of_the_index():
    assert vector_search.index_parts(100, 12) == 1
    assert vector_search.index_parts(1_000_000, 12) == 12
    rows = 15_000_000
    assert vector_search.index_parts(rows, 12) <= rows / 200_000


def test_best_rows_over_blocks_of_even_vectors_are_exact():
    rng = np.random.default_rng(9)
    data = np.floor(rng.normal(size=(3_000, 32)) * 40).astype(np.int16)
    data[2_000:2_010] = data[5]
    ids = rng.permutation(3_000)
    found = vector_search.BestRows(ids[:50], data[:50], 5)
    for low in range(0, 3_000, 500):
        found.search(ids[low:low + 500], vector_search.ImpactIndex(data[low:low + 500]))
    for k in range(50):
        scores = data.astype(np.int64) @ data[k].astype(np.int64)
        want = [n for n in np.lexsort((ids, -scores)) if n != k][:5]
        mine = found.query == k
        assert (found.vec_id[mine].tolist(), found.score[mine].tolist()) == (ids[want].tolist(), scores[want].tolist())


def test_search_of_uneven_vectors_stops_early():
    rng = np.random.default_rng(8)
    data = rng.integers(-3, 4, (2_000, 16))
    data[np.arange(2_000), rng.integers(0, 16, 2_000)] = rng.integers(500, 1_000, 2_000)
    index = vector_search.ImpactIndex(data)
    assert sum(len(vector) for segment in index.segments for _, vector, _ in segment) == np.count_nonzero(data)
    index.segments[1:] = [None] * 4  # reading on would fail
    queries = np.arange(0, 2_000, 50)
    query, vector = index.search(data[queries], 5, queries[:, None] == np.arange(2_000))
    for k, own in enumerate(queries):
        scores = data @ data[own]
        scores[own] = np.iinfo(np.int64).min
        assert set(np.flatnonzero(scores >= np.sort(scores)[-5])) <= set(vector[query == k])


def test_blocks_of_vectors_spread_over_all_parts(spark):
    rows = spark.range(1280).select(F.col("id").alias("vec_id"), F.array("id", "id").alias("vector"))
    for parts in (12, 64):
        blocks = vector_search.numbered_blocks(rows, parts).select("part", F.size("ids").alias("n")).collect()
        assert sum(r["n"] for r in blocks) == 1280
        assert {r["part"] for r in blocks} == set(range(parts))


def test_incomplete_vectors_take_no_part(spark):
    rows = spark.createDataFrame([(0, [0.5, -0.001]), (1, [float("nan"), 1.0]), (2, None), (3, [None, 1.0])],
                                 "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_search.whole_vectors(rows).collect()] == [(0, [128, -1])]


def test_pieces_encode_like_whole_texts():
    rng = random.Random(8)
    letters = list("abXY's'!., 12\n\té́ßÀ»“…İΣς漢１ﬁ|<>\x00\x1c") + ["'s", "don't"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 30))) for _ in range(3000)] + [None, ""]
    encoder = packing.Encoder(TOKENIZER)
    ids, sizes = encoder.encode(pa.array(texts, pa.string()))
    whole = [x.ids for x in encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == whole


def test_packing_gives_back_every_document(spark):
    texts = odd_texts()
    pieces = packing.pack_documents(texts_of(spark, texts), TOKENIZER, 128).collect()
    tokenizer, docs, filled = packing.Encoder(TOKENIZER).tokenizer, collections.defaultdict(list), collections.Counter()
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled[p["sequence_id"]]
        filled[p["sequence_id"]] += p["length"]
        docs[p["doc_id"]].append((p["start"], np.frombuffer(p["ids"], "<u4").tolist()))
    for k, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert sum((x for _, x in sorted(docs[k])), []) == [*ids, packing.END_ID]
    assert sum(n != 128 for n in filled.values()) <= 1
    assert packing.pack_documents(texts_of(spark, []), TOKENIZER).count() == 0


def test_neighbours_on_the_curve_touch():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    order = np.argsort(keys := packing.hilbert_keys(grid, 3))
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(grid[order], axis=0)).sum(axis=1) == 1).all()


def test_batches_of_changes_count_once(spark, tmp_path):
    columns = "source string, lang string, tokenizer string, tokens long"
    first = spark.createDataFrame([("a", "en", "t", 5), ("a", "en", "t", 7), (None, "de", "t", 3)], columns)
    old, new = first.where("tokens = 7"), first.where("tokens = 7").withColumn("tokens", F.lit(9).cast("long"))
    folder = str(tmp_path / "rollup")
    token_rollups.commit_batch(folder, "1", token_rollups.signed_changes(inserted=first))
    for _ in range(2):  # a repeated commit changes nothing
        token_rollups.commit_batch(folder, "2", token_rollups.signed_changes(
            deleted=first.where("tokens = 3"), revised=(old, new)))
    assert [tuple(r) for r in token_rollups.token_totals(spark, folder).collect()] == [("a", "en", "t", 2, 14)]


def test_an_empty_batch_replaces_its_earlier_sums(spark, tmp_path):
    rows = spark.createDataFrame([("a", "en", "t", 5)], "source string, lang string, tokenizer string, tokens long")
    folder = str(tmp_path / "rollup")
    for batch, changes in (("1", rows), ("2", rows), ("2", rows.limit(0))):
        token_rollups.commit_batch(folder, batch, token_rollups.signed_changes(inserted=changes))
    assert [tuple(r) for r in token_rollups.token_totals(spark, folder).collect()] == [("a", "en", "t", 1, 5)]


def test_documents_come_in_batches_and_their_totals_remain(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "source", "lang", "text")
    batches = token_rollups.document_batches(docs, TOKENIZER)
    names = [name for name, _ in batches]
    assert len(names) > len(set(names)) > 2
    assert {r["sign"] for _, changes in batches for r in changes.select("sign").distinct().collect()} == {1, -1}
    tokenizer, want = packing.Encoder(TOKENIZER).tokenizer, collections.defaultdict(lambda: [0, 0])
    for row in docs.collect():
        total = want[row["source"], row["lang"], "word_bpe_49k"]
        total[0] += 1
        total[1] += len(tokenizer.encode(row["text"] or "", add_special_tokens=False).ids)
    got = token_rollups.document_token_totals(spark, small_dir, os.path.dirname(TOKENIZER)).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == want
