"""The whole preparation of training text on a few made-up documents."""

import os

import corpus_pipeline

WORDS = [f"word{k}" for k in range(400)]


def prose(start, n=60):
    return " ".join(WORDS[(start * 37 + k * (start + 3)) % 400] for k in range(n))


def written(spark, folder, rows):
    names = ("`score` double, `predicted` string, hit_words string, items int, `_hits` string, secrets string, "
             "`_id_hash` int, `a.b` string")
    rest = (0.25, "kept", "kept", 7, "kept", "kept", 3, "kept")
    docs = spark.createDataFrame([(*r, None if r[1] is None else len(r[1]), *rest) for r in rows],
                                 f"doc_id long, text string, n_chars long, {names}")
    docs.write.parquet(f"{folder}/documents.parquet")
    # labels and a benchmark passage made up for the test
    spark.createDataFrame([(k, k % 2, int(k % 3 == 0)) for k in range(30)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", prose(77, 12)), (None, None)], "item_id string, text string") \
        .write.parquet(f"{folder}/benchmark.parquet")
    return docs


def stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/after-{number}")
        docs = spark.read.parquet(f"{folder}/after-{number}")
        yield name, docs


def test_columns_of_any_name_pass_and_each_stage_decides(spark, tmp_path):
    folder = str(tmp_path)
    rows = [(k, prose(k)) for k in range(3, 30)]
    rows += [(40, prose(5)), (5, prose(5)), (41, None), (42, ""), (None, prose(90)),
             (43, prose(91) + " " + prose(77, 12)), (44, prose(92) + " password = hunter2hunter2")]  # made up
    docs = written(spark, folder, rows)
    after = dict(stages(spark, folder))
    texts = {name: {r["doc_id"]: r["text"] for r in table.collect()} if "text" in table.columns else None
             for name, table in after.items()}
    for name in list(after)[:-1]:
        assert after[name].schema.simpleString() == docs.schema.simpleString()
        rest = after[name].drop("doc_id", "text", "n_chars").distinct().collect()
        assert [tuple(r) for r in rest] == [(0.25, "kept", "kept", 7, "kept", "kept", 3, "kept")]
    copies = texts["near duplicates"]
    assert 40 not in copies and len({41, 42} & set(copies)) <= 1
    assert 43 not in texts["benchmark passages"]
    if 44 in texts["secrets"]:
        assert "hunter2" not in texts["secrets"][44]
    assert {r["doc_id"] for r in after["packing"].select("doc_id").collect()} == set(texts["secrets"])


def test_no_documents_make_no_sequences(spark, tmp_path):
    written(spark, str(tmp_path), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert os.path.isdir(tmp_path / "documents.parquet")
