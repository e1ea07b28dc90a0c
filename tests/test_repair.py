"""A stored mart compared with its source by checksums, on made-up lines."""

from pyspark.sql import functions as F

from marthouse.plans.loads import repair


def test_one_changed_row_is_found_in_its_part_alone(spark, tmp_path):
    source = (spark.range(2_000).select(
        F.concat(F.lit("order"), (F.col("id") / 4).cast("int")).alias("order_id"), (F.col("id") % 4).cast("int").alias("line_no"),
        F.lit("store").alias("store"), F.col("id").cast("decimal(18,2)").alias("total")))
    mart = source.withColumn("total", F.when(F.col("total") == 77, 1).otherwise(F.col("total")).cast("decimal(18,2)"))
    paths = [str(tmp_path / name) for name in ("source", "mart")]
    for rows, path in zip((source, mart), paths):
        repair.store_in_parts(rows, path)
    parts = repair.differing_parts(spark, *paths)
    assert len(parts) == 1 and repair.read_parts(spark, paths[1], parts).count() < 100
    found = repair.repair_mart(spark, *paths, str(tmp_path / "report")).collect()
    assert [(r["order_id"], r["line_no"], r["difference"], int(r["source_total"]), int(r["mart_total"])) for r in found] \
        == [("order19", 1, "changed", 77, 1)]
    assert repair.differing_parts(spark, *paths) == []
    assert repair.read_parts(spark, paths[1]).exceptAll(repair.read_parts(spark, paths[0])).count() == 0


def test_a_part_that_the_source_no_longer_has_is_emptied(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1, "s", 5), ("b", 1, "s", 6)], "order_id string, line_no int, store string, total int")
    paths = [str(tmp_path / name) for name in ("source", "mart")]
    repair.store_in_parts(rows.where("order_id = 'a'"), paths[0])
    repair.store_in_parts(rows, paths[1])
    found = repair.repair_mart(spark, *paths, str(tmp_path / "report")).collect()
    assert [(r["order_id"], r["difference"], r["mart_total"]) for r in found] == [("b", "extra", 6)]
    assert repair.differing_parts(spark, *paths) == []
    assert [r["order_id"] for r in repair.read_parts(spark, paths[1]).collect()] == ["a"]


def test_checksums_are_those_of_the_stored_rows(spark, tmp_path, monkeypatch):
    rows = spark.range(20).select(F.col("id").cast("string").alias("order_id"), F.lit(1).alias("line_no"))
    summed, read = repair.checksums, []
    monkeypatch.setattr(repair, "checksums", lambda stored: read.extend(stored.inputFiles()) or summed(stored))
    repair.store_in_parts(rows, str(tmp_path / "mart"))
    assert read and all("/mart/rows/" in file for file in read)
