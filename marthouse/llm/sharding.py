"""Shards of near equal size by histogram sort.

Every row gets a key of 32 hex digits: the hash of its text, then a hash of the
row, so equal texts stand together and even a text that is repeated in a third of
all rows can be cut.  Splitters are found by counting: each round adds up the
exact bytes under every probe, a longer beginning of the key, and only the
intervals that hold a splitter are probed again.  Then each whole row moves once, to
the folder of its shard.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.session import cut_lineage, new_work_dir

SHARDS = 16
# Bytes by which a splitter may miss its place, as a share of a shard.
TOLERANCE = 0.002
# Hex digits by which each round lengthens a probe.
STEP = 3
KEY_DIGITS = 32


def _hex(number: Column) -> Column:
    return F.lower(F.lpad(F.hex(number), KEY_DIGITS // 2, "0"))


def find_splitters(keyed: DataFrame, shards: int, tolerance: float) -> list[str]:
    """Beginnings of keys: shard k holds the keys from splitter k-1 up to splitter k.

    ``keyed`` has key and size.  Where one more row would be too much, the
    splitter takes the side that is nearer to an equal share.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    open_, splitters, length = {"": 0}, {}, 0  # probed intervals and the bytes below them
    while len(splitters) < shards - 1:
        length += STEP
        counts = (keyed.where(F.substring("key", 1, length - STEP).isin(list(open_)))
                  .groupBy(F.substring("key", 1, length).alias("probe"))
                  .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
                  .orderBy("probe").collect())
        inside: dict[str, list] = {}
        for row in counts:
            inside.setdefault(row["probe"][:length - STEP], []).append(row)
        again = {}
        for start, below in open_.items():
            rows = inside.get(start, [])
            edges = list(accumulate((row["size"] for row in rows), initial=below))
            for k in range(1, shards):
                goal = total * k / shards
                if k in splitters or not rows or not edges[0] <= goal <= edges[-1]:
                    continue
                at = min(bisect_right(edges, goal), len(rows)) - 1
                near = at if goal - edges[at] <= edges[at + 1] - goal else at + 1
                if (abs(edges[near] - goal) <= tolerance * total / shards or rows[at]["n"] == 1
                        or length >= KEY_DIGITS):
                    splitters[k] = rows[near]["probe"] if near < len(rows) else rows[-1]["probe"] + "g"
                else:
                    again[rows[at]["probe"]] = edges[at]
        open_ = again
        if not open_:
            break
    return [splitters.get(k, "g") for k in range(1, shards)]  # "g" lies above all hex digits


def shard_rows(rows: DataFrame, content: str, size: Column, shards: int = SHARDS,
               tolerance: float = TOLERANCE) -> DataFrame:
    """``rows`` from the files of their shards, with ``size``, ``shard`` and ``slot``.

    Shards hold near equal sums of ``size``; ``slot`` is the place in the shard,
    from 0 without gaps.  Rows of equal ``content`` share a shard unless that
    would make it uneven.  Columns of ``rows`` with those three names are replaced.

    ``rows`` is read twice, first for keys and sizes alone, and must come in the
    same order both times, as from files.
    """
    spark = rows.sparkSession
    keyed = rows.withColumn("_key", F.concat(_hex(F.xxhash64(content)),
                                             _hex(F.xxhash64(F.monotonically_increasing_id()))))
    splitters = find_splitters(cut_lineage(keyed.select(F.col("_key").alias("key"), size.cast("long").alias("size"))),
                               shards, tolerance)
    shard = sum((F.when(F.col("_key") >= s, 1).otherwise(0) for s in splitters), F.lit(0))
    folder = new_work_dir(spark, "shards")
    # adaptive execution splits a large shard over several tasks and files
    placed = keyed.withColumn("shard", shard.cast("int")).drop("_key", "slot").hint("rebalance", F.col("shard"))
    placed.write.partitionBy("shard").parquet(folder)
    stored = (spark.read.schema(placed.schema).parquet(folder)
              .withColumns({"_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index")}))
    before = (stored.groupBy("shard", "_file").agg(F.count(F.lit(1)).alias("n"))
              .selectExpr("shard", "_file", "sum(n) OVER (PARTITION BY shard ORDER BY _file) - n AS _before"))
    return (stored.join(F.broadcast(before), ["shard", "_file"])
            .withColumns({"size": size.cast("long"), "slot": F.col("_before") + F.col("_row")})
            .drop("_file", "_row", "_before"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in shards of near equal bytes; a null text has none, and each row counts one more.

    Size and checksum are those of the text that is stored in the shard.
    """
    text = F.col("text")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return (shard_rows(docs, "text", F.coalesce(F.octet_length(text), F.lit(0)) + 1)
            .select("doc_id", "size", F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
                    F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))
