"""Stream sources and the replay-safe tables that streaming jobs write.

A micro-batch may run twice: when a job stops after a batch's output was
written but before the batch was committed to the checkpoint, the restarted
query replays it with the same batch id.  Every writer here is therefore
idempotent per batch id: it either overwrites a folder named by the batch id
or merges with a rule that gives the same result when applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.session import made_here, remove_own
from marthouse.sources.schemas import SCHEMAS
from marthouse.sources.tables import table_path

# Batches of a keyed table that are merged at once, at least.
MERGE_FROM = 4


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table read as a stream of the files arriving in its folder.

    ``<base>/<name>.parquet`` is either a folder of part files (new files are
    new data) or, for a single-file table, a file in ``base``; then the folder
    is watched with a name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


# --- snapshot tables: the whole result per batch -----------------------------

def _version_name(batch_id: int) -> str:
    return f"v={batch_id:012d}"


def write_snapshot(df: DataFrame, root: str, batch_id: int) -> None:
    """Write the complete result of one batch as version ``batch_id``."""
    df.write.mode("overwrite").parquet(f"{root}/{_version_name(batch_id)}")


def read_snapshot(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The latest fully written version (one with a success marker), else empty."""
    done = sorted(name for name in child_names(spark, root)
                  if name.startswith("v=") and path_exists(spark, f"{root}/{name}/_SUCCESS"))
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{root}/{done[-1]}")


# --- keyed tables: batches of versions, the newest of each key counts ----------

def newest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key: the one with the greatest ``order`` value."""
    cols = [c for c in df.columns if c != key]
    return (df.groupBy(key)
            .agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in cols]))


def _stored(spark: SparkSession, target: str, before: int | None) -> tuple[int, list[str], list[str]]:
    """Number of the last merged batch, and the folders that hold the table: merged ones and later batches."""
    whole = {name: int(name.split("=")[1]) for name in child_names(spark, target)
             if name.startswith(("batch=", "merged=")) and path_exists(spark, f"{target}/{name}/_SUCCESS")}
    if before is not None:
        whole = {name: number for name, number in whole.items() if number < before}
    last = max((n for name, n in whole.items() if name.startswith("merged=")), default=-1)
    merged = [f"{target}/merged={last}"] if last >= 0 else []
    return last, merged, [f"{target}/{name}" for name, n in sorted(whole.items(), key=lambda x: x[1])
                          if name.startswith("batch=") and n > last]


def _bytes(spark: SparkSession, folders: list[str]) -> int:
    return sum(fs.getContentSummary(path).getLength() for fs, path in (_fs(spark, f) for f in folders))


def merge_batches(spark: SparkSession, target: str, key: str, order: str, before: int | None = None) -> None:
    """Store the newest version of each key once, in place of all batches up to ``before``.

    Readers turn to the merged rows when they are complete, so a stop during the
    merge loses nothing.  What the merge before this one had replaced is removed
    if this process wrote it; its readers have had the time between two merges.
    """
    last, merged, batches = _stored(spark, target, before)
    if not batches or len(merged + batches) == 1:
        return
    number = int(batches[-1].rsplit("=", 1)[1])
    folder = f"{target}/merged={number}"
    made = made_here(spark, folder)
    newest_per_key(spark.read.parquet(*merged, *batches), key, order).write.mode("overwrite").parquet(folder)
    made()
    for name in child_names(spark, target):
        if name.startswith(("batch=", "merged=")) and int(name.split("=")[1]) <= last and name != f"merged={last}":
            remove_own(spark, f"{target}/{name}")


def store_batch(rows: DataFrame, target: str, key: str, order: str, batch_id: int) -> None:
    """Store rows with distinct keys under the batch's own folder; a replay replaces it.

    Earlier batches are merged first, whenever they have grown as large as the
    merged table.  All merges together thus write about twice what is stored, and
    a batch costs what it holds.
    """
    spark = rows.sparkSession
    _, merged, batches = _stored(spark, target, batch_id)
    if len(batches) >= MERGE_FROM and _bytes(spark, batches) >= _bytes(spark, merged):
        merge_batches(spark, target, key, order, batch_id)
    folder = f"{target}/batch={batch_id}"
    made = made_here(spark, folder)
    rows.write.mode("overwrite").parquet(folder)
    made()


def add_versions(batch: DataFrame, target: str, key: str, order: str, batch_id: int) -> None:
    """Store the newest version of each key in ``batch``."""
    store_batch(newest_per_key(batch, key, order), target, key, order, batch_id)


def read_keyed(spark: SparkSession, target: str, schema: str, key: str, order: str,
               before: int | None = None, keys: DataFrame | None = None) -> DataFrame:
    """The newest stored version of each key.

    ``before`` leaves out that batch and later ones; ``keys`` restricts the keys.
    """
    _, merged, batches = _stored(spark, target, before)
    if not merged + batches:
        return spark.createDataFrame([], schema)
    stored = spark.read.parquet(*merged, *batches)
    if keys is not None:
        stored = stored.join(keys, key, "left_semi")
    return newest_per_key(stored, key, order) if len(merged + batches) > 1 else stored
