"""Session helpers: recommended settings and the shared work folder.

Jobs that stage data or cut lineage write into the folder named by
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage; it is read from the session and never overridden.  Only a local
session without the setting (tests, notebooks) gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a job relies on; the cluster owner may tune the sizes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # shuffle partitions start high on a cluster and adaptive execution merges
    # them towards this size, so one setting fits every scale
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # streaming state (deduplication keys) can outgrow memory; keep it in RocksDB
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_local_session(app_name: str = "marthouse", cores: str = "*",
                        shuffle_partitions: int = 8,
                        checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for tests and small runs."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Temporary work roots of local sessions without a configured checkpoint folder.
_LOCAL_ROOTS: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for staged tables and checkpoints.

    Reads ``spark.checkpoint.dir``.  When it is unset on a local session a new
    temporary folder is created and registered; on a cluster an unset value is
    an error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} must name a shared folder on a cluster session")
    folder = _LOCAL_ROOTS.get(sc.applicationId)
    if folder is None:
        folder = tempfile.mkdtemp(prefix="marthouse-")
        _LOCAL_ROOTS[sc.applicationId] = folder
        sc.setCheckpointDir(os.path.join(folder, "rdd-checkpoints"))
    return folder


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused sub-folder of the work root for one run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


# Folders that this process has written where nothing was before.
_OWN_FOLDERS: set[str] = set()


def _file_system(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def made_here(spark: SparkSession, folder: str) -> Callable[[], None]:
    """Call before writing ``folder``; call the result once it is written.

    Only folders that did not exist before count as this process's own.
    """
    fs, path = _file_system(spark, folder)
    new = not fs.exists(path)
    return lambda: _OWN_FOLDERS.add(folder) if new else None


def remove_own(spark: SparkSession, folder: str) -> bool:
    """Remove a folder that this process has made; any other one stays.  Returns whether it is gone."""
    if folder not in _OWN_FOLDERS:
        return False
    fs, path = _file_system(spark, folder)
    _OWN_FOLDERS.discard(folder)
    return bool(fs.delete(path, True))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder."""
    spark = df.sparkSession
    root = work_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{root}/rdd-checkpoints")
    return df.checkpoint(eager=True)
