"""Marts that are published together.

Each run writes the new months of its marts into folders of its own, which no
reader sees, and then publishes them by one small file: the list of the folders that
hold each mart's months.  A file appears whole or not at all, so readers get either
all new marts or all old ones, also after a stop.  Months that a run does not
replace keep their folders and are not copied.

One run at a time may publish to a root.  Folders of replaced months stay for
readers that still use them; ``unused_folders`` names those that may be removed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from marthouse.session import made_here, remove_own
from marthouse.sources import marts

ENTRY = "release string, mart string, month date, folder string, layout string"


class NewMonths(NamedTuple):
    """Rows that replace all months of a mart from the month ``since`` on."""

    mart: str
    rows: DataFrame
    date_col: str
    since: dt.date
    sort_keys: Sequence[str] = ()


def _all_entries(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(ENTRY).parquet(f"{root}/releases")
    except AnalysisException:  # nothing has been published
        return None


def current_release(spark: SparkSession, root: str) -> list:
    """Entries of the latest release: a row for each mart and month, one without a month for an empty mart."""
    entries = _all_entries(spark, root)
    if entries is None:
        return []
    last = entries.agg(F.max("release")).first()[0]
    return entries.where(F.col("release") == last).collect()


def read_released(spark: SparkSession, release: list, mart: str,
                  months: Sequence[dt.date] | None = None) -> DataFrame | None:
    """Rows of a mart in a release, of all or some months; None where the release lacks the mart."""
    entries = [e for e in release if e["mart"] == mart]
    if not entries:
        return None
    folders = [f"{e['folder']}/{marts.MONTH_COL}={e['month']}" for e in entries
               if e["month"] is not None and (months is None or e["month"] in months)]
    if not folders:
        return spark.createDataFrame([], entries[0]["layout"])
    return spark.read.schema(entries[0]["layout"]).parquet(*folders)


def publish(spark: SparkSession, root: str, parts: Sequence[NewMonths],
            check: Callable[[list], None] = lambda release: None) -> list:
    """Store the new months of all marts and publish them together; returns the release.

    ``check`` gets the release before readers do.  If it or a write fails, nothing is
    published and the folders of this run are removed.
    """
    root = root.rstrip("/")
    before, written, entries = current_release(spark, root), [], []
    number = int(before[0]["release"].split("-")[0]) + 1 if before else 1
    name = f"{number:012d}-{uuid.uuid4().hex[:12]}"
    try:
        for part in parts:
            folder = f"{root}/{part.mart}-{name}"
            made_here(spark, folder)()
            written.append(folder)
            marts.write_mart(part.rows, folder, part.date_col, part.sort_keys)
            layout = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in part.rows.schema)
            months = [(m, folder) for m in marts.stored_months(spark, folder)]
            months += [(e["month"], e["folder"]) for e in before
                       if e["mart"] == part.mart and e["month"] is not None and e["month"] < part.since]
            entries += [(name, part.mart, month, place, layout) for month, place in months or [(None, None)]]
        new = {part.mart for part in parts}
        entries += [(name, *e[1:]) for e in before if e["mart"] not in new]
        release = spark.createDataFrame(entries, ENTRY).coalesce(1)
        rows = release.collect()
        check(rows)
        release.write.mode("append").parquet(f"{root}/releases")
    except BaseException:
        for folder in written:
            remove_own(spark, folder)
        raise
    return rows


def unused_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders of earlier releases that the latest one no longer reads."""
    entries = _all_entries(spark, root)
    if entries is None:
        return []
    used = {e["folder"] for e in current_release(spark, root)}
    return sorted({r[0] for r in entries.select("folder").distinct().collect()} - used - {None})
