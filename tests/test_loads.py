"""Load jobs and pre-load checks against SQL and against their own guarantees."""

import pytest

from marthouse import config
from marthouse.plans import sql
from marthouse.plans.retail import base
from marthouse.sources.extracts import csv_scan, csv_write


def test_csv_keeps_texts_that_read_like_its_marker_for_null(spark, tmp_path):
    texts = [None, "", "\\N", "\\\\N", "\\N\n", "N", " \\N", '"\\N"', "a\\", "é,\n\"b\""]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, `a text` string")
    csv_write(rows, str(tmp_path / "extract"))
    assert sorted(map(tuple, csv_scan(spark, str(tmp_path / "extract"), rows.schema).collect())) == list(enumerate(texts))
