"""The nightly run against the SQL of its marts, and what readers find after a stop."""

import glob

import pytest

from marthouse.plans import sql
from marthouse.plans.loads import nightly
from marthouse.plans.retail import base
from marthouse.sources import releases
from marthouse.sources.tables import Sources


def test_readers_keep_the_old_marts_after_a_stop(spark, small_dir, tmp_path, monkeypatch):
    root, s = str(tmp_path / "marts"), Sources(spark, small_dir)

    def run():
        return sorted(map(tuple, nightly.refresh_daily_marts(s, root).collect()))

    def published():
        return sorted(map(tuple, nightly.stored_totals(spark, releases.current_release(spark, root)).collect()))

    first, folders = run(), set(glob.glob(f"{root}/*"))
    assert first == published()
    assert releases.unused_folders(spark, root) == []

    write, written = releases.marts.write_mart, []

    def stop(rows, folder, *args):
        if len(written) == 2:
            raise RuntimeError("stopped")
        written.append(folder)
        write(rows, folder, *args)

    monkeypatch.setattr(releases.marts, "write_mart", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        run()
    assert len(written) == 2 and published() == first and set(glob.glob(f"{root}/*")) == folders
    monkeypatch.setattr(releases.marts, "write_mart", write)

    # a sales mart that lacks rows is not published, and neither are the others
    full = nightly.sales.sales_lines_mart
    monkeypatch.setattr(nightly.sales, "sales_lines_mart", lambda *args: full(*args).where("line_no > 1"))
    with pytest.raises(nightly.MartDiffersError):
        run()
    assert published() == first and set(glob.glob(f"{root}/*")) == folders
    monkeypatch.setattr(nightly.sales, "sales_lines_mart", full)

    assert run() == first == published()
    assert len(releases.unused_folders(spark, root)) == 3


def test_the_sources_are_joined_once_for_all_marts(spark, small_dir, tmp_path, monkeypatch):
    join, joined = base.latest_orders, []
    monkeypatch.setattr(base, "latest_orders", lambda orders: joined.append(1) or join(orders))
    nightly.refresh_daily_marts(Sources(spark, small_dir), str(tmp_path / "marts"))
    assert len(joined) == 1
