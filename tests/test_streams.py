"""Streaming jobs: final results against SQL, and restarts that replay or resume batches."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from marthouse.plans import sql
from marthouse.streaming import counts, jobs, orders, sales_mart, storage
from tests.conftest import duck_over
from tests.support import assert_same

CASES = {
    "orders_upsert_stream": jobs.orders_upsert_stream_query,
    "store_daily_revenue_stream": jobs.store_daily_revenue_stream_query,
    "sales_mart_stream": jobs.sales_mart_stream_query,
    "staff_message_counts_stream": jobs.staff_message_counts_stream_query,
    "payment_daily_totals_stream": jobs.payment_daily_totals_stream_query,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf_dir, duck, name):
    assert_same(CASES[name](spark, sf_dir), duck, sql.sql_text("streaming", name))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    assert_same(CASES[name](spark, odd_dir), duck_odd, sql.sql_text("streaming", name))


def _split(source_dir, name, sort_key, descending, parts):
    """The table as ``parts`` files, in the given arrival order."""
    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
    order = pc.sort_indices(table, [(sort_key, "descending" if descending else "ascending")])
    table = table.take(order)
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def _deliver(folder, name, chunk, index):
    os.makedirs(os.path.join(folder, f"{name}.parquet"), exist_ok=True)
    pq.write_table(chunk, os.path.join(folder, f"{name}.parquet", f"part-{index:03d}.parquet"))


def _forget_last_commit(checkpoint):
    """Make the next start replay the last batch, as after a stop before its commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_orders_upsert_resumes_and_replays(spark, small_dir):
    # newest versions first, so older versions arrive later and must change nothing
    chunks = _split(small_dir, "sales_orders", "modified_at", True, 4)
    work = tempfile.mkdtemp(prefix="orders-stream-")
    src, target, ck = f"{work}/src", f"{work}/orders", f"{work}/ck"
    _deliver(src, "sales_orders", chunks[0], 0)
    _deliver(src, "sales_orders", chunks[1], 1)
    orders.run_orders_upsert(spark, src, target, ck, max_files_per_trigger=1)
    _deliver(src, "sales_orders", chunks[2], 2)
    _deliver(src, "sales_orders", chunks[3], 3)
    _deliver(src, "sales_orders", chunks[1], 4)   # a file delivered twice
    orders.run_orders_upsert(spark, src, target, ck, max_files_per_trigger=1)
    _forget_last_commit(ck)
    orders.run_orders_upsert(spark, src, target, ck, max_files_per_trigger=1)
    assert_same(orders.read_orders(spark, target), duck_over(small_dir),
                sql.sql_text("streaming", "orders_upsert_stream"))


def test_merged_batches_hold_each_order_once(spark, small_dir, monkeypatch):
    monkeypatch.setattr(storage, "MERGE_FROM", 2)
    work = tempfile.mkdtemp(prefix="orders-merge-")
    src, target, ck = f"{work}/src", f"{work}/orders", f"{work}/ck"
    for k, chunk in enumerate(_split(small_dir, "sales_orders", "modified_at", False, 7)):
        _deliver(src, "sales_orders", chunk, k)
    orders.run_orders_upsert(spark, src, target, ck, max_files_per_trigger=1)
    merged = spark.read.parquet(f"{target}/merged=6")
    assert merged.count() == merged.select("order_id").distinct().count()
    assert len(os.listdir(target)) < 8  # replaced folders have gone
    # a merge that was stopped leaves a folder without its mark; readers keep to the whole ones
    os.remove(f"{target}/merged=6/_SUCCESS")
    assert_same(orders.read_orders(spark, target), duck_over(small_dir),
                sql.sql_text("streaming", "orders_upsert_stream"))


def test_sales_mart_takes_lines_before_their_order_and_late_edits(spark, small_dir):
    work = tempfile.mkdtemp(prefix="sales-mart-")
    src, target, ck = f"{work}/src", f"{work}/mart", f"{work}/ck"
    heads = _split(small_dir, "sales_orders", "modified_at", True, 3)
    lines = _split(small_dir, "sales_lines", "order_id", False, 3)
    _deliver(src, "sales_lines", lines[0], 0)
    _deliver(src, "sales_orders", heads[2], 0)     # oldest versions first
    sales_mart.run_sales_mart(spark, src, target, ck, max_files_per_trigger=1)
    for k in (1, 2):
        _deliver(src, "sales_lines", lines[k], k)
        _deliver(src, "sales_orders", heads[2 - k], k)
    _deliver(src, "sales_lines", lines[0], 3)      # delivered twice
    _forget_last_commit(ck)
    sales_mart.run_sales_mart(spark, src, target, ck, max_files_per_trigger=1)
    assert_same(sales_mart.read_sales_mart(spark, target), duck_over(small_dir),
                sql.sql_text("streaming", "sales_mart_stream"))


def test_store_daily_revenue_applies_late_edits_once(spark, small_dir):
    chunks = _split(small_dir, "sales_orders", "modified_at", False, 4)
    work = tempfile.mkdtemp(prefix="revenue-stream-")
    src, root, ck = f"{work}/src", f"{work}/out", f"{work}/ck"
    _deliver(src, "sales_orders", chunks[0], 0)
    _deliver(src, "sales_orders", chunks[1], 1)
    orders.run_store_daily_revenue(spark, src, root, ck, max_files_per_trigger=1)
    _forget_last_commit(ck)
    _deliver(src, "sales_orders", chunks[2], 2)
    _deliver(src, "sales_orders", chunks[0], 3)   # re-export of old versions
    _deliver(src, "sales_orders", chunks[3], 4)
    orders.run_store_daily_revenue(spark, src, root, ck, max_files_per_trigger=1)
    assert_same(orders.read_store_daily_revenue(spark, root), duck_over(small_dir),
                sql.sql_text("streaming", "store_daily_revenue_stream"))


def test_message_counts_resume_in_arrival_order(spark, small_dir):
    chunks = _split(small_dir, "chat_messages", "received_at", False, 3)
    work = tempfile.mkdtemp(prefix="messages-stream-")
    src, root = f"{work}/src", f"{work}/out"
    _deliver(src, "chat_messages", chunks[0], 0)
    counts.run_staff_message_counts(spark, src, root, max_files_per_trigger=1)
    _deliver(src, "chat_messages", chunks[1], 1)
    _deliver(src, "chat_messages", chunks[0], 2)  # repeated delivery
    _deliver(src, "chat_messages", chunks[2], 3)
    counts.run_staff_message_counts(spark, src, root, max_files_per_trigger=1)
    assert_same(counts.read_staff_message_counts(spark, root), duck_over(small_dir),
                sql.sql_text("streaming", "staff_message_counts_stream"))


def test_payment_totals_count_each_payment_once(spark, small_dir):
    chunks = _split(small_dir, "payments", "payment_id", False, 3)
    work = tempfile.mkdtemp(prefix="payments-stream-")
    src, root = f"{work}/src", f"{work}/out"
    _deliver(src, "payments", chunks[0], 0)
    _deliver(src, "payments", chunks[1], 1)
    counts.run_payment_daily_totals(spark, src, root, max_files_per_trigger=1)
    _forget_last_commit(f"{root}/_checkpoints/totals")
    _deliver(src, "payments", chunks[1], 2)       # repeated delivery
    _deliver(src, "payments", chunks[2], 3)
    counts.run_payment_daily_totals(spark, src, root, max_files_per_trigger=1)
    assert_same(counts.read_payment_daily_totals(spark, root), duck_over(small_dir),
                sql.sql_text("streaming", "payment_daily_totals_stream"))
