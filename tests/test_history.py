"""Reports on the store's past, against SQL on the same tables and on small rows made up for the tests."""

import datetime as dt
import os

import pytest

from tests.oracle import assert_same
from tillsight.functions.scan import runs, seq_chunk
from tillsight.operators import history
from tillsight.plans import jobs
from tillsight.sources.store import load_store

CASES = {
    "product_history": jobs.product_history_report,
    "stockout_losses": jobs.stockout_losses_report,
    "close_revisions": jobs.close_revisions_report,
    "month_end_position": jobs.month_end_position_report,
    "reconcile_postings": jobs.reconcile_postings_report,
}


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, size):
    location = os.path.join(os.environ["TEST_DATA_DIR"], size)
    assert_same(CASES[name](spark, location), location, name)


@pytest.mark.parametrize("width", [1, 3, 100])
def test_runs_do_not_depend_on_chunks(spark, width):
    states = [1, 1, None, None, 1, 2, 2, 2, 2, 1, 1, None]
    df = spark.createDataFrame([("k", i, s) for i, s in enumerate(states)], "k string, seq long, s int")
    got = runs(df, ["k"], ["seq"], ["s"], seq_chunk(width=width)).orderBy("began").collect()
    assert [(r.s, r.began.seq, r.until.seq) for r in got] == [(1, 0, 1), (None, 2, 3), (1, 4, 4), (2, 5, 8), (1, 9, 10), (None, 11, 11)]


def _move(id, product, kind, change, before, day, hour=12):
    return id, product, kind, change, before, before + change, dt.datetime(2025, 6, day, hour)


def test_stockout_counts_sales_at_both_ends_of_the_earlier_days(spark):
    rows = [
        (1, 7, "sale", -5, 20, 15, dt.datetime(2025, 5, 13, 12)),  # exactly 28 days before the gap
        _move(2, 7, "sale", -1, 15, 1), _move(3, 7, "void", 1, 14, 2), _move(4, 7, "sale", -15, 15, 10),
        _move(5, 7, "sale", -1, 0, 11), _move(6, 7, "restock", 9, -1, 12), _move(7, 7, "sale", -8, 8, 30),
    ]
    ddl = "id long, product_id long, type string, qty_change int, qty_before int, qty_after int, created_at timestamp_ntz"
    got = {r.movement_id: r for r in history.stockout_losses(spark.createDataFrame(rows, ddl), "2025-06-30").collect()}
    assert sorted(got) == [4, 7]
    assert (got[4].days, got[4].daily_units, got[4].lost_units) == (2.0, 21 / 28, 2 * 21 / 28)
    assert got[7].ended is None and got[7].days == 0.5 and got[7].daily_units == 24 / 28


def test_empty_tables_give_empty_reports(spark, sf0001):
    s = load_store(spark, sf0001)
    none = {t: getattr(s, t).limit(0) for t in ("products", "stock_movements", "transactions", "transaction_items", "credit_ledger", "customers", "cash_fund")}
    assert history.month_end_position(*none.values()).collect() == []
    assert history.product_history(none["transactions"], none["transaction_items"]).collect() == []
    assert history.stockout_losses(none["stock_movements"]).collect() == []


def test_tasks_that_reconcile_postings_grow_with_the_lines(spark, sf0001, monkeypatch):
    s = load_store(spark, sf0001, ["transactions", "transaction_items", "stock_movements", "credit_ledger"])
    want = sorted(map(str, history.reconcile_postings(s.transactions, s.transaction_items, s.stock_movements, s.credit_ledger).collect()))
    monkeypatch.setattr(history, "LINES_PER_TASK", s.transaction_items.count() // 20)
    got = history.reconcile_postings(s.transactions, s.transaction_items, s.stock_movements, s.credit_ledger)
    assert got.rdd.getNumPartitions() > 20 and sorted(map(str, got.collect())) == want
