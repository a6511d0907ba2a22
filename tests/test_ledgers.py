import os

import pytest

from tests.model import credit_model, fund_model, restock_model
from tillsight.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def location(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_credit_batch_matches_sequential_model(spark, location):
    got = {r.seq: (r.accepted, r.reason, r.applied, r.balance_after) for r in
           jobs.credit_batch_job(spark, location).collect()}
    assert got == credit_model(location)


def test_fund_batch_matches_sequential_model(spark, location):
    got = {r.seq: (r.accepted, r.reason, r.balance) for r in jobs.fund_batch_job(spark, location).collect()}
    assert got == fund_model(location)


def test_restock_batch_matches_sequential_model(spark, location):
    got = {r.seq: (r.accepted, r.reason, r.qty_before, r.qty_after) for r in
           jobs.restock_batch_job(spark, location).collect()}
    assert got == restock_model(location)


def test_stock_ledger_chains(spark, sf001):
    rows = jobs.stock_ledger_job(spark, sf001).collect()
    assert all(r.computed_after == r.computed_before + r.qty_change for r in rows)


def test_closing_stock_is_last_rebuilt_quantity(spark, sf001):
    from pyspark.sql import functions as F

    got = {r.product_id: r.closing for r in jobs.closing_stock_job(spark, sf001).collect()}
    led = jobs.stock_ledger_job(spark, sf001)
    moves = spark.read.parquet(f"{sf001}/stock_movements.parquet").select("id", "created_at")
    last = led.join(moves, "id").groupBy("product_id").agg(
        F.max(F.struct("created_at", "id", "computed_after")).getField("computed_after").alias("c"))
    assert got == {r.product_id: r.c for r in last.collect()}
