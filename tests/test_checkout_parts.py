import os

import pytest
from pyspark.sql import functions as F

from tests.model import cart_model, reference_model, throttle_model, void_model
from tillsight.plans import jobs
from tillsight.sources.schemas import POST_STRUCT


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def location(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_cart_lines_pricing_and_totals(spark, location):
    kept, merged, priced, orders = cart_model(location)
    got = {(r.seq, r.line_no): (r.product_id, r.quantity, r.discount_pct) for r in
           jobs.explode_carts_job(spark, location).collect()}
    assert got == kept
    got = {(r.seq, r.product_id): (r.requested, r.quantity) for r in
           jobs.consolidate_carts_job(spark, location).collect()}
    assert got == merged
    got = {(r.seq, r.line_no): (r.product_name, r.unit_price, r.buy_price, r.line_total, r.priced) for r in
           jobs.price_lines_job(spark, location).collect()}
    assert got == priced
    got = {r.seq: (r.subtotal, r.discount_amount, r.grand_total, r.tax_amount, r.amount_tendered, r.change_due)
           for r in jobs.price_orders_job(spark, location).collect()}
    assert got == orders


def test_reference_numbers(spark, location):
    got = {r.seq: r.reference_no for r in jobs.assign_reference_numbers_job(spark, location).collect()}
    assert got == reference_model(location)


def test_void_batch(spark, location):
    got = {r.seq: (r.transaction_id, r.accepted, r.reason, r.restored_units, r.credit_reversed) for r in
           jobs.void_batch_job(spark, location).collect()}
    assert got == void_model(location)


def test_throttled_attempts(spark, location):
    got = {r.seq: (r.window_start, r.attempt_no, r.denied) for r in jobs.throttled_attempts_job(spark, location).collect()}
    assert got == throttle_model(location)


def _posts(spark, carts):
    rows = [(i, None, 1, "transactions", "create", (c, "cash", "100")) for i, c in enumerate(carts, 1)]
    known = "items string, payment_method string, amount_tendered string"
    posts = spark.createDataFrame(rows, f"seq long, event_ts timestamp_ntz, user_id long, page string, action string, p struct<{known}>")
    given = {"items", "payment_method", "amount_tendered"}
    fields = [F.col(f"p.{f}") if f in given else F.lit(None).cast("string").alias(f) for f in POST_STRUCT.names]
    return posts.withColumn("post", F.struct(*fields)).drop("p")


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()
