import os

import pytest

from tests.model import checkout_model
from tillsight.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def location(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_validate_and_admit_match_sequential_model(spark, location):
    checks, admitted = checkout_model(location)
    got = {r.seq: (r.valid, r.reason, r.failed_line) for r in jobs.validate_sales_job(spark, location).collect()}
    assert got == checks
    got = {r.seq: (r.admitted, r.reason) for r in jobs.admit_sales_job(spark, location).collect()}
    assert got == admitted


def test_checkout_batch_posts_admitted_sales(spark, location):
    import tempfile

    from pyspark.sql import functions as F

    checks, admitted = checkout_model(location)
    out = tempfile.mkdtemp(prefix="tillsight-checkout-")
    got = {r.seq: (r.accepted, r.reason) for r in jobs.checkout_batch_job(spark, location, out).collect()}
    want = {}
    for seq, (valid, reason, _) in checks.items():
        want[seq] = (True, None) if valid and admitted[seq][0] else (False, reason or admitted[seq][1])
    assert got == want
    heads = spark.read.parquet(f"{out}/new_transactions.parquet")
    assert heads.count() == sum(1 for v in want.values() if v[0])
    assert heads.select("reference_no").distinct().count() == heads.count()
    lines = spark.read.parquet(f"{out}/new_transaction_items.parquet")
    moves = spark.read.parquet(f"{out}/new_stock_movements.parquet")
    assert moves.count() == lines.count()
    # The products snapshot equals opening stock minus what admitted sales took.
    taken = lines.groupBy("product_id").agg(F.sum("quantity").alias("q"))
    prods = spark.read.parquet(f"{out}/products.parquet").select("id", "stock_qty")
    before = spark.read.parquet(f"{location}/products.parquet").select("id", F.col("stock_qty").alias("s0"))
    bad = prods.join(before, "id").join(taken.withColumnRenamed("product_id", "id"), "id", "left").where(
        F.col("stock_qty") != F.col("s0") - F.coalesce("q", F.lit(0)))
    assert bad.count() == 0
    assert prods.where(F.col("stock_qty") < 0).join(before.where(F.col("s0") >= 0), "id").count() == 0
