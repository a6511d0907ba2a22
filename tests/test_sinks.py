import os
import tempfile

from tillsight.plans import jobs
from tillsight.sources import sinks


def test_csv_has_bom_header_and_quotes(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="tillsight-csv-"), "report")
    # Made-up labels with a comma, a quote and a line break.
    df = spark.createDataFrame([('a,b', 1), ('say "hi"', 2), ("two\nlines", 3)], "label string, n long")
    assert sinks.export_csv(df, out)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    raw = open(os.path.join(out, files[0]), encoding="utf-8").read()
    assert raw.startswith("﻿label,n\n")
    assert '"a,b",1' in raw and '"say ""hi""",2' in raw
    back = sinks.read_csv_report(spark, out, "label string, n long").collect()
    assert sorted((r.label, r.n) for r in back) == [("a,b", 1), ("say \"hi\"", 2), ("two\nlines", 3)]


def test_empty_report_writes_no_file(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="tillsight-csv-"), "report")
    assert not sinks.export_csv(spark.createDataFrame([], "label string, n long"), out)
    assert not os.path.exists(out)


def test_payment_report_round_trips(spark, sf001):
    got = {r.payment_method: (r.transactions, r.total_amount) for r in jobs.export_report_csv_job(spark, sf001).collect()}
    want = {r.payment_method: (r.transactions, r.total_amount) for r in jobs.sales_by_payment_report(spark, sf001).collect()}
    assert got == want


def test_history_rerun_replaces_partitions(spark, sf0001):
    out = tempfile.mkdtemp(prefix="tillsight-history-")
    first = sorted(jobs.partition_sales_history_job(spark, sf0001, out).collect())
    second = sorted(jobs.partition_sales_history_job(spark, sf0001, out).collect())
    assert first == second
    assert sum(r.headers for r in first) == spark.read.parquet(os.path.join(sf0001, "transactions.parquet")).count()


def test_receipts_json_keeps_nulls(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="tillsight-json-"), "receipts")
    rows = jobs.export_receipts_json_job(spark, sf0001, out).collect()
    assert len(rows) == spark.read.parquet(os.path.join(sf0001, "transactions.parquet")).count()
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.endswith(".json"))
    assert '"customer_id":null' in text


def test_reports_over_partitioned_history_prune_dates(spark, sf001):
    from tillsight.operators import reports
    from tillsight.sources.store import load_history, load_store

    out = tempfile.mkdtemp(prefix="tillsight-history-")
    jobs.partition_sales_history_job(spark, sf001, out).collect()
    flat = load_store(spark, sf001, ["transactions", "transaction_items", "products", "categories", "users"])
    hist = load_history(spark, out, flat)
    a = reports.sales_by_day(hist, "2025-06-01", "2025-06-30")
    b = reports.sales_by_day(flat, "2025-06-01", "2025-06-30")
    assert sorted(a.collect()) == sorted(b.collect())
    plan = a._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_date" in plan
