"""Planning and account reports, against SQL on the same tables; forecasts against what was really sold."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tillsight.operators import forecast
from tillsight.plans import jobs
from tillsight.sources.store import load_store

CASES = {
    "bought_together": jobs.bought_together_report,
    "credit_aging": jobs.credit_aging_report,
    "daily_receivables": jobs.daily_receivables_report,
    "daily_journal": jobs.daily_journal_report,
}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, size):
    location = os.path.join(os.environ["TEST_DATA_DIR"], size)
    assert_same(CASES[name](spark, location), location, name)


def test_pair_that_just_reaches_the_share_counts(spark):
    sales = spark.createDataFrame([(i, "completed") for i in range(3000)], "id long, status string")
    items = spark.createDataFrame([(i, p) for i in range(3000) for p in ([1, 2, 2] if i < 3 else [1, 3] if i < 5 else [1])], "transaction_id long, product_id long")
    from tillsight.operators.baskets import bought_together

    assert [tuple(r)[:3] for r in bought_together(sales, items).collect()] == [(1, 2, 3)]


@pytest.mark.parametrize("as_of", ["2025-06-23", "2025-05-12", "2025-03-03", "2024-12-09"])
def test_forecast_beats_last_week(spark, sf001, as_of):
    s = load_store(spark, sf001, ["transactions", "transaction_items", "products"])
    day = dt.date.fromisoformat(as_of)
    known = s.transactions.where(F.to_date("created_at") <= F.lit(day))
    got = {r.product_id: r.units for r in jobs.demand_forecast_report(spark, sf001, as_of).collect()}
    assert got == {r.product_id: r.units for r in forecast.demand_forecast(known, s.transaction_items, s.products, as_of).collect()}
    assert len(got) == s.products.where("is_active").count() and min(got.values()) >= 0
    real, plain = (
        {r.product_id: r.weeks[0] for r in forecast.weekly_units(s.transactions, s.transaction_items, d, 1).collect()} for d in (day + dt.timedelta(days=7), day)
    )
    assert sum((u - real.get(p, 0)) ** 2 for p, u in got.items()) < sum((plain.get(p, 0) - real.get(p, 0)) ** 2 for p in got)
