import pytest

from tests.oracle import assert_same
from tillsight.operators import dashboard
from tillsight.plans import jobs
from tillsight.sources.store import load_store

CASES = {
    "stock_alert_counts": jobs.stock_alert_counts_report,
    "receivables_summary": jobs.receivables_summary_report,
    "hourly_sales": jobs.hourly_sales_report,
    "hourly_sales_dense": jobs.hourly_sales_dense_report,
    "trailing_daily_sales": jobs.trailing_daily_sales_report,
    "top_products": jobs.top_products_report,
    "low_stock_alerts": jobs.low_stock_alerts_report,
    "expiry_alerts": jobs.expiry_alerts_report,
    "payment_mix": jobs.payment_mix_report,
    "cash_fund_balance": jobs.cash_fund_balance_report,
    "z_reading": jobs.z_reading_report,
    "product_status": jobs.product_status_report,
    "search_products": jobs.search_products_report,
    "search_customers": jobs.search_customers_report,
    "list_transactions": jobs.list_transactions_report,
    "list_expenses": jobs.list_expenses_report,
    "list_users": jobs.list_users_report,
    "dimension_values": jobs.dimension_values_report,
    "customer_statement": jobs.customer_statement_report,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    assert_same(CASES[name](spark, sf001), sf001, name)


def test_close_summary_matches_sql(spark, sf001):
    s = load_store(spark, sf001)
    assert_same(dashboard.close_summary(s), sf001, "end_of_day_close")
