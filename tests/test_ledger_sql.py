import pytest

from tests.oracle import assert_same
from tillsight.plans import jobs

CASES = {
    "profit_and_loss": jobs.profit_and_loss_report,
    "period_summaries": jobs.period_summaries_report,
    "orphan_rows": jobs.orphan_rows_job,
    "reconcile_header_totals": jobs.reconcile_header_totals_job,
    "guard_product_deletes": jobs.guard_product_deletes_job,
    "purge_pending": jobs.purge_pending_job,
    "post_sales": jobs.post_sales_job,
    "credit_balance_replay": jobs.credit_balance_replay_job,
    "reconcile_stock": jobs.reconcile_stock_job,
    "stock_ledger": jobs.stock_ledger_job,
    "stock_change_audit": jobs.stock_change_audit_job,
    "load_store": jobs.load_store_job,
    "transaction_detail": jobs.transaction_detail_report,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, name, scale):
    import os

    loc = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(CASES[name](spark, loc), loc, name)
