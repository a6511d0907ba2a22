"""Jobs: each reads the tables it needs from a store location and runs one operator.

Every job takes ``(spark, location)``, where ``location`` is the folder that
holds the store's tables as ``<name>.parquet``, and returns a lazy
DataFrame. Optional arguments are the operator's parameters with the
store's defaults: the report range 2023-01-01 to 2025-06-30 and the
business date 2025-06-30.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import (
    audit,
    baskets,
    checkout,
    dashboard,
    forecast,
    history,
    journal,
    ledgers,
    lookups,
    maintenance,
    posting,
    posts,
    quality,
    receivables,
    replay,
    reports,
    security,
)
from tillsight.plans import checkout as plan_checkout
from tillsight.plans import events
from tillsight.session import checkpoint_root, work_dir
from tillsight.sources import sinks
from tillsight.sources.store import load_store, table_path, table_row_counts
from tillsight.streaming import live

FROM, TO, AS_OF = reports.DEFAULT_FROM, reports.DEFAULT_TO, reports.DEFAULT_TO


def _store(spark: SparkSession, location: str, *tables: str):
    return load_store(spark, location, tables)


_SALES = ("transactions", "transaction_items", "products", "categories", "users")


def sales_by_day_report(spark, location, date_from=FROM, date_to=TO, category_id=None, user_id=None) -> DataFrame:
    return reports.sales_by_day(_store(spark, location, *_SALES), date_from, date_to, category_id, user_id)


def sales_by_day_store_report(spark, location, date_from=FROM, date_to=TO, category_id=None, user_id=None):
    return reports.sales_by_day(_store(spark, location, *_SALES), date_from, date_to, category_id, user_id, compat=True)


def sales_by_week_report(spark, location, date_from=FROM, date_to=TO, category_id=None, user_id=None):
    return reports.sales_by_week(_store(spark, location, *_SALES), date_from, date_to, category_id, user_id)


def sales_by_week_store_report(spark, location, date_from=FROM, date_to=TO):
    return reports.sales_by_week(_store(spark, location, *_SALES), date_from, date_to, compat=True)


def sales_by_month_report(spark, location, date_from=FROM, date_to=TO, category_id=None, user_id=None):
    return reports.sales_by_month(_store(spark, location, *_SALES), date_from, date_to, category_id, user_id)


def sales_by_month_store_report(spark, location, date_from=FROM, date_to=TO):
    return reports.sales_by_month(_store(spark, location, *_SALES), date_from, date_to, compat=True)


def sales_by_product_report(spark, location, date_from=FROM, date_to=TO, category_id=None, user_id=None):
    return reports.sales_by_product(_store(spark, location, *_SALES), date_from, date_to, category_id, user_id)


def sales_by_category_report(spark, location, date_from=FROM, date_to=TO, category_id=None, user_id=None):
    return reports.sales_by_category(_store(spark, location, *_SALES), date_from, date_to, category_id, user_id)


def sales_by_cashier_report(spark, location, date_from=FROM, date_to=TO, category_id=None, user_id=None):
    return reports.sales_by_cashier(_store(spark, location, *_SALES), date_from, date_to, category_id, user_id)


def sales_by_payment_report(spark, location, date_from=FROM, date_to=TO, category_id=None, user_id=None):
    return reports.sales_by_payment(_store(spark, location, *_SALES), date_from, date_to, category_id, user_id)


def daily_net_sales_report(spark, location, date_from=FROM, date_to=TO):
    return reports.daily_net_sales(_store(spark, location, "transactions"), date_from, date_to)


def sales_summary_report(spark, location, date_from=FROM, date_to=TO):
    return reports.sales_summary(_store(spark, location, "transactions"), date_from, date_to)


def gross_profit_report(spark, location, date_from=FROM, date_to=TO):
    return reports.gross_profit(_store(spark, location, "transactions", "transaction_items"), date_from, date_to)


def expense_total_report(spark, location, date_from=FROM, date_to=TO):
    return reports.expense_total(_store(spark, location, "expenses"), date_from, date_to)


def profit_and_loss_report(spark, location, date_from=FROM, date_to=TO):
    s = _store(spark, location, "transactions", "transaction_items", "expenses")
    return reports.profit_and_loss(s, date_from, date_to)


def period_summaries_report(spark, location, as_of=AS_OF):
    return reports.period_summaries(_store(spark, location, "transactions", "transaction_items", "expenses"), as_of)


def month_to_date_sales_report(spark, location, as_of=AS_OF):
    return reports.month_to_date_sales(_store(spark, location, "transactions"), as_of)


def profit_margin_report(spark, location):
    return reports.profit_margin(_store(spark, location, "transactions", "transaction_items"))


# Dashboard figures and alert lists.


def stock_alert_counts_report(spark, location, as_of=AS_OF):
    return dashboard.stock_alert_counts(_store(spark, location, "products"), as_of)


def receivables_summary_report(spark, location, q=None):
    return dashboard.receivables_summary(_store(spark, location, "customers"), q)


def hourly_sales_report(spark, location):
    return dashboard.hourly_sales(_store(spark, location, "transactions"))


def hourly_sales_dense_report(spark, location, day=AS_OF):
    return dashboard.hourly_sales_dense(_store(spark, location, "transactions"), day)


def trailing_daily_sales_report(spark, location, as_of=AS_OF, days=7):
    return dashboard.trailing_daily_sales(_store(spark, location, "transactions"), as_of, days)


def top_products_report(spark, location, k=10):
    return dashboard.top_products(_store(spark, location, "transactions", "transaction_items"), k)


def low_stock_alerts_report(spark, location, k=8):
    return dashboard.low_stock_alerts(_store(spark, location, "products", "categories"), k)


def expiry_alerts_report(spark, location, as_of=AS_OF, days=14, k=8):
    return dashboard.expiry_alerts(_store(spark, location, "products"), as_of, days, k)


def payment_mix_report(spark, location):
    return dashboard.payment_mix(_store(spark, location, "transactions"))


def cash_fund_balance_report(spark, location):
    return dashboard.cash_fund_balance(_store(spark, location, "cash_fund"))


def z_reading_report(spark, location):
    return dashboard.z_reading(_store(spark, location, "transactions"))


def dashboard_snapshot_report(spark, location, as_of=AS_OF):
    s = _store(spark, location, "transactions", "transaction_items", "products", "categories", "customers", "cash_fund")
    return dashboard.dashboard_snapshot(s, as_of)


# Lookups.
def search_products_report(spark, location, q=None, category_id=None, low_only=False, expiry_days=0, as_of=AS_OF,
                           limit=500):
    s = _store(spark, location, "products", "categories")
    return lookups.search_products(s, q, category_id, low_only, expiry_days, as_of, limit)


def product_status_report(spark, location, as_of=AS_OF):
    return lookups.product_status(_store(spark, location, "products"), as_of)


def search_customers_report(spark, location, q=None):
    return lookups.search_customers(_store(spark, location, "customers"), q)


def list_transactions_report(spark, location, date_from=FROM, date_to=TO, status=None, limit=100):
    s = _store(spark, location, "transactions", "transaction_items", "users", "customers")
    return lookups.list_transactions(s, date_from, date_to, status, limit)


def transaction_detail_report(spark, location, ids=None):
    s = _store(spark, location, "transactions", "transaction_items", "users", "customers")
    return lookups.transaction_detail(s, ids)


def list_expenses_report(spark, location, date_from=FROM, date_to=TO):
    return lookups.list_expenses(_store(spark, location, "expenses", "users"), date_from, date_to)


def list_users_report(spark, location):
    return lookups.list_users(_store(spark, location, "users"))


def dimension_values_report(spark, location):
    return lookups.dimension_values(_store(spark, location, "categories", "users", "customers"))


def customer_statement_report(spark, location, customer_id=None, k=50):
    return lookups.customer_statement(_store(spark, location, "credit_ledger", "users"), customer_id, k)


# Checkout in bulk.
def _checkout_parts(spark, location):
    s = _store(spark, location, "form_posts", "products", "customers", "transactions")
    reqs = checkout.checkout_requests(s.form_posts)
    return s, reqs, checkout.explode_carts(reqs)


def explode_carts_job(spark, location):
    return _checkout_parts(spark, location)[2]


def cart_rejects_job(spark, location):
    _, reqs, _ = _checkout_parts(spark, location)
    return checkout.cart_rejects(reqs)


def consolidate_carts_job(spark, location):
    s, _, lines = _checkout_parts(spark, location)
    return checkout.consolidate_carts(lines, s.products)


def price_lines_job(spark, location):
    s, _, lines = _checkout_parts(spark, location)
    return checkout.price_lines(lines, s.products)


def price_orders_job(spark, location):
    s, reqs, lines = _checkout_parts(spark, location)
    return checkout.price_orders(reqs, checkout.price_lines(lines, s.products))


def validate_sales_job(spark, location):
    s, reqs, lines = _checkout_parts(spark, location)
    return checkout.validate_sales(reqs, lines, s.products, s.customers)


def admit_sales_job(spark, location):
    s, reqs, lines = _checkout_parts(spark, location)
    checkpoint_root(spark)
    valid = checkout.validate_sales(reqs, lines, s.products, s.customers).where("valid").select("seq").checkpoint()
    orders = checkout.price_orders(reqs, checkout.price_lines(lines, s.products))
    fields = checkout.request_fields(reqs)
    demands = checkout.admission_demands(valid, lines, orders, fields, s.products, s.customers)
    return checkout.admit_sales(valid, demands)


def assign_reference_numbers_job(spark, location):
    s, reqs, _ = _checkout_parts(spark, location)
    return checkout.assign_reference_numbers(reqs, s.transactions)


def _persist(spark, name, output, tables):
    sinks.write_store(tables, output or work_dir(spark, name))


def checkout_batch_job(spark, location, output=None):
    s = _store(spark, location, "form_posts", "products", "customers", "transactions", "transaction_items",
               "stock_movements", "credit_ledger")
    b = plan_checkout.checkout_batch(s)
    _persist(spark, "checkout", output, {
        "new_transactions": b.headers, "new_transaction_items": b.lines, "new_stock_movements": b.movements,
        "new_credit_ledger": b.ledger, "products": b.products, "customers": b.customers, "decisions": b.decisions,
    })
    return b.decisions


def post_sales_job(spark, location, output=None):
    s = _store(spark, location, "transactions", "transaction_items", "customers", "products", "stock_movements",
               "credit_ledger")
    p = posting.post_sales(s)
    _persist(spark, "post-sales", output, {
        "transactions": p.transactions, "new_stock_movements": p.movements, "new_credit_ledger": p.ledger,
        "customers": p.customers, "products": p.products,
    })
    return p.result


def void_batch_job(spark, location, output=None):
    s = _store(spark, location, "form_posts", "transactions", "transaction_items", "customers", "products",
               "stock_movements")
    v = posting.void_sales(s)
    _persist(spark, "voids", output, {
        "transactions": v.transactions, "new_stock_movements": v.movements, "products": v.products,
        "customers": v.customers,
    })
    return v.result


def purge_pending_job(spark, location, output=None):
    p = posting.purge_pending(_store(spark, location, "transactions", "transaction_items"))
    _persist(spark, "purge", output, {"transactions": p.transactions, "transaction_items": p.transaction_items})
    return p.result


# Ledgers.
def stock_ledger_job(spark, location):
    return ledgers.stock_ledger(_store(spark, location, "stock_movements").stock_movements)


def reconcile_stock_job(spark, location):
    s = _store(spark, location, "products", "stock_movements")
    return ledgers.reconcile_stock(s.products, s.stock_movements)


def restock_batch_job(spark, location, output=None):
    r = ledgers.restock(_store(spark, location, "form_posts", "products", "stock_movements"))
    _persist(spark, "restock", output, {"new_stock_movements": r.movements, "products": r.products})
    return r.result


def credit_batch_job(spark, location, output=None):
    c = ledgers.credit_batch(_store(spark, location, "form_posts", "customers", "credit_ledger"))
    _persist(spark, "credit", output, {"new_credit_ledger": c.ledger, "customers": c.customers})
    return c.result


def fund_batch_job(spark, location, output=None):
    f = ledgers.fund_batch(_store(spark, location, "form_posts", "cash_fund"))
    _persist(spark, "fund", output, {"new_cash_fund": f.rows})
    return f.result


def credit_balance_replay_job(spark, location):
    return ledgers.credit_balance_replay(_store(spark, location, "credit_ledger", "transactions", "customers"))


# Data quality and upkeep.
_STORED = ("categories", "users", "products", "customers", "transactions", "transaction_items", "stock_movements",
           "credit_ledger", "expenses", "cash_fund")


def domain_violations_job(spark, location):
    return quality.domain_violations(_store(spark, location, *_STORED))


def unique_violations_job(spark, location):
    return quality.unique_violations(_store(spark, location, *_STORED))


def orphan_rows_job(spark, location):
    return quality.orphan_rows(_store(spark, location, *_STORED[:8]))


def reconcile_header_totals_job(spark, location):
    return quality.reconcile_header_totals(_store(spark, location, "transactions", "transaction_items"))


def cleanse_product_posts_job(spark, location):
    return quality.cleanse_product_posts(_store(spark, location, "form_posts").form_posts)


def deactivate_records_job(spark, location, output=None):
    u = maintenance.deactivate_records(_store(spark, location, "form_posts", "products", "customers", "users"))
    _persist(spark, "deactivate", output, u.tables)
    return u.result


def guard_product_deletes_job(spark, location):
    s = _store(spark, location, "products", "transactions", "transaction_items", "stock_movements")
    u = maintenance.guard_product_deletes(s)
    _persist(spark, "product-deletes", None, u.tables)
    return u.result


def product_upsert_job(spark, location, output=None):
    u = maintenance.product_upsert(_store(spark, location, "form_posts", "products", "categories"))
    _persist(spark, "products", output, u.tables)
    return u.result


def customer_upsert_job(spark, location, output=None):
    u = maintenance.customer_upsert(_store(spark, location, "form_posts", "customers"))
    _persist(spark, "customers", output, u.tables)
    return u.result


def user_upsert_job(spark, location, output=None):
    u = maintenance.user_upsert(_store(spark, location, "form_posts", "users"))
    _persist(spark, "users", output, u.tables)
    return u.result


def expense_upsert_job(spark, location, output=None):
    u = maintenance.expense_upsert(_store(spark, location, "form_posts", "expenses"))
    _persist(spark, "expenses", output, u.tables)
    return u.result


def expense_delete_job(spark, location, output=None):
    out = maintenance.expense_delete(_store(spark, location, "form_posts", "expenses"))
    output = output or work_dir(spark, "expense-deletes")
    sinks.write_store({"expenses": out}, output)
    return spark.read.parquet(f"{output}/expenses.parquet").select("id", "user_id", "amount", "expense_date")


def touch_headers_job(spark, location, output=None):
    """Headers touched by the arrival of their lines; the headers' snapshot is stored."""
    s = _store(spark, location, "transactions", "transaction_items")
    arrivals = spark.read.parquet(table_path(location, "item_arrivals")).select("id", "arrived_at")
    touched = maintenance.touch_headers(s.transactions, s.transaction_items, arrivals)
    _persist(spark, "touched", output, {"transactions": touched.drop("last_arrival")})
    return touched.select("id", "last_arrival", "updated_at")


def last_login_job(spark, location, output=None):
    s = _store(spark, location, "form_posts", "users")
    latest = maintenance.last_login(s)
    users = s.users.drop("last_login").join(latest.select("id", "last_login"), "id").select(*s.users.columns)
    _persist(spark, "logins", output, {"users": users})
    return latest


def stock_change_audit_job(spark, location, output=None):
    """Audit rows of all stock changes; those not yet in the audit table under ``output`` are added to it.

    Unless told otherwise, each store location has one lasting table under the checkpoint root.
    """
    s = _store(spark, location, "stock_movements", "products")
    rows = audit.stock_change_audit(s.stock_movements, s.products)
    output = output or f"{checkpoint_root(spark).rstrip('/')}/audit-{zlib.crc32(location.rstrip('/').encode()):08x}"
    sinks.append_new(rows, f"{output}/audit_log.parquet", "movement_id")
    return rows


def audit_trail_job(spark, location):
    s = _store(spark, location, "stock_movements", "products", "form_posts", "transactions", "transaction_items",
               "users", "customers")
    return audit.audit_trail(s, ledgers.restock(s).result, posting.void_sales(s).result)


# Sinks and streams. Each run writes under a new folder of the checkpoint root.
def load_store_job(spark, location):
    return table_row_counts(load_store(spark, location))


def export_report_csv_job(spark, location, date_from=FROM, date_to=TO, output=None):
    output = output or work_dir(spark, "payment-report-csv")
    report = reports.sales_by_payment(_store(spark, location, *_SALES), date_from, date_to)
    ddl = "payment_method string, transactions bigint, total_amount decimal(24,2)"
    if not sinks.export_csv(report, output):
        return spark.createDataFrame([], ddl)
    return sinks.read_csv_report(spark, output, ddl)


def export_receipts_json_job(spark, location, output=None):
    output = output or work_dir(spark, "receipts-json")
    s = _store(spark, location, "transactions", "transaction_items", "users", "customers")
    docs = sinks.receipt_documents(s)
    sinks.export_json(docs, output)
    return sinks.receipt_summary(spark.read.schema(docs.schema).json(output))


def partition_sales_history_job(spark, location, output=None):
    output = output or work_dir(spark, "sales-history")
    heads, lines = sinks.sale_history(_store(spark, location, "transactions", "transaction_items"))
    sinks.write_partitioned(heads, f"{output}/transactions", "sale_date")
    sinks.write_partitioned(lines, f"{output}/transaction_items", "sale_date")
    return sinks.history_report(
        spark.read.parquet(f"{output}/transactions"), spark.read.parquet(f"{output}/transaction_items")
    )


def end_of_day_close_job(spark, location, output=None):
    """Close every day: writes the summary, register readings, top ten products and hourly sales."""
    output = output or work_dir(spark, "day-close")
    close = dashboard.end_of_day_close(_store(spark, location, "transactions", "transaction_items", "expenses",
                                              "cash_fund"))
    for name in ("summary", "z_reading", "top_products", "hourly_sales"):
        getattr(close, name).write.mode("overwrite").parquet(f"{output}/{name}")
    return spark.read.schema(close.summary.schema).parquet(f"{output}/summary")


def _stream_dirs(spark, name, output):
    """Results and checkpoint of a stream; a job that is given the ``output`` of an earlier run goes on where it ended."""
    base = (output or work_dir(spark, name)).rstrip("/")
    return f"{base}/out", f"{base}/checkpoint"


def ingest_form_posts_job(spark, location, output=None):
    out, chk = _stream_dirs(spark, "post-log", output)
    live.ingest_form_posts(spark, location, out, chk)
    return live.read_post_log(spark, out)


def live_sales_job(spark, location, output=None):
    out, chk = _stream_dirs(spark, "live-sales", output)
    live.live_sales(spark, location, out, chk)
    return live.read_live_sales(spark, out)


def live_inventory_job(spark, location, output=None):
    out, chk = _stream_dirs(spark, "live-inventory", output)
    live.live_inventory(spark, location, out, chk)
    return live.read_live_inventory(spark, out, _store(spark, location, "products").products)


def live_transaction_status_job(spark, location, output=None):
    out, chk = _stream_dirs(spark, "live-status", output)
    live.live_transaction_status(spark, location, out, chk)
    return live.read_transaction_status(spark, out, _store(spark, location, "transactions").transactions)


def live_credit_job(spark, location, output=None):
    out, chk = _stream_dirs(spark, "live-credit", output)
    live.live_credit(spark, location, _store(spark, location, "customers").customers, out, chk)
    return live.read_live_credit(spark, out)


def live_cash_fund_job(spark, location, output=None):
    out, chk = _stream_dirs(spark, "live-fund", output)
    live.live_cash_fund(spark, location, out, chk)
    return live.read_live_cash_fund(spark, out, _store(spark, location, "cash_fund").cash_fund)


def throttled_attempts_job(spark, location, max_attempts=5, seconds=300):
    return security.throttled_attempts(_store(spark, location, "form_posts").form_posts, max_attempts, seconds)


def change_events_job(spark, location):
    s = _store(spark, location, "form_posts", "transactions", "transaction_items", "products", "categories",
               "customers", "users", "cash_fund", "stock_movements", "credit_ledger")
    return events.change_events(s)


# Queries beyond the store's own screens.
def closing_stock_job(spark, location):
    return ledgers.closing_stock(_store(spark, location, "stock_movements").stock_movements)


def live_payment_mix_job(spark, location, output=None):
    out, chk = _stream_dirs(spark, "live-mix", output)
    live.live_sales(spark, location, out, chk)
    return live.read_live_payment_mix(spark, out)


def live_top_products_job(spark, location, k=5, output=None):
    out, chk = _stream_dirs(spark, "live-products", output)
    live.live_top_products(spark, location, _store(spark, location, "transactions").transactions, out, chk)
    return live.read_top_products(spark, out, k)


def live_receivables_job(spark, location, output=None):
    out, chk = _stream_dirs(spark, "live-receivables", output)
    customers = _store(spark, location, "customers").customers
    live.live_credit(spark, location, customers, out, chk)
    return live.read_live_receivables(spark, out, customers)


def live_lockouts_job(spark, location, max_attempts=5, seconds=300, output=None):
    out, chk = _stream_dirs(spark, "live-lockouts", output)
    live.live_lockouts(spark, location, out, chk)
    return live.read_lockouts(spark, out, max_attempts, seconds)


# Planning and accounts.
def bought_together_report(spark, location, min_share=0.001):
    s = _store(spark, location, "transactions", "transaction_items")
    return baskets.bought_together(s.transactions, s.transaction_items, min_share)


def credit_aging_report(spark, location, as_of=AS_OF):
    s = _store(spark, location, "credit_ledger", "transactions")
    return receivables.credit_aging(s.credit_ledger, s.transactions, as_of)


def daily_receivables_report(spark, location):
    s = _store(spark, location, "credit_ledger", "transactions", "customers")
    return receivables.daily_receivables(s.credit_ledger, s.transactions, s.customers)


def demand_forecast_report(spark, location, as_of="2025-06-23"):
    s = _store(spark, location, "transactions", "transaction_items", "products")
    return forecast.demand_forecast(s.transactions, s.transaction_items, s.products, as_of)


def daily_journal_report(spark, location):
    s = _store(spark, location, "transactions", "credit_ledger", "expenses")
    return journal.daily_journal(s.transactions, s.credit_ledger, s.expenses)


def apply_post_log_job(spark, location, output=None):
    """Apply the whole post log in order to one shared state; stores new rows and snapshots and returns a row per request."""
    done = replay.replay(_store(spark, location, "form_posts", "categories", "products", "customers", "transactions", "transaction_items", "stock_movements", "credit_ledger"))
    _persist(spark, "post-log", output, {
        "new_transactions": done.headers, "new_transaction_items": done.lines, "voided_transactions": done.voided,
        "new_stock_movements": done.movements, "new_credit_ledger": done.ledger, "products": done.products, "customers": done.customers,
    })
    return done.result


def checkout_rejects_job(spark, location):
    s = _store(spark, location, "form_posts", "products", "customers")
    return plan_checkout.checkout_rejects(s)


def double_submits_job(spark, location, seconds=5):
    """Forms sent twice by accident, with what the repeats did when the whole log is applied."""
    s = _store(spark, location, "form_posts", "categories", "products", "customers", "transactions", "transaction_items", "stock_movements", "credit_ledger")
    return posts.double_submits(s.form_posts, replay.replay(s).result, seconds)


# The store's past, and its records held against each other.
def product_history_report(spark, location):
    s = _store(spark, location, "transactions", "transaction_items")
    return history.product_history(s.transactions, s.transaction_items)


def stockout_losses_report(spark, location, as_of=AS_OF):
    return history.stockout_losses(_store(spark, location, "stock_movements").stock_movements, as_of)


def close_revisions_report(spark, location):
    s = _store(spark, location, "transactions", "transaction_items")
    return history.close_revisions(s.transactions, s.transaction_items, spark.read.parquet(table_path(location, "item_arrivals")))


def month_end_position_report(spark, location):
    tables = ("products", "stock_movements", "transactions", "transaction_items", "credit_ledger", "customers", "cash_fund")
    s = _store(spark, location, *tables)
    return history.month_end_position(*(getattr(s, t) for t in tables))


def reconcile_postings_report(spark, location):
    tables = ("transactions", "transaction_items", "stock_movements", "credit_ledger")
    s = _store(spark, location, *tables)
    return history.reconcile_postings(*(getattr(s, t) for t in tables))
