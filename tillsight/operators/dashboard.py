"""Dashboard figures, alert lists and end-of-day close.

Every figure that the store computes for one day is computed here for every
day at once (grouped by date), and a single day is a filter on that result,
so the same code serves the live dashboard and bulk closes.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.exact import (
    as_date,
    conform,
    created_between,
    date_lit,
    half_up_mean,
    half_up_ratio,
    zero,
)
from tillsight.functions.parsing import contains_folded
from tillsight.operators.reports import DEFAULT_TO, line_profit

PAYMENT_METHODS = ("cash", "gcash", "maya", "card", "utang")


def _completed(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("status") == "completed")


def stock_alert_counts(s, as_of=DEFAULT_TO):
    """One row over active products: low stock count, near-expiry count (7 days) and their sum."""
    limit = date_lit(as_date(as_of) + _dt.timedelta(days=7))
    out = s.products.where(F.col("is_active")).agg(
        F.count_if(F.col("stock_qty") <= F.col("low_stock")).alias("low_stock"),
        F.count_if(F.col("expiry_date").isNotNull() & (F.col("expiry_date") <= limit)).alias("near_expiry"),
    )
    out = out.withColumn("total_alerts", F.col("low_stock") + F.col("near_expiry"))
    return conform(out, "low_stock bigint, near_expiry bigint, total_alerts bigint")


def receivables_summary(s, q=None):
    """One row over active customers (optionally those whose name or phone matches ``q``)."""
    cust = s.customers.where(F.col("is_active"))
    if q:
        cust = cust.where(contains_folded("name", q) | contains_folded("phone", q))
    out = cust.agg(
        F.coalesce(F.sum("balance"), zero()).alias("total_balance"),
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("balance") > 0).alias("in_debt"),
    )
    return conform(out, "total_balance decimal(24,2), customers bigint, in_debt bigint")


def hourly_sales(s):
    """Completed sales per (day, hour) over the whole history."""
    out = (
        _completed(s.transactions)
        .groupBy(F.to_date("created_at").alias("day"), F.hour("created_at").alias("hr"))
        .agg(F.count(F.lit(1)).alias("cnt"), F.sum("grand_total").alias("sales"))
    )
    return conform(out, "day date, hr int, cnt bigint, sales decimal(24,2)")


def hourly_sales_dense(s, day=DEFAULT_TO):
    """The 24 hours of one day with completed sales count and amount, zeros for idle hours."""
    spark = s.transactions.sparkSession
    per_hour = (
        _completed(s.transactions)
        .where(created_between(day, day))
        .groupBy(F.hour("created_at").alias("hr"))
        .agg(F.count(F.lit(1)).alias("cnt"), F.sum("grand_total").alias("sales"))
    )
    hours = spark.range(24).select(F.col("id").cast("int").alias("hr"))
    out = F.broadcast(hours).join(per_hour, "hr", "left").select(
        "hr", F.coalesce("cnt", F.lit(0)).alias("cnt"), F.coalesce("sales", zero()).alias("sales")
    )
    return conform(out, "hr int, cnt bigint, sales decimal(24,2)").orderBy("hr")


def trailing_daily_sales(s, as_of=DEFAULT_TO, days: int = 7):
    """Completed sales per date from midnight of ``as_of - days`` through ``as_of`` (days + 1 dates)."""
    d = as_date(as_of)
    out = (
        _completed(s.transactions)
        .where(created_between(d - _dt.timedelta(days=days), d))
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.sum("grand_total").alias("sales"))
    )
    return conform(out, "day date, sales decimal(24,2)").orderBy("day")


def top_products(s, k: int = 10, day=None):
    """Per day, the ``k`` best-selling (product id, frozen name) groups of completed sales.

    The per-day ranking is a window over small per-day groups; Spark applies
    the rank limit before the window's shuffle.
    """
    heads = _completed(s.transactions)
    if day is not None:
        heads = heads.where(created_between(day, day))
    heads = heads.select(F.col("id").alias("transaction_id"), F.to_date("created_at").alias("day"))
    groups = (
        s.transaction_items.join(heads, "transaction_id")
        .groupBy("day", "product_id", "product_name")
        .agg(F.sum("quantity").alias("qty"), F.sum("line_total").alias("sales"))
    )
    w = Window.partitionBy("day").orderBy(F.desc("sales"), "product_id", "product_name")
    out = groups.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return conform(out, "day date, rank int, product_id bigint, product_name string, qty bigint, sales decimal(24,2)")


def low_stock_alerts(s, k: int = 8):
    """The ``k`` active products lowest in stock among those at or below their threshold."""
    cats = s.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    low = (
        s.products.where(F.col("is_active") & (F.col("stock_qty") <= F.col("low_stock")))
        .join(F.broadcast(cats), "category_id")
        .orderBy("stock_qty", "id")
        .limit(k)
    )
    w = Window.orderBy("stock_qty", "id")
    out = low.withColumn("rank", F.row_number().over(w)).withColumn(
        "severity", F.when(F.col("stock_qty") == 0, "danger").otherwise("warning")
    )
    return conform(
        out, "rank int, id bigint, name string, stock_qty int, low_stock int, category string, severity string"
    ).orderBy("rank")


def expiry_alerts(s, as_of=DEFAULT_TO, days: int = 14, k: int = 8):
    """The ``k`` active products expiring soonest within ``days`` of ``as_of``, expired ones included."""
    d = as_date(as_of)
    soon = (
        s.products.where(
            F.col("is_active")
            & F.col("expiry_date").isNotNull()
            & (F.col("expiry_date") <= date_lit(d + _dt.timedelta(days=days)))
        )
        .orderBy("expiry_date", "id")
        .limit(k)
    )
    w = Window.orderBy("expiry_date", "id")
    out = (
        soon.withColumn("rank", F.row_number().over(w))
        .withColumn("days_left", F.datediff("expiry_date", date_lit(d)))
        .withColumn("severity", F.when(F.col("days_left") <= 3, "danger").otherwise("warning"))
    )
    return conform(
        out, "rank int, id bigint, name string, stock_qty int, expiry_date date, days_left int, severity string"
    ).orderBy("rank")


def payment_mix(s, day=None):
    """Per (day, payment method): count, total and share of the day's total, half up to one decimal."""
    heads = _completed(s.transactions)
    if day is not None:
        heads = heads.where(created_between(day, day))
    per = heads.groupBy(F.to_date("created_at").alias("day"), "payment_method").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("grand_total").alias("total")
    )
    # At most five methods per day, so this window's groups are tiny.
    day_total = F.sum("total").over(Window.partitionBy("day"))
    denominator = F.when(day_total == 0, F.lit(1).cast("decimal(24,2)")).otherwise(day_total)
    out = per.withColumn("share", half_up_ratio(F.col("total"), denominator, factor=100, scale=1, precision=5))
    return conform(out, "day date, payment_method string, cnt bigint, total decimal(24,2), share decimal(5,1)")


def cash_fund_balance(s):
    """Per fund date, the row with the highest id: its id, type and balance. Nothing carries forward."""
    out = s.cash_fund.groupBy("fund_date").agg(F.max(F.struct("id", "type", "balance")).alias("last"))
    out = out.select("fund_date", "last.id", "last.type", "last.balance")
    return conform(out, "fund_date date, id bigint, type string, balance decimal(12,2)")


def current_fund_balance(s) -> DataFrame:
    """One row: the balance of the fund row with the highest id of all (no row when the table is empty)."""
    return s.cash_fund.agg(F.max(F.struct("id", "balance")).alias("last")).where(F.col("last").isNotNull()).select(
        F.col("last.balance").alias("balance")
    )


def z_reading(s, day=None):
    """End-of-day register reading for every day with headers of any status (or one ``day``)."""
    tx = s.transactions
    if day is not None:
        tx = tx.where(created_between(day, day))
    done = F.col("status") == "completed"

    def done_sum(c, cond=None):
        cond = done if cond is None else done & cond
        return F.coalesce(F.sum(F.when(cond, F.col(c))), zero())

    out = tx.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count_if(done).alias("total_transactions"),
        F.count_if(F.col("status") == "void").alias("void_transactions"),
        done_sum("subtotal").alias("gross_sales"),
        done_sum("discount_amount").alias("total_discounts"),
        done_sum("grand_total").alias("net_sales"),
        *[done_sum("grand_total", F.col("payment_method") == m).alias(f"{m}_sales") for m in PAYMENT_METHODS],
        F.countDistinct("user_id").alias("cashier_count"),
    )
    out = out.withColumn("avg_transaction", half_up_mean(F.col("net_sales"), F.col("total_transactions")))
    return conform(
        out,
        "day date, total_transactions bigint, void_transactions bigint, gross_sales decimal(24,2), "
        "total_discounts decimal(24,2), net_sales decimal(24,2), cash_sales decimal(24,2), "
        "gcash_sales decimal(24,2), maya_sales decimal(24,2), card_sales decimal(24,2), "
        "utang_sales decimal(24,2), avg_transaction decimal(18,6), cashier_count bigint",
    )


@dataclasses.dataclass(frozen=True)
class DayClose:
    """Everything the close of day produces, for every day."""

    summary: DataFrame
    z_reading: DataFrame
    top_products: DataFrame
    hourly_sales: DataFrame


def close_summary(s) -> DataFrame:
    """Per day with a header, an expense or a fund row: net sales, profit, expenses, net profit, closing fund."""
    heads = s.transactions.select(
        F.col("id").alias("transaction_id"), F.to_date("created_at").alias("day"), "status", "grand_total"
    )
    profit_per_head = s.transaction_items.groupBy("transaction_id").agg(F.sum(line_profit()).alias("profit"))
    sales = (
        heads.join(profit_per_head, "transaction_id", "left")
        .groupBy("day")
        .agg(
            F.sum(F.when(F.col("status") == "completed", F.col("grand_total"))).alias("net_sales"),
            F.sum(F.when(F.col("status") == "completed", F.col("profit"))).alias("profit"),
        )
    )
    spend = s.expenses.groupBy(F.col("expense_date").alias("day")).agg(F.sum("amount").alias("expenses"))
    fund = cash_fund_balance(s).select(F.col("fund_date").alias("day"), F.col("balance").alias("closing_fund"))
    out = (
        sales.join(spend, "day", "full")
        .join(fund, "day", "full")
        .select(
            "day",
            F.coalesce("net_sales", zero()).alias("net_sales"),
            F.coalesce("profit", zero()).alias("profit"),
            F.coalesce("expenses", zero()).alias("expenses"),
            "closing_fund",
        )
        .withColumn("net_profit", F.col("profit") - F.col("expenses"))
    )
    return conform(
        out,
        "day date, net_sales decimal(24,2), profit decimal(24,2), expenses decimal(24,2), "
        "net_profit decimal(24,2), closing_fund decimal(12,2)",
    )


def end_of_day_close(s, k: int = 10) -> DayClose:
    """Close every business day: the summary row, the register reading, top ``k`` products and hourly sales."""
    return DayClose(
        summary=close_summary(s),
        z_reading=z_reading(s),
        top_products=top_products(s, k),
        hourly_sales=hourly_sales(s),
    )


def dashboard_snapshot(s, as_of=DEFAULT_TO, top_k: int = 5, trend_days: int = 7):
    """The one-row dashboard document for ``as_of``.

    Scalars are one-row aggregates cross-joined together; lists are collected
    as sorted arrays of structs from results bounded by construction (24
    hours, five payment methods, ``top_k`` products, ``trend_days + 1``
    dates, eight alerts).
    """
    from tillsight.operators.reports import gross_profit, month_to_date_sales, sales_summary

    d = as_date(as_of)
    today = sales_summary(s, d, d).withColumnRenamed("transactions", "txn_count")
    mtd = month_to_date_sales(s, d).select(F.col("net_sales").alias("month_sales"))
    profit = gross_profit(s, d, d).select(F.col("profit").alias("today_profit"))
    alerts = stock_alert_counts(s, d)
    fund = s.cash_fund.agg(F.max(F.struct("id", "balance")).alias("last")).select(
        F.col("last.balance").alias("cash_fund")
    )
    recv = receivables_summary(s).select(
        F.col("total_balance").alias("receivables"), F.col("in_debt").alias("customers_in_debt")
    )

    def as_list(df, name, *order):
        return df.agg(F.sort_array(F.collect_list(F.struct(*order, *[c for c in df.columns if c not in order]))).alias(name))

    hourly = as_list(
        hourly_sales_dense(s, d).where(F.col("cnt") > 0), "hourly_sales", "hr"
    )
    mix = as_list(payment_mix(s, d).drop("day"), "payment_mix", "payment_method")
    top = as_list(top_products(s, top_k, d).drop("day"), "top_products", "rank")
    trend = as_list(trailing_daily_sales(s, d, trend_days), "week_trend", "day")
    low = as_list(low_stock_alerts(s), "low_stock_list", "rank")
    expiring = as_list(expiry_alerts(s, d), "expiry_list", "rank")
    out = today
    for part in (mtd, profit, alerts, fund, recv, hourly, mix, top, trend, low, expiring):
        out = out.crossJoin(part)
    out = out.withColumn(
        "profit_margin",
        half_up_ratio(F.col("today_profit"), F.col("net_sales"), factor=100, scale=1),
    )
    return out.select(date_lit(d).alias("as_of"), *out.columns)
