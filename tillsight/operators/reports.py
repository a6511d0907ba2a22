"""Period sales reports, profit and loss.

A *sold* header is a completed sale whose ``created_at`` date lies in a
closed date range. Reports aggregate the sale lines per header first (a
partial aggregation on ``transaction_id``), join that to the sold headers,
and only then group by period, so each header's totals count once. The
``compat`` forms reproduce the store's own report, which joins lines to
headers before summing and so repeats header totals once per line.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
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

DEFAULT_FROM = _dt.date(2023, 1, 1)
DEFAULT_TO = _dt.date(2025, 6, 30)


def line_profit() -> Column:
    """Gross profit of a sale line: (unit_price - buy_price) * quantity, discounts ignored."""
    return (F.col("unit_price") - F.col("buy_price")) * F.col("quantity")


def in_sale_dates(df: DataFrame, date_from, date_to) -> DataFrame:
    """Restrict to the date range by the ``sale_date`` partition column when the table has one.

    History written partitioned by sale date then reads only the partitions
    in range; flat tables are returned unchanged.
    """
    if "sale_date" in df.columns:
        return df.where(F.col("sale_date").between(date_lit(date_from), date_lit(date_to)))
    return df


def sold_headers(transactions: DataFrame, date_from=DEFAULT_FROM, date_to=DEFAULT_TO, user_id=None) -> DataFrame:
    """Completed headers created in [date_from, date_to], optionally of one cashier."""
    cond = (F.col("status") == "completed") & created_between(date_from, date_to)
    if user_id is not None:
        cond = cond & (F.col("user_id") == F.lit(user_id))
    return in_sale_dates(transactions, date_from, date_to).where(cond)


def matching_lines(items: DataFrame, products: DataFrame | None = None, category_id=None) -> DataFrame:
    """Sale lines, restricted to products currently in ``category_id`` when it is given."""
    if category_id is None:
        return items
    in_category = products.where(F.col("category_id") == F.lit(category_id)).select(F.col("id").alias("product_id"))
    return items.join(in_category, "product_id", "left_semi")


def line_totals(lines: DataFrame) -> DataFrame:
    """Per header: ``n_lines``, ``units``, ``gross`` (sum of line_total) and ``profit``."""
    return lines.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("gross"),
        F.sum(line_profit()).alias("profit"),
    )


def _sold_with_lines(s, date_from, date_to, category_id, user_id) -> DataFrame:
    heads = sold_headers(s.transactions, date_from, date_to, user_id).select(
        F.col("id").alias("transaction_id"),
        F.to_date("created_at").alias("day"),
        "discount_amount",
        "grand_total",
    )
    lines = in_sale_dates(s.transaction_items, date_from, date_to)
    totals = line_totals(matching_lines(lines, s.products, category_id))
    return heads.join(totals, "transaction_id")


def _header_sum(col: str, compat: bool) -> Column:
    return F.sum(F.col(col) * F.col("n_lines")) if compat else F.sum(col)


def sales_by_day(s, date_from=DEFAULT_FROM, date_to=DEFAULT_TO, category_id=None, user_id=None, compat=False):
    """Per date with a matching line: transactions, units, gross sales, profit, discounts, net sales."""
    out = _sold_with_lines(s, date_from, date_to, category_id, user_id).groupBy(F.col("day").alias("period")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("units").alias("units_sold"),
        F.sum("gross").alias("gross_sales"),
        F.sum("profit").alias("gross_profit"),
        _header_sum("discount_amount", compat).alias("discounts"),
        _header_sum("grand_total", compat).alias("net_sales"),
    )
    return conform(
        out,
        "period date, transactions bigint, units_sold bigint, gross_sales decimal(24,2), "
        "gross_profit decimal(24,2), discounts decimal(24,2), net_sales decimal(24,2)",
    ).orderBy("period")


def iso_week_period(day: Column) -> Column:
    """ISO week-based year * 100 + ISO week: 2024-12-30 is 202501, 2021-01-03 is 202053."""
    return (F.extract(F.lit("YEAROFWEEK"), day) * 100 + F.weekofyear(day)).cast("int")


def sales_by_week(s, date_from=DEFAULT_FROM, date_to=DEFAULT_TO, category_id=None, user_id=None, compat=False):
    """Per ISO week: first sale date, transactions, units, net sales and profit.

    ``compat`` ignores both filters and repeats each header's total once per line.
    """
    if compat:
        category_id = user_id = None
    out = (
        _sold_with_lines(s, date_from, date_to, category_id, user_id)
        .withColumn("period", iso_week_period(F.col("day")))
        .groupBy("period")
        .agg(
            F.min("day").alias("week_start"),
            F.count(F.lit(1)).alias("transactions"),
            F.sum("units").alias("units_sold"),
            _header_sum("grand_total", compat).alias("net_sales"),
            F.sum("profit").alias("gross_profit"),
        )
    )
    return conform(
        out,
        "period int, week_start date, transactions bigint, units_sold bigint, net_sales decimal(24,2), "
        "gross_profit decimal(24,2)",
    ).orderBy("period")


def sales_by_month(s, date_from=DEFAULT_FROM, date_to=DEFAULT_TO, category_id=None, user_id=None, compat=False):
    """Per calendar month (``yyyy-MM``): transactions, units, net sales and profit."""
    if compat:
        category_id = user_id = None
    out = (
        _sold_with_lines(s, date_from, date_to, category_id, user_id)
        .groupBy(F.date_format("day", "yyyy-MM").alias("period"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("units").alias("units_sold"),
            _header_sum("grand_total", compat).alias("net_sales"),
            F.sum("profit").alias("gross_profit"),
        )
    )
    return conform(
        out,
        "period string, transactions bigint, units_sold bigint, net_sales decimal(24,2), gross_profit decimal(24,2)",
    ).orderBy("period")


def _sold_lines(s, date_from, date_to, category_id, user_id) -> DataFrame:
    """Lines of sold headers (optionally of one category's products)."""
    heads = sold_headers(s.transactions, date_from, date_to, user_id).select(F.col("id").alias("transaction_id"))
    lines = in_sale_dates(s.transaction_items, date_from, date_to)
    return matching_lines(lines, s.products, category_id).join(heads, "transaction_id", "left_semi")


def sales_by_product(s, date_from=DEFAULT_FROM, date_to=DEFAULT_TO, category_id=None, user_id=None):
    """Per product under its current name and category: units, gross sales and profit."""
    per_product = (
        _sold_lines(s, date_from, date_to, category_id, user_id)
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units_sold"),
            F.sum("line_total").alias("gross_sales"),
            F.sum(line_profit()).alias("gross_profit"),
        )
    )
    products = s.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category_id")
    cats = s.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    out = per_product.join(products, "product_id").join(F.broadcast(cats), "category_id")
    out = out.withColumnRenamed("product_id", "id")
    return conform(
        out,
        "id bigint, product_name string, category string, units_sold bigint, gross_sales decimal(24,2), "
        "gross_profit decimal(24,2)",
    ).orderBy(F.desc("gross_sales"), "id")


def sales_by_category(s, date_from=DEFAULT_FROM, date_to=DEFAULT_TO, category_id=None, user_id=None):
    """Per current product category: units, gross sales and profit."""
    per_product = (
        _sold_lines(s, date_from, date_to, category_id, user_id)
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units_sold"),
            F.sum("line_total").alias("gross_sales"),
            F.sum(line_profit()).alias("gross_profit"),
        )
    )
    products = s.products.select(F.col("id").alias("product_id"), "category_id")
    cats = s.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    out = (
        per_product.join(products, "product_id")
        .join(F.broadcast(cats), "category_id")
        .groupBy(F.col("category_id").alias("id"), "category")
        .agg(
            F.sum("units_sold").alias("units_sold"),
            F.sum("gross_sales").alias("gross_sales"),
            F.sum("gross_profit").alias("gross_profit"),
        )
    )
    return conform(
        out, "id bigint, category string, units_sold bigint, gross_sales decimal(24,2), gross_profit decimal(24,2)"
    ).orderBy(F.desc("gross_sales"), "id")


def _sold_headers_in_category(s, date_from, date_to, category_id, user_id) -> DataFrame:
    heads = sold_headers(s.transactions, date_from, date_to, user_id)
    if category_id is not None:
        ids = matching_lines(s.transaction_items, s.products, category_id).select(F.col("transaction_id").alias("id"))
        heads = heads.join(ids, "id", "left_semi")
    return heads


def sales_by_cashier(s, date_from=DEFAULT_FROM, date_to=DEFAULT_TO, category_id=None, user_id=None):
    """Per staff member: completed sales and net sales, from headers alone."""
    per_user = (
        _sold_headers_in_category(s, date_from, date_to, category_id, user_id)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("grand_total").alias("net_sales"))
    )
    users = s.users.select(F.col("id").alias("user_id"), F.col("username").alias("cashier"), "full_name")
    out = per_user.join(users, "user_id").withColumnRenamed("user_id", "id")
    return conform(
        out, "id bigint, cashier string, full_name string, transactions bigint, net_sales decimal(24,2)"
    ).orderBy(F.desc("net_sales"), "id")


def sales_by_payment(s, date_from=DEFAULT_FROM, date_to=DEFAULT_TO, category_id=None, user_id=None):
    """Per payment method: completed sales count and amount."""
    out = (
        _sold_headers_in_category(s, date_from, date_to, category_id, user_id)
        .groupBy("payment_method")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("grand_total").alias("total_amount"))
    )
    return conform(out, "payment_method string, transactions bigint, total_amount decimal(24,2)").orderBy(
        F.desc("total_amount"), "payment_method"
    )


def daily_net_sales(s, date_from=DEFAULT_FROM, date_to=DEFAULT_TO):
    """Net sales per sale date from headers alone; headers without lines count."""
    out = (
        sold_headers(s.transactions, date_from, date_to)
        .groupBy(F.to_date("created_at").alias("period"))
        .agg(F.sum("grand_total").alias("net_sales"))
    )
    return conform(out, "period date, net_sales decimal(24,2)").orderBy("period")


REPORTS = {
    "day": sales_by_day,
    "week": sales_by_week,
    "month": sales_by_month,
    "product": sales_by_product,
    "category": sales_by_category,
    "cashier": sales_by_cashier,
    "payment": sales_by_payment,
}


def sales_report(s, date_from=DEFAULT_FROM, date_to=DEFAULT_TO, group_by="day", category_id=None, user_id=None,
                 compat=False):
    """The ad-hoc report: one of the seven groupings; an unknown grouping is ``day``.

    Both filters apply to every grouping. With ``compat`` the store's own
    figures are reproduced: repeated header totals, and the filters only where
    the store honours them (cashier for ``day``, category for ``day`` and
    ``product``).
    """
    fn = REPORTS.get(group_by, sales_by_day)
    if compat:
        if fn not in (sales_by_day, sales_by_product):
            category_id = None
        if fn is not sales_by_day:
            user_id = None
        if fn in (sales_by_day, sales_by_week, sales_by_month):
            return fn(s, date_from, date_to, category_id, user_id, compat=True)
    return fn(s, date_from, date_to, category_id, user_id)


def _summary_measures(heads: DataFrame) -> DataFrame:
    agg = heads.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("grand_total").alias("net_sales"),
        F.sum("discount_amount").alias("discounts"),
    )
    return agg.select(
        "transactions",
        F.coalesce("net_sales", zero()).alias("net_sales"),
        F.coalesce("discounts", zero()).alias("discounts"),
        half_up_mean(F.coalesce("net_sales", zero()), F.col("transactions")).alias("avg_txn"),
    )


def sales_summary(s, date_from=DEFAULT_FROM, date_to=DEFAULT_TO):
    """One row: sold headers, net sales, discounts and the exact mean sale; zeros when empty."""
    return conform(
        _summary_measures(sold_headers(s.transactions, date_from, date_to)),
        "transactions bigint, net_sales decimal(24,2), discounts decimal(24,2), avg_txn decimal(18,6)",
    )


def gross_profit(s, date_from=DEFAULT_FROM, date_to=DEFAULT_TO):
    """One row: profit over every line of the sold headers, discounts ignored; 0 when empty."""
    out = _sold_lines(s, date_from, date_to, None, None).agg(F.sum(line_profit()).alias("profit"))
    return conform(out.select(F.coalesce("profit", zero()).alias("profit")), "profit decimal(24,2)")


def expense_total(s, date_from=DEFAULT_FROM, date_to=DEFAULT_TO):
    """One row: expenses dated in the range, whoever recorded them; 0 when none."""
    out = s.expenses.where(F.col("expense_date").between(date_lit(date_from), date_lit(date_to))).agg(
        F.sum("amount").alias("expenses")
    )
    return conform(out.select(F.coalesce("expenses", zero()).alias("expenses")), "expenses decimal(24,2)")


def profit_and_loss(s, date_from=DEFAULT_FROM, date_to=DEFAULT_TO):
    """One row: sales summary, gross profit, expenses and net profit."""
    out = (
        sales_summary(s, date_from, date_to)
        .crossJoin(gross_profit(s, date_from, date_to))
        .crossJoin(expense_total(s, date_from, date_to))
        .withColumn("net_profit", F.col("profit") - F.col("expenses"))
    )
    return conform(
        out,
        "transactions bigint, net_sales decimal(24,2), discounts decimal(24,2), avg_txn decimal(18,6), "
        "profit decimal(24,2), expenses decimal(24,2), net_profit decimal(24,2)",
    )


def preset_ranges(spark, as_of) -> DataFrame:
    """The seven preset ranges ending at ``as_of``: today, week, month, year and the last 7, 30 and 90 days."""
    d = as_date(as_of)
    rows = [
        ("today", d),
        ("week", d - _dt.timedelta(days=d.weekday())),
        ("month", d.replace(day=1)),
        ("year", d.replace(month=1, day=1)),
        ("last_7", d - _dt.timedelta(days=7)),
        ("last_30", d - _dt.timedelta(days=30)),
        ("last_90", d - _dt.timedelta(days=90)),
    ]
    return spark.createDataFrame([(p, f, d) for p, f in rows], "preset string, date_from date, date_to date")


def period_summaries(s, as_of=DEFAULT_TO):
    """Profit and loss for the seven preset ranges ending at ``as_of``, in one pass over daily figures."""
    spark = s.transactions.sparkSession
    presets = preset_ranges(spark, as_of)
    d = as_date(as_of)
    start = min(d.replace(month=1, day=1), d - _dt.timedelta(days=90))
    heads = sold_headers(s.transactions, start, d).select(
        F.col("id").alias("transaction_id"), F.to_date("created_at").alias("day"), "grand_total", "discount_amount"
    )
    daily_heads = heads.groupBy("day").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("grand_total").alias("net_sales"),
        F.sum("discount_amount").alias("discounts"),
    )
    daily_profit = (
        s.transaction_items.join(heads.select("transaction_id", "day"), "transaction_id")
        .groupBy("day")
        .agg(F.sum(line_profit()).alias("profit"))
    )
    daily_exp = (
        s.expenses.where(F.col("expense_date").between(date_lit(start), date_lit(d)))
        .groupBy(F.col("expense_date").alias("day"))
        .agg(F.sum("amount").alias("expenses"))
    )
    daily = daily_heads.join(daily_profit, "day", "full").join(daily_exp, "day", "full")
    # At most 7 preset rows and one row per calendar day of the span: both sides are bounded.
    joined = F.broadcast(presets).join(
        daily, (daily["day"] >= presets["date_from"]) & (daily["day"] <= presets["date_to"]), "left"
    )
    out = joined.groupBy("preset", "date_from", "date_to").agg(
        F.coalesce(F.sum("transactions"), F.lit(0)).alias("transactions"),
        F.coalesce(F.sum("net_sales"), zero()).alias("net_sales"),
        F.coalesce(F.sum("discounts"), zero()).alias("discounts"),
        F.coalesce(F.sum("profit"), zero()).alias("profit"),
        F.coalesce(F.sum("expenses"), zero()).alias("expenses"),
    )
    out = out.withColumn("avg_txn", half_up_mean(F.col("net_sales"), F.col("transactions"))).withColumn(
        "net_profit", F.col("profit") - F.col("expenses")
    )
    return conform(
        out,
        "preset string, date_from date, date_to date, transactions bigint, net_sales decimal(24,2), "
        "discounts decimal(24,2), avg_txn decimal(18,6), profit decimal(24,2), expenses decimal(24,2), "
        "net_profit decimal(24,2)",
    )


def month_to_date_sales(s, as_of=DEFAULT_TO):
    """One row: ``as_of`` and net sales from the first of its month through ``as_of``."""
    d = as_date(as_of)
    out = sold_headers(s.transactions, d.replace(day=1), d).agg(F.sum("grand_total").alias("net_sales"))
    return conform(
        out.select(date_lit(d).alias("as_of"), F.coalesce("net_sales", zero()).alias("net_sales")),
        "as_of date, net_sales decimal(24,2)",
    )


def profit_margin(s):
    """Per sale date: net sales, profit and margin = profit / net sales * 100, half up to one decimal."""
    heads = s.transactions.where(F.col("status") == "completed").select(
        F.col("id").alias("transaction_id"), F.to_date("created_at").alias("day"), "grand_total"
    )
    profits = s.transaction_items.groupBy("transaction_id").agg(F.sum(line_profit()).alias("profit"))
    out = (
        heads.join(profits, "transaction_id", "left")
        .groupBy("day")
        .agg(F.sum("grand_total").alias("net_sales"), F.coalesce(F.sum("profit"), zero()).alias("profit"))
        .withColumn("margin", half_up_ratio(F.col("profit"), F.col("net_sales"), factor=100, scale=1))
    )
    return conform(out, "day date, net_sales decimal(24,2), profit decimal(24,2), margin decimal(10,1)").orderBy("day")
