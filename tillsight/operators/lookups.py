"""Catalogue, customer, staff and sale lookups with the store's filters and orderings.

Searches ignore case and accents; '%' and '_' in a term are ordinary
characters. Sorted lists end with the id as a tie-break: descending for
newest-first lists, ascending otherwise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.exact import as_date, conform, created_between, date_lit
from tillsight.functions.parsing import contains_folded
from tillsight.operators.reports import DEFAULT_FROM, DEFAULT_TO

LINE_STRUCT = (
    "struct<id:bigint,product_id:bigint,product_name:string,unit_price:decimal(12,2),quantity:int,"
    "discount_pct:decimal(5,2),line_total:decimal(14,2)>"
)


def search_products(s, q=None, category_id=None, low_only=False, expiry_days=0, as_of=DEFAULT_TO, limit=500):
    """Active products of existing categories matching every given filter, by name then id, first ``limit``."""
    cats = s.categories.select(
        F.col("id").alias("category_id"), F.col("name").alias("category"), F.col("color").alias("cat_color")
    )
    p = s.products.where(F.col("is_active")).join(F.broadcast(cats), "category_id")
    if q:
        p = p.where(contains_folded("name", q) | contains_folded("barcode", q) | contains_folded("category", q))
    if category_id is not None:
        p = p.where(F.col("category_id") == F.lit(category_id))
    if low_only:
        p = p.where(F.col("stock_qty") <= F.col("low_stock"))
    if expiry_days and expiry_days > 0:
        p = p.where(F.col("expiry_date") <= date_lit(as_date(as_of) + _dt.timedelta(days=expiry_days)))
    p = p.orderBy("name", "id").limit(limit)
    return conform(
        p,
        "id bigint, name string, barcode string, category_id bigint, category string, cat_color string, "
        "sell_price decimal(12,2), stock_qty int, low_stock int, expiry_date date",
    )


def product_status(s, as_of=DEFAULT_TO):
    """Every product's stock status (out, low, ok) and whether it expires within 7 days of ``as_of``."""
    limit = date_lit(as_date(as_of) + _dt.timedelta(days=7))
    out = s.products.select(
        "id",
        F.when(F.col("stock_qty") == 0, "out")
        .when(F.col("stock_qty") <= F.col("low_stock"), "low")
        .otherwise("ok")
        .alias("status"),
        F.coalesce(F.col("expiry_date") <= limit, F.lit(False)).alias("expiring"),
    )
    return conform(out, "id bigint, status string, expiring boolean")


def search_customers(s, q=None):
    """Active customers whose name or phone matches ``q`` (all without it), by name then id."""
    c = s.customers.where(F.col("is_active"))
    if q:
        c = c.where(contains_folded("name", q) | contains_folded("phone", q))
    c = c.withColumn("has_debt", F.col("balance") > 0).orderBy("name", "id")
    return conform(
        c, "id bigint, name string, phone string, credit_limit decimal(12,2), balance decimal(12,2), has_debt boolean"
    )


def list_transactions(s, date_from=DEFAULT_FROM, date_to=DEFAULT_TO, status=None, limit=100):
    """The newest headers in range (at most 500) with cashier, customer and line counts.

    The limit is applied to the headers before the line counts are joined, so
    only ``limit`` headers meet the lines.
    """
    limit = max(0, min(int(limit), 500))
    h = s.transactions.where(created_between(date_from, date_to))
    if status is not None:
        h = h.where(F.col("status") == F.lit(status))
    users = s.users.select(F.col("id").alias("user_id"), F.col("username").alias("cashier"), "full_name")
    h = h.join(users, "user_id").orderBy(F.desc("created_at"), F.desc("id")).limit(limit)
    cust = s.customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    lines = s.transaction_items.join(h.select(F.col("id").alias("transaction_id")), "transaction_id", "left_semi")
    counts = lines.groupBy(F.col("transaction_id").alias("id")).agg(
        F.count(F.lit(1)).alias("item_count"), F.sum("quantity").alias("total_qty")
    )
    out = (
        h.join(cust, "customer_id", "left")
        .join(counts, "id", "left")
        .withColumn("item_count", F.coalesce("item_count", F.lit(0)))
        .orderBy(F.desc("created_at"), F.desc("id"))
    )
    return conform(
        out,
        "id bigint, reference_no string, status string, payment_method string, grand_total decimal(14,2), "
        "created_at timestamp_ntz, cashier string, full_name string, customer_name string, item_count bigint, "
        "total_qty bigint",
    )


def receipt_lines(items: DataFrame) -> DataFrame:
    """Per header, its lines as an array ordered by line id."""
    line = F.struct("id", "product_id", "product_name", "unit_price", "quantity", "discount_pct", "line_total")
    return items.groupBy("transaction_id").agg(F.sort_array(F.collect_list(line)).alias("items"))


def transaction_detail(s, ids=None):
    """Receipts: each named header (all without ``ids``) with cashier, customer name and ordered lines."""
    h = s.transactions
    spark = h.sparkSession
    items = s.transaction_items
    if ids is not None:
        wanted = spark.createDataFrame([(int(i),) for i in ids], "id bigint")
        h = h.join(F.broadcast(wanted), "id", "left_semi")
        items = items.join(F.broadcast(wanted.withColumnRenamed("id", "transaction_id")), "transaction_id", "left_semi")
    users = s.users.select(F.col("id").alias("user_id"), F.col("username").alias("cashier"))
    cust = s.customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    lines = receipt_lines(items).withColumnRenamed("transaction_id", "id")
    out = (
        h.join(users, "user_id", "left")
        .join(cust, "customer_id", "left")
        .join(lines, "id", "left")
        .withColumn("items", F.coalesce("items", F.array().cast(f"array<{LINE_STRUCT}>")))
    )
    return conform(
        out,
        "id bigint, reference_no string, status string, payment_method string, subtotal decimal(14,2), "
        "discount_amount decimal(14,2), grand_total decimal(14,2), amount_tendered decimal(14,2), "
        f"change_due decimal(14,2), created_at timestamp_ntz, cashier string, customer_name string, "
        f"items array<{LINE_STRUCT}>",
    )


def list_expenses(s, date_from=DEFAULT_FROM, date_to=DEFAULT_TO):
    """Expenses dated in range with their recorder's username, latest first; unknown recorders left out."""
    users = s.users.select(F.col("id").alias("user_id"), "username")
    out = (
        s.expenses.where(F.col("expense_date").between(date_lit(date_from), date_lit(date_to)))
        .join(users, "user_id")
        .orderBy(F.desc("expense_date"), F.desc("id"))
    )
    return conform(
        out,
        "id bigint, expense_date date, category string, description string, amount decimal(12,2), notes string, "
        "username string",
    )


def list_users(s):
    """All staff accounts, active or not, by id, without passwords."""
    return conform(
        s.users.orderBy("id"),
        "id bigint, username string, email string, full_name string, role string, is_active boolean, "
        "last_login timestamp_ntz, created_at timestamp_ntz",
    )


def dimension_values(s):
    """Option lists: every category, active staff and active customers, by kind, label and id."""
    nothing = F.lit(None).cast("decimal(12,2)")
    cats = s.categories.select(
        F.lit("category").alias("kind"), "id", F.col("name").alias("label"),
        nothing.alias("balance"), nothing.alias("credit_limit"),
    )
    users = s.users.where(F.col("is_active")).select(
        F.lit("user").alias("kind"), "id", F.col("username").alias("label"),
        nothing.alias("balance"), nothing.alias("credit_limit"),
    )
    cust = s.customers.where(F.col("is_active")).select(
        F.lit("customer").alias("kind"), "id", F.col("name").alias("label"), "balance", "credit_limit"
    )
    out = cats.unionByName(users).unionByName(cust).orderBy("kind", "label", "id")
    return conform(out, "kind string, id bigint, label string, balance decimal(12,2), credit_limit decimal(12,2)")


def customer_statement(s, customer_id=None, k: int = 50):
    """Each customer's ``k`` latest ledger rows, newest first, with the recording staff member."""
    led = s.credit_ledger
    if customer_id is not None:
        led = led.where(F.col("customer_id") == F.lit(customer_id))
    w = Window.partitionBy("customer_id").orderBy(F.desc("created_at"), F.desc("id"))
    kept = led.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    users = s.users.select(F.col("id").alias("user_id"), "username")
    out = kept.join(users, "user_id", "left")
    return conform(
        out,
        "customer_id bigint, position int, id bigint, type string, amount decimal(12,2), "
        "balance_after decimal(12,2), notes string, username string, created_at timestamp_ntz",
    )
