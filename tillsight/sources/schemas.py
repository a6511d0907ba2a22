"""Declared schemas of the store's tables.

Each table is read with exactly these column names and types; a stored file
that lacks a column or stores it with another type is refused (see
``tillsight.sources.store``).
"""

from __future__ import annotations

from pyspark.sql import types as T

_POST_FIELDS = (
    "id items payment_method amount_tendered discount_amount customer_id transaction_id product_id qty "
    "note notes amount type name barcode category_id description buy_price sell_price stock_qty low_stock "
    "expiry_date unit phone address credit_limit username email full_name role is_active category expense_date"
).split()

POST_STRUCT = T.StructType([T.StructField(f, T.StringType()) for f in _POST_FIELDS])

MONEY = T.DecimalType(12, 2)
TOTAL = T.DecimalType(14, 2)
PCT = T.DecimalType(5, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


L, I, S, B, D = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.DateType()

SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(("id", L, False), ("name", S, False), ("color", S, True), ("created_at", TS, False)),
    "users": _schema(
        ("id", L, False), ("username", S, False), ("email", S, False), ("full_name", S, True),
        ("role", S, False), ("is_active", B, False), ("last_login", TS, True), ("created_at", TS, False),
        ("updated_at", TS, False),
    ),
    "products": _schema(
        ("id", L, False), ("category_id", L, False), ("barcode", S, True), ("name", S, False),
        ("description", S, True), ("buy_price", MONEY, False), ("sell_price", MONEY, False),
        ("stock_qty", I, False), ("low_stock", I, False), ("expiry_date", D, True), ("unit", S, False),
        ("is_active", B, False), ("created_at", TS, False), ("updated_at", TS, False),
    ),
    "customers": _schema(
        ("id", L, False), ("name", S, False), ("phone", S, True), ("address", S, True),
        ("credit_limit", MONEY, False), ("balance", MONEY, False), ("notes", S, True),
        ("is_active", B, False), ("created_at", TS, False), ("updated_at", TS, False),
    ),
    "transactions": _schema(
        ("id", L, False), ("reference_no", S, False), ("user_id", L, False), ("customer_id", L, True),
        ("subtotal", TOTAL, False), ("discount_amount", TOTAL, False), ("tax_amount", TOTAL, False),
        ("grand_total", TOTAL, False), ("amount_tendered", TOTAL, False), ("change_due", TOTAL, False),
        ("payment_method", S, False), ("status", S, False), ("notes", S, True), ("created_at", TS, False),
        ("updated_at", TS, False),
    ),
    "transaction_items": _schema(
        ("id", L, False), ("transaction_id", L, False), ("product_id", L, False), ("product_name", S, False),
        ("unit_price", MONEY, False), ("buy_price", MONEY, False), ("quantity", I, False),
        ("discount_pct", PCT, False), ("line_total", TOTAL, False),
    ),
    "stock_movements": _schema(
        ("id", L, False), ("product_id", L, False), ("user_id", L, True), ("type", S, False),
        ("qty_change", I, False), ("qty_before", I, False), ("qty_after", I, False), ("reference", S, True),
        ("note", S, True), ("created_at", TS, False),
    ),
    "credit_ledger": _schema(
        ("id", L, False), ("customer_id", L, False), ("transaction_id", L, True), ("type", S, False),
        ("amount", MONEY, False), ("balance_after", MONEY, False), ("notes", S, True), ("user_id", L, True),
        ("created_at", TS, False),
    ),
    "expenses": _schema(
        ("id", L, False), ("user_id", L, False), ("category", S, False), ("description", S, False),
        ("amount", MONEY, False), ("expense_date", D, False), ("notes", S, True), ("created_at", TS, False),
    ),
    "cash_fund": _schema(
        ("id", L, False), ("user_id", L, False), ("type", S, False), ("amount", MONEY, False),
        ("balance", MONEY, False), ("notes", S, True), ("fund_date", D, False), ("created_at", TS, False),
    ),
    "form_posts": _schema(
        ("seq", L, False), ("event_ts", TS, False), ("user_id", L, True), ("session_id", S, False),
        ("ip_address", S, False), ("page", S, False), ("action", S, False), ("post", POST_STRUCT, False),
        ("auth_ok", B, True),
    ),
}

STORE_TABLES: tuple[str, ...] = tuple(SCHEMAS)
# The ten stored tables, without the raw post log.
STORED_TABLES: tuple[str, ...] = tuple(t for t in SCHEMAS if t != "form_posts")


def nullable_schema(name: str) -> T.StructType:
    """The table's schema with every field nullable, as Spark reads files."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in SCHEMAS[name].fields])
