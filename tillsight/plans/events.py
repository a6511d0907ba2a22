"""Notification events fanned out from applied changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators import ledgers, maintenance, posting
from tillsight.plans.checkout import checkout_batch

EVENT_DDL = "seq bigint, channel string, event string, payload string"


def _event(df: DataFrame, channel: str, event: str, *payload) -> DataFrame:
    return df.select("seq", F.lit(channel).alias("channel"), F.lit(event).alias("event"),
                     F.to_json(F.struct(*payload), {"ignoreNullFields": "false"}).alias("payload"))


def change_events(s) -> DataFrame:
    """Every applied change of the post log as events on the pos, inventory, dashboard and customers channels.

    Sales send transaction-completed, stock-updated and sales-updated; voids
    send transaction-voided, stock-updated and sales-updated (date only);
    restocks stock-updated; product saves product-updated; payments
    payment-recorded with the applied amount; fund operations cash-updated.
    """
    sale = checkout_batch(s)
    users = s.users.select(F.col("id").alias("user_id"), F.col("username").alias("cashier"))
    sold = sale.decisions.where("accepted").join(
        sale.headers.select(F.col("id").alias("transaction_id"), "grand_total", "payment_method", "user_id",
                            "created_at"),
        "transaction_id",
    ).join(users, "user_id", "left")
    void = posting.void_sales(s).result.where("accepted").join(
        s.transactions.select(F.col("id").alias("transaction_id"), "created_at"), "transaction_id"
    )
    rest = ledgers.restock(s).result.where("accepted")
    prod = maintenance.product_upsert(s).result.where("accepted")
    pays = ledgers.credit_batch(s).result.where(F.col("accepted") & (F.col("kind") == "pay"))
    fund = ledgers.fund_batch(s).result.where("accepted")
    parts = [
        _event(sold, "pos", "transaction-completed", "transaction_id", "reference_no", "grand_total", "cashier",
               "payment_method"),
        _event(sold, "inventory", "stock-updated", "transaction_id"),
        _event(sold, "dashboard", "sales-updated", F.to_date("created_at").alias("date"),
               F.col("grand_total").alias("amount")),
        _event(void, "pos", "transaction-voided", "transaction_id"),
        _event(void, "inventory", "stock-updated", "transaction_id"),
        _event(void, "dashboard", "sales-updated", F.to_date("created_at").alias("date")),
        _event(rest, "inventory", "stock-updated", "product_id", F.col("qty").alias("added")),
        _event(prod, "inventory", "product-updated", "product_id"),
        _event(pays, "customers", "payment-recorded", "customer_id", F.col("applied").alias("amount")),
        _event(fund, "dashboard", "cash-updated", "balance"),
    ]
    return reduce(DataFrame.unionByName, parts)
