"""Audit rows: stock changes, restocks, credit-sale voids and logins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.exact import conform
from tillsight.functions.parsing import clean_text
from tillsight.sources.posts import field, requests

AUDIT_COLUMNS = (
    "action string, table_name string, record_id bigint, user_id bigint, details string, ip_address string, "
    "created_at timestamp_ntz"
)


def stock_change_audit(movements: DataFrame, products: DataFrame) -> DataFrame:
    """One STOCK_CHANGE row per movement whose recorded quantity changed, naming the product's current name."""
    names = products.select(F.col("id").alias("product_id"), "name")
    out = movements.where(F.col("qty_before") != F.col("qty_after")).join(names, "product_id", "left").select(
        F.col("id").alias("movement_id"),
        F.lit("STOCK_CHANGE").alias("action"),
        F.lit("products").alias("table_name"),
        F.col("product_id").alias("record_id"),
        F.lit(None).cast("bigint").alias("user_id"),
        F.concat(
            F.lit("Stock: "), F.col("qty_before").cast("string"), F.lit(" → "), F.col("qty_after").cast("string"),
            F.lit(" | Product: "), F.col("name"),
        ).alias("details"),
        "created_at",
    )
    return conform(
        out, "movement_id bigint, action string, table_name string, record_id bigint, user_id bigint, details string, "
        "created_at timestamp_ntz",
    )


def audit_trail(s, restocks: DataFrame, voids: DataFrame) -> DataFrame:
    """Stock changes, accepted restocks, voided credit sales and successful logins as one audit table.

    ``restocks`` and ``voids`` are the request reports of the restock and void
    batches.
    """
    changes = stock_change_audit(s.stock_movements, s.products).drop("movement_id").withColumn(
        "ip_address", F.lit(None).cast("string")
    )
    posts = s.form_posts.dropDuplicates(["seq"]).select("seq", "user_id", "ip_address", "event_ts", "post")
    rs = restocks.where("accepted").join(posts, "seq").select(
        F.lit("RESTOCK").alias("action"), F.lit("products").alias("table_name"), F.col("product_id").alias("record_id"),
        "user_id",
        F.concat(F.lit("Restocked "), F.col("qty").cast("string"), F.lit(" units. Note: "),
                 F.coalesce(clean_text(F.col("post.note")), F.lit(""))).alias("details"),
        "ip_address", F.col("event_ts").alias("created_at"),
    )
    heads = s.transactions.select(F.col("id").alias("transaction_id"), "customer_id")
    vs = voids.where(F.col("credit_reversed") > 0).join(posts, "seq").join(heads, "transaction_id").select(
        F.lit("UTANG_VOID").alias("action"), F.lit("transactions").alias("table_name"),
        F.col("transaction_id").alias("record_id"), "user_id",
        F.concat(F.lit("Voided credit sale of "), F.format_number("credit_reversed", 2), F.lit(" for customer "),
                 F.col("customer_id").cast("string")).alias("details"),
        "ip_address", F.col("event_ts").alias("created_at"),
    )
    users = s.users.select(F.col("id").alias("uid"), F.lower("username").alias("__u"), "is_active")
    logins = (
        requests(s.form_posts, "login", "login")
        .where(F.col("auth_ok"))
        .withColumn("__u", F.lower(clean_text(field("username"))))
        .join(users.where("is_active"), "__u")
        .select(
            F.lit("LOGIN").alias("action"), F.lit("users").alias("table_name"), F.col("uid").alias("record_id"),
            F.col("uid").alias("user_id"), F.lit("User logged in").alias("details"), "ip_address",
            F.col("event_ts").alias("created_at"),
        )
    )
    out = changes.unionByName(rs).unionByName(vs).unionByName(logins)
    return conform(out, AUDIT_COLUMNS)
