"""The checkout batch: checkout posts to posted sales, stock and credit entries, and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.exact import conform
from tillsight.functions.scan import prefix_sums, seq_chunk
from tillsight.operators import checkout as co
from tillsight.session import checkpoint_root
from tillsight.operators.posting import apply_balances, apply_stock, sale_movements, with_new_ids


def checkout_batch(s) -> co.CheckoutBatch:
    """Parse, price, validate, admit in order, number and post a batch of checkout posts.

    Accepted sales become completed headers with ids above the stored ones,
    their lines with frozen names and prices, one sale movement per line
    chained per product, and a charge per credit sale chained per customer.
    Every request gets a decision row; a reject carries the first failing
    check, or the admission reason.
    """
    checkpoint_root(s.form_posts.sparkSession)
    # Each step below reads carts, fields and totals; stored, they are parsed once.
    reqs = co.checkout_requests(s.form_posts).checkpoint()
    lines = co.explode_carts(reqs).checkpoint()
    fields = co.request_fields(reqs).checkpoint()
    priced = co.price_lines(lines, s.products)
    orders = co.price_orders(reqs, priced).checkpoint()
    checks = co.validate_sales(reqs, lines, s.products, s.customers, fields, orders).checkpoint()
    valid = checks.where("valid").select("seq")
    demands = co.admission_demands(valid, lines, orders, fields, s.products, s.customers)
    admitted = co.admit_sales(valid, demands)
    ok = admitted.where("admitted").select("seq")
    refs = co.assign_reference_numbers(reqs.join(ok, "seq", "left_semi"), s.transactions)

    heads = (
        fields.join(ok, "seq", "left_semi")
        .join(orders, "seq")
        .join(refs, "seq")
        .crossJoin(s.transactions.agg(F.coalesce(F.max("id"), F.lit(0)).alias("__base")))
        .withColumn("id", F.col("__base") + F.col("seq"))
        .withColumn("customer_id", F.when(F.col("customer_id") > 0, F.col("customer_id")))
        .withColumn("status", F.lit("completed"))
        .withColumn("created_at", F.col("event_ts"))
        .withColumn("updated_at", F.col("event_ts"))
    ).checkpoint()
    headers = conform(heads, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in s.transactions.schema))

    sold = (
        priced.join(ok, "seq", "left_semi")
        .join(heads.select("seq", F.col("id").alias("transaction_id"), "reference_no", "user_id", "created_at"), "seq")
    )
    # Every output below derives from the accepted headers and their lines, so both are materialised once.
    sold = with_new_ids(sold, s.transaction_items, ["seq", "line_no"], "seq").checkpoint()
    items = conform(sold, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in s.transaction_items.schema))
    moves = sale_movements(
        sold.select("transaction_id", F.col("id").alias("line_id"), "product_id", "quantity",
                    F.col("reference_no").alias("reference"), "user_id", "created_at"),
        s.products, s.stock_movements, "sale",
    )

    credit = heads.where(F.col("payment_method") == "utang").join(
        s.customers.select(F.col("id").alias("customer_id"), F.col("balance").alias("opening")), "customer_id"
    )
    credit = prefix_sums(credit, ["customer_id"], ["seq"], {"__run": F.col("grand_total")}, chunk=seq_chunk(),
                         inclusive=True)
    credit = credit.select(
        F.col("id").alias("transaction_id"), "customer_id", F.col("grand_total").alias("amount"),
        (F.col("opening") + F.col("__run")).alias("balance_after"), "user_id", "created_at", "seq",
    )
    credit = with_new_ids(credit, s.credit_ledger, ["seq"], "seq")
    ledger = conform(
        credit.withColumn("type", F.lit("charge")).withColumn("notes", F.lit(None).cast("string")),
        ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in s.credit_ledger.schema),
    )

    decisions = (
        checks.alias("c")
        .join(admitted.alias("a"), "seq", "left")
        .join(heads.select("seq", F.col("id").alias("transaction_id"), "reference_no"), "seq", "left")
        .select(
            "seq",
            (F.col("c.valid") & F.coalesce(F.col("a.admitted"), F.lit(False))).alias("accepted"),
            F.coalesce(F.col("c.reason"), F.col("a.reason")).alias("reason"),
            F.col("c.failed_line").alias("failed_line"),
            "transaction_id",
            "reference_no",
        )
    )
    return co.CheckoutBatch(
        decisions=decisions,
        headers=headers,
        lines=items,
        movements=moves,
        ledger=ledger,
        products=apply_stock(s.products, moves),
        customers=apply_balances(s.customers, ledger.select("customer_id", F.col("amount").alias("delta"))),
    )


def checkout_rejects(s) -> DataFrame:
    """Every refused checkout: seq, stage, reason, and the cart line and product at fault, if it is a line.

    A request refused for lack of stock names the first line that, with the lines of the
    same product before it, asks for more than earlier admitted requests left.
    """
    reqs = co.checkout_requests(s.form_posts)
    checkpoint_root(s.form_posts.sparkSession)
    lines = co.explode_carts(reqs).checkpoint()
    checks = co.validate_sales(reqs, lines, s.products, s.customers).checkpoint()
    orders = co.price_orders(reqs, co.price_lines(lines, s.products))
    valid = checks.where("valid").select("seq")
    demands = co.admission_demands(valid, lines, orders, co.request_fields(reqs), s.products, s.customers).checkpoint()
    admitted = co.admit_sales(valid, demands).checkpoint()

    taken = prefix_sums(
        demands.where("kind = 'p'").join(admitted, "seq"), ["rid"], ["seq"], {"taken": F.when(F.col("admitted"), F.col("need"))}, chunk=seq_chunk(), inclusive=False
    ).where("reason = 'out_of_stock'").select("seq", F.col("rid").alias("product_id"), (F.col("cap") - F.col("taken")).alias("left"))
    asked = F.sum("quantity").over(Window.partitionBy("seq", "product_id").orderBy("line_no"))
    short = lines.join(taken, ["seq", "product_id"]).withColumn("asked", asked).where("asked > left").groupBy("seq").agg(F.min("line_no").alias("failed_line"))

    refused = checks.where("not valid").select("seq", F.lit("validation").alias("stage"), "reason", "failed_line").unionByName(
        admitted.where("not admitted").join(short, "seq", "left").select("seq", F.lit("admission").alias("stage"), "reason", "failed_line")
    )
    named = lines.select("seq", F.col("line_no").alias("failed_line"), "product_id")
    return conform(refused.join(named, ["seq", "failed_line"], "left"), "seq bigint, stage string, reason string, failed_line int, product_id bigint")
