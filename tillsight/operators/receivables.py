"""What customers owe the store: by the age of the debt, and day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.exact import as_date, conform, date_lit
from tillsight.functions.scan import day_chunk, prefix_sums
from tillsight.operators.reports import DEFAULT_TO


def credit_aging(credit_ledger: DataFrame, transactions: DataFrame, as_of=DEFAULT_TO) -> DataFrame:
    """Unpaid credit of each customer by age in days, payments settling the oldest charges first.

    With all charges up to one laid end to end and all payments laid over them from
    the start, what sticks out of a charge is unpaid. That takes one running sum per
    customer, cut into days, and no walk through the payments. Charges of sales
    voided by ``as_of`` count as 0. The amounts due minus ``overpaid`` equal charges
    minus payments.
    """
    day = date_lit(as_date(as_of))
    voided = transactions.where((F.col("status") == "void") & (F.to_date("updated_at") <= day)).select(F.col("id").alias("transaction_id"), F.lit(True).alias("voided"))
    rows = credit_ledger.where((F.to_date("created_at") <= day) & (F.col("amount") > 0)).join(voided, "transaction_id", "left")
    charge = (F.col("type") == "charge") & F.col("voided").isNull()
    paid = rows.groupBy("customer_id").agg(
        F.sum(F.when(F.col("type") == "payment", F.col("amount")).otherwise(0)).alias("paid"),
        F.sum(F.when(charge, F.col("amount")).otherwise(0)).alias("charged"),
    )
    laid = prefix_sums(rows.where(charge), ["customer_id"], ["created_at", "id"], {"until": F.col("amount")}, chunk=day_chunk())
    open_part = F.greatest(F.lit(0), F.least(F.col("amount"), F.col("until") - F.col("paid")))
    due = laid.join(paid.select("customer_id", "paid"), "customer_id").select("customer_id", F.to_date("created_at").alias("on"), open_part.alias("due")).where("due > 0")
    age = F.date_diff(day, F.col("on"))
    bands = {"due_30": age <= 30, "due_60": age.between(31, 60), "due_90": age.between(61, 90), "due_older": age > 90}
    per = due.groupBy("customer_id").agg(*(F.sum(F.when(inside, F.col("due"))).alias(name) for name, inside in bands.items()), F.min("on").alias("oldest_due"))
    out = paid.join(per, "customer_id", "left").withColumn("overpaid", F.greatest(F.lit(0), F.col("paid") - F.col("charged")))
    return conform(
        out.fillna(0, list(bands)),
        "customer_id bigint, due_30 decimal(24,2), due_60 decimal(24,2), due_90 decimal(24,2), due_older decimal(24,2), overpaid decimal(24,2), oldest_due date",
    )


def daily_receivables(credit_ledger: DataFrame, transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """What active customers owed at the end of each day, from the first change to the last.

    Charges add and payments subtract; a voided credit sale subtracts its total on the day
    of the void, once for each customer who was charged for it. ``in_debt`` counts the
    customers who cross zero, so that a day without changes needs no rows of its own.
    """
    active = customers.where("is_active").select(F.col("id").alias("customer_id")).distinct()
    ledger = credit_ledger.join(active, "customer_id", "left_semi")
    none = F.lit(0).cast("decimal(14,2)")
    is_charge = F.col("type") == "charge"
    rows = ledger.select(
        "customer_id", F.to_date("created_at").alias("day"), F.when(is_charge, F.col("amount")).otherwise(none).alias("charged"),
        F.when(F.col("type") == "payment", F.col("amount")).otherwise(none).alias("paid"), none.alias("voided"),
    )
    sales = transactions.where("status = 'void' and payment_method = 'utang'").select(F.col("id").alias("transaction_id"), F.to_date("updated_at").alias("day"), "grand_total")
    voids = ledger.where(is_charge).select("customer_id", "transaction_id").distinct().join(sales, "transaction_id")
    changes = rows.unionByName(voids.select("customer_id", "day", none.alias("charged"), none.alias("paid"), F.col("grand_total").alias("voided")))

    sums = [F.sum(c).alias(c) for c in ("charged", "paid", "voided")]
    per_customer = changes.groupBy("customer_id", "day").agg(*sums).withColumn("change", F.col("charged") - F.col("paid") - F.col("voided"))
    # At most one row per customer and day.
    so_far = Window.partitionBy("customer_id").orderBy("day")
    after = F.sum("change").over(so_far)
    crossed = (after > 0).cast("int") - (after - F.col("change") > 0).cast("int")
    per_day = per_customer.withColumn("crossed", crossed).groupBy("day").agg(*sums, F.sum("change").alias("change"), F.sum("crossed").alias("crossed"))
    days = per_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    # One row per date, so that a single task can add them up.
    until = Window.orderBy("day")
    out = days.join(per_day, "day", "left").fillna(0).select(
        "day", "charged", "paid", "voided", F.sum("change").over(until).alias("receivables"), F.sum("crossed").over(until).alias("in_debt")
    )
    return conform(out, "day date, charged decimal(24,2), paid decimal(24,2), voided decimal(24,2), receivables decimal(24,2), in_debt bigint")
