"""The store's double-entry journal: every event as a debit to one account and a credit to another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.exact import conform


def _bookings(events: DataFrame, when: Column, debit: Column, credit: Column, amount: Column) -> DataFrame:
    sides = F.array(
        F.struct(debit.alias("account"), amount.alias("debit"), F.lit(None).cast("decimal(14,2)").alias("credit")),
        F.struct(credit.alias("account"), F.lit(None).cast("decimal(14,2)").alias("debit"), amount.alias("credit")),
    )
    return events.select(when.alias("day"), F.inline(sides))


def daily_journal(transactions: DataFrame, credit_ledger: DataFrame, expenses: DataFrame) -> DataFrame:
    """Debits and credits of each account per day; a day's debits equal its credits.

    Sales are booked when made and voids, with the sides swapped, when voided, so
    earlier days stay as they were. Credit sales are booked as sales, not again as charges.
    """
    money, sales = F.when(F.col("payment_method") == "utang", "receivables").otherwise(F.col("payment_method")), F.lit("sales")
    total, amount = F.col("grand_total").cast("decimal(14,2)"), F.col("amount").cast("decimal(14,2)")
    manual = credit_ledger.where("type = 'charge' and transaction_id is null")
    booked = [
        _bookings(transactions.where("status in ('completed', 'void')"), F.to_date("created_at"), money, sales, total),
        _bookings(transactions.where("status = 'void'"), F.to_date("updated_at"), sales, money, total),
        _bookings(credit_ledger.where("type = 'payment'"), F.to_date("created_at"), F.lit("cash"), F.lit("receivables"), amount),
        _bookings(manual, F.to_date("created_at"), F.lit("receivables"), F.lit("manual_charges"), amount),
        _bookings(expenses, F.col("expense_date"), F.lit("expenses"), F.lit("cash"), amount),
    ]
    every = booked[0]
    for more in booked[1:]:
        every = every.unionByName(more)
    sides = [F.coalesce(F.sum(side), F.lit(0)).alias(side) for side in ("debit", "credit")]
    return conform(every.groupBy("day", "account").agg(*sides), "day date, account string, debit decimal(24,2), credit decimal(24,2)")
