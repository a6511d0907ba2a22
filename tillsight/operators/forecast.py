"""How many units of each product the store will sell in the coming week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.exact import as_date, conform, created_between

#: Numbers of past weeks whose mean may serve as the forecast.
SPANS = (1, 2, 3, 4, 6, 8, 13, 26)
#: Past weeks on which they compete.
TRIALS = 8


def weekly_units(transactions: DataFrame, items: DataFrame, as_of, weeks: int) -> DataFrame:
    """Units that each product sold in each of the last ``weeks`` weeks, as an array from the latest to the earliest."""
    end = as_date(as_of)
    sold = transactions.where((F.col("status") == "completed") & created_between(end - dt.timedelta(days=7 * weeks - 1), end))
    week = F.floor(F.date_diff(F.lit(end), F.to_date("created_at")) / 7).cast("int")
    per = items.join(sold.select(F.col("id").alias("transaction_id"), week.alias("week")), "transaction_id").groupBy("product_id", "week").agg(F.sum("quantity").cast("double").alias("units"))
    known = F.map_from_entries(F.collect_list(F.struct("week", "units")))
    return per.groupBy("product_id").agg(known.alias("known")).select(
        "product_id", F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda w: F.coalesce(F.element_at("known", w), F.lit(0.0))).alias("weeks")
    )


def _mean(first: int, span: int) -> Column:
    """The mean of ``span`` weeks from number ``first`` on."""
    return F.aggregate(F.slice("weeks", first + 1, span), F.lit(0.0), lambda total, units: total + units) / span


def demand_forecast(transactions: DataFrame, items: DataFrame, products: DataFrame, as_of) -> DataFrame:
    """Expected units of each active product in the seven days after ``as_of``: product_id, units.

    The forecast is the mean of the last weeks. How many weeks is decided by a backtest:
    each span forecasts the last eight weeks from the weeks before them, and the one with
    the least squared error over all active products is taken. Later sales play no part.
    """
    active = products.where("is_active").select(F.col("id").alias("product_id")).distinct()
    past = weekly_units(transactions, items, as_of, max(SPANS) + TRIALS).join(active, "product_id", "left_semi")
    errors = [sum(F.pow(_mean(t + 1, span) - F.col("weeks")[t], 2) for t in range(TRIALS)) for span in SPANS]
    tried = past.agg(*(F.sum(e).alias(str(span)) for span, e in zip(SPANS, errors))).first()
    best = min(SPANS, key=lambda span: (tried[str(span)] or 0.0, -span))
    return conform(active.join(past, "product_id", "left").withColumn("units", F.coalesce(_mean(0, best), F.lit(0.0))), "product_id bigint, units double")
