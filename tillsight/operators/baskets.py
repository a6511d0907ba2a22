"""Products that customers buy together."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.exact import conform


def bought_together(transactions: DataFrame, items: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Pairs of products in at least ``min_share`` of all baskets: baskets with both, their share, and the lift.

    A basket is the set of products of one completed sale. A pair is never more
    frequent than either product, so rare products are dropped before pairs are
    formed. What is left has at most (mean basket size / ``min_share``) products,
    which bounds the pairs of even the largest basket.
    """
    sold = transactions.where("status = 'completed'").select(F.col("id").alias("transaction_id"))
    baskets = items.join(sold, "transaction_id", "left_semi").select("transaction_id", "product_id").distinct()
    total = baskets.agg(F.count_distinct("transaction_id").alias("total"))
    enough = F.col("total") * F.lit(Decimal(str(min_share)))
    common = baskets.groupBy("product_id").agg(F.count("*").alias("n")).crossJoin(F.broadcast(total)).where(F.col("n") >= enough)
    kept = baskets.join(common.select("product_id"), "product_id", "left_semi")
    a, b = (kept.select("transaction_id", F.col("product_id").alias(f"product_{x}")) for x in "ab")
    pairs = a.join(b, "transaction_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("baskets"))
    n_a, n_b = (common.select(F.col("product_id").alias(f"product_{x}"), F.col("n").alias(f"n_{x}"), *(["total"] if x == "a" else [])) for x in "ab")
    found = pairs.join(n_a, "product_a").join(n_b, "product_b").where(F.col("baskets") >= enough)
    share = F.col("baskets") / F.col("total")
    lift = share / (F.col("n_a") / F.col("total") * (F.col("n_b") / F.col("total")))
    return conform(
        found.withColumns({"share": share, "lift": lift}),
        "product_a bigint, product_b bigint, baskets bigint, share double, lift double",
    )
