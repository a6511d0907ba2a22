"""The store's past, rebuilt from what sales, movements and ledgers recorded at the time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.exact import as_date, conform
from tillsight.functions.scan import day_chunk, prefix_sums, runs
from tillsight.operators.ledgers import running_stock
from tillsight.operators.receivables import daily_receivables
from tillsight.operators.reports import DEFAULT_TO


def product_history(transactions: DataFrame, transaction_items: DataFrame) -> DataFrame:
    """Versions of each product's name, price and cost, from the values frozen on its sale lines.

    Every line counts, whatever became of its sale, but ``units`` counts completed sales
    only. A product that returns to earlier values begins a new version.
    """
    heads = transactions.select(F.col("id").alias("transaction_id"), "created_at", "status")
    lines = transaction_items.join(heads, "transaction_id")
    sold = F.when(F.col("status") == "completed", F.col("quantity")).otherwise(0)
    versions = runs(
        lines, ["product_id"], ["created_at", "id"], ["product_name", "unit_price", "buy_price"], day_chunk(), {"units": sold}
    )
    number = F.row_number().over(Window.partitionBy("product_id").orderBy("began"))
    out = versions.select(
        "*", number.alias("version"), F.col("began.created_at").alias("first_seen"), F.col("until.created_at").alias("last_seen")
    )
    return conform(
        out, "product_id bigint, version int, product_name string, unit_price decimal(12,2), buy_price decimal(12,2), "
        "first_seen timestamp_ntz, last_seen timestamp_ntz, units bigint",
    )


def stockout_losses(stock_movements: DataFrame, as_of=DEFAULT_TO, days_before: int = 28) -> DataFrame:
    """Times when a product was out of stock, with the units it would have sold at its earlier pace.

    The pace is what sales took in the ``days_before`` days up to the gap. Both ends of
    that time are put among the sales as marks, and one running sum over all gives what
    was sold between them, so no gap is joined with the movements before it.
    """
    end = dt.datetime.combine(as_date(as_of) + dt.timedelta(days=1), dt.time())
    moves = stock_movements.where(F.col("created_at") < F.lit(end).cast("timestamp_ntz"))
    stock = running_stock(moves).withColumn("is_out", F.col("computed_after") <= 0)
    spells = runs(stock, ["product_id"], ["created_at", "id"], ["is_out"], day_chunk())
    following = F.lead("began.created_at").over(Window.partitionBy("product_id").orderBy("began"))
    gaps = spells.withColumn("ended", following).where("is_out").select(
        F.col("began.id").alias("movement_id"), "product_id", F.col("began.created_at").alias("began"), "ended"
    )
    # Sales at the very moment of either mark count: the first mark goes before them, the second after.
    sales = moves.where("type = 'sale'").select(
        "product_id", F.col("created_at").alias("at"), F.lit(0).alias("side"), F.lit(None).cast("bigint").alias("movement_id"),
        (-F.col("qty_change")).alias("taken"),
    )
    marks = F.array(
        F.struct((F.col("began") - F.expr(f"interval {int(days_before)} days")).alias("at"), F.lit(-1).alias("side")),
        F.struct(F.col("began").alias("at"), F.lit(1).alias("side")),
    )
    ends = gaps.select("product_id", "movement_id", F.inline(marks)).withColumn("taken", F.lit(0))
    summed = prefix_sums(
        sales.unionByName(ends), ["product_id"], ["at", "side"], {"so_far": F.col("taken")}, chunk=day_chunk("at")
    ).where("side != 0")
    pace = summed.groupBy("movement_id").agg((F.sum(F.col("so_far") * F.col("side")) / F.lit(float(days_before))).alias("daily_units"))
    until = F.coalesce("ended", F.lit(end).cast("timestamp_ntz"))
    out = gaps.join(pace, "movement_id").withColumn("days", F.timestamp_diff("MICROSECOND", F.col("began"), until) / F.lit(86_400e6))
    return conform(
        out.withColumn("lost_units", F.col("days") * F.col("daily_units")),
        "movement_id bigint, product_id bigint, began timestamp_ntz, ended timestamp_ntz, days double, daily_units double, lost_units double",
    )


def close_revisions(transactions: DataFrame, transaction_items: DataFrame, item_arrivals: DataFrame) -> DataFrame:
    """Each day's figures as known on that day, and again on every later date that changed them.

    A line enters the books when it arrives and leaves them when its sale is voided, so a
    day's figures on a date are the sum of what entered and left by then.
    """
    heads = transactions.where("status in ('completed', 'void')").select(
        F.col("id").alias("transaction_id"), F.to_date("created_at").alias("day"),
        F.when(F.col("status") == "void", F.to_date("updated_at")).alias("left_on"),
    )
    lines = transaction_items.join(heads, "transaction_id").join(item_arrivals.select("id", "arrived_at"), "id", "left")
    entered = F.greatest("day", F.to_date("arrived_at"))  # the day itself where no arrival is known
    figures = {"units": F.col("quantity"), "sales": F.col("line_total"), "profit": (F.col("unit_price") - F.col("buy_price")) * F.col("quantity")}
    lines = lines.select("day", "left_on", entered.alias("entered"), *(v.alias(n) for n, v in figures.items()))
    stays = F.col("left_on").isNull() | (F.col("left_on") > F.col("entered"))

    def step(date, sign):
        return F.struct(date.alias("known_on"), sign.alias("sign"))

    steps = F.array(
        step(F.col("day"), F.lit(0)),
        step(F.when(stays, F.col("entered")), F.lit(1)),
        step(F.when(stays, F.col("left_on")), F.lit(-1)),
    )
    changes = lines.select("day", *figures, F.inline(steps)).where("known_on is not null")
    changes = changes.groupBy("day", "known_on").agg(*(F.sum(F.col(n) * F.col("sign")).alias(n) for n in figures))
    # One row per day and date.
    so_far = Window.partitionBy("day").orderBy("known_on")
    changed = (F.col("known_on") == F.col("day")) | (F.col("units") != 0) | (F.col("sales") != 0) | (F.col("profit") != 0)
    out = changes.where(changed).select("day", "known_on", *(F.sum(n).over(so_far).alias(n) for n in figures))
    return conform(out, "day date, known_on date, units bigint, sales decimal(24,2), profit decimal(24,2)")


def month_end_position(
    products: DataFrame, stock_movements: DataFrame, transactions: DataFrame, transaction_items: DataFrame,
    credit_ledger: DataFrame, customers: DataFrame, cash_fund: DataFrame,
) -> DataFrame:
    """Stock at cost, store credit owed and cash in the till at the end of each month with stock records.

    Stock is counted back from the present; its cost is that of a product's latest sale
    line, or the catalogue's before the first one. A product adds to the total only where a
    month changed its value, so products times months are never laid out.
    """
    month = F.last_day(F.to_date("created_at"))
    moved = stock_movements.groupBy("product_id", month.alias("month_end")).agg(F.sum("qty_change").alias("moved"))
    heads = transactions.select(F.col("id").alias("transaction_id"), "created_at")
    cost = transaction_items.select("id", "transaction_id", "product_id", "buy_price").join(heads, "transaction_id").groupBy(
        "product_id", month.alias("month_end")
    ).agg(F.max(F.struct("created_at", "id", "buy_price")).getField("buy_price").alias("cost"))
    changes = moved.unionByName(cost, allowMissingColumns=True).groupBy("product_id", "month_end").agg(
        F.coalesce(F.sum("moved"), F.lit(0)).alias("moved"), F.max("cost").alias("cost")
    )
    stock = products.select(F.col("id").alias("product_id"), "stock_qty", F.coalesce("buy_price", F.lit(0)).cast("decimal(12,2)").alias("buy_price"))
    # The state before any record: at most one row per product and month.
    first = stock.join(changes.groupBy("product_id").agg(F.sum("moved").alias("all_moved")), "product_id", "left").select(
        "product_id", F.lit("0001-01-01").cast("date").alias("month_end"), (F.col("stock_qty") - F.coalesce("all_moved", F.lit(0))).alias("moved"),
        F.col("buy_price").alias("cost"),
    )
    states = first.unionByName(changes.join(stock, "product_id", "left_semi"))
    so_far = Window.partitionBy("product_id").orderBy("month_end")
    states = states.withColumn(
        "value", F.sum("moved").over(so_far).cast("decimal(19,0)") * F.last("cost", ignorenulls=True).over(so_far)
    )
    states = states.withColumn("gained", F.col("value") - F.coalesce(F.lag("value").over(so_far), F.lit(0)))
    stock_change = states.groupBy("month_end").agg(F.sum("moved").alias("moved"), F.sum("gained").alias("gained"))

    owed = daily_receivables(credit_ledger, transactions, customers).groupBy(F.last_day("day").alias("month_end")).agg(
        F.max_by("receivables", "day").alias("receivables")
    )
    till = cash_fund.groupBy(F.last_day("fund_date").alias("month_end")).agg(F.max(F.struct("id", "balance")).alias("till"))
    span = stock_movements.agg(F.min(month).alias("first"), F.max(month).alias("last")).where("first is not null")
    months = span.select(F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))).alias("m"))
    months = months.select(F.last_day("m").alias("month_end"), F.lit(True).alias("shown"))
    every = stock_change
    for more in (owed, till, months):
        every = every.unionByName(more, allowMissingColumns=True)
    every = every.groupBy("month_end").agg(*(F.max(c).alias(c) for c in ("moved", "gained", "receivables", "till", "shown")))
    # One row per month, so that a single task can add them up.
    until = Window.orderBy("month_end")
    out = every.select(
        "month_end", "shown", F.sum("moved").over(until).alias("units"), F.sum("gained").over(until).alias("stock_value"),
        F.coalesce(F.last("receivables", ignorenulls=True).over(until), F.lit(0)).alias("receivables"),
        F.coalesce(F.max("till").over(until).getField("balance"), F.lit(0)).alias("cash"),
    ).where("shown")
    return conform(
        out.withColumn("total", F.col("stock_value") + F.col("receivables") + F.col("cash")),
        "month_end date, units bigint, stock_value decimal(24,2), receivables decimal(24,2), cash decimal(24,2), total decimal(24,2)",
    )


#: Sale lines that a task of ``reconcile_postings`` holds on average, beside about as many movements.
LINES_PER_TASK = 250_000


def reconcile_postings(
    transactions: DataFrame, transaction_items: DataFrame, stock_movements: DataFrame, credit_ledger: DataFrame
) -> DataFrame:
    """Sales whose stock movements or credit charges are missing, doubled or wrong.

    ``issues`` names what disagrees: ``sale`` and ``void`` by product, ``credit`` by sum and customer.
    The number of tasks grows with the lines, so that the memory of one does not.
    """
    tasks = 1 + transaction_items.count() // LINES_PER_TASK
    heads = transactions.select("id", "reference_no", "status", "customer_id", "payment_method", "grand_total")
    lines = transaction_items.select(F.col("transaction_id").alias("id"), "product_id", F.col("quantity").cast("bigint").alias("units"))
    moves = stock_movements.where("type in ('sale', 'void') and reference is not null").select(F.col("reference").alias("reference_no"), "product_id", "type", "qty_change")
    moves = moves.repartition(tasks, "reference_no").groupBy("reference_no", "product_id").agg(
        F.sum(F.when(F.col("type") == "sale", -F.col("qty_change"))).alias("taken"),
        F.sum(F.when(F.col("type") == "void", F.col("qty_change"))).alias("returned"),
    )
    moves = moves.join(heads.select("id", "reference_no"), "reference_no").drop("reference_no")
    amounts = ("units", "taken", "returned")
    goods = lines.unionByName(moves, allowMissingColumns=True).repartition(tasks, "id").groupBy("id", "product_id").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in amounts)
    )
    goods = goods.groupBy("id").agg(
        *(F.sum(c).alias(c) for c in amounts),
        F.bool_or(F.col("taken") != F.col("units")).alias("taken_differs"), F.bool_or(F.col("taken") != 0).alias("any_taken"),
        F.bool_or(F.col("returned") != F.col("units")).alias("returned_differs"), F.bool_or(F.col("returned") != 0).alias("any_returned"),
    )
    charges = credit_ledger.where("type = 'charge'").groupBy(F.col("transaction_id").alias("id")).agg(
        F.sum("amount").alias("charged"), F.min("customer_id").alias("one"), F.max("customer_id").alias("other")
    )
    none = F.lit(0).cast("decimal(14,2)")
    on_credit = F.col("status").isin("completed", "void") & (F.col("payment_method") == "utang") & F.col("customer_id").isNotNull()
    out = heads.repartition(tasks, "id").join(goods, "id", "left").join(charges, "id", "left").fillna(0, [*amounts, "charged"])
    out = out.withColumn("owed", F.when(on_credit, F.col("grand_total")).otherwise(none))
    stranger = F.col("one").isNotNull() & ~(F.col("customer_id").eqNullSafe(F.col("one")) & F.col("customer_id").eqNullSafe(F.col("other")))
    found = {
        "credit": (F.col("charged") != F.col("owed")) | stranger,
        "sale": F.when(F.col("status") == "pending", F.col("any_taken")).otherwise(F.col("taken_differs")),
        "void": F.when(F.col("status") == "void", F.col("returned_differs")).otherwise(F.col("any_returned")),
    }
    out = out.withColumn("issues", F.array_compact(F.array(*(F.when(wrong, name) for name, wrong in found.items())))).where(F.size("issues") > 0)
    return conform(
        out, "id bigint, status string, units bigint, taken bigint, returned bigint, owed decimal(14,2), charged decimal(24,2), issues array<string>"
    )
