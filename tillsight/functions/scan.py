"""Ordered scans that stay parallel when one key holds most of the rows.

A running total per key is computed in two levels: rows are cut into
chunks by a column that grows with the order (a ``seq`` bucket or a date),
each (key, chunk) is scanned on its own, and the per-chunk totals, one row
per chunk, are scanned per key and added back. A hot key is then spread
over many tasks instead of one, and the global sequence of the till fund
(a single key) becomes many parallel chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per chunk of a seq-ordered scan are bounded by this bucket width.
SEQ_CHUNK = 1 << 16


def seq_chunk(col: str = "seq", width: int = SEQ_CHUNK) -> Column:
    return F.floor(F.col(col) / F.lit(width)).cast("bigint")


def day_chunk(col: str = "created_at") -> Column:
    return F.to_date(col)


def prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: dict[str, Column],
    chunk: Column,
    inclusive: bool = True,
) -> DataFrame:
    """Add, per row, the sum of each value over the rows of its key up to it in ``order``.

    ``values`` maps output column names to value expressions. ``chunk`` must
    not decrease along ``order`` within a key. With ``inclusive=False`` the
    row's own value is left out.
    """
    keys, order = list(keys), list(order)
    names = list(values)
    tmp = {n: f"__v_{n}" for n in names}
    base = df.withColumn("__chunk", chunk)
    for n in names:
        base = base.withColumn(tmp[n], F.coalesce(values[n], F.lit(0)))
    within = Window.partitionBy(*keys, "__chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = base
    for n in names:
        local = local.withColumn(f"__loc_{n}", F.sum(tmp[n]).over(within))
    totals = base.groupBy(*keys, "__chunk").agg(*[F.sum(tmp[n]).alias(f"__tot_{n}") for n in names])
    before = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "__chunk", *[F.sum(f"__tot_{n}").over(before).alias(f"__off_{n}") for n in names]
    )
    out = local.join(offsets, [*keys, "__chunk"])
    for n in names:
        total = F.coalesce(F.col(f"__off_{n}"), F.lit(0)) + F.col(f"__loc_{n}")
        out = out.withColumn(n, total if inclusive else total - F.col(tmp[n]))
    drop = ["__chunk", *tmp.values(), *[f"__loc_{n}" for n in names], *[f"__off_{n}" for n in names]]
    return out.drop(*drop)


def runs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], state: Sequence[str], chunk: Column, sums: dict[str, Column] | None = None
) -> DataFrame:
    """Each key's unbroken runs, in ``order``, of rows that agree in all ``state`` columns.

    A run has the keys, its state, ``began`` and ``until`` (the ``order`` columns of
    its first and last row, as structs) and the ``sums`` over its rows. Runs are formed
    within each chunk first, so that only these, not the rows, meet in one task per key.
    """
    keys, state, sums = list(keys), list(state), sums or {}
    out = df.select(
        *keys, *state, chunk.alias("__chunk"), F.struct(*order).alias("began"), F.struct(*order).alias("until"), *(v.alias(n) for n, v in sums.items())
    )
    for part in ([*keys, "__chunk"], keys):
        ordered = Window.partitionBy(*part).orderBy("began")
        now = F.struct(*state)
        out = out.withColumn("__new", (~now.eqNullSafe(F.lag(now).over(ordered))).cast("int"))
        out = out.withColumn("__run", F.sum("__new").over(ordered)).groupBy(*part, "__run").agg(
            *(F.first(c).alias(c) for c in state), F.min("began").alias("began"), F.max("until").alias("until"), *(F.sum(n).alias(n) for n in sums)
        )
    return out.drop("__run")


def floored_balances(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    delta: Column,
    opening: Column,
    chunk: Column,
    out: str = "balance",
) -> DataFrame:
    """Balance after each row when every step is ``b = max(0, b + delta)``, starting at ``opening`` >= 0.

    With S the running sum of ``opening + deltas``, the floored balance is
    ``S - min(0, running min of S)``. Both the running sum and the running
    minimum are split into chunks, so the scan stays parallel.
    """
    keys, order = list(keys), list(order)
    base = df.withColumn("__chunk", chunk).withColumn("__d", delta).withColumn("__open", opening)
    within = Window.partitionBy(*keys, "__chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = base.withColumn("__ls", F.sum("__d").over(within))
    local = local.withColumn("__lmin", F.min("__ls").over(within))
    totals = local.groupBy(*keys, "__chunk").agg(F.sum("__d").alias("__tot"), F.min("__ls").alias("__cmin"))
    before = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__off", F.coalesce(F.sum("__tot").over(before), F.lit(0)))
    # The lowest running sum reached in earlier chunks, relative to the opening balance.
    offsets = offsets.withColumn("__pmin", F.min(F.col("__cmin") + F.col("__off")).over(before)).select(
        *keys, "__chunk", "__off", "__pmin"
    )
    res = local.join(offsets, [*keys, "__chunk"])
    s = F.col("__open") + F.col("__off") + F.col("__ls")
    lowest = F.least(F.col("__open") + F.col("__off") + F.col("__lmin"), F.col("__open") + F.col("__pmin"))
    res = res.withColumn(out, s - F.least(F.lit(0), lowest))
    return res.drop("__chunk", "__d", "__open", "__ls", "__lmin", "__off", "__pmin")
