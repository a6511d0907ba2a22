"""Exact decimal helpers: half-up ratios and means, output typing and date literals."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for whole-valued decimals with b > 0.

    Decimal division rounds at its result scale, so the floor of the rounded
    quotient can be one too high; one multiplication corrects it.
    """
    q = F.floor(a / b)
    return F.when(q * b > a, q - 1).otherwise(q)


def _half_up_units(n: Column, d: Column, boost: int) -> Column:
    """round_half_up(n * boost / 2 / d) for whole-valued n and d > 0, halves away from zero."""
    twice = F.abs(n) * F.lit(boost).cast("decimal(38,0)") + d
    units = floor_div(twice, d * 2)
    return F.when(n < 0, -units).otherwise(units)


def half_up_ratio(num, den, factor: int = 1, scale: int = 1, precision: int = 10) -> Column:
    """round_half_up(num / den * factor, scale), exact; NULL unless den > 0.

    ``num`` and ``den`` are money columns (two decimals), scaled to whole
    cents before an integer division.
    """
    n = (num * 100).cast("decimal(38,0)")
    d = (den * 100).cast("decimal(38,0)")
    units = _half_up_units(n, d, 2 * factor * 10**scale)
    value = (units.cast(f"decimal(38,{scale})") / F.lit(10**scale)).cast(f"decimal({precision},{scale})")
    return F.when(d > 0, value)


def half_up_mean(total, count, scale: int = 6, precision: int = 18) -> Column:
    """Exact mean of a money sum over a count, half up to ``scale`` decimals; 0 when the count is 0."""
    n = (total * 100).cast("decimal(38,0)")
    c = count.cast("decimal(38,0)")
    units = _half_up_units(n, c, 2 * 10 ** (scale - 2))
    value = (units.cast(f"decimal(38,{scale})") / F.lit(10**scale)).cast(f"decimal({precision},{scale})")
    return F.when(count > 0, value).otherwise(F.lit(0).cast(f"decimal({precision},{scale})"))


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast columns to a DDL schema such as ``'id bigint, total decimal(24,2)'``."""
    schema = T._parse_datatype_string(ddl)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def as_date(d) -> _dt.date:
    return _dt.date.fromisoformat(d) if isinstance(d, str) else d


def date_lit(d) -> Column:
    """A DATE literal from a ``date`` or ISO string."""
    return F.lit(as_date(d))


def day_start(d) -> Column:
    """Midnight of a date as a TIMESTAMP_NTZ literal; a range on it reaches the Parquet scan."""
    return F.lit(f"{as_date(d).isoformat()} 00:00:00").cast("timestamp_ntz")


def created_between(date_from, date_to, col: str = "created_at") -> Column:
    """``to_date(col)`` in [date_from, date_to], written as a timestamp range so it is pushed down."""
    end = as_date(date_to) + _dt.timedelta(days=1)
    return (F.col(col) >= day_start(date_from)) & (F.col(col) < day_start(end))


def zero(precision: int = 24, scale: int = 2) -> Column:
    return F.lit(0).cast(f"decimal({precision},{scale})")
