"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

from tillsight.sources.schemas import STORE_TABLES

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "tillsight", "operators", "sql")


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return str(decimal.Decimal(str(v)).quantize(decimal.Decimal("0.000001")))
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple("" if x is None else str(x) for x in row)


def duck_rows(location: str, sql: str):
    con = duckdb.connect()
    for t in (*STORE_TABLES, "item_arrivals"):
        path = os.path.join(location, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    rows = df.collect()
    return df.columns, [tuple(r.asDict(recursive=True).values()) for r in rows]


def sql_text(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


def assert_same(df, location: str, name: str):
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(location, sql_text(name))
    assert scols == dcols, (scols, dcols)
    a = sorted((tuple(canon(x) for x in r) for r in srows), key=_key)
    b = sorted((tuple(canon(x) for x in r) for r in drows), key=_key)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
