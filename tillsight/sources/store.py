"""Typed scans of the store's tables.

``read_table`` reads one table with its declared schema and refuses a stored
file whose columns are missing or typed differently; nothing is cast or
filled in. ``load_store`` bundles the tables into a ``Store``.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.sources.schemas import SCHEMAS, STORE_TABLES, nullable_schema


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def check_schema(name: str, stored) -> None:
    """Raise ``SchemaMismatch`` unless ``stored`` has every declared column with its type."""
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in SCHEMAS[name].fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one store table with its declared schema, failing on a missing or mistyped column.

    Executors read the footers of all files for it, so one file with another type
    fails the job too; the scan itself stays lazy.
    """
    path = table_path(location, name)
    try:
        stored = spark.read.option("mergeSchema", True).parquet(path).schema
    except Py4JJavaError as clash:
        if "CANNOT_MERGE_SCHEMAS" not in str(clash):
            raise
        raise SchemaMismatch(f"table {name}: its files differ in a column's type") from clash
    check_schema(name, stored)
    return spark.read.schema(nullable_schema(name)).parquet(path)


@dataclasses.dataclass(frozen=True)
class Store:
    """The store's tables as lazy DataFrames. Tables not loaded are ``None``."""

    categories: DataFrame | None = None
    users: DataFrame | None = None
    products: DataFrame | None = None
    customers: DataFrame | None = None
    transactions: DataFrame | None = None
    transaction_items: DataFrame | None = None
    stock_movements: DataFrame | None = None
    credit_ledger: DataFrame | None = None
    expenses: DataFrame | None = None
    cash_fund: DataFrame | None = None
    form_posts: DataFrame | None = None

    def replace(self, **tables: DataFrame) -> "Store":
        return dataclasses.replace(self, **tables)


def load_store(spark: SparkSession, location: str, tables: Iterable[str] | None = None) -> Store:
    """Read the named tables (all eleven by default) from ``location``."""
    names = tuple(tables) if tables is not None else STORE_TABLES
    return Store(**{n: read_table(spark, location, n) for n in names})


def table_row_counts(store: Store, names: Iterable[str] = STORE_TABLES) -> DataFrame:
    """One row per table: ``table_name`` and ``rows`` read, repeated rows included."""
    parts = [
        getattr(store, n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_history(spark: SparkSession, location: str, store: Store | None = None) -> Store:
    """A store whose headers and lines come from history partitioned by ``sale_date``.

    ``location`` holds ``transactions/`` and ``transaction_items/`` as written
    by ``sinks.write_partitioned``. Report filters on the sale date then prune
    whole partitions of both tables.
    """
    base = store or Store()
    heads = spark.read.parquet(f"{location.rstrip('/')}/transactions")
    lines = spark.read.parquet(f"{location.rstrip('/')}/transaction_items")
    check_schema("transactions", heads.schema)
    check_schema("transaction_items", lines.schema)
    return base.replace(transactions=heads, transaction_items=lines)
