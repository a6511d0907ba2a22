"""Sinks: report CSV with a byte-order mark, JSON receipts, and sale history partitioned by date."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.exact import conform

BOM = "\ufeff"
#: Text comes back as it was: spaces at its ends stay, and empty text, in quotes, is not NULL.
CSV = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_csv(df: DataFrame, path: str, bom: bool = True) -> bool:
    """Write a report as one UTF-8 CSV file with a header row; returns False (and writes nothing) when empty.

    The byte-order mark is written as the first character of the header.
    Fields holding a comma, quote or line break are quoted with inner
    quotes doubled. Reports are small, so one writer task is enough.
    """
    if df.limit(1).count() == 0:
        return False
    first = df.columns[0]
    out = df.withColumnRenamed(first, BOM + first) if bom else df
    out.coalesce(1).write.mode("overwrite").options(**CSV).csv(path)
    return True


def read_csv_report(spark, path: str, ddl: str) -> DataFrame:
    """Read back a CSV written by ``export_csv``, typed by ``ddl``."""
    # NULL is read where nothing stands, not where empty text stands in quotes.
    return spark.read.schema(ddl).options(**CSV, multiLine=True, nullValue="\0").csv(path)


def export_json(df: DataFrame, path: str) -> None:
    """Write one JSON document per row; NULL values are written as JSON null."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_partitioned(df: DataFrame, path: str, column: str, order: str = "id") -> None:
    """Write ``df`` under ``path`` partitioned by ``column``, replacing only the partitions it holds.

    Rows are range-partitioned on (``column``, ``order``): consecutive small
    dates share a writer task, and a date holding a third of the rows is
    split across several tasks instead of landing in one.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.repartitionByRange(column, order).write.mode("overwrite").partitionBy(column).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def receipt_documents(s) -> DataFrame:
    """One document per header of any status: all header columns, cashier, customer name and ordered items."""
    users = s.users.select(F.col("id").alias("user_id"), F.col("username").alias("cashier"))
    cust = s.customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    item = F.struct("id", "product_id", "product_name", "unit_price", "quantity", "discount_pct", "line_total")
    lines = s.transaction_items.groupBy(F.col("transaction_id").alias("id")).agg(
        F.sort_array(F.collect_list(item)).alias("items")
    )
    items_type = (
        "array<struct<id:bigint,product_id:bigint,product_name:string,unit_price:decimal(12,2),quantity:int,"
        "discount_pct:decimal(5,2),line_total:decimal(14,2)>>"
    )
    docs = (
        s.transactions.join(users, "user_id", "left")
        .join(cust, "customer_id", "left")
        .join(lines, "id", "left")
        .withColumn("items", F.coalesce("items", F.array().cast(items_type)))
    )
    cols = [*s.transactions.columns, "cashier", "customer_name"]
    return docs.select(*cols, F.transform("items", lambda e: e.dropFields("id")).alias("items"))


def receipt_summary(docs: DataFrame) -> DataFrame:
    """Per receipt: id, reference, cashier, customer name, item count and items total."""
    out = docs.select(
        "id", "reference_no", "cashier", "customer_name",
        F.size("items").alias("item_count"),
        F.aggregate("items", F.lit(0).cast("decimal(24,2)"), lambda acc, e: (acc + e["line_total"]).cast("decimal(24,2)")).alias("items_total"),
    )
    return conform(
        out, "id bigint, reference_no string, cashier string, customer_name string, item_count bigint, "
        "items_total decimal(24,2)",
    )


def sale_history(s) -> tuple[DataFrame, DataFrame]:
    """Headers with ``sale_date`` (the created_at date) and lines with their header's ``sale_date``."""
    heads = s.transactions.withColumn("sale_date", F.to_date("created_at"))
    lines = s.transaction_items.join(
        heads.select(F.col("id").alias("transaction_id"), "sale_date"), "transaction_id"
    )
    return heads, lines


def history_report(heads: DataFrame, lines: DataFrame) -> DataFrame:
    """Per sale date: headers, lines and the completed total, from written history."""
    h = heads.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("headers"),
        F.coalesce(F.sum(F.when(F.col("status") == "completed", F.col("grand_total"))), F.lit(0)).alias(
            "completed_total"
        ),
    )
    ln = lines.groupBy("sale_date").agg(F.count(F.lit(1)).alias("lines"))
    out = h.join(ln, "sale_date", "left").withColumn("lines", F.coalesce("lines", F.lit(0)))
    return conform(out, "sale_date date, headers bigint, lines bigint, completed_total decimal(24,2)")


def append_new(rows: DataFrame, path: str, key: str) -> None:
    """Append the rows whose ``key`` the lasting table at ``path`` does not hold yet, so that a rerun adds nothing twice."""
    try:
        rows = rows.join(rows.sparkSession.read.parquet(path).select(key), key, "left_anti").select(rows.columns)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    rows.write.mode("append").parquet(path)


def write_store(tables: dict, location: str) -> None:
    """Persist snapshots and new rows as ``<location>/<name>.parquet``; each run writes to a new location."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{location.rstrip('/')}/{name}.parquet")
