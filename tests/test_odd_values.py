"""Values that people mistype or that no column can hold must neither end a job nor slip through its checks."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillsight.functions.parsing import contains_folded, fold_text
from tillsight.sources import sinks
from tillsight.sources.schemas import SCHEMAS
from tillsight.sources.store import SchemaMismatch, load_store, read_table

HUGE = "9000000000000000000"


def with_posts(spark, location, page, action, forms):
    """The stored tables with a made-up post log: one request per form."""
    s = load_store(spark, location, ["products", "customers", "categories", "stock_movements", "transactions", "transaction_items"])
    blank = dict.fromkeys(SCHEMAS["form_posts"]["post"].dataType.names)
    rows = [
        (seq, dt.datetime(2025, 7, 1, 9), 1, "made-up-session", "127.0.0.1", page, action, blank | form, None)
        for seq, form in enumerate(forms, 1)
    ]
    return s.replace(form_posts=spark.createDataFrame(rows, SCHEMAS["form_posts"]))


def cart(*lines):
    return json.dumps([{"product_id": p, "quantity": q} for p, q in lines])


@pytest.fixture(scope="module")
def stocked(spark, sf0001):
    """An active product in stock, and an active customer."""
    product = load_store(spark, sf0001, ["products"]).products.where("is_active and stock_qty > 5").first()
    customer = load_store(spark, sf0001, ["customers"]).customers.where("is_active").first()
    return product.id, customer.id


def test_letters_of_all_scripts_fold(spark):
    df = spark.createDataFrame([("Мой чай",), ("Ήλιος",), ("İstanbul",), ("Ấm trà",)], "v string")
    for term, want in {"МОИ": "Мой чай", "ΗΛΙΟΣ": "Ήλιος", "istanbul": "İstanbul", "am tra": "Ấm trà"}.items():
        assert [r.v for r in df.where(contains_folded("v", term)).collect()] == [want]
    assert [r[0] for r in df.select(fold_text("v")).collect()] == ["мои чаи", "ηλιοσ", "istanbul", "am tra"]


def test_csv_keeps_spaces_and_empty_text(spark, tmp_path):
    rows = [(" cash", 1), ("card ", 2), ("", 3), (None, 4)]
    sinks.export_csv(spark.createDataFrame(rows, "label string, n long"), str(tmp_path / "report"))
    assert sorted((tuple(r) for r in sinks.read_csv_report(spark, str(tmp_path / "report"), "label string, n long").collect()), key=lambda r: r[1]) == rows


def test_every_file_of_a_table_is_checked(spark, sf0001, tmp_path):
    whole = pq.read_table(os.path.join(sf0001, "categories.parquet"))
    folder = tmp_path / "categories.parquet"
    folder.mkdir()
    pq.write_table(whole, folder / "a.parquet")
    assert read_table(spark, str(tmp_path), "categories").count() == whole.num_rows
    pq.write_table(whole.set_column(0, "id", pa.array([str(x) for x in whole.column("id").to_pylist()])), folder / "b.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "categories")


def test_lasting_table_takes_each_row_once(spark, tmp_path):
    path = str(tmp_path / "audit.parquet")
    sinks.append_new(spark.createDataFrame([(1, "a"), (2, "b")], "id long, x string"), path, "id")
    sinks.append_new(spark.createDataFrame([(2, "b"), (3, "c")], "id long, x string"), path, "id")
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "a"), (2, "b"), (3, "c")]
