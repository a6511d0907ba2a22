import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillsight.sources.store import SchemaMismatch, load_store, read_table, table_row_counts


def test_row_counts_cover_every_table(spark, sf0001):
    got = {r.table_name: r.rows for r in table_row_counts(load_store(spark, sf0001)).collect()}
    assert len(got) == 11
    assert got["transactions"] == pq.read_metadata(os.path.join(sf0001, "transactions.parquet")).num_rows


def test_mistyped_or_missing_column_fails(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="tillsight-store-")
    t = pq.read_table(os.path.join(sf0001, "categories.parquet"))
    # A copy of the table with the id stored as text: refused, not cast.
    pq.write_table(t.set_column(0, "id", pa.array([str(x) for x in t.column("id").to_pylist()])),
                   os.path.join(folder, "categories.parquet"))
    with pytest.raises(SchemaMismatch, match="id"):
        read_table(spark, folder, "categories")
    other = tempfile.mkdtemp(prefix="tillsight-store-")
    pq.write_table(t.drop(["color"]), os.path.join(other, "categories.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column color"):
        read_table(spark, other, "categories")
