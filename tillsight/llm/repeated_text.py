"""Removal of passages that an earlier document already holds, by prefix doubling.

A passage counts from ``length`` bytes on. Strings get ranks, equal for equal
strings: the rank of 2n bytes comes from the ranks of its halves, n bytes apart,
and the rank of ``length`` bytes from two overlapping ranks below it. Ranks are
64-bit hashes, so doubling needs no exchange between documents. Spark then sorts
(rank, document) pairs, first at two fifths of the length and next at the full length:

1. Each string of ``length`` bytes is led by the least rank among the shorter
   strings in it. Neighbouring strings with the same leader form a cell. A leader
   found in one document only is unique, and its cell is done with.
2. A cell whose whole content stands in an earlier document goes at once. Where
   contents with the same leader differ, the strings in them are ranked at the full
   length, and those that an earlier document holds go.

Defined results: a missing text counts as empty; rows that share a doc_id are not
earlier than one another; rows without a doc_id lose nothing and take nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.texts import STEP, U64, Texts, mix, per_text, ranks, settled
from tillsight.session import checkpoint_root

def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each position on."""
    n = 1
    while n < width:
        step = min(n, width - n)
        values, n = np.minimum(values[:-step], values[step:]), n + step
    return values


def cells(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one leader: text, first position in it, number of strings, leader, rank of the content."""
    part = 2 * length // 5
    none = np.empty(0, dtype=np.int64)
    if len(texts.data) < length:
        return none, none, none, none.view(U64), none.view(U64)
    short = ranks(texts.data, part)
    leader = _least(short, length - part + 1)
    owner = np.repeat(np.arange(len(texts)), texts.end - texts.start)
    inside = owner[: len(leader)] == owner[length - 1 :]
    new = np.ones(len(leader), dtype=bool)
    new[1:] = (leader[1:] != leader[:-1]) | (inside[1:] != inside[:-1]) | (owner[1 : len(leader)] != owner[: len(leader) - 1])
    begin = np.flatnonzero(new)
    count = np.diff(begin, append=len(leader))
    begin, count = begin[inside[begin]], count[inside[begin]]
    # Text that repeats itself has one leader for long; cells stay below the usual width.
    width = length - part + 1
    pieces = -(-count // width)
    nth = np.arange(int(pieces.sum())) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin, count = np.repeat(begin, pieces) + width * nth, np.minimum(np.repeat(count, pieces) - width * nth, width)
    size = count + length - 1
    content = size.astype(U64)
    for at in range(0, int(size.max(initial=0)) - part + 1, part):
        more = at + part <= size
        content = np.where(more, mix(content * STEP + short[np.where(more, begin + at, 0)]), content)
    content = mix(content * STEP + short[begin + size - part])
    text = owner[begin]
    return text, begin - texts.start[text], count, leader[begin], content


def _flat(text: np.ndarray, n: int, **columns: np.ndarray) -> dict:
    """One list of structs per text, from rows in the order of their texts."""
    ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n))]).astype(np.int32))
    fields = [pa.array(x.view(np.int64) if x.dtype == U64 else x) for x in columns.values()]
    return {"found": pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, names=list(columns)))}


def repeated_strings(documents: DataFrame, length: int = 50, columns: tuple[str, ...] = ()) -> DataFrame:
    """What earlier documents hold of each: doc_id, text_id, ``gone`` and ``singly``, one row per document with any.

    ``gone`` lists runs of strings of ``length`` bytes, as 65,536 times the first start
    plus their number; ``singly`` lists starts of single strings. ``text_id`` tells apart
    texts that share a doc_id; ``columns`` are those that the caller joins this to.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.where("doc_id is not null").select("doc_id", "text")

    def find():
        def work(texts: Texts) -> dict:
            text, start, count, leader, content = cells(texts, length)
            return _flat(text, len(texts), leader=leader, content=content, start=start.astype(np.int32), strings=count.astype(np.int32))

        return work

    same_leader, same_content = Window.partitionBy("leader"), Window.partitionBy("leader", "content")
    found = settled(
        per_text(rows.select("doc_id", F.xxhash64("text").alias("text_id"), "text"), ["doc_id", "text_id"], "found array<struct<leader bigint, content bigint, start int, strings int>>", find)
        .select("doc_id", "text_id", F.inline("found"))
        .select("*", F.min("doc_id").over(same_leader).alias("first_doc"), F.max("doc_id").over(same_leader).alias("last_doc"))
        .where("first_doc != last_doc")
        .select("*", F.min("content").over(same_leader).alias("low"), F.max("content").over(same_leader).alias("high"), F.min("doc_id").over(same_content).alias("holder"))
        .select("doc_id", "text_id", (F.col("doc_id") > F.col("holder")).alias("held"), (F.col("low") != F.col("high")).alias("differ"), F.expr("start * 65536L + strings").alias("run"))
        .where("held or differ").groupBy("doc_id", "text_id")
        .agg(F.collect_list(F.when(F.col("held"), F.col("run"))).alias("gone"), F.collect_list(F.when(~F.col("held"), F.col("run"))).alias("open"))
    )

    def rank_strings():
        def run(batches):
            for batch in batches:
                for i in np.flatnonzero(pc.fill_null(pc.greater(pc.list_value_length(batch.column(3)), 0), False)).tolist():
                    data = np.frombuffer(batch.column(2)[i].as_buffer(), dtype=np.uint8)
                    start, strings = np.divmod(batch.column(3)[i].values.to_numpy(), 65536)
                    at = np.unique(np.repeat(start - np.cumsum(strings) + strings, strings) + np.arange(int(strings.sum())))
                    full = ranks(data, length)[at]
                    yield pa.RecordBatch.from_arrays([pa.array([batch.column(j)[i].as_py()] * len(at), type=pa.int64()) for j in (0, 1)] + [pa.array(full.view(np.int64)), pa.array(at.astype(np.int32))], names=["doc_id", "text_id", "rank", "start"])

        return run

    # An outer join here and in ``remove_repeats``, so that Spark deals the texts out once for both.
    texts = keyed_texts(documents, *columns).join(found, ["doc_id", "text_id"], "left")
    ranked = texts.select("doc_id", "text_id", F.when(F.size("open") > 0, F.col("data")).alias("data"), "open").mapInArrow(rank_strings(), "doc_id bigint, text_id bigint, `rank` bigint, start int")
    singly = ranked.withColumn("holder", F.min("doc_id").over(Window.partitionBy("rank"))).where("doc_id > holder").groupBy("doc_id", "text_id").agg(F.collect_list("start").alias("singly"))
    return found.join(singly, ["doc_id", "text_id"], "left").select("doc_id", "text_id", "gone", "singly")


def keyed_texts(documents: DataFrame, *columns: str) -> DataFrame:
    """Texts as bytes with their keys."""
    return documents.select("doc_id", F.xxhash64("text").alias("text_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"), *columns)


def remove_repeats(documents: DataFrame, length: int = 50, whole_characters: bool = False, columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per row: doc_id, ``columns``, n_bytes, n_removed, n_spans (maximal removed runs) and ``kept``, the bytes left.

    With ``whole_characters`` a character stays unless all its bytes go, so that ``kept`` is text again.
    """
    rows = keyed_texts(documents, *columns).join(repeated_strings(documents, length, columns), ["doc_id", "text_id"], "left").select("doc_id", *columns, "data", "gone", "singly")
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-3]]

    def run(batches):
        for batch in batches:
            texts, runs, singly = batch.columns[len(kept) :]
            removed, spans, left = [], [], []
            for i in range(len(batch)):
                data = texts[i].as_py()
                n = m = 0
                if runs[i].is_valid:
                    start, strings = np.divmod(runs[i].values.to_numpy(), 65536)
                    stop = start + strings + length - 1
                    if singly[i].is_valid:
                        alone = singly[i].values.to_numpy().astype(np.int64)
                        start, stop = np.concatenate([start, alone]), np.concatenate([stop, alone + length])
                    size = len(data) + 1
                    gone = np.cumsum(np.bincount(start, minlength=size) - np.bincount(stop, minlength=size))[:-1] > 0
                    whole = np.frombuffer(data, dtype=np.uint8)
                    if whole_characters:
                        first = np.flatnonzero((whole & 0xC0) != 0x80)  # each character's first byte
                        gone = np.repeat(np.logical_and.reduceat(gone, first), np.diff(first, append=len(whole)))
                    n, m = int(gone.sum()), int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
                    data = whole[~gone].tobytes()
                removed.append(n)
                spans.append(m)
                left.append(data)
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], sizes, pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(left, pa.binary())], names=[*batch.schema.names[: len(kept)], "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.mapInArrow(run, ", ".join([*kept, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"]))
