"""Benchmark passages in training documents, found by winnowing.

A window is ``window`` consecutive words of a benchmark item; an item with fewer
words is one window. Every window is known by its fingerprint: the least hash of
the k-word runs in it. Equal windows have equal fingerprints, so documents and
benchmark are joined on fingerprints, and a hit is extended to the whole window.
A fixed-size bit set of the benchmark's fingerprints spares the join the windows
that cannot match; the join decides.

Defined results: missing texts have no words and match nothing; an item without
words matches nothing; rows that share an item_id count as one item, and items
without an item_id mark words but are not counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.texts import ALPHANUMERIC, U64, Texts, bit_filter, in_filter, per_text, run_hash
from tillsight.session import checkpoint_root

K = 5

WINDOWS = "windows array<struct<fingerprint bigint, content bigint, length int, starts array<int>>>"


def _windows(texts: Texts, window: int, short: tuple[int, ...], items: bool):
    """Word counts, then (text, start, length, fingerprint, content) of windows in order of length.

    Items give their own windows; documents give those of full length and of each ``short`` length.
    """
    words = texts.words(ALPHANUMERIC)
    hashes = words.hashes()
    k = min(K, window)
    runs = run_hash(hashes, np.arange(max(0, len(words) - k + 1)), k)
    parts = []
    content, at = words.shingles(hashes, window)
    least = runs
    for j in range(1, window - k + 1):
        least = np.minimum(runs[j:], least[: len(runs) - j])
    parts.append((words.text[at], at - words.first[words.text[at]], np.full(len(at), window), least[at], content))
    for n in short:
        content, at = words.shingles(hashes, n)
        if items:
            own = words.count[words.text[at]] == n
            content, at = content[own], at[own]
        parts.append((words.text[at], at - words.first[words.text[at]], np.full(len(at), n), content, content))
    return words.count, [np.concatenate(x) for x in zip(*parts)]


def _listed(n: int, text, start, length, fingerprint, content) -> pa.Array:
    """For each text a list of its distinct windows with their starts."""
    order = np.lexsort((start, content, text))
    text, start, length, fingerprint, content = (x[order] for x in (text, start, length, fingerprint, content))
    new = np.ones(len(text), dtype=bool)
    new[1:] = (content[1:] != content[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    starts = pa.ListArray.from_arrays(pa.array(np.append(first, len(text)).astype(np.int32)), pa.array(start.astype(np.int32)))
    rows = pa.StructArray.from_arrays([pa.array(fingerprint[first].view(np.int64)), pa.array(content[first].view(np.int64)), pa.array(length[first].astype(np.int32)), starts], names=["fingerprint", "content", "length", "starts"])
    ends = np.concatenate([[0], np.cumsum(np.bincount(text[first], minlength=n))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), rows)


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: ``columns``, n_words, n_hit (words inside an occurring window) and ``items``.

    ``items`` lists the item_ids with an occurring window, distinct and sorted as strings.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    lengths = tuple(range(1, window))

    def item_windows():
        return lambda texts: {"windows": _listed(len(texts), *_windows(texts, window, lengths, items=True)[1])}

    known = (
        per_text(benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text"), ["item_id"], WINDOWS, item_windows)
        .select("item_id", F.inline("windows")).groupBy("fingerprint", "content", "length").agg(F.collect_set("item_id").alias("items")).checkpoint()
    )
    wanted = bit_filter(spark, known.select("fingerprint"))
    short = tuple(r.length for r in known.where(F.col("length") < window).select("length").distinct().collect())  # at most window - 1 lengths

    def document_windows():
        table = wanted.value

        def work(texts: Texts) -> dict:
            count, found = _windows(texts, window, short, items=False)
            near = in_filter(table, found[3])
            return {"n_words": count, "windows": _listed(len(texts), *(x[near] for x in found))}

        return work

    rows = per_text(documents, list(columns), f"n_words bigint, {WINDOWS}", document_windows).withColumn("row_id", F.monotonically_increasing_id()).checkpoint()
    hits = rows.select("row_id", F.inline("windows")).join(known, ["fingerprint", "content", "length"])
    covered = F.expr("flatten(transform(starts, s -> sequence(s, s + length - 1)))")
    per_row = hits.groupBy("row_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(covered)))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    return rows.join(per_row, "row_id", "left").select(*columns, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
