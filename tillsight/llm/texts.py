"""Whole texts as byte arrays inside Spark tasks: slicing, words and hashes.

Spark hands a task Arrow batches. ``slices`` cuts them into pieces of about a
megabyte (a longer text is a piece of its own), so temporary arrays stay small
whatever the batch holds. A missing text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

U64 = np.uint64
_P = U64(0x9E3779B97F4A7C15)
_P_INVERSE = U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _bytes_where(keep: Callable[[int], bool]) -> np.ndarray:
    return np.array([keep(b) for b in range(256)])


#: Bytes of words that end at ASCII white space.
UNTIL_SPACE = _bytes_where(lambda b: b != 32 and not 9 <= b <= 13)
#: Bytes of words made of lower-case letters, digits and all that is not ASCII.
ALPHANUMERIC = _bytes_where(lambda b: b >= 128 or 48 <= b <= 57 or 97 <= b <= 122)
#: Maps A-Z to a-z and leaves other bytes.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values, one to one, so that any of their bits serves as a hash."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * _P)


class Texts:
    """Texts of one slice: ``data`` holds their bytes end to end, text i from ``start[i]`` to ``end[i]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.start, self.end = data, offsets[:-1], offsets[1:]

    def __len__(self) -> int:
        return len(self.start)

    def bytes(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()

    def of(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.start, positions, side="right") - 1

    def words(self, table: np.ndarray, lower: bool = True) -> Words:
        return Words(self, table, lower)


class Words:
    """Words of a slice in order: byte range, text, 64-bit hash; ``first[i]`` is where text i's words begin."""

    def __init__(self, texts: Texts, table: np.ndarray, lower: bool):
        data = LOWER[texts.data] if lower else texts.data
        n = len(data)
        inside = np.zeros(n + 2, dtype=bool)
        inside[1:-1] = table[data]
        cut = np.zeros(n + 1, dtype=bool)  # a text begins here
        cut[texts.start] = True
        self.start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        self.end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        self.text = texts.of(self.start)
        self.count = np.bincount(self.text, minlength=len(texts)).astype(np.int64)
        self.first = np.concatenate([[0], np.cumsum(self.count)])
        self.data = data

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self) -> np.ndarray:
        """A hash of each word's bytes, the same wherever the word stands."""
        power, back = _powers(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, dtype=U64)
        np.cumsum(_BYTE_VALUES[self.data] * power[:-1], out=total[1:])
        return mix((total[self.end] - total[self.start]) * back[self.start] + (self.end - self.start).astype(U64))

    def shingles(self, hashes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of k consecutive words, and the index of the first word of each; none spans two texts."""
        n = len(self) - k + 1
        if n <= 0:
            return np.empty(0, dtype=U64), np.empty(0, dtype=np.int64)
        at = np.flatnonzero(self.text[:n] == self.text[k - 1 :])
        return run_hash(hashes, at, k), at


def run_hash(hashes: np.ndarray, at: np.ndarray, k: int) -> np.ndarray:
    """A hash of the k values from each position on."""
    out = np.full(len(at), k, dtype=U64)
    for j in range(k):
        out = out * _P + hashes[at + j]
    return mix(out)


STEP = U64(0xD6E8FEB86659FD93)


def _double(ranks: np.ndarray, offset: int) -> np.ndarray:
    """Ranks of longer strings, each from its own rank and the one ``offset`` further on."""
    out = ranks[:-offset] * STEP
    out ^= out >> U64(29)
    out += ranks[offset:]
    out *= STEP
    out ^= out >> U64(32)
    return out


def ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The rank of the ``length`` bytes from each position on."""
    out, n = _BYTE_VALUES[data], 1
    while n < length and len(out) > min(n, length - n):
        step = min(n, length - n)
        out, n = _double(out, step), n + step
    return out if n == length else np.empty(0, dtype=U64)


_cached_powers: list[tuple[np.ndarray, np.ndarray]] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _cached_powers or len(_cached_powers[0][0]) < n:
        size = max(n, SLICE_BYTES + 1)
        one = np.ones(1, dtype=U64)
        _cached_powers[:] = [tuple(np.concatenate([one, np.multiply.accumulate(np.full(size - 1, p))]) for p in (_P, _P_INVERSE))]
    power, back = _cached_powers[0]
    return power[:n], back[:n]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cuts batches into slices of about ``size`` bytes of text and gives each with its texts."""
    for batch in batches:
        whole = pc.fill_null(batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary()), b"")
        if not len(whole):
            continue
        offsets = np.frombuffer(whole.buffers()[1], dtype=np.int64)[whole.offset : whole.offset + len(whole) + 1]
        data = np.frombuffer(whole.buffers()[2] or b"", dtype=np.uint8)
        i = 0
        while i < len(whole):
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
            yield batch.slice(i, j - i), Texts(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            i = j


def per_text(df: DataFrame, columns: list[str], schema: str, make: Callable[[], Callable[[Texts], dict]], text: str = "text") -> DataFrame:
    """One row per row of ``df``: its ``columns``, then what is worked out from its text.

    ``make`` is called once per task and returns the function that takes a slice
    of texts and gives the new columns by name; what it remembers lives as long as the task.
    """
    source = df.select(*columns, F.col(text).alias("__text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for rows, texts in slices(batches, "__text"):
            new = work(texts)
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *(x if isinstance(x, pa.Array) else pa.array(x) for x in new.values())], names=[*rows.schema.names[:-1], *new])

    return source.mapInArrow(run, f"{kept}, {schema}" if kept else schema)


#: Bits of a filter made by ``bit_filter``: 2 MB whatever the data.
FILTER_BITS = 24


def bit_filter(spark: SparkSession, hashes: DataFrame):
    """Broadcasts a fixed-size bit set of the one column of 64-bit hashes.

    A hash that is in the column is always found, others rarely while the column
    is small. It only spares later shuffles the rows that cannot match: results
    do not depend on it, and its size does not grow with the data.
    """
    h = F.col(hashes.columns[0])
    bit = F.shiftrightunsigned(h, 64 - FILTER_BITS)
    longs = hashes.select(F.shiftright(bit, 6).alias("at"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(`{hashes.columns[0]}`, {64 - FILTER_BITS}) & 63 as int))").alias("bits")).groupBy("at").agg(F.bit_or("bits").alias("bits"))
    table = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    found = longs.toArrow()
    table[found["at"].to_numpy()] = found["bits"].to_numpy()
    return spark.sparkContext.broadcast(table.view(U64))


def in_filter(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes >> U64(64 - FILTER_BITS)
    return (table[(bit >> U64(6)).astype(np.int64)] >> (bit & U64(63))) & U64(1) != 0


#: Has Spark delete a query's shuffle files when the query ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(rows: DataFrame) -> DataFrame:
    """A checkpoint of ``rows`` whose shuffle files are deleted at once, not at a later garbage collection.

    Nothing reads them again: all later steps start from the checkpoint.
    """
    conf = rows.sparkSession.conf
    before = conf.get(CLEAN_UP)
    conf.set(CLEAN_UP, "true")
    try:
        return rows.select("*").checkpoint()
    finally:
        conf.set(CLEAN_UP, before)
