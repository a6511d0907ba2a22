"""Token ids of a whole corpus in compact files, by word-aligned coding.

Each 64-bit word holds as many ids as fit: its top four bits select how many there
are and how wide, from 60 ids of one bit to three of 20. An id over 20 bits escapes:
its place holds 0, and position and id stand in a list of their own. Every 1,024 ids
begin a new word, and ``blocks`` gives its number: writer and reader work on all
blocks side by side, and a reader can begin in the middle of a file.

The files are Parquet, so that lost tasks are repeated and their output is committed
once. A row holds the documents of about four megabytes of text, or one longer document:
``part`` (file), ``before`` (ids of the part before the row), ``doc_ids``, ``counts``
(ids of each), ``words``, ``blocks``, ``escapes``. Parts and rows follow ascending doc_id.

Defined results: a missing or empty text has the end id alone; rows that share a doc_id
follow one another by their texts; rows without a doc_id come first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.llm.bpe import load_tokenizer
from tillsight.llm.pieces import KINDS, LETTER, SIGN, Remembered, distinct, spread
from tillsight.llm.texts import LOWER, U64, UNTIL_SPACE, Texts, slices

#: Ids in a word and bits of each, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3])
WIDTHS = 60 // COUNTS
MOST, MOST_BITS = int(COUNTS[0]), int(WIDTHS[-1])
#: Ids in a block.
BLOCK = 1024
#: Bytes of text in a row of a file; more is for longer documents only.
SLICE = 4 << 20


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the first word of each block, and escapes (position, id) of unsigned 32-bit ids."""
    ids = ids.astype(U64)
    large = np.flatnonzero(ids >> U64(MOST_BITS))
    escapes = np.stack([large.astype(U64), ids[large]], axis=1)
    ids[large] = 0
    # One block a line, with zeros after it, so that the last word of a block is full too.
    lines = -(-len(ids) // BLOCK)
    grid = np.zeros((lines, BLOCK + MOST), dtype=U64)
    whole = np.zeros(lines * BLOCK, dtype=U64)
    whole[: len(ids)] = ids
    grid[:, :BLOCK] = whole.reshape(lines, BLOCK)
    widest, reach = np.frexp(grid.astype(np.float32))[1].astype(np.int8), 1
    # For each position the first selector whose ids from there on all fit.
    selectors = np.zeros((lines, BLOCK + MOST), dtype=np.int8)
    for selector in range(len(COUNTS) - 1, -1, -1):
        while reach < COUNTS[selector]:
            step = min(reach, int(COUNTS[selector]) - reach)
            widest, reach = np.maximum(widest[:, :-step], widest[:, step:]), reach + step
        selectors[:, :BLOCK][widest[:, :BLOCK] <= WIDTHS[selector]] = selector
    # All blocks take their words side by side.
    grid, selectors = grid.reshape(-1), selectors.reshape(-1)
    steps, taken = COUNTS.astype(np.int8)[selectors], np.zeros(len(grid), dtype=bool)
    at = np.arange(lines) * (BLOCK + MOST)
    end = np.minimum(at + BLOCK, at + len(ids) - np.arange(lines) * BLOCK)
    while len(at):
        taken[at] = True
        at = at + steps[at]
        at, end = at[at < end], end[at < end]
    starts = np.flatnonzero(taken)
    chosen = selectors[starts]
    words = chosen.astype(U64) << U64(60)
    for selector, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist())):
        mine = np.flatnonzero(chosen == selector)
        for j in range(count if len(mine) else 0):
            words[mine] |= grid[starts[mine] + j] << U64(j * width)
    return words, np.searchsorted(starts, np.arange(lines) * (BLOCK + MOST)), escapes


def unpack(words: np.ndarray, blocks: np.ndarray, escapes: np.ndarray, first: int, end: int) -> np.ndarray:
    """Ids number ``first`` to ``end`` (not included); only the blocks that hold them are read."""
    if first >= end:
        return np.empty(0, dtype=np.uint32)
    low, high = first // BLOCK, -(-end // BLOCK)
    limits = np.append(blocks, len(words))[low : high + 1]
    words = words[limits[0] : limits[-1]]
    selectors = (words >> U64(60)).astype(np.int64)
    # Where each word's ids begin in its block's line.
    starts = np.cumsum(COUNTS[selectors]) - COUNTS[selectors]
    line = np.repeat(np.arange(high - low), np.diff(limits))
    starts += line * (BLOCK + MOST) - starts[limits[:-1] - limits[0]][line]
    grid = np.empty((high - low) * (BLOCK + MOST), dtype=np.uint32)
    for selector, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist())):
        mine = np.flatnonzero(selectors == selector)
        for j in range(count if len(mine) else 0):
            grid[starts[mine] + j] = (words[mine] >> U64(j * width)) & U64((1 << width) - 1)
    ids = grid.reshape(-1, BLOCK + MOST)[:, :BLOCK].reshape(-1)
    here = escapes[np.searchsorted(escapes[:, 0], first) : np.searchsorted(escapes[:, 0], end)]
    ids[here[:, 0].astype(np.int64) - low * BLOCK] = here[:, 1]
    return ids[first - low * BLOCK : end - low * BLOCK]


class TextIds:
    """Ids of whole texts and how many each has, with every distinct piece encoded once.

    For tokenizers that drop white space, split letters from signs, ignore the case of
    ASCII letters and end each such part with a token marked </w>. Texts are cut at white
    space and between ASCII letters and signs, but not after an apostrophe.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.last = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        apart, together = ([x.ids for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)] for texts in (["abc", "--", "don", "'t", "x"], ["ABC-- don't \n x "]))
        if sum(apart, []) != together[0] or not all(self.last[x[-1]] for x in apart):
            raise ValueError(f"texts cannot be encoded piece by piece with {path}")
        self.pieces = Remembered(self.encode)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        whole = [p.decode("utf-8", "replace") for p in pieces]
        # Pieces of letters alone go in one text: each gives one run of tokens up to a marked one.
        plain = [i for i, p in enumerate(whole) if p.isalpha()]
        rest = [i for i, p in enumerate(whole) if not p.isalpha()]
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join([whole[i] for i in plain])], add_special_tokens=False)[0].ids, dtype=np.uint32)
        ends = (4 * (np.flatnonzero(self.last[ids]) + 1)).tolist()
        out = [b""] * len(pieces)
        if len(ends) == len(plain):
            flat = ids.tobytes()
            for i, start, end in zip(plain, [0, *ends], ends):
                out[i] = flat[start:end]
        else:  # some letter falls apart into several signs
            rest = range(len(pieces))
        for i, coded in zip(rest, self.tokenizer.encode_batch_fast([whole[i] for i in rest], add_special_tokens=False)):
            out[i] = np.array(coded.ids, dtype=np.uint32).tobytes()
        return out

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        data = texts.data
        new = np.zeros(len(data) + 1, dtype=bool)
        new[texts.start] = True
        new = new[:-1]
        visible = UNTIL_SPACE[data]
        new[1:] |= ~visible[:-1]
        whole = data.tobytes()
        if not any(token in whole for token in self.special):
            data = LOWER[data]
            kind = KINDS[data]
            new[1:] |= (kind[1:] ^ kind[:-1] == LETTER ^ SIGN) & (data[:-1] != ord("'"))
        starts = np.flatnonzero(new[visible])
        if not len(starts):
            return np.empty(0, dtype=np.uint32), np.zeros(len(texts), dtype=np.int64)
        number, found = distinct(data[visible], starts)
        coded = self.pieces(found)
        ids, size = spread(np.frombuffer(b"".join(coded), dtype=np.uint32), np.array([len(x) // 4 for x in coded]), number)
        owner = texts.of(np.flatnonzero(new & visible))
        return ids, np.bincount(owner, weights=size, minlength=len(texts)).astype(np.int64)


def write(documents: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Encodes all texts, ends each with ``end_id`` and writes the ids under ``path`` in ascending doc_id order."""
    # Spark samples the range's key on the driver, so the texts have no part in it.
    rows = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").select(F.spark_partition_id().alias("part"), "doc_id", "text")
    key = documents.schema["doc_id"].dataType.simpleString()

    def run(batches):
        encode, before = TextIds(tokenizer), 0
        for batch, texts in slices(batches, size=SLICE):
            ids, counts = encode(texts)
            ids = np.insert(ids, np.cumsum(counts), end_id)
            words, blocks, escapes = pack(ids)
            one = pa.array([0, len(batch)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[:1], pa.array([before]), pa.array([len(ids)]), pa.ListArray.from_arrays(one, batch.column(1)), pa.ListArray.from_arrays(one, pa.array(counts + 1))]
                + [pa.array([x.tobytes()], pa.binary()) for x in (words, blocks, escapes)],
                names=["part", "before", "ids", "doc_ids", "counts", "words", "blocks", "escapes"],
            )
            before += len(ids)

    rows.mapInArrow(run, f"part int, before bigint, ids bigint, doc_ids array<{key}>, counts array<bigint>, words binary, blocks binary, escapes binary").write.parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, ids (binary, little-endian unsigned 32-bit)."""
    files = spark.read.parquet(path)
    # One row per part, so that a single task can add them up.
    sizes = files.groupBy("part").agg(F.sum("ids").alias("ids"))
    origins = sizes.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("origin"))
    rows = files.join(F.broadcast(origins), "part").select((F.col("origin") + F.col("before")).alias("start"), "ids", "doc_ids", "counts", "words", "blocks", "escapes")
    key = files.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches):
        for batch in batches:
            for i in range(len(batch)):
                start, total = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
                doc_ids, counts = batch.column(2)[i].values, batch.column(3)[i].values.to_numpy()
                words, blocks, escapes = (np.frombuffer(batch.column(j)[i].as_buffer(), dtype=t) for j, t in ((4, U64), (5, np.int64), (6, U64)))
                ends = np.concatenate([[0], np.cumsum(counts)])
                data = unpack(words, blocks, escapes.reshape(-1, 2), 0, total)
                ids = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(start + ends[:-1]), pa.array(counts), ids], names=["doc_id", "start", "n_tokens", "ids"])

    return rows.mapInArrow(run, f"doc_id {key}, start bigint, n_tokens bigint, ids binary")
