"""Which tokens of two tokenizers cover the same bytes, and how they correspond over a corpus.

Both tokenizers read a space and then the text. Byte offsets where a token of each
ends cut the tokens into groups; a group's tokens are linked with each other.

``align`` finds the groups from the two arrays of token ends by diagonal run skipping:
as long as tokens correspond one to one, the arrays agree at a fixed shift, so it
compares stretches of doubling length at that shift and jumps over them. Where they
part, it walks to the next common end, which sets the new shift.

No token of either tokenizer reaches over a space that follows another character, or
from ASCII letters to signs. Texts are cut there, and a task encodes and aligns each
distinct segment once.

A pair of ids counts once for every document that links it. The most frequent pairs, a
fixed number of them, are looked up where the documents are; only the others are joined.

Defined results: texts that are missing or empty, or that the tokens of either side don't
give back byte for byte, have no tokens; rows that share a doc_id count one by one.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.bpe import load_tokenizer
from tillsight.llm.pieces import KINDS, LETTER, SIGN, Remembered, distinct, spread
from tillsight.llm.texts import Texts, per_text
from tillsight.session import work_dir

SPACE = 32
BAR = "▁"  # stands for a space in pieces
MIXED = re.compile(rb"[A-Za-z][!-@\[-`{-~]|[!-&(-@\[-`{-~][A-Za-z]")
#: Segments that are encoded in one call.
TOGETHER = 400
#: Pairs that are looked up without a join, 17 bytes each.
FREQUENT = 1 << 16


def align(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each group the number of its last token in ``a`` and in ``b``, given ascending ends that reach equally far."""
    a, b = a.astype(np.int64), b.astype(np.int64)
    left, right = a.tobytes(), b.tobytes()
    ends_a, ends_b, n = a.tolist(), b.tolist(), 8 * len(a)
    runs, i, j = [], 0, 0
    while i < n:
        start, step = i, 8
        while i + step <= n and left[i : i + step] == right[j : j + step]:
            i, j, step = i + step, j + step, 2 * step
        while step > 8:
            step //= 2
            if i + step <= n and left[i : i + step] == right[j : j + step]:
                i, j = i + step, j + step
        if i > start:
            runs.append((start // 8, (start + j - i) // 8, (i - start) // 8))
        if i < n:
            x, y = i // 8, j // 8
            end_x, end_y = ends_a[x], ends_b[y]
            while end_x != end_y:
                if end_x < end_y:
                    x += 1
                    end_x = ends_a[x]
                else:
                    y += 1
                    end_y = ends_b[y]
            runs.append((x, y, 1))
            i, j = 8 * x + 8, 8 * y + 8
    first, second, length = np.array(runs, dtype=np.int64).reshape(-1, 3).T
    within = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    return np.stack([np.repeat(first, length) + within, np.repeat(second, length) + within])


def byte_level() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for: printable ones stand for themselves."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteTokens:
    """A byte-level tokenizer and the bytes of its tokens; strings of special tokens are plain text."""

    def __init__(self, path: str):
        self.tokenizer, signs = load_tokenizer(path), byte_level()
        self.tokenizer.encode_special_tokens = True
        self.bytes = [b""] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab().items():
            self.bytes[i] = bytes(signs.get(c, 0) for c in token)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of texts that begin with a space."""
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class PieceTokens:
    """A tokenizer of pieces with byte fallback, which puts a space before each text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.tokenizer = SentencePieceProcessor(model_file=path)
        self.space = [self.tokenizer.piece_to_id(BAR)]
        self.bytes = []
        for i in range(self.tokenizer.get_piece_size()):
            piece = self.tokenizer.id_to_piece(i)
            self.bytes.append(bytes([int(piece[3:5], 16)]) if self.tokenizer.is_byte(i) else piece.replace(BAR, " ").encode())
            special = self.tokenizer.is_control(i) or self.tokenizer.is_unknown(i)
            if not special and (b" " in self.bytes[i].lstrip() or MIXED.search(self.bytes[i])):
                raise ValueError(f"a piece of {path} reaches over a space or from letters to signs: {piece}")

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of texts that begin with a space."""
        return [ids or self.space for ids in self.tokenizer.encode([t[1:] for t in texts], num_threads=1)]


def _written(ids: int, signs: str) -> list[bytes]:
    return [f"{i}{sign}".encode() for i in range(ids) for sign in signs]


class Aligner:
    """Tokens, groups and links of whole texts."""

    def __init__(self, byte_tokens: str, piece_tokens: str):
        self.sides = ByteTokens(byte_tokens), PieceTokens(piece_tokens)
        # Each id as it is written inside a group and at the end of its side.
        written = _written(len(self.sides[0].bytes), ",|") + _written(len(self.sides[1].bytes), ",;")
        self.written, self.widths = np.frombuffer(b"".join(written), dtype=np.uint8), np.array([len(x) for x in written])
        self.segments = Remembered(self.work)

    def work(self, segments: list[bytes]) -> list[tuple | None]:
        # What ends in white space or may hold the sign for a space is not encoded together with others.
        joined, alone = [], []
        for i, s in enumerate(segments):
            (joined if (32 < s[-1] < 127 or s[-2:-1] == b"\xc3") and b"\xe2" not in s else alone).append(i)
        out: list[tuple | None] = [None] * len(segments)
        for i, found in zip(joined, self.aligned([segments[i] for i in joined])):
            out[i] = found
        for i in alone:
            out[i] = self.aligned([segments[i]])[0]
        return out

    def tokens(self, texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """Ids and their ends, by side; None where tokens don't give back the texts."""
        whole, out = b"".join(texts), []
        together = [b"".join(texts[i : i + TOGETHER]).decode("utf-8", "replace") for i in range(0, len(texts), TOGETHER)]
        for side in self.sides:
            ids = [i for coded in side.encode(together) for i in coded]
            parts = [side.bytes[i] for i in ids]
            if b"".join(parts) != whole:
                return None
            out.append((np.array(ids, dtype=np.int64), np.cumsum([len(p) for p in parts])))
        return out

    def aligned(self, segments: list[bytes]) -> list[tuple | None]:
        """Per segment: number of tokens a, of tokens b, of groups; groups as text; links as 2**32 a + b."""
        # A segment that continues a word or sign gets one before it, which is left out again.
        before = [b"" if s[0] == SPACE else b" ." if KINDS[s[0]] == LETTER else b" x" for s in segments]
        both = self.tokens([b + s for b, s in zip(before, segments)]) if segments else None
        if both is None:
            return [self.aligned([s])[0] for s in segments] if len(segments) > 1 else [None] * len(segments)
        (a, ends_a), (b, ends_b) = both
        last = align(ends_a, ends_b)
        stop, ends = last + 1, ends_a[last[0]]
        start = np.concatenate([[[0], [0]], stop[:, :-1]], axis=1)
        size_a, size_b = stop - start

        extra = np.array([len(x) for x in before])
        to = np.cumsum(extra + [len(s) for s in segments])
        low, high = np.searchsorted(ends, np.concatenate([[0], to[:-1]]) + extra, side="right"), np.searchsorted(ends, to, side="right")

        # All ids in the order in which they are written: side a of a group, then side b.
        code = np.empty(len(a) + len(b), dtype=np.int64)
        group_a, group_b = np.repeat(np.arange(len(ends)), size_a), np.repeat(np.arange(len(ends)), size_b)
        code[np.arange(len(a)) + start[1][group_a]] = 2 * a + (np.arange(len(a)) == last[0][group_a])
        code[np.arange(len(b)) + stop[0][group_b]] = 2 * len(self.sides[0].bytes) + 2 * b + (np.arange(len(b)) == last[1][group_b])
        text, width = spread(self.written, self.widths, code)
        text, at = text.tobytes(), np.concatenate([[0], np.cumsum(width)])[np.append(start.sum(axis=0), len(code))]

        links = size_a * size_b
        group = np.repeat(np.arange(len(ends)), links)
        limit = np.concatenate([[0], np.cumsum(links)])
        nth = np.arange(len(group)) - limit[group]
        pairs = ((a[start[0][group] + nth // size_b[group]] << 32) + b[start[1][group] + nth % size_b[group]]).tobytes()

        begins = np.append(start, [[len(a)], [len(b)]], axis=1)
        counts = (begins[:, high] - begins[:, low]).tolist()
        return [
            (n_a, n_b, n, text[i:j], pairs[x:y])
            for n_a, n_b, n, i, j, x, y in zip(*counts, (high - low).tolist(), at[low].tolist(), at[high].tolist(), (8 * limit[low]).tolist(), (8 * limit[high]).tolist())
        ]

    def __call__(self, texts: Texts) -> dict:
        """Counts by text, hash of the groups, and the distinct links with how often each occurs."""
        n, size = len(texts), texts.end - texts.start
        filled = np.flatnonzero(size)
        # A space goes before every text that is not empty.
        data = np.insert(texts.data, texts.start[filled], SPACE)
        begins = texts.start[filled] + np.arange(len(filled))
        kind = KINDS[data]
        new = np.zeros(len(data), dtype=bool)
        # Visible ASCII and the characters from U+00C0 to U+00FF are no white space.
        solid = (data > SPACE) & (data < 127)
        solid[1:] |= data[:-1] == 0xC3
        new[1:] = (data[1:] == SPACE) & solid[:-1]
        new[1:] |= (kind[1:] ^ kind[:-1] == LETTER ^ SIGN) & (data[:-1] != ord("'")) & (data[:-1] > SPACE) & (data[1:] > SPACE)
        new[begins] = True
        starts = np.flatnonzero(new)
        number, segments = distinct(data, starts) if len(starts) else (starts, [])
        found = self.segments(segments)
        owner = filled[np.searchsorted(begins, starts, side="right") - 1]
        broken = np.array([f is None for f in found], dtype=bool)
        whole = (np.bincount(owner[broken[number]], minlength=n) == 0) & (size > 0)
        known = [f or (0, 0, 0, b"", b"") for f in found]
        number, owner = number[whole[owner]], owner[whole[owner]]
        out = {
            name: np.bincount(owner, weights=np.array([f[k] for f in known], dtype=np.int64)[number], minlength=n).astype(np.int64)
            for k, name in enumerate(("n_a", "n_b", "n_groups"))
        }
        linked = np.array([len(f[4]) // 8 for f in known], dtype=np.int64)
        links, many = spread(np.frombuffer(b"".join([f[4] for f in known]), dtype=np.int64), linked, number)
        out["n_links"] = np.bincount(owner, weights=many, minlength=n).astype(np.int64)
        written, limits, hashes = [known[i][3] for i in number.tolist()], np.searchsorted(owner, np.arange(n + 1)).tolist(), [""] * n
        ends = np.concatenate([[0], np.cumsum(out["n_links"])])
        for i in np.flatnonzero(whole).tolist():
            hashes[i] = hashlib.sha256(b"".join(written[limits[i] : limits[i + 1]])[:-1]).hexdigest()
            links[ends[i] : ends[i + 1]].sort()
        fresh = np.ones(len(links), dtype=bool)
        fresh[1:] = links[1:] != links[:-1]
        fresh[ends[:-1][out["n_links"] > 0]] = True
        first = np.flatnonzero(fresh)
        offsets = pa.array(np.searchsorted(first, ends).astype(np.int32))
        return out | {
            "groups_sha256": hashes,
            "pairs": pa.ListArray.from_arrays(offsets, pa.array(links[first])),
            "times": pa.ListArray.from_arrays(offsets, pa.array(np.diff(first, append=len(links)).astype(np.int32))),
        }


def token_groups(documents: DataFrame, byte_tokens: str, piece_tokens: str, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: ``columns``, n_a, n_b, n_groups, n_links, groups_sha256, and its distinct pairs with their ``times``.

    A pair is 2**32 times the id of the byte-level token plus the id of the piece.
    """
    schema = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<bigint>, times array<int>"
    return per_text(documents, list(columns), schema, lambda: Aligner(byte_tokens, piece_tokens))


def correspondence(documents: DataFrame, byte_tokens: str, piece_tokens: str, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``token_groups`` with what the corpus says of each document's links instead of the pairs.

    ``count_sum`` adds up, over its links, how many documents link that pair; ``n_best`` counts
    the links whose pair is the most frequent one of its byte-level token, ties included.
    """
    spark, path = documents.sparkSession, work_dir(documents.sparkSession, "token-groups")
    token_groups(documents, byte_tokens, piece_tokens, columns).withColumn("row_id", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")).checkpoint()
    token = F.shiftright("pair", 32)
    highest = counts.groupBy(token.alias("token")).agg(F.max("documents").alias("highest"))
    # One row per token of the vocabulary at most.
    judged = counts.join(F.broadcast(highest), token == F.col("token")).select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    frequent = judged.orderBy(F.desc("documents"), "pair").limit(FREQUENT).toArrow().sort_by("pair")
    # No pair is below 0, so that the first row stands for pairs that are not there.
    table = spark.sparkContext.broadcast([np.concatenate([[none], frequent[c].to_numpy()]) for c, none in (("pair", -1), ("documents", 0), ("best", False))])
    kept = [f for f in rows.schema.fields if f.name not in ("pairs", "times")]

    def look_up(batches):
        pair, documents, best = table.value
        for batch in batches:
            offsets = batch.column("pairs").offsets.to_numpy()
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            offsets = offsets - offsets[0]
            at = np.searchsorted(pair, pairs, side="right") - 1
            known = pair[at] == pairs
            sums = [np.concatenate([[0], np.cumsum(known * x[at] * times.astype(np.int64))]) for x in (best, documents)]
            rare = np.flatnonzero(~known)
            lists = pa.array(np.searchsorted(rare, offsets).astype(np.int32))
            rest = pa.StructArray.from_arrays([pa.array(pairs[rare]), pa.array(times[rare])], names=["pair", "times"])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), *(pa.array(x[offsets[1:]] - x[offsets[:-1]]) for x in sums), pa.ListArray.from_arrays(lists, rest)],
                names=[*(f.name for f in kept), "known_best", "known_sum", "rare"],
            )

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "known_best bigint, known_sum bigint, rare array<struct<pair bigint, times int>>"])
    found = rows.mapInArrow(look_up, schema)
    rare = (
        found.select(F.col("row_id").alias("rare_id"), F.inline("rare")).join(judged, "pair").groupBy("rare_id")
        .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"), F.sum(F.col("times") * F.col("documents")).alias("rare_sum"))
    )
    total = [(F.col(f"known_{x}") + F.coalesce(f"rare_{x}", F.lit(0))).alias(name) for x, name in (("best", "n_best"), ("sum", "count_sum"))]
    return found.join(rare, F.col("row_id") == F.col("rare_id"), "left").select(*columns, "n_a", "n_b", "n_groups", "n_links", *total, "groups_sha256")
