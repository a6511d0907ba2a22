"""Byte-pair encoding of whole texts, reusing what texts share, and decoding.

A rolling hash of the last 16 bytes cuts texts into chunks where the content says
so, whatever precedes it; copied passages therefore fall into equal chunks, and a
task encodes each of them once. The words inside a chunk are final. The word that
a cut went through is put together again from both sides and encoded anew, over
as many chunks as it spans, so the ids agree with those of the whole text.

This holds for tokenizers that drop white space and never join text across it.
What a task remembers is bounded; beyond the bound it starts afresh.

Defined results: a missing or empty text has no tokens and decodes to "".
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillsight.llm.texts import U64, Texts, per_text, ranks

ROLLING = 16
MEAN_CHUNK = 128
MOST_CHUNKS, MOST_WORDS = 100_000, 300_000
#: Longer words are rare and not remembered.
LONG_WORD = 64
NOTHING = (b"", b"")
#: Stands between words that are encoded in one call; no other sign of a word may join it.
MARK = b"|"
SEPARATOR = b" " + MARK + b" "


def load_tokenizer(path: str):
    """The tokenizer of a file, without truncation and padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def cuts(texts: Texts) -> np.ndarray:
    """Positions, ascending, where the content ends a chunk."""
    return np.flatnonzero(ranks(texts.data, ROLLING) & U64(MEAN_CHUNK - 1) == 0) + ROLLING


class Encoder:
    """Ids (little-endian unsigned 32-bit) and decoded text of whole texts."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.tokens: dict[bytes, bytes] = {}
        self.words: dict[bytes, tuple[bytes, bytes]] = {b"": NOTHING}
        self.chunks: dict[bytes, tuple[bytes, bytes, bytes, bytes] | None] = {}

    def learn(self, words: set[bytes]) -> dict[bytes, tuple[bytes, bytes]]:
        """Encodes words, most of them in one text with marks between them."""
        alone = [w for w in words if MARK in w]
        texts = [w.decode("utf-8", "replace") for w in alone]
        together = list(words.difference(alone))
        joined = self.tokenizer.encode_batch_fast([*texts, SEPARATOR.join([b"", *together, b""]).decode("utf-8", "replace")], add_special_tokens=False)
        ids = np.array(joined[-1].ids, dtype="<u4")
        marks = np.flatnonzero(ids == ids[0])
        flat, ends = ids.tobytes(), (4 * marks).tolist()
        coded = [flat[i + 4 : j] for i, j in zip(ends, ends[1:])] + [np.array(x.ids, dtype="<u4").tobytes() for x in joined[:-1]]
        return {w: (i, self.decoded(i)) for w, i in zip([*together, *alone], coded, strict=True)}

    def decoded(self, ids: bytes) -> bytes:
        if len(ids) == 4:
            if ids not in self.tokens:
                self.tokens[ids] = self.tokenizer.decode(np.frombuffer(ids, dtype="<u4").tolist(), skip_special_tokens=False).encode()
            return self.tokens[ids]
        return b" ".join([self.decoded(ids[i : i + 4]) for i in range(0, len(ids), 4)])

    @staticmethod
    def joined(parts: list[tuple[bytes, bytes]]) -> tuple[bytes, bytes]:
        return b"".join([p[0] for p in parts]), b" ".join([p[1] for p in parts if p[0]])

    def __call__(self, texts: Texts) -> dict:
        if len(self.words) > MOST_WORDS:
            self.words = {b"": NOTHING}
        if len(self.chunks) > MOST_CHUNKS:
            self.chunks = {}
        where, data = cuts(texts), texts.data.tobytes()
        pieces, fresh, unknown = [], {}, set()
        for start, end in zip(texts.start.tolist(), texts.end.tolist()):
            # A cut needs its 16 bytes inside the text.
            inner = where[np.searchsorted(where, start + ROLLING) : np.searchsorted(where, end)].tolist()
            plan, rest = [], b""
            for i, j in zip([start, *inner], [*inner, end]):
                chunk = data[i:j]
                if chunk not in self.chunks and chunk not in fresh:
                    words = chunk.split()
                    if not words or len(words) == 1 and len(words[0]) == len(chunk):
                        fresh[chunk] = None if words else (b"", [], b"")
                    else:
                        head = b"" if chunk[:1].isspace() else words.pop(0)
                        tail = b"" if chunk[-1:].isspace() or not words else words.pop()
                        fresh[chunk] = (head, words, tail)
                        unknown.update(words)
                known = self.chunks.get(chunk) or fresh.get(chunk)
                if known is None:  # no white space: the word goes on
                    rest += chunk
                    continue
                join = rest + known[0]
                unknown.add(join)
                plan += (join, chunk)
                rest = known[-1]
            unknown.add(rest)
            pieces.append((plan, rest))
        unknown -= self.words.keys()
        # A comma or full stop after a letter is a token of its own.
        ended = {w: w[:-1] for w in unknown if w[-1:] in (b",", b".") and w[-2:-1].isalpha()}
        learnt = self.learn((unknown - ended.keys() | {b",", b".", *ended.values()}) - self.words.keys())
        for w, stem in ended.items():
            learnt[w] = self.joined([learnt.get(stem) or self.words[stem], learnt.get(w[-1:]) or self.words[w[-1:]]])
        words = self.words | learnt if len(learnt) > len(self.words) else self.words
        if words is self.words:
            words.update(learnt)
        for chunk, parts in fresh.items():
            self.chunks[chunk] = parts and (parts[0], *self.joined([words[w] for w in parts[1]]), parts[2])
        ids, decoded = [], []
        for plan, rest in pieces:
            parts = []
            for join, chunk in zip(plan[::2], plan[1::2]):
                parts += (words[join], self.chunks[chunk][1:3])
            i, d = self.joined([*parts, words[rest]])
            ids.append(i)
            decoded.append(d)
        self.words = words
        for w in [w for w in learnt if len(w) > LONG_WORD]:
            del words[w]
        return {"n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()), "ids": pa.array(ids, pa.binary()), "decoded": pa.array(decoded, pa.binary()).cast(pa.string())}


def encode(documents: DataFrame, tokenizer: str, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: ``columns``, n_tokens, ids (binary, little-endian unsigned 32-bit) and decoded text."""
    return per_text(documents, list(columns), "n_tokens bigint, ids binary, decoded string", lambda: Encoder(tokenizer))
