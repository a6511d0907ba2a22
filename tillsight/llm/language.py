"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the bytes of a word in both directions and labels every position
with a language. A document's probabilities are the mean over all its positions.
Words are read on their own, so a word that a slice of texts repeats is read once
and counts as often as it occurs.

The network is trained on the driver, by backpropagation through time in numpy, on a
bounded sample: for each label at most ``SAMPLE_TEXTS`` texts, chosen by hash, and up
to ``SAMPLE_CHARS`` characters of each. Prediction covers whole texts.

Defined results: a missing text and one without letters get ``und`` and score 0; so
does everything if there is no labelled text to learn from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.texts import UNTIL_SPACE, Texts, per_text

HIDDEN = 16
LONGEST = 24  # bytes read at once; longer words are read in pieces
SAMPLE_TEXTS, SAMPLE_CHARS = 64, 4000
STEPS, BATCH, RATE = 700, 512, 0.01
UNKNOWN = "und"

LETTER_BYTE = np.array([b >= 128 or 65 <= b <= 90 or 97 <= b <= 122 for b in range(256)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Direction:
    """Gated recurrent units reading one way: forward pass, and backpropagation through time."""

    NAMES = ("embed", "gates", "candidate")

    def __init__(self, rng: np.random.Generator):
        h = HIDDEN
        self.embed = rng.normal(0, 0.3, (256, 3 * h)).astype(np.float32)
        self.gates = rng.normal(0, h**-0.5, (h, 2 * h)).astype(np.float32)
        self.candidate = rng.normal(0, h**-0.5, (h, h)).astype(np.float32)

    def forward(self, data: np.ndarray, active: list[int], keep: list | None = None) -> np.ndarray:
        """States at all positions of ``data`` (time, words); the first ``active[t]`` words reach time t."""
        h = HIDDEN
        out = np.zeros((*data.shape, h), dtype=np.float32)
        state = np.zeros((data.shape[1], h), dtype=np.float32)
        for t, n in enumerate(active):
            x, before = self.embed[data[t, :n]], state[:n]
            zr = _sigmoid(x[:, : 2 * h] + before @ self.gates)
            z, r = zr[:, :h], zr[:, h:]
            new = np.tanh(x[:, 2 * h :] + (r * before) @ self.candidate)
            state = before + z * (new - before)
            out[t, :n] = state
            if keep is not None:
                keep.append((before, z, r, new))
        return out

    def backward(self, data: np.ndarray, active: list[int], kept: list, grad: np.ndarray) -> dict[str, np.ndarray]:
        g = {name: np.zeros_like(getattr(self, name)) for name in self.NAMES}
        carried = np.zeros((data.shape[1], HIDDEN), dtype=np.float32)
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            before, z, r, new = kept[t]
            d = carried[:n] + grad[t, :n]
            d_new = d * z * (1 - new * new)
            d_reset = d_new @ self.candidate.T
            d_gates = np.concatenate([d * (new - before) * z * (1 - z), d_reset * before * r * (1 - r)], axis=1)
            g["candidate"] += (r * before).T @ d_new
            g["gates"] += before.T @ d_gates
            np.add.at(g["embed"], data[t, :n], np.concatenate([d_gates, d_new], axis=1))
            carried[:n] = d * (1 - z) + d_reset * r + d_gates @ self.gates.T
        return g


def _pack(words: list[bytes] | np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Bytes (time, words) forwards and backwards, for words in order of falling length, and how many reach each time."""
    times = np.arange(length[0])[:, None]
    back = np.take_along_axis(words, np.maximum(length[None] - 1 - times, 0), axis=0)
    return words[: length[0]], back, [int(n) for n in (length[None] > times).sum(axis=1)]


class Network:
    """Two directions and a softmax over languages at every position."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages, self.ways = languages, (Direction(rng), Direction(rng))
        self.top = rng.normal(0, 0.1, (2 * HIDDEN + 1, len(languages))).astype(np.float32)

    def positions(self, words: np.ndarray, length: np.ndarray, kept: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities (time, words, languages) and the states they come from."""
        ahead, back, active = _pack(words, length)
        right = self.ways[0].forward(ahead, active, kept and kept[0])
        left = self.ways[1].forward(back, active, kept and kept[1])
        turn = np.maximum(length[None] - 1 - np.arange(length[0])[:, None], 0)
        states = np.concatenate([right, np.take_along_axis(left, turn[..., None], axis=0), np.ones((*right.shape[:2], 1), dtype=np.float32)], axis=2)
        scores = states @ self.top
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True), states

    def gradients(self, words: np.ndarray, length: np.ndarray, label: np.ndarray) -> tuple[float, list[tuple[object, str, np.ndarray]]]:
        """Mean loss over all positions, and its gradient for each weight."""
        kept: tuple[list, list] = ([], [])
        p, states = self.positions(words, length, kept)
        ahead, back, active = _pack(words, length)
        times = np.arange(length[0])[:, None]
        inside = (length[None] > times)[..., None]
        count = int(length.sum())
        right = np.take_along_axis(p, np.broadcast_to(label[None, :, None], (*p.shape[:2], 1)), axis=2)
        loss = -float((np.log(right + 1e-9) * inside).sum()) / count
        d = (p - np.eye(len(self.languages), dtype=np.float32)[label][None]) * inside / np.float32(count)
        d_states = d @ self.top.T
        turn = np.maximum(length[None] - 1 - times, 0)
        d_left = np.take_along_axis(d_states[..., HIDDEN : 2 * HIDDEN], turn[..., None], axis=0) * inside
        out: list[tuple[object, str, np.ndarray]] = [(self, "top", np.einsum("tnh,tnl->hl", states, d))]
        for way, data, kept_, grad in ((self.ways[0], ahead, kept[0], d_states[..., :HIDDEN]), (self.ways[1], back, kept[1], d_left)):
            out += [(way, name, g) for name, g in way.backward(data, active, kept_, grad).items()]
        return loss, out

    def train(self, words: np.ndarray, length: np.ndarray, label: np.ndarray, steps: int = STEPS, seed: int = 7) -> None:
        """Adam over random batches in which each language has the same weight."""
        rng = np.random.default_rng(seed)
        groups = [np.flatnonzero(label == i) for i in range(len(self.languages))]
        moments: dict[tuple[int, str], list[np.ndarray]] = {}
        for step in range(1, steps + 1):
            chosen = np.concatenate([rng.choice(g, max(1, BATCH // len(groups))) for g in groups])
            chosen = chosen[np.argsort(-length[chosen], kind="stable")]
            rate = RATE * min(1.0, 2 * (1 - step / (steps + 1)))
            for owner, name, g in self.gradients(words[:, chosen], length[chosen], label[chosen])[1]:
                m = moments.setdefault((id(owner), name), [np.zeros_like(g), np.zeros_like(g)])
                m[0] += 0.1 * (g - m[0])
                m[1] += 0.01 * (g * g - m[1])
                change = rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
                setattr(owner, name, (getattr(owner, name) - change).astype(np.float32))


def distinct_pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words with a letter (time, words) by falling length, their lengths, and for each occurrence its text and word."""
    words = texts.words(UNTIL_SPACE)
    letters = np.concatenate([[0], np.cumsum(LETTER_BYTE[words.data])])
    with_letter = letters[words.end] > letters[words.start]
    start, end, owner = words.start[with_letter], words.end[with_letter], words.text[with_letter]
    parts = -(-(end - start) // LONGEST)
    nth = np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)
    start, owner = np.repeat(start, parts) + LONGEST * nth, np.repeat(owner, parts)
    end = np.minimum(start + LONGEST, np.repeat(end, parts))
    words.start, words.end = start, end
    _, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
    length = (end - start)[first]
    order = np.argsort(-length, kind="stable")
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    first, length = first[order], length[order]
    at = start[first][None] + np.minimum(np.arange(LONGEST)[:, None], np.maximum(length - 1, 0)[None])
    return words.data[at] if len(first) else np.zeros((LONGEST, 0), np.uint8), length, owner, place[which]


def _sample(labelled: DataFrame) -> DataFrame:
    """For each label the texts with the least hash in each of ``SAMPLE_TEXTS`` groups."""
    keyed = labelled.where("text is not null and lang is not null").withColumn("hash", F.xxhash64("doc_id"))
    chosen = keyed.groupBy("lang", F.pmod("hash", F.lit(SAMPLE_TEXTS)).alias("group")).agg(F.min("hash").alias("hash")).select("lang", "hash")
    # At most SAMPLE_TEXTS rows for each language.
    return keyed.join(F.broadcast(chosen), ["lang", "hash"]).select("lang", "hash", F.substring("text", 1, SAMPLE_CHARS).alias("text")).dropDuplicates(["lang", "hash"])


def learn(labelled: DataFrame) -> Network | None:
    """Trains on (doc_id, text, lang) rows; None if there is nothing to learn from."""
    rows = sorted(_sample(labelled).collect(), key=lambda r: (r.lang, r.hash))
    languages = sorted({r.lang for r in rows})
    data = [r.text.encode("utf-8", "replace") for r in rows]
    if not data:
        return None
    words, length, owner, which = distinct_pieces(Texts(np.frombuffer(b"".join(data), dtype=np.uint8), np.cumsum([0, *map(len, data)])))
    label = np.array([languages.index(r.lang) for r in rows])[owner]
    languages_left = sorted({int(x) for x in label})
    if not languages_left:
        return None
    network = Network([languages[i] for i in languages_left])
    network.train(words[:, which], length[which], np.searchsorted(languages_left, label))
    return network


def identify(documents: DataFrame, network: Network | None, columns: tuple[str | Column, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: ``columns``, lang_pred and score."""

    def work(texts: Texts) -> dict:
        n = len(texts)
        letters = [any(map(str.isalpha, texts.bytes(i).decode("utf-8", "replace"))) for i in range(n)]
        if network is None or not any(letters):
            return {"lang_pred": pa.array([UNKNOWN] * n), "score": np.zeros(n)}
        words, length, owner, which = distinct_pieces(texts)
        sums = np.empty((len(length), len(network.languages)))
        for i in range(0, len(length), 4096):
            size = length[i : i + 4096]
            p, _ = network.positions(words[:, i : i + 4096], size)
            sums[i : i + 4096] = (p * (size[None] > np.arange(size[0])[:, None])[..., None]).sum(axis=0)
        total = np.stack([np.bincount(owner, weights=sums[which, j], minlength=n) for j in range(sums.shape[1])], axis=1)
        share = total / np.maximum(np.bincount(owner, weights=length[which], minlength=n), 1)[:, None]
        best = share.argmax(axis=1)
        return {
            "lang_pred": pa.array([network.languages[b] if known else UNKNOWN for b, known in zip(best, letters)]),
            "score": np.where(letters, np.clip(share[np.arange(n), best], 0, 1), 0.0),
        }

    return per_text(documents, list(columns), "lang_pred string, score double", lambda: work)
