"""Token counts under a unigram model of a public vocabulary, by a trie of words.

Each word is split into the pieces with the largest sum of log-probabilities. The
best split of a prefix does not depend on what follows, so the distinct words of a
slice of texts go into a trie, in sorted order, and each shared prefix is scored
once. The count at a word's end is stored and looked up for every occurrence.

Piece probabilities follow Zipf's law over the vocabulary's order. Characters without
a piece cost one token for each of their bytes.

Defined results: a missing or empty text has no words and no tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillsight.llm.texts import Texts, per_text

#: Begins each word, as in the vocabulary's pieces.
WORD_START = "▁"
MOST_WORDS = 500_000


def load_scores(path: str) -> dict[str, float]:
    """Log-probabilities of the text pieces of a sentencepiece vocabulary; "" has that of a byte."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.vocab_size()
    total = math.log(sum(1 / (i + 1) for i in range(size)))
    scores = {model.id_to_piece(i): -math.log(i + 1) - total for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    return scores | {"": -math.log(size) - total}


class Trie:
    """Best splits along the path to the latest word; words come in sorted order."""

    def __init__(self, scores: dict[str, float]):
        self.scores, self.longest = scores, max(map(len, scores))

    def counts(self, words: Iterable[str]) -> dict[str, int]:
        """The number of tokens of each distinct word."""
        scores, byte, longest = self.scores, self.scores[""], self.longest
        out: dict[str, int] = {}
        path, best, tokens = "", [0.0], [0]
        for word in sorted(words):
            text = WORD_START + word
            shared, most = 0, min(len(path), len(text))
            while shared < most and path[shared] == text[shared]:
                shared += 1
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                n = len(text[end - 1].encode("utf-8", "replace"))
                top, count = best[end - 1] + n * byte, tokens[end - 1] + n
                for start in range(max(0, end - longest), end):
                    score = scores.get(text[start:end])
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, tokens[start] + 1
                best.append(top)
                tokens.append(count)
            path = text
            out[word] = tokens[-1]
        return out


def count_tokens(documents: DataFrame, vocabulary: str, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: ``columns``, n_words and n_tokens."""

    def make():
        trie, known = Trie(load_scores(vocabulary)), {}

        def work(texts: Texts) -> dict:
            if len(known) > MOST_WORDS:
                known.clear()
            words = [texts.bytes(i).decode("utf-8", "replace").split() for i in range(len(texts))]
            known.update(trie.counts(set().union(*words).difference(known)))
            return {"n_words": np.array([len(w) for w in words], dtype=np.int64), "n_tokens": pa.array([sum(map(known.__getitem__, w)) for w in words], pa.int64())}

        return work

    return per_text(documents, list(columns), "n_words bigint, n_tokens bigint", make)
