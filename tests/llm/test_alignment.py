"""Correspondence of two tokenizers' tokens, against a walk over each text's tokens."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm import alignment

BYTE_BPE, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# Made-up texts: white space of all kinds, the sign that pieces use for a space, special tokens as plain text.
ODD = [
    None, "", " ", "  ", "\n", "a", "a ", "▁x y", "a ▁ b c", "a\x00 b", "é è  x", "don't  do\n\n it's", "<|endoftext|> x <s> </s>", "汉字 漢 字。 x", " lead  trail ",
    "x" * 500, "a　 b  c", "١٢٣ 45 678", "🙂🙂 🙂", "\u0085 a", "(word),word;1a 'a'b", "Größe, größer: (ärger)",
]


def made_up_texts():
    rng = random.Random(5)
    signs = ["a", "b", "the", " ", "  ", "\n", "é", "'s", " ", ".", "1", "汉", " ", "ation", " an"]
    return ODD + ["".join(rng.choices(signs, k=rng.randrange(1, 60))) for _ in range(300)]


def plain(text, sides):
    """Numbers of tokens, groups and links, hash of the groups, and the links of one text."""
    whole = f" {text or ''}".encode()
    a, b = sides[0].encode([whole.decode()])[0], sides[1].tokenizer.encode(text or "")
    parts = [[side.bytes[i] for i in ids] for side, ids in zip(sides, (a, b))]
    if not text or any(b"".join(p) != whole for p in parts):
        return 0, 0, 0, 0, "", Counter()
    ends = [np.cumsum([len(x) for x in p]).tolist() for p in parts]
    groups, at = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        to = [e.index(end) + 1 for e in ends]
        groups.append((a[at[0] : to[0]], b[at[1] : to[1]]))
        at = to
    written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
    links = Counter((x, y) for xs, ys in groups for x in xs for y in ys)
    return len(a), len(b), len(groups), links.total(), hashlib.sha256(written.encode()).hexdigest(), links


def test_groups_end_where_both_sides_end():
    rng = np.random.default_rng(1)
    for share in (0.1, 0.6, 0.99, 1.0):
        a, b = (np.append(np.flatnonzero(rng.random(2000) < share), 2000) for _ in range(2))
        i, j = alignment.align(a, b)
        assert a[i].tolist() == b[j].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


@pytest.mark.parametrize("frequent", [0, 40, 1 << 16])
def test_correspondence(spark, monkeypatch, frequent):
    """However many pairs are looked up without a join, the result is the same."""
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    texts = made_up_texts()
    rows = [(None if i == 9 else i // 2, text) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("pair", F.lit("x")).repartition(4)
    sides = alignment.ByteTokens(BYTE_BPE), alignment.PieceTokens(PIECES)
    found = [plain(text, sides) for text in texts]
    count = Counter(pair for f in found for pair in f[5])
    highest = Counter()
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    want = [
        (i, *f[:4], sum(n for pair, n in f[5].items() if count[pair] == highest[pair[0]]), sum(n * count[pair] for pair, n in f[5].items()), f[4])
        for (i, _), f in zip(rows, found)
    ]
    got = [tuple(r) for r in alignment.correspondence(documents, BYTE_BPE, PIECES).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert alignment.correspondence(spark.createDataFrame([], "doc_id long, text string"), BYTE_BPE, PIECES).count() == 0
