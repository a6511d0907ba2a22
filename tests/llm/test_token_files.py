"""Packed token files: exact round trips, and whole corpora against direct encoding."""

import os
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm import token_files
from tillsight.llm.bpe import load_tokenizer

WORD_BPE, BYTE_BPE = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json"))
# Made-up texts with odd spacing, signs, accents, special tokens and a long one.
TEXTS = [
    "The don't-stop  THING, it's 12,5 %.", None, "", " \n\t", "é é naïve x ǅ İstanbul", "a<|endoftext|>B <|ENDOFTEXT|> '''s 's", "x" * 300,
    "汉字,abc漢'll", "one. two! " * 3000, "one. two! " * 3000, " wide　space≠", "L'été;d'or",
]


@pytest.mark.parametrize("size", [0, 1, 59, 1024, 1025, 20_000])
def test_packed_ids_come_back(size):
    rng = np.random.default_rng(size)
    ids = (rng.integers(0, 2**32, size) >> rng.integers(0, 33, size)).astype(np.uint32)
    words, blocks, escapes = token_files.pack(ids)
    assert (token_files.unpack(words, blocks, escapes, 0, size) == ids).all()
    for first, end in np.sort(rng.integers(0, size + 1, (30, 2))).tolist():
        assert token_files.unpack(words, blocks, escapes, first, end).tolist() == ids[first:end].tolist()


def test_small_ids_share_words():
    assert len(token_files.pack(np.ones(1024, dtype=np.uint32))[0]) == 18
    assert len(token_files.pack(np.full(1024, 1 << 30, dtype=np.uint32))[2]) == 1024


def test_files_hold_the_corpus_in_order(spark, tmp_path):
    rows = [(None if i == 4 else 7 if i in (2, 3) else 90 - i, text) for i, text in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("part", F.lit("x")).repartition(4)
    token_files.write(documents, WORD_BPE, str(tmp_path / "ids"), 1)
    got = [(r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, dtype="<u4").tolist()) for r in token_files.read(spark, str(tmp_path / "ids")).orderBy("start").collect()]
    tokenizer = load_tokenizer(WORD_BPE)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode()))
    ids = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for _, text in ordered]
    starts = [0, *accumulate(map(len, ids))]
    assert got == [(r[0], start, len(i), i) for r, start, i in zip(ordered, starts, ids)]


def test_empty_table_and_unfit_tokenizer(spark, tmp_path):
    token_files.write(spark.createDataFrame([], "doc_id string, text string"), WORD_BPE, str(tmp_path / "none"), 1)
    assert token_files.read(spark, str(tmp_path / "none")).count() == 0
    with pytest.raises(ValueError):
        token_files.TextIds(BYTE_BPE)
