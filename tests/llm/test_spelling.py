"""Near words and forms of a made-up vocabulary, against comparing all pairs."""

import random

import pytest

from tillsight.llm import spelling


def differ_by_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def words():
    """Short words over few letters, long ones, and words with more of one letter than the trie counts."""
    rng = random.Random(2)
    made = {"".join(rng.choices("abcéxyñ汉", k=rng.choice([1, 5, 6, 7, 33, 34]))) for _ in range(400)}
    made |= {w[:3] + rng.choice("abz") + w[4:] for w in sorted(made)}
    return sorted(made | {"a" * k for k in range(28, 45)} | {"ab" * 17 + "c" * k for k in range(3)})


def test_variants(spark, words):
    rng = random.Random(3)
    n = {w: rng.choice([3, 3, 5, 6, 12, 24, 50, 100]) for w in words}
    near = {w: [x for x in words if x != w and differ_by_one(w, x)] for w in words}
    form = {}
    for w in words:
        if near[w]:
            best = min(near[w], key=lambda x: (-n[x], x))
            if n[best] >= 2 * n[w]:
                form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    got = spelling.variants(spark.createDataFrame(list(n.items()), "word string, n long").repartition(3))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in words}
    assert any(root(w) != form[w] for w in form)


def test_vocabulary(spark):
    texts = [("Naïve naïve, NAÏVE x-ray Theory's theory",), ("THEORY 3theory3",), (None,), ("",)]
    runs = spark.createDataFrame(texts, "text string").selectExpr("text").select(spelling.runs(spelling.F.col("text")).alias("runs"))
    assert [r.runs for r in runs.collect()] == [["naïve", "naïve", "naÏve", "x", "ray", "theory", "s", "theory"], ["theory", "theory"], None, []]
    words = runs.select(spelling.F.explode("runs").alias("word"))
    assert [tuple(r) for r in spelling.vocabulary(words).collect()] == [("theory", 4)]


def test_empty_vocabulary(spark):
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).count() == 0
