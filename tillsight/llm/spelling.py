"""Spelling variants: words that differ by one letter, and the usual form of each.

Words stand in a trie by how often they hold the letters of a first group, of a second,
and so on. One letter more in a word adds one to one of these counts, a replaced letter
adds one to a count and takes one from another, or changes none. The search for a word
therefore goes down the trie with a budget of one surplus and one deficit, and words at
the leaves that it reaches are compared letter by letter. Of two words, one has the
surplus at the first count where they part, so only that one's search has to find the other.

Spark holds the top of the trie: words are dealt out by their first counts, and each also
goes to the nodes that it reaches there by spending its budget. The vocabulary's size over
the number of nodes (thousands) bounds what a task holds; text itself never gets there.

Defined results: missing texts have no words; of equally frequent forms the smallest in
code-point order is taken; a form is at least twice as frequent as its variant, so chains
of forms end.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.texts import settled
from tillsight.session import checkpoint_root

#: The English alphabet from its most to its least frequent letter.
BY_FREQUENCY = "etaoinshrdlcumwfgypbvkjxqz"
GROUPS = [BY_FREQUENCY[i::12] for i in range(12)]
#: Groups whose counts are the top of the trie, which Spark holds.
TOP = 5
MOST = 31  # higher counts are taken for this one
#: Words up to this length are compared many at a time.
USUAL = 32
#: Searches that go down the trie together.
TOGETHER = 20_000


def runs(text: Column) -> Column:
    """The maximal runs of letters (A to Z and U+00C0 to U+00FF) in a text, with A to Z in lower case."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit("[a-z\\u00C0-\\u00FF]+"), F.lit(0))


def vocabulary(words: DataFrame, letters: int = 5, times: int = 3) -> DataFrame:
    """Distinct ``word``s of at least so many letters that occur at least so many times, with how often (n)."""
    return words.where(F.char_length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= times)


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All letters end to end as code points, and each word's first letter and length."""
    flat, size = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32), np.array([len(w) for w in words], dtype=np.int64)
    return flat, np.cumsum(size) - size, size


def _differ_by_one(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if a == b or len(long) - len(short) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[i + (len(short) == len(long)) :] == long[i + 1 :]


def near_pairs(words: list[str], spent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of words that differ by one letter, at one node of the trie's top.

    ``spent`` is 0 for words of this node, 1 for others that spent the surplus to get
    here, 2 for those that spent the deficit too. Each pair is given once.
    """
    here = np.flatnonzero(spent == 0)
    flat, first, size = _letters(words)
    rest = len(GROUPS) - TOP
    table = np.arange(256) % rest
    for i, letters in enumerate(GROUPS):
        table[[ord(c) for c in letters]] = i - TOP
    group = np.where(flat < 256, table[np.minimum(flat, 255)], flat % rest)
    word, low = np.repeat(np.arange(len(words)), size), group >= 0
    counts = np.minimum(np.bincount(word[low] * rest + group[low], minlength=len(words) * rest).reshape(-1, rest), MOST)

    # Each level's nodes as numbers: five bits for each count on the way down.
    paths = np.cumsum(counts[here] << (5 * np.arange(rest - 1, -1, -1)), axis=1)
    order = np.argsort(paths[:, -1], kind="stable")
    here, paths = here[order], paths[order]
    levels = [np.unique(paths[:, d] >> (5 * (rest - 1 - d))) for d in range(rest)]
    ends = np.append(np.unique(paths[:, -1], return_index=True)[1], len(here))

    usual = np.minimum(size, USUAL)
    column = np.arange(USUAL)
    inside = column < usual[:, None]
    letters = np.unique(flat, return_inverse=True)[1].astype(np.uint16) + np.uint16(1)
    padded = np.append(letters, np.uint16(0))
    left = padded[np.where(inside, first[:, None] + column, len(letters))]
    right = padded[np.where(inside, (first + size - 1)[:, None] - column, len(letters))]

    found = []
    for start in range(0, len(words), TOGETHER):
        who = np.arange(start, min(start + TOGETHER, len(words)))
        path, state = np.zeros(len(who), dtype=np.int64), spent[who]
        for nodes, count in zip(levels, counts.T):
            may_add, may_take = np.flatnonzero(state == 0), np.flatnonzero((state == 1) & (count[who] > 0))
            step = np.concatenate([np.zeros(len(who), np.int64), np.ones(len(may_add), np.int64), np.full(len(may_take), -1)])
            go = np.concatenate([np.arange(len(who)), may_add, may_take])
            who, path, state = who[go], (path[go] << 5) + count[who[go]] + step, state[go] + (step != 0)
            there = nodes[np.minimum(np.searchsorted(nodes, path), len(nodes) - 1)] == path
            who, path, state = who[there], path[there], state[there]
        leaf = np.searchsorted(levels[-1], path)
        many = ends[leaf + 1] - ends[leaf]
        a, state = np.repeat(who, many), np.repeat(state, many)
        b = here[np.repeat(ends[leaf] - np.cumsum(many) + many, many) + np.arange(int(many.sum()))]
        # Words of one leaf find each other; one way is enough.
        fits = (np.abs(size[a] - size[b]) <= 1) & ((state > 0) | (a < b))
        a, b = a[fits], b[fits]
        long = np.maximum(size[a], size[b]) > USUAL
        for i in range(0, len(a), 1 << 18):
            x, y = a[i : i + (1 << 18)], b[i : i + (1 << 18)]
            same = [np.where((e := m[x] != m[y]).any(axis=1), e.argmax(axis=1), USUAL) for m in (left, right)]
            near = ~long[i : i + (1 << 18)] & (same[0] + same[1] >= np.maximum(size[x], size[y]) - 1) & (same[0] < USUAL)
            found.append((x[near], y[near]))
        both = [(x, y) for x, y in zip(a[long].tolist(), b[long].tolist()) if _differ_by_one(words[x], words[y])]
        found.append(tuple(np.array(both, dtype=np.int64).reshape(-1, 2).T))
    return tuple(np.concatenate(side) for side in zip(*found))


def _near(table: pa.Table) -> pa.Table:
    """Both directions of each pair of near words at one node."""
    spent = table["spent"].to_numpy()
    a, b = near_pairs(table["word"].to_pylist(), spent) if (spent == 0).any() else (np.empty(0, np.int64), np.empty(0, np.int64))
    one, other = np.concatenate([a, b]), np.concatenate([b, a])
    return pa.table({"word": table["word"].take(one), "near": table["word"].take(other), "near_n": table["n"].take(other)})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each ``word`` those near it, with their ``n``; a row for each direction."""
    counts = [F.least(F.lit(MOST), F.char_length("word") - F.char_length(F.translate("word", letters, ""))).cast("long") for letters in GROUPS[:TOP]]
    unit = [64**i for i in range(TOP)]

    def to(step: int, spent: int, possible: Column = F.lit(True)) -> Column:
        return F.when(possible, F.struct((F.col("node") + step).alias("node"), F.lit(spent).alias("spent")))

    ways = [to(0, 0), *(to(u, 1) for u in unit), *(to(unit[i] - unit[j], 2, counts[j] > 0) for i in range(TOP) for j in range(i + 1, TOP))]
    node = sum((c * u for c, u in zip(counts, unit)), F.lit(0))
    dealt = vocabulary.select("word", "n", node.alias("node")).select("word", "n", F.explode(F.array_compact(F.array(*ways))).alias("way")).select("way.node", "way.spent", "word", "n")
    return dealt.groupBy("node").applyInArrow(_near, "word string, near string, near_n bigint")


def variants(vocabulary: DataFrame) -> DataFrame:
    """``vocabulary`` (word, n; each word once) with n_near, form, form_n and root.

    A word's form is its most frequent near word, if that is at least twice as frequent;
    its root is where the chain of forms ends.
    """
    checkpoint_root(vocabulary.sparkSession)
    best = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= 2 * F.col("n")
    found = settled(
        vocabulary.join(best, "word", "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"))
    )
    # Each round doubles how far a word sees along its chain.
    ahead = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = settled(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        ahead = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return found.join(ahead, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
