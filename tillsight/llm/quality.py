"""Quality rules: counts of a text's form, and how well a public vocabulary fits it.

Natural text of a language takes a typical number of characters per token, few
byte-fallback tokens and many different tokens. The bands come from the corpus:
for each language and doubling of length, the middle half of all texts, widened
on both sides by ``WIDEN`` times its width. A text outside a band is rejected,
as is one with too few words or too much repetition.

A small group says little, so its bands are drawn towards those of the language with
the neighbouring lengths too, these towards the whole language's, then all texts' of
the script, then fixed limits of the script; the fewer texts, the further
(``STEADY_TEXTS``). Statistics of few tokens vary more: under ``STEADY_TOKENS``
tokens bands are wider, in proportion to what is missing.

Defined results: a missing or empty text has no words and is rejected; rows
without a language count as a language of their script (Latin or not).
"""

from __future__ import annotations


from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.texts import LOWER, UNTIL_SPACE, Texts, per_text
from tillsight.session import checkpoint_root

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
WIDEN = 2.5
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
NOT_NEWLINE = np.arange(256) != 10
#: Shorter texts have no steady token statistics.
STEADY_TOKENS = 50
#: With so many texts a group's own bands weigh as much as those of the next wider group.
STEADY_TEXTS = 30
#: Texts of one language are dealt over so many parts when they meet its bands.
SALTS = 64

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Measures of the token statistics, and the least width of the middle half.
MEASURES = {"chars_per_token": 0.02, "byte_share": 0.01, "token_entropy": 0.02}
#: What any text of a script may reach; scripts with few texts stay near it. Entropy counts from what is usual for the length; letters that the vocabulary lacks are bytes.
FIXED = {
    "latin": {"chars_per_token": (1.2, 7.0), "byte_share": (0.0, 0.1), "token_entropy": (-1.0, 3.0)},
    "other": {"chars_per_token": (0.2, 7.0), "byte_share": (0.0, 1.0), "token_entropy": (-2.0, 3.0)},
}


def load_pieces(path: str):
    """A sentencepiece model and which of its ids stand for single bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return model, np.array([model.is_byte(i) for i in range(model.vocab_size())])


def _repeated(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal another of their text, and which an earlier one."""
    order = np.lexsort((hashes, text))
    same = (text[order][1:] == text[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    any_, later = np.zeros(len(text), dtype=bool), np.zeros(len(text), dtype=bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, later


def form(texts: Texts) -> dict[str, np.ndarray]:
    """Counts of words, their characters, symbols, repeated lines and words in repeated windows."""
    n = len(texts)
    words = texts.words(UNTIL_SPACE, lower=False)

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[texts.end] - sums[texts.start]

    lines = texts.words(NOT_NEWLINE, lower=False)
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    repeated_line = _repeated(lines.text, lines.hashes())[1] & filled
    shingles, at = words.shingles(words.hashes(), REPEAT_WINDOW)
    again = at[_repeated(words.text[at], shingles)[0]]
    size = len(words) + 1
    inside = np.cumsum(np.bincount(again, minlength=size) - np.bincount(again + REPEAT_WINDOW, minlength=size))[:-1] > 0
    return {
        "n_words": words.count,
        "word_chars": total(UNTIL_SPACE[texts.data] & ((texts.data & 0xC0) != 0x80)),
        "n_symbols": total(SYMBOLS[texts.data]),
        "n_dup_lines": np.bincount(lines.text[repeated_line], minlength=n),
        "n_repeat_words": np.bincount(words.text[inside], minlength=n),
    }


def scripts(texts: Texts) -> pa.Array:
    """"latin" where most letters are, else "other"."""
    lower = LOWER[texts.data]
    latin = ((lower >= 97) & (lower <= 122)) | ((lower >= 0xC3) & (lower <= 0xC9))
    more = np.concatenate([[0], np.cumsum(latin.astype(np.int64) - (lower >= 0xCA))])
    return pa.array(np.where(more[texts.end] > more[texts.start], "latin", "other").tolist(), pa.string())


def fertility(texts: Texts, pieces: tuple, chars: np.ndarray) -> dict[str, pa.Array]:
    """Characters per token, share of byte-fallback tokens, entropy of tokens and their number; null without tokens."""
    model, is_byte = pieces
    out = []
    for i, ids in enumerate(model.encode([texts.bytes(i).decode("utf-8", "replace") for i in range(len(texts))], num_threads=1)):
        if not ids:
            out.append((None, None, None, None))
            continue
        count = np.unique(np.array(ids), return_counts=True)
        share = count[1] / len(ids)
        out.append((float(chars[i] / len(ids)), float(share[is_byte[count[0]]].sum()), float(-(share * np.log(share)).sum()), len(ids)))
    return {name: pa.array([x[j] for x in out], pa.float64() if name in MEASURES else pa.int32()) for j, name in enumerate([*MEASURES, "n_tokens"])}


def _bands(rows: DataFrame) -> DataFrame:
    """For each script, tongue and length class the middle halves that its texts are held against.

    From the fixed limits over the script, the tongue and near lengths to the class itself,
    each group moves the bands of the wider one towards its own by its number of texts.
    No number of texts switches from one band to another.
    """
    own = ["script", "tongue", "length_class"]

    def group(level: int, name: str, length: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), F.col(name).alias("name"), length.cast("int").alias("length"))

    length, mixed = F.col("length_class"), F.lit(0)
    wider = [group(2, "tongue", mixed), group(3, "script", mixed)]
    near = [group(1, "tongue", length + d) for d in (-1, 0, 1)]
    quarters = F.struct(*(F.percentile_approx(m, [0.25, 0.75], 1000).alias(m) for m in MEASURES))
    member = rows.select(*MEASURES, F.explode(F.array(group(0, "tongue", length), *near, *wider)).alias("group"))
    found = member.groupBy("group").agg(F.count("*").alias("texts"), quarters.alias("bands"))
    asked = rows.select(*own).distinct().select(*own, F.explode(F.array(group(0, "tongue", length), near[1], *wider)).alias("group"))
    levels = [F.any_value(F.when(F.col("group.level") == i, F.struct("texts", "bands")), True).alias(f"level{i}") for i in range(4)]

    def blended(m: str) -> Column:
        sides = []
        for side, inner in enumerate((WIDEN, WIDEN + 1)):  # widened again, they are the fixed limits
            latin, other = (low + (high - low) * inner / (2 * WIDEN + 1) for low, high in (FIXED["latin"][m], FIXED["other"][m]))
            band = F.when(F.col("script") == "latin", latin).otherwise(other)
            for i in (3, 2, 1, 0):
                # By the square, since a few odd texts count in each of the four groups.
                weight = F.pow(F.col(f"level{i}.texts") / STEADY_TEXTS, F.lit(2.0))
                band = (weight * F.col(f"level{i}.bands.{m}")[side] + band) / (weight + 1)
            sides.append(band)
        return F.array(*sides).alias(m)

    return asked.join(found, "group").groupBy(*own).agg(*levels).select(*own, F.struct(*map(blended, MEASURES)).alias("bands"))


def judge(documents: DataFrame, vocabulary: str, language: str = "lang") -> DataFrame:
    """One row per document: doc_id, text_id, the counts and measures, base_failed, kept.

    ``text_id`` is a hash of the text; equal rows get equal verdicts.
    """
    checkpoint_root(documents.sparkSession)

    def make():
        pieces = load_pieces(vocabulary)

        def work(texts: Texts) -> dict:
            counts = form(texts)
            return counts | fertility(texts, pieces, counts["word_chars"]) | {"script": scripts(texts)}

        return work

    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_id"), F.col(language).alias("tongue"), "text")
    schema = ", ".join([f"{c} bigint" for c in COUNTS] + [f"{m} double" for m in MEASURES] + ["n_tokens int", "script string"])
    rows = per_text(keyed, ["doc_id", "text_id", "tongue"], schema, make).checkpoint()
    rows = rows.withColumns({"tongue": F.coalesce("tongue", F.concat(F.lit("script "), "script")), "length_class": F.length(F.bin("n_tokens"))})
    # Entropy grows with length; less what is usual for a length, texts of different lengths compare.
    usual = 4.8 - 9 / F.sqrt(0.75 * F.pow(F.lit(2.0), F.col("length_class")))
    level = {m: F.col(m) - usual if m == "token_entropy" else F.col(m) for m in MEASURES}
    bands = _bands(rows.where("n_tokens > 0").withColumns(level))
    looser = F.greatest(F.lit(1.0), STEADY_TOKENS / F.col("n_tokens"))

    def within(m: str):
        low, high = F.col(f"bands.{m}")[0], F.col(f"bands.{m}")[1]
        slack = WIDEN * looser * F.greatest(high - low, F.lit(MEASURES[m]))
        return level[m].between(low - slack, high + slack)

    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    fits = F.coalesce(reduce(and_, map(within, MEASURES)), F.lit(True))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id", "text_id"), F.lit(SALTS)))
    bands = bands.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return salted.join(bands, ["script", "tongue", "length_class", "salt"], "left").select("doc_id", "text_id", *COUNTS, *MEASURES, failed.alias("base_failed"), (~failed & fits).alias("kept"))
