"""Corpus jobs bound to stored tables: each takes a session and the folder that holds ``<table>.parquet``.

Tokenizer files are looked for in the folder named by the environment variable
TOKENIZER_DIR unless a job is given a path.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import alignment, bpe, decontamination, language, licenses, main_text, near_duplicates, quality, repeated_text, sharding, token_counts, token_files
from tillsight.session import work_dir

WORD_BPE, BYTE_BPE, PIECES = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a network trained on three quarters of them; the rest is marked held out."""
    documents = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    rows = documents.select("doc_id", "text", "lang", held_out.alias("held_out"))
    return language.identify(rows, language.learn(rows.where("not held_out")), ("doc_id", "held_out"))


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document encoded and decoded again; digests of the ids and the decoded text."""
    coded = bpe.encode(table(spark, folder, "documents"), tokenizer or tokenizer_file(WORD_BPE))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), _digest(F.col("decoded")).alias("decoded_sha256"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and licence texts in every document; the score is the largest covered share of a template."""
    found = licenses.scan(table(spark, folder, "documents"))
    starts, base = F.col("phrases.start"), F.array_distinct("phrases.label")
    phrase_score = F.when(F.size("phrases") > 0, 0.5).otherwise(0.0)
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("licences.label"))), ",").alias("labels"),
        F.greatest(phrase_score, F.least(F.lit(1.0), F.coalesce(F.array_max("licences.share"), F.lit(0.0)))).alias("score"),
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more that an earlier one holds."""
    left = repeated_text.remove_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a benchmark passage, and the items they come from."""
    found = decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.col("n_hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        _digest(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles, directly or over others."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), near_duplicates.Similarity(words=3, percent=90))


def document_quality(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality.judge(table(spark, folder, "documents"), vocabulary or tokenizer_file(PIECES))
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept", *quality.MEASURES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document's shard and its slot there; shards differ by one row at most."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"))
    placed = sharding.assign_shards(rows, ["doc_id", "text_crc32"], shards)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.count_tokens(table(spark, folder, "documents"), vocabulary or tokenizer_file(PIECES))


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Token ids of all documents written to packed files in doc_id order and read back; where each document stands there."""
    path = work_dir(spark, "token-files")
    token_files.write(table(spark, folder, "documents"), tokenizer or tokenizer_file(WORD_BPE), path, end_id)
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_alignment(spark: SparkSession, folder: str, byte_tokens: str | None = None, piece_tokens: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual each correspondence is in the corpus."""
    return alignment.correspondence(table(spark, folder, "documents"), byte_tokens or tokenizer_file(BYTE_BPE), piece_tokens or tokenizer_file(PIECES))
