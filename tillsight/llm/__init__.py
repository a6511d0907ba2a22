"""Preparation of text corpora for language-model training, as Spark jobs.

Language identification, tokenisation, licence scans, removal of repeated
passages, near-duplicate groups, decontamination against benchmarks, quality
rules, main-text extraction, sharding and token counts. Each module holds one
operator on DataFrames; ``queries`` binds them to stored tables.
"""
