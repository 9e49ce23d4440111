"""The corpus operators applied to the tables of a data folder, with production
parameters.  Each query takes (spark, folder) and covers the whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    exact_copies,
    jaccard_join,
    language_id,
    minhash,
    mixing,
    ngram_lm,
    packing,
    periodic_runs,
    posting_lists,
    prefix_trie,
    recompression,
    sharding,
    suffix_repeats,
)
from shelfwise.llm.rows import documents

SHARDS = 24


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return sharding.shard_documents(documents(spark, folder), SHARDS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    return language_id.identify(documents(spark, folder))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens.  The vocabulary is
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return packing.pack_documents(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of all sources weighing 5, 2, 1 in turn, none over three times its size."""
    return mixing.mix_sources(documents(spark, folder)).select("doc_id", "size", "source_size", F.col("target"), "taken", "source")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """MinHash fingerprints of every document and of an edited copy of it."""
    return minhash.fingerprint_documents(documents(spark, folder))


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur again."""
    rows = suffix_repeats.remove_repeated_strings(documents(spark, folder).select("doc_id", "text"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def remove_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur again."""
    rows = recompression.remove_repeated_passages(documents(spark, folder).select("doc_id", "text"))
    return rows.select("doc_id", "n_words", "n_removed", "kept_sha256")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document under a model of four fifths of them."""
    docs = documents(spark, folder)
    held_out = F.coalesce(language_id.fold(F.col("doc_id")) == 1, F.lit(False))
    rows = ngram_lm.score_documents(docs, docs.where(~held_out))
    return rows.withColumn("held_out", held_out)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    table = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return posting_lists.nearest(table, F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return jaccard_join.near_duplicates(documents(spark, folder))


def copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which row of each stays."""
    return exact_copies.find_copies(documents(spark, folder))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document, and digests of all its runs and of
    its text with one period of each."""
    rows = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")))
    return rows.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
