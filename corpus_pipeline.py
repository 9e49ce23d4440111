"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the stage before it kept.  All but the last
return rows with the columns of the documents table.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import jaccard_join, language_id, mixing, packing, recompression
from shelfwise.llm.rows import documents, written


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keeping_others(stage: Stage) -> Stage:
    """Let a stage see columns that documents may have besides ``COLUMNS`` under names that
    cannot meet its own, and give them back unchanged."""

    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        plain = docs.toDF(*[c if c in COLUMNS else f"extra_{i}" for i, c in enumerate(docs.columns)])
        return stage(spark, plain, sf_dir).select(*plain.columns).toDF(*docs.columns)

    return run


@keeping_others
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach, and set ``lang`` to
    it.  Texts that are null, have no letter or fit no language clearly go."""
    found = language_id.predict(docs, language_id.train(docs))
    kept = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("lang_score") >= 0.5))
    return kept.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


@keeping_others
def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_join.keep_one(docs)


@keeping_others
def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur again out of the texts.
    Documents of which nothing is left go."""
    cut = recompression.remove_repeated_passages(docs)
    kept = cut.where((F.col("n_removed") < F.col("n_words")) | (F.col("n_words") == 0))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


@keeping_others
def to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources get their weights."""
    return mixing.repeat_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of 4096 tokens."""
    docs = docs.select("doc_id", "text")
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("known_language", known_language),
    ("one_of_each", one_of_each),
    ("without_repeats", without_repeats),
    ("to_weights", to_weights),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the last one's result."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
