"""Preparation jobs: joined interactions, dictionaries, encodings, splits and
validated copies of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import decimal_label
from shelfwise.operators import dictionary as dicts
from shelfwise.operators import interactions as inter
from shelfwise.operators.reports import distinct_events
from shelfwise.operators.split import hash_split, random_split
from shelfwise.operators.validation import validate_books, validate_ratings
from shelfwise.session import ensure_checkpoint_dir, run_folder
from shelfwise.sources.tables import read_table

SPLIT_SEED = 42


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------- joins

def join_ratings_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings joined to catalogue rows on exact ISBN text."""
    return inter.join_ratings_books(_t(spark, data_dir, "book_ratings"), _t(spark, data_dir, "books"))


def join_ratings_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue-matched ratings of registered readers, with their location.  Titles can
    be long, so they are joined last and never sent on with the ratings."""
    registered = inter.join_ratings_readers(_t(spark, data_dir, "book_ratings"), _t(spark, data_dir, "readers"))
    matched = inter.join_ratings_books(registered, _t(spark, data_dir, "books"))
    return matched.select("user_id", "isbn", "book_rating", "book_title", "location")


def project_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction rows ``(user, item, rating)`` as text."""
    return inter.interactions(
        _t(spark, data_dir, "book_ratings"), _t(spark, data_dir, "books"), _t(spark, data_dir, "readers")
    )


def drop_invalid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction rows with a non-null rating label."""
    return inter.drop_invalid_labels(project_interactions(spark, data_dir))


# ---------------------------------------------------------------- dictionaries

def reader_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reader labels with frequency and dense code, most frequent first."""
    return dicts.fit_dictionary(project_interactions(spark, data_dir), "user")


def book_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISBN labels with frequency and dense code, most frequent first."""
    return dicts.fit_dictionary(project_interactions(spark, data_dir), "item")


def rating_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating texts with frequency and dense code; the commonest gets 0."""
    return dicts.fit_dictionary(project_interactions(spark, data_dir), "rating")


def fitted_dictionaries(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three dictionaries over one shared interaction plan."""
    return dicts.fit_dictionaries(project_interactions(spark, data_dir), ["user", "item", "rating"])


def written_once(rows: DataFrame) -> DataFrame:
    """Interaction rows that several steps read, dealt out evenly and written to the
    checkpoint folder instead of being joined for each."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.repartition("user", "item").checkpoint()


def dictionary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid interaction rows with user_code, item_code and rating_code."""
    rows = written_once(project_interactions(spark, data_dir))
    return dicts.encode(inter.drop_invalid_labels(rows), dicts.fit_dictionaries(rows, ["user", "item", "rating"]))


def distinct_item_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book of the valid interaction rows with its code in the book dictionary."""
    rows = written_once(project_interactions(spark, data_dir))
    books = dicts.fit_dictionary(rows, "item").select(F.col("label").alias("item"), F.col("code").alias("item_code"))
    return books.join(inter.drop_invalid_labels(rows).select("item").distinct(), "item", "left_semi")


def dictionary_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The book dictionary extended with ISBNs first seen in the rating feed;
    existing codes never change."""
    events = distinct_events(_t(spark, data_dir, "rating_events")).where(
        F.col("user_id").isNotNull() & F.col("isbn").isNotNull()
    )
    new_counts = events.groupBy(F.col("isbn").alias("label")).agg(F.count(F.lit(1)).alias("frequency"))
    return dicts.extend_dictionary(book_dictionary(spark, data_dir), new_counts)


# ---------------------------------------------------------------- splits

def train_test_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Valid interaction rows with split 'train' or 'test' from the seeded pair hash."""
    return hash_split(drop_invalid_labels(spark, data_dir), seed=seed)


def random_split_rows(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Valid interaction rows, each independently 'train' with probability 0.8."""
    return random_split(drop_invalid_labels(spark, data_dir), seed=seed)


def labelled_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Split rows whose rating reads as a decimal number, with that number as
    ``label``: ``user, item, rating, split, label``."""
    rows = train_test_split(spark, data_dir, seed)
    return rows.withColumn("label", decimal_label("rating")).where(F.col("label").isNotNull())


# ---------------------------------------------------------------- validated copies

def ingest_ratings(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Validate every snapshot rating row, read against the declared all-text
    schema.  One pass writes rows without a problem to the clean table
    ``<output>/kind=clean`` and the others, with their problem, to the
    quarantine table ``<output>/kind=quarantine``; each folder is a table of its
    own.  Returns all rows read back."""
    out = output or run_folder(spark, "ingest_ratings")
    checked = validate_ratings(read_table(spark, data_dir, "book_ratings", declared=True))
    kind = F.when(F.col("problem").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    checked.withColumn("kind", kind).write.mode("errorifexists").partitionBy("kind").parquet(out)
    return spark.read.schema(f"{_CHECKED_RATINGS}, kind string").parquet(out).drop("kind")


_CHECKED_RATINGS = "user_id string, isbn string, book_rating string, rating int, problem string"


def ingest_books(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Flag missing titles, repeated ISBNs and unusable years on every catalogue
    row.  Writes the validated catalogue to ``<output>/catalogue`` and the
    flagged rows to ``<output>/quarantine``; returns the validated catalogue."""
    out = output or run_folder(spark, "ingest_books")
    checked = validate_books(read_table(spark, data_dir, "books", declared=True))
    checked.write.mode("errorifexists").parquet(f"{out}/catalogue")
    written = spark.read.parquet(f"{out}/catalogue")
    written.where(F.col("missing_title") | F.col("repeated_isbn") | F.col("bad_year")).write.mode(
        "errorifexists"
    ).parquet(f"{out}/quarantine")
    return written


def dedupe_books(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One catalogue row per ISBN with the number of rows it had; written as a
    table and returned from it."""
    out = output or run_folder(spark, "dedupe_books")
    inter.dedupe_catalogue(_t(spark, data_dir, "books")).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
