"""From raw ratings to interaction rows ``(user, item, rating)``.

Keys match as exact text: no trimming, case folding or Unicode normalization.
A rating whose book has k catalogue rows appears k times after the catalogue
join, exactly as an inner join multiplies rows; ``dedupe_catalogue`` gives one
row per ISBN when that is not wanted.  No broadcast is forced: adaptive
execution broadcasts the catalogue only when its measured size is small, and
splits skewed partitions (a bestseller) otherwise.

One bulk-import reader can have a tenth of all ratings, which then meet in one task.
Reader ids are unique, so that task looks them up in a hash table of its readers; a
merge join would first sort all of that reader's ratings in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_ratings_books(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Ratings matched to catalogue rows on ISBN; orphans and null keys drop out.
    Columns: those of ``ratings`` and book_title."""
    return ratings.join(books.select("isbn", "book_title"), "isbn", "inner").select(*ratings.columns, "book_title")


def join_ratings_readers(ratings: DataFrame, readers: DataFrame) -> DataFrame:
    """Ratings whose reader is registered.  Reader ids are unique, so rows never
    multiply here.  Columns: those of ``ratings`` and location."""
    return ratings.join(readers.select("user_id", "location").hint("shuffle_hash"), "user_id", "inner").select(
        *ratings.columns, "location"
    )


def project_interactions(matched: DataFrame) -> DataFrame:
    """Interaction rows as text: user, item, rating (unchanged, nulls kept)."""
    return matched.select(
        F.col("user_id").alias("user"), F.col("isbn").alias("item"), F.col("book_rating").alias("rating")
    )


def interactions(ratings: DataFrame, books: DataFrame, readers: DataFrame) -> DataFrame:
    """Ratings matched to both catalogue and readers, as ``(user, item, rating)``.
    Column pruning leaves only the key columns of the dimensions in the scans."""
    return project_interactions(join_ratings_readers(join_ratings_books(ratings, books), readers))


def drop_invalid_labels(rows: DataFrame, rating: str = "rating") -> DataFrame:
    """Drop rows whose rating label is null.  Any other text, including the empty
    string and malformed values, is a valid label."""
    return rows.where(F.col(rating).isNotNull())


def filter_items_in(rows: DataFrame, items: DataFrame, item: str = "item", items_key: str | None = None) -> DataFrame:
    """Rows whose item is in ``items`` (exact text), repeats kept.  A left semi
    join, so the set may be any size and never multiplies rows."""
    key = items_key or item
    wanted = items.select(F.col(key).alias(item))
    return rows.join(wanted, item, "left_semi").select(*rows.columns)


def dedupe_catalogue(books: DataFrame) -> DataFrame:
    """One catalogue row per distinct ISBN (exact text) plus ``n_rows``.

    All descriptive columns come together from one of the ISBN's rows (the
    smallest as a struct, so the choice is repeatable).  The aggregation combines
    partially before the shuffle, so a heavily repeated ISBN costs no more than
    any other."""
    cols = [c for c in books.columns if c != "isbn"]
    agg = books.groupBy("isbn").agg(
        F.min(F.struct(*cols)).alias("_row"), F.count(F.lit(1)).alias("n_rows")
    )
    return agg.select("isbn", *[F.col(f"_row.{c}").alias(c) for c in cols], "n_rows")
