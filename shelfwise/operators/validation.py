"""Validation of raw inputs: every row is kept and labelled, never silently lost.

A row's ``problem`` is the first check that fails, or null.  Keys are copied
unchanged: they are never trimmed or case-folded, so a reader id written with
blanks stays a different id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import whole_rating

# Years accepted as a publication year.
MIN_YEAR = 1000
MAX_YEAR = 2026


def validate_ratings(ratings: DataFrame) -> DataFrame:
    """``user_id, isbn, book_rating, rating, problem`` for each rating row.

    problem: 'missing_user_id', 'missing_isbn' or 'bad_rating' (null, or not a
    whole number 0 to 10 once surrounding blanks are removed)."""
    parsed = whole_rating("book_rating")
    problem = (
        F.when(F.col("user_id").isNull(), F.lit("missing_user_id"))
        .when(F.col("isbn").isNull(), F.lit("missing_isbn"))
        .when(parsed.isNull(), F.lit("bad_rating"))
    )
    return ratings.select(
        "user_id",
        "isbn",
        "book_rating",
        F.when(problem.isNull(), parsed).alias("rating"),
        problem.alias("problem"),
    )


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows without a problem: ``user_id, isbn, book_rating, rating``."""
    return validate_ratings(ratings).where(F.col("problem").isNull()).drop("problem")


def validate_events(events: DataFrame) -> DataFrame:
    """Feed events with ``rating`` and ``problem``.

    problem: 'missing_user_id', 'missing_isbn', or 'bad_rating' for a 'rate'
    event whose rating is not a whole number 0 to 10.  ``rating`` is set for
    'rate' events without a problem."""
    parsed = whole_rating("book_rating")
    is_rate = F.col("op") == F.lit("rate")
    problem = (
        F.when(F.col("user_id").isNull(), F.lit("missing_user_id"))
        .when(F.col("isbn").isNull(), F.lit("missing_isbn"))
        .when(is_rate & parsed.isNull(), F.lit("bad_rating"))
    )
    return events.select(
        "event_id",
        "user_id",
        "isbn",
        "op",
        F.when(problem.isNull() & is_rate, parsed).alias("rating"),
        "event_time",
        "received_at",
        "source",
        problem.alias("problem"),
    )


def validate_books(books: DataFrame) -> DataFrame:
    """Every catalogue row, unchanged, plus ``year`` and the flags
    ``missing_title``, ``repeated_isbn`` and ``bad_year``.

    Repeats are found with a per-ISBN count joined back, which combines
    partially before the shuffle, instead of a window that would hold all rows
    of one ISBN in one task."""
    t = F.trim(F.col("year_of_publication"))
    year_value = F.when(t.rlike(r"^[0-9]{1,4}\z"), t.try_cast("int"))
    year = F.when(year_value.between(MIN_YEAR, MAX_YEAR), year_value)
    counts = books.groupBy("isbn").agg(F.count(F.lit(1)).alias("_copies"))
    flagged = books.join(counts, "isbn", "left").select(
        *books.columns,
        year.alias("year"),
        (F.col("book_title").isNull() | (F.trim(F.col("book_title")) == "")).alias("missing_title"),
        (F.col("_copies") > 1).alias("repeated_isbn"),
        (F.col("year_of_publication").isNotNull() & year.isNull()).alias("bad_year"),
    )
    return flagged.select(*books.columns, "year", "missing_title", "repeated_isbn", "bad_year")
