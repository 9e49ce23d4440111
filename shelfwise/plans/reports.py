"""Report jobs over the raw tables: data quality, usage statistics, sketches,
previews and the merge of the rating feed into the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import isbn_normal_form, utc_date
from shelfwise.operators import reports as R
from shelfwise.operators import sketches as S
from shelfwise.operators.validation import valid_ratings, validate_events
from shelfwise.plans.prepare import project_interactions, train_test_split
from shelfwise.session import job_folder
from shelfwise.sources.bundle import BundleError, load_bundle, save_bundle
from shelfwise.sources.tables import files_fingerprint, read_table

PREVIEW_ROWS = 5


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def duplicate_pairs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reader-book pairs rated more than once in the snapshot."""
    return R.duplicate_pairs(_t(spark, data_dir, "book_ratings"))


def orphan_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounting of snapshot rows: null keys, unknown books and readers, matched rows."""
    return R.orphan_accounting(_t(spark, data_dir, "book_ratings"), _t(spark, data_dir, "books"), _t(spark, data_dir, "readers"))


def isbn_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating ISBNs that miss the catalogue only by how they are written."""
    return R.isbn_variants(_t(spark, data_dir, "book_ratings"), _t(spark, data_dir, "books"))


def book_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-book statistics over validated snapshot ratings."""
    return R.book_stats(valid_ratings(_t(spark, data_dir, "book_ratings")))


def reader_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-reader statistics over validated snapshot ratings."""
    return R.reader_stats(valid_ratings(_t(spark, data_dir, "book_ratings")))


def event_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-source delay counts of the rating feed."""
    return R.delay_profile(_t(spark, data_dir, "rating_events"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct readers, books and pairs in the snapshot."""
    return S.approx_distinct(_t(spark, data_dir, "book_ratings"))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each book's explicit ratings."""
    return S.approx_quantiles(valid_ratings(_t(spark, data_dir, "book_ratings")))


def preview(rows: DataFrame, n: int = PREVIEW_ROWS, order: list[str] | None = None) -> DataFrame:
    """The first n rows of any table, ordered by the given columns or by all from
    left to right, nulls first.  The sort with a limit keeps n rows per partition
    before bringing them together."""
    return rows.orderBy(*[F.col(c).asc_nulls_first() for c in order or rows.columns]).limit(n)


def preview_rows(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first n snapshot rows in a fixed order."""
    return preview(_t(spark, data_dir, "book_ratings").select("user_id", "isbn", "book_rating"), n)


def preview_stages(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS, n_split: int = 20) -> DataFrame:
    """The first rows of every stage before training: the three inputs, the combined
    rows and both sides of the split, as ``stage, position, values``."""
    split = train_test_split(spark, data_dir)
    stages = {
        "books": (_t(spark, data_dir, "books"), n),
        "ratings": (_t(spark, data_dir, "book_ratings"), n),
        "readers": (_t(spark, data_dir, "readers"), n),
        "combined": (project_interactions(spark, data_dir), n),
        "train": (split.where(F.col("split") == "train").drop("split"), n_split),
        "test": (split.where(F.col("split") == "test").drop("split"), n_split),
    }
    shown = None
    for stage, (rows, count) in stages.items():
        # At most ``count`` rows remain, so numbering them in one partition is bounded.
        place = F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in rows.columns]))
        part = preview(rows, count).select(
            F.lit(stage).alias("stage"), place.alias("position"), F.array(*[F.col(c).cast("string") for c in rows.columns]).alias("values")
        )
        shown = part if shown is None else shown.unionByName(part)
    return shown


def rating_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month of the rating feed: ratings, mean explicit rating and share of
    implicit ones.  A shift in either says that the model is due for retraining."""
    rated = validate_events(R.distinct_events(_t(spark, data_dir, "rating_events"))).where(F.col("rating").isNotNull())
    return rated.groupBy(F.trunc(utc_date("event_time"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg(F.when(F.col("rating") > 0, F.col("rating"))).alias("mean_explicit"),
        F.avg((F.col("rating") == 0).cast("double")).alias("implicit_share"),
    )


def reader_location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country of the registered readers: readers, those who rate, and the mean
    of their explicit ratings.  Ratings are summed per reader before the join."""
    explicit = F.col("rating") > 0
    rated = valid_ratings(_t(spark, data_dir, "book_ratings")).groupBy("user_id").agg(
        F.count_if(explicit).alias("_n"), F.sum(F.when(explicit, F.col("rating"))).alias("_sum")
    )
    parts = F.split("location", ",")
    last = F.lower(F.trim(F.element_at(parts, -1)))
    known = (F.size(parts) >= 3) & ~last.isin("", "n/a")
    readers = _t(spark, data_dir, "readers").select("user_id", F.when(known, last).otherwise(F.lit("unknown")).alias("country"))
    return readers.join(rated, "user_id", "left").groupBy("country").agg(
        F.count(F.lit(1)).alias("n_readers"),
        F.count("_n").alias("n_raters"),
        F.try_divide(F.sum("_sum"), F.sum("_n")).cast("double").alias("mean_explicit"),
    )


# ---------------------------------------------------------------- feed merge

def governing_events(events: DataFrame) -> DataFrame:
    """``latest_events`` of the feed events without a problem."""
    return latest_events(validate_events(events).where(F.col("problem").isNull()))


def latest_events(valid: DataFrame) -> DataFrame:
    """For each (user_id, isbn) of checked feed events, the event with the greatest
    event_time, ties by the greater event_id.  ``max_by`` over a struct key
    combines partially, so a pair with many events costs no more than others."""
    latest = valid.groupBy("user_id", "isbn").agg(
        F.max_by(
            F.struct("op", "rating", "event_time", "event_id"), F.struct("event_time", "event_id")
        ).alias("_e")
    )
    return latest.select(
        "user_id",
        "isbn",
        F.col("_e.op").alias("op"),
        F.col("_e.rating").alias("rating"),
        F.col("_e.event_time").alias("event_time"),
        F.col("_e.event_id").alias("event_id"),
    )


def snapshot_ratings(ratings: DataFrame) -> DataFrame:
    """Valid snapshot ratings, one per pair, taking the greatest rating."""
    return valid_ratings(ratings).groupBy("user_id", "isbn").agg(F.max("rating").alias("rating"))


def seeded_ratings(snapshot: DataFrame) -> DataFrame:
    """A snapshot as a ratings table that no event has changed yet."""
    return snapshot.select("user_id", "isbn", "rating", F.lit(None).cast("timestamp").alias("event_time"), F.lit(None).cast("long").alias("event_id"))


def merge_ratings(current: DataFrame, governing: DataFrame) -> DataFrame:
    """Apply governing feed events to a ratings table ``user_id, isbn, rating,
    event_time, event_id``.

    A pair takes the newest event that any feed brought; snapshot rows have none and
    are older.  A pair removed by 'unrate' stays as a row without a rating, so
    that an older event arriving later cannot bring it back.  Applying events
    again changes nothing."""
    feed = governing.select(
        "user_id", "isbn", F.struct("event_time", "event_id").alias("_time"), F.when(F.col("op") == "rate", F.col("rating")).alias("_new")
    )
    newer = F.col("_time").isNotNull() & (F.col("event_id").isNull() | (F.col("_time") >= F.struct("event_time", "event_id")))
    return current.join(feed, ["user_id", "isbn"], "full").select(
        "user_id",
        "isbn",
        F.when(newer, F.col("_new")).otherwise(F.col("rating")).cast("int").alias("rating"),
        F.when(newer, F.col("_time.event_time")).otherwise(F.col("event_time")).alias("event_time"),
        F.when(newer, F.col("_time.event_id")).otherwise(F.col("event_id")).alias("event_id"),
    )


def present_ratings(table: DataFrame) -> DataFrame:
    """The pairs of a merged table that have a rating, and whether an event gave it."""
    return table.where(F.col("rating").isNotNull()).select("user_id", "isbn", "rating", F.col("event_id").isNotNull().alias("from_feed"))


def merge_events_into_ratings(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The current ratings table: the snapshot with the rating feed applied.

    The first run seeds the table from the snapshot; each run merges the feed into
    the newest version and publishes the result as the next one.  By default
    the table belongs to the snapshot's files: a new snapshot starts a new table."""
    path = table or job_folder(spark, "current_ratings", data_dir, files_fingerprint(spark, data_dir, ["book_ratings"]))
    try:
        current = load_bundle(spark, path).part("ratings")
    except BundleError:
        current = seeded_ratings(snapshot_ratings(_t(spark, data_dir, "book_ratings")))
    merged = merge_ratings(current, governing_events(_t(spark, data_dir, "rating_events")))
    save_bundle(spark, path, {"ratings": merged}, params={"merge": "rating feed"}, overwrite=True)
    return present_ratings(load_bundle(spark, path).part("ratings"))


def repair_isbns(rows: DataFrame, books: DataFrame) -> DataFrame:
    """Rows whose ISBN is in the catalogue, as written or in its normal form, which
    then replaces it.  Other rows are left out.  Tasks look ISBNs up in a hash table of
    distinct ones, so they never sort all rows of a bestseller."""
    catalogue = books.select("isbn").distinct()
    known = rows.join(catalogue.withColumn("_known", F.lit(True)).hint("shuffle_hash"), "isbn", "left")
    repaired = known.withColumn("isbn", F.when(F.col("_known"), F.col("isbn")).otherwise(isbn_normal_form("isbn")))
    return repaired.join(catalogue.hint("shuffle_hash"), "isbn", "left_semi").select(*rows.columns)


def clean_current_ratings(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Snapshot and feed as one ratings table, ``user_id, isbn, rating``: repaired
    ISBNs, registered readers, catalogue books, one rating per reader and book."""
    books, readers = _t(spark, data_dir, "books"), _t(spark, data_dir, "readers").select("user_id").hint("shuffle_hash")
    events = validate_events(_t(spark, data_dir, "rating_events")).where(F.col("problem").isNull())
    rated, changed = (
        repair_isbns(rows.join(readers, "user_id", "left_semi"), books) for rows in (valid_ratings(_t(spark, data_dir, "book_ratings")), events)
    )
    snapshot = rated.groupBy("user_id", "isbn").agg(F.max("rating").alias("rating"))
    merged = present_ratings(merge_ratings(seeded_ratings(snapshot), latest_events(changed)))
    path = table or job_folder(spark, "clean_current_ratings", data_dir)
    save_bundle(spark, path, {"ratings": merged.drop("from_feed")}, params={}, overwrite=True)
    return load_bundle(spark, path).part("ratings")
