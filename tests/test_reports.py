"""Reports, sketches, validation and the feed merge on hand-made rows with
odd values, compared with plain-Python brute force."""

import datetime as dt
import math

from shelfwise.plans import prepare
from shelfwise.operators import sketches as S
from shelfwise.operators.validation import validate_books, validate_ratings
from shelfwise.plans import reports
from shelfwise.plans.reports import governing_events, merge_ratings, present_ratings, seeded_ratings, snapshot_ratings

RATINGS = [
    ("1", "0001", "5"),
    ("1", "0001", "5"),
    ("1", "0001", " 7"),
    ("1", "000-1", "8.0"),
    ("1", "0002", "N/A"),
    ("2", "0001", "10"),
    ("2", "0001", "11"),
    ("2", "0003", ""),
    ("2", " 0002", "0"),
    (None, "0001", "3"),
    ("3", None, "4"),
    ("3", "000x", None),
    ("9", "0004", "6"),
]
BOOKS = [("0001", "A", "2001"), ("0002", "B", "0"), ("0002", " ", "1999"), ("000X", None, "Some Press"), ("0005", "E", None)]
READERS = [("1",), ("2",), ("4",)]


def _frames(spark):
    ratings = spark.createDataFrame(RATINGS, "user_id string, isbn string, book_rating string")
    books = spark.createDataFrame(BOOKS, "isbn string, book_title string, year_of_publication string")
    readers = spark.createDataFrame(READERS, "user_id string")
    return ratings, books, readers


def test_validation(spark):
    ratings, books, _ = _frames(spark)
    got = [(r.problem, r.rating) for r in validate_ratings(ratings).collect()]
    assert got == [
        (None, 5), (None, 5), (None, 7), (None, 8), ("bad_rating", None), (None, 10), ("bad_rating", None),
        ("bad_rating", None), (None, 0), ("missing_user_id", None), ("missing_isbn", None), ("bad_rating", None), (None, 6),
    ]
    flags = {(r.isbn, r.book_title): (r.year, r.missing_title, r.repeated_isbn, r.bad_year) for r in validate_books(books).collect()}
    assert flags == {
        ("0001", "A"): (2001, False, False, False),
        ("0002", "B"): (None, False, True, True),
        ("0002", " "): (1999, True, True, False),
        ("000X", None): (None, True, False, True),
        ("0005", "E"): (None, False, False, False),
    }


def test_distinct_sketch_is_close(spark):
    rows = [(str(i % 997), f"{i % 1409:010d}") for i in range(60000)] + [(None, "x"), ("y", None)]
    df = spark.createDataFrame(rows, "user_id string, isbn string")
    got = S.approx_distinct(df).first()
    exact = (997, 1410, len({r for r in rows if r[0] is not None and r[1] is not None}))
    for g, e in zip(got, exact):
        assert abs(g - e) <= 0.02 * e


def test_merge_feed_into_snapshot_is_idempotent(spark):
    t = dt.datetime(2024, 5, 1)
    snapshot = spark.createDataFrame(
        [("1", "a", "4"), ("1", "a", "9"), ("1", "b", "3"), ("2", "c", "bad"), ("3", "d", "7")],
        "user_id string, isbn string, book_rating string",
    )
    events = spark.createDataFrame(
        [
            (1, "1", "a", "2", "rate", t, t, "web"),
            (2, "1", "b", None, "unrate", t, t, "web"),
            (3, "2", "c", "6", "rate", t, t, "app"),
            (4, "2", "c", "1", "rate", t, t, "app"),  # same time, greater id governs
            (5, "4", "e", None, "unrate", t, t, "web"),  # removes a rating that never existed
            (6, "3", "d", "x", "rate", t, t, "web"),  # invalid: ignored
        ],
        "event_id long, user_id string, isbn string, book_rating string, op string, event_time timestamp, received_at timestamp, source string",
    )
    gov = governing_events(events)

    def present(table):
        return {(r.user_id, r.isbn): (r.rating, r.from_feed) for r in present_ratings(table).collect()}

    once = merge_ratings(seeded_ratings(snapshot_ratings(snapshot)), gov)
    assert present(once) == {("1", "a"): (2, True), ("2", "c"): (1, True), ("3", "d"): (7, False)}
    assert sorted(map(str, merge_ratings(once, gov).collect())) == sorted(map(str, once.collect()))
    # A second feed with older events changes nothing, one with newer events does.
    hour = dt.timedelta(hours=1)
    for shift, want in ((-hour, present(once)), (hour, present(once) | {("1", "a"): (5, True), ("1", "b"): (8, True)})):
        later = spark.createDataFrame(
            [(10, "1", "a", "5", "rate", t + shift, t, "web"), (11, "1", "b", "8", "rate", t + shift, t, "web")], events.schema
        )
        assert present(merge_ratings(once, governing_events(later))) == want


def test_country_of_readers(spark, scratch):
    places = ["paris, ile-de-france, france", "lyon, , FRANCE ", "x, france", ", , ", "a, b, n/a", None]
    spark.createDataFrame([(str(i), p, None) for i, p in enumerate(places)], "user_id string, location string, age string").write.parquet(f"{scratch}/readers.parquet")
    spark.createDataFrame(
        [("0", "a", "8"), ("0", "a", "8"), ("1", "b", "0"), ("1", "b", "2.0"), ("2", "b", "0"), ("3", "b", "?"), ("99", "b", "9")],
        "user_id string, isbn string, book_rating string",
    ).write.parquet(f"{scratch}/book_ratings.parquet")
    got = {r.country: (r.n_readers, r.n_raters, r.mean_explicit) for r in reports.reader_location_stats(spark, scratch).collect()}
    assert got == {"france": (2, 2, 6.0), "unknown": (4, 1, None)}


def test_preview_orders_nulls_first_and_keeps_repeats(spark):
    rows = spark.createDataFrame([("b", 1), (None, 2), ("a", 3), ("a", 3), ("Z", 4)], "k string, v int")
    assert [tuple(r) for r in reports.preview(rows, 4).collect()] == [(None, 2), ("Z", 4), ("a", 3), ("a", 3)]
    assert [r.v for r in reports.preview(rows, 2, ["v"]).collect()] == [1, 2]


def test_ingest_without_bad_rows(spark, scratch):
    spark.createDataFrame([("1", "0001", "5"), ("2", "0001", "0")], "user_id string, isbn string, book_rating string").write.parquet(f"{scratch}/book_ratings.parquet")
    found = prepare.ingest_ratings(spark, scratch)
    assert found.columns == ["user_id", "isbn", "book_rating", "rating", "problem"]
    assert sorted((r.user_id, r.rating, r.problem) for r in found.collect()) == [("1", 5, None), ("2", 0, None)]
