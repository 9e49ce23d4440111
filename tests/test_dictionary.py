"""Dictionaries, joins and splits on small hand-made tables."""

import random

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import dictionary as D
from shelfwise.operators import interactions as I
from shelfwise.operators.split import hash_split, random_split

BOOKS = [
    ("0000000010", "Alpha"),
    ("000000002X", "Beta, Revised"),
    ("0000000030", "Alpha"),
    ("0000000040", "Unrated"),
]
READERS = [("9", "a"), ("10", "b"), ("211", "c"), ("500", "d")]
RATINGS = [
    ("211", "0000000010", "0"),
    ("211", "000000002X", "8"),
    ("211", "0000000030", "10"),
    ("9", "0000000010", "0"),
    ("9", "000000002X", "8"),
    ("9", "0000000030", None),
    ("10", "0000000010", "0"),
    ("10", "0000000030", "5"),
    ("10", "9999999999", "7"),
    ("777", "0000000010", "9"),
    (None, "0000000010", "3"),
]


@pytest.fixture()
def tables(spark):
    books = spark.createDataFrame(BOOKS, "isbn string, book_title string")
    readers = spark.createDataFrame(READERS, "user_id string, location string")
    ratings = spark.createDataFrame(RATINGS, "user_id string, isbn string, book_rating string")
    return ratings, books, readers


def test_join_counts(tables):
    ratings, books, readers = tables
    j1 = I.join_ratings_books(ratings, books)
    j2 = I.join_ratings_readers(j1, readers)
    rows = I.interactions(ratings, books, readers)
    assert (j1.count(), j2.count(), I.drop_invalid_labels(rows).count()) == (10, 8, 7)


def test_repeated_catalogue_rows_multiply(spark, tables):
    ratings, books, readers = tables
    doubled = books.unionByName(spark.createDataFrame([("0000000010", "Alpha again")], books.schema))
    assert I.join_ratings_books(ratings, doubled).count() == 15
    deduped = I.dedupe_catalogue(doubled)
    assert deduped.where("isbn = '0000000010'").first().n_rows == 2
    assert I.join_ratings_books(ratings, deduped.select("isbn", "book_title")).count() == 10


def test_dictionaries_follow_frequency_then_code_point_order(tables):
    ratings, books, readers = tables
    rows = I.interactions(ratings, books, readers)
    users = {r.label: (r.frequency, r.code) for r in D.fit_dictionary(rows, "user").collect()}
    assert users == {"211": (3, 0), "9": (3, 1), "10": (2, 2)}
    items = {r.label: r.code for r in D.fit_dictionary(rows, "item").collect()}
    assert items == {"0000000010": 0, "0000000030": 1, "000000002X": 2}
    ratings_d = {r.label: (r.frequency, r.code) for r in D.fit_dictionary(rows, "rating").collect()}
    assert ratings_d == {"0": (3, 0), "8": (2, 1), "10": (1, 2), "5": (1, 3)}
    together = D.fit_dictionaries(rows, ["user", "item", "rating"])
    assert {r.label: (r.frequency, r.code) for r in together["rating"].collect()} == ratings_d
    assert {r.label: r.code for r in together["item"].collect()} == items


def test_dense_codes_match_a_sort(spark):
    rng = random.Random(7)
    labels = {f"k{rng.randrange(10**6)}" for _ in range(3000)} | {"10", "9", "", " 9", "é", "名"}
    data = [(lab, rng.choice([1, 1, 1, 2, 3, 50])) for lab in labels]
    df = spark.createDataFrame(data, "label string, frequency long")
    coded = D.dense_codes(df, [F.col("frequency").desc(), F.col("label").asc()], partitions=7)
    got = {r.label: r.code for r in coded.collect()}
    ordered = sorted(data, key=lambda t: (-t[1], t[0].encode("utf-8")))
    assert got == {lab: i for i, (lab, _) in enumerate(ordered)}


def test_extend_keeps_codes(spark):
    old = spark.createDataFrame([("a", 5, 0), ("b", 3, 1)], "label string, frequency long, code int")
    new = spark.createDataFrame([("b", 9), ("d", 2), ("c", 2), ("e", 4)], "label string, frequency long")
    got = {r.label: (r.code, r.is_new) for r in D.extend_dictionary(old, new).collect()}
    assert got == {"a": (0, False), "b": (1, False), "e": (2, True), "c": (3, True), "d": (4, True)}


@pytest.mark.parametrize("frequent", [0, 3, 65_536])
def test_encoding_is_the_same_however_many_labels_are_frequent(spark, monkeypatch, frequent):
    monkeypatch.setattr(D, "FREQUENT", frequent)
    rng = random.Random(4)
    data = [(rng.choice(["0", "0", "0", str(rng.randrange(40)), None]), i) for i in range(2000)]
    rows = spark.createDataFrame(data, "rating string, n int")
    dictionary = D.fit_dictionary(rows, "rating")
    codes = {r.label: r.code for r in dictionary.collect()}
    unknown = spark.createDataFrame([("never seen", -1)], rows.schema)
    got = sorted(tuple(r) for r in D.encode(rows.union(unknown), {"rating": dictionary}).collect())
    assert got == sorted((v, n, codes[v]) for v, n in data if v is not None)


def test_encode_and_decode(tables):
    ratings, books, readers = tables
    rows = I.drop_invalid_labels(I.interactions(ratings, books, readers))
    dicts = D.fit_dictionaries(I.interactions(ratings, books, readers), ["user", "item", "rating"])
    enc = D.encode(rows, dicts)
    assert enc.count() == 7
    assert enc.columns == ["user", "item", "rating", "user_code", "item_code", "rating_code"]
    back = D.decode(enc.select("user_code").distinct(), dicts["user"], "user_code", "user")
    assert sorted(r.user for r in back.collect()) == ["10", "211", "9"]


def test_hash_split_is_layout_free_and_keeps_pairs_together(spark):
    rows = [(f"u{i % 37}", f"b{i % 101}", str(i % 11)) for i in range(5000)]
    df = spark.createDataFrame(rows, "user string, item string, rating string")
    a = {tuple(r) for r in hash_split(df).collect()}
    b = {tuple(r) for r in hash_split(df.repartition(13)).collect()}
    assert a == b
    sides = {}
    for u, i, _, s in a:
        sides.setdefault((u, i), set()).add(s)
    assert all(len(v) == 1 for v in sides.values())
    train = sum(1 for r in hash_split(df).collect() if r.split == "train")
    assert 0.7 < train / 5000 < 0.9


def test_random_split_share(spark):
    df = spark.range(20000).withColumnRenamed("id", "user")
    n = random_split(df, seed=3).where("split = 'train'").count()
    assert abs(n - 16000) < 4 * (0.16 * 20000) ** 0.5
