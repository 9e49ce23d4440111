"""Joins and splits of ratings when one reader or book has very many of them."""

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.split import random_split
from shelfwise.plans import prepare, reports, training
from shelfwise.sources.tables import SCHEMAS, table_path

# Made up for these tests: reader 1 has half of the ratings, reader 4 isn't registered.
TABLES = {
    "books": [(isbn, title, None, None, None, None, None, None) for isbn, title in [("a1", "A"), ("b1", "B"), ("b1", "B again")]],
    "readers": [("1", "x", None), ("2", "y", None), ("3", "z", None)],
    "book_ratings": [("1", "a1", "5"), ("1", "b1", "7"), ("1", "c1", "1"), ("2", "a1", "8"), ("3", "b1", None), ("4", "a1", "9")],
    "reader_factors": [("1", [1.0, 0.0])],
}


@pytest.fixture()
def folder(spark, scratch):
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(scratch, name))
    return scratch


@pytest.fixture()
def joins(spark, capsys):
    """The join lines of a plan for tables too large to broadcast, last join first."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def lines(df):
        capsys.readouterr()
        df.explain()
        return [line for line in capsys.readouterr().out.splitlines() if "Join [" in line]

    yield lines
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_ratings_of_a_busy_reader_are_not_sorted_to_find_the_reader(spark, folder, joins):
    rows = prepare.project_interactions(spark, folder)
    by_reader = [line for line in joins(rows) if "user_id" in line]
    assert len(by_reader) == 1 and "ShuffledHashJoin" in by_reader[0]
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(
        [("1", "a1", "5"), ("1", "b1", "7"), ("1", "b1", "7"), ("2", "a1", "8"), ("3", "b1", None), ("3", "b1", None)], key=str
    )


def test_titles_are_joined_after_readers(spark, folder, joins):
    rows = prepare.join_ratings_readers(spark, folder)
    assert "isbn" in joins(rows)[0]
    assert rows.columns == ["user_id", "isbn", "book_rating", "book_title", "location"]
    assert ("1", "b1", "7", "B again", "x") in set(map(tuple, rows.collect())) and rows.count() == 6


def test_random_split_deals_out_the_rows_of_a_busy_reader(spark):
    rows = spark.range(4000).select(F.lit("1").alias("user"), F.col("id").cast("string").alias("item")).coalesce(1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        split = random_split(rows)
        largest = split.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert largest < 1000 and split.count() == 4000


def test_repaired_isbns_are_looked_up_without_sorting_ratings(spark, joins):
    ratings = spark.createDataFrame([("1", "a1"), ("1", "a-1"), ("2", "c1")], "user_id string, isbn string")
    books = spark.createDataFrame([("a1",), ("a1",)], "isbn string")
    rows = reports.repair_isbns(ratings, books)
    found = joins(rows)
    assert len(found) == 2 and all("ShuffledHashJoin" in line for line in found)
    assert [tuple(r) for r in rows.collect()] == [("1", "a1"), ("1", "a1")]


def test_readers_with_factors_are_left_out_before_other_joins(spark, folder, joins):
    rows = training.unanswered_ratings(spark, folder)
    found = joins(rows)
    assert len(found) == 3 and "LeftAnti" in found[-1]
    assert [tuple(r) for r in rows.collect()] == [("2", "a1", 8.0)]
