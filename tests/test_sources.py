"""CSV exports and model bundles: exact round trips and failure cases."""

import pytest
from pyspark.sql import types as T
from shelfwise.sources.csv import read_csv_with_header, read_csv_with_schema, write_csv


def test_csv_round_trip_keeps_quotes_commas_and_blanks(spark, scratch):
    rows = [
        ("007", 'x "y", z', "1"),
        ("008", 'x \\"y\\", z', "2"),
        (" 09", "  padded  ", None),
        ("010", "", "3"),
        ("011", "名前, Ωμέγα", "4"),
        ("012", "a" * 5000, "5"),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    write_csv(df.repartition(3), scratch + "/out", ["User-ID", "ISBN", "Book-Rating"])
    back = read_csv_with_header(spark, scratch + "/out", rename={"User-ID": "a", "ISBN": "b", "Book-Rating": "c"})
    want = sorted([tuple(None if v == "" else v for v in r) for r in rows], key=str)
    assert sorted([tuple(r) for r in back.collect()], key=str) == want


def test_csv_schema_binds_by_position_and_pads_short_lines(spark, scratch):
    path = scratch + "/books.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('h1,h2,h3\n007,"x ""y"", z",1\n009,short\n010,,3,extra\n')
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("c", "b", "a")])
    got = [tuple(r) for r in read_csv_with_schema(spark, path, schema).collect()]
    assert got == [("007", 'x "y", z', "1"), ("009", "short", None), ("010", None, "3")]
