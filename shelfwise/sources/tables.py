"""The raw tables of the recommender and their declared schemas.

Tables live as ``<folder>/<name>.parquet``.  Keys stay text: an ISBN may start
with zeros or end in ``X``; ratings stay text until validated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()

SCHEMAS: dict[str, T.StructType] = {
    "books": T.StructType(
        [
            T.StructField("isbn", _S),
            T.StructField("book_title", _S),
            T.StructField("book_author", _S),
            T.StructField("year_of_publication", _S),
            T.StructField("publisher", _S),
            T.StructField("image_url_s", _S),
            T.StructField("image_url_m", _S),
            T.StructField("image_url_l", _S),
        ]
    ),
    "readers": T.StructType(
        [T.StructField("user_id", _S), T.StructField("location", _S), T.StructField("age", _S)]
    ),
    "book_ratings": T.StructType(
        [T.StructField("user_id", _S), T.StructField("isbn", _S), T.StructField("book_rating", _S)]
    ),
    "rating_events": T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("user_id", _S),
            T.StructField("isbn", _S),
            T.StructField("book_rating", _S),
            T.StructField("op", _S),
            T.StructField("event_time", T.TimestampType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("source", _S),
        ]
    ),
    "rec_requests": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("user_id", _S),
            T.StructField("requested_at", T.TimestampType()),
        ]
    ),
    "reader_factors": T.StructType(
        [T.StructField("user_id", _S), T.StructField("features", T.ArrayType(T.FloatType()))]
    ),
    "book_factors": T.StructType(
        [T.StructField("isbn", _S), T.StructField("features", T.ArrayType(T.FloatType()))]
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, declared: bool = False) -> DataFrame:
    """Read table ``name`` from ``folder``.  Column pruning and filters reach the
    Parquet scan through Catalyst, so callers just select what they need.

    With ``declared`` the table is read against its declared schema instead of
    the schema stored in the files."""
    reader = spark.read.schema(SCHEMAS[name]) if declared else spark.read
    return reader.parquet(table_path(folder, name))


def files_fingerprint(spark: SparkSession, folder: str, names: list[str]) -> str:
    """Fingerprint of the tables' files: names, sizes and modification times.  Spark
    lists the files; no content is read."""
    parts = []
    for name in names:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(folder, name))
        row = files.agg(F.count("path"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
        parts.append(f"{name}:{row[0]}:{row[1]}")
    return "|".join(parts)
