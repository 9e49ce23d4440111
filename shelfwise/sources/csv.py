"""CSV exports of the catalogue, readers and ratings.

Quoting follows the common rule: a field holding the delimiter, a quote or an
edge blank is quoted and inner quotes are doubled.  Spark's default escape
character is a backslash, which splits a field such as ``"x ""y"", z"`` into
two columns, so every reader and writer here sets ``escape='"'``.

Reading keeps every column as text (no type inference), keeps blanks inside
fields, and reads an empty field, quoted or not, as null.  Files stay
splittable: records never span lines unless ``multiLine=True`` is passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "escape": '"',
    "quote": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def _empty_as_null(df: DataFrame) -> DataFrame:
    return df.select([F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])


def read_csv_with_header(
    spark: SparkSession, path: str, rename: dict[str, str] | None = None, **options: str
) -> DataFrame:
    """Read CSV files whose first line names the columns; every column is text.

    ``rename`` maps header names (such as ``User-ID``) to column names usable in
    SQL expressions (such as ``user_id``); hyphenated names would otherwise parse
    as subtractions."""
    opts = {**READ_OPTIONS, **options}
    df = _empty_as_null(spark.read.options(**opts).csv(path))
    if rename:
        df = df.select([F.col(f"`{c}`").alias(rename.get(c, c)) for c in df.columns])
    return df


def read_csv_with_schema(
    spark: SparkSession, path: str, schema: T.StructType, **options: str
) -> DataFrame:
    """Read CSV files against a declared schema, bound by position.  A line with
    fewer fields gives nulls for the missing ones; extra fields are dropped."""
    opts = {**READ_OPTIONS, **options}
    return _empty_as_null(spark.read.schema(schema).options(**opts).csv(path))


def write_csv(df: DataFrame, path: str, header_names: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files with a header line.  ``header_names`` renames the
    columns in the header (for example to ``User-ID,ISBN,Book-Rating``)."""
    if header_names is not None:
        df = df.toDF(*header_names)
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)
