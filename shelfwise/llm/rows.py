"""Row helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import written


def wider(schema: T.StructType, **fields: str) -> T.StructType:
    """A copy of ``schema`` with further fields, given as name=type."""
    return T.StructType([*schema.fields, *[T.StructField(name, T.DataType.fromDDL(kind)) for name, kind in fields.items()]])


def running(df: DataFrame, group: list[str], order: Column, amount: Column, name: str, parts: int = 256) -> DataFrame:
    """Add column ``name``: the sum of ``amount`` over the rows of the same group
    that come before this one.

    Rows are ordered by a 64-bit ``order`` hash.  Its high bits deal each group
    into ``parts`` ranges that are summed first; so no task holds a whole group,
    however large, and the order does not depend on how the rows lie.  The
    remaining columns settle ties."""
    cut = (F.shiftrightunsigned(order, 40) * F.lit(parts) / F.lit(1 << 24)).cast("int")
    rows = df.withColumns({"_order": order, "_part": cut, "_amount": amount.cast("long")})
    keys = [*group, "_part"]
    sums = rows.groupBy(*keys).agg(F.sum("_amount").alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_earlier"))
    on = F.lit(True)
    for i, k in enumerate(keys):
        on = on & rows[k].eqNullSafe(sums[f"_k{i}"])
    ties = [F.col(c) for c, kind in df.dtypes if not kind.startswith("map") and c not in group]
    inner = Window.partitionBy(*keys).orderBy("_order", *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(sums, on)
        .withColumn(name, F.col("_earlier") + F.coalesce(F.sum("_amount").over(inner), F.lit(0)))
        .drop("_order", "_part", "_amount", "_earlier", *[f"_k{i}" for i in range(len(keys))])
    )


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
