"""Sizing and profiling aggregates for full scale.

Distinct counts use HyperLogLog sketches (Apache DataSketches through
``hll_sketch_agg``): each sketch is a compact binary buffer that merges across
tasks, so the cost is one pass with fixed-size state.  Per-book quantiles of
explicit ratings are read from rating counts: ratings are whole numbers 1 to
10, so each book has at most ten (book, rating) counts, which combine
partially before the shuffle however many rows a bestseller has.  These
quantiles are exact, which is within any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# log2 of the number of HyperLogLog buckets: 2^18 buckets give a relative
# standard error of about 0.2%, so a 2% bound is ten standard errors away.
LG_BUCKETS = 18


def _distinct(col: F.Column, lg_buckets: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_buckets))


def approx_distinct(ratings: DataFrame, lg_buckets: int = LG_BUCKETS) -> DataFrame:
    """Approximate distinct readers, books and reader-book pairs (nulls ignored).

    A pair is sketched as ``<length of user_id>:<user_id><isbn>``: the length
    prefix makes the encoding one-to-one whatever characters the keys hold."""
    both = F.col("user_id").isNotNull() & F.col("isbn").isNotNull()
    pair = F.when(both, F.concat(F.length("user_id").cast("string"), F.lit(":"), F.col("user_id"), F.col("isbn")))
    return ratings.agg(
        _distinct(F.col("user_id"), lg_buckets).alias("n_readers"),
        _distinct(F.col("isbn"), lg_buckets).alias("n_books"),
        _distinct(pair, lg_buckets).alias("n_pairs"),
    )


def rating_quantiles(valid: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Per ISBN over explicit ratings (1 to 10): n and, for each quantile q, the
    rating at position ceil(q n) of the book's ratings in ascending order
    (columns ``p50``, ``p90``, ...)."""
    explicit = valid.where(F.col("rating").between(1, 10))
    counts = explicit.groupBy("isbn", "rating").agg(F.count(F.lit(1)).alias("_c"))
    # At most ten rows per book, so each window holds at most ten rows.
    by_book = Window.partitionBy("isbn")
    running = Window.partitionBy("isbn").orderBy("rating").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_cum", F.sum("_c").over(running)).withColumn("n", F.sum("_c").over(by_book))
    picks = [
        F.min(F.when(F.col("_cum") >= F.ceil(F.lit(q) * F.col("n")), F.col("rating"))).cast("int").alias(f"p{round(q * 100)}")
        for q in quantiles
    ]
    return ranked.groupBy("isbn").agg(F.first("n").cast("long").alias("n"), *picks)


def approx_quantiles(valid: DataFrame) -> DataFrame:
    """Per ISBN: n, p50 and p90 of its explicit ratings."""
    return rating_quantiles(valid).select("isbn", "n", "p50", "p90")
