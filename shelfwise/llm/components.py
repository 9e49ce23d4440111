"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.rows import written


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for all nodes of ``edges`` (columns ``a`` and ``b``, longs) that
    are not themselves the smallest node of their component.

    Each round ties every node's larger neighbours, then its smaller ones, to the
    smallest node it knows.  Long paths shrink by half or more, and a hub's edges
    are spread over tasks, since only minima are gathered."""
    now, before = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges"), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        now = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = now.groupBy("a").agg(F.min("b").alias("least"))
        tied = now.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = written(tied.union(least).distinct(), "edges")
