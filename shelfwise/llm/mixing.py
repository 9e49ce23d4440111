"""Mix sources to target weights, with a cap on repetition.

The corpus size is shared out by source weight, like water filling basins: a
source stops at ``max_epochs`` times its own size, and what it cannot take is
shared among the others by weight until every source is below its cap.  Each
document is then taken whole as often as its source's ratio says, and documents
that come first in a seeded order are taken once more for the fraction.

Everything is DataFrame expressions; no step holds a source in one task.
Null texts have size 0.  A null source is a source of its own, last in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.rows import running, written

WORD = r"[^\x20\x09-\x0D]+"


def _draw(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: float) -> DataFrame:
    """Target size of each source, from rows (source, source_size).

    With sources in order of cap by weight, those before some point are full and
    the rest share what is left at one level; the level follows from running sums."""
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    rows = (
        sizes.withColumn("_n", F.row_number().over(ordered))
        .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("_n") - 1, F.lit(len(weights))) + 1).cast("int")))
        .withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("_full_at", F.col("_cap") / F.col("_weight"))
    )
    earlier = Window.orderBy("_full_at", "_n").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))) / (
        F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))
    )
    rows = rows.withColumn("_level", level)
    rows = rows.withColumn("_level", F.min_by("_level", F.when(F.col("_full_at") >= F.col("_level"), F.struct("_full_at", "_n"))).over(every))
    return rows.select("source", "source_size", F.least("_cap", F.col("_level") * F.col("_weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3, seed: int = 42) -> DataFrame:
    """How much of each document the mix takes.

    Returns ``doc_id``, ``_draw`` (a key of id and text), ``source``, ``size`` (words), ``source_size``, ``target``,
    ``repeats`` (whole copies) and ``taken`` (``repeats`` times ``size``).  Every
    source's taken words differ from its target by at most half a document.
    Repeated rows are separate documents; a rerun gives the same answer."""
    sized = written(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            _draw(seed).alias("_draw"),
        ),
        "mix_sizes",
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    targets = targets.withColumnRenamed("source", "_source")
    rows = running(sized, ["source"], F.col("_draw"), F.col("size"), "_before")
    rows = rows.join(targets, rows["source"].eqNullSafe(targets["_source"]))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(ratio + F.lit(1e-12))
    rest = F.col("target") - whole * F.col("source_size")
    once_more = (F.col("_before") + F.col("size") / 2 <= rest).cast("long")
    return rows.withColumn("repeats", F.least(whole + once_more, F.lit(max_epochs))).select(
        "doc_id", "_draw", "source", "size", "source_size", "target", "repeats", (F.col("repeats") * F.col("size")).alias("taken")
    )


def repeat_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3, seed: int = 42) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as ``mix_sources`` says."""
    taken = mix_sources(docs, weights, max_epochs, seed).groupBy(F.col("_draw").alias("_key")).agg(F.sum("repeats").alias("_repeats"))
    rows = docs.withColumn("_draw", _draw(seed)).join(taken.where("_repeats > 0"), F.col("_draw") == F.col("_key"))
    one = F.row_number().over(Window.partitionBy("_draw").orderBy("_key"))  # repeated rows were added up
    rows = rows.withColumn("_one", one).where("_one = 1")
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_repeats")))).select(*docs.columns)
