"""Label dictionaries: a dense integer code per distinct label, most frequent first.

A dictionary is a table ``(label, frequency, code)``; codes run 0..n-1 by
frequency descending, ties by label ascending in code-point order (so ``'10'``
precedes ``'9'``).  Unlike an in-memory string indexer, the labels never travel
to the driver, so a dictionary may hold billions of labels.

Dense codes need a global order, but no task sees all labels.  The distinct
labels are counted, range-partitioned on the code order and sorted
within each partition; each row takes its position inside its partition, the
partition sizes (one small row per partition) give offsets, and the
code is offset + position.  Range boundaries are sampled, so the partitioned
rows are checkpointed before both the positions and the sizes are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir, shuffle_partitions

FREQUENT = 65_536  # labels whose codes are broadcast: a few MB
_POSITION_BITS = 33  # monotonically_increasing_id = partition index << 33 | position


def dense_codes(
    df: DataFrame,
    order: list[Column],
    code: str = "code",
    partitions: int | None = None,
    within: str | None = None,
) -> DataFrame:
    """Add ``code``: the 0-based position of each row in ``order``, which must be
    a total order over the rows (for example frequency, then a unique label).  Codes
    are longs; no task sees all rows.  With ``within``, a non-null column that comes
    first in ``order``, codes start again at 0 for each of its few values."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or shuffle_partitions(spark)
    placed = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    placed = placed.withColumns({"_part": F.shiftright("_id", _POSITION_BITS), "_group": F.lit("") if within is None else F.col(within)})
    position = F.col("_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    # One row per range partition and group: bounded by the partition count.
    sizes = placed.groupBy("_group", "_part").agg(F.min(position), F.count(F.lit(1))).collect()
    shifts, before = [], {}
    for group, part, first, size in sorted(map(tuple, sizes)):
        shifts.append((group, part, before.get(group, 0) - first))
        before[group] = before.get(group, 0) + size
    offsets = spark.createDataFrame(shifts, "_group string, _part long, _shift long")
    return placed.join(F.broadcast(offsets), ["_group", "_part"]).withColumn(code, position + F.col("_shift")).drop("_id", "_part", "_group", "_shift")


def label_frequencies(rows: DataFrame, column: str) -> DataFrame:
    """``(label, frequency)`` for each distinct non-null value of ``column``."""
    return (
        rows.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("label"))
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def fit_dictionary(rows: DataFrame, column: str, partitions: int | None = None) -> DataFrame:
    """Dictionary of ``column``: ``(label, frequency, code)``."""
    freq = label_frequencies(rows, column)
    coded = dense_codes(freq, [F.col("frequency").desc(), F.col("label").asc()], "code", partitions)
    return coded.select("label", "frequency", F.col("code").cast("int").alias("code"))


def fit_dictionaries(rows: DataFrame, columns: list[str], partitions: int | None = None) -> dict[str, DataFrame]:
    """Dictionaries of several columns from one pass over ``rows``.

    The values of all columns are stacked as ``(column, label)`` pairs, counted
    in one aggregation and coded in one range-partitioned pass ordered by column
    first."""
    stacked = rows.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("label")) for c in columns])
        ).alias("_e")
    ).select("_e.column", "_e.label")
    freq = (
        stacked.where(F.col("label").isNotNull())
        .groupBy("column", "label")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    order = [F.col("column").asc(), F.col("frequency").desc(), F.col("label").asc()]
    coded = dense_codes(freq, order, "code", partitions, within="column").withColumn("code", F.col("code").cast("int"))
    return {c: coded.where(F.col("column") == c).select("label", "frequency", "code") for c in columns}


def _with_code(rows: DataFrame, column: str, dictionary: DataFrame, name: str) -> DataFrame:
    """Add the code of ``column`` as ``name``; rows without one drop out.

    Codes are in order of frequency.  So the first ``FREQUENT`` labels are those that
    many rows may share; their codes are sent to every task, whatever the table's
    size, and their rows need not meet in one place.  Any other label has at most one
    row in ``FREQUENT``, so these are matched by a shuffle that no label can overload.
    In it, rows that have their code already are spread by a hash of the whole row."""
    label = F.col("label").cast(rows.schema[column].dataType)
    frequent = dictionary.where(F.col("code") < FREQUENT).select(label.alias(column), F.col("code").alias(name))
    rare = dictionary.where(F.col("code") >= FREQUENT).select(F.lit(True).alias("_rare"), F.col("label").alias("_label"), F.col("code").alias("_code"))
    if rare.isEmpty():
        return rows.join(F.broadcast(frequent), column)
    found = rows.join(F.broadcast(frequent), column, "left").withColumn("_rare", F.col(name).isNull())
    spread = F.xxhash64(*rows.columns).cast("string")
    found = found.withColumn("_label", F.when(F.col("_rare"), F.col(column).cast("string")).otherwise(spread)).join(rare, ["_rare", "_label"], "left")
    return found.withColumn(name, F.coalesce(name, "_code")).where(F.col(name).isNotNull()).drop("_rare", "_label", "_code")


def encode(rows: DataFrame, dictionaries: dict[str, DataFrame], suffix: str = "_code") -> DataFrame:
    """Add ``<column><suffix>`` for each dictionary, keeping the original columns.
    Rows whose value has no code (null or unknown) drop out, as an indexer that
    skips invalid labels would do."""
    out = rows
    for column, dictionary in dictionaries.items():
        out = _with_code(out, column, dictionary, column + suffix)
    return out.select(*rows.columns, *[c + suffix for c in dictionaries])


def decode(coded: DataFrame, dictionary: DataFrame, code: str, label: str) -> DataFrame:
    """Replace integer ``code`` by its ``label`` text."""
    return coded.join(
        dictionary.select(F.col("code").alias(code), F.col("label").alias(label)), code, "inner"
    ).drop(code)


def extend_dictionary(dictionary: DataFrame, new_label_counts: DataFrame, partitions: int | None = None) -> DataFrame:
    """Append labels not yet coded, keeping every existing code.

    ``new_label_counts`` is ``(label, frequency)``; labels already in the
    dictionary are ignored.  New labels get codes max(code) + 1, + 2, ... by
    frequency descending, ties by label.  Returns ``(label, code, is_new)``."""
    old = dictionary.select("label", "code")
    fresh = new_label_counts.join(old.select("label"), "label", "left_anti")
    top = old.agg(F.coalesce(F.max("code"), F.lit(-1))).scalar()
    ranked = dense_codes(fresh, [F.col("frequency").desc(), F.col("label").asc()], "_rel", partitions)
    appended = ranked.select(
        "label", (top + 1 + F.col("_rel")).cast("int").alias("code"), F.lit(True).alias("is_new")
    )
    return old.select("label", "code", F.lit(False).alias("is_new")).unionByName(appended)
