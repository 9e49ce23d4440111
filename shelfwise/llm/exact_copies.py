"""Exact copies, found by an exchange of compressed fingerprints.

Most texts have no copy, so they should not travel.  Documents are stored in
blocks, and only fingerprints leave a block:

1. Every block sorts its distinct fingerprints and sends each owner, who answers
   for a range of them, the ones in its range as Golomb-coded gaps.
2. An owner sees which fingerprints several blocks hold, or one block twice, and
   answers each block with a bitmap.
3. Documents that the bitmaps mark are suspects.  Only their texts are shuffled,
   and grouping them by their bytes settles which are copies.

A text that a third of all documents share is sent once by each block and is
counted in its block before it is shuffled.  The stored blocks are a bucketed
table, so a bitmap meets its block without moving a text.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.rows import written
from shelfwise.session import run_folder, shuffle_partitions

SPARE_BITS = 10  # one document in 2**SPARE_BITS is a suspect by chance
SLOTS_EACH = 16  # bitmap slots for each fingerprint of a message


def golomb(values: np.ndarray) -> bytes:
    """Code sorted distinct whole numbers as gaps: the quotient by a power of two
    near the mean gap in unary, the remainder in binary."""
    gaps = np.diff(values.astype(np.int64), prepend=0)
    shift = max(0, int(np.log2(max(1.0, 0.69 * values[-1] / len(values))))) if len(values) else 0
    unary = np.zeros(int((gaps >> shift).sum()) + len(gaps), np.uint8)
    unary[np.cumsum((gaps >> shift) + 1) - 1] = 1
    rest = (gaps[:, None] >> np.arange(shift)) & 1
    head = np.array([len(gaps), shift], np.int32).tobytes()
    return head + np.packbits(np.concatenate([unary, rest.ravel().astype(np.uint8)])).tobytes()


def from_golomb(coded: bytes) -> np.ndarray:
    """The numbers that ``golomb`` coded."""
    number, shift = np.frombuffer(coded, np.int32, 2).tolist()
    bits = np.unpackbits(np.frombuffer(coded, np.uint8, offset=8))
    ones = np.flatnonzero(bits)[:number]
    begin = int(ones[-1]) + 1 if number else 0
    rest = bits[begin : begin + number * shift].reshape(number, shift).astype(np.int64) @ (1 << np.arange(shift))
    return np.cumsum(((np.diff(ones, prepend=-1) - 1) << shift) + rest)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case; a null text is an empty one."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _block_names(spark: SparkSession, buckets: int) -> list[int]:
    """A number for each bucket that Spark's hash puts into it."""
    numbers = spark.range(24 * buckets).select(F.col("id").cast("int").alias("n"))
    found = numbers.groupBy(F.pmod(F.hash("n"), F.lit(buckets))).agg(F.min("n").alias("n"))
    return sorted(r.n for r in found.collect())  # one row per bucket


def store_blocks(rows: DataFrame, blocks: int) -> DataFrame:
    """Write ``rows`` as they lie, each task's rows to one of ``blocks`` blocks, and
    read them back as a table bucketed by ``block``.  Only the files stay."""
    spark = rows.sparkSession
    names = F.array(*[F.lit(n) for n in _block_names(spark, blocks)])
    named = rows.withColumn("block", F.get(names, F.spark_partition_id() % F.size(names)))
    table = f"blocks_{uuid.uuid4().hex}"
    named.write.format("parquet").bucketBy(blocks, "block").option("path", run_folder(spark, "text_blocks")).saveAsTable(table)
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")  # its files are not the table's own and stay


def duplicate_bitmaps(codes: DataFrame, owners: int, width: int, slots: int) -> DataFrame:
    """For each ``block`` a ``bitmap`` of the codes that occur more than once.

    ``codes`` has ``block`` and ``code``, a number below ``owners * width``.  An
    owner's part of a bitmap has ``slots`` bits, and codes whose remainders by it are
    equal share one."""

    def send(group: pa.Table) -> pa.Table:
        values, number = np.unique(group.column("code").to_numpy(), return_counts=True)
        owner = values // width
        edges = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1], [True]]))
        parts = [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]
        return pa.table({
            "block": pa.array([group.column("block")[0].as_py()] * len(parts), pa.int32()),
            "owner": pa.array([int(owner[p.start]) for p in parts], pa.int32()),
            "coded": pa.array([golomb(values[p] - owner[p.start] * width) for p in parts], pa.binary()),
            "twice": pa.array([np.packbits(number[p] > 1).tobytes() for p in parts], pa.binary()),
        })

    def answer(group: pa.Table) -> pa.Table:
        sent = [from_golomb(c) for c in group.column("coded").to_pylist()]
        twice = [np.unpackbits(np.frombuffer(t, np.uint8))[: len(s)] for t, s in zip(group.column("twice").to_pylist(), sent)]
        values, place = np.unique(np.concatenate(sent), return_inverse=True)
        again = np.bincount(place, 1.0 + np.concatenate(twice), len(values))[place] > 1
        blocks, maps, at = [], [], 0
        for block, codes in zip(group.column("block").to_pylist(), sent):
            marked = codes[again[at : at + len(codes)]]
            at += len(codes)
            if len(marked):
                table = np.zeros(slots, np.uint8)
                table[marked % slots] = 1
                blocks.append(block)
                maps.append(np.packbits(table, bitorder="little").tobytes())
        owner = [group.column("owner")[0].as_py()] * len(blocks)
        return pa.table({"block": pa.array(blocks, pa.int32()), "owner": pa.array(owner, pa.int32()), "bits": pa.array(maps, pa.binary())})

    def join_up(group: pa.Table) -> pa.Table:
        whole = np.zeros((owners, slots // 64), np.int64)
        for owner, bits in zip(group.column("owner").to_pylist(), group.column("bits").to_pylist()):
            whole[owner] = np.frombuffer(bits, np.int64)
        flat = pa.array(whole.ravel())
        return pa.table({"block": group.column("block")[:1], "bitmap": pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat)})

    messages = codes.groupBy("block").applyInArrow(send, "block int, owner int, coded binary, twice binary")
    answers = messages.groupBy("owner").applyInArrow(answer, "block int, owner int, bits binary")
    return answers.groupBy("block").applyInArrow(join_up, "block int, bitmap array<long>")


def find_copies(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    Returns one row per document: ``doc_id``, ``keep_id`` (the largest id of its
    group), ``group_size``, ``kept`` (whether this row stays) and ``text_sha256`` of
    the lower-cased text.  Null texts are empty ones, and all empty texts are
    copies.  Where rows repeat the largest id, one of them stays; null ids count as
    smallest.  ``blocks`` is the number of blocks and of owners (by default the
    session's shuffle partitions).  Other columns are not looked at."""
    spark = docs.sparkSession
    blocks = blocks or shuffle_partitions(spark)
    rows = docs.select("doc_id", lower_ascii(F.col("text")).alias("body"), F.monotonically_increasing_id().alias("row"))
    stored = store_blocks(rows.withColumns({"text_sha256": F.sha2("body", 256), "print": F.xxhash64("body")}), blocks)

    number = stored.count()
    width = max(1, (number << SPARE_BITS) // blocks)
    slots = max(64, 1 << (SLOTS_EACH * number // blocks**2).bit_length())
    code = F.pmod("print", F.lit(width * blocks))
    stored = stored.withColumn("code", code).withColumn("slot", F.expr(f"code div {width} * {slots} + code % {width} % {slots}"))
    bitmaps = written(duplicate_bitmaps(stored.select("block", "code"), blocks, width, slots), "duplicate_bitmaps")
    marks = bitmaps.withColumnRenamed("block", "_block").hint("shuffle_hash")
    on = (F.col("block") == F.col("_block")) & F.expr("shiftright(get(bitmap, int(slot div 64)), int(slot % 64)) & 1 = 1")

    suspects = stored.join(marks, on, "left_semi")
    copies = suspects.groupBy("text_sha256", "body").agg(F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "row")).alias("last"))
    members = suspects.select("doc_id", "row", "text_sha256").join(copies.drop("body"), "text_sha256")
    alone = stored.join(marks, on, "left_anti")
    return members.select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"), "text_sha256"
    ).union(alone.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long"), F.lit(True), "text_sha256"))

