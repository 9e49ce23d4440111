"""Shards by virtual slots.

A record's key is hashed to one of a few thousand slots, for good.  A small map
says which shard holds each slot.  The first map balances the measured bytes of
the slots; later maps are edits that move as few slots as balance needs, so most
records stay where they are.  Every map is stored under its version number.

Null keys are dealt by their text.  An empty table gives an empty result.
"""

from __future__ import annotations

import heapq

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.rows import running, written
from shelfwise.session import run_folder

SLOTS = 4096
MAP_SCHEMA = "version int, slot int, shard int"


def slot_of(key: Column, text: Column, slots: int = SLOTS) -> Column:
    """The slot of a record, 0 to ``slots`` - 1."""
    return F.pmod(F.when(key.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(key)), F.lit(slots)).cast("int")


def slot_bytes(records: DataFrame, slots: int = SLOTS) -> list[int]:
    """Bytes per slot, from columns ``virtual_slot`` and ``size``.  The result
    has one number per slot, however many records there are."""
    found = {r[0]: r[1] for r in records.groupBy("virtual_slot").agg(F.sum("size")).collect()}
    return [found.get(s, 0) for s in range(slots)]


def first_map(sizes: list[int], shards: int) -> list[int]:
    """Shard of each slot: the largest slots go first, each to the lightest shard."""
    load = [(0, 0, shard) for shard in range(shards)]
    out = [0] * len(sizes)
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        total, held, shard = heapq.heappop(load)
        out[slot] = shard
        heapq.heappush(load, (total + sizes[slot], held + 1, shard))
    return out


def edit_map(current: list[int], sizes: list[int], shards: int, slack: float = 0.02) -> list[int]:
    """Edit a map for new sizes or another number of shards.

    Slots leave only shards that are gone or hold over ``slack`` more than their
    share, and go to the lightest shard."""
    out, load = list(current), [0] * shards
    for slot, shard in enumerate(current):
        if shard < shards:
            load[shard] += sizes[slot]
    most = sum(sizes) / shards * (1 + slack)
    moving = [s for s, shard in enumerate(current) if shard >= shards]
    for slot in sorted((s for s, shard in enumerate(current) if shard < shards), key=lambda s: (-sizes[s], s)):
        shard = current[slot]
        if load[shard] - sizes[slot] >= most / (1 + slack) * (1 - slack) and load[shard] > most:
            load[shard] -= sizes[slot]
            moving.append(slot)
    lightest = [(total, shard) for shard, total in enumerate(load)]
    heapq.heapify(lightest)
    for slot in sorted(moving, key=lambda s: (-sizes[s], s)):
        total, shard = heapq.heappop(lightest)
        out[slot] = shard
        heapq.heappush(lightest, (total + sizes[slot], shard))
    return out


def save_map(spark: SparkSession, path: str, version: int, shard_of: list[int]) -> DataFrame:
    """Store a map under its version (an existing version is never replaced)."""
    rows = spark.createDataFrame([(version, s, x) for s, x in enumerate(shard_of)], MAP_SCHEMA)
    rows.coalesce(1).write.mode("errorifexists").parquet(f"{path}/version={version}")
    return load_map(spark, path, version)


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema(MAP_SCHEMA).parquet(f"{path}/version={version}").withColumn("version", F.lit(version))


def latest_map(spark: SparkSession, path: str) -> tuple[int, list[int]]:
    """The newest version stored and its shard of each slot; 0 and no slots if there is none."""
    try:
        version = spark.read.schema(MAP_SCHEMA).parquet(f"{path}/version=*").agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        version = None
    if version is None:
        return 0, []
    return version, [r.shard for r in load_map(spark, path, version).orderBy("slot").collect()]  # one row per slot


def shard_documents(docs: DataFrame, shards: int, map_folder: str | None = None, slots: int = SLOTS) -> DataFrame:
    """Deal documents to ``shards`` shards of nearly equal bytes.

    If ``map_folder`` holds maps, the newest is edited and stored as the next
    version, so most documents stay where they are; its number of slots holds.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``law`` ("bytes"), ``shard``, ``slot`` (the row's place in its shard, without
    gaps), ``grown_shard`` (null: the map, not the key alone, decides) and
    ``virtual_slot``.  Repeated rows each get a place of their own."""
    spark = docs.sparkSession
    map_folder = map_folder or run_folder(spark, "slot_map")
    version, current = latest_map(spark, map_folder)
    slots = len(current) or slots
    text = F.encode(F.col("text"), "UTF-8")
    records = written(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
            F.coalesce(F.crc32(text), F.lit(0)).cast("long").alias("text_crc32"),
            slot_of(F.col("doc_id"), F.col("text"), slots).alias("virtual_slot"),
        ),
        "shard_records",
    )
    sizes = slot_bytes(records, slots)
    shard_of = save_map(spark, map_folder, version + 1, edit_map(current, sizes, shards) if current else first_map(sizes, shards))
    # The map has one small row per slot.
    placed = records.join(F.broadcast(shard_of.select(F.col("slot").alias("virtual_slot"), "shard")), "virtual_slot")
    placed = running(placed, ["shard"], F.xxhash64("doc_id", "text_crc32"), F.lit(1), "slot")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )
