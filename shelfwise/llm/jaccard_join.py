"""Exact near-duplicate join by Jaccard similarity of word shingles.

Jaccard distance is a metric, but among unrelated documents it is always 1, so
pivots drawn from the corpus would tell nothing.  The first pivots are therefore
single shingles: a document lies in the region of each of its rarest shingles,
and two documents that are alike must share such a region.  Only documents that
consist mostly of text found elsewhere remain, in families of overlapping regions.

Within a family distances tell much.  Documents become pivots in turn, those
within the threshold of a pivot join its group, and the triangle inequality
rules out documents whose distances to earlier pivots differ by more than the
threshold.  A document needs no turn of its own once it is in the largest group,
because all others are compared with it.

The larger a corpus, the more of its unlike documents share a passage by chance, until
these tie most families into one.  Families too large for one task are therefore taken
apart: their documents get new pivots, the rarest of all their shingles, and only those
that still share one stay together.  What is too large even then is joined in the same
way by rounds over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm import repeats
from shelfwise.llm import text_arrays as ta
from shelfwise.llm.components import components
from shelfwise.llm.rows import written

SHINGLE = 5
HELD = 1 << 19
KEPT_DISTANCES = 16


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, and each text's first."""
    data, bounds = ta.utf8(texts)
    starts, ends, first = ta.words(data, bounds)
    hashes, first = ta.shingles(ta.word_hashes(data, starts, ends, lower=True), first, SHINGLE)
    owner = ta.owners(first)
    order = np.lexsort((hashes, owner))
    hashes = hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(first)))


def sets_of_bodies(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """``shingle_sets`` of a batch's ``_body`` texts.  A few are unpacked at a time,
    as their words take many times the memory of their sets."""
    parts = [shingle_sets(repeats.unpack(part.column("_body"))) for part in ta.text_chunks(batch, "_body", 1 << 16)]
    sizes = np.concatenate([np.diff(first) for _, first in parts])
    return np.concatenate([hashes for hashes, _ in parts]), np.append(0, np.cumsum(sizes))


def set_ids(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit id for each set; equal sets have equal ids."""
    sums = np.append(np.uint64(0), np.cumsum(ta.mix(hashes), dtype=np.uint64))
    return ta.mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def shared_at_least(n, percent: int):
    """Shingles that sets of size ``n`` share at least with any set as alike."""
    return (n * percent + 99) // 100


def first_pivots(n, percent: int):
    """How many of a set's smallest shingles are its pivots at first: with so many,
    alike sets share one and another tenth of the smaller set's size."""
    return n - shared_at_least(n, percent) + 1 + n // 10


def pivot_regions(docs: DataFrame, percent: int) -> DataFrame:
    """Rows (pivot, set, n): sets in the region of each shingle that is a first pivot
    of ``n`` > 1 different sets."""
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def blocks() -> pa.RecordBatch:
            keys, sets = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(keys)
            keys, sets = keys[order], sets[order]
            # Pivots are the smallest shingles of a set, so ranges are even after mixing.
            at = np.searchsorted((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1))
            rows = [(k, ta.squeeze_keys(keys[a:b]), sets[a:b].tobytes()) for k, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())) if a < b]
            held.clear()
            return pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], names=["range", "pivots", "sets"])

        for batch in batches:
            for part in ta.text_chunks(batch):
                hashes, first = shingle_sets(part.column("text"))
                ids, one = np.unique(set_ids(hashes, first), return_index=True)
                number = first_pivots(np.diff(first)[one], percent) * (np.diff(first)[one] > 0)
                held.append((ta.mix(hashes[ta.expand(first[:-1][one], number)]), np.repeat(ids, number)))
                size += int(number.sum())
                if size >= HELD:
                    yield blocks()
                    size = 0
        if size:
            yield blocks()
        pa.default_memory_pool().release_unused()  # workers live on; later stages need the room

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by range; one range's pivots are held at a time."""
        now, held = None, []

        def shared() -> pa.RecordBatch:
            keys, sets = (np.concatenate(x) for x in zip(*held))
            order = np.lexsort((sets, keys))
            keys, sets = keys[order], sets[order]
            new = np.append(True, (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1]))
            keys, sets = keys[new], sets[new]
            begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            count = np.repeat(np.diff(np.append(begin, len(keys))), np.diff(np.append(begin, len(keys))))
            some = count > 1
            return pa.RecordBatch.from_arrays([repeats.signed(keys[some]), pa.array(sets[some]), pa.array(count[some])], names=["pivot", "set", "n"])

        for batch in batches:
            for kind, pivots, sets in zip(*(c.to_pylist() for c in batch.columns)):
                if kind != now:
                    if held:
                        yield shared()
                    now, held = kind, []
                held.append((ta.expand_keys(pivots), np.frombuffer(sets, np.int64)))
        if held:
            yield shared()
        pa.default_memory_pool().release_unused()

    rows = docs.select("text").mapInArrow(collect, "range int, pivots binary, sets binary").repartition("range")
    return rows.sortWithinPartitions("range").mapInArrow(meet, "pivot long, set long, n long")


def families(regions: DataFrame, sizes: DataFrame, pivots: Column, shared: Column) -> DataFrame:
    """Rows (set, family) for the sets that may be alike to another.

    A set has ``pivots`` pivots and shares at least ``shared`` of them with any set as
    alike.  The rarest are kept; as many of the commonest can go as are shared in excess
    of one.  This drops passages that many unlike documents contain."""
    every = Window.partitionBy("set")
    alone = pivots - F.count(F.lit(1)).over(every)  # pivots of no other set are the rarest
    ranked = regions.join(sizes, "set").withColumn("_rank", F.row_number().over(every.orderBy("n", "pivot")) + alone)
    some = written(ranked.where(F.col("_rank") <= pivots - shared + 1).select("pivot", "set"), "regions")
    first = some.groupBy("pivot").agg(F.min("set").alias("first"))
    found = components(some.join(first, "pivot").select(F.col("set").alias("a"), F.col("first").alias("b")))
    return found.select(F.col("node").alias("set"), F.col("root").alias("family")).union(found.select("root", "root").distinct())


def first_families(docs: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """``families`` by the first pivots of all sets."""
    need = F.floor((F.col("size") * percent + 99) / 100)
    pivots = F.col("size") - need + 1 + F.floor(F.col("size") / 10)  # as first_pivots
    return families(pivot_regions(docs, percent), sizes, pivots, F.floor(need / 10) + 1)


def take_apart(rows: DataFrame, percent: int) -> DataFrame:
    """Rows (family, set, _body) of large families in smaller ones.

    All shingles of a set are its pivots now, so the kept ones are the rarest it has, and
    a passage counts only in sets that have little else."""

    def shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.text_chunks(batch, "_body", 1 << 16):
                hashes, first = shingle_sets(repeats.unpack(part.column("_body")))
                sets = part.column("set").take(pa.array(ta.owners(first)))
                yield pa.RecordBatch.from_arrays([repeats.signed(hashes), sets], names=["pivot", "set"])
        pa.default_memory_pool().release_unused()

    rows = written(rows.dropDuplicates(["set"]), "large_families")
    pivots = rows.select("set", "_body").mapInArrow(shingles, "pivot long, set long")
    often = pivots.groupBy("pivot").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    need = F.floor((F.col("size") * percent + 99) / 100)
    found = families(pivots.join(often, "pivot"), rows.select("set", "size"), F.col("size"), need)
    return written(rows.drop("family").join(found, "set"), "families")


def alike(shared: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (a + b - shared)


def join_family(hashes: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """Group number of each set of a family, by links of the pivots in turn.

    A pivot is compared with the sets that hold one of its rarest shingles in the
    family and whose distances to earlier pivots, where known, allow a link."""
    shingle, often = np.unique(hashes, return_inverse=True, return_counts=True)[1:]
    size, group = np.diff(first), np.arange(len(first) - 1)
    holders, place = ta.owners(first)[np.argsort(shingle, kind="stable")], np.cumsum(often) - often
    turned, marked = np.zeros(len(size), bool), np.zeros(len(often), bool)
    reach = 1 - percent / 100 + 1e-9
    distances: list[np.ndarray] = []
    while True:
        waiting = np.flatnonzero(~turned & (group != np.bincount(group).argmax()))
        if not len(waiting):
            return group
        pivot = waiting[0]
        turned[pivot] = True
        own = shingle[first[pivot] : first[pivot + 1]]
        rare = own[np.argsort(often[own], kind="stable")[: len(own) - shared_at_least(len(own), percent) + 1]]
        near = np.unique(holders[ta.expand(place[rare], often[rare])])
        near = near[group[near] != group[pivot]]
        for known in distances:
            near = near[~(np.abs(known[near] - known[pivot]) > reach)]
        if not len(near):
            continue
        marked[own] = True
        shared = np.add.reduceat(marked[shingle[ta.expand(first[near], size[near])]], np.cumsum(size[near]) - size[near], dtype=np.int64)
        marked[own] = False
        if len(distances) < KEPT_DISTANCES:
            distances.append(np.full(len(size), np.nan))
            distances[-1][near] = 1 - shared / (size[near] + size[pivot] - shared)
            distances[-1][pivot] = 0
        linked = near[alike(shared, size[near], size[pivot], percent)]
        group[np.isin(group, group[linked])] = group[pivot]


LINKS = "a long, b long"
MOST_SHINGLES = 2_000_000  # of a family that one task joins


def join_small(rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that tie the groups of each family in (family, set, _body)."""

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by family; one family is held at a time."""
        now, held = None, []

        def links() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            group = join_family(*sets_of_bodies(table), percent)
            sets = table.column("set").to_numpy()
            return pa.RecordBatch.from_arrays([pa.array(sets), pa.array(sets[group])], names=["a", "b"])

        for batch in batches:
            family = batch.column("family").to_numpy()
            edges = np.flatnonzero(np.append(True, family[1:] != family[:-1]))
            for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(family)]):
                if family[a] != now and held:
                    yield links()
                    held = []
                now = family[a]
                held.append(batch.slice(a, b - a))
        if held:
            yield links()
        pa.default_memory_pool().release_unused()

    return rows.repartition("family").sortWithinPartitions("family").mapInArrow(join, LINKS)


def join_large(rows: DataFrame, percent: int, pivots: int = 256) -> DataFrame:
    """Like ``join_small``, for families of any size: each round compares up to
    ``pivots`` documents with all others, wherever they lie."""
    spark = rows.sparkSession
    rows = written(rows.select("family", "set", "_body"), "large_families")
    state = written(rows.select("family", "set", F.col("set").alias("group"), F.lit(False).alias("turned")).distinct(), "groups")
    while True:
        largest = state.groupBy("family", "group").count().groupBy("family").agg(F.max_by("group", F.struct("count", "group")).alias("largest"))
        waiting = state.join(largest, "family").where("NOT turned AND group <> largest")
        chosen = waiting.orderBy(F.xxhash64("set")).limit(pivots).select("set")
        taken = {r.set: r._body for r in rows.join(F.broadcast(chosen), "set").select("set", "_body").collect()}  # ``pivots`` texts
        if not taken:
            return state.select(F.col("set").alias("a"), F.col("group").alias("b"))
        shared = spark.sparkContext.broadcast(taken)

        def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = np.array(list(shared.value), np.int64)
            keys, first = shingle_sets(repeats.unpack(pa.array(list(shared.value.values()), pa.binary())))
            sizes, owner, order = np.diff(first), ta.owners(first), np.argsort(keys, kind="stable")
            keys, owner = keys[order], owner[order]
            known: set[tuple[int, int]] = set()
            for batch in batches:
                for part in ta.text_chunks(batch, "_body", 1 << 16):
                    hashes, first = shingle_sets(repeats.unpack(part.column("_body")))
                    low = np.searchsorted(keys, hashes)
                    number = np.searchsorted(keys, hashes, "right") - low
                    cell = np.repeat(ta.owners(first), number) * len(names) + owner[ta.expand(low, number)]
                    both = np.bincount(cell, minlength=part.num_rows * len(names)).reshape(-1, len(names))
                    row, pivot = np.nonzero(alike(both, np.diff(first)[:, None], sizes, percent))
                    one = pivot[np.searchsorted(row, row)]  # the row's first pivot stands for the others
                    known.update(zip(names[one].tolist(), names[pivot].tolist()))
                    new = np.append(True, row[1:] != row[:-1]) if len(row) else np.zeros(0, bool)
                    yield pa.RecordBatch.from_arrays([part.column("set").take(pa.array(row[new])), pa.array(names[pivot[new]])], names=["a", "b"])
            if known:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*known))], names=["a", "b"])

        links = rows.mapInArrow(compare, LINKS)
        groups = state.select("set", "group")
        for end in ("a", "b"):
            links = links.join(groups.select(F.col("set").alias(end), F.col("group").alias(f"group_{end}")), end)
        merged = components(links.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
        done = chosen.select(F.col("set").alias("done"))
        state = written(
            state.join(merged, state["group"] == merged["node"], "left")
            .join(F.broadcast(done), F.col("set") == F.col("done"), "left")
            .select("family", "set", F.coalesce("root", "group").alias("group"), (F.col("turned") | F.col("done").isNotNull()).alias("turned")),
            "groups",
        )


def by_size(rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The rows of families that one task can join, and those of larger ones, if any."""
    large = rows.groupBy("family").agg(F.sum("size").alias("all")).where(F.col("all") > MOST_SHINGLES).select("family")
    if large.isEmpty():
        return rows, None
    return rows.join(large, "family", "left_anti"), rows.join(large, "family", "left_semi")


def linked_groups(docs: DataFrame, percent: int) -> DataFrame:
    """Rows (doc_id, _key, size, _group): number of shingles and group of each document.
    Documents of size 0 are in no group."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.text_chunks(batch):
                hashes, first = shingle_sets(part.column("text"))
                columns = [part.column("doc_id"), part.column("_key"), pa.array(np.diff(first)), pa.array(set_ids(hashes, first))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "_key", "size", "set"])
        pa.default_memory_pool().release_unused()

    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("_key"), "text")
    measured = written(texts.mapInArrow(measure, f"doc_id {kind}, _key long, size long, set long"), "shingle_sets")
    sets = measured.where("size > 0").groupBy("set").agg(F.first("size").alias("size"), F.min("_key").alias("_key"))
    members = written(first_families(docs, sets.select("set", "size"), percent).join(sets, "set"), "family_members")
    # The same kind of join at every size: texts meet their family where their key goes.
    rows = written(repeats.packed(docs.select("doc_id", "text")).select("_key", "_body").join(members.hint("merge"), "_key").select("family", "set", "size", "_body"), "families")
    small, large = by_size(rows)
    links = join_small(small, percent)
    if large is not None:
        small, large = by_size(take_apart(large, percent))
        links = links.union(join_small(small, percent))
    if large is not None:
        links = links.union(join_large(large, percent))
    roots = components(links)
    group = F.when(F.col("size") > 0, F.coalesce("root", "set")).alias("_group")
    return measured.join(roots, measured["set"] == roots["node"], "left").select("doc_id", "_key", "size", group)


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that can be
    reached over links.  A text without words, or a null one, is linked with
    nothing; one with fewer than five words is a single shingle.  Repeated rows are
    copies of each other."""
    rows = linked_groups(docs, percent)
    least = rows.where("size > 0").groupBy(F.col("_group").alias("_of")).agg(F.min("doc_id").alias("_least"))
    found = rows.join(least, F.col("_group") == F.col("_of"), "left")
    return found.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("_least", "doc_id").alias("component_id"))


def keep_one(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the
    smallest id.  Documents without words all stay."""
    rows = linked_groups(docs.select("doc_id", "text"), percent)
    first = rows.where("size > 0").groupBy("_group").agg(F.min(F.struct("doc_id", "_key")).alias("one")).select(F.col("one._key").alias("_kept"), F.lit(True).alias("_once"))
    kept = first.union(rows.where("size = 0").select("_key", F.lit(False)).distinct())
    found = docs.withColumn("_key", F.xxhash64("doc_id", "text")).join(kept, F.col("_key") == F.col("_kept"))
    place = F.row_number().over(Window.partitionBy("_key").orderBy("_kept"))  # repeated rows
    return found.withColumn("_place", place).where((F.col("_place") == 1) | ~F.col("_once")).select(*docs.columns)
