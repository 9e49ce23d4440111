"""The trie of conversation prefixes: what conversations share from their start.

A node is a distinct sequence of first turns.  Training or serving that handles a
shared prefix once saves its words for every further conversation.

Conversations are sorted by their turns and dealt to shards.  Each shard writes its
part of the trie as balanced parentheses, in which a node's subtree is the stretch up
to its closing parenthesis.  Over blocks of the sequence the least excess of opening
parentheses is kept, which finds that place in a few steps.  Counts along the sequence
then give members, leaves and savings of every subtree as differences.

Only the paths to a shard's first and last conversation can go on in other shards.
These spines are merged by node; all other nodes are whole where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import text_arrays as ta
from shelfwise.llm.rows import written
from shelfwise.session import shuffle_partitions

SHARD_TURNS = 1 << 20  # a shard's arrays take some 200 bytes a turn
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
PART = f"{NODE}, ends_sha256 string, parent bigint, node bigint, words bigint, ends string, first_end bigint"
NO_ENDS = hashlib.sha256().hexdigest()


class Parentheses:
    """A sequence of balanced parentheses (true: opening)."""

    def __init__(self, opens: np.ndarray):
        excess = np.cumsum(np.where(opens, 1, -1))
        least = np.full(1 << len(opens).bit_length(), len(opens) + 1)
        least[: len(opens)] = excess
        self.least = [least]
        while len(self.least[-1]) > 1:
            self.least.append(self.least[-1].reshape(-1, 2).min(axis=1))

    def close(self, at: np.ndarray) -> np.ndarray:
        """Where the parentheses that open at ``at`` close: the next place with a smaller excess."""
        target, block = self.least[0][at] - 1, at + 1
        level = np.full(len(at), -1)
        for k, least in enumerate(self.least):  # up, to a block that reaches the target
            open_, odd = level < 0, block & 1 == 1
            check = open_ & (odd | (len(least) == 1))
            level[check & (least[np.minimum(block, len(least) - 1)] <= target)] = k
            going = level < 0
            block[going] = (block[going] + 1) >> 1
        for k in range(len(self.least) - 1, 0, -1):  # down, to its first place that does
            inside = level >= k
            half = block[inside] * 2
            block[inside] = half + (self.least[k - 1][half] > target[inside])
        return block


def shared_lengths(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the one before it."""
    length = np.diff(first)
    shared = np.minimum(length[1:], length[:-1])
    here = ta.expand(first[1:-1], shared)
    owner = np.repeat(np.arange(len(shared)), shared)
    differ = symbols[here] != symbols[here - np.repeat(length[:-1], shared)]
    np.minimum.at(shared, owner[differ], (here - first[1:-1][owner])[differ])
    return shared


def shard_trie(ids: np.ndarray, symbols: np.ndarray, words: np.ndarray, first: np.ndarray) -> pa.Table:
    """The nodes of one shard's conversations, which come sorted by turns and id.

    Nodes of the spines have a ``node`` key and counts over the shard's other nodes;
    where the parent is one of them, ``parent`` has its key."""
    length = np.diff(first)
    shared = np.concatenate([[-1], shared_lengths(symbols, first)])  # the first conversation opens the root too
    opened = length - shared
    closed = np.concatenate([[0], length[:-1] - shared[1:], [length[-1] + 1]])
    opens = np.repeat(np.arange(2 * len(ids) + 1) % 2 == 1, np.stack([closed, np.append(opened, 0)], axis=1).ravel()[:-1])
    at = np.flatnonzero(opens)
    number = np.arange(len(at))
    after = number + (Parentheses(opens).close(at) - at + 1) // 2  # a subtree is the nodes [number, after)
    opener = np.repeat(np.arange(len(ids)), opened)
    depth = number - np.repeat(np.cumsum(opened) - opened, opened) + shared[opener] + 1

    ended = np.concatenate([[0], np.cumsum(np.bincount(np.cumsum(opened) - 1, minlength=len(at)))])
    members = ended[after] - ended[number]
    smallest = np.minimum.reduceat(np.append(ids, ids[-1]), np.stack([ended[number], ended[after]], axis=1).ravel())[::2]
    spine = (number < opened[0]) | (after == len(at))
    own_words = np.where(depth > 0, np.append(words, 0)[first[opener] + depth - 1], 0)

    def total(amount: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(np.where(spine, 0, amount))])
        return sums[after] - sums[number]

    by_depth = np.sort(depth * len(at) + number)
    parent = by_depth[np.maximum(np.searchsorted(by_depth, (depth - 1) * len(at) + number) - 1, 0)] % len(at)
    children = np.bincount(parent[(depth > 0) & ~spine], minlength=len(at))
    key = ta.run_hashes(ta.prefix_sums(symbols), first[opener], first[opener] + depth).view(np.int64)
    lost = (depth == 0) | spine[parent]

    names = [",".join(map(str, ids[a:b].tolist())) if b > a else None for a, b in zip(ended[:-1], ended[1:])]
    digests = [None if s else hashlib.sha256(n.encode()).hexdigest() if n else NO_ENDS for s, n in zip(spine.tolist(), names)]
    return pa.table({
        "conv_id": smallest, "depth": depth, "parent_conv_id": pa.array(smallest[parent], mask=lost),
        "n_convs": members, "n_children": children, "n_leaves": total(after - number == 1), "saved_tokens": total((members - 1) * own_words),
        "ends_sha256": pa.array(digests, pa.string()), "parent": pa.array(key[parent], mask=~lost | (depth == 0)), "node": pa.array(key, mask=~spine),
        "words": own_words, "ends": pa.array([n if s else None for s, n in zip(spine.tolist(), names)], pa.string()),
        "first_end": np.append(ids, 0)[ended[:-1]],
    })


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, turns = [], 0

    def trie() -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).combine_chunks()
        path, words = (rows.column(c).combine_chunks() for c in ("path", "words"))
        first = np.concatenate([[0], np.cumsum(path.value_lengths().to_numpy())]).astype(np.int64)
        symbols = path.flatten().to_numpy().view(np.uint64)
        yield from shard_trie(rows.column("conv_id").to_numpy(), symbols, words.flatten().to_numpy(), first).to_batches(1 << 16)

    for batch in batches:
        held.append(batch)
        turns += batch.num_rows + len(batch.column("path").flatten())
        if turns >= SHARD_TURNS:
            yield from trie()
            held, turns = [], 0
    if turns:
        yield from trie()


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry the spines' own children, leaves and savings up to the root."""
    batches = list(batches)
    if not sum(b.num_rows for b in batches):
        return
    rows = pa.Table.from_batches(batches)
    node, parent, depth, words, members, children, leaves, saved = (
        rows.column(c).fill_null(0).to_numpy().copy() for c in ("node", "parent", "depth", "words", *COUNTS)
    )
    order = np.argsort(node)
    above = order[np.minimum(np.searchsorted(node[order], parent), len(node) - 1)]
    np.add.at(children, above[depth > 0], 1)
    own = np.stack([children == 0, (members - 1) * words], axis=1).astype(np.int64)  # what the shards left out
    by_depth = np.argsort(depth, kind="stable")
    edges = np.searchsorted(depth[by_depth], np.arange(1, depth.max() + 2))
    for low, high in reversed(list(zip(edges[:-1], edges[1:]))):
        level = by_depth[low:high]
        np.add.at(own, above[level], own[level])
    new = {"n_children": children, "n_leaves": leaves + own[:, 0], "saved_tokens": saved + own[:, 1]}
    for name, values in new.items():
        rows = rows.set_column(rows.column_names.index(name), name, pa.array(values))
    yield from rows.to_batches()


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the ids of each node, whose parts come one after another."""
    node, digest, first = None, None, True
    done = lambda: pa.RecordBatch.from_pydict({"end_node": pa.array([node], pa.int64()), "digest": [digest.hexdigest()]})
    for batch in batches:
        for key, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if digest is None or key != node:
                if digest is not None:
                    yield done()
                node, digest, first = key, hashlib.sha256(), True
            digest.update(("" if first else ",").encode() + ends.encode())
            first = False
    if digest is not None:
        yield done()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of all conversations' prefixes, from the root without turns down.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns go by number, null first,
    and by a hash where numbers repeat; null roles and texts are empty ones; turns
    without ``conv_id`` belong to no conversation.  ``conversations`` may name further ids
    without turns, which end at the root.  No conversation gives no node.

    Returns per node, named by its smallest member: ``conv_id``, ``depth``,
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (of its subtree),
    ``saved_tokens`` (over its subtree, words of the last turn for every member but one) and
    ``ends_sha256``, the SHA-256 of the ascending ids of members that end here, joined by
    commas (a digest, as there can be any number of them).  Turns are compared by 64-bit
    hashes.  A task holds a conversation's hashes, 20 bytes a turn."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    steps = turns.select("conv_id", F.struct("turn", F.xxhash64(role, text).alias("symbol"), words.alias("words")).alias("step"))
    if conversations is not None:
        steps = steps.union(conversations.select("conv_id", F.lit(None).cast(steps.schema["step"].dataType)))
    whole = steps.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    paths = written(whole.select(F.col("conv_id").cast("long"), F.col("steps.symbol").alias("path"), F.col("steps.words").alias("words")), "conversation_paths")

    # The id comes last in the order, so any number of equal conversations is spread over shards.
    sorted_ = paths.repartitionByRange(shuffle_partitions(turns.sparkSession), "path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = written(sorted_.mapInArrow(_shards, PART), "trie_parts")

    spines = parts.where("node IS NOT NULL")
    sums = [F.sum(c).alias(c) for c in COUNTS]
    nodes = spines.groupBy("node", "parent", "depth", "words").agg(F.min("conv_id").alias("conv_id"), *sums)
    # Two paths for each shard: few rows, whatever the table holds.
    merged = written(nodes.coalesce(1).mapInArrow(_merge, nodes.schema), "trie_spines")
    ends = spines.where("ends IS NOT NULL").select("node", "first_end", "ends")
    ends = ends.repartition("node").sortWithinPartitions("node", "first_end").mapInArrow(_digests, "end_node bigint, digest string")
    named = merged.join(ends, F.col("node") == F.col("end_node"), "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(NO_ENDS)))

    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    rows = parts.where("node IS NULL").select(*columns, "parent").unionByName(named.select(*columns[:2], F.lit(None).cast("long").alias("parent_conv_id"), *columns[3:], "parent"))
    above = merged.select(F.col("node").alias("_node"), F.col("conv_id").alias("_above"))
    return rows.join(above, F.col("parent") == F.col("_node"), "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above")).select(*columns)
