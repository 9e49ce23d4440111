"""Score texts with an n-gram model kept in Bloom filters.

Words and word pairs of the training texts are counted by key ranges.  Each range
keeps the exact counts of its words, and a Bloom filter of its pairs with the
logarithm of their count: a pair with level q is inserted once for each level up
to q, so repeated probes recover q.  A filter is as large as its pairs need, and
the number of ranges grows with the texts, so every pair counts at every size.

To score texts, they are dealt into groups.  A group sends its distinct words and
pairs to their ranges and gets their counts and levels back, so no task holds more
of the model than one range.

The model mixes two estimates: the word's own probability and, after the word
before it, the pair's count over that word's count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import text_arrays as ta
from shelfwise.llm.rows import written

END = np.uint64(0x5DEECE66D1CE4E5B)  # the token after a text's last word
PROBES = 4
BITS_PER_ITEM = 10
HELD = 1 << 21
GROUP_BYTES = 1 << 23  # text whose distinct words and pairs are looked up together
MODEL_SCHEMA = "range int, pair boolean, total long, distinct long, keys binary, counts binary"
MODEL = pa.schema([("range", pa.int32()), ("pair", pa.bool_()), ("total", pa.int64()), ("distinct", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])


def tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of each text and of its end."""
    data, bounds = ta.utf8(batch.column("text"))
    starts, ends, first = ta.words(data, bounds)
    out = np.full(len(starts) + batch.num_rows, END, np.uint64)
    out[np.arange(len(starts)) + ta.owners(first)] = ta.word_hashes(data, starts, ends, lower=True)
    return out, first + np.arange(len(first))


def pairs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of neighbouring tokens of a text, and the place of each second token."""
    after = np.ones(len(words), bool)
    after[first[:-1]] = False
    at = np.flatnonzero(after)
    return ta.mix(words[at - 1] * np.uint64(0xA0761D6478BD642F) + words[at]), at


def by_range(keys: np.ndarray, ranges: int) -> Iterator[tuple[int, int, int]]:
    """Each range that holds some of the sorted keys, with their first and end place."""
    at = np.searchsorted((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1))
    some = np.flatnonzero(np.diff(at))
    return zip(some.tolist(), at[some].tolist(), at[some + 1].tolist())


def squeeze(values: np.ndarray) -> bytes:
    return ta.squeeze_keys(np.cumsum(values, dtype=np.uint64))


def expand(packed: bytes) -> np.ndarray:
    return np.diff(ta.expand_keys(packed), prepend=np.uint64(0)).astype(np.int64)


def train(docs: DataFrame, ranges: int) -> DataFrame:
    """The model of the texts: for each key range a row with its words and their
    counts, and a row with the filter of its pairs.

    Tasks send sorted blocks of keys with counts to the range they fall in."""

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list[np.ndarray]] = {False: [], True: []}

        def blocks() -> pa.RecordBatch:
            rows = []
            for pair, parts in held.items():
                keys, counts = np.unique(np.concatenate(parts), return_counts=True)
                rows += [(k, pair, ta.squeeze_keys(keys[a:b]), squeeze(counts[a:b])) for k, a, b in by_range(keys, ranges)]
                parts.clear()
            kinds = (pa.int32(), pa.bool_(), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), kinds)], names=["range", "pair", "keys", "counts"])

        size = 0
        for batch in batches:
            for part in ta.text_chunks(batch):
                words, first = tokens(part)
                held[False].append(words), held[True].append(pairs(words, first)[0])
                size += len(words)
                if size >= HELD:
                    yield blocks()
                    size = 0
        if size:
            yield blocks()

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by range and kind; one range's keys are held at a time."""
        now, held = None, []

        def total() -> pa.RecordBatch:
            keys, counts = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order]
            begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            keys, counts = keys[begin], np.add.reduceat(counts, begin)
            if now[1]:
                own = LogCountFilter.of(keys, counts)
                packed = own.bits.tobytes(), None
            else:
                packed = ta.squeeze_keys(keys), squeeze(counts)
            row = {"range": now[0], "pair": now[1], "total": int(counts.sum()), "distinct": len(keys), "keys": packed[0], "counts": packed[1]}
            return pa.RecordBatch.from_pylist([row], MODEL)

        for batch in batches:
            for kind in zip(*(c.to_pylist() for c in batch.columns)):
                if kind[:2] != now:
                    if held:
                        yield total()
                    now, held = kind[:2], []
                held.append((ta.expand_keys(kind[2]), expand(kind[3])))
        if held:
            yield total()

    blocks = docs.select("text").mapInArrow(collect, "range int, pair boolean, keys binary, counts binary")
    return written(blocks.repartition("range").sortWithinPartitions("range", "pair").mapInArrow(add, MODEL_SCHEMA), "ngram_model")


class LogCountFilter:
    """Bloom filter of items with their level: 1 + the floor of the base-2 logarithm
    of their count."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> LogCountFilter:
        """A filter with room for all these items."""
        levels = 1 + np.log2(counts).astype(np.int64)
        own = cls(np.zeros(int(levels.sum()) * BITS_PER_ITEM // 8 + 8, np.uint8))
        for level in range(1, int(levels.max(initial=0)) + 1):
            at = own.places(keys[levels >= level], level).ravel()
            np.bitwise_or.at(own.bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
        return own

    def places(self, keys: np.ndarray, level: int) -> np.ndarray:
        """Bits of each item at a level."""
        h = ta.mix(keys + np.uint64(level) * np.uint64(0xD6E8FEB86659FD93))
        step = (h >> np.uint64(32)) | np.uint64(1)
        return (h[None] + np.arange(PROBES, dtype=np.uint64)[:, None] * step) % np.uint64(len(self.bits) * 8)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level of each item; 0 if it was not added (or, rarely, too much)."""
        out, left, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 1
        while len(left):
            at = self.places(keys[left], level)
            hit = self._set(at[0])  # most items that are not there fail at once
            left = left[hit]
            left = left[self._set(at[1:, hit]).all(0)]
            out[left] = level
            level += 1
        return out

    def _set(self, at: np.ndarray) -> np.ndarray:
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1) > 0


def look_up(asked: DataFrame, model: DataFrame) -> DataFrame:
    """Counts of the words and levels of the pairs that groups of texts ask for, in
    the order of their keys; 0 for those the model has not seen."""

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by range and kind, the model's own (group -1) first."""
        now, known = None, None
        for batch in batches:
            rows = []
            for k, pair, group, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if (k, pair) != now:
                    now, known = (k, pair), None
                if group < 0:
                    known = LogCountFilter(np.frombuffer(keys, np.uint8)) if pair else (ta.expand_keys(keys), expand(counts))
                    continue
                keys = ta.expand_keys(keys)
                if known is None:
                    found = np.zeros(len(keys), np.int64)
                elif pair:
                    found = known.levels(keys)
                else:
                    at = np.minimum(np.searchsorted(known[0], keys), len(known[0]) - 1)
                    found = np.where(known[0][at] == keys, known[1][at], 0)
                rows.append((group, k, pair, squeeze(found)))
            if rows:
                kinds = (pa.int32(), pa.int32(), pa.bool_(), pa.binary())
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), kinds)], names=["group", "range", "pair", "found"])

    own = model.select("range", "pair", F.lit(-1).alias("group"), "keys", "counts")
    rows = own.unionByName(asked.withColumn("counts", F.lit(None).cast("binary")))
    return rows.repartition("range").sortWithinPartitions("range", "pair", "group").mapInArrow(answer, "group int, range int, pair boolean, found binary")


def group_items(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts of a group, each text's first token, and the pairs with
    the place of each second token."""
    held, size = [], 0
    for batch in texts.to_batches():
        for part in ta.text_chunks(batch):
            words, first = tokens(part)
            keys, second = pairs(words, first)
            held.append((words, first[:-1] + size, keys, second + size))
            size += len(words)
    return tuple(np.concatenate(x) for x in zip(*held))


def score_documents(docs: DataFrame, training: DataFrame, filter_bytes: int = 1 << 25, share: float = 0.2) -> DataFrame:
    """Score every document with a model of the ``training`` texts.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability from word counts
    alone) and ``score`` (the model's, in which pairs weigh ``share``).  The filter
    has as many ranges as it takes to keep each within about ``filter_bytes``.
    A null text is empty: its end is scored.  Repeated rows are each returned."""
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    most = training.agg(size / 2 + 2 * F.count(F.lit(1))).first()[0]  # tokens; no pair has more levels than places
    ranges = max(least, math.ceil(most * BITS_PER_ITEM / 8 / filter_bytes))
    groups = max(least, math.ceil(docs.agg(size).first()[0] / GROUP_BYTES))
    model = train(training, ranges)
    total, distinct = model.where("NOT pair").agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    def ask(texts: pa.Table) -> pa.Table:
        words, _, keys, _ = group_items(texts)
        group = texts.column("group")[0].as_py()
        rows = []
        for pair, items in ((False, np.unique(words)), (True, np.unique(keys))):
            rows += [(k, pair, group, ta.squeeze_keys(items[a:b])) for k, a, b in by_range(items, ranges)]
        kinds = (pa.int32(), pa.bool_(), pa.int32(), pa.binary())
        return pa.Table.from_arrays([*map(pa.array, zip(*rows), kinds)], names=["range", "pair", "group", "keys"])

    def measure(texts: pa.Table, answers: pa.Table) -> pa.Table:
        """Answers follow the order of a group's distinct keys, whichever way its texts lie."""
        words, first, keys, second = group_items(texts)
        found = {False: [], True: []}
        for row in answers.sort_by("range").select(["pair", "found"]).to_pylist():
            found[row["pair"]].append(expand(row["found"]))
        count = np.concatenate(found[False])[np.unique(words, return_inverse=True)[1]]
        chance = (count + 0.5) / (total + 0.5 * (distinct + 1))
        gain = np.zeros(len(words))
        if len(keys):
            level = np.concatenate(found[True])[np.unique(keys, return_inverse=True)[1]]
            before, after = count[second - 1], count[second]
            # A pair is no more frequent than its words, whatever the filter says.
            both = np.where(level > 0, np.minimum(2.0 ** (level - 1), np.minimum(before, after)), 0)
            gain[second] = np.log10(1 - share + share * both / np.maximum(before, 1) / chance[second])
        base = np.log10(chance)
        add = lambda values: pa.array(np.add.reduceat(values, first))
        columns = [
            texts.column("doc_id"),
            pa.array(np.diff(np.append(first, len(words)))),
            add((count > 0).astype(np.int64)),
            pa.array(np.full(len(first), total)),
            add(base),
            add(base + gain),
        ]
        return pa.Table.from_arrays(columns, names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("int").alias("group"), "doc_id", "text")
    asked = texts.groupBy("group").applyInArrow(ask, "range int, pair boolean, group int, keys binary")
    answers = look_up(asked, model)
    schema = f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(measure, schema)
