"""Remove long repeated byte strings, found by longest-previous-factor arrays.

With the suffixes of a text in order, the longest string at a place that also
starts earlier is shared with one of two suffixes: the nearest before and after
it in that order that start earlier in the text.  Likewise for later places.

The corpus is far too large for one suffix array, and need not have one: strings
of the length looked for are first brought together by the anchors they contain
(``repeats``).  Tasks then order the suffixes of a few megabytes of candidate
segments each.  Suffixes are ordered by as many bytes as a match must have, so
two neighbours match exactly when they rank the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import repeats
from shelfwise.llm import text_arrays as ta
from shelfwise.llm.rows import wider

BATCH_BYTES = 1 << 20
MOST_KINDS = 2000  # segments of one anchor that a task takes; 2000 of them are under 2 MB


def suffix_ranks(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Rank of the suffix at each start by its first ``depth`` bytes (16 or more);
    equal ranks mean equal bytes.  All starts must have that many bytes.

    Ranks by 8 bytes are combined to ranks by 16, 32 and so on."""
    size = 8
    words = np.zeros(len(data), np.uint64)
    for k in range(size):
        words[: len(data) - k] |= data[k:].astype(np.uint64) << np.uint64(56 - 8 * k)
    ranks = np.unique(words, return_inverse=True)[1].astype(np.uint64)
    while size * 2 < depth:
        ahead = np.zeros_like(ranks)
        ahead[:-size] = ranks[size:]
        ranks = np.unique(ranks << np.uint64(32) | ahead, return_inverse=True)[1].astype(np.uint64)
        size *= 2
    return np.unique(ranks[starts] << np.uint64(32) | ranks[starts + depth - size], return_inverse=True)[1]


def nearest_smaller(places: np.ndarray) -> np.ndarray:
    """For each item the index of the nearest item before it with a smaller
    value (-1: none), by following the answers of larger neighbours."""
    near = np.arange(-1, len(places) - 1)
    open_ = np.flatnonzero(near >= 0)
    while len(open_):
        open_ = open_[places[near[open_]] > places[open_]]
        near[open_] = near[near[open_]]
        open_ = open_[near[open_] >= 0]
    return near


def matches(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes in order of place: which match an earlier one, which a later."""
    order = np.argsort(ranks, kind="stable")
    ranked, found = ranks[order], []
    for places in (order, -order):
        hit = np.zeros(len(order), bool)
        for near, turn in ((nearest_smaller(places), slice(None)), (nearest_smaller(places[::-1]), slice(None, None, -1))):
            own = ranked[turn]
            hit[turn] |= (near >= 0) & (own[near] == own)
        back = np.empty_like(hit)
        back[order] = hit
        found.append(back)
    return found[0], found[1]


def longest_factors(doubtful: DataFrame, bodies: DataFrame, what: repeats.Windows) -> DataFrame:
    """The repeated windows of ``doubtful`` segments by suffix order.

    A task holds all segments of an anchor.  The few anchors with more than
    MOST_KINDS kinds of segments, whose strings are too many for one task, are
    left to counting over all tasks, with the same result."""
    heavy = doubtful.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MOST_KINDS).select("anchor")
    light = doubtful.join(heavy, "anchor", "left_anti")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.text_chunks(batch.set_column(0, "text", repeats.unpack(batch.column(0)))):
                data, first = ta.utf8(part.column("text"))
                own, span = repeats.owned_spans(part.column("_spans"))
                start = span // repeats.SPAN + first[own]
                raw, length = data.tobytes(), span % repeats.SPAN + what.width - 1
                pieces = [raw[a : a + n] for a, n in zip(start.tolist(), length.tolist())]
                columns = [part.column("_anchors").flatten(), *[part.column(c).take(pa.array(own)) for c in ("_id", "_key")], pa.array(span), pa.array(pieces, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", *repeats.PLACED, "piece"])

    def order(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        places = pc.sort_indices(table, [(c, "ascending") for c in repeats.PLACED], null_placement="at_start")
        table = table.take(places).combine_chunks().to_batches()[0]
        data, first = ta.utf8(table.column("piece"))
        span = table.column("span").to_numpy()
        starts = ta.expand(first[:-1], span % repeats.SPAN)
        own = np.repeat(np.arange(len(span)), span % repeats.SPAN)
        earlier, later = matches(suffix_ranks(data, starts, what.width))
        hit = np.flatnonzero(earlier if what.keep_first else earlier | later)
        begin = span[own[hit]] // repeats.SPAN + starts[hit] - first[own[hit]]
        return pa.RecordBatch.from_arrays([table.column("_key").take(pa.array(own[hit])), pa.array(begin * repeats.SPAN + 1)], names=["_key", "span"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor; an anchor's segments stay together."""
        held: list[pa.RecordBatch] = []
        size, last = 0, None
        for batch in batches:
            anchors, (_, first) = batch.column("anchor").to_numpy(), ta.utf8(batch.column("piece"))
            edges = np.flatnonzero(anchors != np.append(last if held else anchors[0] ^ 1, anchors[:-1]))
            at = 0
            for edge in edges.tolist():
                if size + first[edge] - first[at] >= BATCH_BYTES:
                    yield order([*held, batch.slice(at, edge - at)])
                    held, size, at = [], 0, edge
            held.append(batch.slice(at))
            size, last = size + int(first[-1] - first[at]), anchors[-1]
        if held:
            yield order(held)

    kind = bodies.schema["doc_id"].dataType.simpleString()
    spans = light.groupBy("_key").agg(F.collect_set(F.struct("span", "anchor")).alias("_some"))
    texts = bodies.join(spans, "_key").select("_body", F.col("doc_id").alias("_id"), "_key", F.col("_some.span").alias("_spans"), F.col("_some.anchor").alias("_anchors"))
    pieces = texts.mapInArrow(cut, f"anchor long, _id {kind}, _key long, span long, piece binary")
    found = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "_key long, span long")
    return found.union(repeats.count_windows(doubtful.join(heavy, "anchor", "left_semi"), bodies, what))


def remove_repeated_strings(docs: DataFrame, length: int = 400, keep_first: bool = False) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts
    anywhere else, in the same text or another.  All copies go, or with
    ``keep_first`` all but the first.

    Returns ``docs`` with ``text`` replaced by ``kept`` (binary: a cut may fall inside
    a character), and ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``kept_sha256``.  A null text counts as empty; repeated rows are copies of each
    other."""
    others = [c for c in docs.columns if c not in ("text", "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256")]
    what = repeats.Windows(lambda data, bounds: (ta.BYTE_VALUES[data], bounds), length, length * 3 // 4, keep_first=keep_first, chunk=1 << 18)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for body, spans in zip(repeats.unpack(batch.column("_body")).to_pylist(), batch.column("_spans").to_pylist()):
                gone = repeats.covered(spans, len(body), length) if spans else np.zeros(1, bool)
                kept = np.frombuffer(body, np.uint8)[~gone].tobytes() if spans else body
                rows.append((kept, len(body), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string())
            names = [*others, "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], *map(pa.array, zip(*rows), kinds)], names=names)

    rows = repeats.with_spans(docs.select(*others, "text"), what, longest_factors)
    schema = wider(docs.select(*others).schema, kept="binary", n_bytes="long", n_removed="long", n_spans="long", kept_sha256="string")
    return rows.select(*others, "_body", "_spans").mapInArrow(cut, schema)
