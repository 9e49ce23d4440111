"""Find every window of a document that also starts anywhere else in the corpus.

A window is a fixed number of consecutive units (words or bytes).  Looking at all
windows would move the corpus many times over, so work is done in three steps,
each exact for the next:

1. Every window picks an anchor in itself by a rule that sees only the window's
   content; equal windows pick the same one.  Neighbouring windows mostly share
   their anchor and form a segment: one row for a dozen or more windows.
2. Segments whose anchor occurs once cannot repeat.  Segments equal to another
   in full repeat in every window.
3. Only for the rest, one of each kind, single windows are hashed and counted.

Counts are combined before they are shuffled and matched by joins, so an anchor
that a third of all documents share is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import text_arrays as ta
from shelfwise.llm.rows import written

PLACE = np.uint64((1 << 28) - 1)
SPAN = 1024  # a span is start * SPAN + windows; no segment has that many windows

#: Units of texts: a 64-bit value for each unit, and each text's first unit.
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
#: Ranks for choosing anchors: one number per position, from units and firsts.
Ranks = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return values if size == width else np.minimum(values[: len(values) - width + size], values[width - size :])


def segments(units: np.ndarray, first: np.ndarray, width: int, reach: int, ranks: Ranks | None = None) -> tuple[np.ndarray, ...]:
    """Segments of windows that share an anchor: (anchor, whole, owner, span).

    ``anchor`` hashes the ``reach`` units at the anchor, ``whole`` all units that
    the segment's windows cover."""
    counts = np.diff(first)
    starts = ta.expand(first[:-1], np.maximum(counts - width + 1, 0))
    if not len(starts):
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    prefix = ta.prefix_sums(units)
    places = np.arange(len(units) - reach + 1)
    grams = ta.run_hashes(prefix, places, places + reach)
    order = grams if ranks is None else ranks(units, first, grams)
    chosen = sliding_minimum((order & ~PLACE) | places.astype(np.uint64), width - reach + 1)[starts] & PLACE
    begin = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    number = np.diff(np.append(begin, len(starts)))
    at = starts[begin]
    owner = np.searchsorted(first, at, "right") - 1
    return grams[chosen[begin].astype(np.int64)], ta.run_hashes(prefix, at, at + number + (width - 1)), owner, (at - first[owner]) * SPAN + number


def pack(texts: pa.Array) -> pa.Array:
    """Compressed bodies of texts, since they are shuffled to meet their spans."""
    tool = zstandard.ZstdCompressor(level=3)
    return pa.array([None if t is None else tool.compress(t.as_buffer()) if t.as_buffer() is not None else None for t in texts], pa.binary())


def unpack(bodies: pa.Array) -> pa.Array:
    tool = zstandard.ZstdDecompressor()
    return pa.array([b"" if b is None else tool.decompress(b) for b in bodies.to_pylist()], pa.large_binary())


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` replaced by ``_body`` (compressed), and ``_key``, which
    only equal texts of equal ids share."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("_body")
            yield batch.set_column(at, pa.field("_body", pa.binary()), pack(batch.column("_body")))

    rows = docs.select(*[c for c in docs.columns if c != "text"], F.xxhash64("doc_id", "text").alias("_key"), F.encode("text", "UTF-8").alias("_body"))
    return rows.mapInArrow(run, rows.schema)


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def owned_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All spans of a batch and the row that each belongs to."""
    return np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy()), spans.flatten().to_numpy()


@dataclass(frozen=True)
class Windows:
    """What repeats are looked for.  ``units`` splits texts, a window is ``width``
    units, anchors are chosen by ``ranks`` (none: by hash) of ``reach`` units.  With
    ``keep_first``, a window repeats only if an equal one starts earlier, by
    document id and then by place."""

    units: Units
    width: int
    reach: int
    ranks: Ranks | None = None
    keep_first: bool = False
    chunk: int = ta.CHUNK_BYTES


PLACED = ["_id", "_key", "span"]


def _id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def segment_rows(docs: DataFrame, what: Windows) -> DataFrame:
    """One row (anchor, whole, _id, _key, span) per segment of every document."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.text_chunks(batch, limit=what.chunk):
                anchor, whole, owner, span = segments(*what.units(*ta.utf8(part.column("text"))), what.width, what.reach, what.ranks)
                own = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [signed(anchor), signed(whole), part.column("_id").take(own), part.column("_key").take(own), signed(span)],
                    names=["anchor", "whole", *PLACED],
                )

    texts = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("doc_id", "text").alias("_key"), "text")
    return texts.mapInArrow(find, f"anchor long, whole long, _id {_id_type(docs)}, _key long, span long")


def count_windows(doubtful: DataFrame, bodies: DataFrame, what: Windows) -> DataFrame:
    """The repeated ones among the single windows of ``doubtful`` segments, by
    counting window hashes over all of them."""

    def single(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.set_column(batch.schema.get_field_index("_body"), "text", unpack(batch.column("_body")))
            for part in ta.text_chunks(batch, limit=what.chunk):
                values, first = what.units(*ta.utf8(part.column("text")))
                own, span = owned_spans(part.column("_spans"))
                number = span % SPAN
                start = ta.expand(span // SPAN + first[own], number)
                own = np.repeat(own, number)
                window = ta.run_hashes(ta.prefix_sums(values), start, start + what.width)
                yield pa.RecordBatch.from_arrays(
                    [signed(window), part.column("_id").take(pa.array(own)), part.column("_key").take(pa.array(own)), signed((start - first[own]) * SPAN + 1)],
                    names=["window", *PLACED],
                )

    segments_of = doubtful.groupBy("_key").agg(F.collect_set("span").alias("_spans"))
    texts = bodies.select(F.col("doc_id").alias("_id"), "_key", "_body").join(segments_of, "_key")
    windows = written(texts.mapInArrow(single, f"window long, _id {_id_type(bodies)}, _key long, span long"), "single_windows")
    kinds = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*PLACED)).alias("one")).where("n > 1")
    return _others(windows.join(kinds, "window"), what)


def _others(rows: DataFrame, what: Windows) -> DataFrame:
    """Rows of things that occur again: all, or all but the first."""
    return (rows.where(F.struct(*PLACED) != F.col("one")) if what.keep_first else rows).select("_key", "span")


Settle = Callable[[DataFrame, DataFrame, Windows], DataFrame]


def repeated_spans(docs: DataFrame, bodies: DataFrame, what: Windows, settle: Settle = count_windows) -> DataFrame:
    """Spans of repeated windows: one row per document that has any, with
    ``_key`` and ``_spans``, an array of start * SPAN + number of windows.

    ``settle`` gets one segment of each kind that shares its anchor with other
    kinds (anchor, _id, _key, span) and returns the repeated windows among them."""
    every = segment_rows(docs, what)
    shared = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("whole") != F.max("whole")).alias("mixed")).where("n > 1")
    some = written(every.join(shared.select("anchor", "mixed"), "anchor"), "shared_segments")
    kinds = some.groupBy("anchor", "whole", "mixed").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*PLACED)).alias("one"))
    equal = _others(some.join(kinds.where("n > 1").select("anchor", "whole", "one"), ["anchor", "whole"]), what)
    single = settle(kinds.where("mixed").select("anchor", "one.*"), bodies, what)
    return equal.union(single).groupBy("_key").agg(F.collect_set("span").alias("_spans"))


def covered(spans: list[int] | None, length: int, width: int) -> np.ndarray:
    """Which of a text's units its repeated windows cover."""
    edges = np.zeros(length + 1, np.int64)
    if spans:
        span = np.array(spans)
        np.add.at(edges, span // SPAN, 1)
        np.add.at(edges, span // SPAN + span % SPAN + (width - 1), -1)
    return np.cumsum(edges)[:-1] > 0


def with_spans(docs: DataFrame, what: Windows, settle: Settle = count_windows) -> DataFrame:
    """``docs`` as ``packed`` gives them, each with its ``_spans`` (null: none)."""
    bodies = packed(docs)
    return bodies.join(repeated_spans(docs, bodies, what, settle), "_key", "left")
