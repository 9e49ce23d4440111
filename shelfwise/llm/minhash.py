"""Document fingerprints by one-permutation MinHash.

Each shingle is hashed once; the high bits choose a bin and the bin keeps its
smallest hash.  Empty bins are filled by optimal densification: a bin tries other
bins in an order drawn for it alone until it finds one with shingles, so equal
sets fill alike and every filled bin is an independent guess.  Only the low bits
of each bin are stored, packed.  Unrelated bins agree by chance once in
2**BITS; likeness is corrected for that.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import repeats
from shelfwise.llm import text_arrays as ta

BINS = 256
BITS = 4
SHINGLE = 5
GROUP_BYTES = 8 << 20


def bin_minima(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Smallest hash per text and bin; the largest number marks an empty bin."""
    out = np.full((len(first) - 1) * BINS, np.iinfo(np.uint64).max, np.uint64)
    place = ta.owners(first) * BINS + (hashes >> np.uint64(56)).astype(np.int64) * BINS // 256
    np.minimum.at(out, place, hashes & np.uint64(2**56 - 1))
    return out.reshape(-1, BINS)


def densify(minima: np.ndarray) -> np.ndarray:
    """Fill empty bins in place of rows with at least one full bin."""
    empty = minima == np.iinfo(np.uint64).max
    row, column = np.nonzero(empty & ~empty.all(1, keepdims=True))
    turn = 0
    while len(row):
        turn += 1
        source = (ta.mix(column.astype(np.uint64) * np.uint64(1 << 32) + np.uint64(turn)) % np.uint64(BINS)).astype(np.int64)
        full = ~empty[row, source]
        minima[row[full], column[full]] = minima[row[full], source[full]]
        row, column = row[~full], column[~full]
    return minima


def fingerprints(texts: pa.Array) -> np.ndarray:
    """Packed low bits, one row of BINS * BITS / 8 bytes per text, and a last byte
    that is 0 for a text without words."""
    data, bounds = ta.utf8(texts)
    starts, ends, first = ta.words(data, bounds)
    hashes, first = ta.shingles(ta.word_hashes(data, starts, ends, lower=True), first, SHINGLE)
    turned = densify(bin_minima(hashes, first)) + np.arange(BINS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)  # bins of one hash agree apart
    low = (ta.mix(turned) & np.uint64(2**BITS - 1)).astype(np.uint8)
    some = (np.diff(first) > 0).astype(np.uint8)[:, None]
    return np.concatenate([(low[:, ::2] << 4 | low[:, 1::2]) * some, some], 1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the texts behind two rows of fingerprints.
    Texts without words are like each other and unlike all others."""
    differ = a[:, :-1] ^ b[:, :-1]
    equal = ((differ >> 4 == 0).sum(1) + (differ & 15 == 0).sum(1)) / BINS
    chance = 2.0**-BITS
    found = np.clip((equal - chance) / (1 - chance), 0, 1)
    return np.where(a[:, -1] & b[:, -1], found, (a[:, -1] == b[:, -1]).astype(float))


def _text(row: np.ndarray) -> str:
    return base64.b64encode(row.tobytes()).decode() if row[-1] else ""


def _with_successors(docs: DataFrame) -> DataFrame:
    """Rows (range, tail, _id, _body) in an order where each document is followed by
    the one with the next smaller id, whatever partition it is in; null ids come last.

    Ids are cut into ranges of about GROUP_BYTES of text.  The first document of a
    range is also copied to the end of the range before, as ``tail``."""
    size = docs.agg(F.sum(F.octet_length("text")), F.max("doc_id")).first()
    groups = int((size[0] or 0) // GROUP_BYTES) + 1
    cuts = docs.agg(F.percentile_approx("doc_id", [k / groups for k in range(1, groups)] or [0.5], 10 * groups + 100)).first()[0] or []
    top = size[1]
    cuts = np.array(sorted({c for c in cuts if c != top} if groups > 1 else set()), np.int64)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("_id").to_pylist()
            groups, rows, tails = [], [], []
            for row, i in enumerate(ids):
                group = 0 if i is None else int(np.searchsorted(cuts, i))
                groups.append(group), rows.append(row), tails.append(False)
                if i is not None and group < len(cuts) and i == cuts[group]:
                    groups.append(group + 1), rows.append(row), tails.append(True)
                if i == top:  # follows the last document
                    groups.append(0), rows.append(row), tails.append(True)
            bodies = repeats.pack(batch.column("_body"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(groups, pa.int32()), pa.array(tails), *[c.take(pa.array(rows, pa.int64())) for c in (batch.column("_id"), bodies)]],
                names=["range", "tail", "_id", "_body"],
            )

    rows = docs.select(F.col("doc_id").alias("_id"), F.encode("text", "UTF-8").alias("_body"))
    rows = rows.mapInArrow(deal, "range int, tail boolean, _id long, _body binary").repartition("range")
    return rows.sortWithinPartitions("range", "tail", F.desc_nulls_last("_id"), F.xxhash64("_body"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy of it, whose last third is the
    beginning of the next document (by descending id; the first follows the last).

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  A null text counts as
    empty; a text without words has an empty fingerprint.  Repeated ids follow each
    other in an order that their texts settle."""

    def compare(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = repeats.unpack(part.column("_body")).cast(pa.large_string()).to_pylist()
        edited = [t[: len(t) - len(t) // 3] + after[: len(t) // 3] for t, after in zip(texts, texts[1:])]
        own, other = fingerprints(pa.array(texts)), fingerprints(pa.array(edited, pa.string()))
        own, after = own[:-1], own[1:]
        rows = np.flatnonzero(~part.column("tail").to_numpy(zero_copy_only=False)[:-1])
        take = lambda values: [values[r] for r in rows]
        return pa.RecordBatch.from_arrays(
            [
                part.column("_id").take(pa.array(rows)),
                pa.array([len(t) for t in take(texts)], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in take(edited)], pa.string()),
                pa.array(map(_text, own[rows]), pa.string()),
                pa.array(map(_text, other[rows]), pa.string()),
                pa.array(likeness(own, other)[rows]),
                pa.array(likeness(own, after)[rows]),
            ],
            names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for part in ta.text_chunks(batch, "_body", ta.CHUNK_BYTES // 2):
                joined = part if last is None else pa.Table.from_batches([last, part]).combine_chunks().to_batches()[0]
                if joined.num_rows > 1:
                    yield compare(joined)
                last = joined.slice(joined.num_rows - 1)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _with_successors(docs).mapInArrow(run, schema)
