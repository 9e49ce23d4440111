"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in one pass; each task sends one vector of
counts per language.  The matrix of log probabilities has a fixed number of
rows and one column per language, so it is broadcast.  Scoring looks up the
n-grams of a batch of texts and adds them up per text in numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import text_arrays as ta
from shelfwise.llm.rows import wider

BUCKETS = 1 << 16
BLOCK = 1 << 12
ORDERS = (1, 2, 3, 4)
CHUNK_BYTES = 1 << 17
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``weights[b, k]``: log probability of bucket ``b`` in ``languages[k]``; the
    last row is 0 and stands for no n-gram.  ``prior``: log share of documents."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray


def _ngrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams, one row per order, and each text's
    first character.  Latin capitals count as small letters."""
    data, bounds = ta.utf8(batch.column("text"))
    chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.uint64)
    first = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
    chars = np.where((chars >= 65) & (chars <= 90) | (chars >= 0xC0) & (chars <= 0xDE), chars + np.uint64(32), chars)
    out, h = np.full((len(ORDERS), len(chars)), BUCKETS, np.int64), np.zeros(len(chars), np.uint64)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(chars))
    for row, order in enumerate(range(1, max(ORDERS) + 1)):
        ahead = chars[order - 1 :]
        h[: len(ahead)] = (h[: len(ahead)] + ahead + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        out[row] = np.where(left >= order, (h >> np.uint64(20)) % np.uint64(BUCKETS), BUCKETS)
    return out, first


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    docs: dict[str, int] = {}
    for batch in batches:
        for part in ta.text_chunks(batch, limit=CHUNK_BYTES):
            grams, first = _ngrams(part)
            names, which = np.unique(np.array(part.column("lang").to_pylist(), object).astype(str), return_inverse=True)
            owner = np.repeat(which, np.diff(first))
            for k, name in enumerate(names):
                own = grams if len(names) == 1 else grams[:, owner == k]
                found = np.bincount(own.ravel(), minlength=BUCKETS + 1)[:BUCKETS]
                counts[name] = counts.get(name, 0) + found
                docs[name] = docs.get(name, 0) + int((which == k).sum())
    for name, found in counts.items():
        blocks = found.reshape(-1, BLOCK)
        yield pa.RecordBatch.from_pydict(
            {
                "lang": pa.array([name] * len(blocks), pa.string()),
                "block": pa.array(range(len(blocks)), pa.int32()),
                "docs": pa.array([docs[name]] * len(blocks), pa.int64()),
                "counts": pa.array([b.astype("<i8").tobytes() for b in blocks], pa.binary()),
            }
        )


def _add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the count vectors of each language and block as they arrive."""
    total: dict[tuple[str, int], tuple[int, np.ndarray]] = {}
    schema = None
    for batch in batches:
        schema = batch.schema
        for lang, block, docs, counts in zip(*(c.to_pylist() for c in batch.columns)):
            n, sums = total.get((lang, block), (0, 0))
            total[lang, block] = n + docs, sums + np.frombuffer(counts, "<i8")
    if total:
        rows = [(lang, block, n, sums.tobytes()) for (lang, block), (n, sums) in total.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def train(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from all rows of (text, lang); rows with a null in either are left out."""
    schema = "lang string, block int, docs long, counts binary"
    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL").mapInArrow(_count, schema)
    found = rows.repartition("lang", "block").mapInArrow(_add, schema).collect()  # BUCKETS numbers per language
    languages = sorted({r.lang for r in found})
    counts, docs = np.zeros((BUCKETS + 1, len(languages))), np.zeros(len(languages))
    for r in found:
        k = languages.index(r.lang)
        counts[r.block * BLOCK : (r.block + 1) * BLOCK, k] = np.frombuffer(r.counts, "<i8")
        docs[k] = r.docs
    weights = np.log(counts + smoothing) - np.log(counts.sum(0) + smoothing * BUCKETS)
    weights[BUCKETS] = 0
    return LanguageModel(languages, weights.astype(np.float32), np.log(docs / max(docs.sum(), 1)))


def score(model: LanguageModel, batch: pa.RecordBatch) -> tuple[list[str], np.ndarray]:
    """Best language of each text and its posterior probability."""
    if not model.languages:
        return [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
    grams, first = _ngrams(batch)
    logs = np.tile(model.prior, (batch.num_rows, 1))
    some = np.flatnonzero(np.diff(first))
    if len(some):
        for row in grams:
            logs[some] += np.add.reduceat(model.weights[row], first[some], axis=0, dtype=np.float64)
    best = logs.argmax(1)
    share = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
    letters = np.array([t is not None and any(map(str.isalpha, t)) for t in batch.column("text").to_pylist()], bool)
    return [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)], np.where(letters, share, 0.0)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to ``docs`` (replacing columns of
    these names).  Texts that are null or have no letter get ``und`` and 0;
    equal scores go to the first language in alphabetical order."""
    docs = docs.drop("lang_pred", "lang_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.text_chunks(batch, limit=CHUNK_BYTES):
                names, scores = score(shared.value, part)
                fields = [*part.schema, pa.field("lang_pred", pa.string()), pa.field("lang_score", pa.float64())]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(scores)], schema=pa.schema(fields))

    return docs.mapInArrow(run, wider(docs.schema, lang_pred="string", lang_score="double"))


def fold(doc_id: Column, folds: int = 5) -> Column:
    """A repeatable fold number from the id's text."""
    return F.pmod(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")), F.lit(folds))


def identify(docs: DataFrame) -> DataFrame:
    """Train on the folds 1 to 4 and predict every document.

    Returns ``doc_id``, ``held_out`` (fold 0), ``lang_pred`` and ``score``."""
    model = train(docs.where(fold(F.col("doc_id")) != 0))
    held_out = F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out")
    rows = predict(docs.select("doc_id", "text"), model)
    return rows.select("doc_id", held_out, "lang_pred", F.col("lang_score").alias("score"))
