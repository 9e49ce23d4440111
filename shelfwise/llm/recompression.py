"""Remove long repeated word passages, anchored by recompression.

Recompression shortens a text in rounds.  A run of one token gets a name, then
certain neighbouring pairs get one; a pair's sides are drawn from the tokens'
names, so the choice is local.  Names are hashes of what they stand for, which
makes them global: every task gives the same run or pair the same name without
a shared dictionary.  Equal passages therefore get equal symbols inside, except
near their edges.

Here each symbol also knows its context: the words that settle it.  The windows
of a document are anchored where high-level symbols start whose context they
contain, or at a word run chosen by hash if there are none.  Symbols only choose
these places.  Repeats are found by hashes of the words at the anchors, and settled
by hashes of all words of a window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.llm import repeats
from shelfwise.llm import text_arrays as ta
from shelfwise.llm.rows import wider

ROUNDS = 3
FAR = 1 << 40  # context of a symbol that the end of its text helped to form
TOP = np.uint64(1 << 63)


def symbols(words: np.ndarray, first: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the symbols left after ``rounds``, and the context ``[low, high)``
    that settles each; contexts that reach past a text are over FAR long."""
    name, text = words.copy(), ta.owners(first)
    low, high = np.arange(len(words)), np.arange(1, len(words) + 1)

    def beside() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where neighbours are of one text, and the contexts that take in the
        symbol before and the one after."""
        same = text[1:] == text[:-1]
        return same, np.concatenate([[-FAR], np.where(same, low[:-1], -FAR)]), np.concatenate([np.where(same, high[1:], 2 * FAR), [2 * FAR]])

    for step in range(rounds):
        if len(name) < 2:
            break
        same, before, after = beside()
        begin = np.flatnonzero(np.concatenate([[True], (name[1:] != name[:-1]) | ~same]))
        end = np.append(begin[1:], len(name))
        length = (end - begin).astype(np.uint64)
        name = np.where(length > 1, ta.mix(name[begin] + length * np.uint64(0xD6E8FEB86659FD93)), name[begin])
        text, low, high = text[begin], before[begin], after[end - 1]
        if len(name) < 2:
            break
        same, before, after = beside()
        right = (ta.mix(name + np.uint64(step + 1)) & np.uint64(1)).astype(bool)
        joined = ~right[:-1] & right[1:] & same
        pair = np.append(joined, False)
        second = np.concatenate([[False], joined])
        following = np.append(name[1:], np.uint64(0))
        name = np.where(pair, ta.mix(name * np.uint64(0xA0761D6478BD642F) + following), name)
        low, high = np.where(right, before, low), np.where(right, high, after)
        name, text, low, high = (x[~second] for x in (name, text, low, high))
    return name, low, high


def symbol_ranks(words: np.ndarray, first: np.ndarray, grams: np.ndarray, reach: int) -> np.ndarray:
    """Anchor ranks: positions where a settled symbol's context starts go first."""
    name, low, high = symbols(words, first)
    settled = (high - low <= reach) & (low < len(grams)) & (low >= 0)
    ranks = grams | TOP
    np.minimum.at(ranks, low[settled], ta.mix(name[settled]) >> np.uint64(1))
    return ranks


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = ta.words(data, bounds)
    return ta.word_hashes(data, starts, ends), first


def remove_repeated_passages(docs: DataFrame, window: int = 35, keep_first: bool = False) -> DataFrame:
    """Remove each word covered by a run of ``window`` words that also starts
    anywhere else, in the same document or another.  All copies go, or with
    ``keep_first`` all but the first.

    Returns ``docs`` with ``text`` cut to the kept words, joined by one space, and
    ``n_words``, ``n_removed`` and ``kept_sha256`` (replacing columns of these
    names).  Texts from which nothing goes are left as they are.  A null text
    stays null and has no words; repeated rows are copies of each other."""
    reach = max(1, window // 2)
    docs = docs.drop("n_words", "n_removed", "kept_sha256")
    ranks = lambda words, first, grams: symbol_ranks(words, first, grams, reach)
    rows = repeats.with_spans(docs, repeats.Windows(_words, window, reach, ranks, keep_first))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies, columns = repeats.unpack(batch.column("_body")), []
            for body, missing, spans in zip(bodies.to_pylist(), batch.column("_body").is_null().to_pylist(), batch.column("_spans").to_pylist()):
                words = body.translate(_BLANKS).split(b" ") if body else []
                words = [w for w in words if w]
                gone = repeats.covered(spans, len(words), window)
                kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if spans else b" ".join(words)
                columns.append((None if missing else kept if spans else body, len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
            text, *rest = zip(*columns) if columns else ((), (), (), ())
            plain = [batch.column(c) for c in others]
            yield pa.RecordBatch.from_arrays(
                [*plain, pa.array(text, pa.binary()).cast(pa.string()), pa.array(rest[0], pa.int64()), pa.array(rest[1], pa.int64()), pa.array(rest[2], pa.string())],
                names=[*others, "text", "n_words", "n_removed", "kept_sha256"],
            )

    others = [c for c in docs.columns if c != "text"]
    schema = wider(docs.select(*others).schema, text="string", n_words="long", n_removed="long", kept_sha256="string")
    return rows.select(*others, "_body", "_spans").mapInArrow(cut, schema).select(*docs.columns, "n_words", "n_removed", "kept_sha256")


_BLANKS = bytes(32 if ta.IS_SPACE[i] else i for i in range(256))
