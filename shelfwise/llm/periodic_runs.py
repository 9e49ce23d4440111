"""Runs of words that repeat with a period, such as a line said over and over.

A run is a stretch of words in which words ``period`` apart are identical, at least
two periods long, and which no neighbouring word extends.  Every run of a period
contains a block of about half that length that occurs again one period further
on.  So for block lengths 4, 8, 16 and so on:

1. Suffix order gives every block the range of suffixes that start with its words.
2. A wavelet tree over the suffixes answers where such a range has its next
   occurrence after a given word.  Each block asks for those in the window where a
   period of its size class would put its copy.
3. Occurrences close together form an arithmetic progression, which is passed over
   in one step.  Distances from the block to the occurrences are candidate periods.
4. Each candidate is extended both ways as far as the words agree.

Only words of one document are compared.  Documents are worked on where they lie, so
nothing is shuffled; a text takes some 50 times its size in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.llm import text_arrays as ta
from shelfwise.llm.rows import wider

SHORTEST_BLOCK = 4
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


class WaveletTree:
    """The numbers 0 to n - 1 in some order, for questions about ranges of places."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(len(values).bit_length() - 1, -1, -1):
            ones = (values >> bit) & 1
            rank = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, rank, len(values) - int(rank[-1])))
            values = np.concatenate([values[ones == 0], values[ones == 1]])

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many numbers at places ``[low, high)`` are smaller than ``limit``."""
        found = np.zeros(len(low), np.int64)
        for bit, rank, zeros in self.levels:
            one, low1, high1 = (limit >> bit) & 1 == 1, rank[low], rank[high]
            found += np.where(one, high - high1 - low + low1, 0)
            low, high = np.where(one, zeros + low1, low - low1), np.where(one, zeros + high1, high - high1)
        return found

    def smallest(self, low: np.ndarray, high: np.ndarray, number: np.ndarray) -> np.ndarray:
        """The number at places ``[low, high)`` that ``number`` others there are smaller than."""
        value = np.zeros(len(low), np.int64)
        for bit, rank, zeros in self.levels:
            low1, high1 = rank[low], rank[high]
            left = high - high1 - low + low1
            one = number >= left
            number, value = np.where(one, number - left, number), value | (one.astype(np.int64) << bit)
            low, high = np.where(one, zeros + low1, low - low1), np.where(one, zeros + high1, high - high1)
        return value

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest number of at least ``least`` at places ``[low, high)``, or n."""
        passed = self.below(low, high, least)
        some = passed < high - low
        out = np.full(len(low), len(self.levels[0][1]) - 1)
        out[some] = self.smallest(low[some], high[some], passed[some])
        return out


class Agreement:
    """How far the symbols after, or before, two places agree."""

    def __init__(self, symbols: np.ndarray, longest: int):
        self.prefix, self.steps = ta.prefix_sums(symbols), [1 << k for k in range(longest.bit_length(), -1, -1)]
        self.powers, self.end = ta.powers(len(symbols) + 1)[0], len(symbols)

    def _far(self, left: np.ndarray, right: np.ndarray, room: np.ndarray, way: int) -> np.ndarray:
        scale, length = self.powers[right - left], np.zeros(len(left), np.int64)
        at_left, at_right = self.prefix[left], self.prefix[right]
        for step in self.steps:
            more = np.minimum(length + step, room)
            same = (self.prefix[left + way * more] - at_left) * scale == self.prefix[right + way * more] - at_right
            length = np.where(same, more, length)
        return length

    def after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._far(left, right, self.end - right, 1)

    def before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._far(left, right, left, -1)


def repeated_blocks(symbols: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix order of the places whose first four symbols occur again, and blocks.

    Returns the places in ascending order, the suffix order (as indexes of places),
    and one column (place, first and last of its range in suffix order, length) for
    each block that occurs again.  Blocks of a length start at multiples of half of it."""
    total, size = len(symbols), SHORTEST_BLOCK
    starts = np.arange(total - size + 1)
    grams = ta.run_hashes(ta.prefix_sums(symbols), starts, starts + size)
    order = np.argsort(grams)
    edge = np.concatenate([[True], grams[order][1:] != grams[order][:-1], [True]])
    again = ~(edge[:-1] & edge[1:])
    tied, opens = order[again], edge[:-1][again]
    slots = np.arange(len(tied))
    suffixes, rank = tied.copy(), np.arange(total) + total  # places without a copy each have a rank of their own
    blocks = []
    while len(tied):
        begin = np.flatnonzero(opens)
        length = np.diff(np.append(begin, len(tied)))
        group, number = np.repeat(slots[begin], length), np.repeat(length, length)
        rank[tied] = group
        chosen = tied % (size // 2) == 0
        blocks.append(np.stack([tied, group, group + number, np.full(len(tied), size)])[:, chosen])
        if size > longest:
            break
        following = np.where(tied + size < total, rank[np.minimum(tied + size, total - 1)], -1 - tied)
        order = np.lexsort((following, group))
        tied, following = tied[order], following[order]
        suffixes[slots] = tied
        edge = np.concatenate([[True], (group[1:] != group[:-1]) | (following[1:] != following[:-1]), [True]])
        rank[tied] = slots[np.maximum.accumulate(np.where(edge[:-1], np.arange(len(tied)), 0))]
        again = ~(edge[:-1] & edge[1:])
        tied, slots, opens, size = tied[again], slots[again], edge[:-1][again], size * 2
    places = np.sort(suffixes)
    return places, np.searchsorted(places, suffixes), np.concatenate(blocks, axis=1) if blocks else np.zeros((4, 0), np.int64)


def candidate_periods(places: np.ndarray, suffixes: np.ndarray, blocks: np.ndarray, agree: Agreement) -> tuple[np.ndarray, np.ndarray]:
    """Places of blocks and the distances at which they occur again, as far as these
    can be periods of the block's size class."""
    tree, ends = WaveletTree(suffixes), np.append(places, np.iinfo(np.int64).max // 4)
    block, low, high, size = blocks
    nearest, farthest = np.where(size == SHORTEST_BLOCK, 1, size * 3 // 2 - 1), size * 3 - 2
    found, at = [], block
    while len(block):
        place = ends[tree.successor(low, high, np.searchsorted(places, at))]
        on = place <= block + farthest
        block, low, high, size, nearest, farthest, place = (x[on] for x in (block, low, high, size, nearest, farthest, place))
        step = ends[tree.successor(low, high, np.searchsorted(places, place + 1))] - place
        last, close = place.copy(), step <= size // 2
        reach = agree.after(place[close], place[close] + step[close]) + step[close]
        last[close] += (reach - size[close]) // step[close] * step[close]
        step = np.where(close, step, 1)
        # Within a progression that the block itself is part of, only the step can be a smallest period.
        own = place == block
        first, until = np.where(own, block + step, place), np.minimum(np.where(own, np.where(close, block + step, block), last), block + farthest)
        first += np.maximum(0, -(-(block + nearest - first) // step)) * step
        number = np.maximum(0, (until - first) // step + 1)
        owner = np.repeat(np.arange(len(block)), number)
        found.append((block[owner], first[owner] + (ta.expand(np.zeros(len(number), np.int64), number) * step[owner]) - block[owner]))
        at = last + 1
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def find_runs(symbols: np.ndarray, longest: int, least: int) -> np.ndarray:
    """All runs of at least ``least`` symbols as rows (start, end, period), sorted by
    start and period.  ``longest`` bounds the length of a run."""
    if longest < least:
        return np.zeros((0, 3), np.int64)
    places, suffixes, blocks = repeated_blocks(symbols, longest)
    if not len(places):
        return np.zeros((0, 3), np.int64)
    agree = Agreement(symbols, longest)
    place, period = candidate_periods(places, suffixes, blocks, agree)
    start = place - agree.before(place, place + period)
    end = place + period + agree.after(place, place + period)
    long = end - start >= np.maximum(least, 2 * period)
    runs = np.unique(np.stack([start, end, period], axis=1)[long], axis=0)
    smallest = np.ones(len(runs), bool)  # a multiple of a run's period gives the same stretch
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def join_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, texts: int) -> pa.Array:
    """The given words of each text, joined by one space."""
    later = np.concatenate([[False], owner[1:] == owner[:-1]]) if len(owner) else np.zeros(0, bool)
    length = ends - starts + later
    joined = data[ta.expand(starts - later, length)]
    joined[(np.cumsum(length) - length)[later]] = 32
    bounds = np.concatenate([[0], np.cumsum(np.bincount(owner, length, texts).astype(np.int64))])
    return pa.Array.from_buffers(pa.large_string(), texts, [None, pa.py_buffer(bounds), pa.py_buffer(joined)]).cast(pa.string())


def collapse(texts: pa.Array, least: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the text without the later periods of its runs."""
    data, bounds = ta.utf8(texts)
    starts, ends, first = ta.words(data, bounds)
    owner = ta.owners(first)
    symbols = ta.mix(ta.word_hashes(data, starts, ends) + owner.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    runs = find_runs(symbols, int(np.diff(first).max(initial=0)), least)
    start, end, period = runs.T
    text = owner[start]
    gone = np.zeros(len(starts) + 1, np.int64)
    np.add.at(gone, start + period, 1)
    np.add.at(gone, end, -1)
    kept = np.cumsum(gone)[:-1] == 0
    fields = [pa.array(x) for x in (start - first[text], end - start, period)]
    edges = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(texts)))])
    found = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    return found, join_words(data, starts[kept], ends[kept], owner[kept], len(texts))


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Find the runs of at least ``least`` words and leave one period of each.

    Returns ``docs`` with ``runs``, an array of (start, length, period) in words sorted by
    start and period, and ``collapsed``, the text's words without those that a run holds
    after its first period, joined by one space (these two replace columns of their
    names).  A null or empty text has no runs and collapses to an empty one.  Repeated
    rows are worked on one by one.  ``least`` is 10 or more: shorter runs need not hold
    a block of four words that occurs again."""
    if least < 10:
        raise ValueError("runs of fewer than 10 words are not looked for")
    docs = docs.drop("runs", "collapsed")
    names = [*docs.columns, "runs", "collapsed"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.text_chunks(batch):
                found, text = collapse(part.column("text"), least)
                yield pa.RecordBatch.from_arrays([*part.columns, found, text], names=names)

    return docs.mapInArrow(run, wider(docs.schema, runs=RUNS, collapsed="string"))
