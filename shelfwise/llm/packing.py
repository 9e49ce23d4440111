"""Pack token sequences of varying length into fixed-size training sequences.

Only the histogram of piece lengths, which has one entry per possible length,
is planned on: patterns of two to four lengths that fill a sequence exactly are
enumerated, their repeat counts are fitted to the histogram by non-negative
least squares and rounded, and what remains is packed by best fit, longest
first.  The plan says for each length which ranks go where; documents look up
their place by their rank among the pieces of the same length.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import text_arrays as ta
from shelfwise.llm.rows import running, wider, written

PARTNERS = 12


def patterns(lengths: np.ndarray, room: int, partners: int = PARTNERS) -> np.ndarray:
    """Patterns (rows of up to four lengths, 0: none) that sum to ``room``.

    For each length, partners are spread evenly over the lengths present; the
    last member must fill the rest exactly."""
    present = np.zeros(room + 1, bool)
    present[lengths] = True
    some = lengths[np.unique(np.linspace(0, len(lengths) - 1, min(partners, len(lengths))).astype(int))]
    a, b, c = (x.ravel() for x in np.meshgrid(lengths, np.append(0, some), np.append(0, some), indexing="ij"))
    rest = room - a - b - c
    ok = (rest > 0) & present[np.maximum(rest, 0)]
    return np.unique(np.sort(np.stack([a, b, c, rest], 1)[ok], 1), axis=0)


def fit(rows: np.ndarray, histogram: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Repeat counts x >= 0 that nearly minimise |A x - histogram|, where A counts
    each pattern's lengths; multiplicative steps keep x non-negative."""
    used = rows > 0
    target = histogram.astype(float)
    x = np.full(len(rows), target.sum() / max(1, used.sum()))
    pull = (target[rows] * used).sum(1)
    for _ in range(rounds):
        have = np.bincount(rows[used], np.repeat(x, used.sum(1)), minlength=len(target))
        x *= pull / np.maximum((have[rows] * used).sum(1), 1e-12)
    return x


class Plan:
    """Where the pieces of each length go: ranks from ``rank`` on lie ``per`` to a
    sequence, from sequence ``sequence`` and place ``offset`` on."""

    def __init__(self, histogram: np.ndarray, room: int):
        self.left = histogram.copy()
        self.taken = np.zeros_like(histogram)
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.room, self.sequences = room, 0
        self.open: dict[int, list[tuple[int, int]]] = {}  # free room: (first sequence, how many)
        self.rooms = 0  # bit r is set when some sequence has r free
        if len(present := np.flatnonzero(histogram)) and histogram.sum() > 0:
            found = patterns(present, room)
            if len(found):
                counts = np.rint(fit(found, histogram)).astype(int)
                for k in np.argsort(-counts, kind="stable"):
                    if not counts[k]:
                        break
                    self._repeat(found[k][found[k] > 0], counts[k])
            for length in present[::-1]:
                self._best_fit(int(length))

    def _put(self, length: int, number: int, sequence: int, per: int, offset: int) -> None:
        self.rows.append((length, int(self.taken[length]), sequence, per, offset))
        self.taken[length] += number
        self.left[length] -= number

    def _repeat(self, pattern: np.ndarray, times: int) -> None:
        lengths, needs = np.unique(pattern, return_counts=True)
        times = int(min(times, (self.left[lengths] // needs).min()))
        if times > 0:
            offset = 0
            for length, per in zip(lengths.tolist(), needs.tolist()):
                self._put(length, times * per, self.sequences, per, offset)
                offset += length * per
            self.sequences += times

    def _free(self, room: int, sequence: int, number: int) -> None:
        if room and number:
            self.open.setdefault(room, []).append((sequence, number))
            self.rooms |= 1 << room

    def _best_fit(self, length: int) -> None:
        while self.left[length]:
            fitting = self.rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                sequence, number = self.open[room].pop()
                if not self.open[room]:
                    self.rooms ^= 1 << room
            else:
                room, sequence, number = self.room, self.sequences, -(-int(self.left[length]) // (self.room // length))
                self.sequences += number
            per = min(room // length, int(self.left[length]))
            full = min(number, int(self.left[length]) // per)
            self._put(length, full * per, sequence, per, self.room - room)
            self._free(room - per * length, sequence, full)
            self._free(room, sequence + full, number - full)

    def lookup(self) -> tuple[np.ndarray, ...]:
        table = np.array(sorted(self.rows), np.int64).reshape(-1, 5).T
        return (table[0] << 44) + table[1], *table[1:]


#: How the lower-casing word vocabularies split text before merging characters.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LETTER, DIGIT, SIGN, OTHER = 1, 2, 3, 4
KINDS = np.full(256, OTHER, np.uint8)
KINDS[33:127] = SIGN
KINDS[[*range(65, 91), *range(97, 123), 0xC3, *range(0x80, 0xC0)]] = LETTER  # 0xC3 begins accented Latin letters
KINDS[48:58] = DIGIT
KINDS[[ord("'"), ord("<")]] = OTHER  # may begin an ending or a special token


def split_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut words at the places where SPLIT always does, so fewer differ.

    Returns starts, ends and whether the part is plain: letters of one case or
    another, one digit, or signs.  Words with characters that need the full
    pattern stay whole."""
    kinds = KINDS[data]
    kinds[:-1][(data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))] = OTHER  # the signs for times and divided
    odd = np.append(0, np.cumsum(kinds == OTHER))
    plain = odd[ends] == odd[starts]
    turns = np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)) + 1
    word = np.searchsorted(starts, turns, "right") - 1
    turns = turns[(word >= 0) & (turns < ends[word]) & (turns > starts[word]) & plain[word]]
    cut = np.sort(np.concatenate([starts, turns]))
    word = np.searchsorted(starts, cut, "right") - 1
    return cut, np.minimum(np.append(cut[1:], len(data)), ends[word]), plain[word]


class WordTokenizer:
    """Token ids of whole texts from a tokenizer file, word by word.

    The vocabularies meant here never join characters across white space, so
    each distinct word is encoded once and remembered (up to ``limit`` words)."""

    def __init__(self, definition: str, limit: int = 300_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.limit = Tokenizer.from_str(definition), limit
        self.splits = json.dumps(SPLIT)[1:-1] in definition and '"Lowercase"' in definition
        self.bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._forget()

    def _forget(self) -> None:
        self.keys, self.begin, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.size = np.zeros(1 << 16, np.uint32), 0

    def _encode(self, texts: list[str], plain: list[bool]) -> list[list[int]]:
        """Plain parts are merged directly; the others take the tokenizer's full way."""
        merge = self.tokenizer.model.tokenize
        out = [None] * len(texts)
        for k, (text, direct) in enumerate(zip(texts, plain)):
            if direct:
                text = text.lower()
                out[k] = [t.id for t in merge(text if text.isascii() else self.bytes.pre_tokenize_str(text)[0][0])]
        rest = [k for k, ids in enumerate(out) if ids is None]
        for k, found in zip(rest, self.tokenizer.encode_batch_fast([texts[k] for k in rest], add_special_tokens=False)):
            out[k] = found.ids
        return out

    def _learn(self, keys: np.ndarray, found: list[list[int]]) -> None:
        count = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(count.sum()))
        if self.size + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.size], np.zeros(self.size + 2 * len(flat), np.uint32)])
        self.ids[self.size : self.size + len(flat)] = flat
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.begin = np.insert(self.begin, at, self.size + np.cumsum(count) - count)
        self.count = np.insert(self.count, at, count)
        self.size += len(flat)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and each text's first id."""
        data, bounds = ta.utf8(texts)
        starts, ends, first = ta.words(data, bounds)
        hashes = ta.word_hashes(data, starts, ends)
        plain = np.zeros(len(starts), bool)
        if self.splits and len(starts):
            starts, ends, plain = split_words(data, starts, ends)
            first = np.searchsorted(starts, bounds)
            hashes = np.where(plain, ta.word_hashes(data, starts, ends, lower=True), ~ta.word_hashes(data, starts, ends))
        keys, where, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > self.limit:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(np.append(self.keys, np.uint64(0))[at] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            raw, some = data.tobytes(), where[new]
            parts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[some].tolist(), ends[some].tolist())]
            self._learn(keys[new], self._encode(parts, plain[some].tolist()))
            at = np.searchsorted(self.keys, keys)
        counts = self.count[at][which]
        ids = self.ids[ta.expand(self.begin[at][which], counts)]
        return ids, np.concatenate([[0], np.cumsum(counts)])[first]


_tokenizers: dict[int, WordTokenizer] = {}


def pieces(docs: DataFrame, tokenizer_file: str, room: int, end_id: int) -> DataFrame:
    """Tokenize documents, end each with ``end_id`` and cut those longer than
    ``room``: one row per piece."""
    with open(tokenizer_file, encoding="utf-8") as file:  # a vocabulary of fixed size; tasks get its content
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _tokenizers:
            _tokenizers.clear()
            _tokenizers[key] = WordTokenizer(shared.value)
        for batch in batches:
            for part in ta.text_chunks(batch):
                ids, first = _tokenizers[key].encode(part.column("text"))
                rows = []
                for row, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    for n, start in enumerate(range(0, len(own), room)):
                        cut = own[start : start + room]
                        rows.append((row, n, start, len(cut), zlib.crc32(cut.tobytes())))
                row, *numbers = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), *[pa.array(x, t) for x, t in zip(numbers, (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, room: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every document in sequences of at most ``room`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  A null or
    empty text is the end token alone; repeated rows are packed each."""
    cut = written(pieces(docs, tokenizer_file, room, end_id), "token_pieces")
    histogram = np.zeros(room + 1, np.int64)
    for r in cut.groupBy("length").count().collect():  # at most ``room`` rows
        histogram[r[0]] = r[1]
    table = docs.sparkSession.sparkContext.broadcast(Plan(histogram, room).lookup())
    ranked = running(cut, ["length"], F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(1), "_rank")

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ranks, sequences, per, offsets = table.value
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            at = np.searchsorted(keys, (length << 44) + rank, "right") - 1
            ahead = rank - ranks[at]
            out = [sequences[at] + ahead // per[at], offsets[at] + ahead % per[at] * length]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, out)], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return ranked.select(*cut.columns, "_rank").mapInArrow(place, wider(cut.schema, sequence_id="long", offset="long"))
