"""Scoring with factor tables: pair predictions and exact blocked top-k.

``predict`` scores given pairs with two joins and a JVM-side dot product.

``top_k`` ranks, for every row of one factor table, the k highest-scoring rows
of another (ties by key ascending in code-point order).  The work is a dense
product of two factor matrices, so it is done the way a blocked matrix
multiply is.  The right side is cut into blocks that fit in a task; a block
goes to several tasks, and each of these receives a slice of the left rows.  A
task reads its block first, then multiplies left rows with it batch by batch as
they stream past, and keeps only the k best per left row.  Single factor rows
travel, never whole blocks and never row pairs.

Blocks are made in order of promise.  All left rows meet the first block; its k-th best
score tells each row which other blocks can still hold a better one, and only to these
is the row sent.  Exclusions (such as books already rated) mask their cells before the
cut, so the answer stays exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import dot
from shelfwise.session import written

# A task holds one right block (262,144 rows of rank-25 factors take 52 MB as
# doubles) and the scores of one chunk of left rows.
BLOCK_ROWS = 262_144
MIN_SLICE_ROWS = 256
CHUNK_ROWS = 512
MOST_CANDIDATES = 2_000_000  # of a chunk, before they are cut to the best
RIGHT, EXCLUDED, LEFT = 0, 1, 2  # kinds of rows that a task receives


def predict(
    pairs: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    user: str = "user",
    item: str = "item",
    user_key: str = "user_id",
    item_key: str = "isbn",
    prediction: str = "prediction",
) -> DataFrame:
    """Add ``prediction``: the dot product of the pair's two factor arrays, or
    null when either side has no factors (a cold reader or book)."""
    uf = user_factors.select(F.col(user_key).alias(user), F.col("features").alias("_uf"))
    itf = item_factors.select(F.col(item_key).alias(item), F.col("features").alias("_if"))
    return (
        pairs.join(uf, user, "left")
        .join(itf, item, "left")
        .withColumn(prediction, dot("_uf", "_if"))
        .select(*pairs.columns, prediction)
    )


def top_k_for_vector(
    right: DataFrame, vector: list[float], k: int, right_key: str, features: str = "features"
) -> DataFrame:
    """The ``k`` rows of ``right`` with the highest dot product with one factor
    vector, ties by key ascending: ``rank, right_key, score``.

    For a single reader the vector is a literal, so scoring is one JVM pass over
    ``right`` and the order-and-limit keeps k rows per partition before merging
    them; no block is formed and nothing runs in Python."""
    literal = F.array(*[F.lit(float(v)).cast("double") for v in vector])
    scored = right.select(F.col(right_key), dot(features, literal).alias("score"))
    order = [F.col("score").desc(), F.col(right_key).asc()]
    top = scored.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one partition is bounded.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), right_key, "score")


def _best_cells(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and 1-based rank of the k highest finite cells of each row, ties
    by column."""
    if k < scores.shape[1]:
        cut = scores.shape[1] - k
        keep = scores >= np.partition(scores, cut, axis=1)[:, cut, None]
        keep &= np.isfinite(scores)
    else:
        keep = np.isfinite(scores)
    row, column = np.nonzero(keep)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row) + 1
    best = rank <= k
    return row[best], column[best], rank[best]


@dataclass(frozen=True)
class Promise:
    """What a right row can score at most with a left one.

    Factors are non-negative, so all vectors share a ``direction``, and most of a score
    comes from the two parts along it.  What is left of a score is at most the product
    of the lengths across it (Cauchy-Schwarz).  ``lean`` says how long left rows usually
    are across the direction for each unit along it; so the part along it plus ``lean``
    times the length across it orders right rows by what they can score.

    ``reach`` scales the part across the direction: with 1 nothing is missed.  Vectors
    seldom point exactly the same way, so a smaller ``reach`` skips more and misses
    little."""

    direction: np.ndarray
    lean: float
    reach: float = 1.0

    def parts(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        along = vectors @ self.direction
        return along, np.sqrt(np.maximum(0.0, np.einsum("ij,ij->i", vectors, vectors) - along * along))

    def at_most(self, along: np.ndarray, across: np.ndarray, segment: Sequence[float]) -> np.ndarray:
        """The best possible score of left rows in a segment of right rows, given as its highest
        order, lowest and highest part along the direction, and least and greatest length across it."""
        order, low, high, least, greatest = segment
        tilt = self.reach * across - self.lean * along
        by_order = along * order + np.maximum(tilt * least, tilt * greatest)
        by_parts = np.maximum(along * low, along * high) + self.reach * across * greatest
        return np.where(along >= 0, np.minimum(by_order, by_parts), by_parts)


def _promise(right: np.ndarray, left: np.ndarray, reach: float) -> Promise:
    direction = right.mean(axis=0) / max(1e-300, np.linalg.norm(right.mean(axis=0)))
    along, across = Promise(direction, 0.0).parts(left)
    return Promise(direction, float(across.sum() / max(1e-300, abs(along.sum()))), reach)


class SkippingBlock:
    """Right rows in an order that lets most of them be skipped.

    Rows are sorted by what they promise and cut into segments.  The first segment
    gives each left row k good scores; of the others, only those are multiplied whose best
    possible score reaches the k-th best so far.  Candidates are picked in single
    precision with room for its error; scores are exact."""

    SEGMENT = 2048

    def __init__(self, block: np.ndarray, reach: float = 1.0, promise: Promise | None = None, copies: int | None = None):
        """Of equal rows only the first ``copies`` are candidates, if given."""
        promise = promise or _promise(block, block, reach)
        along, across = promise.parts(block)
        value = along + promise.lean * across
        order = np.argsort(-value, kind="stable")
        if copies is not None:
            order = order[self._first_copies(block, copies)[order]]
        self.block, self.order, self.promise = block, order, promise
        self.rows = block[order].astype(np.float32)
        self.starts = np.arange(0, len(order), self.SEGMENT)
        ends = [(value, np.maximum), (along, np.minimum), (along, np.maximum), (across, np.minimum), (across, np.maximum)]
        self.segments = list(zip(*(pick.reduceat(part[order], self.starts).tolist() for part, pick in ends)))
        self.longest = float(np.sqrt(np.einsum("ij,ij->i", block, block).max()))

    @staticmethod
    def _first_copies(block: np.ndarray, copies: int) -> np.ndarray:
        odd = np.arange(1, block.shape[1] + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
        bits = np.ascontiguousarray(block + 0.0).view(np.uint64)
        hashes = ((bits ^ (bits >> np.uint64(31))) * odd).sum(axis=1, dtype=np.uint64)
        order = np.argsort(hashes, kind="stable")
        begin = np.searchsorted(hashes[order], hashes[order])
        late = np.arange(len(order)) - begin >= copies
        late[late] = (block[order[late]] == block[order[begin[late]]]).all(axis=1)
        keep = np.ones(len(block), bool)
        keep[order[late]] = False
        return keep

    def _cut(self, vectors: np.ndarray, k: int, row: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, ...]:
        score = np.einsum("ij,ij->i", vectors[row], self.block[column])
        order = np.lexsort((column, -score, row))
        row, column, score = row[order], column[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row) + 1
        best = rank <= k
        return row[best], column[best], score[best], rank[best]

    def best_cells(
        self, vectors: np.ndarray, k: int, least: np.ndarray | None = None, masked: tuple[np.ndarray, np.ndarray] | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row, column, score and 1-based rank of each row's k best cells, ties by column.

        Cells below a row's ``least`` score may be left out; ``masked`` cells (row, column) are."""
        number, quick = len(vectors), vectors.astype(np.float32)
        along, across = self.promise.parts(vectors)
        room = 1e-5 * self.longest * np.sqrt(along * along + across * across)
        cut = np.full(number, -np.inf) if least is None else least - 2 * room
        best = np.repeat(cut[:, None], k, axis=1).astype(np.float32)
        if masked is not None:
            place = np.full(len(self.block), -1)
            place[self.order] = np.arange(len(self.order))
            order = np.argsort(place[masked[1]], kind="stable")
            masked_row, masked_place = masked[0][order], place[masked[1]][order]
        rows, columns, waiting = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for start, segment in zip(self.starts.tolist(), self.segments):
            open_ = np.flatnonzero(self.promise.at_most(along, across, segment) + room >= cut)
            if not len(open_):
                continue
            scores = quick[open_] @ self.rows[start : start + self.SEGMENT].T
            if masked is not None:
                low, high = np.searchsorted(masked_place, [start, start + self.SEGMENT])
                at = np.full(number, -1)
                at[open_] = np.arange(len(open_))
                hit = at[masked_row[low:high]]
                scores[hit[hit >= 0], masked_place[low:high][hit >= 0] - start] = -np.inf
            if start == 0 and least is None and scores.shape[1] > k:
                best = np.partition(scores, -k, axis=1)[:, -k:]
                cut = best.min(axis=1) - 2 * room
            row, column = np.nonzero((scores >= cut[open_, None].astype(np.float32)) & (scores > -np.inf))
            if not len(row):
                continue
            if start or least is not None or scores.shape[1] <= k:
                found = np.bincount(row, minlength=len(open_))
                more = np.full((np.count_nonzero(found), found.max()), -np.inf, np.float32)
                more[(np.cumsum(found > 0) - 1)[row], np.arange(len(row)) - (np.cumsum(found) - found)[row]] = scores[row, column]
                hit = open_[found > 0]
                best[hit] = np.partition(np.concatenate([best[hit], more], axis=1), -k, axis=1)[:, -k:]
                cut[hit] = np.maximum(cut[hit], best[hit].min(axis=1) - 2 * room[hit])
            rows.append(open_[row])
            columns.append(self.order[column + start])
            waiting += len(row)
            if waiting > MOST_CANDIDATES:  # many ties
                row, column = self._cut(vectors, k, np.concatenate(rows), np.concatenate(columns))[:2]
                rows, columns, waiting = [row], [column], 0
        return self._cut(vectors, k, np.concatenate(rows), np.concatenate(columns))


def _first_free(k: int, width: int, rows: np.ndarray, masked: tuple[np.ndarray, np.ndarray] | None) -> tuple[np.ndarray, ...]:
    """``best_cells`` of rows that score 0 everywhere: the first k columns that are not masked."""
    if masked is None:
        column = np.tile(np.arange(min(k, width)), len(rows))
        return np.repeat(rows, min(k, width)), column, np.zeros(len(column)), column + 1
    found = []
    for row in rows.tolist():
        taken = masked[1][masked[0] == row]
        found.append(np.setdiff1d(np.arange(min(width, k + len(taken))), taken)[:k])
    size = np.array([len(f) for f in found], np.int64)
    column = np.concatenate(found)
    return np.repeat(rows, size), column, np.zeros(len(column)), np.arange(len(column)) - np.repeat(np.cumsum(size) - size, size) + 1


def _matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    features = rows.column("_f")
    features = features.combine_chunks() if isinstance(features, pa.ChunkedArray) else features
    return features.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows.num_rows, -1)


_RANKED = "_lk string, _rk string, score double, _rank int, _open boolean, _blocks array<int>"


def _rank_against_blocks(k: int, reach: float, excluding: bool, promise: Promise | None, others: dict[int, Sequence[float]], first_keys: list[str] | None):
    """Rank left rows against the right block of their task.

    Rows come sorted by task; within a task first the right rows in key order, then
    each left row after its excluded pairs.  ``others`` describes blocks that left rows have
    not met: a left row that may find more in some of them is marked ``_open`` and has one
    more row, of rank 0, with its k-th best score and these ``_blocks``.  A left row of zeros
    scores 0 everywhere; ``first_keys`` are its list, if given."""
    numbers, segments = np.array(list(others), np.int32), list(others.values())

    def rank(vectors: np.ndarray, least: np.ndarray | None, masked, block: SkippingBlock) -> tuple[np.ndarray, ...]:
        zero = ~vectors.any(axis=1)
        some = np.flatnonzero(~zero)
        if not zero.any():
            return block.best_cells(vectors, k, least, masked)
        inner = None
        if masked is not None:
            at = np.cumsum(~zero) - 1
            here = ~zero[masked[0]]
            inner = (at[masked[0][here]], masked[1][here])
        row, *cells = block.best_cells(vectors[some], k, None if least is None else least[some], inner)
        parts = [(some[row], *cells)]
        if first_keys is None:
            parts.append(_first_free(k, len(block.block), np.flatnonzero(zero), masked))
        return tuple(np.concatenate(x) for x in zip(*parts))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held, keys, block, waiting = None, [], None, None, None
        for batch in batches:
            tasks = batch.column("_task").to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(tasks)) + 1), len(tasks)]
            for low, high in zip(bounds, bounds[1:]):
                if high == low:
                    continue
                if tasks[low] != task:
                    task, held, keys, block, waiting = tasks[low], [], None, None, None
                part = batch.slice(low, high - low)
                kind = part.column("_kind").to_numpy()
                if (kind == RIGHT).any():
                    held.append(part.filter(pa.array(kind == RIGHT)).select(["_rk", "_f"]))
                if (not held and block is None) or (kind == RIGHT).all():
                    continue
                if (kind == EXCLUDED).any():
                    more = pa.Table.from_batches([part.filter(pa.array(kind == EXCLUDED))]).select(["_lk", "_rk"])
                    waiting = more if waiting is None else pa.concat_tables([waiting, more])
                left = part.filter(pa.array(kind == LEFT))
                if left.num_rows == 0:
                    continue
                names, vectors = left.column("_lk"), _matrix(left)
                if block is None:
                    table = pa.Table.from_batches(held)
                    keys, right, held = table.column("_rk").combine_chunks(), _matrix(table), []
                    # Without exclusions, no list holds more than k rows of equal factors.
                    block = SkippingBlock(right, reach, promise or _promise(right, vectors, reach), None if excluding else k)
                    del table, right
                masked_row = masked_column = np.zeros(0, np.int64)
                if waiting is not None:
                    row = pc.index_in(waiting.column("_lk"), value_set=names)
                    here = pc.is_valid(row)
                    column = pc.index_in(waiting.column("_rk").filter(here), value_set=keys)
                    masked_row, masked_column = row.filter(here).to_numpy().astype(np.int64), column.to_numpy().astype(np.int64)
                    waiting = waiting.filter(pc.invert(here))
                known = left.column("_least")
                least = None if known.null_count else known.to_numpy()
                for start in range(0, len(vectors), CHUNK_ROWS):
                    some = slice(start, start + CHUNK_ROWS)
                    cells = (masked_row >= start) & (masked_row < start + CHUNK_ROWS)
                    masked = (masked_row[cells] - start, masked_column[cells]) if cells.any() else None
                    yield from lists(names[some], vectors[some], None if least is None else least[some], masked, keys, block)

    def lists(names, vectors, least, masked, keys, block) -> Iterator[pa.RecordBatch]:
        row, column, score, place = rank(vectors, least, masked, block)
        open_ = np.zeros(len(vectors), bool)
        if others:
            lowest = np.full(len(vectors), -np.inf)
            lowest[row[place == k]] = score[place == k]
            along, across = block.promise.parts(vectors)
            room = 1e-9 * (1 + np.abs(np.where(np.isfinite(lowest), lowest, 0)))
            hopeful = np.stack([block.promise.at_most(along, across, s) + room >= lowest for s in segments], axis=1)
            if first_keys is not None:
                zero = np.flatnonzero(~vectors.any(axis=1))
                hopeful[zero] = False
                yield batch_of(names.take(pa.array(np.repeat(zero, len(first_keys)))), pa.array(first_keys * len(zero), pa.string()), np.zeros(len(zero) * len(first_keys)), np.tile(np.arange(len(first_keys)) + 1, len(zero)))
            open_ = hopeful.any(axis=1)
            at = np.flatnonzero(open_)
            if len(at):
                yield batch_of(names.take(pa.array(at)), pa.nulls(len(at), pa.string()), lowest[at], np.zeros(len(at)), np.ones(len(at), bool), [numbers[h] for h in hopeful[at]])
        yield batch_of(names.take(pa.array(row)), keys.take(pa.array(column)), score, place, open_[row])

    def batch_of(left: pa.Array, right: pa.Array, score: np.ndarray, place: np.ndarray, open_: np.ndarray | None = None, blocks: list | None = None) -> pa.RecordBatch:
        columns = [left, right, pa.array(score), pa.array(place.astype(np.int32)), pa.array(np.zeros(len(left), bool) if open_ is None else open_)]
        more = pa.nulls(len(left), pa.list_(pa.int32())) if blocks is None else pa.array(blocks, pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays([*columns, more], names=["_lk", "_rk", "score", "_rank", "_open", "_blocks"])

    return run


def _measured(left: DataFrame, right: DataFrame, features: str, reach: float) -> tuple[Promise, DataFrame]:
    """The promise of ``right`` for ``left``, and ``right`` with its ``_along``, ``_across`` and
    their order ``_value``."""
    first = right.select(F.size(features)).first()
    means = right.agg(*[F.avg(F.get(features, F.lit(i)).cast("double")) for i in range(first[0])]).first()  # one number a factor
    direction = np.array(means, np.float64) / max(1e-300, float(np.linalg.norm(means)))

    def parts(df: DataFrame) -> DataFrame:
        along = dot(features, F.array(*[F.lit(float(v)) for v in direction]))
        df = df.withColumn("_along", along)
        return df.withColumn("_across", F.sqrt(F.greatest(F.lit(0.0), dot(features, features) - F.col("_along") * F.col("_along"))))

    along, across = parts(left).agg(F.sum("_along"), F.sum("_across")).first()
    lean = (across or 0.0) / max(1e-300, abs(along or 0.0))
    return Promise(direction, min(lean, 1e6), reach), parts(right).withColumn("_value", F.col("_along") + F.lit(min(lean, 1e6)) * F.col("_across"))


def _in_blocks(right: DataFrame, key: str, count: int, rows: int) -> tuple[DataFrame, list[Sequence[float]]]:
    """Add ``_b``, the block of each row, by ``_value`` descending; and describe each block
    as ``Promise.at_most`` wants it.  Many rows of equal value are dealt to several blocks."""
    cuts = right.agg(F.percentile_approx("_value", [i / count for i in range(1, count)], 10_000)).first()[0]
    placed = right.withColumn("_range", F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c > F.col("_value"))))
    ends = [F.max("_value"), F.min("_along"), F.max("_along"), F.min("_across"), F.max("_across")]
    found = {r[0]: r[1:] for r in placed.groupBy("_range").agg(F.count(F.lit(1)), *ends).collect()}  # one row a block
    first, pieces, blocks = [], [], []
    for i in range(count):
        number = max(1, round(found[i][0] / rows)) if i in found else 0
        first.append(len(blocks))
        pieces.append(max(1, number))
        blocks += [found[i][1:]] * number if number else []
    at = lambda values: F.get(F.array(*[F.lit(v) for v in values]), F.col("_range"))
    return placed.withColumn("_b", (at(first) + F.pmod(F.xxhash64(key), at(pieces))).cast("int")), blocks


def top_k(
    left: DataFrame,
    right: DataFrame,
    k: int,
    left_key: str,
    right_key: str,
    features: str = "features",
    exclude: DataFrame | None = None,
    left_block_rows: int | None = None,
    right_block_rows: int = BLOCK_ROWS,
    sizes: tuple[int, int] | None = None,
    reach: float = 1.0,
) -> DataFrame:
    """For each row of ``left``, the ``k`` rows of ``right`` with the highest dot
    product, ties by right key ascending.  Both keys must be unique.

    ``exclude`` holds ``(left_key, right_key)`` pairs that may not be returned.
    ``sizes`` may give upper bounds of the two row counts when the caller knows
    them; they only size the blocks.  A ``reach`` below 1 trades completeness for speed
    (see ``Promise``).  Returns ``(left_key, rank, right_key, score)`` with rank
    1..min(k, eligible)."""
    n_left, n_right = sizes if sizes is not None else (left.count(), right.count())
    count = max(1, math.ceil(n_right / right_block_rows))
    lk, rk, none = F.col(left_key), F.col(right_key), F.lit(None).cast("string")
    kind = right.schema[features].dataType
    if left.schema[features].dataType != kind:
        kind = "array<double>"
    if count > 1:
        promise, measured = _measured(left, right, features, reach)
        placed, blocks = _in_blocks(measured, right_key, count, right_block_rows)
    else:
        promise, placed, blocks = None, right.withColumn("_b", F.lit(0)), [()]
    placed = placed.select(rk.alias("_rk"), F.col(features).cast(kind).alias("_f"), "_b")
    vectors = left.select(lk.alias("_lk"), F.col(features).cast(kind).alias("_f"))
    pairs = None
    if exclude is not None:
        pairs = exclude.select(lk.alias("_lk"), rk.alias("_rk")).distinct().join(placed.select("_rk", "_b"), "_rk")
        pairs = pairs.join(vectors.select("_lk"), "_lk", "left_semi")

    def ranked(rows: DataFrame, sent: dict[int, int], others: dict, first_keys: list[str] | None) -> DataFrame:
        """Rank ``rows`` (_lk, _f, _b, _least), of which block b gets ``sent[b]``."""
        size = left_block_rows
        if size is None:  # enough slices to give every core work, also with a single block
            size = min(BLOCK_ROWS, max(MIN_SLICE_ROWS, math.ceil(sum(sent.values()) / (2 * left.sparkSession.sparkContext.defaultParallelism))))
        slices = [math.ceil(sent.get(b, 0) / size) for b in range(len(blocks))]
        at = lambda values: F.get(F.array(*[F.lit(int(v)) for v in values]), F.col("_b"))
        first = at(np.cumsum(slices) - slices)
        one = (first + F.pmod(F.xxhash64("_lk"), at(slices))).cast("int").alias("_task")
        every = F.explode(F.sequence(first, first + at(slices) - 1)).alias("_task")
        empty, unknown = F.lit(None).cast(kind).alias("_f"), F.lit(None).cast("double").alias("_least")
        parts = placed.where(at(slices) > 0).select(every, F.lit(RIGHT).alias("_kind"), none.alias("_lk"), "_rk", "_f", unknown)
        if pairs is not None:
            own = pairs.where(at(slices) > 0)
            if not others and len(blocks) > 1:  # rows are sent to some blocks only
                own = own.join(rows.select("_lk", "_b"), ["_lk", "_b"], "left_semi")
            parts = parts.unionByName(own.select(one, F.lit(EXCLUDED).alias("_kind"), "_lk", "_rk", empty, unknown))
        parts = parts.unionByName(rows.select(one, F.lit(LEFT).alias("_kind"), "_lk", none.alias("_rk"), "_f", "_least"))
        run = _rank_against_blocks(k, reach, pairs is not None, promise, others, first_keys)
        dealt = parts.repartitionById(max(1, sum(slices)), F.col("_task")).sortWithinPartitions("_task", F.col("_lk").asc_nulls_first(), "_kind", "_rk")
        return dealt.mapInArrow(run, _RANKED)

    first_keys = None
    if len(blocks) > 1 and exclude is None:
        first_keys = [r[0] for r in right.select(rk).orderBy(rk).limit(k).collect()]
    start = vectors.withColumns({"_b": F.lit(0), "_least": F.lit(None).cast("double")})
    found = ranked(start, {0: max(1, n_left)}, {b: blocks[b] for b in range(1, len(blocks))}, first_keys)
    if len(blocks) > 1:
        found = written(found, "top_k")
        more = found.where("_rank = 0").select("_lk", F.col("score").alias("_least"), F.explode("_blocks").alias("_b"))
        sent = {r[0]: r[1] for r in more.groupBy("_b").count().collect()}  # at most one row a block
        found = found.where("_rank > 0")
        if sent:
            further = ranked(more.join(vectors, "_lk"), sent, {}, None)
            w = Window.partitionBy("_lk").orderBy(F.col("score").desc(), F.col("_rk").asc())
            merged = found.where("_open").unionByName(further).withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
            found = found.where("NOT _open").unionByName(merged)
    return found.select(
        F.col("_lk").alias(left_key),
        F.col("_rank").cast("int").alias("rank"),
        F.col("_rk").alias(right_key),
        F.col("score"),
    )


def nest(ranked: DataFrame, key: str = "user_id", item: str = "isbn", list_name: str = "recommendations") -> DataFrame:
    """One row per ``key`` holding its list of ``(item, score)`` in rank order.
    Lists are at most k long, so collecting each one into a row is bounded."""
    return ranked.groupBy(key).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", item, "score"))),
            lambda s: F.struct(s[item].alias(item), s["score"].alias("score")),
        ).alias(list_name)
    )


def flatten(nested: DataFrame, key: str = "user_id", item: str = "isbn", list_name: str = "recommendations") -> DataFrame:
    """One row per list element: key, 1-based rank, item and score."""
    return nested.select(key, F.posexplode(list_name).alias("_pos", "_e")).select(
        key,
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col(f"_e.{item}").alias(item),
        F.col("_e.score").alias("score"),
    )
