"""Non-negative alternating least squares with count-scaled regularization.

For an entity u (a reader, say) with rating rows i (repeats counted, n_u rows)
and fixed factors y_i on the other side, its factors are the unique

    x >= 0 minimizing  sum_i (r_ui - x . y_i)^2 + lambda * n_u * |x|^2,

the weighted-lambda objective of Zhou et al., "Large-scale Parallel
Collaborative Filtering for the Netflix Prize" (2008).

Each side's rows are dealt to blocks once and stay there.  A half-step sends every
block the other side's factors that its rows name, and the block solves its
entities.  An entity with more than ``PIECE_ROWS`` rows is dealt to several blocks in
pieces; each block sums up its piece, and the small sums are added before the solve.
So a reader with a third of all ratings spans many tasks, and all others are
solved where they lie.

``solve_side`` is one such half-step.  It is also the fold-in operator: given stored
book factors it gives factors to readers without retraining the model.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shelfwise.operators.blocks import block_numbers, block_of
from shelfwise.session import ensure_checkpoint_dir

RANK = 25
MAX_ITER = 5
REG_PARAM = 0.09
SEED = 42
BLOCK_ROWS = 2_000_000  # rating rows of a block, whose partners' factors take at most 200 MB at rank 25
PIECE_ROWS = 32_768
SOLVED_TOGETHER = 512


def nnls_normal(a: np.ndarray, b: np.ndarray, max_iter: int | None = None) -> np.ndarray:
    """Minimize ``0.5 x'Ax - b'x`` subject to ``x >= 0`` for symmetric positive
    definite ``A`` (Lawson-Hanson active-set method on the normal equations).
    The minimizer is unique; the loop ends after finitely many steps."""
    n = b.shape[0]
    x = np.zeros(n)
    free = np.zeros(n, dtype=bool)
    scale = max(1.0, float(np.abs(b).max(initial=0.0)), float(np.abs(a).max(initial=0.0)))
    tol = 1e-13 * scale
    grad = b - a @ x
    outer = 0
    limit = max_iter or 10 * n + 10
    while outer < limit:
        outer += 1
        candidates = np.where(~free, grad, -np.inf)
        j = int(np.argmax(candidates))
        if candidates[j] <= tol:
            break
        free[j] = True
        for _ in range(limit):
            idx = np.flatnonzero(free)
            z = np.zeros(n)
            z[idx] = np.linalg.solve(a[np.ix_(idx, idx)], b[idx])
            if np.all(z[idx] > 0):
                x = z
                break
            blocked = idx[z[idx] <= 0]
            step = np.min(x[blocked] / (x[blocked] - z[blocked]))
            x = x + step * (z - x)
            free &= x > tol
            x[~free] = 0.0
        grad = b - a @ x
    else:
        raise ArithmeticError(f"the non-negative solve did not converge in {limit} rounds")
    return x


def nnls_many(grams: np.ndarray, rhs: np.ndarray, rounds: int = 25) -> np.ndarray:
    """``nnls_normal`` for a stack of systems at once.

    All variables with a wrong sign change sides together, in every system (block
    principal pivoting); this nearly always ends after a few rounds.  Systems
    that go on are solved one by one."""
    out = np.zeros_like(rhs)
    tol = 1e-12 * np.maximum(1.0, np.abs(rhs).max(axis=1))[:, None]
    left, free, diagonal = np.arange(len(rhs)), rhs > 0, np.arange(rhs.shape[1])
    for _ in range(rounds):
        if len(left) == 0:
            return out
        a, b = grams[left], rhs[left]
        held = a * free[:, :, None]
        held *= free[:, None, :]
        held[:, diagonal, diagonal] += ~free  # a variable held at zero has an equation of its own
        x = np.linalg.solve(held, (b * free)[:, :, None])
        slope = (a @ x)[:, :, 0] - b
        x = x[:, :, 0]
        wrong = np.where(free, x, slope) < -tol[left]
        done = ~wrong.any(axis=1)
        out[left[done]] = np.maximum(x[done], 0.0)
        left, free = left[~done], (free ^ wrong)[~done]
    for i in left:
        out[i] = nnls_normal(grams[i], rhs[i])
    return out


def nnls_few(rows: np.ndarray, labels: np.ndarray, penalty: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Minimize ``|labels - rows x|^2 + penalty |x|^2`` subject to ``x >= 0`` for a stack of
    systems with fewer rows than variables.

    The method is that of ``nnls_many``, but each round solves for the rows' residuals,
    which are ``penalty`` times the solution of a system as small as the number of rows.
    Rows of zeros change nothing, so systems may be padded with them."""
    out = np.zeros((len(rows), rows.shape[2]))
    rhs = (labels[:, None, :] @ rows)[:, 0]
    tol = 1e-12 * np.maximum(1.0, np.abs(rhs).max(axis=1))[:, None]
    left, free, diagonal = np.arange(len(rows)), rhs > 0, np.arange(rows.shape[1])
    for _ in range(rounds):
        if len(left) == 0:
            return out
        y, scale = rows[left], penalty[left, None]
        system = (y * free[:, None, :]) @ y.transpose(0, 2, 1)
        system[:, diagonal, diagonal] += scale
        x = (np.linalg.solve(system, labels[left, :, None]).transpose(0, 2, 1) @ y)[:, 0]
        wrong = np.where(free, x, -scale * x) < -tol[left]  # the slope of a variable held at zero
        done = ~wrong.any(axis=1)
        out[left[done]] = np.maximum(x * free, 0.0)[done]
        left, free = left[~done], (free ^ wrong)[~done]
    for i in left:
        out[i] = nnls_normal(rows[i].T @ rows[i] + penalty[i] * np.eye(rows.shape[2]), labels[i] @ rows[i])
    return out


def _solve(sums: np.ndarray, reg: float) -> np.ndarray:
    """Factors from sums over entities' rows, one entity a row: the r x r Gram matrix of
    the fixed factors, their r rating-weighted sums, and the row count."""
    rank = int(np.sqrt(sums.shape[1]))  # r^2 <= r^2 + r + 1 < (r + 1)^2 for r >= 1
    grams = sums[:, : rank * rank].reshape(-1, rank, rank) + reg * sums[:, -1, None, None] * np.eye(rank)
    return nnls_many(grams, sums[:, rank * rank : -1]).astype(np.float32)


def _deal(rows: DataFrame, key: str, other: str, name: str, numbers: Column) -> DataFrame:
    """Add the block of each row as ``<name>``, and ``<name>_cut``: whether the rows of its
    ``key`` are in pieces.  A piece holds the rows of some ``other`` keys."""
    busy = rows.groupBy(F.col(key).alias("_busy")).agg(F.ceil(F.count(F.lit(1)) / PIECE_ROWS).alias("_pieces")).where("_pieces > 1")
    piece = F.coalesce(F.pmod(F.xxhash64(other), F.col("_pieces")), F.lit(0))
    return (
        rows.join(F.broadcast(busy), F.col(key) == F.col("_busy"), "left")  # at most one in PIECE_ROWS rows
        .withColumns({name: block_of(F.xxhash64(key, piece), numbers), f"{name}_cut": F.col("_pieces").isNotNull()})
        .drop("_busy", "_pieces")
    )


def _pack(group: pa.Table) -> pa.Table:
    """One row for a block: its entities' keys, where their rows begin, and for each row
    the place of its partner among the block's partners, and its label.  ``starts`` has a
    hash of each partner."""
    key, partner = (group.column(c).combine_chunks().dictionary_encode() for c in ("_key", "_other"))
    code, links = key.indices.to_numpy(), group.column("_link").to_numpy()
    order, number = np.argsort(code, kind="stable"), len(key.dictionary)
    cut, starts = np.zeros(number, bool), np.zeros(len(partner.dictionary), np.int64)
    starts[partner.indices.to_numpy()] = group.column("_start").to_numpy()
    cut[code] = group.column("_cut").to_numpy()
    pairs = np.unique(code.astype(np.int64) << 32 | links)
    lists = lambda values, ends: pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), values)
    arrays = {
        "bounds": np.concatenate([[0], np.cumsum(np.bincount(code, minlength=number))]),
        "places": partner.indices.to_numpy()[order],
        "labels": group.column("_label").to_numpy()[order],
        "cut": cut,
        "starts": starts,
        "link_bounds": np.searchsorted(pairs, np.arange(number + 1) << 32),
        "links": pairs.astype(np.int32),
    }
    return pa.table({
        "_block": group.column("_block")[:1],
        "keys": lists(key.dictionary, [number]),
        "partners": lists(partner.dictionary, [len(partner.dictionary)]),
        **{name: pa.array([np.ascontiguousarray(a).tobytes()], pa.binary()) for name, a in arrays.items()},
    })


def _blocks(dealt: DataFrame, key: str, other: str, label: str, name: str, link: str | None, blocks: int) -> DataFrame:
    """The packed blocks of one side, one to a partition.  ``link`` names the column with
    the block of the other side that needs a row's ``key``."""
    kinds = [dealt.schema[c].dataType.simpleString() for c in (key, other)]
    links = F.lit(0) if link is None else F.col(link)
    rows = dealt.select(
        F.col(name).alias("_block"), F.col(key).alias("_key"), F.col(other).alias("_other"),
        F.col(label).cast("double").alias("_label"), F.col(f"{name}_cut").alias("_cut"), links.alias("_link"), F.xxhash64(other).alias("_start"),
    )
    schema = f"_block int, keys array<{kinds[0]}>, partners array<{kinds[1]}>, bounds binary, places binary, labels binary, cut binary, starts binary, link_bounds binary, links binary"
    return rows.groupBy("_block").applyInArrow(_pack, schema).repartition(blocks, "_block")


def start_vectors(hashes: np.ndarray, rank: int, seed: int) -> np.ndarray:
    """Non-negative vectors of unit length, a pure function of the keys' hashes and ``seed``."""
    mixed = (hashes.view(np.uint64)[:, None] + np.uint64(seed)) * (np.arange(1, rank + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1))
    values = ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)) + 1.0
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _half_step(side: DataFrame, sent: DataFrame | None, reg: float, rank: int = RANK, seed: int = SEED) -> DataFrame:
    """Factors ``(_key, _features, _links)`` of a side's entities from the factors ``sent`` to its
    blocks, as ``(_block, _key, _features)``, or from start vectors.  Rows whose partner
    sent nothing don't count."""

    def solve(block: pa.Table, factors: pa.Table | None) -> pa.Table:
        if not block.num_rows or (factors is not None and not factors.num_rows):
            return result_type.empty_table()
        row = block.to_batches()[0]
        names, partners = row.column("keys").flatten(), row.column("partners").flatten()
        read = lambda name, kind: np.frombuffer(row.column(name)[0].as_buffer(), kind)
        bounds, sender, labels, cut = read("bounds", np.int64), read("places", np.int32), read("labels", np.float64), read("cut", bool)
        links = pa.ListArray.from_arrays(pa.array(read("link_bounds", np.int64), pa.int32()), pa.array(read("links", np.int32)))
        if factors is None:
            starts = read("starts", np.int64)
            vectors_of = lambda places: start_vectors(starts[places], rank, seed)
            width = rank
        else:
            sender = pc.index_in(partners, value_set=factors.column("_key").combine_chunks()).fill_null(-1).to_numpy()[sender]
            vectors = factors.column("_features").combine_chunks().flatten().to_numpy().reshape(factors.num_rows, -1)
            vectors_of = lambda places: vectors[places].astype(np.float64)
            width = vectors.shape[1]
            known = sender >= 0
            if not known.all():
                bounds = np.concatenate([[0], np.cumsum(known)])[bounds]
                sender, labels = sender[known], labels[known]
        count = np.diff(bounds)

        def few(some: np.ndarray) -> np.ndarray:
            place = np.arange(count[some].max())
            filled = place < count[some, None]
            at = np.where(filled, bounds[some, None] + place, 0)
            y = vectors_of(sender[at].ravel()).reshape(*at.shape, width) * filled[:, :, None]
            return nnls_few(y, labels[at] * filled, reg * count[some]).astype(np.float32)

        def sums(some: np.ndarray) -> np.ndarray:
            own = np.empty((len(some), width * width + width + 1))
            for k, (a, b) in enumerate(zip(bounds[some].tolist(), bounds[some + 1].tolist())):
                y = vectors_of(sender[a:b])
                own[k, : -width - 1] = (y.T @ y).ravel()
                own[k, -width - 1 : -1] = labels[a:b] @ y
            own[:, -1] = count[some]
            return own

        def table(some: np.ndarray, name: str, values: np.ndarray) -> pa.Table:
            ends = pa.array(np.arange(len(some) + 1) * values.shape[1], pa.int32())
            columns = {"_key": names.take(pa.array(some)), name: pa.ListArray.from_arrays(ends, pa.array(values.ravel())), "_links": links.take(pa.array(some))}
            return pa.table([columns[f.name] if f.name in columns else pa.nulls(len(some), f.type) for f in result_type], result_type)

        short = (count < width) & ~cut
        by_count = np.argsort(count, kind="stable")  # those solved together are padded to the longest
        kinds = [
            (by_count[(short & (count > 0))[by_count]], "_features", few),
            (np.flatnonzero(~short & ~cut), "_features", lambda some: _solve(sums(some), reg)),
            (np.flatnonzero(cut & (count > 0)), "_sums", sums),
        ]
        tables = [
            table(some[low : low + SOLVED_TOGETHER], name, work(some[low : low + SOLVED_TOGETHER]))
            for some, name, work in kinds
            for low in range(0, len(some), SOLVED_TOGETHER)
        ]
        return pa.concat_tables([result_type.empty_table(), *tables])

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, sums = batch.column("_features"), batch.column("_sums")
            pieces = np.flatnonzero(sums.value_lengths().to_numpy())
            if len(pieces):
                total = np.array([np.sum(sums[i].as_py(), axis=0) for i in pieces.tolist()])
                solved = pa.array(list(_solve(total, reg)), features.type)
                place = np.arange(batch.num_rows)
                place[pieces] = batch.num_rows + np.arange(len(pieces))
                features = pa.concat_arrays([features, solved]).take(pa.array(place))
            yield pa.RecordBatch.from_arrays([batch.column("_key"), features, batch.column("_links")], names=["_key", "_features", "_links"])

    kind = side.schema["keys"].dataType.elementType
    key_type = to_arrow_type(kind)
    result_type = pa.schema({"_key": key_type, "_features": pa.list_(pa.float32()), "_sums": pa.list_(pa.float64()), "_links": pa.list_(pa.int32())})
    schema = f"_key {kind.simpleString()}, _features array<float>, _sums array<double>, _links array<int>"
    if sent is None:
        solved = side.groupBy("_block").applyInArrow(lambda block: solve(block, None), schema)
    else:
        solved = side.groupBy("_block").cogroup(sent.groupBy("_block")).applyInArrow(solve, schema)
    # An entity has either its factors or one sum for each piece.
    joined = solved.groupBy("_key").agg(
        F.first("_features", ignorenulls=True).alias("_features"), F.collect_list("_sums").alias("_sums"), F.array_distinct(F.flatten(F.collect_list("_links"))).alias("_links")
    )
    return joined.mapInArrow(add_up, f"_key {kind.simpleString()}, _features array<float>, _links array<int>")


def _to_blocks(factors: DataFrame) -> DataFrame:
    return factors.select(F.explode("_links").alias("_block"), "_key", "_features")


def _block_count(rows: DataFrame) -> int:
    """Few blocks, since each gets its own copy of the factors it needs; as many for every core."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(rows.count() / (BLOCK_ROWS * cores)))


def solve_side(
    rows: DataFrame,
    fixed: DataFrame,
    key: str,
    other: str,
    label: str = "label",
    reg: float = REG_PARAM,
    fixed_key: str | None = None,
    features: str = "features",
) -> DataFrame:
    """One half-step: factors for every ``key`` in ``rows`` from the ``fixed``
    factors of ``other``.

    ``rows`` holds ``(key, other, label)`` with repeats; rows whose ``other`` has
    no fixed factors are ignored (they neither count in n_u nor contribute).
    ``fixed`` holds ``(fixed_key or other, features)``.  Returns ``(key, features)``
    with ``features`` an ``array<float>`` as long as the fixed factors."""
    blocks = _block_count(rows)
    dealt = _deal(rows.select(key, other, label), key, other, "_at", block_numbers(rows.sparkSession, blocks))
    side = _blocks(dealt, key, other, label, "_at", None, blocks)
    known = fixed.select(F.col(fixed_key or other).alias("_key"), F.col(features).alias("_features"))
    sent = dealt.select(F.col("_at").alias("_block"), F.col(other).alias("_key")).distinct().join(known, "_key").select("_block", "_key", "_features")
    return _half_step(side, sent, reg).select(F.col("_key").alias(key), F.col("_features").alias(features))


@dataclass(frozen=True)
class DealtRatings:
    """Ratings in the blocks of both sides, for any number of trainings."""

    users: DataFrame
    items: DataFrame
    names: tuple[str, str]

    def release(self) -> None:
        self.users.unpersist()
        self.items.unpersist()


def deal_ratings(rows: DataFrame, user: str, item: str, label: str = "label") -> DealtRatings:
    """Deal ``(user, item, label)`` to blocks and hold these until they are released."""
    data = rows.select(F.col(user).alias("_u"), F.col(item).alias("_i"), F.col(label).alias("_r")).persist()
    blocks = _block_count(data)
    numbers = block_numbers(rows.sparkSession, blocks)
    dealt = _deal(_deal(data, "_u", "_i", "_ub", numbers), "_i", "_u", "_ib", numbers).persist()
    users = _blocks(dealt, "_u", "_i", "_r", "_ub", "_ib", blocks).persist()
    items = _blocks(dealt, "_i", "_u", "_r", "_ib", "_ub", blocks).persist()
    for side in (items, users):
        side.count()  # fills the blocks, so that the single ratings need not be held any longer
    for held in (data, dealt):
        held.unpersist()
    return DealtRatings(users, items, (user, item))


def train_factors(
    ratings: DealtRatings, rank: int = RANK, max_iter: int = MAX_ITER, reg: float = REG_PARAM, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Train factors: ``(user_factors, item_factors)`` as ``(user|item, features)``.

    In each pass item factors are solved from user factors, then user factors from
    item factors, so the returned user factors are the exact minimizers for the
    returned item factors."""
    ensure_checkpoint_dir(ratings.users.sparkSession)
    sent = None
    for turn in range(1, max_iter + 1):
        item_factors = _half_step(ratings.items, sent, reg, rank, seed)
        if turn == max_iter:  # returned as well; earlier ones are only passed on
            item_factors = item_factors.checkpoint()
        user_factors = _half_step(ratings.users, _to_blocks(item_factors), reg).checkpoint()
        sent = _to_blocks(user_factors)
    return tuple(f.select(F.col("_key").alias(name), F.col("_features").alias("features")) for f, name in zip((user_factors, item_factors), ratings.names))


def fit_als(
    rows: DataFrame,
    user: str,
    item: str,
    label: str = "label",
    rank: int = RANK,
    max_iter: int = MAX_ITER,
    reg: float = REG_PARAM,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """``train_factors`` for rows that are trained on once.  Keys may be of any type."""
    ratings = deal_ratings(rows, user, item, label)
    factors = train_factors(ratings, rank, max_iter, reg, seed)
    ratings.release()
    return factors
