"""Approximate nearest neighbours by cosine, over balanced posting lists.

Centroids are fitted on a bounded sample, with a price on full lists so that
lists grow alike.  Every vector goes to its nearest list, and near a boundary to
further ones too.  A small graph over the centroids finds a vector's lists: a
search walks from centroid to neighbouring centroid and keeps the best seen.
Queries visit the lists whose distance is within a ratio of the nearest, up to a
fixed part of all lists: with a fixed number, more neighbours would be missed the
larger the table is.

Lists are cut into parts of bounded size, so one that a common vector fills is
spread over tasks.  Scores are computed in double precision on the vectors as
given.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.rows import written

RESULT = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Settings:
    sample: int = 20_000  # vectors that centroids are fitted on
    list_size: int = 250  # vectors to a list, as long as there are under ``most_lists``
    most_lists: int = 4096
    copies: int = 4  # lists that hold a vector, at most
    near: float = 1.1  # distance ratio up to which a vector is copied
    visits: int = 32  # lists that a query visits, at most, as long as they are few
    visited_part: int = 4  # of many lists, a query visits up to one in so many
    reach: float = 1.6  # distance ratio up to which a list is visited
    part_size: int = 4096


@dataclass(frozen=True)
class CentroidGraph:
    centroids: np.ndarray  # unit length
    neighbours: np.ndarray
    entries: np.ndarray


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # squares stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit(sample: np.ndarray, lists: int, rounds: int = 12, seed: int = 42) -> CentroidGraph:
    """Balanced spherical k-means on unit vectors, and a graph of near centroids."""
    random = np.random.Generator(np.random.PCG64(seed))
    lists = min(lists, len(sample))
    centroids = sample[random.choice(len(sample), lists, replace=False)]
    price = np.zeros(lists)
    for _ in range(rounds):
        own = np.concatenate([(part @ centroids.T - price).argmax(1) for part in np.array_split(sample, len(sample) // 2048 + 1)])
        held = np.bincount(own, minlength=lists)
        price += 0.02 * (held * lists / len(sample) - 1).clip(-1, 3)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        lost = np.linalg.norm(sums, axis=1) < 1e-9
        sums[lost] = sample[random.choice(len(sample), int(lost.sum()))]
        centroids = unit(sums)
    near = np.argsort(-(centroids @ centroids.T), axis=1, kind="stable")[:, 1:13]
    links = random.integers(0, lists, (lists, 4))  # a few far links keep the graph connected
    return CentroidGraph(centroids, np.concatenate([near, links], 1), random.choice(lists, min(lists, 32), replace=False))


def search(graph: CentroidGraph, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` best centroids found for each unit vector, nearest first, and
    their distances; places that were not filled have distance infinity."""
    n, every = len(vectors), np.arange(len(vectors))[:, None]
    width = min(width, len(graph.centroids))
    seen = np.zeros((n, len(graph.centroids)), bool)
    seen[:, graph.entries] = True
    ids = np.broadcast_to(graph.entries, (n, len(graph.entries)))
    scores = vectors @ graph.centroids[graph.entries].T
    done = np.zeros(ids.shape, bool)
    while True:
        best = np.argsort(-scores, axis=1, kind="stable")[:, :width]
        ids, scores, done = (np.take_along_axis(x, best, 1) for x in (ids, scores, done))
        todo = np.where(done | np.isinf(scores), np.inf, -scores)
        at = todo.argmin(1)
        rows = np.flatnonzero(np.isfinite(todo[every[:, 0], at]))
        if not len(rows):
            return ids, np.sqrt(np.maximum(0, 2 - 2 * scores))
        done[rows, at[rows]] = True
        new = np.full((n, graph.neighbours.shape[1]), 0)
        new[rows] = graph.neighbours[ids[rows, at[rows]]]
        found = np.full(new.shape, -np.inf)
        found[rows] = np.einsum("nd,nkd->nk", vectors[rows], graph.centroids[new[rows]])
        found[seen[every, new]] = -np.inf
        ordered = np.sort(np.where(np.isinf(found), -1, new), axis=1)
        if (ordered[:, 1:] == ordered[:, :-1])[ordered[:, 1:] >= 0].any():  # a link may repeat a neighbour
            for k in range(1, new.shape[1]):
                found[(new[:, :k] == new[:, k : k + 1]).any(1), k] = -np.inf
        seen[rows[:, None], new[rows]] = True
        ids, scores = np.concatenate([ids, new], 1), np.concatenate([scores, found], 1)
        done = np.concatenate([done, np.isinf(found)], 1)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _listed(vectors: DataFrame, graph, width: int, ratio: float) -> DataFrame:
    """A row (list, id, vector) for each list within ``ratio`` of the nearest."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                ids, distance = search(graph.value, unit(_matrix(part.column("vector"))), width)
                row, place = np.nonzero(distance <= distance[:, :1] * ratio + 1e-9)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row, place], pa.int32()), *[part.column(c).take(pa.array(row)) for c in ("id", "vector")]], names=["list", "id", "vector"]
                )

    return vectors.mapInArrow(run, "list int, id long, vector binary")


def best_matches(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` nearest of the vectors, but itself; ties to smaller ids."""
    out = []
    if queries.num_rows and vectors.num_rows:
        q, v = _matrix(queries.column("vector")), _matrix(vectors.column("vector"))
        q_id, v_id = queries.column("id").to_numpy(), vectors.column("id").to_numpy()
        q_unit, v_unit = unit(q), unit(v)
        for at in range(0, len(q), max(1, (1 << 21) // len(v))):
            rows = slice(at, at + max(1, (1 << 21) // len(v)))
            rough = q_unit[rows] @ v_unit.T
            if len(v) > k + 1:  # all that may be among the best, ties included
                least = np.partition(rough, len(v) - k - 1, axis=1)[:, len(v) - k - 1]
                i, j = np.nonzero(rough >= least[:, None] - 1e-9)
            else:
                i, j = (x.ravel() for x in np.indices(rough.shape))
            i += at
            i, j = i[q_id[i] != v_id[j]], j[q_id[i] != v_id[j]]
            score = np.concatenate([cosine(q[a], v[b]) for a, b in zip(np.array_split(i, len(i) // 65536 + 1), np.array_split(j, len(j) // 65536 + 1))])
            order = np.lexsort((v_id[j], -score, i))
            i, j, score = i[order], j[order], score[order]
            rank = np.arange(len(i)) - np.searchsorted(i, i)
            out.append((q_id[i[rank < k]], v_id[j[rank < k]], score[rank < k]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows, in double precision; equal pairs score equally."""
    a, b = a / np.abs(a).max(1, keepdims=True), b / np.abs(b).max(1, keepdims=True)
    return (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))


def usable(vector: Column) -> Column:
    """Neither null nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(table: DataFrame, queries: Column, k: int = 5, settings: Settings = Settings()) -> DataFrame:
    """The ``k`` nearest vectors found for each row of (vec_id, embedding) that
    ``queries`` selects, against all rows: (query_id, rank, vec_id, score).

    Vectors that are null, zero or not finite take no part, nor do those whose
    length differs from the commonest.  Ids must not be null; of repeated ids
    each vector is a candidate, and the best counts."""
    spark = table.sparkSession
    good = table.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    sizes = good.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    good = good.where(F.size("embedding") == sizes[0])

    def flatten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([v.tobytes() for v in values], pa.binary()), batch.column("query")], names=["id", "vector", "query"])

    rows = good.select(F.col("vec_id").cast("long").alias("id"), "embedding", F.coalesce(queries, F.lit(False)).alias("query"))
    rows = written(rows.mapInArrow(flatten, "id long, vector binary, query boolean"), "vectors")
    sample = rows.orderBy(F.xxhash64("id")).limit(settings.sample).select("vector").toArrow()
    lists = int(min(settings.most_lists, max(1, sizes[1] // settings.list_size)))
    visits = max(settings.visits, -(-lists // settings.visited_part))
    graph = spark.sparkContext.broadcast(fit(unit(_matrix(sample.column("vector"))), lists))

    postings = written(_listed(rows.select("id", "vector"), graph, settings.copies, settings.near), "postings")
    # One row for each list.
    parts = F.broadcast(postings.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / settings.part_size).cast("int").alias("parts")))
    postings = postings.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).drop("parts")
    asked = _listed(rows.where("query").select("id", "vector"), graph, visits, settings.reach).join(parts, "list")
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    found = asked.groupBy("list", "part").cogroup(postings.groupBy("list", "part")).applyInArrow(lambda q, v: best_matches(q, v, k), RESULT)
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))  # a vector may be on several lists
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
