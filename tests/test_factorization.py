"""Factor solves: the non-negative solver against brute force, the half-step
against its optimality conditions, and training against planted ratings."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import factorization
from shelfwise.operators.factorization import deal_ratings, fit_als, nnls_few, nnls_many, nnls_normal, solve_side, train_factors


def brute_force_nnls(a, b):
    """Best x >= 0 over every choice of active set (exact for small n)."""
    n = len(b)
    best, best_val = np.zeros(n), 0.0
    for k in range(1, n + 1):
        for free in itertools.combinations(range(n), k):
            idx = list(free)
            z = np.zeros(n)
            z[idx] = np.linalg.solve(a[np.ix_(idx, idx)], b[idx])
            if np.all(z >= -1e-12):
                z = np.maximum(z, 0)
                val = 0.5 * z @ a @ z - b @ z
                if val < best_val:
                    best, best_val = z, val
    return best


@pytest.mark.parametrize("seed", range(25))
def test_nnls_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    n = rng.integers(1, 6)
    m = rng.normal(size=(n + 3, n))
    a = m.T @ m + 0.1 * np.eye(n)
    b = rng.normal(size=n) * 3
    assert np.allclose(nnls_normal(a, b), brute_force_nnls(a, b), atol=1e-9)


def test_nnls_zero_right_side_gives_zero():
    assert np.all(nnls_normal(np.eye(4) * 2, np.zeros(4)) == 0)


def _kkt_gap(x, a, b):
    grad = a @ x - b
    return max(np.abs(grad[x > 0]).max(initial=0.0), (-grad[x == 0]).max(initial=0.0))


def test_solve_side_meets_optimality_with_repeats(spark):
    rng = np.random.default_rng(3)
    items = {f"b{i}": rng.integers(0, 17, size=4) / 16 for i in range(12)}
    rows = []
    for u in range(6):
        for i in rng.choice(12, size=5, replace=False):
            rows.append((f"u{u}", f"b{i}", float(rng.integers(0, 11))))
    rows.append(("u0", "b3", 9.0))
    rows.append(("u0", "b3", 9.0))  # a repeated row counts twice
    rows.append(("u0", "cold", 4.0))  # no factors: ignored
    df = spark.createDataFrame(rows, "u string, b string, label double")
    fixed = spark.createDataFrame([(k, [float(x) for x in v]) for k, v in items.items()], "b string, features array<float>")
    got = {r.u: np.array(r.features, dtype=np.float64) for r in solve_side(df, fixed, "u", "b").collect()}
    for u, x in got.items():
        mine = [(items[b], r) for uu, b, r in rows if uu == u and b in items]
        y = np.array([v for v, _ in mine])
        r = np.array([v for _, v in mine])
        a = y.T @ y + 0.09 * len(mine) * np.eye(4)
        assert np.all(x >= 0)
        assert _kkt_gap(x, a, y.T @ r) < 1e-4 * max(1.0, np.abs(x).max())


def _planted(spark):
    rows = []
    for u in range(120):
        for i in range(80):
            if (u * 7 + i * 13) % 10 < 3:
                rows.append((u, i, float((1 + u % 2) * (1 + i % 3) + (u % 3) * (i % 5) / 2)))
    return spark.createDataFrame(rows, "user int, item int, label double")


@pytest.mark.parametrize("piece_rows", [32_768, 10])  # in pieces, every entity is solved from sums
def test_training_learns_planted_ratings(spark, monkeypatch, piece_rows):
    monkeypatch.setattr(factorization, "PIECE_ROWS", piece_rows)
    df = _planted(spark)
    users, items = fit_als(df, "user", "item", "label", rank=8, max_iter=5, seed=1)
    pred = (
        df.join(users.withColumnRenamed("features", "x"), "user")
        .join(items.withColumnRenamed("features", "y"), "item")
        .select("label", F.aggregate(F.zip_with("x", "y", lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v).alias("p"))
    )
    rmse = pred.select(F.sqrt(F.avg(F.pow(F.col("p") - F.col("label"), 2)))).first()[0]
    mean_rmse = df.select(F.stddev_pop("label")).first()[0]
    assert rmse < 0.5 * mean_rmse
    # The returned user factors are the exact minimizers for the returned item factors.
    y = {r.item: np.array(r.features, dtype=np.float64) for r in items.collect()}
    data = df.collect()
    for r in users.limit(15).collect():
        mine = [(y[d.item], d.label) for d in data if d.user == r.user]
        ym = np.array([v for v, _ in mine])
        lab = np.array([v for _, v in mine])
        a = ym.T @ ym + 0.09 * len(mine) * np.eye(8)
        x = np.array(r.features, dtype=np.float64)
        assert _kkt_gap(x, a, ym.T @ lab) < 1e-3 * max(1.0, np.abs(a @ x).max())


def test_a_stack_of_solves_equals_single_ones():
    rng = np.random.default_rng(3)
    y = rng.normal(size=(200, 12, 6))
    grams = y.transpose(0, 2, 1) @ y + 0.1 * np.eye(6)
    rhs = rng.normal(size=(200, 6)) * 5
    rhs[0] = 0
    want = np.array([nnls_normal(a, b) for a, b in zip(grams, rhs)])
    assert np.allclose(nnls_many(grams, rhs), want, atol=1e-9)
    assert np.allclose(nnls_many(grams, rhs, rounds=1), want, atol=1e-9)  # the rest one by one


def test_systems_with_few_rows_equal_their_normal_equations():
    rng = np.random.default_rng(5)
    y, r, penalty = rng.normal(size=(200, 4, 9)), rng.normal(size=(200, 4)) * 5, rng.uniform(0.1, 1, 200)
    y[:50, 3], r[:50, 3] = 0, 0  # padding
    r[0] = 0
    want = np.array([nnls_normal(a.T @ a + p * np.eye(9), a.T @ b) for a, b, p in zip(y, r, penalty)])
    assert np.allclose(nnls_few(y, r, penalty), want, atol=1e-9)
    assert np.allclose(nnls_few(y, r, penalty, rounds=1), want, atol=1e-9)  # the rest one by one


def test_ratings_dealt_once_serve_several_trainings(spark):
    df = _planted(spark)
    dealt = deal_ratings(df, "user", "item")
    assert dealt.users.is_cached and dealt.items.is_cached
    for rank in (3, 5):
        for found, want in zip(train_factors(dealt, rank=rank, max_iter=2), fit_als(df, "user", "item", rank=rank, max_iter=2)):
            key = found.columns[0]
            found, want = ({r[key]: r.features for r in side.collect()} for side in (found, want))
            assert found.keys() == want.keys()
            assert all(np.allclose(found[k], want[k], atol=1e-5) for k in want)
    dealt.release()
