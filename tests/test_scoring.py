"""Scoring, top-k and metrics against brute force on hand-made factors."""

import numpy as np
import pytest

from shelfwise.operators import metrics as M
from shelfwise.operators import scoring
from shelfwise.operators.scoring import flatten, nest, predict, top_k, top_k_for_vector
from shelfwise.plans import recommend
from shelfwise.sources.tables import read_table


def test_pair_predictions_and_metrics(spark):
    users = spark.createDataFrame([("u1", [1.0, 0.0]), ("u2", [0.5, 2.0]), ("u3", [0.0, 0.0])], "user_id string, features array<float>")
    items = spark.createDataFrame([("a", [2.5, 0.0]), ("b", [1.0, 1.0]), ("c", [1.0, 3.0])], "isbn string, features array<float>")
    pairs = spark.createDataFrame(
        [("u1", "a", 3.0), ("u1", "b", 1.0), ("u2", "c", 5.0), ("u3", "a", 0.0), ("u4", "a", 7.0), ("u1", "z", 2.0)],
        "user string, item string, label double",
    )
    scored = predict(pairs, users, items)
    got = {(r.user, r.item): r.prediction for r in scored.collect()}
    assert got == {("u1", "a"): 2.5, ("u1", "b"): 1.0, ("u2", "c"): 6.5, ("u3", "a"): 0.0, ("u4", "a"): None, ("u1", "z"): None}
    m = M.evaluate(scored).first()
    assert (m.n_test, m.n_scored, m.n_exact) == (6, 4, 3)
    assert m.rmse == pytest.approx(0.790569, abs=1e-6)
    assert m.accuracy == 0.75
    assert m.one_minus_rmse == pytest.approx(0.209431, abs=1e-6)
    empty = M.evaluate(scored.where("prediction is null")).first()
    assert (empty.n_scored, empty.rmse, empty.accuracy) == (0, None, None)


def brute_top_k(left, right, k, exclude=frozenset()):
    out = {}
    for lk, x in left.items():
        cands = [(-float(np.dot(x, y)), rk) for rk, y in right.items() if (lk, rk) not in exclude]
        cands.sort()
        out[lk] = [(rk, -s) for s, rk in cands[:k]]
    return out


@pytest.mark.parametrize("blocks", [(None, 262_144), (3, 5), (7, 64)])
def test_top_k_matches_brute_force(spark, blocks):
    rng = np.random.default_rng(11)
    left = {f"r{i}": rng.integers(0, 5, size=3) / 4 for i in range(40)}
    right = {f"b{j:03d}": rng.integers(0, 5, size=3) / 4 for j in range(90)}
    left["zero"] = np.zeros(3)  # every book ties for this reader
    right["名"] = np.ones(3)
    excl = {(f"r{i}", f"b{j:03d}") for i in range(0, 40, 3) for j in range(0, 90, 4)} | {("zero", "b000")}
    ldf = spark.createDataFrame([(k, [float(x) for x in v]) for k, v in left.items()], "user_id string, features array<float>")
    rdf = spark.createDataFrame([(k, [float(x) for x in v]) for k, v in right.items()], "isbn string, features array<float>")
    edf = spark.createDataFrame(sorted(excl) + [("r0", "missing")], "user_id string, isbn string")
    for exclude, want in ((None, brute_top_k(left, right, 6)), (edf, brute_top_k(left, right, 6, excl))):
        got = top_k(ldf, rdf, 6, "user_id", "isbn", exclude=exclude, left_block_rows=blocks[0], right_block_rows=blocks[1])
        rows = got.collect()
        mine = {}
        for r in sorted(rows, key=lambda r: (r.user_id, r.rank)):
            mine.setdefault(r.user_id, []).append((r.isbn, r.score))
        assert mine == want
        assert all(r.rank >= 1 for r in rows)


def test_top_k_with_fewer_candidates_than_k(spark):
    ldf = spark.createDataFrame([("r", [1.0])], "user_id string, features array<float>")
    rdf = spark.createDataFrame([("a", [2.0]), ("b", [3.0])], "isbn string, features array<float>")
    got = [(r.rank, r.isbn) for r in top_k(ldf, rdf, 20, "user_id", "isbn").orderBy("rank").collect()]
    assert got == [(1, "b"), (2, "a")]


def test_nest_and_flatten_round_trip(spark):
    ranked = spark.createDataFrame(
        [("u", 2, "b", 1.5), ("u", 1, "a", 2.0), ("v", 1, "c", 0.0)], "user_id string, rank int, isbn string, score double"
    )
    nested = {r.user_id: [(e.isbn, e.score) for e in r.recommendations] for r in nest(ranked).collect()}
    assert nested == {"u": [("a", 2.0), ("b", 1.5)], "v": [("c", 0.0)]}
    assert sorted(tuple(r) for r in flatten(nest(ranked)).collect()) == sorted(tuple(r) for r in ranked.collect())


def test_top_k_for_one_vector_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    right = {f"b{j:03d}": rng.integers(0, 3, size=3) / 2 for j in range(60)}
    rdf = spark.createDataFrame([(k, [float(x) for x in v]) for k, v in right.items()], "isbn string, features array<float>")
    for x in (np.array([0.5, 1.0, 0.0]), np.zeros(3)):
        got = [(r.rank, r.isbn, r.score) for r in top_k_for_vector(rdf, list(x), 7, "isbn").collect()]
        want = brute_top_k({"r": x}, right, 7)["r"]
        assert got == [(i + 1, isbn, score) for i, (isbn, score) in enumerate(want)]


def test_similar_books_match_brute_force(spark, scratch):
    from shelfwise.plans.recommend import similar_books

    rng = np.random.default_rng(9)
    vectors = {f"b{j:02d}": rng.integers(0, 4, size=3) / 4 for j in range(30)}
    vectors["zero"] = np.zeros(3)  # no direction: never listed, never a neighbour
    vectors["twin"] = vectors["b00"] * 2  # same direction as b00
    rows = [(k, [float(x) for x in v]) for k, v in vectors.items()]
    spark.createDataFrame(rows, "isbn string, features array<float>").write.parquet(scratch + "/book_factors.parquet")
    got = {}
    for r in similar_books(spark, scratch, k=5).collect():
        got.setdefault(r.isbn, []).append((r.rank, r.similar_isbn, round(r.score, 9)))
    unit = {k: v / np.linalg.norm(v) for k, v in vectors.items() if np.linalg.norm(v) > 0}
    for isbn, x in unit.items():
        cands = sorted((-round(float(x @ y), 9), other) for other, y in unit.items() if other != isbn)[:5]
        mine = sorted(got[isbn])
        # Cosines equal to nine places may differ in the last bits, so compare
        # the score sequence and check each returned neighbour's own score.
        assert [s for _, _, s in mine] == [-s for s, _ in cands]
        assert all(round(float(x @ unit[other]), 9) == s for _, other, s in mine)
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5] and isbn not in {o for _, o, _ in mine}
    assert "zero" not in got


@pytest.mark.parametrize("k", [1, 20, 500])
def test_skipping_misses_nothing_at_full_reach(monkeypatch, k):
    monkeypatch.setattr(scoring.SkippingBlock, "SEGMENT", 32)
    r = np.random.default_rng(k)
    right, left = r.integers(0, 5, (400, 6)) / 4.0, r.integers(0, 5, (50, 6)) / 4.0
    right[7] = left[3] = 0
    scores = left @ right.T
    row, column, rank = scoring._best_cells(scores.copy(), k)
    found = scoring.SkippingBlock(right, 1.0).best_cells(left, k)
    assert [x.tolist() for x in found] == [x.tolist() for x in (row, column, scores[row, column], rank)]


@pytest.mark.parametrize("masking", [False, True])
def test_ties_and_zero_factors_need_no_more_room_than_lists(monkeypatch, masking):
    """Readers of zeros, and thousands of books with equal factors, tie everywhere."""
    r = np.random.default_rng(3)
    right = np.repeat(r.integers(0, 5, (10, 6)) / 4.0, 900, axis=0)[r.permutation(9000)]
    left = np.concatenate([np.zeros((30, 6)), np.eye(6), r.integers(0, 5, (20, 6)) / 4.0])
    widest, cut = [], scoring.SkippingBlock._cut
    monkeypatch.setattr(scoring, "MOST_CANDIDATES", 5000)
    monkeypatch.setattr(scoring.SkippingBlock, "_cut", lambda self, v, k, row, column: widest.append(len(row)) or cut(self, v, k, row, column))
    scores, masked = left @ right.T, None
    if masking:
        masked = (np.repeat(np.arange(len(left)), 40), np.concatenate([r.choice(9000, 40, replace=False) for _ in left]))
        scores[masked] = -np.inf
    row, column, rank = scoring._best_cells(scores.copy(), 20)
    found = scoring.SkippingBlock(right, copies=None if masking else 20).best_cells(left, 20, masked=masked)
    assert [x.tolist() for x in found] == [x.tolist() for x in (row, column, scores[row, column], rank)]
    assert max(widest) <= 5000 + len(left) * 2 * scoring.SkippingBlock.SEGMENT


def test_most_rows_meet_only_the_first_block(spark, monkeypatch):
    """Books in later blocks cannot reach the lists of readers who found better ones."""
    r = np.random.default_rng(4)
    right = {f"b{j:04d}": r.integers(0, 17, 8) / 16 * (2 if j % 10 == 0 else 0.5) for j in range(2000)}
    left = {f"r{i}": r.integers(0, 17, 8) / 16 for i in range(50)} | {"zero": np.zeros(8)}
    frames = [spark.createDataFrame([(k, v.tolist()) for k, v in d.items()], f"{name} string, features array<float>") for d, name in ((left, "user_id"), (right, "isbn"))]
    kept = []
    monkeypatch.setattr(scoring, "written", lambda df, job: kept.append(df.persist()) or kept[-1])
    got = {}
    for x in sorted(top_k(*frames, 5, "user_id", "isbn", right_block_rows=250).collect()):
        got.setdefault(x.user_id, []).append((x.isbn, x.score))
    assert got == brute_top_k(left, right, 5)
    assert kept[0].where("_rank = 0").selectExpr("coalesce(sum(size(_blocks)), 0)").first()[0] < 50


def test_approximate_lists_keep_their_limits(spark, data_root):
    """At least 95% of the books, and 14 of every reader's 20, score no less than the exact 20th."""
    folder = str(data_root / "sf0.01")
    readers, books = (read_table(spark, folder, name).toPandas() for name in ("reader_factors", "book_factors"))
    scores = np.stack(readers.features).astype(float) @ np.stack(books.features).astype(float).T
    least = dict(zip(readers.user_id, np.partition(scores, -20, axis=1)[:, -20]))
    place = {isbn: i for i, isbn in enumerate(books.isbn)}
    row = {user: i for i, user in enumerate(readers.user_id)}
    found = recommend.approx_topk_all_readers(spark, folder).toPandas()
    assert (found.groupby("user_id").size() == 20).all() and set(found.user_id) == set(readers.user_id)
    assert (found.score == scores[found.user_id.map(row), found.isbn.map(place)]).all()
    good = found.score >= found.user_id.map(least)
    assert good.mean() >= 0.95 and good.groupby(found.user_id).sum().min() >= 14
    ordered = found.sort_values(["user_id", "score", "isbn"], ascending=[True, False, True])
    assert (ordered["rank"] == ordered.groupby("user_id").cumcount() + 1).all()
