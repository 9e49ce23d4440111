"""Training jobs on the smallest tables: reuse of stored bundles, the error for
a reader without recommendations, and the shape of a recommendation list."""

import pytest

from shelfwise.plans import recommend, training


def test_load_or_train_trains_once_then_reuses(spark, small_dir, scratch):
    path = scratch + "/bundle"
    first = training.model_load_or_train(spark, small_dir, path).first()
    second = training.model_load_or_train(spark, small_dir, path).first()
    assert (first.trained, second.trained) == (True, False)
    assert (first.n_reader_factors, first.n_book_factors, first.rmse) == (
        second.n_reader_factors,
        second.n_book_factors,
        second.rmse,
    )
    assert (first.rank, first.max_iter, first.reg_param) == (25, 5, 0.09)
    changed = training.model_load_or_train(spark, small_dir, path, params={"reg_param": 0.1}).first()
    assert changed.trained and changed.reg_param == 0.1


def test_recommend_for_reader_lists_and_errors(spark, small_dir, scratch):
    path = scratch + "/bundle"
    rows = training.recommend_for_reader(spark, small_dir, bundle_path=path).collect()
    assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1)) and len(rows) == 20
    ordered = sorted(rows, key=lambda r: r.rank)
    assert all(a.score >= b.score >= 0 for a, b in zip(ordered, ordered[1:]))
    assert len({r.isbn for r in rows}) == 20
    again = training.recommend_for_reader(spark, small_dir, reader_id=rows[0].user_id, bundle_path=path).collect()
    assert [(r.rank, r.isbn, r.score) for r in sorted(again, key=lambda r: r.rank)] == [(r.rank, r.isbn, r.score) for r in ordered]
    with pytest.raises(ValueError, match="No recommendations found for user ID no-such-reader."):
        training.recommend_for_reader(spark, small_dir, reader_id="no-such-reader", bundle_path=path)
    with pytest.raises(ValueError, match="No recommendations found for user ID  808 ."):
        recommend.recommend_one_reader(spark, small_dir, reader_id=" 808 ")
