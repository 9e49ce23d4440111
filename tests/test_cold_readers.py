"""Requests of readers without factors get the popular books; all others keep their answers."""

from shelfwise.plans import recommend


def test_cold_readers_get_the_popular_list(spark, small_dir):
    got = recommend.cold_reader_answers(spark, small_dir).collect()
    plain = recommend.recommend_requests(spark, small_dir).collect()
    popular = sorted((r["rank"], r.isbn) for r in recommend.popular_books_topk(spark, small_dir).collect())
    cold = {r.request_id for r in got if r.status == "popular"}
    readers = {r.user_id for r in spark.read.parquet(f"{small_dir}/readers.parquet").collect()}
    assert cold == {r.request_id for r in plain if r.status == "no_recommendations" and r.user_id in readers} and cold
    for request in cold:
        assert sorted((r["rank"], r.isbn) for r in got if r.request_id == request) == popular
    kept = [str(tuple(r)).replace("'personal'", "'ok'") for r in got if r.request_id not in cold]
    assert sorted(kept) == sorted(str(tuple(r)) for r in plain if r.request_id not in cold)
