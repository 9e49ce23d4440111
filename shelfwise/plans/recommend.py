"""Recommendation jobs over a factor model: per-reader and per-book top-k,
titled and formatted lists, request answering and batch publishing.

Scores are dot products of reader and book factors; ties break by the other
key ascending in code-point order, so every list is repeatable.  All top-k work
goes through the blocked scorer, which never materializes all reader-book
pairs.  Lists for one reader are computed for that reader only: the filter is
applied before scoring, not after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import display_line
from shelfwise.operators import reports as R
from shelfwise.operators.interactions import filter_items_in
from shelfwise.operators.scoring import flatten, nest, top_k, top_k_for_vector
from shelfwise.operators.validation import valid_ratings
from shelfwise.plans.prepare import project_interactions
from shelfwise.session import job_folder
from shelfwise.sources.bundle import load_bundle, save_bundle
from shelfwise.sources.tables import read_table

TOP_K = 20
APPROXIMATE_REACH = 0.85  # misses about one book in a thousand


class NoRecommendations(ValueError):
    """Raised when a reader has no recommendation list."""

    def __init__(self, reader_id: str):
        super().__init__(f"No recommendations found for user ID {reader_id}.")
        self.reader_id = reader_id


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def catalogue_titles(books: DataFrame) -> DataFrame:
    """One title per ISBN (the smallest non-null one, so repeats of an ISBN in
    the catalogue never multiply recommendations)."""
    return books.groupBy("isbn").agg(F.min("book_title").alias("title"))


def most_active_reader(ratings: DataFrame, eligible: DataFrame) -> str:
    """The eligible reader with the most rating rows (ties by id): the default
    reader for single-reader jobs.  Brings back one row."""
    # Counting first shrinks the ratings to one row per reader before the join.
    counts = ratings.groupBy("user_id").count().join(eligible.select("user_id"), "user_id", "left_semi")
    row = counts.orderBy(F.col("count").desc(), F.col("user_id").asc()).select("user_id").first()
    if row is None:
        row = eligible.select("user_id").orderBy("user_id").first()
    if row is None:
        raise NoRecommendations("<none>")
    return row.user_id


def first_reader(eligible: DataFrame) -> str:
    """The eligible reader with the smallest id: a cheap repeatable default."""
    row = eligible.agg(F.min("user_id")).first()
    if row is None or row[0] is None:
        raise NoRecommendations("<none>")
    return row[0]


# ---------------------------------------------------------------- all readers

def topk_all_readers(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """For every reader with factors, the k best books among all books with factors."""
    return top_k(_t(spark, data_dir, "reader_factors"), _t(spark, data_dir, "book_factors"), k, "user_id", "isbn")


def recommendations_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reader holding its ranked list of (isbn, score)."""
    return nest(topk_all_readers(spark, data_dir))


def flatten_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested lists back to one row per reader, rank and book."""
    return flatten(recommendations_nested(spark, data_dir))


def join_book_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked recommendations with catalogue titles; a book missing from the
    catalogue drops out, a book with k catalogue rows appears k times."""
    books = _t(spark, data_dir, "books").select("isbn", F.col("book_title").alias("title"))
    return topk_all_readers(spark, data_dir).join(books, "isbn", "inner").select(
        "user_id", "rank", "isbn", "score", "title"
    )


def format_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered console lines and unnumbered web lines for titled recommendations."""
    titled = join_book_titles(spark, data_dir)
    return titled.select(
        "user_id",
        "rank",
        "isbn",
        display_line("title", "isbn", "rank").alias("line"),
        display_line("title", "isbn").alias("web_line"),
    )


def topk_readers_per_book(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """For every book with factors, the k readers with the highest score."""
    ranked = top_k(_t(spark, data_dir, "book_factors"), _t(spark, data_dir, "reader_factors"), k, "isbn", "user_id")
    return ranked.select("isbn", "rank", "user_id", "score")


def topk_excluding_rated(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Per-reader top k leaving out every book the reader has a rating row for."""
    rated = _t(spark, data_dir, "book_ratings").where(F.col("user_id").isNotNull() & F.col("isbn").isNotNull())
    return top_k(
        _t(spark, data_dir, "reader_factors"),
        _t(spark, data_dir, "book_factors"),
        k,
        "user_id",
        "isbn",
        exclude=rated.select("user_id", "isbn"),
    )


def approx_topk_all_readers(spark: SparkSession, data_dir: str, k: int = TOP_K, reach: float = APPROXIMATE_REACH) -> DataFrame:
    """Per-reader top k for serving at full scale: books whose score is unlikely to be
    among the best are skipped.  Returned scores are exact; a few books may be missed."""
    return top_k(_t(spark, data_dir, "reader_factors"), _t(spark, data_dir, "book_factors"), k, "user_id", "isbn", reach=reach)


def unit_factors(factors: DataFrame, key: str, features: str = "features") -> DataFrame:
    """Factors scaled to unit length (``key, features`` as doubles); rows whose
    factors are all zero have no direction and are left out."""
    norm = F.sqrt(F.aggregate(F.col(features), F.lit(0.0), lambda acc, v: acc + v.cast("double") * v.cast("double")))
    scaled = factors.select(F.col(key), F.col(features), norm.alias("_norm")).where(F.col("_norm") > 0)
    return scaled.select(F.col(key), F.transform(features, lambda v: v.cast("double") / F.col("_norm")).alias(features))


def similar_books(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """For every book with factors, the k other books whose factors point most
    the same way (cosine similarity), ties by isbn: ``isbn, rank,
    similar_isbn, score``.  The exact blocked scorer runs on unit vectors with
    each book's pair with itself excluded."""
    unit = unit_factors(_t(spark, data_dir, "book_factors"), "isbn")
    others = unit.select(F.col("isbn").alias("similar_isbn"), "features")
    itself = unit.select("isbn", F.col("isbn").alias("similar_isbn"))
    ranked = top_k(unit, others, k, "isbn", "similar_isbn", exclude=itself)
    return ranked.select("isbn", "rank", "similar_isbn", "score")


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the model's book set the per-reader lists reach."""
    readers = _t(spark, data_dir, "reader_factors")
    books = _t(spark, data_dir, "book_factors")
    n_recommended = topk_all_readers(spark, data_dir).select("isbn").distinct().agg(F.count(F.lit(1))).scalar()
    n_books = books.agg(F.count(F.lit(1))).scalar()
    counts = readers.agg(F.count(F.lit(1)).alias("n_readers"))
    return counts.select(
        "n_readers",
        n_books.alias("n_books"),
        n_recommended.alias("n_recommended"),
        F.try_divide(n_recommended, n_books).cast("double").alias("coverage"),
    )


# ---------------------------------------------------------------- catalogue lists

def reader_vector(factors: DataFrame, reader_id: str) -> list[float]:
    """The factor vector of one reader (reader ids are unique, so this brings one
    row of factors to the driver).  Raises ``NoRecommendations`` when the reader
    has no factors."""
    row = factors.where(F.col("user_id") == F.lit(reader_id)).select("features").first()
    if row is None:
        raise NoRecommendations(reader_id)
    return list(row.features)


def one_reader_top_k(factors: DataFrame, reader_id: str, candidates: DataFrame, k: int = TOP_K) -> DataFrame:
    """``user_id, rank, isbn, score``: one reader's k best candidates."""
    ranked = top_k_for_vector(candidates, reader_vector(factors, reader_id), k, "isbn")
    return ranked.select(F.lit(reader_id).alias("user_id"), "rank", "isbn", "score")


def _served_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered readers with stored factors: ``user_id, features``."""
    return _t(spark, data_dir, "reader_factors").join(
        _t(spark, data_dir, "readers").select("user_id"), "user_id", "left_semi"
    )


def _candidate_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books with factors that are in the catalogue: ``isbn, features``."""
    return _t(spark, data_dir, "book_factors").join(_t(spark, data_dir, "books").select("isbn"), "isbn", "left_semi")


def titled_top_k(
    readers: DataFrame, candidates: DataFrame, books: DataFrame, k: int = TOP_K, sizes: tuple[int, int] | None = None
) -> DataFrame:
    """``user_id, rank, isbn, score, title`` for the given readers."""
    ranked = top_k(readers, candidates, k, "user_id", "isbn", sizes=sizes)
    return ranked.join(catalogue_titles(books), "isbn", "left").select("user_id", "rank", "isbn", "score", "title")


def recommend_all_readers_titled(spark: SparkSession, data_dir: str, output: str | None = None, k: int = TOP_K) -> DataFrame:
    """Batch job: every served reader's k best catalogue books with titles and a
    display line.  Published as a new version of the output table, which
    replaces the previous run's output for readers of the table."""
    out = output or job_folder(spark, "recommend_all_readers_titled", data_dir)
    titled = titled_top_k(_served_readers(spark, data_dir), _candidate_books(spark, data_dir), _t(spark, data_dir, "books"), k)
    table = titled.withColumn("display", display_line("title", "isbn", "rank"))
    save_bundle(spark, out, {"recommendations": table}, params={"k": k}, overwrite=True)
    return load_bundle(spark, out).part("recommendations")


def recommend_one_reader(spark: SparkSession, data_dir: str, reader_id: str | None = None, k: int = TOP_K) -> DataFrame:
    """One reader's k best catalogue books from the stored model, resolved by the
    reader's own id (by default the served reader with the smallest id).
    Raises ``NoRecommendations`` when the reader is not a registered reader with
    factors."""
    served = _served_readers(spark, data_dir)
    rid = reader_id if reader_id is not None else first_reader(served)
    ranked = one_reader_top_k(served, rid, _candidate_books(spark, data_dir), k)
    titled = ranked.join(catalogue_titles(_t(spark, data_dir, "books")), "isbn", "left")
    return titled.select("user_id", "rank", "isbn", "title", "score")


def recommend_requests(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Answer every request in ``rec_requests``; see ``answer_requests``."""
    return answer_requests(
        _t(spark, data_dir, "rec_requests"),
        _served_readers(spark, data_dir),
        _candidate_books(spark, data_dir),
        _t(spark, data_dir, "books"),
        k,
    )


def answer_requests(requests: DataFrame, served: DataFrame, candidates: DataFrame, books: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each request gets its reader's k best books (status 'ok'), or one row with
    status 'missing_user_id' (null or empty id) or 'no_recommendations'.

    The typed id is compared exactly.  Lists are computed once per distinct
    requested reader, then joined back, so a reader asking many times costs one
    list; adaptive execution splits the join partition of a very frequent
    reader."""
    req = requests.select("request_id", "user_id")
    served_ids = served.select("user_id").withColumn("_served", F.lit(True))
    flagged = req.join(served_ids, "user_id", "left").withColumn(
        "status",
        F.when(F.col("user_id").isNull() | (F.col("user_id") == ""), F.lit("missing_user_id"))
        .when(F.col("_served"), F.lit("ok"))
        .otherwise(F.lit("no_recommendations")),
    )
    wanted = served.join(flagged.where(F.col("status") == "ok").select("user_id").distinct(), "user_id", "left_semi")
    lists = titled_top_k(wanted, candidates, books, k)
    ok = flagged.where(F.col("status") == "ok").join(lists, "user_id", "inner").select(
        "request_id", "user_id", "status", "rank", "isbn", "title", "score"
    )
    other = flagged.where(F.col("status") != "ok").select(
        "request_id",
        "user_id",
        "status",
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("isbn"),
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("double").alias("score"),
    )
    return ok.unionByName(other)


def cold_reader_answers(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Answer every request, giving registered readers without factors the list of
    popular books.  ``status`` says which list was used: 'personal' or 'popular'."""
    answers = recommend_requests(spark, data_dir, k).withColumn(
        "status", F.when(F.col("status") == "ok", F.lit("personal")).otherwise(F.col("status"))
    )
    books = _t(spark, data_dir, "books")
    titled = popular_books_topk(spark, data_dir, k).join(catalogue_titles(books), "isbn", "left")
    # The popular list is one value of at most k entries.
    popular = titled.agg(F.collect_list(F.struct("rank", "isbn", "title"))).scalar()
    readers = _t(spark, data_dir, "readers").select("user_id", F.lit(True).alias("_registered"))
    marked = answers.join(readers, "user_id", "left").withColumn(
        "_popular", F.when((F.col("status") == "no_recommendations") & F.col("_registered"), popular)
    )
    return marked.select("*", F.explode_outer("_popular").alias("_p")).select(
        "request_id",
        "user_id",
        F.when(F.col("_p").isNotNull(), F.lit("popular")).otherwise(F.col("status")).alias("status"),
        *[F.coalesce(F.col(f"_p.{c}"), F.col(c)).alias(c) for c in ("rank", "isbn", "title")],
        "score",
    )


def filter_books_in(spark: SparkSession, data_dir: str, reader_id: str | None = None, k: int = TOP_K) -> DataFrame:
    """Interaction rows whose book is among the books recommended to one reader
    (from all books with factors); empty when the reader has no factors."""
    readers = _t(spark, data_dir, "reader_factors")
    rid = reader_id if reader_id is not None else most_active_reader(_t(spark, data_dir, "book_ratings"), readers)
    if readers.where(F.col("user_id") == F.lit(rid)).isEmpty():
        picked = readers.sparkSession.createDataFrame([], "isbn string")
    else:
        picked = one_reader_top_k(readers, rid, _t(spark, data_dir, "book_factors"), k).select("isbn")
    return filter_items_in(project_interactions(spark, data_dir), picked, "item", "isbn")


def popular_books_topk(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k catalogue books with the most distinct readers giving an explicit rating."""
    return R.popular_books(valid_ratings(_t(spark, data_dir, "book_ratings")), _t(spark, data_dir, "books"), k)
