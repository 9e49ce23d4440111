"""Training jobs: fit the factor model, evaluate it, store it as a bundle and
reuse a stored bundle instead of retraining.

Model settings follow the recommender's defaults: rank 25, 5 alternating
passes, regularization 0.09 scaled by each reader's and book's row count,
non-negative factors, seed 42, and the seeded pair-hash 80/20 split.  The label
is the rating value (the rating text, trimmed, read as a decimal number); the
``label='rating_code'`` mode learns the rating-label dictionary codes instead,
which is what an indexer applied to the rating column produces.

Dictionaries cover all interaction rows and are stored with the factors, so a
reader or book keeps its code for as long as the bundle is used.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import decimal_label, display_line
from shelfwise.operators import dictionary as dicts
from shelfwise.operators import metrics as M
from shelfwise.operators.factorization import MAX_ITER, RANK, REG_PARAM, SEED, fit_als, solve_side
from shelfwise.operators.interactions import drop_invalid_labels, interactions, join_ratings_books, join_ratings_readers
from shelfwise.operators.scoring import predict, top_k
from shelfwise.operators.split import hash_split
from shelfwise.plans.evaluation import stored_model_metrics
from shelfwise.plans.prepare import fitted_dictionaries, ingest_books, ingest_ratings, project_interactions, train_test_split, written_once
from shelfwise.plans.recommend import TOP_K, catalogue_titles, most_active_reader, one_reader_top_k
from shelfwise.session import job_folder, run_folder, written
from shelfwise.sources.bundle import BundleError, load_bundle, save_bundle
from shelfwise.sources.csv import read_csv_with_header
from shelfwise.sources.tables import files_fingerprint, read_table

DEFAULT_PARAMS = {
    "rank": RANK,
    "max_iter": MAX_ITER,
    "reg_param": REG_PARAM,
    "nonnegative": True,
    "seed": SEED,
    "split_seed": 42,
    "train_share": 0.8,
    "label": "value",
}


@dataclass
class TrainedModel:
    reader_factors: DataFrame  # user_id, features
    book_factors: DataFrame  # isbn, features
    params: dict
    rows: DataFrame  # user, item, rating
    split_rows: DataFrame  # user, item, rating, split, label

    @cached_property
    def dictionaries(self) -> dict[str, DataFrame]:
        """For user, item and rating: label, frequency, code."""
        return dicts.fit_dictionaries(self.rows, ["user", "item", "rating"])


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _labelled(rows: DataFrame, label: str, interactions: DataFrame) -> DataFrame:
    if label == "value":
        return rows.withColumn("label", decimal_label("rating")).where(F.col("label").isNotNull())
    if label == "rating_code":
        return dicts.encode(rows, {"rating": dicts.fit_dictionary(interactions, "rating")}).withColumn("label", F.col("rating_code").cast("double")).drop("rating_code")
    raise ValueError(f"unknown label mode {label!r}")


def train_model(spark: SparkSession, data_dir: str, params: dict | None = None) -> TrainedModel:
    """``train_on`` the interaction rows of a data folder."""
    return train_on(project_interactions(spark, data_dir), params)


def train_on(rows: DataFrame, params: dict | None = None) -> TrainedModel:
    """Split the rows of ``(user, item, rating)`` and train factors on the training share."""
    p = {**DEFAULT_PARAMS, **(params or {})}
    rows = written_once(rows)
    split = hash_split(drop_invalid_labels(rows), seed=p["split_seed"], train_share=p["train_share"])
    split_rows = _labelled(split, p["label"], rows)
    train = split_rows.where(F.col("split") == "train")
    users, items = fit_als(train, "user", "item", "label", rank=p["rank"], max_iter=p["max_iter"], reg=p["reg_param"], seed=p["seed"])
    return TrainedModel(users.withColumnRenamed("user", "user_id"), items.withColumnRenamed("item", "isbn"), p, rows, split_rows)


def as_kind_rows(reader_factors: DataFrame, book_factors: DataFrame) -> DataFrame:
    """Both factor tables as ``(kind, id, features)``."""
    return reader_factors.select(F.lit("reader").alias("kind"), F.col("user_id").alias("id"), "features").unionByName(
        book_factors.select(F.lit("book").alias("kind"), F.col("isbn").alias("id"), "features")
    )


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors trained on the rating values of the training rows."""
    m = train_model(spark, data_dir)
    return as_kind_rows(m.reader_factors, m.book_factors)


def als_fit_rating_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors trained on rating-label codes (the commonest rating text is 0)."""
    m = train_model(spark, data_dir, params={"label": "rating_code"})
    return as_kind_rows(m.reader_factors, m.book_factors)


def model_metrics(model: TrainedModel) -> DataFrame:
    """Hold-out metrics of a trained model: n_test, n_scored, rmse, accuracy, one_minus_rmse."""
    test = model.split_rows.where(F.col("split") == "test").select("user", "item", "label")
    scored = predict(test, model.reader_factors, model.book_factors)
    return M.evaluate(scored).select("n_test", "n_scored", "rmse", "accuracy", "one_minus_rmse")


def _params_row(spark: SparkSession, params: dict) -> DataFrame:
    return spark.createDataFrame(
        [(params["rank"], params["max_iter"], float(params["reg_param"]), bool(params["nonnegative"]), params["seed"], params["label"])],
        "rank int, max_iter int, reg_param double, nonnegative boolean, seed bigint, label string",
    )


def store_model(spark: SparkSession, model: TrainedModel, metrics: DataFrame, path: str, fingerprint: str | None = None, overwrite: bool = True) -> DataFrame:
    """Save factors, dictionaries, parameters and metrics as one bundle."""
    parts = {
        "reader_factors": model.reader_factors,
        "book_factors": model.book_factors,
        "reader_dictionary": model.dictionaries["user"],
        "book_dictionary": model.dictionaries["item"],
        "rating_dictionary": model.dictionaries["rating"],
        "params": _params_row(spark, model.params),
        "metrics": metrics,
    }
    return save_bundle(spark, path, parts, params=model.params, overwrite=overwrite, fingerprint=fingerprint)


def train_evaluate_report(spark: SparkSession, data_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Train on the training share, score the held-out rows and report
    n_test, n_scored, rmse, accuracy and one_minus_rmse.  The metrics are stored
    in the model bundle with the factors, dictionaries and parameters."""
    path = bundle_path or run_folder(spark, "train_evaluate_report")
    model = train_model(spark, data_dir)
    store_model(spark, model, model_metrics(model), path)
    return load_bundle(spark, path).part("metrics")


# ---------------------------------------------------------------- reuse

MODEL_TABLES = ["books", "readers", "book_ratings"]


def data_fingerprint(spark: SparkSession, data_dir: str, tables: list[str] = MODEL_TABLES) -> str:
    """Content fingerprint of the input tables: row count and an order-free sum
    of row hashes per table (one partial aggregate per table)."""
    parts = []
    for name in tables:
        df = _t(spark, data_dir, name)
        row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns]).cast("decimal(38,0)"))).first()
        parts.append(f"{name}:{row[0]}:{row[1]}")
    return "|".join(parts)


def _digest(params: dict, data: str) -> str:
    return hashlib.sha256((json.dumps(params, sort_keys=True) + "|" + data).encode("utf-8")).hexdigest()


def load_or_train(spark: SparkSession, data_dir: str, path: str, params: dict | None = None):
    """Reuse the bundle at ``path`` when it is complete and was made from the same
    data and settings; otherwise train, evaluate and store a new version.
    Returns ``(bundle, trained)``."""
    p = {**DEFAULT_PARAMS, **(params or {})}
    files = _digest(p, files_fingerprint(spark, data_dir, MODEL_TABLES))
    content = None
    try:
        bundle = load_bundle(spark, path)
        known = (bundle.fingerprint or ":").split(":")
        if known[0] == files:  # the same files: no table is read
            return bundle, False
        content = _digest(p, data_fingerprint(spark, data_dir))
        if known[1] == content:
            return bundle, False
    except BundleError:
        pass
    content = content or _digest(p, data_fingerprint(spark, data_dir))
    model = train_model(spark, data_dir, p)
    store_model(spark, model, model_metrics(model), path, fingerprint=f"{files}:{content}", overwrite=True)
    return load_bundle(spark, path), True


def model_load_or_train(spark: SparkSession, data_dir: str, bundle_path: str | None = None, params: dict | None = None) -> DataFrame:
    """Load a complete bundle for the same data and settings, or train and store
    one; one row says which happened, with the settings, factor counts and RMSE."""
    path = bundle_path or job_folder(spark, "model_load_or_train", data_dir)
    bundle, trained = load_or_train(spark, data_dir, path, params)
    p = bundle.params
    rmse = bundle.part("metrics").select("rmse")
    return rmse.select(
        F.lit(trained).alias("trained"),
        F.lit(int(p["rank"])).cast("int").alias("rank"),
        F.lit(int(p["max_iter"])).cast("int").alias("max_iter"),
        F.lit(float(p["reg_param"])).cast("double").alias("reg_param"),
        F.lit(int(bundle.row_counts["reader_factors"])).cast("long").alias("n_reader_factors"),
        F.lit(int(bundle.row_counts["book_factors"])).cast("long").alias("n_book_factors"),
        F.col("rmse"),
    )


def recommend_for_reader(
    spark: SparkSession, data_dir: str, reader_id: str | None = None, bundle_path: str | None = None, k: int = TOP_K
) -> DataFrame:
    """Train (or reuse) the model and return one reader's k best trained books,
    ranked, with titles.  Raises ``NoRecommendations`` for a reader without
    factors.  Without ``reader_id`` the most active trained reader is used."""
    path = bundle_path or job_folder(spark, "recommend_for_reader", data_dir)
    bundle, _ = load_or_train(spark, data_dir, path)
    readers = bundle.part("reader_factors")
    rid = reader_id if reader_id is not None else most_active_reader(_t(spark, data_dir, "book_ratings"), readers)
    ranked = one_reader_top_k(readers, rid, bundle.part("book_factors"), k)
    titled = ranked.join(catalogue_titles(_t(spark, data_dir, "books")), "isbn", "left")
    return titled.select("user_id", "rank", "isbn", "title", "score")


# ---------------------------------------------------------------- stored model

def model_save(spark: SparkSession, data_dir: str, bundle_path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Store the stored factor tables as a bundle with the dictionaries, the
    parameters and the hold-out metrics; returns each part's row count."""
    path = bundle_path or run_folder(spark, "model_bundle")
    dictionaries = fitted_dictionaries(spark, data_dir)
    metrics = stored_model_metrics(spark, data_dir).select("n_test", "n_scored", "rmse", "accuracy", "one_minus_rmse")
    parts = {
        "reader_factors": _t(spark, data_dir, "reader_factors"),
        "book_factors": _t(spark, data_dir, "book_factors"),
        "reader_dictionary": dictionaries["user"],
        "book_dictionary": dictionaries["item"],
        "rating_dictionary": dictionaries["rating"],
        "params": _params_row(spark, DEFAULT_PARAMS),
        "metrics": metrics,
    }
    return save_bundle(spark, path, parts, params=DEFAULT_PARAMS, overwrite=overwrite)


def load_factors(spark: SparkSession, bundle_path: str) -> DataFrame:
    """Reader and book factors of a stored bundle as ``(kind, id, features)``.
    Raises ``BundleError`` when the bundle has no manifest."""
    bundle = load_bundle(spark, bundle_path)
    return as_kind_rows(bundle.part("reader_factors"), bundle.part("book_factors"))


def _refine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = train_test_split(spark, data_dir).where(F.col("split") == "train")
    rows = rows.withColumn("label", decimal_label("rating")).where(F.col("label").isNotNull())
    return rows.select(F.col("user").alias("user_id"), F.col("item").alias("isbn"), "label")


def als_refine_from_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """One warm alternating pass from the stored book factors: reader factors
    from stored book factors, then book factors from those readers."""
    books = _t(spark, data_dir, "book_factors")
    rows = _refine_rows(spark, data_dir).join(books.select("isbn"), "isbn", "left_semi")
    readers = solve_side(rows, books, "user_id", "isbn").checkpoint()
    refreshed = solve_side(rows, readers, "isbn", "user_id")
    return as_kind_rows(readers, refreshed)


def unanswered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, isbn, label`` of registered readers without stored factors.  Most
    readers have some, so their ratings are left out before the catalogue is joined."""
    known = _t(spark, data_dir, "reader_factors").select("user_id").hint("shuffle_hash")
    ratings = _t(spark, data_dir, "book_ratings").withColumn("label", decimal_label("book_rating")).where(F.col("label").isNotNull())
    registered = join_ratings_readers(ratings.join(known, "user_id", "left_anti"), _t(spark, data_dir, "readers"))
    return join_ratings_books(registered, _t(spark, data_dir, "books")).select("user_id", "isbn", "label")


def fold_in_reader_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors for readers who have ratings but no stored factors, solved against
    the stored book factors without retraining."""
    rows = written(unanswered_ratings(spark, data_dir), "fold_in")
    books = _t(spark, data_dir, "book_factors")
    return solve_side(rows, books, "user_id", "isbn")


# ---------------------------------------------------------------- from CSV exports

CSV_COLUMNS = {
    "User-ID": "user_id",
    "ISBN": "isbn",
    "Book-Rating": "book_rating",
    "Book-Title": "book_title",
    "Location": "location",
    "Age": "age",
}


def csv_to_recommendations(
    spark: SparkSession, books_csv: str, ratings_csv: str, readers_csv: str, output: str | None = None, k: int = TOP_K
) -> DataFrame:
    """From three CSV exports with header lines (``ISBN, Book-Title, ...``;
    ``User-ID, ISBN, Book-Rating``; ``User-ID, Location, Age``) to every trained
    reader's k best trained books: ``user_id, rank, isbn, title, score``.

    The model, with its metrics on the held-out rows, is stored in
    ``<output>/model`` and the lists in ``<output>/recommendations``."""
    out = output or run_folder(spark, "csv_to_recommendations")
    books, ratings, readers = (read_csv_with_header(spark, path, rename=CSV_COLUMNS) for path in (books_csv, ratings_csv, readers_csv))
    model = train_on(interactions(ratings, books, readers))
    store_model(spark, model, model_metrics(model), f"{out}/model")
    stored = load_bundle(spark, f"{out}/model")
    ranked = top_k(stored.part("reader_factors"), stored.part("book_factors"), k, "user_id", "isbn")
    table = ranked.join(catalogue_titles(books), "isbn", "left").select("user_id", "rank", "isbn", "title", "score")
    save_bundle(spark, f"{out}/recommendations", {"recommendations": table}, params={"k": k}, overwrite=True)
    return load_bundle(spark, f"{out}/recommendations").part("recommendations")


# ---------------------------------------------------------------- scheduled job

def retrain_and_publish(spark: SparkSession, data_dir: str, root: str | None = None, k: int = TOP_K) -> DataFrame:
    """Scheduled job: validate the raw tables, retrain and evaluate the model,
    store the bundle and publish every trained reader's titled top k.

    Writes under ``root``: validated ratings and catalogue, the model bundle and
    the published recommendations (a new version per run).  Returns the
    published recommendations."""
    base = root or run_folder(spark, "retrain_and_publish")
    ratings = ingest_ratings(spark, data_dir, f"{base}/ingest/ratings").where(F.col("problem").isNull())
    catalogue = ingest_books(spark, data_dir, f"{base}/ingest/books")
    model = train_on(interactions(ratings, catalogue, _t(spark, data_dir, "readers")))
    store_model(spark, model, model_metrics(model), f"{base}/model", overwrite=True)
    bundle = load_bundle(spark, f"{base}/model")
    books = _t(spark, data_dir, "books")
    readers = bundle.part("reader_factors").join(_t(spark, data_dir, "readers").select("user_id"), "user_id", "left_semi")
    candidates = bundle.part("book_factors").join(books.select("isbn"), "isbn", "left_semi")
    ranked = top_k(readers, candidates, k, "user_id", "isbn")
    table = ranked.join(catalogue_titles(books), "isbn", "left").select(
        "user_id", "rank", "isbn", "score", "title", display_line("title", "isbn", "rank").alias("display")
    )
    save_bundle(spark, f"{base}/published", {"recommendations": table}, params={"k": k}, overwrite=True)
    return load_bundle(spark, f"{base}/published").part("recommendations")
