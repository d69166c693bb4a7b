"""Report and lookup jobs over a data folder.

Each job reads the raw tables it needs from ``data_dir`` (one Parquet table
per name), types them under the fixed schemas, and returns the result
DataFrame lazily: nothing is collected, the caller decides how to consume it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.operators import catalog, forms, model, ratings, requests, topk, visits
from reelrank.plans.storage import REJECTED_PAIRS_TABLE, new_store
from reelrank.sources import tables


# Catalogue


def movie_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per movie id, for joins that must not fan out."""
    return catalog.movie_dimension(tables.movies(spark, data_dir))


def genres_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue row's genres with the pipe separator turned into a comma."""
    return catalog.genres_normalize(tables.movies(spark, data_dir))


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles shared by several movie ids."""
    return catalog.title_collisions(tables.movies(spark, data_dir))


def catalogue_factor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed movies without stored factors, and stored factors of unlisted movies."""
    return catalog.catalogue_factor_gaps(
        tables.movies(spark, data_dir), tables.item_factors(spark, data_dir)
    )


# Ratings


def training_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows and columns the factor model trains on."""
    return ratings.training_input(tables.ratings(spark, data_dir))


def max_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest user id with a rating (the home page figure)."""
    return ratings.max_user_id(tables.ratings(spark, data_dir))


def rated_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids of rated movies."""
    return ratings.rated_movie_ids(tables.ratings(spark, data_dir))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: ratings, raters and rating summary."""
    return ratings.movie_rating_stats(tables.ratings(spark, data_dir))


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: rated movies, ratings and mean rating."""
    return ratings.genre_rating_stats(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def user_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rating counts, mean rating and activity span."""
    return ratings.user_activity_stats(tables.ratings(spark, data_dir))


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-rated listed movies."""
    return ratings.top_rated_movies(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most-rated movies of each genre."""
    return ratings.top_movies_per_genre(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movie ids missing from the catalogue."""
    return ratings.orphan_ratings(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def repeated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and movie pairs rated in more than one row."""
    return ratings.repeated_ratings(tables.ratings(spark, data_dir))


def rating_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct rating value."""
    return ratings.rating_value_histogram(tables.ratings(spark, data_dir))


def ratings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume and mean of ratings."""
    return ratings.ratings_by_month(tables.ratings(spark, data_dir))


def rating_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean rating, share of off-scale values and change of the mean."""
    return ratings.rating_drift_by_month(tables.ratings(spark, data_dir))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per movie."""
    return ratings.approx_distinct_raters(tables.ratings(spark, data_dir))


def approx_rating_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median rating per movie."""
    return ratings.approx_rating_median(tables.ratings(spark, data_dir))


def stale_model_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with valid ratings the stored model cannot serve."""
    return ratings.stale_model_users(tables.ratings(spark, data_dir), tables.user_factors(spark, data_dir))


# Request log and routes


def user_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested user, whether they have any rating."""
    return requests.user_known(tables.requests(spark, data_dir), tables.ratings(spark, data_dir))


def movie_title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles of the movies asked for on the movie route."""
    return requests.movie_title_lookup(tables.requests(spark, data_dir), tables.movies(spark, data_dir))


def movie_route_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response body of each movie request."""
    return requests.movie_route_json(tables.requests(spark, data_dir), tables.movies(spark, data_dir))


def user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rating rows of each history-route user."""
    return requests.user_ratings(tables.requests(spark, data_dir), tables.ratings(spark, data_dir))


def user_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history-route user's ratings with titles."""
    return requests.user_rating_history(
        tables.requests(spark, data_dir), tables.ratings(spark, data_dir), tables.movies(spark, data_dir)
    )


def user_ratings_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response body of each history request."""
    return requests.user_ratings_json(
        tables.requests(spark, data_dir), tables.ratings(spark, data_dir), tables.movies(spark, data_dir)
    )


def predict_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted rating of each requested (user, movie) pair from the stored model."""
    return requests.predict_route(
        tables.requests(spark, data_dir),
        tables.user_factors(spark, data_dir),
        tables.item_factors(spark, data_dir),
    )


def factor_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored vectors of the users and movies named in predict and recommend requests."""
    return requests.factor_lookup(
        tables.requests(spark, data_dir),
        tables.user_factors(spark, data_dir),
        tables.item_factors(spark, data_dir),
    )


def route_answerability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, logged requests and how many the current data can answer."""
    return requests.route_answerability(
        tables.requests(spark, data_dir),
        tables.ratings(spark, data_dir),
        tables.movies(spark, data_dir),
        tables.user_factors(spark, data_dir),
        tables.item_factors(spark, data_dir),
    )


def request_route_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily requests, users and posts per route."""
    return requests.request_route_daily(tables.requests(spark, data_dir))


def busiest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty users making the most requests."""
    return requests.busiest_users(tables.requests(spark, data_dir))


def cold_start_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users asking for personal results who are unknown to ratings and model."""
    return requests.cold_start_requests(
        tables.requests(spark, data_dir), tables.ratings(spark, data_dir), tables.user_factors(spark, data_dir)
    )


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct requesting users per day."""
    return requests.approx_daily_active_users(tables.requests(spark, data_dir))


def history_with_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """History users' real ratings beside the stored model's predictions."""
    return requests.history_with_predictions(
        tables.requests(spark, data_dir),
        tables.ratings(spark, data_dir),
        tables.user_factors(spark, data_dir),
        tables.item_factors(spark, data_dir),
    )


# Stored model


def recommend_unrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five movies per user of the stored model, leaving out movies already rated."""
    rated = tables.ratings(spark, data_dir).select("userID", "movieID")
    return topk.recommend(
        tables.user_factors(spark, data_dir), tables.item_factors(spark, data_dir), rated=rated
    )


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users get each movie in their top five, and at rank one."""
    return topk.coverage(
        topk.recommend(tables.user_factors(spark, data_dir), tables.item_factors(spark, data_dir))
    )


def recommend_route_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five titles for each user asked for on the recommend route."""
    asked = requests.asked_users(tables.requests(spark, data_dir), "recommend")
    users = tables.user_factors(spark, data_dir).join(
        asked.select(F.col("user_id").cast(T.IntegerType()).alias("id")), "id", "left_semi"
    )
    recs = topk.recommend(users, tables.item_factors(spark, data_dir))
    titled = topk.with_titles(recs, catalog.movie_titles(tables.movies(spark, data_dir)))
    return titled.select(
        F.col("userID").cast(T.LongType()).alias("user_id"), "rank", "movieID", "title", "score"
    )


def saved_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the stored model on the valid ratings it can score."""
    rows = ratings.training_input(tables.ratings(spark, data_dir))
    return model.error_summary(
        model.scored(rows, tables.user_factors(spark, data_dir), tables.item_factors(spark, data_dir))
    )


def fold_in_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five for users the stored model lacks, from their folded-in vectors.

    New raters are served from the stored movie vectors right away, before
    the next refit puts them in the model.
    """
    folded = model.fold_in(
        ratings.training_input(tables.ratings(spark, data_dir)),
        tables.user_factors(spark, data_dir),
        tables.item_factors(spark, data_dir),
    ).select(F.col("userID").alias("id"), "features")
    # The top-k counts its users before it scores them; read back from storage, they are folded in once.
    store = new_store(spark, "fold-in")
    folded = store.read("folded", store.write(folded, "folded"))
    return topk.recommend(folded, tables.item_factors(spark, data_dir))


def user_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors for users missing from the stored model, movie vectors held fixed."""
    return model.fold_in(
        ratings.training_input(tables.ratings(spark, data_dir)),
        tables.user_factors(spark, data_dir),
        tables.item_factors(spark, data_dir),
    )


# Rating forms


def form_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each form split into ordered (movie, rating) text pairs."""
    return forms.form_pairs(tables.forms(spark, data_dir))


def form_ratings_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form pairs as typed rating rows, accepted or rejected with a reason; rejected ones are stored too."""
    parsed = forms.form_ratings_parse(tables.forms(spark, data_dir))
    new_store(spark, "form-ratings").write(forms.rejected(parsed), REJECTED_PAIRS_TABLE)
    return parsed


def new_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form submitters who had no rating before their forms were appended."""
    return forms.new_user_ids(tables.forms(spark, data_dir), tables.ratings(spark, data_dir))


def form_submitter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submitter: forms, accepted and rejected pairs, and whether new."""
    raw = tables.forms(spark, data_dir)
    return forms.form_submitter_summary(raw, forms.form_ratings_parse(raw), tables.ratings(spark, data_dir))


def late_form_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, submissions that reached the log late and how late."""
    return forms.late_form_report(tables.forms(spark, data_dir))


def form_last_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether recommendations lead to ratings: each form with its user's last recommend request before it."""
    return visits.form_last_recommendation(tables.forms(spark, data_dir), tables.requests(spark, data_dir))


def request_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each starting week come back in later weeks."""
    return visits.request_retention(tables.requests(spark, data_dir))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most visits at one moment of each day."""
    return visits.peak_concurrent_sessions(visits.sessions(tables.requests(spark, data_dir)))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and users by day, route and method, with all subtotals."""
    return visits.traffic_cube(tables.requests(spark, data_dir))
