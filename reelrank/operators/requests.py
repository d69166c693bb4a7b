"""Operators answering the service's routes for a whole request log at once.

The service answers one request at a time; here every route's data work runs
for all logged requests in one job: the ids asked for are reduced to distinct
sets first (a request id logged twice counts once, a user asking a hundred
times is looked up once), then semi, anti or left joins against ratings,
catalogue and factors replace per-request lookups.

One monitoring account makes a large share of the requests. Reducing the log
to distinct ids, or to per-(route, user, movie) counts, before any join keeps
that hot user from loading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.bodies import id_title_object
from reelrank.functions.times import utc_day
from reelrank.functions.scoring import dot
from reelrank.operators.catalog import movie_titles
from reelrank.operators.ratings import TYPED_RATINGS_SQL, VALID_RATINGS_SQL, training_input
from reelrank.operators.sizing import broadcast_if_small
from reelrank.operators.sketches import approx_distinct
from reelrank.schemas import FORM_TIMESTAMP


def on_route(requests: DataFrame, *routes: str) -> DataFrame:
    """Requests on any of ``routes`` (all requests when none is named)."""
    return requests.where(F.col("route").isin(*routes)) if routes else requests


def unique_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """``request_id`` and ``columns`` of each request once (rows logged twice are identical copies)."""
    return requests.select("request_id", *columns).distinct()


def asked_users(requests: DataFrame, *routes: str) -> DataFrame:
    """Distinct non-NULL ``user_id`` of the requests on ``routes``."""
    return (
        on_route(requests, *routes)
        .where(F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
    )


def user_known(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """``user_id, known`` for each distinct requested user: has any rating row."""
    raters = ratings.select(F.col("userID").cast(T.LongType()).alias("user_id"), F.lit(True).alias("k"))
    raters = raters.where(F.col("user_id").isNotNull()).distinct()
    return (
        asked_users(requests)
        .join(raters, "user_id", "left")
        .select("user_id", F.coalesce(F.col("k"), F.lit(False)).alias("known"))
    )


USER_KNOWN_SQL = """
SELECT DISTINCT user_id, user_id IN (SELECT userID FROM movie_ratings WHERE userID IS NOT NULL) AS known
FROM api_requests WHERE user_id IS NOT NULL
"""


def movie_title_lookup(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """``movie_id, title`` for each distinct movie asked for on the movie route and listed."""
    asked = (
        on_route(requests, "movie")
        .where(F.col("movie_id").isNotNull())
        .select("movie_id")
        .distinct()
    )
    titles = movie_titles(movies).select(
        F.col("movieID").cast(T.LongType()).alias("movie_id"), "title"
    )
    return asked.join(titles, "movie_id")


_TITLES_SQL = """
SELECT CAST(movieID AS BIGINT) AS movie_id, min(title) AS title
FROM movie_catalog WHERE movieID IS NOT NULL GROUP BY movieID
"""

MOVIE_TITLE_LOOKUP_SQL = f"""
SELECT DISTINCT r.movie_id, t.title FROM api_requests r JOIN ({_TITLES_SQL}) t ON r.movie_id = t.movie_id
WHERE r.route = 'movie'
"""


def movie_route_json(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """``request_id, body`` of each movie request for a listed movie: ``{"<id>":"<title>"}``."""
    asked = unique_requests(on_route(requests, "movie").where(F.col("movie_id").isNotNull()), "movie_id")
    titles = movie_titles(movies).select(
        F.col("movieID").cast(T.LongType()).alias("movie_id"), "title"
    )
    return asked.join(broadcast_if_small(titles), "movie_id").select(
        "request_id", id_title_object(F.col("movie_id"), F.col("title")).alias("body")
    )


def user_ratings(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every rating row (any value) of each distinct user asked for on the history route."""
    users = asked_users(requests, "history")
    rows = ratings.select(
        F.col("userID").cast(T.LongType()).alias("user_id"), "movieID", "rating"
    )
    return rows.join(users, "user_id", "left_semi")


USER_RATINGS_SQL = f"""
SELECT CAST(userID AS BIGINT) AS user_id, movieID, rating FROM ({TYPED_RATINGS_SQL})
WHERE userID IN (SELECT user_id FROM api_requests WHERE route = 'history')
"""


def user_rating_history(requests: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each history user's rating rows with titles; unknown or NULL movies get a NULL title."""
    rows = ratings.select(
        F.col("userID").cast(T.LongType()).alias("user_id"), "movieID", "rating", "timestamp"
    ).join(asked_users(requests, "history"), "user_id", "left_semi")
    titles = broadcast_if_small(movie_titles(movies))
    return rows.join(titles, "movieID", "left").select(
        "user_id", "movieID", "rating", "timestamp", "title"
    )


USER_RATING_HISTORY_SQL = f"""
SELECT CAST(r.userID AS BIGINT) AS user_id, r.movieID, r.rating, r."timestamp", t.title
FROM ({TYPED_RATINGS_SQL}) r
LEFT JOIN (SELECT CAST(movieID AS INTEGER) AS movieID, min(title) AS title FROM movie_catalog
           WHERE movieID IS NOT NULL GROUP BY 1) t ON r.movieID = t.movieID
WHERE r.userID IN (SELECT user_id FROM api_requests WHERE route = 'history')
"""


def user_ratings_json(requests: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``user_id, body``: each history user's ``{title: rating}`` JSON object.

    Rows with a NULL title or a NULL or NaN rating are skipped. One member per
    exact title: the row greatest by (form-entered, timestamp with NULL lowest,
    movieID, rating), so ratings entered through the form win. Members are
    sorted by title; a user left with no rows gets ``{}``.
    """
    history = user_rating_history(requests, ratings, movies).where(
        F.col("title").isNotNull() & F.col("rating").isNotNull() & ~F.isnan("rating")
    )
    preference = F.struct(
        (F.col("timestamp") == FORM_TIMESTAMP).alias("form"),
        F.col("timestamp").isNotNull().alias("timed"),
        F.col("timestamp"),
        F.col("movieID"),
        F.col("rating"),
    )
    per_title = history.groupBy("user_id", "title").agg(
        F.max_by(F.col("rating"), preference).alias("rating")
    )
    # A user's members are bounded by the catalogue's distinct titles.
    bodies = per_title.groupBy("user_id").agg(
        F.to_json(
            F.map_from_entries(F.array_sort(F.collect_list(F.struct("title", "rating"))))
        ).alias("body")
    )
    return (
        asked_users(requests, "history")
        .join(bodies, "user_id", "left")
        .select("user_id", F.coalesce(F.col("body"), F.lit("{}")).alias("body"))
    )


def predict_route(requests: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """``user_id, movie_id, prediction`` for each distinct predict pair with both vectors."""
    pairs = (
        on_route(requests, "predict")
        .where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
        .select("user_id", "movie_id")
        .distinct()
    )
    users = user_factors.select(F.col("id").cast(T.LongType()).alias("user_id"), F.col("features").alias("u"))
    items = item_factors.select(F.col("id").cast(T.LongType()).alias("movie_id"), F.col("features").alias("i"))
    return (
        pairs.join(users, "user_id")
        .join(broadcast_if_small(items), "movie_id")
        .select("user_id", "movie_id", dot(F.col("u"), F.col("i")).alias("prediction"))
    )


def factor_lookup(requests: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """``side, id, features`` of the users and movies named in predict and recommend requests."""
    asked = on_route(requests, "predict", "recommend")
    users = asked.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id")).distinct()
    items = asked.where(F.col("movie_id").isNotNull()).select(F.col("movie_id").alias("id")).distinct()
    uf = user_factors.select(F.col("id").cast(T.LongType()).alias("id"), "features")
    itf = item_factors.select(F.col("id").cast(T.LongType()).alias("id"), "features")
    return (
        users.join(uf, "id")
        .select(F.lit("user").alias("side"), "id", "features")
        .unionByName(items.join(itf, "id").select(F.lit("item").alias("side"), "id", "features"))
    )


FACTOR_LOOKUP_SQL = """
SELECT 'user' AS side, id, features FROM saved_user_factors
WHERE id IN (SELECT user_id FROM api_requests WHERE route IN ('predict', 'recommend'))
UNION ALL
SELECT 'item', id, features FROM saved_item_factors
WHERE id IN (SELECT movie_id FROM api_requests WHERE route IN ('predict', 'recommend'))
"""


def route_answerability(
    requests: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
) -> DataFrame:
    """``route, requests, answered``: distinct requests per route and how many return data.

    The log is first reduced to counts per (route, user, movie), so each
    lookup joins one row per distinct key however often it was requested.
    """
    keyed = (
        unique_requests(requests, "route", "user_id", "movie_id")
        .groupBy("route", "user_id", "movie_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def ids(df: DataFrame, column: str, name: str, flag: str) -> DataFrame:
        return (
            df.where(F.col(column).isNotNull())
            .select(F.col(column).cast(T.LongType()).alias(name))
            .distinct()
            .withColumn(flag, F.lit(True))
        )

    listed = ids(movies, "movieID", "movie_id", "listed")
    raters = ids(ratings, "userID", "user_id", "rated")
    with_uf = ids(user_factors, "id", "user_id", "has_uf")
    with_if = ids(item_factors, "id", "movie_id", "has_if")
    flags = (
        keyed.join(listed, "movie_id", "left")
        .join(raters, "user_id", "left")
        .join(with_uf, "user_id", "left")
        .join(with_if, "movie_id", "left")
    )
    route = F.col("route")
    answered = (
        F.when(route.isin("home", "rating_form"), True)
        .when(route == "movie", F.col("listed").isNotNull())
        .when(route == "predict", F.col("has_uf").isNotNull() & F.col("has_if").isNotNull())
        .when(route == "recommend", F.col("has_uf").isNotNull())
        .when(route == "history", F.col("rated").isNotNull())
        .otherwise(False)
    )
    return flags.groupBy("route").agg(
        F.sum("n").alias("requests"),
        F.coalesce(F.sum(F.when(answered, F.col("n"))), F.lit(0)).cast(T.LongType()).alias("answered"),
    )


ROUTE_ANSWERABILITY_SQL = """
WITH r AS (SELECT DISTINCT request_id, route, user_id, movie_id FROM api_requests)
SELECT route, count(*) AS requests,
  count(*) FILTER (WHERE
    route IN ('home', 'rating_form')
    OR (route = 'movie' AND movie_id IN (SELECT movieID FROM movie_catalog WHERE movieID IS NOT NULL))
    OR (route = 'predict' AND user_id IN (SELECT id FROM saved_user_factors)
        AND movie_id IN (SELECT id FROM saved_item_factors))
    OR (route = 'recommend' AND user_id IN (SELECT id FROM saved_user_factors))
    OR (route = 'history' AND user_id IN (SELECT userID FROM movie_ratings WHERE userID IS NOT NULL))
  ) AS answered
FROM r GROUP BY route
"""


def request_route_daily(requests: DataFrame) -> DataFrame:
    """Per UTC day and route: distinct requests, distinct users and distinct POSTs."""
    return (
        unique_requests(requests, "requested_at", "route", "user_id", "method")
        .withColumn("day", utc_day("requested_at"))
        .groupBy("day", "route")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.countDistinct("user_id").alias("users"),
            F.count(F.when(F.col("method") == "POST", 1)).alias("posts"),
        )
    )


REQUEST_ROUTE_DAILY_SQL = """
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, route,
       count(DISTINCT request_id) AS requests, count(DISTINCT user_id) AS users,
       count(DISTINCT request_id) FILTER (WHERE method = 'POST') AS posts
FROM api_requests GROUP BY 1, 2
"""


def busiest_users(requests: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with the most distinct requests (ties: smaller id), with routes used."""
    per_user = (
        unique_requests(requests.where(F.col("user_id").isNotNull()), "user_id", "route")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("route").alias("routes"))
    )
    top = per_user.orderBy(F.col("requests").desc(), F.col("user_id").asc()).limit(k)
    order = Window.orderBy(F.col("requests").desc(), F.col("user_id").asc())
    return top.select(
        F.row_number().over(order).cast(T.IntegerType()).alias("rank"), "user_id", "requests", "routes"
    )


BUSIEST_USERS_SQL = """
WITH u AS (SELECT user_id, count(DISTINCT request_id) AS requests, count(DISTINCT route) AS routes
           FROM api_requests WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, user_id) AS INTEGER) AS rank, user_id, requests, routes
FROM u ORDER BY requests DESC, user_id LIMIT 20
"""


def cold_start_requests(requests: DataFrame, ratings: DataFrame, user_factors: DataFrame) -> DataFrame:
    """Users asking for personal results who have neither ratings nor stored factors."""
    per_user = (
        unique_requests(
            on_route(requests, "recommend", "predict", "history").where(F.col("user_id").isNotNull()), "user_id", "requested_at"
        )
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("first_seen"))
    )
    raters = ratings.select(F.col("userID").cast(T.LongType()).alias("user_id")).distinct()
    stored = user_factors.select(F.col("id").cast(T.LongType()).alias("user_id"))
    return per_user.join(raters, "user_id", "left_anti").join(stored, "user_id", "left_anti")


COLD_START_REQUESTS_SQL = """
SELECT user_id, count(DISTINCT request_id) AS requests, min(requested_at) AS first_seen
FROM api_requests
WHERE route IN ('recommend', 'predict', 'history') AND user_id IS NOT NULL
  AND user_id NOT IN (SELECT userID FROM movie_ratings WHERE userID IS NOT NULL)
  AND user_id NOT IN (SELECT id FROM saved_user_factors)
GROUP BY user_id
"""


def approx_daily_active_users(requests: DataFrame) -> DataFrame:
    """Per UTC day: estimated distinct users (HyperLogLog++, exact when small), exact distinct requests."""
    rows = requests.where(F.col("user_id").isNotNull()).withColumn("day", utc_day("requested_at"))
    users = approx_distinct(rows, ["day"], "user_id", "approx_users")
    counts = rows.groupBy("day").agg(F.countDistinct("request_id").alias("requests"))
    return users.join(counts, "day")


def history_with_predictions(
    requests: DataFrame, ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame
) -> DataFrame:
    """Each history user's valid ratings beside the stored model's prediction (NULL if unscorable)."""
    rows = training_input(ratings).select(
        F.col("userID").cast(T.LongType()).alias("user_id"), "movieID", "rating"
    ).join(asked_users(requests, "history"), "user_id", "left_semi")
    users = user_factors.select(F.col("id").cast(T.LongType()).alias("user_id"), F.col("features").alias("u"))
    items = item_factors.select(F.col("id").alias("movieID"), F.col("features").alias("i"))
    return (
        rows.join(users, "user_id", "left")
        .join(broadcast_if_small(items), "movieID", "left")
        .select("user_id", "movieID", "rating", dot(F.col("u"), F.col("i")).alias("prediction"))
    )


HISTORY_WITH_PREDICTIONS_SQL = f"""
SELECT CAST(r.userID AS BIGINT) AS user_id, r.movieID, r.rating,
       CAST(list_sum([CAST(u.features[i] AS DOUBLE) * CAST(m.features[i] AS DOUBLE) FOR i IN range(1, 5)]) AS FLOAT)
         AS prediction
FROM ({VALID_RATINGS_SQL}) r
LEFT JOIN saved_user_factors u ON r.userID = u.id
LEFT JOIN saved_item_factors m ON r.movieID = m.id
WHERE r.userID IN (SELECT user_id FROM api_requests WHERE route = 'history')
"""

PREDICT_ROUTE_SQL = """
SELECT DISTINCT r.user_id, r.movie_id,
       CAST(list_sum([CAST(u.features[i] AS DOUBLE) * CAST(m.features[i] AS DOUBLE) FOR i IN range(1, 5)]) AS FLOAT)
         AS prediction
FROM api_requests r JOIN saved_user_factors u ON r.user_id = u.id
JOIN saved_item_factors m ON r.movie_id = m.id
WHERE r.route = 'predict'
"""
