"""Operators over the typed rating log: validation, training input and reports.

The log is dirty: NULL ids and ratings, NaN and out-of-range values, repeated
rows, rows for movies the catalogue does not list. A row is *valid* (usable
for training) when userID, movieID and rating are non-NULL and the rating is
not NaN. Range and catalogue are never checked. Repeated rows all count.

All aggregations here are plain ``groupBy`` aggregates, so Spark combines
partial results before the shuffle: one blockbuster movie holding a large
share of the rows never lands whole in one task. Distinct counts are planned
as a two-level aggregate keyed by (group, value), which spreads a hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.operators.catalog import movie_genres, movie_titles
from reelrank.operators.sizing import partitions_for
from reelrank.operators.sketches import approx_distinct
from reelrank.schemas import FORM_TIMESTAMP

def is_valid() -> F.Column:
    """True for a row usable for training."""
    return (
        F.col("userID").isNotNull()
        & F.col("movieID").isNotNull()
        & F.col("rating").isNotNull()
        & ~F.isnan("rating")
    )

# The half-star scale of valid ratings: 0.5, 1.0, ..., 5.0.
STAR_VALUES = [x / 2 for x in range(1, 11)]

TYPED_RATINGS_SQL = """
SELECT TRY_CAST(userID AS INTEGER) AS userID, TRY_CAST(movieID AS INTEGER) AS movieID,
       CAST(rating AS FLOAT) AS rating, TRY_CAST("timestamp" AS INTEGER) AS "timestamp"
FROM movie_ratings
"""

VALID_RATINGS_SQL = f"""
SELECT * FROM ({TYPED_RATINGS_SQL})
WHERE userID IS NOT NULL AND movieID IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
"""


def valid(ratings: DataFrame) -> DataFrame:
    """Valid rating rows, all four columns, repeats kept."""
    return ratings.where(is_valid())


def training_input(ratings: DataFrame) -> DataFrame:
    """``userID, movieID, rating`` of every valid row; timestamp dropped, repeats kept."""
    return valid(ratings).select("userID", "movieID", "rating")


TRAINING_INPUT_SQL = f"SELECT userID, movieID, rating FROM ({VALID_RATINGS_SQL})"


def with_status(ratings: DataFrame) -> DataFrame:
    """Every row with ``status``: the first failing check, or 'accepted'."""
    status = (
        F.when(F.col("userID").isNull(), "null_user")
        .when(F.col("movieID").isNull(), "null_movie")
        .when(F.col("rating").isNull(), "null_rating")
        .when(F.isnan("rating"), "nan_rating")
        .otherwise("accepted")
    )
    return ratings.withColumn("status", status)


VALIDATE_QUARANTINE_SQL = f"""
SELECT *, CASE WHEN userID IS NULL THEN 'null_user' WHEN movieID IS NULL THEN 'null_movie'
  WHEN rating IS NULL THEN 'null_rating' WHEN isnan(rating) THEN 'nan_rating'
  ELSE 'accepted' END AS status
FROM ({TYPED_RATINGS_SQL})
"""


def max_user_id(ratings: DataFrame) -> DataFrame:
    """One row: the largest non-NULL userID, NULL for an empty table."""
    return ratings.agg(F.max("userID").cast(T.IntegerType()).alias("max_user_id"))


MAX_USER_ID_SQL = f"SELECT max(userID) AS max_user_id FROM ({TYPED_RATINGS_SQL})"


def rated_movie_ids(ratings: DataFrame) -> DataFrame:
    """Distinct non-NULL movieIDs of any rating row."""
    return ratings.where(F.col("movieID").isNotNull()).select("movieID").distinct()


RATED_MOVIE_IDS_SQL = (
    f"SELECT DISTINCT movieID FROM ({TYPED_RATINGS_SQL}) WHERE movieID IS NOT NULL"
)


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie with a valid row: counts of rows and raters, mean, least and greatest rating."""
    return (
        valid(ratings)
        .groupBy("movieID")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.countDistinct("userID").alias("n_users"),
            F.avg(F.col("rating").cast(T.DoubleType())).alias("avg_rating"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
    )


MOVIE_RATING_STATS_SQL = f"""
SELECT movieID, count(*) AS n_ratings, count(DISTINCT userID) AS n_users,
       avg(CAST(rating AS DOUBLE)) AS avg_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM ({VALID_RATINGS_SQL}) GROUP BY movieID
"""


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre with a valid rating: rated movies, ratings and mean rating.

    Ratings are first reduced per movie (a partial aggregate), and only the
    per-movie sums meet the genre pairs, so the join is over movies, not rows.
    """
    per_movie = valid(ratings).groupBy("movieID").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast(T.DoubleType())).alias("s")
    )
    return (
        per_movie.join(movie_genres(movies), "movieID")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("n_movies"),
            F.sum("n").alias("n_ratings"),
            (F.sum("s") / F.sum("n")).alias("avg_rating"),
        )
    )


_MOVIE_GENRES_SQL = """
SELECT DISTINCT CAST(movieID AS INTEGER) AS movieID, g AS genre
FROM (SELECT movieID, unnest(string_split(genres, '|')) AS g FROM movie_catalog
      WHERE movieID IS NOT NULL AND genres IS NOT NULL)
WHERE g <> '' AND g <> '(no genres listed)'
"""

GENRE_RATING_STATS_SQL = f"""
SELECT genre, count(DISTINCT r.movieID) AS n_movies, count(*) AS n_ratings,
       avg(CAST(rating AS DOUBLE)) AS avg_rating
FROM ({VALID_RATINGS_SQL}) r JOIN ({_MOVIE_GENRES_SQL}) g ON r.movieID = g.movieID
GROUP BY genre
"""


def user_activity_stats(ratings: DataFrame) -> DataFrame:
    """Per user: rows, valid rows, mean valid rating, form rows, first and last rating time."""
    ok = F.col("movieID").isNotNull() & F.col("rating").isNotNull() & ~F.isnan("rating")
    timed = F.when(
        F.col("timestamp").isNotNull() & (F.col("timestamp") != FORM_TIMESTAMP), F.col("timestamp")
    )
    return (
        ratings.where(F.col("userID").isNotNull())
        .groupBy("userID")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(ok, 1)).alias("n_valid"),
            F.avg(F.when(ok, F.col("rating").cast(T.DoubleType()))).alias("avg_rating"),
            F.count(F.when(F.col("timestamp") == FORM_TIMESTAMP, 1)).alias("n_form_rows"),
            F.timestamp_seconds(F.min(timed)).alias("first_ts"),
            F.timestamp_seconds(F.max(timed)).alias("last_ts"),
        )
    )


USER_ACTIVITY_STATS_SQL = f"""
SELECT userID, count(*) AS n_rows,
  count(*) FILTER (WHERE movieID IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)) AS n_valid,
  avg(CAST(rating AS DOUBLE)) FILTER (WHERE movieID IS NOT NULL AND rating IS NOT NULL
                                      AND NOT isnan(rating)) AS avg_rating,
  count(*) FILTER (WHERE "timestamp" = -1) AS n_form_rows,
  make_timestamp(CAST(min("timestamp") FILTER (WHERE "timestamp" <> -1) AS BIGINT) * 1000000) AS first_ts,
  make_timestamp(CAST(max("timestamp") FILTER (WHERE "timestamp" <> -1) AS BIGINT) * 1000000) AS last_ts
FROM ({TYPED_RATINGS_SQL}) WHERE userID IS NOT NULL GROUP BY userID
"""


def top_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` catalogue movies with the most valid rows (ties: smaller id), with titles."""
    counts = valid(ratings).groupBy("movieID").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg(F.col("rating").cast(T.DoubleType())).alias("avg_rating"),
    )
    listed = counts.join(movie_titles(movies), "movieID")
    order = Window.orderBy(F.col("n_ratings").desc(), F.col("movieID").asc())
    # A global top-k: Spark plans orderBy + limit as TakeOrderedAndProject,
    # keeping k rows per partition before the single final merge.
    top = listed.orderBy(F.col("n_ratings").desc(), F.col("movieID").asc()).limit(k)
    return top.select(
        F.row_number().over(order).cast(T.IntegerType()).alias("rank"),
        "movieID",
        "title",
        "n_ratings",
        "avg_rating",
    )


TOP_RATED_MOVIES_SQL = f"""
WITH c AS (
  SELECT movieID, count(*) AS n_ratings, avg(CAST(rating AS DOUBLE)) AS avg_rating
  FROM ({VALID_RATINGS_SQL}) GROUP BY movieID),
t AS (SELECT CAST(movieID AS INTEGER) AS movieID, min(title) AS title FROM movie_catalog
      WHERE movieID IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, c.movieID) AS INTEGER) AS rank,
       c.movieID, title, n_ratings, avg_rating
FROM c JOIN t ON c.movieID = t.movieID
ORDER BY n_ratings DESC, c.movieID LIMIT 10
"""


def top_movies_per_genre(ratings: DataFrame, movies: DataFrame, k: int = 5) -> DataFrame:
    """Per genre, the ``k`` movies with the most valid rows (ties: smaller id)."""
    per_movie = valid(ratings).groupBy("movieID").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg(F.col("rating").cast(T.DoubleType())).alias("avg_rating"),
    )
    ranked = per_movie.join(movie_genres(movies), "movieID").withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("genre").orderBy(F.col("n_ratings").desc(), F.col("movieID").asc())
        ),
    )
    # rank <= k over row_number plans as a WindowGroupLimit: each partition
    # keeps k rows per genre before the window is finished.
    return ranked.where(F.col("rank") <= k).select(
        "genre", F.col("rank").cast(T.IntegerType()).alias("rank"), "movieID", "n_ratings", "avg_rating"
    )


TOP_MOVIES_PER_GENRE_SQL = f"""
WITH c AS (
  SELECT movieID, count(*) AS n_ratings, avg(CAST(rating AS DOUBLE)) AS avg_rating
  FROM ({VALID_RATINGS_SQL}) GROUP BY movieID),
r AS (SELECT genre, c.movieID, n_ratings, avg_rating,
        row_number() OVER (PARTITION BY genre ORDER BY n_ratings DESC, c.movieID) AS rank
      FROM c JOIN ({_MOVIE_GENRES_SQL}) g ON c.movieID = g.movieID)
SELECT genre, CAST(rank AS INTEGER) AS rank, movieID, n_ratings, avg_rating FROM r WHERE rank <= 5
"""


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated ids missing from the catalogue, with their row and rater counts."""
    listed = movies.where(F.col("movieID").isNotNull()).select("movieID").distinct()
    return (
        ratings.where(F.col("movieID").isNotNull())
        .join(listed, "movieID", "left_anti")
        .groupBy("movieID")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("userID").alias("n_users"))
    )


ORPHAN_RATINGS_SQL = f"""
SELECT movieID, count(*) AS n_rows, count(DISTINCT userID) AS n_users
FROM ({TYPED_RATINGS_SQL})
WHERE movieID IS NOT NULL
  AND movieID NOT IN (SELECT movieID FROM movie_catalog WHERE movieID IS NOT NULL)
GROUP BY movieID
"""


def repeated_ratings(ratings: DataFrame) -> DataFrame:
    """(user, movie) pairs with two or more rows, with counts of rows and distinct values.

    Distinct (rating, timestamp) rows treat NULL as equal to NULL and NaN as
    equal to NaN, as ``distinct`` does.
    """
    keyed = ratings.where(F.col("userID").isNotNull() & F.col("movieID").isNotNull())
    # Copies collapse first, so a pair logged very often stays small; after that, one shuffle serves both counts. Most pairs
    # have a single row, so nearly every row is a group of its own, and the partitions must grow in number with the rows.
    parts = partitions_for(ratings.count(), ratings.sparkSession.sparkContext.defaultParallelism)
    per_value = (
        keyed.groupBy("userID", "movieID", "rating", "timestamp")
        .agg(F.count(F.lit(1)).alias("n"))
        .repartition(parts, "userID", "movieID")
    )
    good = F.col("rating").isNotNull() & ~F.isnan("rating")
    return (
        per_value.groupBy("userID", "movieID")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct_rows"),
            F.countDistinct(F.when(good, F.col("rating"))).alias("n_distinct_ratings"),
        )
        .where(F.col("n_rows") >= 2)
    )


REPEATED_RATINGS_SQL = f"""
SELECT userID, movieID, count(*) AS n_rows,
       count(DISTINCT (rating, "timestamp")) AS n_distinct_rows,
       count(DISTINCT rating) FILTER (WHERE NOT isnan(rating)) AS n_distinct_ratings
FROM ({TYPED_RATINGS_SQL}) WHERE userID IS NOT NULL AND movieID IS NOT NULL
GROUP BY userID, movieID HAVING count(*) >= 2
"""


def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    """Rows and raters per distinct rating value (NULL and NaN are groups of their own)."""
    scale = F.col("rating").isin(*STAR_VALUES)
    return (
        ratings.groupBy("rating")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("userID").alias("n_users"))
        .withColumn("in_scale", F.when(F.col("rating").isNotNull(), F.coalesce(scale, F.lit(False))))
    )


RATING_VALUE_HISTOGRAM_SQL = f"""
SELECT rating, count(*) AS n_rows, count(DISTINCT userID) AS n_users,
       CASE WHEN rating IS NULL THEN NULL
            ELSE NOT isnan(rating) AND rating * 2 = round(rating * 2) AND rating BETWEEN 0.5 AND 5.0
       END AS in_scale
FROM ({TYPED_RATINGS_SQL}) GROUP BY rating
"""


def ratings_by_month(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month of the timestamp: rows, raters and mean rating."""
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast(T.IntegerType()))
    good = F.col("rating").isNotNull() & ~F.isnan("rating")
    return (
        ratings.where(F.col("timestamp").isNotNull() & (F.col("timestamp") != FORM_TIMESTAMP))
        .withColumn("month", F.trunc(day, "month"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("userID").alias("n_users"),
            F.avg(F.when(good, F.col("rating").cast(T.DoubleType()))).alias("avg_rating"),
        )
    )


RATINGS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', make_timestamp(CAST("timestamp" AS BIGINT) * 1000000)) AS DATE) AS month,
       count(*) AS n_rows, count(DISTINCT userID) AS n_users,
       avg(CAST(rating AS DOUBLE)) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)) AS avg_rating
FROM ({TYPED_RATINGS_SQL}) WHERE "timestamp" IS NOT NULL AND "timestamp" <> -1 GROUP BY 1
"""


def rating_drift_by_month(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month: mean of valid ratings, off-scale share and change of the mean.

    A rating is off-scale when it is valid but not a half star from 0.5 to 5.0;
    a month whose share jumps, or whose mean moves against the month before,
    points at a client writing broken values. ``avg_change`` compares with the
    previous calendar month and is NULL when that month has no valid rating.
    The monthly table is computed once (partial aggregates before the shuffle)
    and joined to itself shifted by one month; it has one row per month, so
    no window over the whole log is needed.
    """
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast(T.IntegerType()))
    good = F.col("rating").isNotNull() & ~F.isnan("rating")
    off_scale = good & ~F.col("rating").isin(*STAR_VALUES)
    monthly = (
        ratings.where(F.col("timestamp").isNotNull() & (F.col("timestamp") != FORM_TIMESTAMP))
        .withColumn("month", F.trunc(day, "month"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(good, 1)).alias("n_valid"),
            F.count(F.when(off_scale, 1)).alias("n_off_scale"),
            F.avg(F.when(good, F.col("rating").cast(T.DoubleType()))).alias("avg_rating"),
        )
        .withColumn(
            "off_scale_share",
            F.when(F.col("n_valid") > 0, F.col("n_off_scale") / F.col("n_valid")),
        )
    )
    previous = monthly.select(
        F.add_months("month", 1).alias("month"), F.col("avg_rating").alias("previous_avg")
    )
    return (
        monthly.join(previous, "month", "left")
        .withColumn("avg_change", F.col("avg_rating") - F.col("previous_avg"))
        .select("month", "n_rows", "n_valid", "n_off_scale", "off_scale_share", "avg_rating", "avg_change")
    )


RATING_DRIFT_BY_MONTH_SQL = f"""
WITH monthly AS (
  SELECT CAST(date_trunc('month', make_timestamp(CAST("timestamp" AS BIGINT) * 1000000)) AS DATE) AS month,
         count(*) AS n_rows,
         count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)) AS n_valid,
         count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)
                          AND NOT (rating * 2 = round(rating * 2) AND rating BETWEEN 0.5 AND 5.0)) AS n_off_scale,
         avg(CAST(rating AS DOUBLE)) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)) AS avg_rating
  FROM ({TYPED_RATINGS_SQL}) WHERE "timestamp" IS NOT NULL AND "timestamp" <> -1 GROUP BY 1
)
SELECT m.month, m.n_rows, m.n_valid, m.n_off_scale,
       CASE WHEN m.n_valid > 0 THEN m.n_off_scale / m.n_valid END AS off_scale_share,
       m.avg_rating, m.avg_rating - p.avg_rating AS avg_change
FROM monthly m LEFT JOIN monthly p ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""


def approx_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Per movie, an estimate of its distinct raters: a HyperLogLog++ sketch, exact when small."""
    rows = ratings.where(F.col("movieID").isNotNull() & F.col("userID").isNotNull())
    return approx_distinct(rows, ["movieID"], "userID", "approx_users")


def approx_rating_median(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per movie, the exact count of valid rows and an approximate median rating.

    ``percentile_approx`` keeps a mergeable quantile sketch per movie; its rank
    error is at most n / ``accuracy``, and it returns one of the rating values.
    """
    return (
        training_input(ratings)
        .groupBy("movieID")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.percentile_approx("rating", 0.5, accuracy).cast(T.FloatType()).alias("approx_median"),
        )
    )


def stale_model_users(ratings: DataFrame, user_factors: DataFrame) -> DataFrame:
    """Users with valid ratings but no stored factors, with their valid row counts."""
    return (
        training_input(ratings)
        .groupBy("userID")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
        .join(user_factors.select(F.col("id").alias("userID")), "userID", "left_anti")
    )


STALE_MODEL_USERS_SQL = f"""
SELECT userID, count(*) AS n_ratings FROM ({VALID_RATINGS_SQL})
WHERE userID NOT IN (SELECT id FROM saved_user_factors) GROUP BY userID
"""
