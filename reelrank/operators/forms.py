"""Operators over rating-form submissions: pairing, parsing and merging into ratings.

A form holds its values in order: movie, rating, movie, rating, ... Values
at positions 2k and 2k+1 form pair k; an unpaired last value is dropped. A
form logged twice (identical rows with the same ``form_id``) is one
submission. Parsed pairs are either accepted rating rows (with the form
marker ``timestamp = -1``) or rejected with a reason, kept in their own table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.parsing import parse_movie_id, parse_rating
from reelrank.functions.times import utc_day
from reelrank.operators.ratings import valid
from reelrank.operators.sizing import MAX_BROADCAST_ROWS, row_count_at_most
from reelrank.schemas import FORM_TIMESTAMP, RATINGS_SCHEMA

ACCEPTED = "accepted"


def unique_forms(forms: DataFrame) -> DataFrame:
    """One row per ``form_id``."""
    return forms.dropDuplicates(["form_id"])


def form_pairs(forms: DataFrame) -> DataFrame:
    """``form_id, userID, pair_index, movie_text, rating_text`` for every complete pair."""
    exploded = unique_forms(forms).select(
        "form_id", "userID", "fields", F.posexplode("fields").alias("pos", "movie_text")
    )
    return exploded.where(
        (F.col("pos") % 2 == 0) & (F.col("pos") + 1 < F.size("fields"))
    ).select(
        "form_id",
        "userID",
        (F.col("pos") / 2).cast(T.IntegerType()).alias("pair_index"),
        "movie_text",
        F.get(F.col("fields"), F.col("pos") + 1).alias("rating_text"),
    )


FORM_PAIRS_SQL = """
WITH f AS (SELECT DISTINCT ON (form_id) form_id, userID, fields FROM rating_forms)
SELECT form_id, userID, CAST(k AS INTEGER) AS pair_index,
       fields[2 * k + 1] AS movie_text, fields[2 * k + 2] AS rating_text
FROM f, range(0, len(fields) // 2) AS t(k)
"""


def parse_pairs(pairs: DataFrame) -> DataFrame:
    """Typed rows of form pairs with ``status``: 'bad_movie', 'bad_rating' or 'accepted'.

    Rejected rows carry NULL movieID and rating. There is no range or catalogue check.
    """
    movie = parse_movie_id(F.col("movie_text"))
    rating = parse_rating(F.col("rating_text"))
    typed = pairs.select(
        "form_id",
        "pair_index",
        F.col("userID").try_cast(T.IntegerType()).alias("userID"),
        movie.alias("movie_value"),
        rating.alias("rating_value"),
    )
    status = (
        F.when(F.col("movie_value").isNull(), "bad_movie")
        .when(F.col("rating_value").isNull(), "bad_rating")
        .otherwise(ACCEPTED)
    )
    ok = status == ACCEPTED
    return typed.select(
        "form_id",
        "pair_index",
        "userID",
        F.when(ok, F.col("movie_value")).alias("movieID"),
        F.when(ok, F.col("rating_value")).alias("rating"),
        F.lit(FORM_TIMESTAMP).cast(T.IntegerType()).alias("timestamp"),
        status.alias("status"),
    )


def form_ratings_parse(forms: DataFrame) -> DataFrame:
    """Every pair of every form, typed and labelled (see ``parse_pairs``)."""
    return parse_pairs(form_pairs(forms))


def accepted(parsed: DataFrame) -> DataFrame:
    """Accepted parsed pairs as rating rows under the ratings schema."""
    return parsed.where(F.col("status") == ACCEPTED).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in RATINGS_SCHEMA.fields]
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected pairs with their reason."""
    return parsed.where(F.col("status") != ACCEPTED)


def ratings_append(ratings: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Set union of ratings and new rating rows, under the ratings schema.

    Duplicates collapse on all four columns, old ones too (NULL matches NULL,
    NaN matches NaN); appending the same rows again changes nothing.
    """
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in RATINGS_SCHEMA.fields]
    return ratings.select(*cols).unionByName(new_rows.select(*cols)).distinct()


def new_form_ratings(ratings: DataFrame, entered: DataFrame) -> DataFrame:
    """Distinct rating rows of ``entered``, made from forms, that ``ratings`` lacks.

    Rows from forms carry their own timestamp, so only such rows of ``ratings`` are read and compared.
    """
    names = RATINGS_SCHEMA.fieldNames()
    entered, known = entered.select(*names).distinct(), ratings.where(F.col("timestamp") == FORM_TIMESTAMP).select(*names)
    return entered.join(known, [entered[name].eqNullSafe(known[name]) for name in names], "left_anti")


def _entries(rows: DataFrame, source: int, submitted: str, form_id: str, pair_index: str) -> DataFrame:
    entry = F.struct(
        F.lit(source).alias("source"),
        F.expr(submitted).cast(T.LongType()).alias("submitted"),
        F.expr(form_id).cast(T.LongType()).alias("form_id"),
        F.expr(pair_index).cast(T.IntegerType()).alias("pair_index"),
        "timestamp",
        "rating",
    )
    return rows.select("userID", "movieID", entry.alias("entry"))


def logged_entries(ratings: DataFrame) -> DataFrame:
    """``userID, movieID, entry`` of valid logged rows; the greatest entry of a pair is its current rating.

    The greatest timestamp wins (NULL lowest), then the higher rating.
    """
    return _entries(valid(ratings), 0, "null", "null", "null")


def form_entries(parsed: DataFrame, forms: DataFrame) -> DataFrame:
    """``userID, movieID, entry`` of accepted form rows, which are greater than all logged ones.

    The latest ``submitted_at`` wins, then the higher form_id, then the higher pair_index.
    """
    submitted = unique_forms(forms).select("form_id", F.unix_micros("submitted_at").alias("submitted"))
    return _entries(accepted_with_keys(parsed).join(submitted, "form_id"), 1, "submitted", "form_id", "pair_index")


def latest_entries(entries: DataFrame) -> DataFrame:
    """The greatest entry of each (userID, movieID)."""
    return entries.groupBy("userID", "movieID").agg(F.max("entry").alias("entry"))


def merged_entries(current: DataFrame, entries: DataFrame) -> DataFrame:
    """The greatest entry of each (userID, movieID) over both tables; ``current`` has one for each already.

    Only rows of the users in ``entries`` are compared. Unless these are very many, the other rows of ``current`` are not shuffled.
    """
    users = entries.select(F.col("userID").alias("user")).distinct()
    if row_count_at_most(users, MAX_BROADCAST_ROWS) > MAX_BROADCAST_ROWS:
        return latest_entries(current.unionByName(entries))
    own = F.col("userID").eqNullSafe(F.col("user"))
    others, theirs = (current.join(F.broadcast(users), own, how) for how in ("left_anti", "left_semi"))
    return others.unionByName(latest_entries(theirs.unionByName(entries)))


def entry_ratings(entries: DataFrame) -> DataFrame:
    """Entries as rating rows."""
    return entries.select("userID", "movieID", "entry.rating", "entry.timestamp")


def ratings_latest_upsert(ratings: DataFrame, parsed: DataFrame, forms: DataFrame) -> DataFrame:
    """One current rating per (userID, movieID) over valid logged rows and accepted form rows."""
    return entry_ratings(latest_entries(logged_entries(ratings).unionByName(form_entries(parsed, forms))))


def accepted_with_keys(parsed: DataFrame) -> DataFrame:
    """Accepted parsed pairs keeping ``form_id`` and ``pair_index``."""
    return parsed.where(F.col("status") == ACCEPTED).select(
        "form_id", "pair_index", "userID", "movieID", "rating", "timestamp"
    )


def new_user_ids(forms: DataFrame, ratings_before: DataFrame) -> DataFrame:
    """Distinct form submitters with no rating row in ``ratings_before``."""
    raters = ratings_before.select(F.col("userID").cast(T.LongType()).alias("userID")).distinct()
    return forms.select("userID").distinct().join(raters, "userID", "left_anti")


NEW_USER_IDS_SQL = """
SELECT DISTINCT userID FROM rating_forms
WHERE userID NOT IN (SELECT userID FROM movie_ratings WHERE userID IS NOT NULL)
"""


def form_submitter_summary(forms: DataFrame, parsed: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per submitter: forms, accepted and rejected pairs, unpaired forms, new or not, last submission."""
    per_form = unique_forms(forms).select(
        "form_id",
        "userID",
        "submitted_at",
        (F.size("fields") % 2 == 1).alias("odd"),
    )
    pair_counts = parsed.groupBy("form_id").agg(
        F.count(F.when(F.col("status") == ACCEPTED, 1)).alias("acc"),
        F.count(F.when(F.col("status") != ACCEPTED, 1)).alias("rej"),
    )
    per_user = (
        per_form.join(pair_counts, "form_id", "left")
        .groupBy("userID")
        .agg(
            F.count(F.lit(1)).alias("forms"),
            F.coalesce(F.sum("acc"), F.lit(0)).cast(T.LongType()).alias("accepted"),
            F.coalesce(F.sum("rej"), F.lit(0)).cast(T.LongType()).alias("rejected"),
            F.count(F.when(F.col("odd"), 1)).alias("unpaired"),
            F.max("submitted_at").alias("last_submitted_at"),
        )
    )
    raters = (
        ratings.select(F.col("userID").cast(T.LongType()).alias("userID"))
        .where(F.col("userID").isNotNull())
        .distinct()
        .withColumn("rated", F.lit(True))
    )
    return per_user.join(raters, "userID", "left").select(
        "userID",
        "forms",
        "accepted",
        "rejected",
        "unpaired",
        F.col("rated").isNull().alias("is_new"),
        "last_submitted_at",
    )


def late_form_report(forms: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC day of submission: forms, late forms and the longest delay in seconds."""
    delay = (F.unix_micros("received_at") - F.unix_micros("submitted_at")) / F.lit(1_000_000.0)
    return (
        unique_forms(forms)
        .select(utc_day("submitted_at").alias("day"), delay.alias("delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("forms"),
            F.count(F.when(F.col("delay") > late_after_seconds, 1)).alias("late_forms"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


LATE_FORM_REPORT_SQL = """
WITH f AS (SELECT DISTINCT ON (form_id) form_id, submitted_at, received_at FROM rating_forms)
SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, count(*) AS forms,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(submitted_at) > 3600000000) AS late_forms,
       max((epoch_us(received_at) - epoch_us(submitted_at)) / 1000000.0)::DOUBLE AS max_delay_seconds
FROM f GROUP BY 1
"""
