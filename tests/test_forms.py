"""Rating forms: pairing, strict parsing, set-union append, latest-wins upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from comparing import as_multiset
from reelrank.operators import forms

FORM_SCHEMA = "form_id bigint, userID bigint, fields array<string>, submitted_at timestamp, received_at timestamp"
RATING_SCHEMA = "userID int, movieID int, rating float, timestamp int"
T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def form(form_id, user, fields, minutes=0):
    at = T0 + dt.timedelta(minutes=minutes)
    return (form_id, user, fields, at, at + dt.timedelta(seconds=2))


def test_pairs_drop_unpaired_value_and_keep_raw_text(spark):
    rows = [
        form(1, 8, ["1", "4", "2", "5", "3"]),
        form(1, 8, ["1", "4", "2", "5", "3"]),  # the same form logged twice
        form(2, 9, []),
        form(3, 9, [" 12", "4 ", " 12", "3.5"]),
    ]
    got = forms.form_pairs(spark.createDataFrame(rows, FORM_SCHEMA)).collect()
    assert sorted((r.form_id, r.pair_index, r.movie_text, r.rating_text) for r in got) == [
        (1, 0, "1", "4"),
        (1, 1, "2", "5"),
        (3, 0, " 12", "4 "),
        (3, 1, " 12", "3.5"),
    ]


def test_parse_accepts_plain_ascii_numbers_only(spark):
    cases = [
        ("0012", "4.5", "accepted", 12, 4.5),
        (" 12", " 3.5", "accepted", 12, 3.5),
        ("-3", "1e0", "accepted", -3, 1.0),
        ("5", "9", "accepted", 5, 9.0),
        ("5", "-1", "accepted", 5, -1.0),
        ("7.0", "4", "bad_movie", None, None),
        ("", "4", "bad_movie", None, None),
        ("abc", "4", "bad_movie", None, None),
        ("99999999999", "4", "bad_movie", None, None),
        ("5", "", "bad_rating", None, None),
        ("5", "abc", "bad_rating", None, None),
        ("5", "NaN", "bad_rating", None, None),
        ("5", "Infinity", "bad_rating", None, None),
        ("5", "3,5", "bad_rating", None, None),
        ("5", "５", "bad_rating", None, None),
        ("5", "4½", "bad_rating", None, None),
        ("5", "1e39", "bad_rating", None, None),
    ]
    fields = [x for movie, rating, *_ in cases for x in (movie, rating)]
    parsed = forms.form_ratings_parse(spark.createDataFrame([form(1, 77, fields)], FORM_SCHEMA))
    got = {r.pair_index: (r.status, r.movieID, r.rating, r.timestamp, r.userID) for r in parsed.collect()}
    for i, (_, _, status, movie, rating) in enumerate(cases):
        assert got[i] == (status, movie, rating, -1, 77), (i, cases[i])


def test_append_is_a_set_union_and_idempotent(spark):
    ratings = spark.createDataFrame(
        [(1, 1, 4.0, 1000), (1, 2, 3.5, 1001), (2, 1, 5.0, 1003), (2, 1, 5.0, 1003), (3, 9, float("nan"), None)],
        RATING_SCHEMA,
    )
    new = spark.createDataFrame([(1, 1, 2.0, -1), (1, 1, 2.0, -1), (3, 9, float("nan"), None)], RATING_SCHEMA)
    once = forms.ratings_append(ratings, new)
    twice = forms.ratings_append(once, new)
    assert once.count() == 5
    assert as_multiset(once.collect()) == as_multiset(twice.collect())
    assert once.schema.simpleString() == "struct<userID:int,movieID:int,rating:float,timestamp:int>"
    assert once.where((F.col("userID") == 1) & (F.col("movieID") == 1)).count() == 2


def test_upsert_prefers_form_rows_then_latest_submission(spark):
    ratings = spark.createDataFrame(
        [(1, 1, 4.0, 1000), (1, 1, 3.0, 2000), (1, 2, 2.0, None), (1, 2, 1.0, 5), (2, 2, None, 9)],
        RATING_SCHEMA,
    )
    raw = spark.createDataFrame(
        [form(10, 1, ["1", "5", "1", "4.5"], minutes=0), form(11, 1, ["1", "1"], minutes=-5)], FORM_SCHEMA
    )
    merged = forms.ratings_latest_upsert(ratings, forms.form_ratings_parse(raw), raw)
    got = {(r.userID, r.movieID): (r.rating, r.timestamp) for r in merged.collect()}
    # Form 10 is the latest submission; its higher pair index wins.
    assert got[(1, 1)] == (4.5, -1)
    # Logged rows: NULL timestamp is lowest.
    assert got[(1, 2)] == (1.0, 5)
    assert (2, 2) not in got


def test_new_users_are_judged_before_the_append(spark):
    ratings = spark.createDataFrame([(1, 1, 4.0, 1000)], RATING_SCHEMA)
    raw = spark.createDataFrame([form(1, 1, ["1", "3"]), form(2, 5, ["abc"]), form(3, 5, [])], FORM_SCHEMA)
    assert [r.userID for r in forms.new_user_ids(raw, ratings).collect()] == [5]


def test_submitter_summary_counts_each_form_once(spark):
    ratings = spark.createDataFrame([(1, 1, 4.0, 1000)], RATING_SCHEMA)
    raw = spark.createDataFrame(
        [form(1, 1, ["1", "3", "x", "4", "9"]), form(1, 1, ["1", "3", "x", "4", "9"]), form(2, 6, ["2", "2"])],
        FORM_SCHEMA,
    )
    summary = forms.form_submitter_summary(raw, forms.form_ratings_parse(raw), ratings)
    got = {r.userID: (r.forms, r.accepted, r.rejected, r.unpaired, r.is_new) for r in summary.collect()}
    assert got == {1: (1, 1, 1, 1, False), 6: (1, 1, 0, 0, True)}
