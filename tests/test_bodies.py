"""JSON response bodies of the movie and history routes."""

from __future__ import annotations

import datetime as dt
import json

from reelrank.operators import requests

REQ_SCHEMA = "request_id bigint, route string, method string, user_id bigint, movie_id bigint, requested_at timestamp"
MOVIE_SCHEMA = "movieID int, title string, genres string"
RATING_SCHEMA = "userID int, movieID int, rating float, timestamp int"
AT = dt.datetime(2025, 2, 1)


def test_movie_body_escapes_and_keeps_unicode(spark):
    movies = spark.createDataFrame(
        [(3, 'Say "When", Joe (2001)', "Comedy"), (5, "Été indien (2004)", None), (6, None, None),
         (3, 'Say "When", Joe (2001) ', "Comedy")],
        MOVIE_SCHEMA,
    )
    reqs = spark.createDataFrame(
        [(1, "movie", "GET", None, 3, AT), (1, "movie", "GET", None, 3, AT), (2, "movie", "GET", None, 5, AT),
         (3, "movie", "GET", None, 6, AT), (4, "movie", "GET", None, 99, AT)],
        REQ_SCHEMA,
    )
    got = {r.request_id: r.body for r in requests.movie_route_json(reqs, movies).collect()}
    assert got == {
        1: '{"3":"Say \\"When\\", Joe (2001)"}',
        2: '{"5":"Été indien (2004)"}',
        3: '{"6":null}',
    }
    assert json.loads(got[1]) == {"3": 'Say "When", Joe (2001)'}


def test_history_body_keeps_one_member_per_title_and_prefers_form_rows(spark):
    movies = spark.createDataFrame(
        [(1, "Harbour Lights (1995)", "Drama|Romance"), (2, "Long Road, The (1998)", "Adventure"),
         (4, "Harbour Lights (1995)", "Documentary")],
        MOVIE_SCHEMA,
    )
    ratings = spark.createDataFrame(
        [(1, 1, 4.0, 1000), (1, 2, 3.5, 1001), (1, 4, 2.0, 1002), (1, 99, 3.0, 5), (1, 2, float("nan"), 2000),
         (2, 1, 5.0, 9999), (2, 4, 1.0, -1)],
        RATING_SCHEMA,
    )
    reqs = spark.createDataFrame(
        [(1, "history", "GET", 1, None, AT), (2, "history", "GET", 2, None, AT), (3, "history", "GET", 7, None, AT)],
        REQ_SCHEMA,
    )
    got = {r.user_id: r.body for r in requests.user_ratings_json(reqs, ratings, movies).collect()}
    assert got == {
        1: '{"Harbour Lights (1995)":2.0,"Long Road, The (1998)":3.5}',
        2: '{"Harbour Lights (1995)":1.0}',
        7: "{}",
    }
