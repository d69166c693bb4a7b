"""Rating reports on hand-built rows where one movie holds a third of all rows.

The rows are made up for the test: a hot movie rated by many users (some
twice), a repeated (user, movie) pair, NULLs, NaN and out-of-range values.
Each report is compared with a brute-force count in plain Python.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from reelrank.operators import ratings, sizing
from reelrank.schemas import RATINGS_SCHEMA

HOT_MOVIE = 7


@pytest.fixture(scope="module")
def skewed_rows():
    rows = []
    # Cold movies: 2000 rows over 40 movies and 300 users.
    for i in range(2000):
        rows.append((i % 300, 100 + i % 40, (i % 10) / 2 + 0.5, 1_000_000 + i))
    # The hot movie: 1500 distinct raters, half of them twice (a third of all rows).
    for u in range(1500):
        rows.append((10_000 + u, HOT_MOVIE, 4.0, 2_000_000 + u))
        if u % 2 == 0:
            rows.append((10_000 + u, HOT_MOVIE, 4.0, 2_000_000 + u))
    # A pair repeated with different values, and odd rows.
    rows += [(5, 101, 3.0, 1), (5, 101, 3.0, 1), (5, 101, float("nan"), 2), (5, 101, None, None)]
    rows += [(None, HOT_MOVIE, 5.0, 3), (6, None, 5.0, 4), (6, HOT_MOVIE, 9.5, 5), (6, HOT_MOVIE, -1.0, 6)]
    return rows


def is_valid(r) -> bool:
    return r[0] is not None and r[1] is not None and r[2] is not None and not math.isnan(r[2])


def test_movie_stats_on_a_hot_movie(spark, skewed_rows):
    df = spark.createDataFrame(skewed_rows, RATINGS_SCHEMA).repartition(8)
    want = defaultdict(lambda: {"n": 0, "users": set(), "sum": 0.0, "min": math.inf, "max": -math.inf})
    for r in filter(is_valid, skewed_rows):
        w = want[r[1]]
        w["n"] += 1
        w["users"].add(r[0])
        w["sum"] += r[2]
        w["min"] = min(w["min"], r[2])
        w["max"] = max(w["max"], r[2])
    got = {r.movieID: r for r in ratings.movie_rating_stats(df).collect()}
    assert set(got) == set(want)
    for movie, w in want.items():
        g = got[movie]
        assert (g.n_ratings, g.n_users) == (w["n"], len(w["users"]))
        assert g.avg_rating == pytest.approx(w["sum"] / w["n"])
        assert (g.min_rating, g.max_rating) == (w["min"], w["max"])


def test_approx_raters_on_a_hot_movie(spark, skewed_rows):
    df = spark.createDataFrame(skewed_rows, RATINGS_SCHEMA).repartition(8)
    exact = defaultdict(set)
    for r in skewed_rows:
        if r[0] is not None and r[1] is not None:
            exact[r[1]].add(r[0])
    got = {r.movieID: r.approx_users for r in ratings.approx_distinct_raters(df).collect()}
    assert set(got) == set(exact)
    for movie, users in exact.items():
        n = len(users)
        if n <= 100:
            assert abs(got[movie] - n) <= 1
        else:
            assert abs(got[movie] - n) <= 0.05 * n


def test_repeated_pairs_on_a_hot_movie(spark, skewed_rows):
    df = spark.createDataFrame(skewed_rows, RATINGS_SCHEMA).repartition(8)
    groups = defaultdict(list)
    for r in skewed_rows:
        if r[0] is not None and r[1] is not None:
            groups[(r[0], r[1])].append(r)

    def value_key(r):
        rating = "NaN" if r[2] is not None and math.isnan(r[2]) else r[2]
        return (rating, r[3])

    want = {
        key: (
            len(rs),
            len({value_key(r) for r in rs}),
            len({r[2] for r in rs if r[2] is not None and not math.isnan(r[2])}),
        )
        for key, rs in groups.items()
        if len(rs) >= 2
    }
    got = {
        (r.userID, r.movieID): (r.n_rows, r.n_distinct_rows, r.n_distinct_ratings)
        for r in ratings.repeated_ratings(df).collect()
    }
    assert got == want


def test_repeated_pairs_use_more_partitions_for_more_rows(spark, skewed_rows, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 100)
    df = spark.createDataFrame(skewed_rows, RATINGS_SCHEMA)
    assert ratings.repeated_ratings(df).rdd.getNumPartitions() >= len(skewed_rows) / 100
