"""Queries without an exact SQL statement, checked by their laws against exact computations."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from comparing import as_multiset
from reelrank.operators import forms, ratings, requests
from reelrank.plans import reports, storage
from reelrank.sources import tables


def test_approx_distinct_raters_within_bounds(spark, medium_dir):
    got = {r.movieID: r.approx_users for r in reports.approx_distinct_raters(spark, medium_dir).collect()}
    rows = tables.ratings(spark, medium_dir).where(F.col("movieID").isNotNull() & F.col("userID").isNotNull())
    exact = {r.movieID: r.n for r in rows.groupBy("movieID").agg(F.countDistinct("userID").alias("n")).collect()}
    assert set(got) == set(exact)
    for movie, n in exact.items():
        if n <= 100:
            assert abs(got[movie] - n) <= 1, movie
        else:
            assert abs(got[movie] - n) <= 0.05 * n, movie


def test_approx_median_rank_is_close_to_the_middle(spark, medium_dir):
    got = {r.movieID: (r.n_ratings, r.approx_median) for r in reports.approx_rating_median(spark, medium_dir).collect()}
    values = {}
    for r in ratings.training_input(tables.ratings(spark, medium_dir)).collect():
        values.setdefault(r.movieID, []).append(r.rating)
    assert set(got) == set(values)
    for movie, vals in values.items():
        vals.sort()
        n, median = got[movie]
        assert n == len(vals)
        target = math.ceil(n / 2)
        slack = max(1, int(0.01 * n))
        ranks = [i + 1 for i, v in enumerate(vals) if v == median]
        assert ranks and min(abs(r - target) for r in ranks) <= slack, movie


def test_approx_daily_users_within_five_percent(spark, medium_dir):
    got = {r.day: (r.approx_users, r.requests) for r in reports.approx_daily_active_users(spark, medium_dir).collect()}
    from reelrank.functions.times import utc_day

    rows = tables.requests(spark, medium_dir).where(F.col("user_id").isNotNull())
    exact = rows.groupBy(utc_day("requested_at").alias("day")).agg(
        F.countDistinct("user_id").alias("u"), F.countDistinct("request_id").alias("q")
    )
    for r in exact.collect():
        approx, reqs = got[r.day]
        assert reqs == r.q and abs(approx - r.u) <= max(1, 0.05 * r.u)


def check_top_five_laws(recs, expected_users, movies_per_user):
    by_user = {}
    for r in recs.collect():
        by_user.setdefault(r.userID, []).append(r)
    assert set(by_user) == set(expected_users)
    for user, rows in by_user.items():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) == min(5, movies_per_user)
        assert len({r.movieID for r in rows}) == len(rows)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
        assert all(math.isfinite(r.score) for r in rows)


def test_ratings_append_job_saves_the_set_union(spark, small_dir):
    got = storage.ratings_append(spark, small_dir)
    accepted = forms.accepted(forms.form_ratings_parse(tables.forms(spark, small_dir)))
    want = tables.ratings(spark, small_dir).unionByName(accepted).distinct()
    assert as_multiset(got.collect()) == as_multiset(want.collect())
    assert got.schema == tables.ratings(spark, small_dir).schema


def test_validate_writes_accepted_rows_equal_to_training_input(spark, small_dir):
    labelled = storage.ratings_validate_quarantine(spark, small_dir)
    accepted = labelled.where(F.col("status") == "accepted").select("userID", "movieID", "rating")
    want = ratings.training_input(tables.ratings(spark, small_dir))
    assert as_multiset(accepted.collect()) == as_multiset(want.collect())
    assert labelled.count() == tables.ratings(spark, small_dir).count()


def test_route_helpers_on_unknown_users(spark, small_dir):
    known = {r.user_id: r.known for r in reports.user_known(spark, small_dir).collect()}
    raters = {r.userID for r in tables.ratings(spark, small_dir).select("userID").distinct().collect()}
    asked = {r.user_id for r in requests.asked_users(tables.requests(spark, small_dir)).collect()}
    assert set(known) == asked
    assert all(known[u] == (u in raters) for u in asked)
