"""Top-k recommendations checked against a brute-force ranking of every pair."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from reelrank.operators import topk
from reelrank.sources import tables

FACTOR_SCHEMA = "id int, features array<float>"


def brute_force(users, items, k, rated=None):
    """Every (user, movie) score in float64 rounded to float32, sorted by (-score, movieID)."""
    out = {}
    for uid, u in users:
        cands = []
        for mid, m in items:
            if rated and mid in rated.get(uid, set()):
                continue
            cands.append((-float(np.float32(np.dot(np.float64(u), np.float64(m)))), mid))
        out[uid] = sorted(cands)[:k]
    return out


def as_lists(df):
    got = {}
    for r in df.orderBy("userID", "rank").collect():
        got.setdefault(r.userID, []).append((-float(r.score), r.movieID))
    return got


def factor_rows(rng, n, start, rank=4, coarse=True):
    rows = []
    for i in range(n):
        if coarse:
            # Multiples of 1/4 make many exact ties between movies.
            vec = (rng.integers(-4, 5, rank) / 4).tolist()
        else:
            vec = rng.normal(size=rank).astype(np.float32).tolist()
        rows.append((start + i, vec))
    return rows


@pytest.mark.parametrize("coarse", [True, False])
def test_top_k_equals_brute_force_with_ties(spark, coarse):
    rng = np.random.default_rng(7)
    users = factor_rows(rng, 60, 1, coarse=coarse)
    items = factor_rows(rng, 40, 100, coarse=coarse)
    got = as_lists(topk.recommend(spark.createDataFrame(users, FACTOR_SCHEMA), spark.createDataFrame(items, FACTOR_SCHEMA)))
    assert got == brute_force(users, items, 5)


def test_top_k_scores_users_in_groups_worth_their_overhead(monkeypatch):
    rng = np.random.default_rng(23)
    items = rng.uniform(-1.5, 1.5, (5000, 4)).astype(np.float32)
    users = rng.uniform(-1.5, 1.5, (4096, 4))
    groups, select = [], topk.select_top
    monkeypatch.setattr(topk, "select_top", lambda scores, k: groups.append(len(scores)) or select(scores, k))
    movies, _ = topk.Catalogue(np.arange(5000), items).best(users, 5, np.zeros(0, dtype=np.int64), np.zeros(len(users) + 1, dtype=np.int64))
    assert sum(groups) == len(users) and len(groups) <= len(users) // 32
    exact = (users @ items.astype(np.float64).T).astype(np.float32)
    assert np.array_equal(movies, np.argsort(-exact, axis=1, kind="stable")[:, :5])


def test_top_k_scores_few_of_the_pairs_and_misses_none(monkeypatch):
    rng = np.random.default_rng(19)
    items = rng.uniform(-1.5, 1.5, (20000, 4)).astype(np.float32)
    items = items[np.lexsort(np.floor(items).T)]
    users = rng.uniform(-1.5, 1.5, (3000, 4))
    users[0] = 0
    ids = rng.permutation(len(items))
    scored, select = [], topk.select_top
    monkeypatch.setattr(topk, "select_top", lambda scores, k: scored.append(scores.size) or select(scores, k))
    rated = np.argsort(-(users[1] @ items.T))[:3]
    starts = np.minimum(np.maximum(np.arange(len(users) + 1) - 1, 0), 1) * 3
    movies, _ = topk.Catalogue(ids, items).best(users, 5, ids[rated], starts)
    assert sum(scored) < len(users) * len(items) / 4
    for u in range(0, 200):
        scores = (users[u] @ items.T.astype(np.float64)).astype(np.float32)
        if u == 1:
            scores[rated] = -np.inf
        assert movies[u].tolist() == ids[np.lexsort((ids, -scores))[:5]].tolist()


def test_top_k_merges_pieces_of_the_catalogue(spark, monkeypatch):
    monkeypatch.setattr(topk, "PIECE_ROWS", 20)
    rng = np.random.default_rng(23)
    users, items = factor_rows(rng, 30, 1), factor_rows(rng, 50, -25)  # ids may be negative
    got = as_lists(topk.recommend(spark.createDataFrame(users, FACTOR_SCHEMA), spark.createDataFrame(items, FACTOR_SCHEMA)))
    assert got == brute_force(users, items, 5)


def test_rated_movies_are_left_out_and_short_lists_allowed(spark):
    rng = np.random.default_rng(11)
    users = factor_rows(rng, 8, 1)
    items = factor_rows(rng, 7, 100)
    rated = {1: {100, 101, 102, 103}, 2: {100, 101, 102, 103, 104, 105, 106}, 3: {999}}
    rated_rows = [(u, m) for u, ms in rated.items() for m in ms] + [(1, None)]
    got = as_lists(
        topk.recommend(
            spark.createDataFrame(users, FACTOR_SCHEMA),
            spark.createDataFrame(items, FACTOR_SCHEMA),
            rated=spark.createDataFrame(rated_rows, "userID int, movieID int"),
        )
    )
    want = brute_force(users, items, 5, rated)
    assert got == {u: v for u, v in want.items() if v}
    assert 2 not in got and len(got[1]) == 3


def test_nested_lists_follow_rank_order(spark):
    rng = np.random.default_rng(5)
    users, items = factor_rows(rng, 5, 1), factor_rows(rng, 9, 50)
    recs = topk.recommend(spark.createDataFrame(users, FACTOR_SCHEMA), spark.createDataFrame(items, FACTOR_SCHEMA))
    flat = as_lists(recs)
    for row in topk.nested(recs).collect():
        assert [(-float(x.rating), x.movieID) for x in row.recommendations] == flat[row.userID]


def test_stored_model_coverage_counts(spark, small_dir):
    uf, itf = tables.user_factors(spark, small_dir), tables.item_factors(spark, small_dir)
    users = [(r.id, list(r.features)) for r in uf.collect()]
    items = [(r.id, list(r.features)) for r in itf.collect()]
    want = brute_force(users, items, 5)
    counts, firsts = {}, {}
    for lst in want.values():
        for i, (_, m) in enumerate(lst):
            counts[m] = counts.get(m, 0) + 1
            firsts[m] = firsts.get(m, 0) + (i == 0)
    got = {r.movieID: (r.n_users, r.n_first) for r in topk.coverage(topk.recommend(uf, itf)).collect()}
    assert got == {m: (counts[m], firsts[m]) for m in counts}


def test_fold_in_recommendations_rank_folded_vectors(spark, small_dir):
    from reelrank.operators import model, ratings
    from reelrank.plans import reports

    rows = ratings.training_input(tables.ratings(spark, small_dir))
    uf, itf = tables.user_factors(spark, small_dir), tables.item_factors(spark, small_dir)
    folded = [(r.userID, list(r.features)) for r in model.fold_in(rows, uf, itf).collect()]
    items = [(r.id, list(r.features)) for r in itf.collect()]
    got = as_lists(reports.fold_in_recommendations(spark, small_dir))
    assert got == brute_force(folded, items, 5)
