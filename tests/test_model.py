"""The factor model: training laws, fold-in, storage round trip and start-up reuse."""

from __future__ import annotations

import numpy as np
import pytest

from reelrank.operators import model, ratings
from reelrank.plans import storage
from reelrank.sources import tables
from reelrank.sources.versions import VersionStore


def factors_of(df):
    return {r.id: np.array(r.features, dtype=np.float64) for r in df.collect()}


@pytest.fixture(scope="module")
def trained(spark, small_dir):
    rows = ratings.training_input(tables.ratings(spark, small_dir))
    return rows, model.train(rows)


def test_training_covers_every_id_with_finite_vectors(trained):
    rows, fitted = trained
    users = {r.userID for r in rows.select("userID").distinct().collect()}
    items = {r.movieID for r in rows.select("movieID").distinct().collect()}
    uf, itf = factors_of(fitted.user_factors), factors_of(fitted.item_factors)
    assert set(uf) == users and set(itf) == items
    assert all(len(v) == 4 and np.isfinite(v).all() for v in list(uf.values()) + list(itf.values()))


def test_user_vectors_solve_their_normal_equations(trained):
    rows, fitted = trained
    uf, itf = factors_of(fitted.user_factors), factors_of(fitted.item_factors)
    by_user = {}
    for r in rows.collect():
        by_user.setdefault(r.userID, []).append((r.movieID, r.rating))
    worst = 0.0
    for uid, rated in by_user.items():
        y = np.array([itf[m] for m, _ in rated])
        r = np.array([v for _, v in rated], dtype=np.float64)
        lhs = (y.T @ y + 0.01 * len(rated) * np.eye(4)) @ uf[uid]
        rhs = y.T @ r
        worst = max(worst, np.linalg.norm(lhs - rhs) / max(np.linalg.norm(rhs), 1e-12))
    assert worst < 1e-4


def test_refit_on_same_input_gives_same_factors(spark, trained):
    rows, fitted = trained
    again = model.train(rows)
    a, b = factors_of(fitted.user_factors), factors_of(again.user_factors)
    assert all(np.array_equal(a[k], b[k]) for k in a)


def test_fold_in_solves_each_missing_user(spark, small_dir):
    rows = ratings.training_input(tables.ratings(spark, small_dir))
    uf, itf = tables.user_factors(spark, small_dir), tables.item_factors(spark, small_dir)
    folded = factors_of(model.fold_in(rows, uf, itf).withColumnRenamed("userID", "id"))
    stored_users = set(factors_of(uf))
    items = factors_of(itf)
    by_user = {}
    for r in rows.collect():
        if r.userID not in stored_users and r.movieID in items:
            by_user.setdefault(r.userID, []).append((r.movieID, r.rating))
    assert set(folded) == set(by_user)
    for uid, rated in by_user.items():
        y = np.array([items[m] for m, _ in rated])
        x = np.linalg.solve(y.T @ y + 0.01 * len(rated) * np.eye(4), y.T @ np.array([v for _, v in rated]))
        assert np.allclose(folded[uid], x.astype(np.float32), rtol=1e-5, atol=1e-6)


def test_load_or_train_trains_only_when_no_model_is_stored(spark, small_dir, tmp_path):
    store = VersionStore(spark, str(tmp_path / "store"))
    dataset = storage.open_dataset(spark, small_dir, store)
    rows = ratings.training_input(dataset.ratings)
    first, trained_now = model.load_or_train(store, rows, dataset.ratings_version)
    assert trained_now and first.version == 1
    second, trained_again = model.load_or_train(store, rows, dataset.ratings_version)
    assert not trained_again and second.version == first.version
    assert store.meta(model.MODEL_TABLE, 1)["ratings_version"] == dataset.ratings_version
    assert store.meta(model.MODEL_TABLE, 1)["rank"] == 4
