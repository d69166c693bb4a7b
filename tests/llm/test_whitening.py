"""Whitened embeddings against a dense eigensolver, and the updates behind them."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelrank.llm.secular import updated
from reelrank.llm.whitening import whitened

SCHEMA = "vec_id bigint, embedding array<float>, n string, component string"


def test_rank_one_updates_equal_a_dense_solver():
    draw = np.random.default_rng(3)
    total, values, vectors = np.zeros((5, 9, 9)), np.zeros((5, 9)), np.tile(np.eye(9), (5, 1, 1))
    change = None
    for step in range(60):
        # Repeated and empty updates, and such that leave some directions out, are deflated.
        change = change if step % 7 == 3 else draw.normal(size=(5, 9)) * (step % 5 > 0) * (np.arange(9) >= step % 4 * 2)
        total += change[:, :, None] * change[:, None, :]
        values, vectors = updated(values, vectors, change)
        assert np.allclose(values, np.linalg.eigvalsh(total), atol=1e-9 * (1 + total.max()))
        assert np.allclose((vectors * values[:, None, :]) @ vectors.transpose(0, 2, 1), total, atol=1e-9 * (1 + total.max()))
        assert np.allclose(vectors.transpose(0, 2, 1) @ vectors, np.eye(9), atol=1e-9)


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(8)
    rows = (draw.normal(size=(400, 6)) @ np.diag([5, 3, 2, 1, 0.5, 0]) + 2).astype(np.float32)
    rows[:40] = rows[0]  # repeated vectors
    return rows


def test_whitened_vectors_equal_those_of_a_dense_solver(spark, vectors):
    odd = [None, [], [1.0], [1.0, None, 2.0, 3.0, 4.0, 5.0], [math.nan] * 6, [math.inf] + [0.0] * 5]
    rows = [(i, row.tolist(), "x", None) for i, row in enumerate(vectors)]
    table = spark.createDataFrame([*rows, *[(1000 + i, row, None, None) for i, row in enumerate(odd)], (None, [1.0] * 6, None, None)], SCHEMA)
    found = whitened(table.repartition(7), components=4).toPandas()
    x = np.floor(64 * vectors.astype(float)) + 1_000_000
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    wanted = ((x - x.mean(0)) @ directions / np.sqrt(np.maximum(values, 1e-9)))[:, ::-1][:, :4]
    white = found.pivot(index="vec_id", columns="component", values="whitened")
    assert white.index.tolist() == list(range(400)) and white.columns.tolist() == [1, 2, 3, 4]
    signs = np.sign((white.to_numpy() * wanted).sum(0))
    assert np.allclose(white * signs, wanted, atol=1e-8)
    assert np.allclose(found.groupby("component").explained.first(), values[::-1][:4] / values.sum())
    assert found.identity_error.max() < 1e-9 and set(found.n) == {400}
    exact = [sum((400 * int(c) - int(s)) ** 2 for c, s in zip(row, x.sum(0), strict=True)) for row in x]
    assert found[found.component == 1].sort_values("vec_id").deviation.tolist() == exact


def test_tables_without_variance_have_no_components(spark, vectors):
    one = spark.createDataFrame([(1, [1.0, 2.0], None, None)] * 3, SCHEMA)
    assert whitened(one).collect() == [] == whitened(one.limit(0)).collect()
    # The last dimension never changes, so there are five components, not six.
    table = spark.createDataFrame([(i, row.tolist(), None, None) for i, row in enumerate(vectors)], SCHEMA)
    assert {row.component for row in whitened(table).select("component").distinct().collect()} == {1, 2, 3, 4, 5}
