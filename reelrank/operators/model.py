"""The rank-4 factor model: training, storage, fold-in of new users and error measures.

Training is MLlib's alternating least squares (explicit feedback, ALS-WR
regularisation scaled by each id's rating count). A model is kept as two
factor tables, ``id INT, features ARRAY<FLOAT>``: one for users, one for
movies. Stored models are versions of one table ``model`` (``side, id,
features``, partitioned by side) in a ``VersionStore``; the version's marker
records the rank, the training parameters and the ratings version the model
was fitted on, so a start-up job never serves a model fitted on other ratings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.scoring import dot
from reelrank.operators.sizing import broadcast_if_small
from reelrank.schemas import ALS_PARAMS, FACTORS_SCHEMA
from reelrank.sources.versions import VersionStore

MODEL_TABLE = "model"
USER = "user"
ITEM = "item"


@dataclass(frozen=True)
class FactorModel:
    """User and movie factor tables (``id INT, features ARRAY<FLOAT>``) and how they were made."""

    user_factors: DataFrame
    item_factors: DataFrame
    rank: int
    params: dict
    ratings_version: int | None = None
    version: int | None = None

    def sides(self) -> DataFrame:
        """``side, id, features`` over both tables."""
        return sides(self.user_factors, self.item_factors)


def sides(user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    return user_factors.select(F.lit(USER).alias("side"), "id", "features").unionByName(
        item_factors.select(F.lit(ITEM).alias("side"), "id", "features")
    )


def estimator(**overrides) -> ALS:
    """The ALS estimator over ``userID, movieID, rating`` with the service's parameters."""
    params = {**ALS_PARAMS, **overrides}
    return ALS(
        userCol="userID",
        itemCol="movieID",
        ratingCol="rating",
        coldStartStrategy="drop",
        **params,
    )


def train(training_rows: DataFrame, ratings_version: int | None = None, **overrides) -> FactorModel:
    """Fit the model on valid rating rows (``userID, movieID, rating``; repeats count).

    Factors depend on the seed and on the numbers of user and item blocks, which follow
    the cluster's slots, so refitting the same input on the same cluster gives the same factors.
    """
    # Block counts fix the factors (with the seed) and the parallelism of each
    # half-step; they grow with the cluster, never below the service default.
    slots = training_rows.sparkSession.sparkContext.defaultParallelism
    for key in ("numUserBlocks", "numItemBlocks"):
        overrides.setdefault(key, max(int(ALS_PARAMS[key]), slots))
    params = {**ALS_PARAMS, **overrides}
    # ALS scans its input more than once while it builds rating blocks; keep
    # the projected rows (three numbers a row) for the duration of the fit.
    cached = training_rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = estimator(**overrides).fit(cached)
    finally:
        cached.unpersist()
    return FactorModel(
        fitted.userFactors,
        fitted.itemFactors,
        int(params["rank"]),
        params,
        ratings_version,
    )


def save(store: VersionStore, model: FactorModel, origin: str | None = None) -> FactorModel:
    """Store the model as a new version (never over the one it was loaded from).

    ``origin`` names the factor files of a model that was imported, not trained.
    """
    meta = {"rank": model.rank, "params": model.params, "ratings_version": model.ratings_version, "origin": origin}
    table = model.sides()
    version = store.write_partitioned(table, MODEL_TABLE, ["side"], meta)
    return load(store, version)


def load(store: VersionStore, version: int | None = None) -> FactorModel:
    """A stored model (the newest by default). Raises ``FileNotFoundError`` if none is stored."""
    if version is None:
        version = store.latest(MODEL_TABLE)
    if version is None:
        raise FileNotFoundError(f"no stored model under {store.root}")
    meta = store.meta(MODEL_TABLE, version)
    table = store.read(MODEL_TABLE, version)
    return FactorModel(
        table.where(F.col("side") == USER).select("id", "features"),
        table.where(F.col("side") == ITEM).select("id", "features"),
        int(meta["rank"]),
        meta.get("params", {}),
        meta.get("ratings_version"),
        version,
    )


def load_or_train(
    store: VersionStore, training_rows: DataFrame, ratings_version: int, **overrides
) -> tuple[FactorModel, bool]:
    """The stored model fitted on ``ratings_version``, or a newly trained and stored one.

    Returns the model and whether it was trained. Only a missing model leads
    to training; errors reading a present one propagate.
    """
    version = store.find(MODEL_TABLE, ratings_version=ratings_version)
    if version is not None:
        return load(store, version), False
    return save(store, train(training_rows, ratings_version, **overrides)), True


def solved(rows: DataFrame, key: str, reg: float = ALS_PARAMS["regParam"], rank: int = ALS_PARAMS["rank"]) -> DataFrame:
    """``id, features`` for each value of ``key``: one half-step of alternating least squares.

    ``rows`` has ``rating`` and ``y``, the vector of the other side. For an id with n rows (repeats
    counted), ``x`` solves ``(YᵀY + reg·n·I) x = Yᵀr`` in double precision. The sums of ``YᵀY`` and ``Yᵀr`` are ordinary
    aggregates (combined before the shuffle, so a blockbuster loads no task); only the small solves run
    in NumPy, batched over many ids at once.
    """
    y = [F.col("y")[i].cast(T.DoubleType()) for i in range(rank)]
    r = F.col("rating").cast(T.DoubleType())
    sums = [F.count(F.lit(1)).alias("n")]
    for i in range(rank):
        for j in range(i, rank):
            sums.append(F.sum(y[i] * y[j]).alias(f"a_{i}_{j}"))
        sums.append(F.sum(y[i] * r).alias(f"b_{i}"))
    normal = rows.groupBy(F.col(key).alias("id")).agg(*sums)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            m = len(pdf)
            a = np.zeros((m, rank, rank))
            b = np.zeros((m, rank))
            for i in range(rank):
                b[:, i] = pdf[f"b_{i}"].to_numpy()
                for j in range(i, rank):
                    a[:, i, j] = a[:, j, i] = pdf[f"a_{i}_{j}"].to_numpy()
            n = pdf["n"].to_numpy(dtype=np.float64)
            a += reg * n[:, None, None] * np.eye(rank)[None, :, :]
            x = np.linalg.solve(a, b[:, :, None])[:, :, 0].astype(np.float32)
            yield pd.DataFrame({"id": pdf["id"].astype(np.int32), "features": list(x)})

    return normal.mapInPandas(solve, FACTORS_SCHEMA)


def fold_in(
    training_rows: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    reg: float = ALS_PARAMS["regParam"],
    rank: int = ALS_PARAMS["rank"],
) -> DataFrame:
    """``userID, features`` for users without factors, solved with movie vectors held fixed (see ``solved``)."""
    rows = training_rows.join(
        user_factors.select(F.col("id").alias("userID")), "userID", "left_anti"
    ).join(
        broadcast_if_small(item_factors.select(F.col("id").alias("movieID"), F.col("features").alias("y"))),
        "movieID",
    )
    return solved(rows, "userID", reg, rank).withColumnRenamed("id", "userID")


def replaced(factors: DataFrame, newer: DataFrame) -> DataFrame:
    """A factor table in which the vectors of ``newer`` take the place of older ones, or are added."""
    return factors.join(newer.select("id"), "id", "left_anti").select("id", "features").unionByName(newer.select("id", "features"))


def touched_vectors(training_rows: DataFrame, added: DataFrame, key: str, other: str, vectors: DataFrame) -> DataFrame:
    """New vectors of the ids in column ``key`` of ``added``, solved from all their ratings with ``vectors`` of the other side."""
    ids = broadcast_if_small(added.select(key).distinct())
    others = vectors.select(F.col("id").alias(other), F.col("features").alias("y"))
    return solved(training_rows.join(ids, key, "left_semi").join(others, other), key)


def scored(rows: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Rating rows that both factor tables cover, with ``prediction``."""
    return (
        rows.join(user_factors.select(F.col("id").alias("userID"), F.col("features").alias("u")), "userID")
        .join(
            broadcast_if_small(item_factors.select(F.col("id").alias("movieID"), F.col("features").alias("i"))),
            "movieID",
        )
        .withColumn("prediction", dot(F.col("u"), F.col("i")))
        .drop("u", "i")
    )


def error_summary(scored_rows: DataFrame) -> DataFrame:
    """One row: ``n_scored``, ``rmse`` and ``mae`` of prediction against rating."""
    err = F.col("prediction").cast(T.DoubleType()) - F.col("rating").cast(T.DoubleType())
    return scored_rows.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )


def holdout_split(training_rows: DataFrame, test_percent: int = 20, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Deterministic split by (userID, movieID): all rows of a pair fall on the same side."""
    bucket = F.pmod(F.xxhash64(F.col("userID"), F.col("movieID"), F.lit(seed)), F.lit(100))
    marked = training_rows.withColumn("_bucket", bucket)
    test = marked.where(F.col("_bucket") < test_percent).drop("_bucket")
    train_rows = marked.where(F.col("_bucket") >= test_percent).drop("_bucket")
    return train_rows, test


SAVED_MODEL_RMSE_SQL = """
WITH r AS (
  SELECT TRY_CAST(userID AS INTEGER) AS userID, TRY_CAST(movieID AS INTEGER) AS movieID, rating
  FROM movie_ratings
  WHERE userID IS NOT NULL AND movieID IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)),
s AS (
  SELECT CAST(list_sum([CAST(u.features[i] AS DOUBLE) * CAST(m.features[i] AS DOUBLE)
                        FOR i IN range(1, len(u.features) + 1)]) AS FLOAT) AS score, r.rating
  FROM r JOIN saved_user_factors u ON r.userID = u.id JOIN saved_item_factors m ON r.movieID = m.id)
SELECT count(*) AS n_scored,
       sqrt(avg(power(CAST(score AS DOUBLE) - CAST(rating AS DOUBLE), 2))) AS rmse,
       avg(abs(CAST(score AS DOUBLE) - CAST(rating AS DOUBLE))) AS mae
FROM s
"""
