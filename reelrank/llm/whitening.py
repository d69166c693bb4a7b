"""Whitening of embeddings: projections on the principal components, scaled to unit variance.

The components are found in three steps, each of which reads the vectors once and in parallel:

1. Every task keeps the mean and the eigendecomposition of the scatter of its vectors, and applies one centred rank-one
   update for each vector (`secular`). It deals its vectors to LANES such decompositions, which numpy updates side by side.
2. Decompositions are combined by further rank-one updates: one for each direction of the other one, and one for the
   distance between the two means. Tasks combine FAN_IN results at a time until one is left.
3. A Rayleigh-Ritz step projects the covariance of all vectors on the directions found so and solves the small
   problem that is left, which ends all rounding errors of the updates before it.

The driver sees sums and matrices of the vectors' dimension only, however many rows there are.

An entry `c` counts as the whole number `floor(SCALE * c) + SHIFT`. Sums over whole numbers don't depend on their order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.secular import updated
from reelrank.llm.tables import stored
from reelrank.sources.tables import read_table

COMPONENTS = 32
LANES = 16
FAN_IN = 32
SCALE, SHIFT = 64, 1_000_000
#: Part of the total variance below which a component has none; it can't be scaled and is left out.
NO_VARIANCE = 1e-12
#: Rows whose components are worked out at a time.
BLOCK = 4096

_SPECTRUM = "n bigint, sums array<bigint>, center array<double>, scatter array<double>, directions array<double>"


def usable(embeddings: DataFrame) -> DataFrame:
    """`vec_id` and `vector` of rows with an id whose vector is not null and holds finite numbers only.

    Vectors of another length than most are left out as well; of two lengths that are equally frequent, the greater one counts.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # false for NaN, too
    rows = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), vector.alias("vector")).where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
    lengths = rows.groupBy(F.size("vector").alias("d")).count().agg(F.max_by("d", F.struct("count", "d"))).first()[0]
    return rows.where(F.size("vector") == F.lit(lengths))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors as rows of whole numbers, without the shift, which no deviation from a mean depends on."""
    flat = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return np.clip(np.floor(SCALE * flat), -(2.0**52), 2.0**52)


def _combined(n: np.ndarray, centers: np.ndarray, values: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
    """One decomposition from many, by combining halves until one is left."""
    while len(n) > 1:
        if len(n) % 2:
            n, centers = np.append(n, 0), np.concatenate([centers, centers[-1:]])
            values, vectors = np.concatenate([values, 0 * values[-1:]]), np.concatenate([vectors, vectors[-1:]])
        half = len(n) // 2
        total = np.maximum(n[:half] + n[half:], 1)
        apart = centers[half:] - centers[:half]
        changes = [np.sqrt(n[:half] * n[half:] / total)[:, None] * apart]
        changes += [np.sqrt(np.maximum(values[half:, k], 0))[:, None] * vectors[half:, :, k] for k in range(values.shape[1])]
        centers, values, vectors = centers[:half] + (n[half:] / total)[:, None] * apart, values[:half], vectors[:half]
        for change in changes:
            values, vectors = updated(values, vectors, change)
        n = n[:half] + n[half:]
    return n[0], centers[0], values[0], vectors[0]


def _row(n: int, sums: np.ndarray, center: np.ndarray, values: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"n": int(n), "sums": sums, "center": center, "scatter": values, "directions": vectors.ravel()}])


def _spectra(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The decomposition of one task's vectors."""
    n = sums = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = _matrix(batch.column("vector"))
        d = rows.shape[1]
        if n is None:
            n, sums, centers = np.zeros(LANES), np.zeros(d, np.int64), np.zeros((LANES, d))
            values, vectors = np.zeros((LANES, d)), np.tile(np.eye(d), (LANES, 1, 1))
        sums += rows.astype(np.int64).sum(0)
        for at in range(0, len(rows), LANES):
            some = rows[at : at + LANES]
            k = len(some)
            apart = some - centers[:k]
            values[:k], vectors[:k] = updated(values[:k], vectors[:k], np.sqrt(n[:k] / (n[:k] + 1))[:, None] * apart)
            n[:k] += 1
            centers[:k] += apart / n[:k, None]
    if n is not None:
        total, *rest = _combined(n, centers, values, vectors)
        yield _row(total, sums, *rest)


def _merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One decomposition from those of several tasks."""
    table = pa.Table.from_batches(list(batches))
    if table.num_rows:
        n, sums, centers, values, vectors = (np.array(table.column(k).to_pylist()) for k in table.column_names)
        total, *rest = _combined(n.astype(float), centers, values, vectors.reshape(len(n), centers.shape[1], -1))
        yield _row(n.sum(), sums.sum(0), *rest)


def _moments(directions: np.ndarray, n: int, sums: np.ndarray) -> Callable:
    """Sums of the products of all pairs of centred projections, as one row per entry of the triangle."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                projected = _centred(_matrix(batch.column("vector").slice(at, BLOCK)), n, sums) @ directions
                total = total + projected.T @ projected
        if not np.isscalar(total):
            upper = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(upper[0] * len(total) + upper[1], pa.int32()), pa.array(total[upper])], ["entry", "total"])

    return of


def _centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Distances from the mean; its whole part goes first, so that no digit of small distances is lost."""
    return (rows - sums // n) - (sums % n) / n


def _covariance(vectors: DataFrame, directions: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    found = vectors.select("vector").mapInArrow(_moments(directions, n, sums), "entry int, total double").groupBy("entry").agg(F.sum("total").alias("total"))
    d = directions.shape[1]
    matrix = np.zeros(d * d)
    for row in found.collect():  # at most d * d numbers
        matrix[row.entry] = row.total / n
    matrix = matrix.reshape(d, d)
    return np.triu(matrix) + np.triu(matrix, 1).T


def principal_components(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray, np.ndarray] | None:
    """Number and sums of the `vector`s, their covariance's eigenvalues, falling, and unit eigenvectors as columns; None without any."""
    found = stored(vectors.select("vector").mapInArrow(_spectra, _SPECTRUM), "spectra")
    parts = found.count()
    while parts > 1:
        parts = -(-parts // FAN_IN)
        found = stored(found.repartition(parts).mapInArrow(_merged, _SPECTRUM), "spectra")
    row = found.first()
    if row is None:
        return None
    n, sums = row.n, np.array(row.sums)
    basis = np.linalg.qr(np.array(row.directions).reshape(len(sums), -1)[:, ::-1])[0]
    values, turned = np.linalg.eigh(_covariance(vectors, basis, n, sums))
    return n, sums, values[::-1], basis @ turned[:, ::-1]


_WHITENED = "vec_id bigint, deviation bigint, whitened array<double>"


def _whitened(directions: np.ndarray, n: int, sums: np.ndarray) -> Callable:
    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                rows = _matrix(part.column("vector"))
                apart = rows.astype(np.int64) * n - sums
                fits = (apart.astype(float) ** 2).sum(1) < 2.0**63
                deviations = pa.array((apart * apart).sum(1), mask=~fits)
                white = _centred(rows, n, sums) @ directions
                lists = pa.ListArray.from_arrays(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1], white.ravel())
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), deviations, lists], ["vec_id", "deviation", "whitened"])

    return of


def whitened(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component, numbered from 1 by falling variance.

    Columns: `vec_id`; `component`; `n`, the number of vectors; `deviation`, the sum of (n * x - sum of all x)² over the
    dimensions, or null if that doesn't fit a bigint; `whitened`, the projection of the vector less the mean, over the component's
    standard deviation; `explained`, the component's share of the variance; and `identity_error`, the largest difference
    between the covariance of `whitened` and the identity. Rows that repeat count and return as often as they occur.
    Components without variance are left out, so equal vectors, or a single one, have no rows.
    """
    spark = embeddings.sparkSession
    vectors = usable(embeddings)
    found = principal_components(vectors)
    names = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if found is None or not found[2].sum() > 0:
        return spark.createDataFrame([], names)
    n, sums, values, directions = found
    share = values / values.sum()
    kept = int((share[:components] > NO_VARIANCE).sum())
    scaled = directions[:, :kept] / np.sqrt(values[:kept])
    error = float(np.abs(_covariance(vectors, scaled, n, sums) - np.eye(kept)).max())
    rows = vectors.mapInArrow(_whitened(scaled, n, sums), _WHITENED)
    explained = F.array(*[F.lit(float(x)) for x in share[:kept]])
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whitened `embeddings` of a data folder."""
    return whitened(read_table(spark, data_dir, "embeddings"))
