"""Ingest of the raw catalogue and rating log, and loading of the stored tables.

The raw exports come as CSV files (with a header row) or as Parquet tables.
Either way they are typed under the fixed schemas and stored as versions of
the ``movies`` and ``ratings`` tables of a ``VersionStore``. A present stored
copy is never rebuilt; only a missing one is ingested from its raw input, one
table at a time, so rows added to the stored ratings survive a rebuild of the
movies table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.schemas import MOVIES_SCHEMA, RATINGS_SCHEMA
from reelrank.sources.tables import conform, typed_movies, typed_ratings
from reelrank.sources.versions import VersionStore

MOVIES_TABLE = "movies"
RATINGS_TABLE = "ratings"


def _read_csv(spark: SparkSession, path: str, schema, multi_line: bool = False) -> DataFrame:
    # enforceSchema=False checks the header names against the schema (ignoring
    # case); escape='"' reads doubled quotes inside quoted fields; PERMISSIVE
    # turns unparsable fields into NULL instead of failing the job.
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        escape='"',
        enforceSchema=False,
        mode="PERMISSIVE",
        multiLine=multi_line,
    )


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """The movies CSV under ``movieID INT, title STRING, genres STRING``."""
    return _read_csv(spark, path, MOVIES_SCHEMA, multi_line=True)  # titles may hold line ends


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """The ratings CSV under ``userID INT, movieID INT, rating FLOAT, timestamp INT``."""
    return _read_csv(spark, path, RATINGS_SCHEMA)


def write_csv(table: DataFrame, path: str) -> None:
    """Write a table as CSV files with a header that ``read_movies_csv`` and ``read_ratings_csv`` read without loss."""
    table.write.csv(path, header=True, escape='"', encoding="UTF-8", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def ingest(store: VersionStore, table: str, typed: DataFrame) -> tuple[int, DataFrame]:
    """Store a typed table as a new version; return the version and its stored rows."""
    version = store.write(typed, table)
    return version, store.read(table, version)


def ingest_movies(store: VersionStore, raw: DataFrame) -> tuple[int, DataFrame]:
    return ingest(store, MOVIES_TABLE, typed_movies(raw))


def ingest_ratings(store: VersionStore, raw: DataFrame) -> tuple[int, DataFrame]:
    return ingest(store, RATINGS_TABLE, typed_ratings(raw))


@dataclass(frozen=True)
class Dataset:
    """The movies and ratings tables in use, with the stored versions they came from."""

    store: VersionStore
    movies: DataFrame
    ratings: DataFrame
    movies_version: int
    ratings_version: int

    def report(self) -> DataFrame:
        """Two rows: ``table_name`` and ``row_count`` of each loaded table."""
        return _row_count(self.movies, MOVIES_TABLE).unionByName(
            _row_count(self.ratings, RATINGS_TABLE)
        )


def _row_count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count"
    )


def _load_one(
    store: VersionStore, table: str, raw: Callable[[], DataFrame], schema
) -> tuple[int, DataFrame]:
    version = store.latest(table)
    if version is None:
        # Only a missing stored copy is rebuilt; read errors of a present one propagate.
        return ingest(store, table, conform(raw(), schema))
    return version, store.read(table, version)


def load_or_ingest(
    store: VersionStore,
    raw_movies: Callable[[], DataFrame],
    raw_ratings: Callable[[], DataFrame],
) -> Dataset:
    """Open the newest stored movies and ratings, ingesting each missing one.

    ``raw_movies`` and ``raw_ratings`` are called only when their table has no
    stored version. Nothing is cached: the stored files are columnar, and jobs read few of their columns.
    A service that answers many requests from one session can ``persist`` the ratings itself, and release them.
    """
    movies_version, movies = _load_one(store, MOVIES_TABLE, raw_movies, MOVIES_SCHEMA)
    ratings_version, ratings = _load_one(store, RATINGS_TABLE, raw_ratings, RATINGS_SCHEMA)
    return Dataset(store, movies, ratings, movies_version, ratings_version)


def save_ratings(dataset: Dataset, ratings: DataFrame | None = None) -> Dataset:
    """Save ratings as a new version and return a dataset that reads it back.

    The new version is written next to the one being read, never over it, so
    saving twice in a row loses nothing.
    """
    new = dataset.ratings if ratings is None else conform(ratings, RATINGS_SCHEMA)
    version = dataset.store.write(new, RATINGS_TABLE)
    return at_version(dataset, version)


def at_version(dataset: Dataset, version: int) -> Dataset:
    """The dataset with another stored version of the ratings."""
    return replace(dataset, ratings=dataset.store.read(RATINGS_TABLE, version), ratings_version=version)
