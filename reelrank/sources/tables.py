"""Reading the raw tables of a data folder and typing them.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
The raw exports use wider types than the service's fixed schemas (BIGINT ids,
for example), and their column names may differ in case. ``conform`` maps a
raw table onto a fixed schema by column name, ignoring case, and turns a value
that does not fit its target type into NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.schemas import FACTORS_SCHEMA, MOVIES_SCHEMA, RATINGS_SCHEMA

MOVIE_CATALOG = "movie_catalog"
MOVIE_RATINGS = "movie_ratings"
SAVED_USER_FACTORS = "saved_user_factors"
SAVED_ITEM_FACTORS = "saved_item_factors"
RATING_FORMS = "rating_forms"
API_REQUESTS = "api_requests"
MOVIE_CSV_LINES = "movie_csv_lines"
RATING_CSV_LINES = "rating_csv_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` of a data folder, as stored."""
    return spark.read.parquet(table_path(data_dir, name))


class SchemaMismatch(ValueError):
    """The input lacks a column the fixed schema needs."""


def _fit(column: Column, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return column
    # try_cast turns overflow and unparsable text into NULL.
    return column.try_cast(target)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, ignoring case, cast to their types.

    Raises ``SchemaMismatch`` when a column is missing or named twice (ignoring
    case). Extra columns are dropped. The row count never changes.
    """
    by_lower: dict[str, list[T.StructField]] = {}
    for field in df.schema.fields:
        by_lower.setdefault(field.name.lower(), []).append(field)
    cols = []
    for target in schema.fields:
        found = by_lower.get(target.name.lower(), [])
        if len(found) != 1:
            raise SchemaMismatch(
                f"expected one column named {target.name!r} (any case), found "
                f"{[f.name for f in found]} among {df.columns}"
            )
        src = found[0]
        cols.append(_fit(F.col(f"`{src.name}`"), src.dataType, target.dataType).alias(target.name))
    return df.select(*cols)


def typed_movies(raw: DataFrame) -> DataFrame:
    """The catalogue under ``movieID INT, title STRING, genres STRING``."""
    return conform(raw, MOVIES_SCHEMA)


def typed_ratings(raw: DataFrame) -> DataFrame:
    """The rating log under ``userID INT, movieID INT, rating FLOAT, timestamp INT``."""
    return conform(raw, RATINGS_SCHEMA)


def typed_factors(raw: DataFrame) -> DataFrame:
    """A factor table under ``id INT, features ARRAY<FLOAT>``."""
    return conform(raw, FACTORS_SCHEMA)


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_movies(read_table(spark, data_dir, MOVIE_CATALOG))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_ratings(read_table(spark, data_dir, MOVIE_RATINGS))


def user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_factors(read_table(spark, data_dir, SAVED_USER_FACTORS))


def item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_factors(read_table(spark, data_dir, SAVED_ITEM_FACTORS))


def forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RATING_FORMS)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, API_REQUESTS)
