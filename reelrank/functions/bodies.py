"""Response bodies of the service's routes, built as JSON text on the executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def id_title_object(movie_id: Column, title: Column) -> Column:
    """``{"<id>":"<title>"}`` with no spaces; the value is ``null`` for a NULL title."""
    return F.to_json(F.create_map(movie_id.cast(T.StringType()), title))


def title_rating_object(entries: Column) -> Column:
    """JSON object of an ARRAY<STRUCT<title, rating>> sorted by title; ``{}`` if empty.

    FLOAT values are written in their shortest form that reads back as the
    same FLOAT, with a decimal point (``4.0``, ``3.5``).
    """
    return F.to_json(F.map_from_entries(F.coalesce(entries, F.array().cast(entries_type()))))


def entries_type() -> T.ArrayType:
    return T.ArrayType(
        T.StructType(
            [T.StructField("title", T.StringType()), T.StructField("rating", T.FloatType())]
        )
    )
