"""Approximate distinct counts with one mergeable sketch per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Logarithm of a sketch's buckets: counts are within about 1.3% and a sketch grows to 16 KB at most.
LOG_BUCKETS = 14


def approx_distinct(rows: DataFrame, groups: list[str], column: str, name: str) -> DataFrame:
    """Per group of ``groups``: ``name``, the estimated distinct count of ``column`` without NULLs."""
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(LOG_BUCKETS)))
    return rows.groupBy(*groups).agg(F.coalesce(sketch, F.lit(0)).cast("bigint").alias(name))
