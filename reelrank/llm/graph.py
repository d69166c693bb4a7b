"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.tables import stored


def _settled(links: DataFrame) -> bool:
    """Whether each id that has a smaller neighbour has just this one, and that has no smaller neighbour."""
    ends = links.selectExpr("inline(array(named_struct('id', high, 'upper', 1), named_struct('id', low, 'upper', 0)))")
    return ends.groupBy("id").agg(F.max("upper").alias("upper"), F.count("*").alias("times")).where("upper = 1 and times > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """`id` and `component`, the smallest id it is joined to, for every id in a link but the smallest ones.

    `links` has two id columns. Each pass moves every link towards the smallest neighbour and
    writes the links, so the number of passes grows with the logarithm of the longest chain. Links that already lead to the smallest
    ids take none. The neighbours of a vertex are joined
    with its smallest one row by row, so adaptive execution can split a vertex that has very many. Links of an id to itself count for nothing.
    """
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct(), "links")
    while not _settled(links):
        both = links.union(links.select("low", "high")).toDF("here", "there")
        least = both.groupBy("here").agg(F.min("there").alias("least"))
        large = both.join(least, "here").where("there > here").select(F.col("there").alias("high"), F.least("least", "here").alias("low"))
        large = large.distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.explode(F.array(F.struct("high", "least"), F.struct(F.col("low").alias("high"), "least"))).alias("link"))
        links = stored(small.select("link.high", F.col("link.least").alias("low")).where("high > low").distinct(), "links")
    return links.select(F.col("high").alias("id"), F.col("low").alias("component"))
