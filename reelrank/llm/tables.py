"""Reading documents and pages, and keeping intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import fresh_dir
from reelrank.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pages")


def texts(docs: DataFrame) -> DataFrame:
    """`doc_id` and `text` of every row with an id; a null text is empty.

    A row without an id could not be named in any result, so it is left out. Other columns,
    whatever their names, play no part.
    """
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text")
    )


def quoted(name: str) -> str:
    """A column name as SQL text, whatever signs it holds."""
    return "`" + name.replace("`", "``") + "`"


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write `df` below the session's shared checkpoint folder and read it back.

    Later steps then depend on files that outlive any executor, not on shuffle output.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by `keys` so that no group of equal keys is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, bool)
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            change[1:] |= values[1:] != values[:-1]
            if held:
                change[0] |= held[-1].column(key)[-1].as_py() != values[0]
        cuts = np.flatnonzero(change)
        if len(cuts):
            done = pa.concat_batches([*held, batch.slice(0, cuts[-1])])
            if done.num_rows:
                yield done
            held = [batch.slice(cuts[-1])]
        else:
            held.append(batch)
    if held:
        yield pa.concat_batches(held)
