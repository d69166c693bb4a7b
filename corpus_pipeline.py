"""From raw documents to training sequences, in four stages.

Each stage takes the session, the documents that the stage before it kept, and the data folder. What it returns is
written and read back before the next stage begins, so a lost executor never costs more than one stage.

All columns of the documents stay until the last stage, whatever their names. Rows without an id pass the first three stages unless
their language is unknown, and the last one leaves them out. Repeated rows share their fate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import languages, near_duplicates, packing, repeated_lines
from reelrank.llm.encoding import vocabulary
from reelrank.llm.tables import documents, quoted, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones teach. Those whose text is null or has no letter go."""
    return languages.in_known_languages(docs)


def cut_copied_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that occur earlier. One that consists of such passages goes; one that was empty before stays."""
    counted = "removed_lines"
    while counted in docs.columns:
        counted += "_"
    cut = repeated_lines.without_repeated_passages(docs, counted=counted)
    cut = cut.where((F.col(counted) == 0) | (F.col("text") != "")).drop(counted)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else cut


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies. Empty and null texts are like no other and stay."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    # Copies grow with the corpus, so they are never broadcast, however few a small corpus has.
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").select(*map(quoted, docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences, with their token ids. An empty or null text is its end token."""
    return packing.packed(docs, vocabulary(packing.VOCABULARY))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("copied passages", cut_copied_passages),
    ("near copies", keep_one_of_near_copies),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
