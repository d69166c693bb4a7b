"""Removal of passages that an earlier document, or an earlier part of the same one, has line by line.

The lines of all documents, blank ones left out, form one sequence of line ids. Its suffixes are ranked by prefix
doubling: the rank by the first 2k lines follows from the ranks of two suffixes by k lines. The rank of equal
prefixes is the place where they first occur, so sorted by rank and place, suffixes with a common prefix form an
interval that begins with the original, and all others in it are copies. A suffix that is alone in its interval
can't begin a repeat and leaves the doubling.

A passage counts if it has MIN_WORDS words or more. The shortest such runs that begin and that end at each line are
looked up: a run's first and its last lines, of the greatest power of two that fits, have ranks of their own, and both
ranks and the length together stand for the whole run. In a longer repeat, a line with too few words after it to begin
such a run has enough before it to end one, so the union of these runs is that of the maximal repeated runs. No run is longer
than MIN_WORDS lines, so six passes are enough. Short lines that many texts share stay, unless
they are part of a copied passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from reelrank.llm.tables import documents, quoted, stored, texts

MIN_WORDS = 50
_DOC = ["doc_id", "version"]
_PLACE = [*_DOC, "line"]
_CUT = "text_without_copied_lines"


def _shortest_runs(sums: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First lines, in order, and lengths of the shortest runs of `min_words` words that begin or end at a line; `sums` are the words before each line."""
    places = np.arange(len(sums))
    ends = np.searchsorted(sums, sums[:-1] + min_words)
    begun = ends < len(sums)
    starts = np.searchsorted(sums, sums - min_words, side="right") - 1
    # A run that is the shortest from both sides counts once.
    ended = (starts >= 0) & (np.append(ends, 0)[starts] != places)
    first = np.concatenate([places[:-1][begun], starts[ended]])
    last = np.concatenate([ends[begun], places[ended]])
    order = np.argsort(first, kind="stable")
    return first[order], (last - first)[order]


def _lines(min_words: int) -> Callable:
    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                owners, versions, places, keys, spans, sizes = [], [], [], [], [], []
                for doc_id, version, text in zip(*(batch.column(k).slice(at, 1000).to_pylist() for k in (*_DOC, "text")), strict=True):
                    found = [(line.strip(), len(line.split())) for line in text.split("\n")]
                    found = [pair for pair in found if pair[1]]
                    sums = np.cumsum([0, *(n for _, n in found)])
                    first, lengths = _shortest_runs(sums, min_words)
                    owners += [doc_id] * len(found)
                    versions += [version] * len(found)
                    places += range(len(found))
                    keys += [xxh3_128_digest(line.encode()) for line, _ in found]
                    spans += lengths.tolist()
                    sizes += np.bincount(first, minlength=len(found)).tolist()
                runs = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(spans, pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(owners, pa.int64()), pa.array(versions, pa.int64()), pa.array(places, pa.int32()), pa.array(keys, pa.binary()), runs], [*_PLACE, "key", "spans"])

    return of


def _ranked(suffixes: DataFrame, *keys: str, spans: str = "spans") -> DataFrame:
    """Suffixes whose `keys` occur more than once, with `rank`, the first place where they do, and their `spans`."""
    place = F.struct(*_PLACE)
    intervals = suffixes.groupBy(*keys).agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
    return suffixes.join(intervals, [*keys]).select(*_PLACE, spans, F.col("first").alias("rank"))


def copied_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`doc_id`, `version`, `line` and `span` of runs of lines that occur at an earlier place; lines count from 0, without blank ones.

    `version` is a hash of the text, which tells apart rows with one id. Rows with equal texts as well count as one.
    """
    place = F.struct(*_PLACE)
    lines = texts(docs).withColumn("version", F.xxhash64("text")).mapInArrow(_lines(min_words), "doc_id bigint, version bigint, line int, key binary, spans array<int>")
    level, width, copies = stored(_ranked(lines, "key").dropDuplicates(_PLACE), "line-ranks"), 1, []
    while True:
        copies.append(level.where(F.array_contains("spans", width) & (F.col("rank") < place)).withColumn("span", F.lit(width)))
        if width > 1:
            ends = level.select(*_DOC, F.col("line").alias("end"), F.col("rank").alias("end_rank"))
            runs = level.select(*_PLACE, "rank", F.explode("spans").alias("span"))
            longer = runs.where((F.col("span") > width) & (F.col("span") < 2 * width)).withColumn("end", F.col("line") + F.col("span") - width)
            copies.append(_ranked(longer.join(ends, [*_DOC, "end"]), "rank", "end_rank", "span", spans="span").where(F.col("rank") < place))
        if level.where(F.array_max("spans") >= 2 * width).isEmpty():
            break
        after = level.select(*_DOC, (F.col("line") - width).alias("line"), F.col("rank").alias("next_rank"))
        level = stored(_ranked(level.join(after, _PLACE), "rank", "next_rank"), "line-ranks")
        width *= 2
    return stored(reduce(DataFrame.union, [part.select(*_PLACE, "span") for part in copies]), "copied-runs")


_KEPT = T.StructType([T.StructField("text", T.StringType()), T.StructField("removed_lines", T.LongType())])


@F.arrow_udf(_KEPT)
def _without(text: pa.Array, runs: pa.Array) -> pa.Array:
    """Texts without the lines in `runs`, and how many those are. A null text stays null."""
    out = []
    for one, own in zip(text, runs, strict=True):
        removed = 0
        if (own := own.as_py()) and (kept := one.as_py()) is not None:
            gone = {line for run in own for line in range(run["line"], run["line"] + run["span"])}
            lines, number = [], -1
            for line in kept.split("\n"):
                number += (filled := bool(line.strip()))
                if not (filled and number in gone):
                    lines.append(line)
            kept, removed = "\n".join(lines), len(gone)
            out.append({"text": kept if kept.strip() else "", "removed_lines": removed})
        else:
            out.append({"text": one.as_py(), "removed_lines": 0})
    return pa.array(out, pa.struct([("text", pa.string()), ("removed_lines", pa.int64())]))


def without_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, counted: str = "removed_lines") -> DataFrame:
    """`docs` with copied passages cut out of `text`, and the number of lines that went in a new column named by `counted`.

    All other columns and all rows stay; null texts stay null, and a text of which nothing is left is empty. Rows without an
    id stay as they are. Rows that share an id and a text count as one document, of which each row loses the same lines; rows
    that share an id only are different documents.
    """
    runs = copied_runs(docs, min_words).groupBy(*_DOC).agg(F.collect_set(F.struct("line", "span")).alias("runs")).alias("runs")
    same = (F.col("docs.doc_id") == F.col("runs.doc_id")) & (F.xxhash64(F.coalesce("docs.text", F.lit(""))) == F.col("runs.version"))
    # Copied runs grow with the corpus, so they are never broadcast, however few a small corpus has.
    joined = docs.alias("docs").join(runs.hint("merge"), same, "left")
    cut = joined.withColumn(_CUT, _without(F.col("docs.text"), F.col("runs.runs")))
    kept = [F.col(f"{_CUT}.text") if name == "text" else F.col("docs." + quoted(name)).alias(name) for name in docs.columns if name != counted]
    return cut.select(*kept, F.col(f"{_CUT}.removed_lines").alias(counted))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """`doc_id`, `text` without copied passages and `removed_lines` of all documents of a data folder."""
    return without_repeated_passages(documents(spark, data_dir)).select("doc_id", "text", "removed_lines")
