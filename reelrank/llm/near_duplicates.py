"""Near duplicates: documents whose word shingles overlap by a given share.

Every distinct shingle set gets a signature of 64 minima. The (coordinate, value) pairs of all
signatures form an inverted index. Two sets at the similarity sought agree in about 48 of 64
coordinates, so pairs that agree in at least 32 are candidates; the chance that one such pair
agrees in fewer is about two in a million. Sets that agree in 32 of 64 pairs also share one of
their 33 rarest, so only those prefixes are posted, and values that occur once are never posted.
Within a posting list, collisions are counted on one-byte sketches of the signatures, and pairs
that are already joined are skipped.

Candidates are then joined into families, and within each family the full shingle sets are
compared. No step emits all pairs of a list or family: each task returns at most one link per row.
Long lists and large families are dealt out in blocks, and each pair of blocks is a unit of work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.graph import components
from reelrank.llm.shingles import shingle_sets
from reelrank.llm.tables import documents, stored, texts, whole_groups

SIMILARITY_PERCENT = 75
COORDINATES = 64
MATCHES = 32
#: Rows, and shingles in all, that one block of a posting list or family holds.
BLOCK_ROWS = 2000
BLOCK_SHINGLES = 2_000_000

_RANDOM = np.random.default_rng(20_240_229)
_FLIPS = _RANDOM.integers(0, 1 << 32, COORDINATES, dtype=np.uint32)
_FACTORS = _RANDOM.integers(0, 1 << 32, COORDINATES, dtype=np.uint32) | np.uint32(1)


def signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of minima for each text's shingles; rows of texts without shingles are zero."""
    out = np.zeros((len(offsets) - 1, COORDINATES), np.uint32)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for k in range(COORDINATES):
            out[filled, k] = np.minimum.reduceat((short ^ _FLIPS[k]) * _FACTORS[k], offsets[:-1][filled])
    return out


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id")
        for first, hashes, offsets in shingle_sets(batch.column("text")):
            n = len(offsets) - 1
            signed = signatures(hashes, offsets)
            keys = [blake2b(hashes[a:b], digest_size=16).digest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            values = pa.array(signed.view(np.int32).ravel())
            places = np.arange(n + 1, dtype=np.int32) * COORDINATES
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(first, n),
                    pa.array(np.diff(offsets)),
                    pa.array(keys, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(places), values),
                    pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(places), pa.py_buffer(signed.astype(np.uint8).tobytes())]),
                ],
                ["doc_id", "n_shingles", "set_key", "signature", "sketch"],
            )


def join_similar(groups: np.ndarray, similar: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each row, the first row of its group that it is joined to by a chain of similar rows.

    `groups` is sorted. `similar` takes two arrays of row positions and tells which pairs are
    alike. Pairs that are already joined are not compared.
    """
    roots = np.arange(len(groups))
    gap = 1
    while len(near := np.flatnonzero(groups[gap:] == groups[:-gap])):
        near = near[roots[near] != roots[near + gap]]
        if len(near):
            hits = near[similar(near, near + gap)]
            for left, right in zip(hits.tolist(), (hits + gap).tolist(), strict=True):
                while roots[left] != left:
                    left = roots[left]
                while roots[right] != right:
                    right = roots[right]
                roots[max(left, right)] = min(left, right)
            if len(hits):
                while (roots[roots] != roots).any():
                    roots = roots[roots]
        gap += 1
    return roots


def _links(ids: pa.Array, roots: np.ndarray) -> pa.RecordBatch:
    joined = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.RecordBatch.from_arrays([ids.take(pa.array(joined)), ids.take(pa.array(roots[joined]))], ["a", "b"])


def _numbered(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    change = np.zeros(batch.num_rows, bool)
    for key in keys:
        values = batch.column(key).to_numpy()
        change[1:] |= values[1:] != values[:-1]
    return np.cumsum(change)


_UNIT = ["unit", "left", "right"]


def _count_collisions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in whole_groups(batches, _UNIT):
        sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, COORDINATES)

        def alike(i, j, sketches=sketches):
            return (sketches[i] == sketches[j]).sum(axis=1) >= MATCHES

        yield _links(batch.column("doc_id"), join_similar(_numbered(batch, _UNIT), alike))


def _compare_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in whole_groups(batches, _UNIT):
        column = batch.column("shingles")
        offsets = column.offsets.to_numpy().astype(np.int64)
        sizes = np.diff(offsets)
        _, ranks = np.unique(column.values.to_numpy()[offsets[0] : offsets[-1]], return_inverse=True)
        starts, span = offsets[:-1] - offsets[0], np.int64(ranks.max(initial=0) + 1)
        # Sets hold their shingles in ascending order of unsigned hashes, so each row's ranks are sorted here.
        keys = np.sort(np.repeat(np.arange(len(sizes)), sizes) * span + ranks)

        def alike(i, j, sizes=sizes, starts=starts, span=span, keys=keys):
            out = np.zeros(len(i), bool)
            fit = np.flatnonzero(100 * np.minimum(sizes[i], sizes[j]) >= SIMILARITY_PERCENT * np.maximum(sizes[i], sizes[j]))
            for at in np.array_split(fit, 1 + int(sizes[i[fit]].sum()) // BLOCK_SHINGLES):
                if len(at):
                    a, b, n = i[at], j[at], sizes[i[at]]
                    ends = np.cumsum(n)
                    own = keys[np.repeat(starts[a] - ends + n, n) + np.arange(ends[-1])] + np.repeat((b - a) * span, n)
                    found = keys[np.minimum(np.searchsorted(keys, own), len(keys) - 1)] == own
                    shared = np.add.reduceat(found, ends - n, dtype=np.int64)
                    out[at] = 100 * shared >= SIMILARITY_PERCENT * (n + sizes[b] - shared)
            return out

        yield _links(batch.column("doc_id"), join_similar(_numbered(batch, _UNIT), alike))


def _in_units(rows: DataFrame, unit: str, blocks: str) -> DataFrame:
    """Deal the rows of each `unit` into `blocks` blocks, and give each row to every pair of blocks with its own."""
    own = f"pmod(xxhash64(doc_id), {blocks})"
    return (
        rows.withColumn("own", F.expr(own))
        .withColumn("other", F.explode(F.expr(f"if({blocks} = 1, array(0L), filter(sequence(0L, {blocks} - 1), x -> x != own))")))
        .withColumns({"unit": F.col(unit), "left": F.least("own", "other"), "right": F.greatest("own", "other")})
        .drop("own", "other", blocks)
        .repartition(*_UNIT)
        .sortWithinPartitions(*_UNIT)
    )


def candidate_links(signed: DataFrame) -> DataFrame:
    """Links `a`, `b` that join all rows of `signed` whose signatures agree in MATCHES coordinates."""
    tokens = signed.select("doc_id", F.posexplode("signature").alias("place", "value")).select(
        "doc_id", F.expr("shiftleft(cast(place as bigint), 32) | (cast(value as bigint) & 4294967295)").alias("token")
    )
    common = tokens.groupBy("token").agg(F.count("*").alias("times")).where("times > 1")
    ranked = F.sort_array(F.collect_list(F.struct("times", "token")))
    prefixes = (
        tokens.join(common, "token")
        .groupBy("doc_id")
        .agg(ranked.alias("ranked"))
        # A value that occurs once is rarest of all: those missing here take up the prefix first.
        .where(F.size("ranked") >= MATCHES)
        .select("doc_id", F.explode(F.slice("ranked", 1, F.size("ranked") - MATCHES + 1)).alias("post"))
        .select("doc_id", "post.token", F.expr(f"cast(ceil(post.times / {BLOCK_ROWS}) as bigint)").alias("blocks"))
    )
    return _in_units(prefixes.join(signed.select("doc_id", "sketch"), "doc_id"), "token", "blocks").mapInArrow(_count_collisions, "a bigint, b bigint")


def _shingle_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, hashes, offsets in shingle_sets(batch.column("text")):
            part = batch.slice(first, len(offsets) - 1)
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("family"), part.column("blocks"), lists], ["doc_id", "family", "blocks", "shingles"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For each document: `doc_id`, `n_shingles`, `component_id` and `kept`.

    Two documents are linked if their shingle sets have an intersection of at least 75% of their
    union. `component_id` is the smallest id reachable by links, and `kept` marks that document.
    A document without words has no shingles and no links. Null texts count as empty, rows
    without an id are left out, repeated rows are repeated in the result, and no documents give
    no rows.
    """
    docs = texts(docs)
    signed = stored(docs.mapInArrow(_sign, "doc_id bigint, n_shingles bigint, set_key binary, signature array<int>, sketch binary"), "signatures")
    sets = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    firsts = stored(
        signed.where("n_shingles > 0").join(sets, "set_key").where("doc_id = first_id").select("doc_id", "n_shingles", "signature", "sketch").dropDuplicates(["doc_id"]),
        "sets",
    )

    families = components(candidate_links(firsts))
    families = families.union(families.select("component", "component").distinct()).toDF("doc_id", "family")
    size = (
        families.join(firsts.select("doc_id", "n_shingles"), "doc_id")
        .groupBy("family")
        .agg(F.expr(f"cast(greatest(ceil(count(*) / {BLOCK_ROWS}), ceil(sum(n_shingles) / {BLOCK_SHINGLES})) as bigint)").alias("blocks"))
    )
    lists = docs.join(families.join(size, "family"), "doc_id").select("doc_id", "family", "blocks", "text")
    lists = lists.mapInArrow(_shingle_lists, "doc_id bigint, family bigint, blocks bigint, shingles array<bigint>")
    linked = components(_in_units(lists, "family", "blocks").mapInArrow(_compare_sets, "a bigint, b bigint"))

    joined = sets.join(linked, sets.first_id == linked.id, "left").select("set_key", F.coalesce("component", "first_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.select("doc_id", "n_shingles", "set_key").join(joined, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def document_near_duplicates(spark, data_dir: str) -> DataFrame:
    """Near duplicates among all documents of a data folder."""
    return near_duplicates(documents(spark, data_dir))
