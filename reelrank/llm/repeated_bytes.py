"""Removal of every byte that belongs to a long string which the corpus has more than once.

Suffix arrays of blocks find the repeated strings (`suffixes`). Which texts meet in a block follows from their content:

1. Every string of WIDTH bytes is filed under the smallest hash among its stretches of GRAMS[0] bytes. Neighbouring strings
   mostly share it, so a text falls into pieces, one for each change of that key. Equal strings have equal keys wherever they stand.
2. Pieces whose key stands for one stretch only can't repeat. Of the others, equal pieces are folded into one that carries their number.
3. The different pieces of a key are sorted together. A string repeats if its neighbour in the suffix array begins with it as well, or
   if its piece has copies.

Some keys belong to so many different pieces that no task could sort them, such as those at the ends of a passage that many texts quote.
Their pieces are cut again, with longer stretches, and thus finer keys. The last cut leaves single strings, for which counting is enough.
So no task holds more than BLOCK_BYTES of text for a key, however common it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from reelrank.llm.shingles import blocks, mix
from reelrank.llm.suffixes import Hashed, repeated
from reelrank.llm.tables import documents, stored, texts, whole_groups

WIDTH = 400
#: Bytes of the stretches that give the keys, as parts of WIDTH: for the first cut, and for pieces of crowded keys.
GRAMS = (0.5, 0.95, 1.0)
#: Text sorted at a time. It bounds a task's memory; a key with more is cut again.
BLOCK_BYTES = 1 << 19
#: Strings of one piece at most. Only texts that repeat a few bytes over and over have longer ones.
MOST_STRINGS = 2048

#: Pieces belong to a text, named by its id and a hash, or to a larger piece, named by its key and digest.
_OWNER = ["owner", "part"]
_PIECES = "key bigint, digest binary, copies bigint, owner bigint, part binary, start int, strings int, stretches int"
_PLACE_BITS = np.uint64((1 << 28) - 1)


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of each `width` neighbouring hashes, the first one of equals."""
    places = np.arange(len(hashes), dtype=np.uint64)
    least, n, span = hashes & ~_PLACE_BITS | places & _PLACE_BITS, len(hashes) - width + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[width - span : width - span + n])
    return (places[:n] + (least - places[:n] & _PLACE_BITS)).astype(np.int64)


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its rows."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and data.size else np.empty(0, np.uint8)), offsets - offsets[0]


def _cut(width: int, gram: int) -> Callable:
    """Pieces of contents."""
    most = 1 if gram == width else MOST_STRINGS

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch for batch in batches if batch.num_rows):
            data, offsets = _bytes(batch.column("content"))
            for first, last in blocks(offsets):
                own, edges = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                owners = np.repeat(np.arange(last - first), np.diff(edges))
                places = np.flatnonzero(np.arange(len(own)) + width <= edges[owners + 1])
                if not len(places):
                    continue
                owners = owners[places]
                hashes = mix(Hashed(own).grams(gram))
                chosen = _smallest(hashes, width - gram + 1)[places]
                keys = hashes[chosen]
                cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])) + 1
                starts = np.concatenate([[0], cuts])
                sizes = np.diff(np.append(starts, len(places)))
                parts = -(-sizes // most)
                within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                starts, sizes = np.repeat(starts, parts) + within * most, np.minimum(np.repeat(sizes, parts) - within * most, most)
                # A stretch that a text repeats within a piece makes the piece repeat itself.
                stretches = np.maximum(np.add.reduceat(np.concatenate([[1], chosen[1:] != chosen[:-1]]), starts), 1)
                at, raw, who = places[starts], own.tobytes(), owners[starts]
                digests = [xxh3_128_digest(raw[a : a + n + width - 1]) for a, n in zip(at.tolist(), sizes.tolist())]
                rows = pa.array(first + who)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[starts].view(np.int64)), pa.array(digests, pa.binary()), *(batch.column(name).take(rows) for name in ("copies", *_OWNER)),
                        pa.array((at - edges[who]).astype(np.int32)), pa.array(sizes.astype(np.int32)), pa.array(stretches.astype(np.int32)),
                    ],
                    ["key", "digest", "copies", *_OWNER, "start", "strings", "stretches"],
                )

    return of


_CONTENTS = "owner bigint, part binary, copies bigint, crowded boolean, content binary"


def _contents(width: int) -> Callable:
    """The bytes of the pieces listed beside their owner's content."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                raw, pieces = batch.column("content")[k].as_py(), batch.column("pieces")[k].values
                for at in range(0, len(pieces), 1000):
                    some = pieces.slice(at, 1000)
                    places = zip(some.field("start").to_pylist(), some.field("strings").to_pylist())
                    contents = pa.array([raw[a : a + n + width - 1] for a, n in places], pa.binary())
                    yield pa.RecordBatch.from_arrays([*(some.field(name) for name in ("key", "digest", "copies", "crowded")), contents], [*_OWNER, "copies", "crowded", "content"])

    return of


_FOUND = "owner bigint, part binary, spans array<struct<start: int, strings: int>>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("strings", pa.int32())]))


def _repeated_in_blocks(width: int) -> Callable:
    """The strings of each piece that repeat, as stretches of neighbours."""

    def found(rows: pa.RecordBatch) -> pa.RecordBatch:
        data, edges = _bytes(rows.column("content"))
        begins = np.ones(len(data), np.int64)
        np.add.at(begins, (edges[1:, None] - np.arange(1, width)).ravel(), -1)
        again = repeated(data, begins > 0, width)
        owners = np.repeat(np.arange(len(rows)), np.diff(edges))
        again |= (rows.column("copies").to_numpy()[owners] > 1) & (begins > 0)
        places = np.flatnonzero(again)
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(places) > 1) | (np.diff(owners[places]) > 0)])) if len(places) else np.empty(0, np.int64)
        sizes = np.diff(np.append(starts, len(places)))
        who = owners[places[starts]]
        spans = pa.StructArray.from_arrays([pa.array((places[starts] - edges[who]).astype(np.int32)), pa.array(sizes.astype(np.int32))], fields=list(_SPANS.value_type))
        lists = pa.ListArray.from_arrays(np.searchsorted(who, np.arange(len(rows) + 1)).astype(np.int32), spans)
        return pa.RecordBatch.from_arrays([rows.column("owner"), rows.column("part"), lists], [*_OWNER, "spans"])

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for rows in _single_keys(whole_groups(batches, ["owner"])):
            if held and size + rows.nbytes > BLOCK_BYTES:
                yield found(pa.concat_batches(held))
                held, size = [], 0
            held.append(rows)
            size += rows.nbytes
        if held:
            yield found(pa.concat_batches(held))

    return of


def _single_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("owner").to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
            yield batch.slice(a, b - a)


def repeated_strings(contents: DataFrame, width: int = WIDTH, grams: tuple[float, ...] = GRAMS) -> DataFrame:
    """`owner`, `part` and `spans`, where repeated strings of `width` bytes begin, and how many neighbours do.

    `contents` has a row for each different `owner` and `part`, with its `content` and the number of its `copies`.
    """
    gram = round(grams[0] * width)
    pieces = stored(contents.mapInArrow(_cut(width, gram), _PIECES), "pieces", "zstd")
    place = F.struct(*_OWNER, "start", "strings")
    if gram == width:
        # Each piece is a single string, so its copies are all there is to know.
        again = pieces.groupBy("key", "digest").agg(F.sum("copies").alias("times")).where("times > 1").select("key", "digest")
        return pieces.join(again.hint("merge"), ["key", "digest"]).groupBy(*_OWNER).agg(F.collect_list(F.struct("start", "strings")).alias("spans"))
    shared = pieces.groupBy("key").agg(F.sum(F.col("copies") * F.col("stretches")).alias("times")).where("times > 1").select("key")
    pieces = stored(pieces.join(shared.hint("merge"), "key").drop("stretches"), "shared-pieces", "zstd")
    different = stored(pieces.groupBy("key", "digest").agg(F.sum("copies").alias("copies"), F.min(place).alias("first")), "different-pieces", "zstd")
    crowded = different.groupBy("key").agg((F.sum(F.col("first.strings") + width) > BLOCK_BYTES).alias("crowded"))
    wanted = different.join(crowded.hint("merge"), "key").groupBy("first.owner", "first.part").agg(F.collect_list(F.struct("key", "digest", "copies", "crowded", "first.start", "first.strings")).alias("pieces"))
    # What is listed grows with the corpus, so it is never broadcast.
    read = contents.select(*_OWNER, "content").join(wanted.hint("merge"), _OWNER).select("content", "pieces")
    own = stored(read.mapInArrow(_contents(width), _CONTENTS), "contents", "zstd")
    found = own.where("not crowded").repartition("owner").sortWithinPartitions("owner").mapInArrow(_repeated_in_blocks(width), _FOUND).where(F.size("spans") > 0)
    rest = own.where("crowded")
    if not rest.isEmpty():
        found = found.unionByName(repeated_strings(rest, width, grams[1:]))
    found = stored(found.withColumnsRenamed({"owner": "key", "part": "digest"}), "repeated-strings", "zstd")
    moved = F.transform("spans", lambda span: F.struct((span["start"] + F.col("start")).alias("start"), span["strings"].alias("strings")))
    return pieces.join(found.hint("merge"), ["key", "digest"]).groupBy(*_OWNER).agg(F.flatten(F.collect_list(moved)).alias("spans"))


def _without(width: int) -> Callable:
    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                raw = batch.column("content")[k].as_py()
                removed, kept, at = [], [], 0
                for span in sorted(batch.column("spans")[k].as_py() or [], key=lambda span: span["start"]):
                    start, end = span["start"], span["start"] + span["strings"] + width - 1
                    if removed and start <= removed[-1][1]:
                        removed[-1][1] = max(end, removed[-1][1])
                    else:
                        removed.append([start, end])
                for start, end in removed:
                    kept.append(raw[at:start])
                    at = end
                kept.append(raw[at:])
                row = {"doc_id": batch.column("owner")[k].as_py(), "n_bytes": len(raw), "removed": [{"start": a, "length": b - a} for a, b in removed], "kept": b"".join(kept)}
                yield pa.RecordBatch.from_pylist([row], _KEPT)

    return of


_KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))), ("kept", pa.binary())])


def without_repeated_strings(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """`doc_id`, `n_bytes`, `removed` and `kept` of every document with an id.

    A text counts as its UTF-8 bytes, a null one as empty. `removed` lists the start and length of all stretches covered by strings of `width`
    bytes that also begin anywhere else, in the same document or another; strings may overlap, and all are judged on the
    texts as they came. `kept` has the other bytes, which need not be valid UTF-8. Texts of less than `width` bytes stay whole. Rows that
    repeat are copies of each other, and lose all such strings; further columns play no part.
    """
    own = texts(docs).select(F.col("doc_id").alias("owner"), F.unhex(F.hex(F.xxhash64("text"))).alias("part"), F.lit(1).cast("bigint").alias("copies"), F.col("text").cast("binary").alias("content"))
    spans = repeated_strings(own, width)
    return own.join(spans.hint("merge"), _OWNER, "left").select("owner", "content", "spans").mapInArrow(_without(width), "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, length: bigint>>, kept binary")


def document_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of all `documents` of a data folder, what they lose to repeated strings, and a digest of what is left."""
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, span: total + span["length"])
    return without_repeated_strings(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
