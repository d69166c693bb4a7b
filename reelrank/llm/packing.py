"""Packing of documents into training sequences of 1024 tokens, with related documents side by side.

Each document becomes its token ids and an end token. Whole windows of long documents are sequences of
their own; what is left, at most 1023 tokens a document, goes into a BM25 index. A piece that is not yet
packed starts a sequence, all its terms are looked up, and its unused neighbours fill the window,
the best first. When none fits any more, the best one is cut, so only the last sequence of an index has
padding.

The index is sharded: each task indexes and packs up to SHARD_TOKENS tokens at a time, so its memory
doesn't depend on the corpus. Document frequencies come from all documents. Before that, the documents are sorted
by a few of their telling terms, so that related ones tend to share a shard wherever they were stored. Neighbours in
other shards are not found.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.encoding import byte_letters, vocabulary
from reelrank.llm.tables import documents, stored, texts

VOCABULARY = "byte_bpe_50k.json"
WINDOW = 1024
END = 0
SHARD_TOKENS = 1_000_000
#: Terms of a piece that decide its place among the shards.
TOPIC_TERMS = 3
#: Text encoded at a time; a longer one goes alone.
ENCODED_BYTES = 8 << 20
#: BM25's usual settings: how soon repeats of a term stop counting, and how much length matters.
K1, B = 1.2, 0.75

#: The split pattern of byte-level vocabularies of this kind.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteEncoder:
    """Token ids as the `tokenizers` library gives them for a byte-level vocabulary whose ids follow the order of its merges."""

    def __init__(self, file: bytes) -> None:
        settings = json.loads(file)
        self.size = 1 + max(max(settings["model"]["vocab"].values()), *(x["id"] for x in settings["added_tokens"]))
        special = {x["content"]: x["id"] for x in settings["added_tokens"]}
        letters = {letter: byte for byte, letter in byte_letters().items()}
        ranks = {bytes(letters[x] for x in token): i for token, i in settings["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = list(special)
        self.spaced = np.zeros(self.size, bool)  # tokens that begin with a space
        self.spaced[[i for token, i in ranks.items() if token.startswith(b" ")]] = True

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4")

    def encoded(self, column: pa.Array, end: int) -> pa.Array:
        """The ids of each text, and `end` after them, as 32-bit integers.

        Between a space and what stands before it there is always a boundary, unless that is white space too. So texts are cut at
        spaces, and each different piece is encoded once: all of them in one text, where a token with a space begins the next.
        """
        pieces = pc.split_pattern(column.cast(pa.large_string()), " ")
        edges = np.asarray(pieces.offsets) - pieces.offsets[0].as_py()
        distinct = pieces.flatten().dictionary_encode()
        codes, words = distinct.indices.to_numpy().astype(np.int64), distinct.dictionary
        firsts = words.take(pa.array(codes[edges[:-1]])).to_pylist()
        fits = ~pc.or_(pc.equal(words, ""), pc.utf8_is_space(pc.utf8_slice_codeunits(words, 0, 1))).to_numpy(zero_copy_only=False)
        # Texts with further white space after a space, or with special tokens, are encoded whole.
        strange = ~fits[codes]
        strange[edges[:-1]] = False
        whole = np.add.reduceat(strange, edges[:-1]) > 0
        for mark in self.special:
            whole |= pc.match_substring(column, mark).to_numpy(zero_copy_only=False)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, int(fits.sum())], pa.int32()), words.filter(pa.array(fits))), pa.scalar(" ", pa.large_string()))[0].as_py()
        ids = self.encoding.encode_to_numpy(" " + joined if joined else "", disallowed_special=()).astype("<u4")
        places = np.flatnonzero(self.spaced[ids])
        own = [self.encode(text) for text, apart in zip(firsts, whole) if not apart]
        for k in np.flatnonzero(whole).tolist():
            own.insert(k, self.encode(column[k].as_py()))
        table = np.concatenate([ids, *own, np.array([end], "<u4")])
        sizes = np.zeros(len(words) + len(own) + 1, np.int64)
        sizes[: len(words)][fits] = np.diff(np.append(places, len(ids)))
        sizes[len(words) : -1], sizes[-1] = [len(x) for x in own], 1
        starts = np.cumsum(sizes) - sizes
        codes[edges[:-1]] = len(words) + np.arange(len(own))
        kept = ~np.repeat(whole, np.diff(edges))
        kept[edges[:-1]] = True
        counts = np.add.reduceat(kept, edges[:-1])
        codes = np.insert(codes[kept], np.cumsum(counts), len(sizes) - 1)
        lengths = sizes[codes]
        ends = np.cumsum(lengths)
        found = table[np.arange(ends[-1]) + np.repeat(starts[codes] - ends + lengths, lengths)]
        offsets = np.concatenate([[0], ends[np.cumsum(counts + 1) - 1]]) * 4
        return pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(found)]).cast(pa.binary())


@lru_cache(maxsize=2)
def byte_encoder(file: bytes) -> ByteEncoder:
    """The ByteEncoder of a tokenizer file, built once in each process."""
    return ByteEncoder(file)


def token_ids(docs: DataFrame, file: bytes) -> DataFrame:
    """`doc_id` and `ids`, the token ids of each document and the end token as little-endian 32-bit integers."""
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = byte_encoder(file)
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
            at = 0
            while at < batch.num_rows:
                before = sizes[at - 1] if at else 0
                n = max(1, int(np.searchsorted(sizes, before + ENCODED_BYTES, "right")) - at)
                part = batch.slice(at, n)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), own.encoded(part.column("text"), END)], ["doc_id", "ids"])
                at += n

    return texts(docs).mapInArrow(encode, "doc_id bigint, ids binary")


def term_weights(tokens: DataFrame, size: int) -> np.ndarray:
    """BM25's inverse document frequency of every token id, counted over all documents; 0 if fewer than two have it, as it relates none."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_encoder.cache_clear()  # the ids are stored, so this worker can free what it remembers
        seen, n = np.zeros(size + 1, np.int64), 0
        last = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                own = np.frombuffer(ids.as_buffer(), "<u4")
                places = np.arange(len(own))
                last[own] = places
                seen[own[last[own] == places]] += 1  # each term once
                n += 1
        seen[size] = n
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["term", "docs"])

    seen = np.zeros(size + 1)
    for row in tokens.select("ids").mapInArrow(count, "term bigint, docs bigint").groupBy("term").agg(F.sum("docs").alias("docs")).collect():
        seen[row.term] = row.docs
    return np.where(seen[:size] > 1, np.log(1 + (seen[size] - seen[:size] + 0.5) / (seen[:size] + 0.5)), 0).astype(np.float32)


def term_places(idf: np.ndarray) -> np.ndarray:
    """The place of each term in a seeded random order in which telling terms tend to come first.

    The first terms of two pieces in this order are the more likely the same, the more telling terms they share.
    """
    draws = np.random.default_rng(3).exponential(size=len(idf))
    places = np.empty(len(idf), np.uint32)
    places[np.argsort(draws / np.maximum(idf, 1e-6) ** 3, kind="stable")] = np.arange(len(idf))
    return places


def topic(ids: np.ndarray, places: np.ndarray) -> bytes:
    """A sort key: the first TOPIC_TERMS places among the terms of what a document leaves for the index."""
    found, key = places[ids[len(ids) // WINDOW * WINDOW :]], []
    while len(key) < TOPIC_TERMS and len(found):
        key.append(found.min())
        found = found[found > key[-1]]
    return np.array(key, ">u4").tobytes()


class PieceIndex:
    """An inverted BM25 index over pieces of text."""

    def __init__(self, pieces: list[np.ndarray], idf: np.ndarray) -> None:
        sizes = np.array([len(piece) for piece in pieces])
        keys = np.repeat(np.arange(len(pieces)), sizes) * len(idf) + np.concatenate(pieces)
        keys, times = np.unique(keys, return_counts=True)
        owners, terms = np.divmod(keys, len(idf))
        weights = idf[terms] * times * (K1 + 1) / (times + K1 * (1 - B + B * sizes[owners] / sizes.mean()))
        shared = np.bincount(terms, minlength=len(idf))[terms] > 1
        self.owners, self.terms, self.weights = owners[shared], terms[shared], weights[shared].astype(np.float32)
        self.rows = np.searchsorted(self.owners, np.arange(len(pieces) + 1))
        order = np.argsort(self.terms, kind="stable")
        self.lists, self.list_weights = self.owners[order], self.weights[order]
        self.starts = np.searchsorted(self.terms[order], np.arange(len(idf) + 1))
        self.scores = np.zeros(len(pieces), np.float32)

    def neighbours(self, piece: int, free: np.ndarray) -> np.ndarray:
        """The `free` pieces that share a term with `piece`, the best first."""
        start, end = self.rows[piece : piece + 2]
        for term in self.terms[start:end].tolist():
            at = slice(self.starts[term], self.starts[term + 1])
            self.scores[self.lists[at]] += self.list_weights[at]
        found = np.flatnonzero((self.scores > 0) & free)
        found = found[np.argsort(-self.scores[found], kind="stable")]
        self.scores[:] = 0
        return found


def pack_shard(docs: list[np.ndarray], idf: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces of `docs` as (document, start, length, sequence, offset); sequences count from 0."""
    sequence, left = 0, []
    for doc, ids in enumerate(docs):
        whole = len(ids) // WINDOW * WINDOW
        for start in range(0, whole, WINDOW):
            yield doc, start, WINDOW, sequence, 0
            sequence += 1
        if whole < len(ids):
            left.append((doc, whole))
    if not left:
        return
    index = PieceIndex([docs[doc][start:] for doc, start in left], idf)
    starts, lengths = [start for _, start in left], [len(docs[doc]) - start for doc, start in left]
    free = np.ones(len(left), bool)
    first = 0
    while first < len(left):
        if not free[first]:
            first += 1
            continue
        seed, room = first, WINDOW
        near, cut = iter([seed]), None
        looked_up = False
        while room:
            piece = next(near, None)
            if piece is None:
                if cut is None and looked_up:
                    # No neighbour is left: the next piece in order goes on.
                    cut = next((k for k in range(first, len(left)) if free[k]), None)
                if cut is None and looked_up:
                    break
                if not looked_up:
                    near, looked_up = iter(index.neighbours(seed, free).tolist()), True
                    continue
                piece, take, cut = cut, min(room, lengths[cut]), None
            elif lengths[piece] > room:
                cut = piece if cut is None else cut
                continue
            else:
                take = lengths[piece]
            yield left[piece][0], starts[piece], take, sequence, WINDOW - room
            room -= take
            starts[piece] += take
            lengths[piece] -= take
            free[piece] = lengths[piece] > 0
        sequence += 1


def packed(docs: DataFrame, file: bytes) -> DataFrame:
    """Pieces of documents and their places in sequences of at most 1024 tokens.

    A row is a piece: `doc_id`, `start` (the document's tokens before it), `length`, `doc_tokens`,
    `sequence_id`, `offset` (its place there) and `ids`, little-endian 32-bit integers. Each token of each
    document is in one piece, the end token included. A document with an empty or null text is its end token.
    Rows without an id are left out; repeated rows are packed as often as they occur. Another evaluation of the result may
    pack differently, so store it to use it twice.
    """
    tokens = stored(token_ids(docs, file), "token-ids", "zstd")
    idf = term_weights(tokens, byte_encoder(file).size)
    places = term_places(idf)

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [topic(np.frombuffer(ids.as_buffer(), "<u4"), places) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], ["doc_id", "ids", "topic"])

    # The id splits a topic that very many documents have.
    order = ["topic", "doc_id"]
    related = tokens.mapInArrow(keyed, "doc_id bigint, ids binary, topic binary").repartitionByRange(*order).sortWithinPartitions(*order)

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
        names, held, n = [], [], 0
        for batch in batches:
            for name, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                names.append(name)
                held.append(np.frombuffer(ids.as_py(), "<u4"))
                n += len(held[-1])
                if n >= SHARD_TOKENS:
                    yield names, held
                    names, held, n = [], [], 0
        if names:
            yield names, held

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_encoder.cache_clear()
        base = TaskContext.get().partitionId() << 36
        for names, held in shards(batches):
            pieces = np.array(list(pack_shard(held, idf)), np.int64)
            for at in range(0, len(pieces), 2000):
                doc, start, length, sequence, offset = pieces[at : at + 2000].T
                ids = [held[d][s : s + n].tobytes() for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist(), strict=True)]
                columns = [np.array(names)[doc], start, length, np.array([len(held[d]) for d in doc.tolist()]), base + sequence, offset]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(ids, pa.binary())], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            base += int(pieces[-1, 3]) + 1

    return related.select("doc_id", "ids").mapInArrow(pack, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packing of all documents of a data folder, with a checksum in place of each piece's ids."""
    pieces = packed(documents(spark, data_dir), vocabulary(VOCABULARY))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
