"""Exact duplicates: texts that are equal when runs of white space count as one space.

Map tasks fold the copies within each batch, so a text that fills a third of the corpus is shuffled
once a batch. The distinct texts are dealt out by length and content hash, sorted by both, and
inserted whole into a Patricia trie, whose terminal nodes hold the smallest document id. Texts of one
length and hash arrive together, so the subtrees of earlier ones are complete: once the trie holds
TRIE_BYTES, they are written out and dropped. No task holds more, however many texts it gets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.tables import documents, texts

TRIE_BYTES = 64 << 20

_SPACES = frozenset(b" \t\n\v\f\r")


def one_spaced(text: bytes) -> bytes:
    """`text` with each run of space, tab, line feed, vertical tab, form feed and carriage return as one space."""
    words = text.split()
    if not words:
        return b" " if text else b""
    return b" " * (text[0] in _SPACES) + b" ".join(words) + b" " * (text[-1] in _SPACES)


class PatriciaTrie:
    """Byte strings in a compressed radix trie; each holds its smallest owner and its number of copies."""

    def __init__(self) -> None:
        self.root: list = [b"", {}, None]
        self.bytes = 0

    def add(self, key: bytes, digest: bytes, owner: int, copies: int) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node[1].get(key[at])
            if child is None:
                child = node[1][key[at]] = [key[at:], {}, None]
                self.bytes += len(key) - at + 400
                at = len(key)
            elif key.startswith(child[0], at):
                at += len(child[0])
            else:
                same = self._shared(child[0], key, at)
                upper = [child[0][:same], {child[0][same]: child}, None]
                child[0] = child[0][same:]
                node[1][key[at]] = child = upper
                self.bytes += 300
                at += same
            node = child
        held = node[2]
        node[2] = (digest, owner, copies) if held is None else (digest, min(owner, held[1]), copies + held[2])

    @staticmethod
    def _shared(label: bytes, key: bytes, at: int) -> int:
        """How many leading bytes of `label` stand in `key` from `at`; they differ somewhere."""
        low, high = 0, len(label)
        while high - low > 1:
            middle = (low + high) // 2
            if key.startswith(label[low:middle], at + low):
                low = middle
            else:
                high = middle
        return low

    def owners(self) -> Iterator[tuple[bytes, int, int]]:
        nodes = [self.root]
        while nodes:
            node = nodes.pop()
            if node[2] is not None:
                yield node[2]
            nodes.extend(node[1].values())


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [sha256(one_spaced(text)).digest() for text in batch.column("text").cast(pa.large_binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests, pa.binary())], ["doc_id", "digest"])


def _fold_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[bytes, list[int]] = {}
        for owner, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.large_binary()).to_pylist(), strict=True):
            held = found.setdefault(one_spaced(text), [owner, 0])
            held[0] = min(held[0], owner)
            held[1] += 1
        keys = list(found)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([len(key) for key in keys], pa.int64()),
                pa.array([sha256(key).digest() for key in keys], pa.binary()),
                pa.array(keys, pa.binary()),
                pa.array([held[0] for held in found.values()], pa.int64()),
                pa.array([held[1] for held in found.values()], pa.int64()),
            ],
            ["n_bytes", "digest", "content", "owner", "copies"],
        )


_OWNER_SCHEMA = pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


def _own(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def written(trie: PatriciaTrie) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(_OWNER_SCHEMA.names, x, strict=True)) for x in trie.owners()], _OWNER_SCHEMA)

    trie, last = PatriciaTrie(), None
    for batch in batches:
        for digest, content, owner, copies in zip(*(batch.column(k).to_pylist() for k in ("digest", "content", "owner", "copies")), strict=True):
            if digest != last and trie.bytes > TRIE_BYTES:
                yield written(trie)
                trie = PatriciaTrie()
            trie.add(content, digest, owner, copies)
            last = digest
    yield written(trie)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For each document: `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`.

    `keep_id` is the smallest id among the documents of equal text, and `kept` marks that document.
    Null texts count as empty, rows without an id are left out, repeated rows count as copies, and
    no documents give no rows.
    """
    docs = texts(docs)
    folded = docs.mapInArrow(_fold_copies, "n_bytes bigint, digest binary, content binary, owner bigint, copies bigint")
    owners = (
        folded.repartition("n_bytes", "digest")
        .sortWithinPartitions("n_bytes", "digest")
        .mapInArrow(_own, "digest binary, keep_id bigint, group_size bigint")
    )
    return docs.mapInArrow(_digests, "doc_id bigint, digest binary").join(owners, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents of a data folder."""
    return exact_duplicates(documents(spark, data_dir))
