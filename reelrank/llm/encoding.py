"""Encoding and decoding of texts with a byte-pair vocabulary in the `tokenizers` JSON format.

Covers vocabularies whose texts are composed, put in lower case and split into words by a pattern,
and whose words end in a suffix. White space always ends a word, so a text is encoded chunk by chunk. Texts are
split a block at a time, and each task remembers the words and chunks it has seen.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from reelrank.llm.merging import Remembered, merged
from reelrank.llm.tables import documents, texts

VOCABULARY = "word_bpe_49k.json"
#: Words, and chunks, that a task remembers.
REMEMBERED = 500_000
#: Characters after which a block of texts is encoded.
BLOCK_CHARACTERS = 4_000_000
#: str.split() takes these separators for white space; the vocabulary's pattern takes them for signs.
SEPARATORS = re.compile("[\x1c-\x1f]")


@lru_cache(maxsize=1)
def unassigned() -> np.ndarray:
    """Whether Python's Unicode tables lack each character. Other libraries may know those, each in its own way."""
    return np.array([unicodedata.category(chr(k)) == "Cn" for k in range(sys.maxunicode + 1)])


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {byte: chr(byte) for byte in plain} | {byte: chr(256 + k) for k, byte in enumerate(others)}


class WordEncoder:
    """Encodes and decodes as the `tokenizers` library does with the same file, without adding special tokens."""

    def __init__(self, file: bytes) -> None:
        settings = json.loads(file)
        model = settings["model"]
        pairs = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.ids = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.special = {x["content"]: x["id"] for x in settings["added_tokens"]}
        self.names = {i: token for token, i in (self.ids | self.special).items()}
        self.letters = byte_letters()
        steps = {step["type"]: step for step in settings["pre_tokenizer"]["pretokenizers"]}
        pattern = steps["Split"]["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        # Only for characters that are newer than Python's tables.
        self.newer = unassigned()
        self.fold_newer = Tokenizer.from_str(file.decode()).normalizer.normalize_str
        self.split_newer = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.known = Remembered(self._word, REMEMBERED)
        self.chunks = Remembered(self._chunk, REMEMBERED)

    def _word(self, word: str) -> tuple[str, str]:
        """A word's ids as text and its decoded tokens."""
        parts = [self.letters[byte] for byte in word.encode()]
        parts[-1] += self.suffix
        ids = [self.ids[part] for part in merged(parts, self.ranks.get)]
        return " ".join(map(str, ids)), self.decode(ids)

    def _chunk(self, chunk: str) -> tuple[str, str]:
        """The same for text without white space, which may hold several words."""
        words = [word for word, _ in self.split_newer(chunk)] if self._has_newer(chunk) else self.words.findall(chunk)
        if len(words) == 1:
            return self.known[words[0]]
        found = [self.known[word] for word in words]
        return " ".join([x[0] for x in found]), " ".join([x[1] for x in found])

    def _has_newer(self, text: str) -> bool:
        return not text.isascii() and bool(self.newer[np.frombuffer(text.encode("utf-32-le"), "<u4")].any())

    def _folded(self, text: str) -> str:
        if self._has_newer(text):
            return self.fold_newer(text)
        if not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
        # Letters change case one by one here, so a last sigma is like any other.
        return text.replace("Σ", "σ").lower()

    def _chunks(self, text: str) -> list[tuple[str, str]]:
        return [self.chunks[piece] for piece in regex.split(r"\p{White_Space}+", self._folded(text)) if piece]

    def _is_plain(self, text: str) -> bool:
        """Whether the text can be split at white space alone."""
        return not ("<|" in text and self.marks.search(text)) and not SEPARATORS.search(text)

    def encode(self, text: str) -> tuple[str, str]:
        """The text's ids in decimal, joined by spaces, and the text they decode to."""
        found = []
        for k, piece in enumerate(self.marks.split(text)):
            found += [(str(self.special[piece]), piece)] if k % 2 else self._chunks(piece)
        return " ".join([x[0] for x in found]), " ".join([x[1] for x in found])

    def encode_all(self, texts: Iterable[str]) -> Iterator[tuple[str, str]]:
        """What `encode` gives for each text, in order."""
        block, size = [], 0
        for text in texts:
            block.append(text)
            size += len(text)
            if size >= BLOCK_CHARACTERS:
                yield from self._block(block)
                block, size = [], 0
        yield from self._block(block)

    def _block(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        plain = [self._is_plain(text) for text in texts]
        # Stripped, as white space at an end would leave an empty chunk there.
        folded = [self._folded(text).strip() if is_plain else "" for text, is_plain in zip(texts, plain, strict=True)]
        split = pc.utf8_split_whitespace(pa.array(folded, pa.large_string()))
        chunks = split.values.dictionary_encode()
        known = [self.chunks[chunk] if chunk else ("", "") for chunk in chunks.dictionary.to_pylist()]
        ids, decoded = (
            pc.binary_join(pa.ListArray.from_arrays(split.offsets, pa.array([x[k] for x in known], pa.large_string()).take(chunks.indices)), pa.scalar(" ", pa.large_string()))
            for k in (0, 1)
        )
        for text, is_plain, *found in zip(texts, plain, ids, decoded, strict=True):
            yield (found[0].as_py(), found[1].as_py()) if is_plain else self.encode(text)

    def decode(self, ids: list[int]) -> str:
        return " ".join([self.names[i] for i in ids])


@lru_cache(maxsize=2)
def encoder(file: bytes) -> WordEncoder:
    """The WordEncoder of a tokenizer file, built once in each process."""
    return WordEncoder(file)


def count(ids: str) -> int:
    """How many ids there are in a text of ids joined by spaces."""
    return ids.count(" ") + 1 if ids else 0


ENCODED = T.StructType([T.StructField("ids", T.StringType()), T.StructField("decoded", T.StringType()), T.StructField("n_tokens", T.LongType())])
DIGESTS = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())])


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file from `folder`, by default that named by TOKENIZER_DIR. Jobs send its content to their tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded(docs: DataFrame, file: bytes) -> DataFrame:
    """`doc_id`, `ids`, `decoded` and `n_tokens` of each document.

    `ids` are decimal numbers joined by spaces. Null texts count as empty and have no ids; rows without an
    id are left out, repeated rows are repeated.
    """

    @F.arrow_udf(ENCODED)
    def encode(column: pa.Array) -> pa.Array:
        found = encoder(file).encode_all(text.as_py() for text in column)
        return pa.array([{"ids": ids, "decoded": decoded, "n_tokens": count(ids)} for ids, decoded in found], pa.struct([("ids", pa.string()), ("decoded", pa.string()), ("n_tokens", pa.int64())]))

    return texts(docs).select("doc_id", encode("text").alias("encoded")).select("doc_id", "encoded.*")


def encoding_digests(docs: DataFrame, file: bytes) -> DataFrame:
    """`doc_id`, `n_tokens` and the SHA-256 of the ids and of the decoded text that `encoded` gives."""

    @F.arrow_udf(DIGESTS)
    def digest(column: pa.Array) -> pa.Array:
        rows = [
            {"n_tokens": count(ids), "ids_sha256": sha256(ids.encode()).hexdigest(), "decoded_sha256": sha256(decoded.encode()).hexdigest()}
            for ids, decoded in encoder(file).encode_all(text.as_py() for text in column)
        ]
        return pa.array(rows, pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]))

    return texts(docs).select("doc_id", digest("text").alias("digests")).select("doc_id", "digests.*")


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the encoding and decoding of all documents of a data folder."""
    return encoding_digests(documents(spark, data_dir), vocabulary(VOCABULARY))
