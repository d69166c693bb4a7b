"""Token counts, encodings and packed sequences against the tokenizer libraries."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelrank.llm import encoding, merging, packing, token_counts


def folder(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def hard_texts() -> list[str]:
    """Made-up texts with odd spaces, special strings, capitals without simple lower case and unknown characters."""
    draw = random.Random(3)
    parts = ["the", "ing", "tion", "er", " ", " ", "  ", "\n", "\x1c", "　", "'s", "'LL", "12", "½", "é", "é", "İ", "Σ", "▁", "日", "👍", "<|endoftext|>", "<s>", "<0x0A>", ".", "Q"]
    return ["", " ", "a ", " a", "x" * 700, "ab" * 400 + " the" * 9] + ["".join(draw.choice(parts) for _ in range(draw.randrange(40))) for _ in range(1500)]


def test_counts_at_every_prefix_are_those_of_the_library():
    library = SentencePieceProcessor(model_file=folder(token_counts.VOCABULARY))
    own = token_counts.PrefixCounter(encoding.vocabulary(token_counts.VOCABULARY))
    for k, text in enumerate(hard_texts()):
        total, fitting = own.count(text, 7)
        assert total == len(library.encode(text)), text
        if k % 5 == 0 and len(text) < 200:
            wanted = [len(library.encode(text[:end])) for end in range(len(text) + 1)]
            assert own.counts(text) == wanted, text
            assert fitting == max(end for end, n in enumerate(wanted) if n <= 7), text


def test_token_counts_of_odd_documents(odd_docs, known):
    library = SentencePieceProcessor(model_file=folder(token_counts.VOCABULARY))
    found = token_counts.token_counts(odd_docs, encoding.vocabulary(token_counts.VOCABULARY), 100)
    for row in found.collect():
        n = len(library.encode(known[row.doc_id]))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(known[row.doc_id].encode()), n, n > 100)
    assert found.count() == len(known)


def test_encoding_and_decoding_are_those_of_the_library(odd_docs, known, monkeypatch):
    monkeypatch.setattr(encoding, "BLOCK_CHARACTERS", 5000)
    library = Tokenizer.from_file(folder(encoding.VOCABULARY))
    own = encoding.WordEncoder(encoding.vocabulary(encoding.VOCABULARY))
    for text, found in zip(hard_texts(), own.encode_all(hard_texts()), strict=True):
        ids = library.encode(text, add_special_tokens=False).ids
        assert found == own.encode(text) == (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)), text
    whole = {row.doc_id: row for row in encoding.encoded(odd_docs, encoding.vocabulary(encoding.VOCABULARY)).collect()}
    digests = encoding.encoding_digests(odd_docs, encoding.vocabulary(encoding.VOCABULARY)).collect()
    assert len(digests) == len(known)
    for row in digests:
        ids = library.encode(known[row.doc_id], add_special_tokens=False).ids
        assert whole[row.doc_id].ids == " ".join(map(str, ids)) and row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(whole[row.doc_id].ids.encode()).hexdigest()
        assert row.decoded_sha256 == sha256(whole[row.doc_id].decoded.encode()).hexdigest()


def test_characters_of_any_unicode_version_are_encoded_as_by_the_library():
    library = Tokenizer.from_file(folder(encoding.VOCABULARY))
    own = encoding.WordEncoder(encoding.vocabulary(encoding.VOCABULARY))
    draw = random.Random(4)
    newer = np.flatnonzero(encoding.unassigned()).tolist()
    texts = ["a\u0558b", "\u1c89\u1c8a 1"] + ["".join(chr(draw.choice([32, 97, 233, 0x3A3, draw.choice(newer), draw.randrange(0xD800)])) for _ in range(12)) for _ in range(3000)]
    for text, found in zip(texts, own.encode_all(texts), strict=True):
        ids = library.encode(text, add_special_tokens=False).ids
        assert found == own.encode(text) == (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)), ascii(text)


def test_long_words_merge_like_short_ones(monkeypatch):
    ranks = {("a", "b"): 1, ("b", "a"): 0, ("ba", "ba"): 2, ("a", "ba"): 3}
    draw = random.Random(1)
    words = [[draw.choice("ab") for _ in range(draw.randrange(1, 60))] for _ in range(300)]
    short = [merging.merged(word, ranks.get) for word in words]
    monkeypatch.setattr(merging, "SHORT", 0)
    assert [merging.merged(word, ranks.get) for word in words] == short


def test_byte_level_ids_are_those_of_the_library():
    library = Tokenizer.from_file(folder(packing.VOCABULARY))
    own = packing.ByteEncoder(encoding.vocabulary(packing.VOCABULARY))
    draw = random.Random(8)
    parts = ["a", " ", "  ", "\n", "b1", "'s", "é", "<|endoftext|>", "中", "\x1c", "\x85", "!"]
    mixed = ["".join(draw.choice(parts) for _ in range(draw.randrange(12))) for _ in range(500)]
    for texts in (hard_texts(), mixed, [""], ["a b"]):
        for text, ids in zip(texts, own.encoded(pa.array(texts), packing.END), strict=True):
            assert np.frombuffer(ids.as_py(), "<u4").tolist() == [*library.encode(text, add_special_tokens=False).ids, packing.END], text


@pytest.mark.parametrize("shards", ["one", "many"])
def test_packed_pieces_give_back_every_document(odd_docs, known, monkeypatch, shards):
    if shards == "many":
        monkeypatch.setattr(packing, "SHARD_TOKENS", 3000)
    library = Tokenizer.from_file(folder(packing.VOCABULARY))
    docs, sequences = defaultdict(list), defaultdict(list)
    for row in packing.packed(odd_docs.coalesce(1), encoding.vocabulary(packing.VOCABULARY)).collect():
        docs[row.doc_id].append((row.start, row.length, np.frombuffer(row.ids, "<u4").tolist()))
        sequences[row.sequence_id].append((row.offset, row.length))
    assert docs.keys() == known.keys()
    for doc_id, pieces in docs.items():
        pieces.sort()
        assert [start for start, _, _ in pieces] == [0, *np.cumsum([n for _, n, _ in pieces])[:-1]]
        assert sum([ids for _, _, ids in pieces], []) == [*library.encode(known[doc_id], add_special_tokens=False).ids, packing.END]
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
        assert sum(n for _, n in places) <= packing.WINDOW
    if shards == "one":
        assert sum(sum(n for _, n in places) < packing.WINDOW for places in sequences.values()) <= 1


def test_related_documents_meet_wherever_they_are_stored(spark, monkeypatch):
    # Made-up documents in pairs of equal texts, the second of each far behind the first, and shards of a few documents.
    monkeypatch.setattr(packing, "SHARD_TOKENS", 4000)
    draw = random.Random(6)
    texts = [" ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(120)) for _ in range(60)]
    docs = spark.createDataFrame([*enumerate(texts + texts)], "doc_id bigint, text string").coalesce(1)
    sequences = defaultdict(set)
    for row in packing.packed(docs, encoding.vocabulary(packing.VOCABULARY)).collect():
        sequences[row.doc_id].add(row.sequence_id)
    assert sum(bool(sequences[k] & sequences[k + 60]) for k in range(60)) > 50


def test_related_pieces_share_a_sequence():
    # Two made-up topics take turns; each piece fills a third of a window.
    draw = np.random.default_rng(1)
    docs = [draw.integers(1 + 500 * (k % 2), 500 + 500 * (k % 2), 341).astype(np.uint32) for k in range(30)]
    topics = defaultdict(set)
    for doc, _, length, sequence, _ in packing.pack_shard(docs, np.ones(1001, np.float32)):
        if length > 20:
            topics[sequence].add(doc % 2)
    assert sum(len(found) > 1 for found in topics.values()) <= 1
