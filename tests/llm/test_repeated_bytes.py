"""Suffix arrays and repeated strings against plain sorting and counting."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from reelrank.llm import repeated_bytes
from reelrank.llm.suffixes import Hashed, repeated, suffix_array


def test_suffixes_are_in_order_and_repeats_complete():
    draw = random.Random(2)
    for _ in range(300):
        letters = draw.choice([1, 2, 3, 250])
        text = bytes(draw.randrange(letters) for _ in range(draw.randrange(1, 60))) * draw.choice([1, 1, 4])
        data = np.frombuffer(text, np.uint8)
        order = suffix_array(data, Hashed(data), 16).tolist()
        assert sorted(order) == list(range(len(text)))
        prefixes = [text[i : i + 16] for i in order if i + 16 <= len(text)]
        assert prefixes == sorted(prefixes)
        times = Counter(prefixes)
        found = repeated(data, np.arange(len(text)) + 16 <= len(text), 16)
        assert found.tolist() == [i + 16 <= len(text) and times[text[i : i + 16]] > 1 for i in range(len(text))]


@pytest.mark.parametrize("block_bytes", [1 << 19, 2000, 300])
def test_repeated_strings_equal_a_count_of_all_strings(spark, odd_docs, known, monkeypatch, block_bytes):
    """With small blocks most keys are crowded and cut again."""
    monkeypatch.setattr(repeated_bytes, "BLOCK_BYTES", block_bytes)
    width = 40
    draw = random.Random(6)
    quoted = "".join(draw.choice("abcdé ") for _ in range(90))
    more = {5000 + i: f"{draw.random()}{quoted[: draw.randrange(30, 91)]}{draw.random()}" for i in range(60)}
    table = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(more.items()), "doc_id bigint, text string"))
    rows = {row.doc_id: row for row in repeated_bytes.without_repeated_strings(table, width).collect()}
    contents = {i: text.encode() for i, text in (known | more).items()}
    assert rows.keys() == contents.keys()
    times = Counter(raw[i : i + width] for raw in contents.values() for i in range(len(raw) - width + 1))
    for i, raw in contents.items():
        gone = np.zeros(len(raw) + 1, bool)
        for at in range(len(raw) - width + 1):
            if times[raw[at : at + width]] > 1:
                gone[at : at + width] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone])))
        assert [(span.start, span.start + span.length) for span in rows[i].removed] == list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))
        assert bytes(rows[i].kept) == bytes(b for b, lost in zip(raw, gone) if not lost) and rows[i].n_bytes == len(raw)


def test_repeated_rows_are_copies_and_an_empty_table_is_fine(spark):
    text = "".join(random.Random(3).choice("abc") for _ in range(900))
    rows = spark.createDataFrame([(1, text), (1, text), (1, text[:500] + "!"), (2, None), (3, "short")], "doc_id bigint, text string")
    found = sorted((row.doc_id, row.n_bytes, len(row.kept)) for row in repeated_bytes.without_repeated_strings(rows).collect())
    assert found == [(1, 501, 1), (1, 900, 0), (1, 900, 0), (2, 0, 0), (3, 5, 5)]
    assert repeated_bytes.without_repeated_strings(rows.limit(0)).collect() == []
