"""Exact duplicates, near duplicates and copied passages against brute force."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import exact_duplicates, graph, near_duplicates, repeated_lines


def test_exact_duplicates_equal_a_grouping_of_whole_texts(odd_docs, known):
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", text) for i, text in known.items()}
    groups = defaultdict(list)
    for i, text in normal.items():
        groups[text].append(i)
    wanted = [(i, min(groups[text]), len(groups[text]), i == min(groups[text]), sha256(text.encode()).hexdigest()) for i, text in normal.items()]
    assert sorted(map(tuple, exact_duplicates.exact_duplicates(odd_docs).collect())) == sorted(wanted)


def test_a_trie_keeps_apart_what_differs_and_joins_what_is_equal():
    trie = exact_duplicates.PatriciaTrie()
    keys = [b"", b"a", b"ab", b"abc", b"abd", b"b", b"abcabc", b"ab\0", b"ab"]
    for owner, key in enumerate(keys, 10):
        trie.add(key, key, owner, 1)
    assert sorted(trie.owners()) == sorted([(key, keys.index(key) + 10, keys.count(key)) for key in set(keys)])


def test_texts_stay_whole_when_the_trie_is_emptied_often(known, monkeypatch):
    rows = sorted((sha256(text.encode()).digest(), text.encode(), i) for i, text in known.items())
    columns = [pa.array([row[k] for row in rows]) for k in range(3)]
    batch = pa.RecordBatch.from_arrays([*columns, pa.array([1] * len(rows))], ["digest", "content", "owner", "copies"])
    found = []
    for size in (1 << 30, 0):
        monkeypatch.setattr(exact_duplicates, "TRIE_BYTES", size)
        parts = list(exact_duplicates._own([batch]))
        found.append(sorted(tuple(row.values()) for part in parts for row in part.to_pylist()))
    assert len(parts) > 10 and found[0] == found[1] and len(found[0]) == len({*known.values()})


def brute_components(texts: dict[int, str]) -> dict[int, tuple[int, int]]:
    """Set size and smallest id reachable, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    component, before = {i: i for i in sets}, None
    while component != before:
        before = dict(component)
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return {i: (len(sets[i]), component[i]) for i in sets}


def test_near_duplicates_equal_a_comparison_of_all_pairs(odd_docs, known):
    wanted = [(i, size, component, i == component) for i, (size, component) in brute_components(known).items()]
    found = near_duplicates.near_duplicates(odd_docs)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(map(tuple, found.collect())) == sorted(wanted)
    assert any(not row[3] for row in wanted)


def test_blocks_of_large_groups_lose_no_link(odd_docs, monkeypatch):
    wanted = sorted(map(tuple, near_duplicates.near_duplicates(odd_docs).collect()))
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 1)
    assert sorted(map(tuple, near_duplicates.near_duplicates(odd_docs).collect())) == wanted


def test_join_similar_follows_chains_within_groups():
    groups = np.array([0, 0, 0, 0, 1, 1, 2])
    values = np.array([1, 9, 2, 3, 3, 4, 4])
    roots = near_duplicates.join_similar(groups, lambda i, j: np.abs(values[i] - values[j]) <= 1)
    assert roots.tolist() == [0, 1, 0, 0, 4, 4, 6]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k + 1, k) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = dict(map(tuple, graph.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {k: 1 for k in range(2, 41)} | {k: 100 for k in range(101, 130)}


def copied_lines(texts: dict[int, str], min_words: int) -> dict[int, set[int]]:
    """Numbers of the lines in any runs of at least `min_words` words that occur earlier, blank lines left out."""
    gone, seen = defaultdict(set), set()
    for i in sorted(texts):
        lines = [line.strip() for line in texts[i].split("\n") if line.strip()]
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                if sum(len(line.split()) for line in lines[start:end]) >= min_words:
                    run = tuple(lines[start:end])
                    if run in seen:
                        gone[i].update(range(start, end))
                    seen.add(run)
    return gone


@pytest.mark.parametrize("min_words", [1, 50, 75])
def test_copied_passages_equal_a_search_of_all_runs(odd_docs, known, min_words):
    gone = copied_lines(known, min_words)
    found = repeated_lines.without_repeated_passages(odd_docs, min_words)
    assert found.columns == [*odd_docs.columns, "removed_lines"] and found.count() == odd_docs.count()
    for row in found.where("doc_id is not null").collect():
        lines = [line for line in known[row.doc_id].split("\n") if line.strip()]
        assert [line for line in (row.text or "").split("\n") if line.strip()] == [line for k, line in enumerate(lines) if k not in gone[row.doc_id]]
        assert row.removed_lines == len(gone[row.doc_id])


def test_copied_passages_go_to_their_last_line(spark):
    # Made-up lines of so many words, between others that differ.
    passages = [[60, 30, 10], [25, 25, 3], [3, 25, 25, 1, 1, 1], [20, 5, 20, 5, 20, 5, 20]]
    texts = {}
    for k, sizes in enumerate(passages):
        lines = [" ".join(f"w{k}.{place}.{n}" for n in range(size)) for place, size in enumerate(sizes)]
        texts |= {2 * k: "\n".join(lines), 2 * k + 1: "\n".join([f"before {k}", *lines, f"after {k}"])}
    docs = spark.createDataFrame([*texts.items()], "doc_id bigint, text string")
    found = {row.doc_id: (row.text, row.removed_lines) for row in repeated_lines.without_repeated_passages(docs).collect()}
    for k, sizes in enumerate(passages):
        assert found[2 * k] == (texts[2 * k], 0)
        assert found[2 * k + 1] == (f"before {k}\nafter {k}", len(sizes))


def test_no_documents_give_no_rows(odd_docs):
    none = odd_docs.limit(0)
    for job in (exact_duplicates.exact_duplicates, near_duplicates.near_duplicates, repeated_lines.without_repeated_passages):
        assert job(none).count() == 0


def test_rows_with_one_id_lose_the_same_lines_or_are_different_documents(spark):
    lines = [f"{k} " + " ".join(f"w{k}{j}" for j in range(12)) for k in range(16)]
    text, other = "\n".join(lines), "\n".join(["new"] + lines[:8])
    rows = [(1, text)] * 4 + [(2, text)] * 3 + [(1, other)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id bigint, text string, removed_lines string")
    found = sorted((row.doc_id, len(row.text), row.removed_lines) for row in repeated_lines.without_repeated_passages(docs).collect())
    # Which of the two texts of document 1 is the earlier one is decided by a hash.
    assert [row[2] for row in found if row[0] == 2] == [16] * 3
    ones = sorted(row[2] for row in found if row[0] == 1)
    assert ones in ([0, 0, 0, 0, 8], [0, 8, 8, 8, 8])
