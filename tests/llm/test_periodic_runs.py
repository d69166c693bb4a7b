"""Lyndon words and runs against their definitions."""

from __future__ import annotations

import random
import re

from reelrank.llm.periodic_runs import MIN_WORDS, collapsed_runs, lyndon_lengths


def test_lengths_are_those_of_the_longest_lyndon_words():
    draw = random.Random(1)
    for _ in range(400):
        word = [draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randrange(1, 12))]
        lyndon = [[k for k in range(1, len(word) - i + 1) if all(word[i : i + k] < word[i + m : i + k] for m in range(1, k))] for i in range(len(word))]
        assert lyndon_lengths(word) == [max(own) for own in lyndon]


def runs_by_definition(words: list[str]) -> list[tuple[int, int, int]]:
    """All stretches by start, length and smallest period that no neighbour extends."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if (length := end - start + period) >= max(MIN_WORDS, 2 * period) and end > start:
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def test_runs_and_texts_equal_the_definition(spark, odd_docs, known):
    draw = random.Random(4)
    made = {}
    for i in range(300):
        words: list[str] = []
        while len(words) < draw.randrange(5, 90):
            part = [f"w{draw.randrange(draw.choice([2, 3, 30]))}" for _ in range(draw.randrange(1, 15))]
            words += (part * draw.randrange(1, 6))[: draw.randrange(1, 60)]
        made[10_000 + i] = " ".join(words)
    table = odd_docs.select("doc_id", "text", "lang").unionByName(spark.createDataFrame([(i, text, None) for i, text in made.items()], "doc_id bigint, text string, lang string"))
    rows = {row.doc_id: row for row in collapsed_runs(table.union(table.where("doc_id % 7 = 0"))).collect()}
    assert rows.keys() == (known | made).keys()
    for i, text in (known | made).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        wanted = runs_by_definition(words)
        assert [(run.start, run.period, run.length) for run in rows[i].runs] == wanted
        gone = {k for start, period, length in wanted for k in range(start + period, start + length)}
        assert rows[i].text == " ".join(word for k, word in enumerate(words) if k not in gone)
