"""Stretches in which a text says the same words over and over, and texts without the repetitions.

A run is a stretch of words with a smallest period that no neighbouring word extends. Every run contains its Lyndon root,
the longest Lyndon word that begins at one of its first words, either under an order of the words or under the reverse order.
So the longest Lyndon words at all places, under both orders, give the period and a place of every run, and common
extensions to both sides give its ends.

The lengths of these Lyndon words come from the first phase of a linear-time suffix sorter, which only groups suffixes
and never orders those of one group. A group shares a Lyndon word. From the greatest group down, each suffix hands its word on
to the closest suffix before it that is still to come, which moves to a greater group of its own kind.

Only stretches of words whose sequences of GRAM words occur again in the same text are looked at. Every run of MIN_WORDS words or more
lies in one of them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.llm.shingles import mix
from reelrank.llm.tables import texts

MIN_WORDS = 12
GRAM = MIN_WORDS // 2
#: Characters of the texts worked on at a time, which bounds a task's memory; a longer text goes alone.
BLOCK_CHARS = 1 << 20

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word that begins at each place of `symbols`."""
    n = len(symbols)
    order = sorted(range(n), key=symbols.__getitem__)
    place, group, size = [0] * n, [0] * n, [0] * n  # a group is named by its first place in `order`
    first = 0
    for at, i in enumerate(order):
        if symbols[i] != symbols[order[first]]:
            first = at
        place[i], group[i] = at, first
        size[first] += 1
    before, after = list(range(-1, n)), list(range(1, n + 2))  # neighbours among the suffixes that are still to come
    lengths = [1] * n
    end = n
    while end:
        first = group[order[end - 1]]
        members = sorted(order[first:end])
        length, end = lengths[members[0]], first
        times: dict[int, int] = defaultdict(int)
        for i in members:
            j, k = before[i], after[i]
            before[k] = j
            if j >= 0:
                after[j] = k
                times[j] += 1
        by_times: dict[int, list[int]] = defaultdict(list)
        for j, count in times.items():
            lengths[j] += count * length
            by_times[count].append(j)
        # Those that took the word most often become the greatest group behind what is left of their old one.
        for count in sorted(by_times, reverse=True):
            moved = defaultdict(list)
            for j in by_times[count]:
                old = group[j]
                size[old] -= 1
                at, last = place[j], old + size[old]
                other = order[last]
                order[at], place[other] = other, at
                order[last], place[j] = j, last
                moved[old].append(j)
            for old, own in moved.items():
                new = old + size[old]
                size[new] = len(own)
                for j in own:
                    group[j] = new
    return lengths


class _Names:
    """Numbers that are equal for equal stretches of 1, 2, 4, ... words, to tell how far two places agree."""

    def __init__(self, words: np.ndarray) -> None:
        self.levels = [np.unique(words, return_inverse=True)[1]]
        while (width := 1 << len(self.levels)) <= len(words):
            short = self.levels[-1]
            pairs = short[: len(words) - width + 1] * np.int64(len(words) + 1) + short[width // 2 : len(words) - width // 2 + 1]
            distinct, names = np.unique(pairs, return_inverse=True)
            if len(distinct) == len(pairs):
                break  # no stretch of this width occurs twice
            self.levels.append(names)

    def common(self, a: np.ndarray, b: np.ndarray, side: int) -> np.ndarray:
        """Number of equal words from places `a` and `b` > `a` on, or before them if `side` is -1."""
        total = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            names, width = self.levels[level], 1 << level
            for _ in range(2 if level == len(self.levels) - 1 else 1):
                x, y = (a + total, b + total) if side > 0 else (a - total - width, b - total - width)
                inside = (x >= 0) & (y < len(names))
                total += width * (inside & (names[np.where(inside, x, 0)] == names[np.where(inside, y, 0)]))
        return total


def _stretches(words: np.ndarray, owners: np.ndarray) -> list[tuple[int, int]]:
    """Stretches that hold all runs: places of sequences of GRAM words that their text has more than once, a few words apart at most."""
    if len(words) < MIN_WORDS:
        return []
    grams = mix(owners[: len(words) - GRAM + 1].astype(np.uint64))
    for k in range(GRAM):
        grams = mix(grams + words[k : len(words) - GRAM + 1 + k].astype(np.uint64))
    whole = owners[: len(grams)] == owners[GRAM - 1 :]  # within one text
    order = np.flatnonzero(whole)[np.argsort(grams[whole], kind="stable")]
    same = grams[order[1:]] == grams[order[:-1]]
    again = np.zeros(len(grams), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    found = np.flatnonzero(again)
    # A run's sequences occur again one period before or after, but for fewer than GRAM in its middle.
    cuts = np.flatnonzero((np.diff(found) > GRAM) | (np.diff(owners[found]) != 0)) + 1
    edges = [0, *cuts.tolist(), len(found)]
    return [(int(found[a]), int(found[b - 1]) + GRAM) for a, b in zip(edges, edges[1:]) if b > a and found[b - 1] + GRAM - found[a] >= MIN_WORDS]


def runs(words: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Start, length and period of all runs, in this order, as rows; `words` are numbers, and `owners` rise from text to text."""
    parts = []
    for begin, end in _stretches(words, owners):
        own = words[begin:end]
        symbols = np.unique(own, return_inverse=True)[1]
        places = np.arange(len(own))
        candidates = []
        for ordered in (symbols, -symbols):
            periods = np.array(lyndon_lengths(ordered.tolist()))
            # A root whose first word doesn't come again one period later has another one before it that does.
            fits = places + periods < len(own)
            fits[fits] = own[places[fits]] == own[places[fits] + periods[fits]]
            candidates.append(np.stack([places[fits], periods[fits]], 1))
        at, period = np.concatenate(candidates).T
        if not len(at):
            continue
        names = _Names(symbols)
        start = at - names.common(at, at + period, -1)
        length = at + period + names.common(at, at + period, 1) - start
        long = length >= np.maximum(MIN_WORDS, 2 * period)
        parts.append(np.stack([start[long] + begin, length[long], period[long]], 1))
    found = np.concatenate(parts) if parts else np.empty((0, 3), np.int64)
    return np.unique(found, axis=0)


def _blocks(batch: pa.RecordBatch) -> Iterator[list[tuple[int, str]]]:
    held, size = [], 0
    for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
        text = text.as_py()
        if held and size + len(text) > BLOCK_CHARS:
            yield held
            held, size = [], 0
        held.append((doc_id.as_py(), text))
        size += len(text)
    if held:
        yield held


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _collapsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in _blocks(batch):
            numbers: dict[str, int] = defaultdict(lambda: len(numbers))
            split = [_WORD.findall(text) for _, text in block]
            sizes = np.array([len(words) for words in split])
            firsts = np.concatenate([[0], np.cumsum(sizes)])
            words = np.fromiter((numbers[word] for own in split for word in own), np.int64, firsts[-1])
            found = runs(words, np.repeat(np.arange(len(split)), sizes))
            found = found[np.lexsort((found[:, 2], found[:, 0]))]
            edges = np.searchsorted(found[:, 0], firsts)
            found[:, 0] -= np.repeat(firsts[:-1], np.diff(edges))
            kept = []
            for own, a, b in zip(split, edges, edges[1:]):
                if b > a:
                    change = np.zeros(len(own) + 1, np.int64)
                    np.add.at(change, found[a:b, 0] + found[a:b, 2], 1)
                    np.add.at(change, found[a:b, 0] + found[a:b, 1], -1)
                    own = [own[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                kept.append(" ".join(own))
            spans = pa.StructArray.from_arrays([pa.array(column) for column in found.T], fields=list(_RUNS.value_type))
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in block], pa.int64()), pa.ListArray.from_arrays(edges.astype(np.int32), spans), pa.array(kept, pa.string())], ["doc_id", "runs", "text"])


def collapsed_runs(docs: DataFrame) -> DataFrame:
    """`doc_id`, `runs` and `text` of every document with an id.

    `runs` lists the start, length and period, in words from 0, of every run of at least MIN_WORDS words and two periods, by
    start and period. `text` has the words left when each run keeps its first period only, joined by single spaces. Words are
    what stands between spaces and the control characters 9 to 13, and differ by case. A null or empty text has no runs and
    an empty `text`. Repeated rows each give a row, and further columns play no part.
    """
    return texts(docs).mapInArrow(_collapsed, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string")
