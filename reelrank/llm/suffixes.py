"""Suffix arrays of byte strings by two-stage sorting, to a given depth.

A suffix that is smaller than the one after it is sorted directly. All others are put in order by one scan over the buckets of first
bytes: the suffix that begins one place before a sorted one is the next in its own bucket. So about half of the
suffixes are never compared with each other.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return of(_BASE), of(pow(_BASE, -1, 1 << 64))


class Hashed:
    """Hashes of any stretch of `data`, each in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = _powers(1 << max(20, (len(data) + 1).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self.sums[1:])

    def __call__(self, at: np.ndarray, width: int) -> np.ndarray:
        return (self.sums[np.minimum(at + width, len(self.sums) - 1)] - self.sums[at]) * self.down[at]

    def grams(self, width: int) -> np.ndarray:
        """Hashes of all stretches of `width` bytes."""
        n = max(0, len(self.sums) - width)
        return (self.sums[width:] - self.sums[:n]) * self.down[:n]


def _common(hashed: Hashed, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """Lengths of the common prefixes of the suffixes at `a` and `b`, up to `depth`."""
    total = np.zeros(len(a), np.int64)
    for step in (1 << k for k in range(depth.bit_length() - 1, -1, -1)):
        total += step * (hashed(np.minimum(a + total, len(hashed.sums) - 1), step) == hashed(np.minimum(b + total, len(hashed.sums) - 1), step))
    return np.minimum(total, depth)


def _sorted_directly(data: np.ndarray, hashed: Hashed, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """`suffixes` in the order of their first `depth` bytes.

    After a first sort by eight bytes, each group of ties is split around one of its members: by the length of the prefix that a suffix
    shares with it, and by the byte that follows there. Suffixes that share `depth` bytes need no order.
    """
    padded = np.concatenate([data, np.zeros(depth + 8, np.uint8)])
    head = np.zeros(len(suffixes), np.uint64)
    for k in range(8):
        head = head << np.uint64(8) | padded[suffixes + k].astype(np.uint64)
    order = np.argsort(head)
    suffixes, head = suffixes[order], head[order]
    fresh = np.concatenate([[True], head[1:] != head[:-1]])
    places = np.arange(len(suffixes))
    while True:
        starts = np.flatnonzero(fresh)
        sizes = np.diff(np.append(starts, len(places)))
        tied = np.repeat(sizes > 1, sizes)
        if not tied.any():
            return suffixes
        # Only ties are looked at again; `places` are where they stand among all.
        places, own = places[tied], suffixes[places[tied]]
        sizes = sizes[sizes > 1]
        starts = np.cumsum(sizes) - sizes
        chosen = np.repeat(own[starts + sizes // 2], sizes)
        shared = _common(hashed, own, chosen, depth)
        after = padded[own + shared].astype(np.int64)
        side = np.where(shared == depth, depth, np.where(after < padded[chosen + shared], shared, 2 * depth - shared))
        key = (np.repeat(np.arange(len(sizes)), sizes) * (2 * depth + 1) + side) * 256 + np.where(shared == depth, 0, after)
        order = np.argsort(key)
        key = key[order]
        suffixes[places] = own[order]
        fresh = np.concatenate([[True], key[1:] != key[:-1]])
        # Suffixes equal to the chosen one are done: each counts as a group of its own.
        fresh |= shared[order] == depth


def suffix_array(data: np.ndarray, hashed: Hashed, depth: int) -> np.ndarray:
    """All places of `data` in the order of their suffixes' first `depth` bytes, at least."""
    n = len(data)
    if not n:
        return np.empty(0, np.int64)
    ends = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)  # last places of runs of one byte
    falls = np.append(data[ends[:-1]] > data[ends[:-1] + 1], True)
    greater = np.repeat(falls, np.diff(np.concatenate([[-1], ends])))  # than the suffix one place on
    direct = _sorted_directly(data, hashed, np.flatnonzero(~greater), depth) if not greater.all() else np.empty(0, np.int64)
    edges = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))
    buckets = []
    for byte in range(256):
        parts = waiting[byte]
        new = np.concatenate(parts) if parts else np.empty(0, np.int64)
        parts = [new]
        while len(new):  # runs of this byte, from short to long
            new = new[new > 0] - 1
            new = new[(data[new] == byte) & greater[new]]
            parts.append(new)
        bucket = np.concatenate([*parts, direct[edges[byte] : edges[byte + 1]]])
        if not len(bucket):
            continue
        buckets.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[greater[before] & (data[before] > byte)]
        first = data[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
        for part in np.split(before, cuts):
            if len(part):
                waiting[data[part[0]]].append(part)
    return np.concatenate(buckets)


def repeated(data: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Which places of `data` begin a string of `width` bytes that another one begins, too.

    Only the places in `counts` take part. At least `width` bytes must follow each of them.
    """
    hashed = Hashed(data)
    order = suffix_array(data, hashed, width)
    order = order[counts[order]]
    # Neighbours have a common prefix of `width` bytes or more if the hashes of those bytes agree.
    prefixes = np.append(hashed.grams(width), np.zeros(min(width, len(data)), np.uint64))[order]
    shared = prefixes[1:] == prefixes[:-1]
    found = np.zeros(len(data), bool)
    found[order[1:][shared]] = found[order[:-1][shared]] = True
    return found
