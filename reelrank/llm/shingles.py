"""Word shingles of whole Arrow columns as 64-bit hashes, without a Python loop over words.

Words are runs of bytes other than space and the control characters 9 to 13, with A-Z in
lower case. A text's shingles are its runs of five words; a shorter text has one shingle, its
whole word sequence, and a text without words has none.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

WORDS = 5
#: Bytes hashed at a time, which bounds a task's memory; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_PLACES = np.array([0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its texts; a null has no bytes."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES):
    """Ranges of consecutive texts with about `size` bytes each."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return of(_BASE), of(pow(_BASE, -1, 1 << 64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the position of each text's first word among them."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    up, down = _powers(1 << max(19, int(len(data)).bit_length()))
    inside = ~_SPACE[data]
    starts_here, ends_here = inside.copy(), inside.copy()
    starts_here[1:] &= ~inside[:-1]
    ends_here[:-1] &= ~inside[1:]
    # Texts touch without a gap, so a word also starts and ends where its text does.
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts_here[edges] = inside[edges]
    lasts = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends_here[lasts] = inside[lasts]
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LOWER[data] * up[: len(data)], dtype=np.uint64)])
    hashes = (sums[ends] - sums[starts]) * down[starts]
    return mix(hashes + (ends - starts).astype(np.uint64) * _PLACES[0]), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles, repeats included, and each text's first position among them."""
    counts = np.diff(firsts)
    sizes = np.where(counts >= WORDS, counts - WORDS + 1, np.minimum(counts, 1))
    to = np.concatenate([[0], np.cumsum(sizes)])
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    at = np.repeat(firsts[:-1] - to[:-1], sizes) + np.arange(to[-1])
    total = np.zeros(to[-1], np.uint64)
    length = np.repeat(np.minimum(counts, WORDS), sizes)
    for place in range(WORDS):
        part = padded[at + place] * _PLACES[place]
        total = (total ^ (total >> np.uint64(31))) + np.where(length > place, part, np.uint64(0))
    return mix(total + length.astype(np.uint64)), to


def shingle_sets(column: pa.Array):
    """For each block of texts: the position of its first text, distinct shingle hashes in ascending order text by text, and the texts' offsets among them."""
    data, offsets = text_bytes(column)
    for first, last in blocks(offsets):
        own = offsets[first : last + 1]
        hashes, to = shingle_hashes(*word_hashes(data[own[0] : own[-1]], own - own[0]))
        for a, b in zip(to[:-1], to[1:], strict=True):
            hashes[a:b].sort()
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = hashes[1:] != hashes[:-1]
        fresh[to[:-1][to[:-1] < to[1:]]] = True
        yield first, hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[to]
