"""Byte-pair merging of one word at a time."""

from __future__ import annotations

import heapq
from collections.abc import Callable

#: Rank of a pair that never merges.
NEVER = 1 << 60
#: Parts up to which a word's ranks are scanned anew for each merge.
SHORT = 256


class Remembered(dict):
    """Results of a function by its argument, forgotten all at once when there are `most`."""

    def __init__(self, function: Callable, most: int) -> None:
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.function(key)
        return value


def merged(parts: list[str], rank: Callable[[tuple[str, str], int], int]) -> list[str]:
    """`parts` after merging, again and again, the leftmost neighbours of the lowest rank.

    `rank` takes a pair and what to return if the pair never merges. The ranks of all neighbours stand in one array beside the parts. Each step scans it for the
    minimum, deletes that boundary and refreshes the two ranks next to it. Words of over SHORT
    parts keep the ranks in a heap instead, as the scans would take time with the square of the length.
    """
    if len(parts) > SHORT:
        return _merged_long(parts, rank)
    parts = list(parts)
    ranks = [rank(pair, NEVER) for pair in zip(parts, parts[1:])]
    while ranks and (least := min(ranks)) < NEVER:
        at = ranks.index(least)
        parts[at] += parts.pop(at + 1)
        ranks.pop(at)
        if at < len(ranks):
            ranks[at] = rank((parts[at], parts[at + 1]), NEVER)
        if at:
            ranks[at - 1] = rank((parts[at - 1], parts[at]), NEVER)
    return parts


def _merged_long(parts: list[str], rank: Callable[[tuple[str, str], int], int]) -> list[str]:
    parts: list[str | None] = list(parts)
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    heap = [(r, k, k + 1, parts[k], parts[k + 1]) for k in range(len(parts) - 1) if (r := rank((parts[k], parts[k + 1]), NEVER)) < NEVER]
    heapq.heapify(heap)
    while heap:
        _, left, right, a, b = heapq.heappop(heap)
        if parts[left] != a or after[left] != right or parts[right] != b:
            continue  # one of the two has merged since
        parts[left], parts[right] = a + b, None
        after[left] = after[right]
        if after[left] < len(parts):
            before[after[left]] = left
        for x, y in ((before[left], left), (left, after[left])):
            if x >= 0 and y < len(parts) and (r := rank((parts[x], parts[y]), NEVER)) < NEVER:
                heapq.heappush(heap, (r, x, y, parts[x], parts[y]))
    return [part for part in parts if part is not None]
