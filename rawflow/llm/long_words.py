"""Byte-pair merges of very long words in time proportional to n log n."""

from __future__ import annotations

from collections.abc import Callable
from heapq import heapify, heappop, heappush


def merge_long(parts: list[int],
               pair: Callable[[int, int], tuple[int, int] | None]) -> list[int]:
    """The token ids left of `parts` after all merges.  `pair` gives the rank of two adjacent ids
    and the id that they make, or None.  The lowest rank goes first, of equal ones the leftmost."""
    ids: list[int | None] = [*parts]
    before, after = [*range(-1, len(ids) - 1)], [*range(1, len(ids) + 1)]
    waiting = [(*found, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1)
               if (found := pair(ids[i], ids[i + 1]))]
    waiting = [(rank, i, made, a, b) for rank, made, i, a, b in waiting]
    heapify(waiting)
    while waiting:
        _, i, made, a, b = heappop(waiting)
        j = after[i]
        if ids[i] != a or j == len(ids) or ids[j] != b:
            continue  # one of the two was merged with another part since
        ids[i], ids[j], after[i] = made, None, after[j]
        if after[i] < len(ids):
            before[after[i]] = i
        for left, right in ((before[i], i), (i, after[i])):
            if left >= 0 and right < len(ids) and (found := pair(ids[left], ids[right])):
                heappush(waiting, (found[0], left, found[1], ids[left], ids[right]))
    return [i for i in ids if i is not None]
