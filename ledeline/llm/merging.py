"""Byte-pair merging with a heap and a linked list, in ``O(n log n)`` for ``n`` symbols."""

from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import pairwise


def merge_pairs(symbols: list, get_rank: Callable[[tuple], int | None]) -> int:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no pair has a rank.

    Returns the number of merges. ``symbols`` is modified in place: the merged symbol replaces the
    left element of the pair, and the right element is set to ``None``.
    """
    size = len(symbols)
    ranks = [*map(get_rank, pairwise(symbols)), None]
    heap = [rank * size + i for i, rank in enumerate(ranks) if rank is not None]
    heapify(heap)
    prev_indices = list(range(-1, size))
    next_indices = list(range(1, size + 1))
    n_merges = 0
    while heap:
        rank, left = divmod(heappop(heap), size)
        if ranks[left] != rank:
            # Stale heap entry: an earlier merge changed this pair.
            continue
        n_merges += 1
        right = next_indices[left]
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ranks[right] = ranks[left] = None
        previous = prev_indices[left]
        following = next_indices[right]
        next_indices[left], prev_indices[following] = following, left
        if following < size:
            rank = ranks[left] = get_rank((merged, symbols[following]))
            if rank is not None:
                heappush(heap, rank * size + left)
        if previous >= 0:
            rank = ranks[previous] = get_rank((symbols[previous], merged))
            if rank is not None:
                heappush(heap, rank * size + previous)
    return n_merges
