"""A suffix array over the word ids of one shard."""

import numpy as np

from ledeline.llm.arrays import group_by


class SuffixArray:
    """Suffix array whose ``order`` sorts suffixes by at least their first ``depth`` symbols.

    Built by prefix doubling, re-sorting only the suffixes that are still tied (Larsson and
    Sadakane, 2007). ``symbols`` must end in a unique sentinel that appears in no search pattern.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        size = len(symbols)
        order = np.arange(size)
        ranks = np.empty(size, np.int64)
        tied = np.arange(size)
        keys = symbols
        sorted_depth = 1
        while True:
            groups = group_by(keys)
            suffixes = order[tied] = order[tied][groups.order]
            if sorted_depth >= depth:
                break
            ranks[suffixes] = np.repeat(tied[groups.heads], groups.sizes)
            still_tied = np.repeat(groups.sizes > 1, groups.sizes)
            tied = tied[still_tied]
            suffixes = suffixes[still_tied]
            keys = ranks[suffixes] * size + ranks[suffixes + sorted_depth]
            sorted_depth *= 2
        self.symbols, self.order = symbols, order

    def find(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary search for a batch of slices of ``patterns``, each no longer than ``depth``.

        Returns, for each slice, the index in ``order`` of the first suffix that starts with it,
        and the number of such suffixes.
        """

        def bisect(low: np.ndarray, high: np.ndarray, upper_bound: bool) -> np.ndarray:
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                sign = self._compare(middle, patterns, starts[active], lengths[active])
                is_below = sign <= 0 if upper_bound else sign < 0
                low[active[is_below]] = middle[is_below] + 1
                high[active[~is_below]] = middle[~is_below]
            return low

        size = len(self.order)
        first = bisect(
            np.zeros_like(starts), np.full_like(starts, size), upper_bound=False
        )
        found = (
            self._compare(np.minimum(first, size - 1), patterns, starts, lengths) == 0
        )
        return (
            first,
            bisect(first.copy(), np.where(found, size, first), upper_bound=True)
            - first,
        )

    def _compare(
        self,
        positions: np.ndarray,
        patterns: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Compare each suffix to its pattern: < 0 if before, 0 on a prefix match, > 0 if after."""
        suffixes = self.order[positions]
        signs = np.zeros(len(positions), np.int64)
        active, offset = np.arange(len(positions)), 0
        while len(active):
            sign = (
                self.symbols[suffixes[active] + offset]
                - patterns[starts[active] + offset]
            )
            signs[active], offset = sign, offset + 1
            active = active[(sign == 0) & (lengths[active] > offset)]
        return signs
