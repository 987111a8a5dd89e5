"""An in-memory suffix array for a single task, sorted up to a given depth."""

import numpy as np

from patronage.llm.arrays import run_start_mask


class SuffixArray:
    """Suffix array whose ``order`` sorts all suffixes by at least their first ``depth`` symbols.

    Symbols must be positive. Construction generalizes prefix doubling: each pass ranks longer
    prefixes by packing as many ranks from the previous pass as fit into one 64-bit key.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        self._depth = depth
        self._size = size = len(symbols)
        ranks = np.append(symbols, 0).astype(np.int32)
        prefix_len = 1
        self._levels = [(prefix_len, ranks)]
        while True:
            rank_bits = max(1, int(ranks.max()).bit_length())
            ranks_per_key = min(63 // rank_bits, -(-depth // prefix_len))
            keys = np.zeros(size, np.int64)
            for i in range(ranks_per_key):
                shifted_ranks = ranks[i * prefix_len : size]
                keys <<= rank_bits
                keys[: len(shifted_ranks)] |= shifted_ranks
            self.order = np.argsort(keys)
            prefix_len *= ranks_per_key
            if prefix_len >= depth:
                break
            ranks = np.zeros(size + 1, np.int32)
            ranks[self.order] = np.cumsum(run_start_mask(keys[self.order]))
            self._levels.append((prefix_len, ranks))

    def occurrences(
        self, patterns: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of ``order`` whose suffixes start with each pattern.

        ``offsets`` delimits the patterns. All ranges are narrowed together, with two binary
        searches per symbol. Patterns with a common prefix share their searches.
        """
        lengths = np.diff(offsets)
        low = np.zeros(len(lengths), np.int64)
        high = np.full(len(lengths), self._size)
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero((lengths > depth) & (low < high))
            symbols = patterns[offsets[active] + depth]
            search_keys = low[active] << 32 | symbols
            _, unique_idx, inverse = np.unique(
                search_keys, return_index=True, return_inverse=True
            )
            starts = low[active[unique_idx]]
            ends = high[active[unique_idx]]
            starts = self._first_not_below(symbols[unique_idx], depth, starts, ends)
            ends = self._first_not_below(symbols[unique_idx] + 1, depth, starts, ends)
            low[active], high[active] = starts[inverse], ends[inverse]
        return low, high

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return longest common prefix lengths for pairs of distinct suffixes, up to ``depth``."""
        lcp = np.zeros(len(left), np.int64)
        for prefix_len, ranks in reversed(self._levels):
            active = np.flatnonzero(lcp + prefix_len <= self._depth)
            while len(active):
                matched_len = lcp[active]
                active = active[
                    ranks[left[active] + matched_len]
                    == ranks[right[active] + matched_len]
                ]
                lcp[active] += prefix_len
                active = active[lcp[active] + prefix_len <= self._depth]
        return lcp

    def _first_not_below(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        symbols = self._levels[0][1]
        low = low.copy()
        high = high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_below = symbols[self.order[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
            active = active[low[active] < high[active]]
        return low
