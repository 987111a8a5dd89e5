"""T-occurrence search over a task-local inverted index using DivideSkip (Li, Lu and Lu 2008)."""

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from patronage.llm.arrays import lengths_to_offsets, group_indices, mix64

# DivideSkip coefficient: the cost of a probe relative to one merge step.
_MU = 0.0085
_LISTS_PER_PROBE = 32


class InvertedIndex:
    """Maps each of ``n_tokens`` tokens to a sorted posting list of the sets that contain it.

    ``tokens`` is the concatenation of each set's distinct tokens. Near-duplicates make most posting
    lists identical, so the lists are deduplicated and a query weights each one by the number of
    query tokens that map to it.
    """

    def __init__(self, tokens: np.ndarray, set_sizes: np.ndarray, n_tokens: int):
        set_ids = group_indices(set_sizes)
        list_hashes = np.zeros(n_tokens, np.uint64)
        np.add.at(list_hashes, tokens, mix64(set_ids + 1))
        _, canonical_tokens, inverse = np.unique(
            list_hashes, return_index=True, return_inverse=True
        )
        lengths = np.bincount(tokens, minlength=n_tokens)[canonical_tokens]
        longest_first = np.argsort(-lengths, kind="stable")
        self._list_of_token = np.argsort(longest_first)[inverse]
        self._offsets = lengths_to_offsets(lengths[longest_first])

        is_canonical = canonical_tokens[inverse[tokens]] == tokens
        self._postings = np.sort(
            self._list_of_token[tokens[is_canonical]] << 32 | set_ids[is_canonical]
        )
        self._sets = self._postings & 0xFFFFFFFF

    def search(
        self, tokens: np.ndarray, min_overlaps: np.ndarray, candidate_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate sets whose overlap with ``tokens`` meets ``min_overlaps``.

        Each batch holds set ids and their exact overlaps. The short posting lists are merged first,
        and the long lists are probed only for sets that can still reach their minimum overlap.
        The caller may clear entries of ``candidate_mask`` between batches to skip those sets.
        """
        if not candidate_mask.any():
            return
        list_ids, weights = np.unique(self._list_of_token[tokens], return_counts=True)
        threshold = int(min_overlaps[candidate_mask].min())
        max_length = self._offsets[list_ids[0] + 1] - self._offsets[list_ids[0]]
        max_long_weight = min(
            threshold - 1, threshold / (_MU * math.log2(max(max_length, 1)) + 1)
        )
        n_long = int(np.searchsorted(np.cumsum(weights), max_long_weight, "right"))
        long_weight = int(weights[:n_long].sum())

        batches = self._merged(
            list_ids[n_long:], weights[n_long:], threshold - long_weight, candidate_mask
        )
        for set_ids, short_overlaps in batches:
            slack = short_overlaps + long_weight - min_overlaps[set_ids]
            for stop in range(n_long, 0, -_LISTS_PER_PROBE):
                set_ids = set_ids[slack >= 0]
                slack = slack[slack >= 0]
                if not len(set_ids):
                    break
                probe_slice = slice(max(0, stop - _LISTS_PER_PROBE), stop)
                slack = slack - weights[probe_slice] @ self._lacking(
                    list_ids[probe_slice], set_ids
                )
            if (is_match := slack >= 0).any():
                yield set_ids[is_match], slack[is_match] + min_overlaps[
                    set_ids[is_match]
                ]

    def _merged(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        threshold: int,
        candidate_mask: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Heap-merge posting lists and yield candidates with at least ``threshold`` occurrences.

        Popping lists until their total weight reaches ``threshold`` identifies the first set that
        can qualify, and all lists skip ahead to it. Sets are then counted in blocks of growing size.
        """
        set_ids = self._sets.data
        starts = self._offsets[list_ids].tolist()
        ends = self._offsets[list_ids + 1].tolist()
        cursors = zip(starts, ends, weights.tolist())
        heap = [
            (set_ids[pos], pos, end, weight)
            for pos, end, weight in cursors
            if pos < end
        ]
        heapify(heap)
        stride = 8
        while True:
            popped, popped_weight = [], 0
            while heap and popped_weight < threshold:
                popped.append(heappop(heap))
                popped_weight += popped[-1][3]
            if (
                popped_weight < threshold
                or not (remaining := candidate_mask[popped[-1][0] :]).any()
            ):
                return
            low = popped[-1][0] + int(remaining.argmax())
            high = min(low + stride, len(candidate_mask))
            stride = 8 * stride
            while heap and heap[0][0] < high:
                popped.append(heappop(heap))

            counts = np.zeros(high, np.int64)
            for _, pos, end, weight in popped:
                first = bisect_left(set_ids, low, pos, end)
                pos = bisect_left(set_ids, high, first, end)
                counts[self._sets[first:pos]] += weight
                if pos < end:
                    heappush(heap, (set_ids[pos], pos, end, weight))
            matches = np.flatnonzero((counts >= threshold) & candidate_mask[:high])
            yield matches, counts[matches]

    def _lacking(self, list_ids: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Return a mask of which sets are missing from each posting list, using binary search."""
        probes = list_ids[:, None] << 32 | set_ids
        return self._postings[np.searchsorted(self._postings[:-1], probes)] != probes
