"""Vectorised, bounded edit distance checks for pairs of texts within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from patronage.llm.arrays import to_code_points, lengths_to_offsets

# Per-step limits on array elements across all pairs, and on characters compared for one pair.
_MAX_BATCH_CELLS = 1 << 16
_MAX_BAND_WIDTH = 4096

# Comparing fewer characters than this in one step saves no time.
_SMALL_BATCH_CELLS = 1 << 11

_CHARACTER_CLASSES = 64

# Sentinels outside the Unicode range. Each side of a pair ends with a different one, so comparisons
# always stop at the end of a text.
_END, _OTHER_END = 0x110000, 0x110001


class EditVerifier:
    """Exact check of whether pairs of non-null ``texts`` are within a given edit distance."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.sizes = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self._starts = lengths_to_offsets(self.sizes + 1)[:-1]
        self._ends = self._starts + self.sizes
        code_points = to_code_points(
            "\0".join([*texts.to_pylist(), "\0" * _MAX_BAND_WIDTH])
        )
        self._sides = np.stack([code_points, code_points])
        self._sides[:, self._ends] = [[_END], [_OTHER_END]]
        self._ahead = [
            sliding_window_view(side, _MAX_BAND_WIDTH) for side in self._sides
        ]
        self._counts = np.zeros((len(texts), _CHARACTER_CLASSES), np.int32)
        for histogram, start, end in zip(self._counts, self._starts, self._ends):
            char_classes = code_points[start:end] % _CHARACTER_CLASSES
            histogram += np.bincount(char_classes, minlength=_CHARACTER_CLASSES)

    def within_percent(
        self, left: np.ndarray, right: np.ndarray, percent: int
    ) -> np.ndarray:
        """Return whether each pair's edit distance is at most ``percent`` of the longer length."""
        max_lengths = np.maximum(self.sizes[left], self.sizes[right])
        return self.within(left, right, max_lengths * percent // 100)

    def within(
        self, left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair's Levenshtein distance is at most its ``max_edits``."""
        length_diffs = self.sizes[right] - self.sizes[left]
        shorter, longer = np.where(length_diffs < 0, [right, left], [left, right])
        length_diffs = np.abs(length_diffs)
        is_match = length_diffs <= max_edits
        for pairs in _batch_pairs(np.flatnonzero(is_match), _CHARACTER_CLASSES):
            is_match[pairs] = (
                self._fewest_edits(left[pairs], right[pairs]) <= max_edits[pairs]
            )
        # Batch pairs with similar length differences together, since they need the same diagonals.
        sorted_pairs = np.flatnonzero(is_match)[np.argsort(length_diffs[is_match])]
        for pairs in _batch_pairs(sorted_pairs, max_edits[is_match].max(initial=0) + 1):
            is_match[pairs] = self._aligned(
                shorter[pairs], longer[pairs], max_edits[pairs]
            )
        return is_match

    def _fewest_edits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a lower bound on the edit distance from character histograms.

        One edit removes at most one surplus character and adds at most one missing character.
        """
        histogram_distance = np.abs(self._counts[left] - self._counts[right]).sum(
            axis=1
        )
        return (histogram_distance + np.abs(self.sizes[left] - self.sizes[right])) // 2

    def _aligned(
        self, left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Check pairs against ``max_edits`` with the diagonal transition algorithm (Ukkonen 1985).

        ``frontier`` holds the furthest position reached at the current edit count, with one row per
        diagonal and one column per pair. An alignment must end on diagonal ``length_diffs``, so
        diagonals further from it than the remaining edits are pruned.
        """
        is_match = np.zeros(len(left), bool)
        pairs = np.arange(len(left))
        edits = 0
        min_diagonal = 0
        frontier = self._starts[None, left]
        while True:
            a = left[pairs]
            b = right[pairs]
            diagonals = min_diagonal + np.arange(len(frontier))
            length_diffs = self.sizes[b] - self.sizes[a]
            remaining_edits = max_edits[pairs] - edits
            right_pos = frontier + (self._starts[b] - self._starts[a])
            right_pos += diagonals[:, None]
            np.minimum(right_pos, self._ends[b], out=right_pos)
            frontier = self._next_differences(
                np.minimum(frontier, self._ends[a]), right_pos
            )
            target_rows = np.clip(length_diffs - min_diagonal, 0, len(frontier) - 1)
            at_end = frontier[target_rows, np.arange(len(pairs))] == self._ends[a]
            is_match[pairs] = is_aligned = at_end & (
                diagonals[target_rows] == length_diffs
            )

            is_active = ~is_aligned & (remaining_edits > 0)
            if not is_active.any():
                return is_match
            if not is_active.all():
                pairs = pairs[is_active]
                frontier = frontier.compress(is_active, axis=1)
            next_frontier = np.zeros((len(frontier) + 2, len(pairs)), np.int64)
            next_frontier[:-2] = advanced = frontier + 1
            np.maximum(next_frontier[1:-1], advanced, out=next_frontier[1:-1])
            np.maximum(next_frontier[2:], frontier, out=next_frontier[2:])
            edits, base_diagonal = edits + 1, min_diagonal - 1
            min_diagonal = max(
                base_diagonal, (length_diffs - remaining_edits).min() + 1
            )
            stop_diagonal = (length_diffs + remaining_edits).max()
            frontier = next_frontier[
                min_diagonal - base_diagonal : stop_diagonal - base_diagonal
            ]

    def _next_differences(
        self, left_pos: np.ndarray, right_pos: np.ndarray
    ) -> np.ndarray:
        """Advance each ``left_pos`` past its longest common prefix with ``right_pos``."""
        frontier = left_pos.ravel()
        right_pos = right_pos.ravel()
        left_chars, right_chars = self._sides
        active = np.flatnonzero(
            left_chars.take(frontier) == right_chars.take(right_pos)
        )
        a = frontier.take(active) + 1
        b = right_pos.take(active) + 1
        width = 1
        while len(active):
            width = max(width, _SMALL_BATCH_CELLS // len(active))
            width = max(1, min(width, _MAX_BAND_WIDTH, _MAX_BATCH_CELLS // len(active)))
            if width == 1:
                prefix_lengths = is_full_match = left_chars.take(a) == right_chars.take(
                    b
                )
            else:
                mismatches = self._ahead[0][a, :width] != self._ahead[1][b, :width]
                prefix_lengths = mismatches.argmax(axis=1)
                is_full_match = (prefix_lengths == 0) & ~mismatches[:, 0]
                prefix_lengths[is_full_match] = width
            frontier[active] = a + prefix_lengths
            remaining = np.flatnonzero(is_full_match)
            active = active.take(remaining)
            a = a.take(remaining) + width
            b = b.take(remaining) + width
            width *= 8
        return frontier.reshape(left_pos.shape)


def _batch_pairs(pairs: np.ndarray, cells_per_pair: int) -> Iterator[np.ndarray]:
    batch_size = max(1, _MAX_BATCH_CELLS // cells_per_pair)
    return (
        pairs[start : start + batch_size] for start in range(0, len(pairs), batch_size)
    )
