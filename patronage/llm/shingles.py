"""Word shingle sets and Jaccard similarity thresholds."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronage.llm.arrays import (
    MIB,
    chained,
    run_start_mask,
    lengths_to_offsets,
    group_indices,
    concat_ranges,
    slice_by_bytes,
    sliding_reduce,
)
from patronage.llm.words import Words

# Word splitting needs many times the input size in memory, so process texts in slices of this size.
_SLICE_BYTES = 2 * MIB


@dataclass(frozen=True)
class SimilarityConfig:
    """Two shingle sets match if their Jaccard similarity is at least ``percent`` percent."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("Needed: shingle_words >= 1 and 0 < percent <= 100.")

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap between a set of this size and any matching set."""
        return -(-self.percent * size // 100)

    def largest_partner(self, size: np.ndarray, n_shared: np.ndarray) -> np.ndarray:
        """Return the maximum size of a match for a set with ``n_shared`` non-unique shingles."""
        return n_shared * (100 + self.percent) // self.percent - size

    def needed_overlap(
        self, size: np.ndarray | int, other_size: np.ndarray
    ) -> np.ndarray:
        """Return the minimum overlap required for sets of these two sizes to match."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))


class ShingleSets:
    """The distinct shingles of each text, after ASCII lowercasing.

    A text shorter than ``width`` words is a single shingle, and a text with no words has none.
    ``hashes`` holds the batch's distinct shingles as sorted 64-bit hashes. ``members`` holds each
    text's sorted indices into ``hashes``, delimited by ``sizes`` and ``offsets``.
    """

    def __init__(self, texts: pa.ChunkedArray, width: int):
        self.hashes, packed_pairs = _index_window_hashes(texts, width)
        packed_pairs.sort()
        packed_pairs = packed_pairs[run_start_mask(packed_pairs)]
        self.members = packed_pairs & 0xFFFFFFFF
        self.sizes = np.bincount(packed_pairs >> 32, minlength=len(texts))
        self.offsets = lengths_to_offsets(self.sizes)

    def of_text(self, text_idx: int) -> np.ndarray:
        return self.members[self.offsets[text_idx] : self.offsets[text_idx + 1]]


def _index_window_hashes(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes and, for each window, ``text index << 32 | hash index``."""
    slices = (
        slice_by_bytes(texts.combine_chunks(), _SLICE_BYTES) if len(texts) else [texts]
    )
    hashes, n_windows = map(
        np.concatenate, zip(*(_hash_windows(chunk, width) for chunk in slices))
    )
    order = np.argsort(hashes)
    hashes = hashes[order]
    is_run_start = run_start_mask(hashes)
    packed_pairs = group_indices(n_windows)[order]
    packed_pairs <<= 32
    packed_pairs += np.cumsum(is_run_start, out=order)
    packed_pairs -= 1
    return hashes[is_run_start], packed_pairs


def _hash_windows(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all window hashes in text order, and the number of windows per text."""
    words = Words(pc.ascii_lower(texts))
    offsets = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    n_windows = np.maximum(words.counts - width + 1, words.counts > 0)
    return (
        sliding_reduce(padded, width, chained)[concat_ranges(offsets[:-1], n_windows)],
        n_windows,
    )
