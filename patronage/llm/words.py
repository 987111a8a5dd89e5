"""Vectorized whitespace tokenization for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from patronage.llm.arrays import (
    to_byte_buffers,
    from_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
)


class Words:
    """The words of non-null texts, split the same way as ``patronage.llm.text.split_words``.

    ``data`` holds the bytes of each text plus a trailing space, delimited by ``text_offsets``.
    ``starts`` and ``ends`` are the words' byte offsets in it. Text ``i`` has ``counts[i]`` words,
    starting at word ``offsets[i]``. ``codes`` holds each word's index in the ``distinct``
    dictionary.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        padded_texts = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        self.data, self.text_offsets = to_byte_buffers(padded_texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        words = from_byte_buffers(
            self.data[is_word_byte],
            lengths_to_offsets(self.ends - self.starts),
            pa.binary(),
        )
        encoded = words.dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        distinct_words = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )

    def hashes(self) -> np.ndarray:
        return self.distinct_hashes()[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(lengths_to_offsets(word_values)[self.offsets])
