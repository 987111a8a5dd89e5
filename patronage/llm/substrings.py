"""Exact substring deduplication across documents, using a prefix-partitioned suffix tree.

The word-level suffix tree of a corpus is far too large for one task, but suffixes with a common
prefix form an independent subtree (Mansour et al. 2011). Prefixes are counted first. Hot prefixes
are extended until their suffixes fit in memory, unique prefixes are already leaves, and the rest
are partitioned into groups. In each group's subtrees, every internal node at least ``window`` words
deep is a repeat. A document's leaves under such nodes are merged into its maximal repeats.

A suffix's prefix is read from an anchor (a minimizer) determined by its first ``window`` words.
Suffixes that share those words still land in the same group, and adjacent suffixes usually share an
anchor, so they are shuffled as one span of text rather than ``window`` words each. Hashes are used
only for partitioning: repeats are found by comparing the words themselves.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import (
    MIB,
    chained,
    run_start_mask,
    from_byte_buffers,
    make_list_array,
    lengths_to_offsets,
    group_indices,
    concat_ranges,
    run_offsets,
    slice_by_bytes,
    sliding_reduce,
    make_struct_array,
)
from patronage.llm.shards import RESPONSE_SCHEMA, Shards, hash_to_bucket, pack_responses
from patronage.llm.suffix_arrays import SuffixArray
from patronage.llm.text import text_or_empty
from patronage.llm.words import Words
from patronage.session import SizeThreshold

WINDOW = 50
GROUP_WORDS = SizeThreshold("spark.patronage.llm.suffixGroupWords", 1_000_000)

DEDUPLICATED_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "repeats array<struct<start: long, end: long, first_doc_id: long>>, kept_text string"
)

_ANCHOR_WORDS = 10
_SUFFIXES_PER_SPAN = 256
_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_duplicate_substrings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id.

    Returns one ``DEDUPLICATED_SCHEMA`` row per row of ``docs``. A word is removed if it is part of
    ``window`` consecutive words that also occur in the original text of a document with a smaller
    id. ``repeats`` lists the removed word ranges (zero-based, end-exclusive), each with the
    smallest id that contains one of its windows. ``kept_text`` is the remaining text, with its
    whitespace preserved.

    Null text is treated as empty. Repeats within a text, or between rows with the same id, are
    kept. Null ids sort last. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be at least 1.")
    shards = Shards(docs)
    partitioner, min_groups = _plan_prefix_partitions(docs, window)
    n_groups = max(min_groups, shards.count)

    def count_prefixes(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            partitioner.stretches(Words(shard["text"]))[0], return_counts=True
        )

    def partition_suffixes(shard: pa.Table, repeat_flags: np.ndarray) -> pa.Table:
        spans = _RepeatedSpans(shard, partitioner, repeat_flags)
        return pa.table(
            {
                "bucket": hash_to_bucket(spans.prefixes[spans.firsts], n_groups),
                "shard": np.full(len(spans.firsts), shard["shard"][0].as_py()),
                "stretch": np.arange(len(spans.firsts)),
                "doc_id": spans.doc_ids[spans.texts[spans.firsts]],
                "text": spans.distinct,
            }
        )

    def deduplicate_shard(
        shard: pa.Table, repeat_flags: np.ndarray, repeats: np.ndarray
    ) -> pa.Table:
        spans = _RepeatedSpans(shard, partitioner, repeat_flags)
        return _remove_repeated_windows(
            shard["doc_id"], spans.words, *spans.located(repeats), window
        )

    repeat_flags = shards.totals(count_prefixes, lambda counts: counts > 1, 5)
    suffixes = shards.apply(
        partition_suffixes,
        "bucket long, shard long, stretch long, doc_id long, text string",
        repeat_flags,
    )
    repeats = suffixes.groupBy("bucket").applyInArrow(
        lambda group: _find_subtree_repeats(group, window), RESPONSE_SCHEMA
    )
    return shards.apply(deduplicate_shard, DEDUPLICATED_SCHEMA, repeat_flags, repeats)


@dataclass(frozen=True)
class _PrefixPartitioner:
    """Assigns each suffix a prefix. ``crowded`` holds the hot prefixes to extend at each level."""

    window: int
    crowded: tuple[np.ndarray, ...] = ()

    def length(self, level: int) -> int:
        return min(self.window, _ANCHOR_WORDS * 3**level)

    def stretches(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group adjacent suffixes by prefix. Return each span's hash, start and word count."""
        hashes = words.hashes()
        starts = words.window_starts(self.window)
        ngram_hashes = sliding_reduce(hashes, self.length(0), chained)
        # The anchor is the window's first n-gram whose hash has the smallest low 32 bits.
        sort_keys = ngram_hashes << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
        min_keys = sliding_reduce(
            sort_keys, self.window - self.length(0) + 1, np.minimum
        )
        anchors = (min_keys[starts] & 0xFFFFFFFF).astype(np.int64)
        prefixes = ngram_hashes[anchors]
        for level, hot_prefixes in enumerate(self.crowded, 1):
            hot_idx = np.flatnonzero(
                hot_prefixes[np.searchsorted(hot_prefixes[:-1], prefixes)] == prefixes
            )
            # A prefix that reaches the end of the window is extended to the left instead.
            prefix_starts = np.minimum(
                anchors[hot_idx], starts[hot_idx] + self.window - self.length(level)
            )
            prefixes[hot_idx] = sliding_reduce(hashes, self.length(level), chained)[
                prefix_starts
            ]

        runs = run_offsets(
            run_start_mask(prefixes) | run_start_mask(starts - np.arange(len(starts)))
        )
        is_span_start = concat_ranges(0, np.diff(runs)) % _SUFFIXES_PER_SPAN == 0
        is_span_start[
            np.searchsorted(starts, words.offsets[:-1][words.counts >= self.window])
        ] = True
        return (
            prefixes[is_span_start],
            starts[is_span_start],
            np.diff(run_offsets(is_span_start)) + self.window - 1,
        )


def _plan_prefix_partitions(
    docs: DataFrame, window: int
) -> tuple[_PrefixPartitioner, int]:
    """Extend hot prefixes until each fits within a group. Return the partitioner and group count.

    Only hot prefixes are collected to the driver, at most four per group. A prefix as long as the
    window cannot be extended, but its suffixes are identical, so each shard sends them only once.
    """
    group_words = GROUP_WORDS.get(docs.sparkSession)
    max_prefix_words = math.ceil(group_words / 4)
    partitioner = _PrefixPartitioner(window)
    total_words = 0
    while True:
        hot_prefixes, repeated_words = (
            _compute_prefix_sizes(docs, partitioner)
            .agg(
                F.collect_list(
                    F.when(F.col("words") > max_prefix_words, F.col("prefix"))
                ),
                F.sum(F.when(F.col("stretches") > 1, F.col("words"))),
            )
            .first()
        )
        total_words = max(total_words, repeated_words or 0)
        if hot_prefixes and partitioner.length(len(partitioner.crowded)) < window:
            sorted_prefixes = np.sort(np.array(hot_prefixes, np.int64).view(np.uint64))
            partitioner = replace(
                partitioner, crowded=(*partitioner.crowded, sorted_prefixes)
            )
        if not hot_prefixes or partitioner.length(len(partitioner.crowded)) == window:
            return partitioner, math.ceil(total_words / group_words)


def _compute_prefix_sizes(
    docs: DataFrame, partitioner: _PrefixPartitioner
) -> DataFrame:
    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slice_by_bytes(batch["text"], 4 * MIB):
                hashes, _, lengths = partitioner.stretches(Words(texts))
                yield pa.record_batch(
                    {"prefix": hashes.view(np.int64), "words": lengths}
                )

    texts = docs.select(text_or_empty().alias("text"))
    return (
        texts.mapInArrow(extract_spans, "prefix long, words long")
        .groupBy("prefix")
        .agg(F.sum("words").alias("words"), F.count("*").alias("stretches"))
    )


class _RepeatedSpans:
    """The spans of a shard whose prefix occurs more than once in the corpus.

    Spans are dictionary-encoded so that duplicates are shuffled once: ``distinct`` holds their
    text, ``codes`` maps each span to its entry, and ``firsts`` gives each entry's first occurrence,
    which has the smallest document id.
    """

    def __init__(
        self, shard: pa.Table, partitioner: _PrefixPartitioner, repeat_flags: np.ndarray
    ):
        self.words = words = Words(shard["text"])
        self.doc_ids = shard["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        hashes, starts, lengths = partitioner.stretches(words)
        is_repeated = repeat_flags[np.unique(hashes, return_inverse=True)[1]] > 0
        self.prefixes = hashes[is_repeated]
        self.starts = starts[is_repeated]
        self.texts = np.searchsorted(words.offsets, self.starts, "right") - 1

        data = words.data.tobytes()
        last_word_idx = self.starts + lengths[is_repeated] - 1
        span_texts = [
            data[a:b]
            for a, b in zip(words.starts[self.starts], words.ends[last_word_idx])
        ]
        encoded = pa.array(span_texts, pa.string()).dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.firsts = np.unique(self.codes, return_index=True)[1]

    def located(self, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode subtree responses into each duplicate window's start and smallest document id."""
        repeats = repeats.reshape(-1, 4)
        codes, offsets, n_windows, first_ids = repeats[
            np.lexsort((repeats[:, 1], repeats[:, 0]))
        ].T
        low, high = (
            np.searchsorted(codes, self.codes, side) for side in ("left", "right")
        )
        span_idx = group_indices(high - low)
        repeat_idx = concat_ranges(low, high - low)
        is_duplicate = first_ids[repeat_idx] < self.doc_ids[self.texts[span_idx]]
        span_idx = span_idx[is_duplicate]
        repeat_idx = repeat_idx[is_duplicate]
        starts = concat_ranges(
            self.starts[span_idx] + offsets[repeat_idx], n_windows[repeat_idx]
        )
        return starts, np.repeat(first_ids[repeat_idx], n_windows[repeat_idx])


def _find_subtree_repeats(group: pa.Table, window: int) -> pa.Table:
    """Return, for each shard, the smallest document id that contains each window of its spans.

    Results are run-length encoded as four values: span index, first window, run length and id.
    """
    group = group.sort_by("shard")
    encoded = group["text"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    words = Words(encoded.dictionary)
    min_doc_ids = np.full(len(words.counts), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, codes, group["doc_id"].to_numpy())

    n_leaves = words.counts - window + 1
    first_ids = _min_doc_ids_by_subtree(words, np.repeat(min_doc_ids, n_leaves), window)

    leaf_codes = group_indices(n_leaves)
    offsets = concat_ranges(0, n_leaves)
    is_run_start = run_start_mask(first_ids) | (offsets == 0)
    runs = np.column_stack(
        [
            offsets[is_run_start],
            np.diff(run_offsets(is_run_start)),
            first_ids[is_run_start],
        ]
    )
    n_runs = np.bincount(leaf_codes[is_run_start])
    span_idx = np.repeat(group["stretch"].to_numpy(), n_runs[codes])
    values = np.column_stack(
        [
            span_idx,
            runs[concat_ranges(lengths_to_offsets(n_runs)[codes], n_runs[codes])],
        ]
    )

    shard_offsets = run_offsets(run_start_mask(group["shard"].to_numpy()))
    routes = group.select(["shard", "bucket"]).take(shard_offsets[:-1])
    return pack_responses(
        routes["shard"],
        routes["bucket"],
        lengths_to_offsets(n_runs[codes])[shard_offsets],
        values,
    )


def _min_doc_ids_by_subtree(
    words: Words, leaf_doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return the smallest id under each suffix's highest ancestor at least ``window`` words deep.

    The tree is represented by a suffix array and the longest common prefix (LCP) of each adjacent
    pair. The leaves under such an ancestor form a run in which no LCP is less than ``window``.
    """
    suffix_array = SuffixArray(words.codes + 1, window)
    position_to_leaf = np.full(len(words.codes), -1)
    position_to_leaf[words.window_starts(window)] = np.arange(len(leaf_doc_ids))
    positions = suffix_array.order[position_to_leaf[suffix_array.order] >= 0]
    lcp = suffix_array.common_prefixes(positions[:-1], positions[1:])
    node_offsets = run_offsets(np.append(True, lcp < window))

    leaves = position_to_leaf[positions]
    first_ids = np.empty_like(leaf_doc_ids)
    first_ids[leaves] = np.repeat(
        np.minimum.reduceat(leaf_doc_ids[leaves], node_offsets[:-1]),
        np.diff(node_offsets),
    )
    return first_ids


def _remove_repeated_windows(
    doc_ids: pa.ChunkedArray,
    words: Words,
    starts: np.ndarray,
    first_ids: np.ndarray,
    window: int,
) -> pa.Table:
    """Merge the repeated windows at the sorted ``starts`` into ranges and remove them."""
    text_idx = np.searchsorted(words.offsets, starts, "right") - 1
    runs = run_offsets(run_start_mask(text_idx) | (np.diff(starts, prepend=0) > window))
    first_ids = np.minimum.reduceat(first_ids, runs[:-1])
    text_idx = text_idx[runs[:-1]]
    ends = starts[runs[1:] - 1] + window
    starts = starts[runs[:-1]]
    repeat_offsets = np.searchsorted(text_idx, np.arange(len(words.offsets)))

    # Remove each repeat with its trailing whitespace, and the space Words appended to each text.
    text_ends = words.text_offsets[1:] - 1
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[text_idx]
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    keep_mask[text_ends] = False
    offset_shifts = lengths_to_offsets(byte_ends - byte_starts)[
        repeat_offsets
    ] + np.arange(len(repeat_offsets))

    base_offsets = words.offsets[text_idx]
    repeats = make_struct_array(
        start=starts - base_offsets, end=ends - base_offsets, first_doc_id=first_ids
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": words.counts,
            "n_removed": np.diff(lengths_to_offsets(ends - starts)[repeat_offsets]),
            "repeats": make_list_array(repeats, repeat_offsets),
            "kept_text": from_byte_buffers(
                words.data[keep_mask], words.text_offsets - offset_shifts
            ),
        }
    )
