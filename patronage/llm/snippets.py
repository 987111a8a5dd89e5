"""Blocking keys for edit-distance joins: distinct texts within the threshold always share a key.

A snippet is a character n-gram. Selection depends only on its content, so a selected snippet is
selected in every text that contains it. An edit affects at most one of a set of disjoint snippets,
so with k edits, at least one of k + 1 disjoint snippets appears unchanged in the other text.

As in prefix filtering, all texts use the same global snippet order, and each drops its most
frequent snippets as long as k + 1 disjoint ones remain. Two similar texts then both retain their
rarest shared snippet. A text with too few selected snippets uses those at every position instead.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import (
    MIB,
    batch_udf,
    to_code_points,
    make_list_array,
    lengths_to_offsets,
    mix64,
    sliding_reduce,
    make_struct_array,
)
from patronage.sources.scratch import stage_as_parquet

_MAX_SNIPPET_WIDTH = 20
_SEED_WIDTH = 4
_HASH_MULTIPLIERS = mix64(np.arange(1, _MAX_SNIPPET_WIDTH + 1)) | 1

# ``disjoint`` counts the text's disjoint snippets with this key. ``spare`` is how many it can drop.
_SNIPPETS_SCHEMA = "array<struct<key: long, disjoint: long, spare: long>>"


def select_rare_snippets(texts: DataFrame, percent: int) -> DataFrame:
    """Return each text's unique id, ``variant``, with the ``key`` of each retained shared snippet.

    Distinct texts always share a key if their edit distance is at most ``percent`` percent of the
    longer text's length.
    """
    # The shortest text that allows an edit must fit two disjoint snippets.
    width = min(_MAX_SNIPPET_WIDTH, (100 - percent) // max(1, 2 * percent))
    if width < 1:
        return texts.selectExpr("variant", "0L AS key")
    snippets_udf = batch_udf(
        partial(_build_snippet_lists, width=width, percent=percent),
        _SNIPPETS_SCHEMA,
        4 * MIB,
    )
    snippets = texts.select("variant", F.inline_outer(snippets_udf("text")))
    key_counts = snippets.groupBy("key").agg(F.count("key").alias("holders"))
    shared_keys = stage_as_parquet(key_counts.filter("holders > 1"), "snippets")
    cumulative_window = (
        "PARTITION BY variant ORDER BY holders DESC, key ROWS UNBOUNDED PRECEDING"
    )
    return (
        snippets.join(shared_keys, "key")
        .selectExpr(
            "variant",
            "key",
            f"sum(disjoint) OVER ({cumulative_window}) > spare AS kept",
        )
        .filter("kept")
        .drop("kept")
    )


def _build_snippet_lists(texts: pa.Array, width: int, percent: int) -> pa.Array:
    keys, n_disjoint, n_spare = zip(
        *(_extract_snippets(text, width, percent) for text in texts.to_pylist())
    )
    sizes = np.array([len(text_keys) for text_keys in keys])
    rows = make_struct_array(
        key=np.concatenate(keys),
        disjoint=np.concatenate(n_disjoint),
        spare=np.repeat(n_spare, sizes),
    )
    return make_list_array(rows, lengths_to_offsets(sizes))


def _extract_snippets(
    text: str, width: int, percent: int
) -> tuple[np.ndarray, np.ndarray, int]:
    # The threshold is relative to the longer text, which may be ``max_edits`` longer than this one.
    max_edits = len(text) * percent // (100 - percent)
    if max_edits < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), 0
    code_points = to_code_points(text)
    starts = _select_snippet_starts(code_points, width)
    disjoint_idx = _select_non_overlapping(starts, width)
    if len(disjoint_idx) <= max_edits:
        starts = np.arange(len(text) - width + 1)
        disjoint_idx = disjoint_idx[:0]
    hashes = code_points[starts[:, None] + np.arange(width)] @ _HASH_MULTIPLIERS[:width]
    keys, inverse = np.unique(hashes.view(np.int64), return_inverse=True)
    return (
        keys,
        np.bincount(inverse[disjoint_idx], minlength=len(keys)),
        len(disjoint_idx) - max_edits - 1,
    )


def _select_snippet_starts(code_points: np.ndarray, width: int) -> np.ndarray:
    """Return the starts of snippets whose middle seed (a short n-gram) has their minimum hash."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return ((left ^ left >> 15) * 0x9E3779B1 + right) * 0x85EBCA6B

    seed_width = min(_SEED_WIDTH, width)
    seed_hashes = sliding_reduce(code_points, seed_width, combine_hashes)
    min_hashes = sliding_reduce(seed_hashes, width - seed_width + 1, np.minimum)
    return np.flatnonzero(
        seed_hashes[(width - seed_width) // 2 :][: len(min_hashes)] == min_hashes
    )


def _select_non_overlapping(starts: np.ndarray, width: int) -> np.ndarray:
    """Return indices into the sorted ``starts`` for a largest set of non-overlapping snippets."""
    next_idx = np.searchsorted(starts, starts + width).tolist()
    selected = []
    idx = 0
    while idx < len(next_idx):
        selected.append(idx)
        idx = next_idx[idx]
    return np.array(selected, np.int64)
