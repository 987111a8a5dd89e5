"""Tests for substring deduplication against a brute-force index of all word windows."""

import math
import random

import pytest

from patronage.llm.substrings import GROUP_WORDS, remove_duplicate_substrings
from tests.compare import assert_same_rows
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    apply_word_edits,
    split_words,
)


def _assert_removes_duplicate_windows(df, rows, window):
    texts = [(math.inf if n is None else n, n, split_words(text)) for n, text in rows]
    min_rank_by_window = {}
    for rank, _, words in sorted(texts, key=lambda text: text[0]):
        for start in range(len(words) - window + 1):
            min_rank_by_window.setdefault(tuple(words[start : start + window]), rank)
    expected = []
    for rank, doc_id, words in texts:
        starts = range(len(words) - window + 1)
        duplicate_starts = [
            start
            for start in starts
            if min_rank_by_window[tuple(words[start : start + window])] < rank
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        kept_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        expected.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                sorted(removed_positions),
                kept_words,
            )
        )

    actual = [
        (
            *row[:3],
            [pos for span in row.repeats for pos in range(*span[:2])],
            split_words(row.kept_text),
        )
        for row in remove_duplicate_substrings(df, window).collect()
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "window, group_words", [(50, 1_000_000), (50, 2_000), (12, 500), (1, 500)]
)
def test_removes_exactly_the_duplicate_windows(
    spark, configure, small_shards, window, group_words
):
    configure(GROUP_WORDS.key, group_words)
    rng = random.Random(0)
    passage = generate_words(0, 140)
    texts = [
        generate_words(n, n % 60)
        + passage[n % 30 : 70 + n % 70]
        + generate_words(-n, n % 7)
        for n in range(90)
    ]
    texts += [
        apply_word_edits(generate_words(500 + n % 5, 400), n % 6, n) for n in range(40)
    ]
    texts += [["to", "be"] * length for length in (24, 25, 300, 700)] + [
        passage[:49],
        passage[:50],
    ]
    rng.shuffle(texts)
    rows = [
        (n - 9, rng.choice([" ", "\n", " \t"]).join(words))
        for n, words in enumerate(texts)
    ]
    _assert_removes_duplicate_windows(documents(spark, rows), rows, window)


def test_preserves_whitespace_and_reports_source_document(spark):
    rows = [
        (3, "b c d"),
        (5, "x y z"),
        (8, " A\n\nb c  d e\tf x y z \n"),
        (9, "p q r p q r"),
    ]
    results_by_id = {
        row.doc_id: row
        for row in remove_duplicate_substrings(documents(spark, rows), 3).collect()
    }
    assert results_by_id[8].kept_text == " A\n\ne\tf "
    assert results_by_id[8].repeats == [(1, 4, 3), (6, 9, 5)]
    assert results_by_id[9].kept_text == "p q r p q r"


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, small_shards):
    _assert_removes_duplicate_windows(odd_docs, EDGE_CASE_ROWS, 50)
    assert remove_duplicate_substrings(no_docs).collect() == []
