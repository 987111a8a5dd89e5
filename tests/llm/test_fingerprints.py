"""Tests for edit-embedding fingerprints and near-duplicate detection."""

import random
from collections import Counter
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronage.llm.edit_distance import EditVerifier
from patronage.llm.fingerprints import (
    BLOCK_CHARACTERS,
    EditEmbedding,
    _build_candidate_blocks,
    find_edit_duplicates,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.compare import assert_same_rows
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    find_connected_components,
)


def _apply_char_edits(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` deliberately corrupted with random single-character edits."""
    rng = random.Random(seed)
    for _ in range(n_edits):
        pos, (n_deleted, inserted) = rng.randrange(len(text)), rng.choice(
            [(0, "x"), (1, ""), (1, "y")]
        )
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text


def _edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


def is_within_edit_distance(left: str, right: str, max_distance: int) -> bool:
    return EditVerifier(pa.array([left, right])).within(
        *np.array([[0], [1], [max_distance]])
    )[0]


def _brute_force_groups(texts: list[str], percent: int = 2) -> dict[int, int]:
    left, right = np.triu_indices(len(texts), 1)
    is_match = EditVerifier(pa.array(texts)).within_percent(left, right, percent)
    return find_connected_components(
        range(len(texts)), np.c_[left, right][is_match].tolist()
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 13))
def test_verifier_matches_reference_edit_distance(left, right, max_distance):
    assert is_within_edit_distance(left, right, max_distance) == (
        _edit_distance(left, right) <= max_distance
    )


def test_batch_verification_is_exact_at_the_distance_limit():
    base_texts = [" ".join(generate_words(seed, 25)) for seed in (1, 2)]
    texts = [
        "",
        "\0",
        "a" * 90,
        *(_apply_char_edits(base_texts[n % 2], n, n) for n in range(12)),
    ]
    left, right = np.divmod(np.arange(len(texts) ** 2), len(texts))
    distances = np.array(
        [_edit_distance(texts[a], texts[b]) for a, b in zip(left, right)]
    )
    verifier = EditVerifier(pa.array(texts))
    assert verifier.within(*np.tile([left, right, distances], 10)).all()
    assert not verifier.within(left, right, distances - 1).any()


def test_batch_verification_handles_mixed_lengths_and_limits():
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab\0", k=n % 20)) for n in range(60)]
    left, right = np.divmod(np.arange(len(texts) ** 2), len(texts))
    limits = np.array([rng.randrange(15) for _ in left])
    distances = np.array(
        [_edit_distance(texts[a], texts[b]) for a, b in zip(left, right)]
    )
    assert (
        EditVerifier(pa.array(texts)).within(left, right, limits)
        == (distances <= limits)
    ).all()


def test_similarity_decreases_with_edit_count(spark):
    texts = [" ".join(generate_words(n, 300)) for n in range(41)]
    pairs = [
        (k, t, _apply_char_edits(t, k, n))
        for k in (0, 1, 8, 64)
        for n, t in enumerate(texts)
    ]
    pairs += [(1000, *unrelated_pair) for unrelated_pair in zip(texts, texts[1:])]
    fingerprints = [EditEmbedding().fingerprint(column) for column in ("a", "b")]
    pairs_df = spark.createDataFrame(pairs, "edits int, a string, b string")
    means = (
        pairs_df.groupBy("edits")
        .agg(F.avg(fingerprint_similarity(*fingerprints)))
        .orderBy("edits")
        .collect()
    )
    identical, one_edit, few_edits, many_edits, unrelated = (row[1] for row in means)
    assert (
        identical == 1 > one_edit > 0.95
        and one_edit > few_edits > many_edits > unrelated
        and unrelated < 0.2
    )


def test_fingerprint_weights_start_and_end_of_long_text_equally(spark):
    shared_half, other_half = (" ".join(generate_words(seed, 8000)) for seed in (1, 2))
    pairs_df = spark.createDataFrame(
        [(shared_half + shared_half, shared_half + other_half)], "a string, b string"
    )
    assert (
        0.45
        < pairs_df.select(
            fingerprint_similarity(*map(EditEmbedding().fingerprint, "ab"))
        ).first()[0]
        < 0.7
    )


def test_fingerprint_depends_only_on_text(spark, odd_docs, no_docs):
    fingerprinted_df = with_fingerprint(odd_docs)
    fingerprint_by_text = {
        row.text or "": row.fingerprint for row in fingerprinted_df.collect()
    }
    assert fingerprinted_df.columns == odd_docs.columns
    assert fingerprint_by_text[""] == "0" * 256 and len(
        set(fingerprint_by_text.values())
    ) == len(fingerprint_by_text)

    single_partition_df = with_fingerprint(
        documents(spark, EDGE_CASE_ROWS * 13).coalesce(1)
    )
    assert all(
        row.fingerprint == fingerprint_by_text[row.text or ""]
        for row in single_partition_df.collect()
    )
    assert with_fingerprint(no_docs).collect() == []


def test_finds_near_duplicates_without_false_positives(spark):
    texts = [" ".join(generate_words(n % 40, 150)) for n in range(160)] + [
        " ".join(generate_words(77, 150))
    ] * 80
    rows = [
        (n, _apply_char_edits(text, 40 if n % 11 == 0 else n % 3, n))
        for n, text in enumerate(texts)
    ]
    edges = [
        (a, b)
        for a, left in rows
        for b, right in rows[:a]
        if texts[a] == texts[b]
        and is_within_edit_distance(left, right, max(len(left), len(right)) // 50)
    ]
    expected = find_connected_components(range(len(rows)), edges)
    actual = dict(find_edit_duplicates(documents(spark, rows)).collect())
    assert all(
        expected[doc_id] == expected[component] for doc_id, component in actual.items()
    )
    assert mean(actual[n] == expected[n] for n in expected if expected[n] != n) >= 0.95


@pytest.mark.parametrize("block", [25_000, BLOCK_CHARACTERS.default])
def test_skewed_band_loses_no_matches(spark, configure, block):
    configure(BLOCK_CHARACTERS.key, block)
    boilerplate = " ".join(generate_words(5, 60))
    base_texts = [
        f"{boilerplate} {' '.join(generate_words(n % 45, 5))}" for n in range(130)
    ]
    texts = [_apply_char_edits(text, n % 6, n) for n, text in enumerate(base_texts)]
    docs_df = documents(spark, enumerate(texts))
    band_keys = EditEmbedding().bands("fingerprint", 16)
    bands = dict(with_fingerprint(docs_df).select("doc_id", band_keys).collect())
    candidates = [
        (a, b) for a in bands for b in range(a) if set(bands[a]) & set(bands[b])
    ]
    edges = [
        (a, b)
        for a, b in candidates
        if is_within_edit_distance(
            texts[a], texts[b], max(len(texts[a]), len(texts[b])) // 50
        )
    ]
    assert len(candidates) > 20 * len(edges) > 1000
    assert dict(find_edit_duplicates(docs_df).collect()) == _brute_force_groups(texts)


@pytest.mark.parametrize("n_texts", [25, 60])
def test_task_size_stays_bounded_as_candidate_bucket_grows(spark, configure, n_texts):
    configure(BLOCK_CHARACTERS.key, 5000)
    texts_df = spark.range(n_texts).selectExpr("id AS variant", "string(id) AS text")
    bucket_members_df = spark.createDataFrame(
        [(0, n, n, n, 1000) for n in range(n_texts)],
        "key long, variant long, doc_id long, component_id long, weight long",
    )
    blocks_df = (
        _build_candidate_blocks(bucket_members_df, texts_df)
        .groupBy("key", "asking", "asked")
        .count()
    )
    blocks_per_task = Counter(blocks_df.select(F.spark_partition_id()).collect())
    assert blocks_per_task.total() == (n_texts // 5) ** 2
    assert max(blocks_per_task.values()) <= 6


def test_finds_duplicates_within_limit_regardless_of_edit_position(spark):
    # The duplicates are synthetic and deliberately corrupted.
    texts = []
    for seed, size in enumerate([50, 50, 60, 100, 100, 150, 500, 2500, 20_000] * 3):
        text = " ".join(generate_words(seed, size))[:size]
        with_random_edits = _apply_char_edits(text, size // 50, seed)
        with_substitutions = "".join(
            "#" if pos % 50 == 25 else char for pos, char in enumerate(text)
        )
        with_insertions = "".join(
            char + "#" * (pos % 49 == 48) for pos, char in enumerate(text)
        )
        texts += [
            text,
            (with_random_edits, with_substitutions, with_insertions)[seed // 9],
        ]
    components_df = find_edit_duplicates(documents(spark, enumerate(texts)))
    assert_same_rows(components_df, [(n, n - n % 2) for n in range(len(texts))])


@pytest.mark.parametrize("percent", [0, 2, 10, 40])
def test_components_match_brute_force(spark, percent):
    base_texts = [
        " ".join(generate_words(seed, 8 + 5 * seed)) for seed in range(10)
    ] + ["a" * 200, "ab😀" * 70]
    texts = [
        _apply_char_edits(base, len(base) * percent // 100 + n % 3, n) if n else base
        for base in base_texts
        for n in range(5)
    ]
    components_df = find_edit_duplicates(
        documents(spark, enumerate(texts)), max_edit_percent=percent
    )
    assert dict(components_df.collect()) == _brute_force_groups(texts, percent)


def test_assigns_components_to_edge_case_rows(odd_docs, no_docs):
    duplicate_of = {3: 2, 7: 1}
    assert_same_rows(
        find_edit_duplicates(odd_docs),
        [(n, duplicate_of.get(n, n)) for n, _ in EDGE_CASE_ROWS],
    )
    assert find_edit_duplicates(no_docs).collect() == []
