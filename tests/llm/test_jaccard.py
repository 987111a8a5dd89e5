"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from patronage.llm.components import LINKS_PER_TASK, connected_components
from patronage.llm.jaccard import TILE_SHINGLES, JaccardJoin, remove_near_duplicates
from patronage.llm.occurrence_search import InvertedIndex
from patronage.llm.shingles import SimilarityConfig
from tests.compare import assert_same_rows
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    apply_word_edits,
    find_connected_components,
    split_words,
)


def _shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[pos : pos + width])
        for pos in range(max(len(words) - width + 1, bool(words)))
    }


def _expected_link_stats(rows, similarity):
    shingles = {
        n: _shingles(text, similarity.shingle_words)
        for n, text in rows
        if n is not None
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= similarity.percent * len(shingles[a] | shingles[b])
    ]
    components = find_connected_components(shingles, edges)
    for doc_id, text in rows:
        n_shingles = len(_shingles(text, similarity.shingle_words))
        yield doc_id, n_shingles, components.get(doc_id), sum(
            doc_id in edge for edge in edges
        )


def _generate_near_duplicates():
    """Generate near duplicates above and below the similarity threshold.

    Also includes a chain of overlapping texts, texts with a shared prefix and very short texts.
    """
    rng = random.Random(0)
    texts = [
        apply_word_edits(generate_words(n % 12, 30 + 15 * (n % 12)), n % 5, n)
        for n in range(150)
    ]
    texts += [apply_word_edits(generate_words(50, 120), n % 4, n) for n in range(120)]
    texts += [
        generate_words(51, 400)[start : start + 100] for start in range(0, 300, 6)
    ]
    texts += [generate_words(52, 60) + generate_words(100 + n, n) for n in range(30)]
    texts += [rng.choices(["a", "B", "b"], k=rng.randrange(12)) for _ in range(60)]
    rng.shuffle(texts)
    return [(n, " ".join(words)) for n, words in enumerate(texts)]


@pytest.mark.parametrize(
    "similarity, tile",
    [
        (SimilarityConfig(), 1_500),
        (SimilarityConfig(4, 85), 400_000),
        (SimilarityConfig(2, 50), 4_000),
    ],
)
def test_components_and_link_counts_match_brute_force(
    spark, configure, small_shards, similarity, tile
):
    configure(TILE_SHINGLES.key, tile)
    rows = _generate_near_duplicates()
    join = JaccardJoin(documents(spark, rows), similarity)
    expected = list(_expected_link_stats(rows, similarity))
    assert_same_rows(join.components(), [row[:3] for row in expected])
    assert_same_rows(join.link_counts(), expected)


@pytest.mark.parametrize(
    "own_words, with_original, n_components",
    [(4, False, 1), (14, True, 1), (14, False, 600)],
    ids=["all linked", "linked only to the original", "just short of linked"],
)
def test_large_cluster_avoids_all_pairs_comparison(
    spark, configure, own_words, with_original, n_components
):
    configure(TILE_SHINGLES.key, 2_000)
    original = generate_words(0, 100)
    texts = [original + [f"own{n}.{k}" for k in range(own_words)] for n in range(600)]
    texts += [original] * with_original
    join = JaccardJoin(documents(spark, enumerate(map(" ".join, texts))))
    with patch.object(join, "_tasks", wraps=join._tasks) as tasks_spy:
        assert (
            len({row.component_id for row in join.components().collect()})
            == n_components
        )
    assert sum(call.args[0].count() for call in tasks_spy.call_args_list) < 2 * 600


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    pairs_df = JaccardJoin(documents(spark, rows), SimilarityConfig(1, 85)).pairs()
    assert_same_rows(pairs_df, [(2, 1, 17, 0.85)])


def test_handles_edge_case_rows(odd_docs, small_shards):
    expected = [
        row[:3] for row in _expected_link_stats(EDGE_CASE_ROWS, SimilarityConfig())
    ]
    assert_same_rows(JaccardJoin(odd_docs).components(), expected)
    deduplicated_df = remove_near_duplicates(odd_docs)
    assert_same_rows(
        deduplicated_df, odd_docs.filter("doc_id IS NULL OR doc_id NOT IN (6, 7, 10)")
    )


def test_treats_rows_with_same_id_as_one_document(spark):
    text_a, text_b = (" ".join(generate_words(seed, 40)) for seed in (1, 2))
    docs_df = documents(spark, [(1, text_a), (2, text_a), (2, text_b), (3, text_b)])
    assert {
        row.component_id for row in JaccardJoin(docs_df).components().collect()
    } == {1}


def test_empty_input_has_no_components(no_docs):
    assert JaccardJoin(no_docs).components().collect() == []


@pytest.mark.parametrize("seed", range(20))
def test_inverted_index_finds_all_sets_meeting_min_overlap(seed):
    rng = np.random.default_rng(seed)
    membership = rng.random((300, 120)) < rng.random(120) ** (seed % 4 + 0.2)
    index = InvertedIndex(np.nonzero(membership)[1], membership.sum(axis=1), 125)
    query = np.append(np.flatnonzero(membership[seed]), 124)
    overlaps = membership[:, query[:-1]].sum(axis=1)
    min_overlaps = np.maximum(
        1, np.median(overlaps).astype(int) + rng.integers(-2, 4, 300)
    )
    candidate_mask = rng.random(300) < 0.8
    matches = [
        pair
        for batch in index.search(query, min_overlaps, candidate_mask)
        for pair in zip(*batch)
    ]
    assert matches == [
        (n, overlaps[n])
        for n in np.flatnonzero(candidate_mask & (overlaps >= min_overlaps))
    ]


def test_connected_components_when_edges_exceed_task_limit(spark, configure):
    configure(LINKS_PER_TASK.key, 100)
    ids = random.Random(0).sample(range(-500, 500), 400)
    path_edges = zip(ids[:99], ids[1:100])
    star_edges = ((ids[100], n) for n in ids[100:300])
    edges = [*path_edges, *star_edges, *zip(ids[300:350], ids[350:])]
    components_df = connected_components(
        spark.createDataFrame([*edges, (None, 1)], "a long, b long")
    )
    assert_same_rows(
        components_df,
        [
            (n, root)
            for n, root in find_connected_components(ids, edges).items()
            if n > root
        ],
    )
