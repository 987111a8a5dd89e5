"""Tests for cross-entropy difference scoring against dictionary-based reference models."""

import math
from collections import Counter

import numpy as np
import pytest

from patronage.llm.lm_scoring import NgramConfig, cross_entropy_difference
from tests.compare import assert_same_rows
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    split_words,
)


def _scores(rows, target_ids, config):
    texts = [(doc_id, split_words((text or "").lower())) for doc_id, text in rows]
    target_counts = Counter(
        word for doc_id, words in texts if doc_id in target_ids for word in words
    )

    def ngrams(words):
        tokens = [
            word if target_counts[word] >= config.min_target_count else " unknown"
            for word in words
        ]
        padded = [" begin"] * (config.order - 1) + tokens + [" end"] * bool(words)
        return list(zip(*(padded[offset:] for offset in range(config.order))))

    def count_ngrams(corpus):
        ngram_counts = Counter(
            g[k:] for words in corpus for g in ngrams(words) for k in range(len(g))
        )
        context_counts = Counter()
        for ngram, count in ngram_counts.items():
            context_counts[ngram[:-1]] += count
        return ngram_counts, context_counts

    def cross_entropy(words, ngram_counts, context_counts, self_count):
        bits = 0.0
        for ngram in ngrams(words):
            prob = (
                ngram_counts[ngram[-1:]] - self_count + ngram[-1].startswith(" ")
            ) / (context_counts[()] - self_count + 2)
            for length in range(2, config.order + 1):
                smoothed = (
                    ngram_counts[ngram[-length:]]
                    - self_count
                    + config.prior_weight * prob
                )
                prob = smoothed / (
                    context_counts[ngram[-length:-1]] - self_count + config.prior_weight
                )
            bits -= math.log2(prob)
        return bits / (len(words) + 1)

    target = count_ngrams(words for doc_id, words in texts if doc_id in target_ids)
    background = count_ngrams(words for _, words in texts)
    for doc_id, words in texts:
        in_target, tokens = doc_id in target_ids, [ngram[-1] for ngram in ngrams(words)]
        losses = (
            (
                cross_entropy(words, *target, in_target),
                cross_entropy(words, *background, 1),
            )
            if words
            else (None, None)
        )
        score = losses[0] - losses[1] if words else None
        yield doc_id, in_target, len(tokens), tokens.count(" unknown"), *losses, score


def _ids(spark, ids):
    return documents(spark, [(doc_id, None) for doc_id in ids])


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_models(spark, small_shards, order):
    rows = [
        (n, " ".join(generate_words(n % 90, 20 + n) + ["Common", "tail"] * 3))
        for n in range(150)
    ]
    config = NgramConfig(order, prior_weight=5)
    target_ids = set(range(0, 150, 4))
    scores = cross_entropy_difference(
        documents(spark, rows), _ids(spark, target_ids), config
    )
    assert_same_rows(scores, _scores(rows, target_ids, config), 1e-7)


@pytest.mark.parametrize("target_ids", [[7, 7, None, 9, 2, 404], []])
def test_handles_edge_case_rows_and_target_ids(
    spark, odd_docs, small_shards, target_ids
):
    scores = cross_entropy_difference(odd_docs, _ids(spark, target_ids))
    assert_same_rows(
        scores, _scores(EDGE_CASE_ROWS, set(target_ids) - {None}, NgramConfig()), 1e-7
    )


def test_empty_input_returns_no_scores(spark, no_docs):
    assert cross_entropy_difference(no_docs, _ids(spark, [1])).collect() == []


def test_held_out_good_documents_score_lower_than_bad_ones(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    scores = cross_entropy_difference(
        docs, labels.filter("quality = 1 AND doc_id % 2 = 0")
    )
    held_out = scores.join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()
    good_scores, bad_scores = (
        np.array([row.score for row in held_out if row.quality == q]) for q in (1, 0)
    )
    assert (good_scores[:, None] < bad_scores).mean() > 0.7


def test_documents_are_shuffled_once(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    scores = cross_entropy_difference(
        docs, spark.read.parquet(f"{small_dir}/labels.parquet")
    )
    scores.collect()
    final_plan = (
        scores._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan parquet") == 2
