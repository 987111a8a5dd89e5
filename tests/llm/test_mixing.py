"""Tests for apportionment-based source mixing."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm.mixing import (
    MixConfig,
    allocate_capped_shares,
    mix_documents,
    plan_mix,
    allocate_sainte_lague,
)
from tests.compare import assert_same_rows
from tests.llm.made_up_corpus import EDGE_CASE_ROWS, documents, split_words

_SOURCES = ["hot", "hot", "hot", "a", "b", None, "unwanted"]
_ROWS = [(n, "w " * (n * 7 % 300), _SOURCES[n % 7]) for n in range(2000)] + [
    (-1, "so few", "tiny")
]
_MIX = MixConfig(
    {"hot": 3, "a": 5, "b": 2, None: 1, "tiny": 1}, volume=1.0, shard_documents=500
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 40), min_size=1, max_size=8).filter(any),
    st.integers(0, 200),
)
def test_sainte_lague_matches_sequential_highest_quotient_allocation(weights, total):
    expected = [0] * len(weights)
    for _ in range(total):
        expected[
            max(range(len(weights)), key=lambda i: weights[i] / (2 * expected[i] + 1))
        ] += 1
    assert allocate_sainte_lague(np.array(weights), total).tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 50)), min_size=1),
    st.integers(0, 300),
)
def test_excess_is_redistributed_until_no_share_exceeds_its_cap(
    weight_cap_pairs, total
):
    weights, caps = np.array(weight_cap_pairs, float).T
    shares = np.zeros(len(weight_cap_pairs))
    has_capacity = weights > 0
    excess = float(total)
    while excess > 1e-12 and has_capacity.any():
        shares[has_capacity] += (
            excess * weights[has_capacity] / weights[has_capacity].sum()
        )
        excess = np.maximum(shares - caps, 0).sum()
        shares = np.minimum(shares, caps)
        has_capacity &= shares < caps
    assert allocate_capped_shares(total, weights, caps) == pytest.approx(
        shares, abs=1e-9
    )


def test_sources_meet_their_targets_overall_and_in_every_shard(spark):
    plan = plan_mix(documents(spark, _ROWS), _MIX).toPandas()
    assert len(plan) == len(_ROWS) and plan["taken"].between(0, 2 * plan["size"]).all()
    by_source = plan.fillna({"source": "none"}).groupby("source")
    targets = by_source["target"].first()
    assert targets.sum() == pytest.approx(plan["size"].sum())
    assert targets["hot"] == pytest.approx(3 * targets["none"])
    assert (targets["tiny"], targets["unwanted"]) == (4, 0)
    assert by_source["taken"].sum().tolist() == pytest.approx(
        targets.tolist(), rel=0.002
    )
    assert (by_source["source_size"].first() == by_source["size"].sum()).all()

    hot_by_shard = plan[plan["source"] == "hot"].groupby("shard")
    assert (
        hot_by_shard["taken"].sum()
        == hot_by_shard["quota"].first() * hot_by_shard["block_words"].first()
    ).all()
    shares = hot_by_shard["taken"].sum() / plan.groupby("shard")["taken"].sum()
    assert shares.tolist() == pytest.approx(
        [targets["hot"] / targets.sum()] * 5, abs=0.08
    )


def test_sampling_is_deterministic_for_a_given_seed(spark):
    plan = plan_mix(documents(spark, _ROWS), _MIX).collect()
    assert_same_rows(plan_mix(documents(spark, _ROWS[::-1]).repartition(7), _MIX), plan)
    reseeded_plan = plan_mix(
        documents(spark, _ROWS), MixConfig(_MIX.weights, seed=1, shard_documents=500)
    )
    assert {(r.doc_id, r.taken) for r in reseeded_plan.collect()} != {
        (r.doc_id, r.taken) for r in plan
    }

    copies = Counter(
        row.doc_id for row in mix_documents(documents(spark, _ROWS), _MIX).collect()
    )
    assert all(
        abs(copies[row.doc_id] * row.size - row.taken) <= row.size / 2 for row in plan
    )


def test_edge_case_rows_count_as_separate_documents(odd_docs, no_docs):
    upsample_config = MixConfig({None: 1}, volume=5)
    sizes = [(doc_id, len(split_words(text))) for doc_id, text in EDGE_CASE_ROWS]
    plan = plan_mix(odd_docs, upsample_config).select("doc_id", "size", "taken")
    assert_same_rows(plan, [(doc_id, size, 2 * size) for doc_id, size in sizes])
    non_empty_rows = [row for row in odd_docs.collect() if split_words(row.text)]
    assert_same_rows(mix_documents(odd_docs, upsample_config), non_empty_rows * 2)
    assert (
        mix_documents(odd_docs.where("text IS NULL"), upsample_config).collect() == []
    )
    assert plan_mix(no_docs, upsample_config).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixConfig({"a": -1}).weigh(["a"])
