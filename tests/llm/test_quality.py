"""Tests for quality metrics, filtering policies and rule ablations."""

import random
import re
from collections import Counter

import pytest

from patronage.llm.quality import (
    MINIMAL,
    POLICIES,
    PROSE_ONLY,
    RULES,
    STANDARD,
    QualityPolicy,
    apply_policy,
    filter_by_policy,
    compute_quality_metrics,
    rule_ablations,
    rule_mask,
)
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    split_words,
)

_BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_WORDS = generate_words(0, 100)

# Each text is deliberately corrupted to fail exactly one rule.
_LOW_QUALITY_TEXTS = {
    "too_few_words": " ".join(_WORDS[:19]) + ".",
    "repeated_passages": " ".join(_WORDS + _WORDS[:30]) + ".",
    "repeated_lines": " ".join(_WORDS) + ".\nMenu.\nMenu.\nMenu.",
    "many_symbols": "# ".join(_WORDS) + ".",
    "odd_word_length": " ".join(word * 5 for word in _WORDS) + ".",
    "few_letters": " ".join(f"{word} {n}" for n, word in enumerate(_WORDS)) + ".",
    "shouting": " ".join(_WORDS).upper() + ".",
    "small_vocabulary": " ".join(random.Random(0).choices(_WORDS[:9], k=100)) + ".",
    "unfinished_lines": " ".join(_WORDS),
}


def _expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        start + n
        for start, window in enumerate(windows)
        if counts[window] > 1
        for n in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    parts = ["a ", "b ", "a ", "b ", "\n", "😀#", "\r\n", "\t"]
    rows = [(n, "".join(rng.choices(parts[: 2 + n % 7], k=n // 2))) for n in range(400)]
    metrics_df = compute_quality_metrics(documents(spark, rows))
    assert_same_rows(
        metrics_df.select(*_BASE_COLUMNS), [_expected_metrics(*row) for row in rows]
    )


def test_edge_case_rows_are_evaluated_independently(odd_docs, no_docs):
    assert_same_rows(
        compute_quality_metrics(odd_docs).select(*_BASE_COLUMNS),
        [_expected_metrics(*row) for row in EDGE_CASE_ROWS],
    )
    expected_df = odd_docs.filter(
        f"doc_id IN (1, 7, {2**63 - 1}) OR doc_id IS NULL AND n_chars > 0"
    )
    assert_same_rows(filter_by_policy(odd_docs), expected_df)
    assert filter_by_policy(odd_docs).columns == odd_docs.columns
    assert filter_by_policy(no_docs).collect() == []
    assert rule_ablations(compute_quality_metrics(no_docs)).collect() == []


def test_each_rule_sets_its_own_bit(spark):
    texts = [" ".join(_WORDS) + ".", *(_LOW_QUALITY_TEXTS[rule] for rule in RULES)]
    metrics_df = compute_quality_metrics(documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    single_bits = [1 << bit for bit in range(len(RULES))]
    assert [row.failure_bits for row in metrics_df.collect()] == [0, *single_bits]
    for policy, expected_count in ((MINIMAL, 8), (STANDARD, 2), (PROSE_ONLY, 1)):
        assert apply_policy(metrics_df, policy).filter("kept").count() == expected_count


def test_ablations_from_stored_metrics_match_reapplied_policies(
    spark, small_dir, output_dir
):
    compute_quality_metrics(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    ).write.parquet(output_dir)
    metrics_df = spark.read.parquet(output_dir)
    rows = metrics_df.collect()

    def get_passing_rows(rules):
        return {row for row in rows if not row.failure_bits & rule_mask(rules)}

    ablations = rule_ablations(metrics_df).collect()
    assert len(ablations) == len(POLICIES) * len(RULES)
    for ablation in ablations:
        rules = set(POLICIES[ablation.policy_version - 1].rules)
        affected_rows = get_passing_rows(rules) ^ get_passing_rows(
            rules ^ {ablation.rule}
        )
        assert ablation.kept_documents == len(get_passing_rows(rules))
        assert ablation.failing_documents == len(rows) - len(
            get_passing_rows({ablation.rule})
        )
        assert ablation.decided_documents == len(affected_rows)
        assert ablation.decided_words == sum(row.n_words for row in affected_rows)


def test_filter_plan_has_no_python_udf_or_shuffle(spark, small_dir):
    plan = get_physical_plan(
        filter_by_policy(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_rejects_unknown_rules():
    with pytest.raises(ValueError, match="too_blue"):
        QualityPolicy(9, ("too_blue",)).keeps()
