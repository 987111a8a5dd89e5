"""Tests for each stage of the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    SCHEMA,
    documents,
    generate_words,
    apply_word_edits,
)

# Dummy token for testing; not a real credential.
_SECRET = "token = 'madeup0123456789'"


def test_pipeline_applies_every_stage(spark, piece_model, output_dir):
    rows = [(n, " ".join(generate_words(n, 100)), f"source{n % 3}") for n in range(90)]
    rows += [
        (100, "too short", "source0"),
        (101, " ".join(apply_word_edits(generate_words(0, 100), 1, 0)), "source0"),
        (102, f"{' '.join(generate_words(102, 100))} {_SECRET}", "source0"),
    ]
    documents(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, output_dir).collect()

    expected_texts = {
        n: text.replace("madeup0123456789", "[REDACTED]") for n, text, _ in rows
    }
    decode = piece_model.processor().decode
    assert all(decode(row.token_ids) == expected_texts[row.doc_id] for row in result)
    assert all(
        row.round_trip and row.n_chars == len(expected_texts[row.doc_id])
        for row in result
    )
    copies = Counter(row.doc_id for row in result)
    assert [copies[n] for n in (0, 100, 101, 102)] == [2, 0, 0, 2]
    source_counts = Counter(row.source for row in result)
    assert [source_counts[f"source{n}"] for n in range(3)] == pytest.approx(
        [62, 50, 25], abs=1
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_docs, no_docs, name, stage
):
    # The source mix samples each of the 11 rows that contain words once or twice.
    expected_counts = {
        "quality_rules": [5],
        "near_duplicates": [11],
        "source_mix": range(11, 23),
    }
    result = stage(spark, odd_docs, "")
    assert len(result.collect()) in expected_counts.get(name, [len(EDGE_CASE_ROWS)])
    assert stage(spark, no_docs, "").collect() == []
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result.dtypes == odd_docs.dtypes and result.columns[:5] == SCHEMA.names
