"""Tests for aggregating corpus-wide counts and distributing them back to the shards."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from patronage.llm.shards import DIRECT_SHARDS, SHARD_BYTES, Shards
from patronage.llm.words import Words
from tests.compare import assert_same_rows, count_shuffled_rows
from tests.llm.made_up_corpus import documents, generate_words


@pytest.mark.parametrize(
    "direct_shards, most_packets", [(1000, 64 * 64), (10, 2 * 64 * 9)]
)
def test_shards_receive_corpus_wide_word_counts(
    spark, configure, direct_shards, most_packets
):
    def count_words(shard):
        return np.unique(Words(shard["text"]).hashes(), return_counts=True)

    def sum_by_document(shard, totals):
        words = Words(shard["text"])
        word_totals = totals[np.unique(words.hashes(), return_inverse=True)[1]]
        return pa.table(
            {"doc_id": shard["doc_id"], "total": words.sum_by_text(word_totals)}
        )

    configure(SHARD_BYTES.key, 2_000)
    configure(DIRECT_SHARDS.key, direct_shards)
    texts = [generate_words(n, n % 90) + ["the"] * (n % 30) for n in range(300)]
    shards = Shards(documents(spark, enumerate(map(" ".join, texts))))
    negated_totals = shards.totals(count_words, np.negative, 5)
    result = shards.apply(sum_by_document, "doc_id long, total long", negated_totals)

    counts = Counter(word for text in texts for word in text)
    assert_same_rows(result, enumerate(-sum(map(counts.get, text)) for text in texts))
    assert (
        50 < shards.count <= 64 and count_shuffled_rows(result, "keys") <= most_packets
    )
