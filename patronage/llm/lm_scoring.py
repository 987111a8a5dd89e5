"""Score documents by cross-entropy difference (Moore and Lewis 2010).

Two n-gram language models are trained: a target model on the target documents and a background
model on the whole corpus. They share the same order, smoothing and vocabulary, so the difference in
loss measures similarity to the target rather than document length or predictability. N-gram counts
stay distributed and are never pruned; each shard fetches only the counts for its own n-grams.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import chained, lengths_to_offsets, concat_ranges, mix64
from patronage.llm.shards import Shards
from patronage.llm.words import Words

SCORES_SCHEMA = (
    "doc_id long, in_target boolean, n_tokens long, n_unknown long, "
    "target_loss double, background_loss double, score double"
)

# Sentinel hashes for the unknown token, begin and end of text, and the total token count.
_UNKNOWN, _BEGIN, _END, _ANY = mix64(np.arange(1, 5))


@dataclass(frozen=True)
class NgramConfig:
    """Settings shared by the target and background models.

    The vocabulary consists of the lowercased words that occur at least ``min_target_count`` times
    in the target; all other words map to a single unknown token. Each order is smoothed toward the
    next lower order using a Dirichlet prior worth ``prior_weight`` occurrences of the context. At
    the unigram level, the unknown and end-of-text tokens each get one pseudocount.
    """

    order: int = 2
    min_target_count: int = 2
    prior_weight: float = 1000.0

    def __post_init__(self):
        if self.order < 1 or self.min_target_count < 2 or self.prior_weight <= 0:
            raise ValueError(
                "Needed: order >= 1, min_target_count >= 2 and prior_weight > 0."
            )


def cross_entropy_difference(
    docs: DataFrame, target_ids: DataFrame, config: NgramConfig = NgramConfig()
) -> DataFrame:
    """Return one ``SCORES_SCHEMA`` row per row of ``docs``. Lower scores are closer to the target.

    The ``doc_id`` column of ``target_ids`` identifies the target documents. Losses are in bits per
    token, counting end of text as a token, and ``score`` is target loss minus background loss. When
    a model scores a document it was trained on, it uses leave-one-out counts so that a token does
    not inflate its own probability.

    Null and empty texts contribute no counts and have null losses. Duplicate rows are each counted
    and scored. Null ids are never in the target, and target ids that are duplicated or missing from
    ``docs`` have no effect. If the target is empty, all words are unknown. Other columns are
    ignored.
    """

    def count_words(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        texts = _ShardTexts(shard)
        in_target = np.repeat(texts.in_target, texts.word_counts)
        return texts.spellings, np.bincount(
            texts.words[in_target], minlength=len(texts.spellings)
        )

    def count_ngrams(
        shard: pa.Table, in_vocab: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ngrams = _ShardNgrams(_ShardTexts(shard), in_vocab, config.order)
        return ngrams.keys, ngrams.counts()

    def score_shard(
        shard: pa.Table, in_vocab: np.ndarray, totals: np.ndarray
    ) -> pa.Table:
        texts = _ShardTexts(shard)
        ngrams = _ShardNgrams(texts, in_vocab, config.order)
        target_loss = ngrams.loss(totals[0::2], ngrams.in_target, config.prior_weight)
        background_loss = ngrams.loss(totals[1::2], 1, config.prior_weight)
        is_empty = texts.word_counts == 0
        return pa.table(
            {
                "doc_id": texts.doc_ids,
                "in_target": texts.in_target,
                "n_tokens": ngrams.lengths,
                "n_unknown": np.diff(
                    lengths_to_offsets(ngrams.tokens == _UNKNOWN)[ngrams.offsets]
                ),
                "target_loss": pa.array(target_loss, mask=is_empty),
                "background_loss": pa.array(background_loss, mask=is_empty),
                "score": pa.array(target_loss - background_loss, mask=is_empty),
            }
        )

    # Avoid a join by unioning target ids as marker rows, which are sharded with their documents.
    markers = (
        target_ids.select("doc_id")
        .dropna()
        .distinct()
        .withColumn("is_mark", F.lit(True))
    )
    rows = docs.select("doc_id", "text", F.lit(False).alias("is_mark"))
    shards = Shards(rows.unionByName(markers, allowMissingColumns=True), "is_mark")
    vocabulary = shards.totals(
        count_words, lambda counts: counts >= config.min_target_count, 8
    )
    totals = shards.totals(count_ngrams, lambda counts: counts, 6, vocabulary)
    return shards.apply(score_shard, SCORES_SCHEMA, vocabulary, totals)


class _ShardTexts:
    """A shard's tokenized documents. ``words`` indexes into the sorted hashes in ``spellings``."""

    def __init__(self, shard: pa.Table):
        docs = shard.filter(pc.invert(shard["is_mark"]))
        target_ids = shard["doc_id"].filter(shard["is_mark"]).combine_chunks()
        words = Words(pc.utf8_lower(docs["text"]))
        self.doc_ids = docs["doc_id"]
        self.in_target = np.asarray(pc.is_in(self.doc_ids, target_ids), bool)
        self.word_counts = words.counts
        self.spellings, hash_indices = np.unique(
            words.distinct_hashes(), return_inverse=True
        )
        self.words = hash_indices[words.codes]


class _ShardNgrams:
    """A shard's tokens, its distinct n-gram hashes (``keys``) and the n-grams ending at each token."""

    def __init__(self, texts: _ShardTexts, in_vocab: np.ndarray, order: int):
        self.lengths = texts.word_counts + (texts.word_counts > 0)
        self.offsets = lengths_to_offsets(self.lengths)
        self.in_target = np.repeat(texts.in_target, self.lengths)
        self.tokens = np.full(self.offsets[-1], _END)
        vocabulary = np.where(in_vocab, texts.spellings, _UNKNOWN)
        self.tokens[concat_ranges(self.offsets[:-1], texts.word_counts)] = vocabulary[
            texts.words
        ]
        self._firsts = self.offsets[:-1][self.lengths > 0]

        hashes_by_order = [self.tokens]
        for context_length in range(1, order):
            contexts = self._before(hashes_by_order[-1], _BEGIN ^ context_length)
            hashes_by_order.append(chained(contexts, self.tokens))
        self.keys, key_indices = np.unique(
            np.concatenate([[_ANY, _END], *hashes_by_order]), return_inverse=True
        )
        (self._any, self._end), self._places = key_indices[:2], key_indices[2:].reshape(
            order, -1
        )

    def counts(self) -> np.ndarray:
        """Count each key's occurrences in the target documents and in all documents."""
        counts = np.empty((len(self.keys), 2), np.int64)
        for model, key_indices in enumerate(
            (self._places[:, self.in_target], self._places)
        ):
            counts[:, model] = np.bincount(
                key_indices.ravel(), minlength=len(self.keys)
            )
            counts[self._any, model] = key_indices.shape[1]
        return counts

    def loss(
        self, counts: np.ndarray, held_out: np.ndarray | int, prior_weight: float
    ) -> np.ndarray:
        """Return each text's mean bits per token, subtracting ``held_out`` from every count."""
        pseudocounts = (self.tokens == _UNKNOWN) | (self.tokens == _END)
        ngram_counts = counts[self._places[0]]
        probs = (ngram_counts - held_out + pseudocounts) / (
            counts[self._any] - held_out + 2
        )
        for key_indices in self._places[1:]:
            context_counts = self._before(ngram_counts, counts[self._end])
            ngram_counts = counts[key_indices]
            probs = (ngram_counts - held_out + prior_weight * probs) / (
                context_counts - held_out + prior_weight
            )
        bits = np.zeros(len(self.lengths))
        bits[self.lengths > 0] = -np.add.reduceat(np.log2(probs), self._firsts)
        return bits / np.maximum(self.lengths, 1)

    def _before(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each text."""
        shifted = np.roll(values, 1)
        shifted[self._firsts] = fill_value
        return shifted
