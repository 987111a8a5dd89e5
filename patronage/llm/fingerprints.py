"""Locality-sensitive fingerprints whose Hamming distance approximates edit distance.

The CGK embedding runs a random walk over a text. At each step, a random bit determined by the step
and the current character decides whether to advance. All texts share these bits, so two walks
resynchronize soon after an edit and their outputs differ in few positions (Chakraborty, Goldenberg
and Koucký 2016).

A fingerprint stores a 4-bit hash of the character read at each sampled step. Steps are chosen by
reservoir sampling with a shared seed, so they are uniform over a walk of any length and mostly the
same for walks of similar length. LSH bands generate candidate pairs, which are verified by edit
distance (Zhang and Zhang 2017). Banding misses pairs with many scattered edits, so blocking on
rare snippets generates all remaining candidates.
"""

import math
import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import (
    MIB,
    batch_udf,
    to_code_points,
    from_byte_buffers,
    lengths_to_offsets,
    group_indices,
    mix64,
)
from patronage.llm.components import (
    LINKS_SCHEMA,
    connected_components,
    union_roots,
    links_to_roots,
    minorities,
    unsettled,
    with_component,
)
from patronage.llm.edit_distance import EditVerifier
from patronage.llm.snippets import select_rare_snippets
from patronage.llm.text import text_or_empty
from patronage.session import SizeThreshold
from patronage.sources.scratch import stage_as_parquet

BLOCK_CHARACTERS = SizeThreshold("spark.patronage.llm.blockCharacters", 2_000_000)

# Per-row overhead added to a text's character count. This bounds the number of rows per block.
_ROW_WEIGHT = 1000

# Cost of reading a block's texts, as a fraction of comparing them with a full block of queries.
_READ_FRACTION = 0.125

# Each query in a batch uses one bit of a 64-bit mask.
_QUERY_BATCH_SIZE = 64

_HEX_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)

# Code points map to symbols 1 to 251. Symbol 0 terminates a text; a walk never advances past it.
_ALPHABET_SIZE = 251
_MAX_WALK_LENGTH = 1 << 34
_STEPS_PER_BATCH = 256

# Below this many active texts, a scalar loop is faster than the vectorized walk.
_SMALL_BATCH_TEXTS = 12


@dataclass(frozen=True)
class EditEmbedding:
    """An embedding made of ``walks`` independent random walks of ``samples`` hex digits each.

    Fingerprints are only comparable if they were computed with the same settings.
    """

    walks: int = 4
    samples: int = 64
    seed: int = 0

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text. Null or empty text yields all zeros."""
        return batch_udf(_BatchWalker(self).fingerprints, "string", 48 * MIB)(
            text_or_empty(text)
        )

    def bands(self, fingerprint: Column | str, width: int) -> Column:
        """Return one LSH band key per ``width`` samples. Texts that share a key are candidates."""
        starts = range(1, self.walks * self.samples - width + 2, width)
        keys = [
            F.xxhash64(F.lit(pos), F.substring(fingerprint, pos, width))
            for pos in starts
        ]
        return F.array(*keys)


def fingerprint_similarity(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the fraction of matching samples: 1 for identical texts, about 0.1 if unrelated."""
    matches = F.zip_with(
        F.split(fingerprint, ""), F.split(other, ""), lambda a, b: a == b
    )
    return F.size(F.array_remove(matches, False)) / F.length(fingerprint)


def with_fingerprint(
    docs: DataFrame,
    embedding: EditEmbedding = EditEmbedding(),
    text: str = "text",
    name: str = "fingerprint",
) -> DataFrame:
    """Add or replace the column ``name`` with the fingerprint of each full text.

    Null text is treated as empty. Rows are processed independently of their ids, with no shuffle.
    """
    return docs.withColumn(name, embedding.fingerprint(text))


def find_edit_duplicates(
    docs: DataFrame,
    embedding: EditEmbedding = EditEmbedding(),
    band_samples: int = 16,
    max_edit_percent: int = 2,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``component_id``, the smallest id in its duplicate cluster.

    Two texts are linked if and only if their edit distance is at most ``max_edit_percent`` of the
    longer text's length, regardless of where the edits occur. ``embedding`` and ``band_samples``
    affect only the runtime, never the result.

    Each text is first compared with one leader per band, which resolves clusters of near duplicates
    in linear time. Every matching pair shares a rare snippet, so texts that share one but are not
    yet connected are then compared in blocks of bounded size. These candidate pairs are never
    shuffled. Their number is quadratic in the group size, but larger groups produce more tasks
    rather than longer ones.

    Null texts are treated as empty and therefore match each other. A null id gets a null component,
    and rows with the same id count as one document. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    distinct_texts = rows.groupBy("text").agg(F.min("doc_id").alias("doc_id")).dropna()
    fingerprinted = with_fingerprint(distinct_texts, embedding).select(
        "doc_id",
        F.monotonically_increasing_id().alias("variant"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
        (F.length("text").cast("long") + _ROW_WEIGHT).alias("weight"),
        embedding.bands("fingerprint", band_samples).alias("bands"),
        "text",
    )
    texts = stage_as_parquet(fingerprinted, "fingerprints")
    digests = rows.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    representatives = texts.selectExpr("digest", "doc_id AS other_id")
    components = connected_components(
        digests.join(representatives, "digest").drop("digest")
    )

    bands = texts.select("doc_id", "variant", "weight", F.explode("bands").alias("key"))
    postings = unsettled(bands, components)
    minority_components = stage_as_parquet(minorities(postings), "minorities")
    minority_postings = postings.join(minority_components, ["key", "component_id"])
    links = _verify_leader_links(minority_postings, texts, max_edit_percent)
    components = connected_components(components.union(links))

    ids = texts.select("doc_id", "variant", "weight")
    postings = unsettled(
        select_rare_snippets(texts, max_edit_percent).join(ids, "variant"), components
    )
    blocks = _build_candidate_blocks(_merge_blocking_keys(postings), texts).groupBy(
        "key", "asking", "asked"
    )
    links = blocks.applyInArrow(
        lambda block: _find_links_in_block(block, max_edit_percent), LINKS_SCHEMA
    )
    return with_component(
        rows.select("doc_id"), connected_components(components.union(links))
    )


def _verify_leader_links(
    minority_postings: DataFrame, texts: DataFrame, percent: int
) -> DataFrame:
    """Pair each ``doc_id`` with its ``leader`` if within the edit threshold, or else with null."""

    def is_within_threshold(pairs: pa.Array) -> pa.Array:
        verifier = EditVerifier(pa.chunked_array(pairs.flatten()))
        left = np.arange(len(pairs))
        return pa.array(verifier.within_percent(left, left + len(pairs), percent))

    candidates = minority_postings.select("doc_id", "variant", "leader").distinct()
    leaders = texts.selectExpr("doc_id AS leader", "text AS leader_text")
    pairs = candidates.join(texts, ["doc_id", "variant"]).join(leaders, "leader")
    is_match = batch_udf(is_within_threshold, "boolean", 4 * MIB)(
        F.struct("text", "leader_text")
    )
    return pairs.select("doc_id", F.when(is_match, F.col("leader")))


def _merge_blocking_keys(postings: DataFrame) -> DataFrame:
    """Merge blocking keys that have the same minimum ``variant`` hash into a single ``key``.

    Similar long texts share hundreds of keys and would otherwise be replicated once per key.
    """
    key_mapping = postings.groupBy("key").agg(
        F.min(F.xxhash64("variant")).alias("pool")
    )
    rekeyed = (
        postings.join(key_mapping, "key").drop("key").withColumnRenamed("pool", "key")
    )
    return stage_as_parquet(rekeyed.distinct(), "pools")


def _build_candidate_blocks(postings: DataFrame, texts: DataFrame) -> DataFrame:
    """Build one block per ``key``, query bucket (``asking``) and candidate bucket (``asked``).

    Queries are the rows of the key's minority components; candidates are all of the key's rows.

    The partition count is based on the estimated number of pairs. Spark would size partitions by
    bytes, and since blocks are small but CPU-intensive, it would put too many in one task.
    """
    block_size = BLOCK_CHARACTERS.get(postings.sparkSession)
    minority_flags = minorities(postings).selectExpr(
        "key", "component_id", "true AS outside"
    )
    flagged = postings.join(minority_flags, ["key", "component_id"], "left").fillna(
        {"outside": False}
    )
    sizes = flagged.groupBy("key").agg(
        F.expr(f"sum(if(outside, weight, 0)) / {block_size} AS asking"),
        F.expr(f"sum(weight) / {block_size} AS asked"),
    )
    sizes = stage_as_parquet(sizes, "pool-sizes")
    estimated_blocks = sizes.selectExpr(
        f"sum((asking + {_READ_FRACTION}) * asked)"
    ).first()[0]
    n_partitions = (
        math.ceil(estimated_blocks or 0)
        + 3 * postings.sparkSession.sparkContext.defaultParallelism
    )
    bucket_counts = sizes.selectExpr(
        "key", "ceil(asking) AS n_asking", "ceil(asked) AS n_asked"
    )
    keys = postings.groupBy("variant").agg(F.collect_list("key").alias("keys"))
    query_bucket, candidate_bucket = (
        f"pmod(xxhash64(variant), {n})" for n in ("n_asking", "n_asked")
    )
    query_blocks = (
        f"transform(sequence(0, n_asked - 1), n -> array({query_bucket}, n, 1))"
    )
    candidate_blocks = (
        f"transform(sequence(0, n_asking - 1), n -> array(n, {candidate_bucket}, 0))"
    )
    return (
        flagged.join(bucket_counts, "key")
        .join(texts.select("variant", "text").join(keys, "variant"), "variant")
        .withColumn(
            "place",
            F.expr(
                f"explode({candidate_blocks} || if(outside, {query_blocks}, array()))"
            ),
        )
        .selectExpr(
            *("key", "place[0] AS asking", "place[1] AS asked", "place[2] = 1 AS asks"),
            *("doc_id", "component_id", "outside", "keys", "text"),
        )
        .repartition(n_partitions, "key", "asking", "asked")
    )


def _find_links_in_block(block: pa.Table, percent: int) -> pa.Table:
    """Return a spanning forest over the components connected by the block's matching pairs.

    A pair is verified only under its lowest shared key, and is skipped if already connected.
    """
    ids, is_query, is_minority = (
        np.asarray(block[name]) for name in ("doc_id", "asks", "outside")
    )
    keys = pc.list_flatten(block["keys"]).to_numpy()
    is_lower_key = keys < block["key"][0].as_py()
    key_rows = group_indices(pc.list_value_length(block["keys"]).to_numpy())[
        is_lower_key
    ]
    lower_keys = np.unique(keys[is_lower_key], return_inverse=True)[1]
    components, labels = np.unique(
        block["component_id"].to_numpy(), return_inverse=True
    )
    verifier = EditVerifier(block["text"])
    roots = np.arange(len(components))
    queries = np.flatnonzero(is_query)
    candidates = np.flatnonzero(~is_query)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_batch = queries[start : start + _QUERY_BATCH_SIZE, None]
        pair_mask = roots[labels[query_batch]] != roots[labels[candidates]]
        pair_mask &= ~is_minority[candidates] | (ids[candidates] < ids[query_batch])
        pair_mask &= ~_shared_key_mask(query_batch, key_rows, lower_keys, len(block))[
            :, candidates
        ]
        rows, columns = np.nonzero(pair_mask)
        left = query_batch[rows, 0]
        right = candidates[columns]
        is_match = verifier.within_percent(left, right, percent)
        roots = union_roots(roots, labels[left[is_match]], labels[right[is_match]])
    return links_to_roots(components, roots)


def _shared_key_mask(
    query_batch: np.ndarray, key_rows: np.ndarray, keys: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return a (query, row) boolean matrix marking the pairs that share any of ``keys``.

    ``query_batch`` is a column vector of row indices, and ``key_rows`` gives the row of each key.
    """
    query_bits, shared_bits, key_bits = (
        np.zeros(size, np.uint64) for size in (n_rows, n_rows, len(keys))
    )
    query_bits[query_batch[:, 0]] = 1 << np.arange(len(query_batch), dtype=np.uint64)
    np.bitwise_or.at(key_bits, keys, query_bits[key_rows])
    np.bitwise_or.at(shared_bits, key_rows, key_bits[keys])
    return query_bits[query_batch] & shared_bits != 0


class _BatchWalker:
    """Runs the random walks for all texts in a batch in lockstep."""

    def __init__(self, embedding: EditEmbedding):
        self._walks = embedding.walks
        self._digits = embedding.walks * embedding.samples
        rng = random.Random(embedding.seed)
        self._coin_salt = rng.getrandbits(62)
        # Reservoir sampling: step n replaces a sample with probability 1 / (n + 1), so the gaps
        # between replacements can be drawn directly.
        self._samplings = []
        for digit in range(self._digits):
            step = 0
            while step < _MAX_WALK_LENGTH:
                walk = digit // embedding.samples
                salt = rng.getrandbits(62)
                self._samplings.append((step, walk, digit, salt))
                step = int((step + 1) / (1 - rng.random()))
        self._samplings.sort()

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        symbols = np.zeros(starts[-1], np.uint8)
        for start, end, text in zip(starts, starts[1:] - 1, texts):
            symbols[start:end] = to_code_points(text.as_py()) % _ALPHABET_SIZE + 1

        digits = np.zeros((len(texts), self._digits), np.uint8)
        active_rows = np.arange(len(texts))
        positions = np.tile(starts[:-1], (self._walks, 1))
        step = 0
        for sampled_step, walk, digit, salt in self._samplings:
            while step < sampled_step and len(active_rows):
                end_step = min(sampled_step, step + _STEPS_PER_BATCH)
                self._advance(symbols, positions, step, end_step)
                is_active = symbols.take(positions).any(axis=0)
                step = end_step
                if not is_active.all():
                    active_rows = active_rows[is_active]
                    positions = positions.compress(is_active, axis=1)
            if not len(active_rows):
                break
            sampled = symbols.take(positions[walk]).astype(np.int64)
            digits[active_rows[sampled > 0], digit] = (
                mix64(sampled[sampled > 0] + salt) >> 60
            )
        return from_byte_buffers(
            _HEX_DIGITS[digits].ravel(), np.arange(len(texts) + 1) * self._digits
        )

    def _advance(
        self, symbols: np.ndarray, positions: np.ndarray, start_step: int, end_step: int
    ) -> None:
        """Advance ``positions`` in place from ``start_step`` to ``end_step``.

        Each step advances by the top bit of the 8-bit product of the current symbol and a random
        byte drawn for that step and walk.
        """
        counters = (
            np.arange(start_step * self._walks, end_step * self._walks)
            + self._coin_salt
        )
        factors = mix64(counters).astype(np.uint8).reshape(-1, self._walks, 1)
        if positions.shape[1] >= _SMALL_BATCH_TEXTS:
            for factor in factors:
                positions += symbols.take(positions) * factor >> 7
            return
        symbol_buffer = symbols.data
        for walk, walk_factors in enumerate(factors[:, :, 0].T.tolist()):
            for text_index, position in enumerate(positions[walk].tolist()):
                for factor in walk_factors:
                    position += symbol_buffer[position] * factor >> 7 & 1
                positions[walk, text_index] = position
