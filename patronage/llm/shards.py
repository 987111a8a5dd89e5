"""Corpus-wide count aggregation, with the results joined back to document shards.

Scoring and deduplication need a global aggregate for nearly every word position. One row per
position would shuffle many times the corpus size, and a hot key would skew one task. Instead the
documents are partitioned once into task-sized shards. Each shard pre-aggregates its keys and sends
each distinct key once, packed, to the bucket that owns it. Buckets sum the counts and respond in
request order, so responses need neither keys nor document ids. Even a hot key costs its bucket only
one entry per shard.

With very many shards, each would have only a key or two per bucket. Requests then go through
intermediate combiners, each of which aggregates one key range for one group of shards. This limits
each task's fan-out to the square root of the shard count, so messages stay large at any scale.
"""

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.llm.arrays import (
    MIB,
    to_byte_buffers,
    run_start_mask,
    from_byte_buffers,
    lengths_to_offsets,
    release_memory,
    run_offsets,
)
from patronage.llm.text import text_or_empty
from patronage.session import SizeThreshold

SHARD_BYTES = SizeThreshold("spark.patronage.llm.shardBytes", 8 * MIB)
DIRECT_SHARDS = SizeThreshold("spark.patronage.llm.directShards", 250_000)

RESPONSE_SCHEMA = "shard long, bucket long, small binary, large binary"

_REQUEST_SCHEMA = f"{RESPONSE_SCHEMA}, keys binary"
_MIN_SHARD_BYTES = MIB // 2
_OVERFLOW_MARKER = 255


class Shards:
    """``docs`` hash-partitioned into ``count`` shards. Rows with the same id share a shard.

    A shard is a table of ``doc_id``, non-null ``text`` and ``columns``, sorted by id and text with
    null ids last. Within one query, all passes over the shards reuse the same shuffle.
    """

    def __init__(self, docs: DataFrame, *columns: str):
        spark = docs.sparkSession
        n_bytes = (
            docs.select(
                F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)
            ).first()[0]
            or 1
        )
        min_shards = min(
            n_bytes // _MIN_SHARD_BYTES, 3 * spark.sparkContext.defaultParallelism
        )
        self.count = max(math.ceil(n_bytes / SHARD_BYTES.get(spark)), min_shards)
        doc_id = F.col("doc_id").cast("long")
        shard_id = F.pmod(
            F.xxhash64(F.coalesce(doc_id, F.xxhash64("text"))), F.lit(self.count)
        )
        self._rows = docs.select(
            shard_id.alias("shard"),
            doc_id.alias("doc_id"),
            text_or_empty().alias("text"),
            *columns,
        )

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        *response_dfs: DataFrame,
    ) -> DataFrame:
        """Call ``func(shard, *values)`` per shard, with one array from each of ``response_dfs``."""
        topics = range(len(response_dfs))

        def process_shard(shard: pa.Table, *values: np.ndarray) -> pa.Table:
            sorted_shard = shard.sort_by(
                [("doc_id", "ascending"), ("text", "ascending")]
            )
            result = func(sorted_shard, *values)
            release_memory()
            return result

        def process_cogroup(shard: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("bucket")
            values = [
                _unpack_responses(responses.filter(responses["topic"].to_numpy() == i))
                for i in topics
            ]
            return process_shard(shard, *values)

        shards = self._rows.groupBy("shard")
        if not response_dfs:
            return shards.applyInArrow(lambda shard: process_shard(shard), schema)
        tagged_dfs = [
            df.withColumn("topic", F.lit(i)) for i, df in enumerate(response_dfs)
        ]
        all_responses = reduce(DataFrame.union, tagged_dfs)
        return shards.cogroup(all_responses.groupBy("shard")).applyInArrow(
            process_cogroup, schema
        )

    def totals(
        self,
        count_keys: Callable[..., tuple[np.ndarray, np.ndarray]],
        finalize: Callable[[np.ndarray], np.ndarray],
        key_bytes: int,
        *response_dfs: DataFrame,
    ) -> DataFrame:
        """Sum each key's counts across shards and return ``finalize(sums)`` as input for ``apply``.

        ``count_keys(shard, *values)`` returns distinct 64-bit hashes in ascending order, and a
        count or a row of counts for each. The high bits select the bucket and only the lowest
        ``key_bytes`` bytes are sent, so keys that collide on both are counted together.
        """
        n_buckets = self.count
        fan_out = math.isqrt(self.count) + 1

        def build_bucket_requests(shard: pa.Table, *values: np.ndarray) -> pa.Table:
            shard_id, (keys, counts) = shard["shard"][0].as_py(), count_keys(
                shard, *values
            )
            return _build_requests(
                shard_id, hash_to_bucket(keys, n_buckets), keys, counts, key_bytes
            )

        def aggregate_bucket(requests: pa.Table) -> pa.Table:
            key_counts = _KeyCounts(requests, key_bytes)
            return key_counts.answered(finalize(key_counts.sums))

        if n_buckets <= DIRECT_SHARDS.get(self._rows.sparkSession):
            requests = self.apply(build_bucket_requests, _REQUEST_SCHEMA, *response_dfs)
            return requests.groupBy("bucket").applyInArrow(
                aggregate_bucket, RESPONSE_SCHEMA
            )

        def build_combiner_requests(shard: pa.Table, *values: np.ndarray) -> pa.Table:
            shard_id, (keys, counts) = shard["shard"][0].as_py(), count_keys(
                shard, *values
            )
            combiner_ids = (
                shard_id
                - shard_id % fan_out
                + hash_to_bucket(keys, n_buckets) // fan_out
            )
            return _build_requests(shard_id, combiner_ids, keys, counts, 8)

        def combine_requests(requests: pa.Table) -> pa.Table:
            combiner_id = requests["bucket"][0].as_py()
            key_counts = _KeyCounts(requests, 8)
            bucket_ids = hash_to_bucket(key_counts.keys, n_buckets)
            return _build_requests(
                combiner_id, bucket_ids, key_counts.keys, key_counts.sums, key_bytes
            )

        def forward_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            key_counts = _KeyCounts(requests, 8)
            return key_counts.answered(
                _unpack_responses(responses.sort_by("bucket")).reshape(
                    len(key_counts.keys), -1
                )
            )

        combiner_requests = self.apply(
            build_combiner_requests, _REQUEST_SCHEMA, *response_dfs
        ).groupBy("bucket")
        bucket_requests = combiner_requests.applyInArrow(
            combine_requests, _REQUEST_SCHEMA
        ).groupBy("bucket")
        bucket_responses = bucket_requests.applyInArrow(
            aggregate_bucket, RESPONSE_SCHEMA
        ).groupBy("shard")
        return combiner_requests.cogroup(bucket_responses).applyInArrow(
            forward_responses, RESPONSE_SCHEMA
        )


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition 64-bit hashes into equal-width buckets, preserving their sort order."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(np.int64)


def pack_responses(
    shard_ids: np.ndarray | pa.ChunkedArray,
    bucket_ids: np.ndarray | pa.ChunkedArray,
    offsets: np.ndarray,
    values: np.ndarray,
) -> pa.Table:
    """Encode each slice of ``values``, delimited by ``offsets``, as a ``RESPONSE_SCHEMA`` row.

    Most values are small and take one byte. The rest are stored at full width in a second column.
    """
    offsets = offsets * math.prod(values.shape[1:])
    values = values.astype("<i8", copy=False).ravel()
    is_overflow = (values < 0) | (values >= _OVERFLOW_MARKER)
    small = values.astype(np.uint8)
    small[is_overflow] = _OVERFLOW_MARKER
    large = values[is_overflow].view(np.uint8)
    return pa.table(
        {
            "shard": shard_ids,
            "bucket": bucket_ids,
            "small": from_byte_buffers(small, offsets, pa.binary()),
            "large": from_byte_buffers(
                large, 8 * lengths_to_offsets(is_overflow)[offsets], pa.binary()
            ),
        }
    )


def _build_requests(
    sender_id: int,
    bucket_ids: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    key_bytes: int,
) -> pa.Table:
    """Build one ``_REQUEST_SCHEMA`` row for each run of equal ``bucket_ids``."""
    offsets = run_offsets(run_start_mask(bucket_ids))
    low_bytes = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :key_bytes].ravel()
    rows = pack_responses(
        np.full(len(offsets) - 1, sender_id), bucket_ids[offsets[:-1]], offsets, counts
    )
    return rows.append_column(
        "keys", from_byte_buffers(low_bytes, offsets * key_bytes, pa.binary())
    )


class _KeyCounts:
    """One bucket's requests aggregated by key: the sorted distinct ``keys`` and their ``sums``."""

    def __init__(self, requests: pa.Table, key_bytes: int):
        low_bytes, offsets = to_byte_buffers(requests["keys"])
        padded_keys = np.zeros((len(low_bytes) // key_bytes, 8), np.uint8)
        padded_keys[:, :key_bytes] = low_bytes.reshape(-1, key_bytes)
        self.keys, self._places = np.unique(
            padded_keys.view("<u8").ravel(), return_inverse=True
        )
        counts = _unpack_responses(requests).reshape(len(padded_keys), -1)
        sums = [np.bincount(self._places, column) for column in counts.T]
        self.sums = np.column_stack(sums).astype(np.int64)
        self._cells = requests["shard"], requests["bucket"], offsets // key_bytes

    def answered(self, results: np.ndarray) -> pa.Table:
        """Build ``RESPONSE_SCHEMA`` rows from ``results``, which has one row per distinct key."""
        return pack_responses(*self._cells, results[self._places])


def _unpack_responses(packed: pa.Table) -> np.ndarray:
    values = to_byte_buffers(packed["small"])[0].astype(np.int64)
    values[values == _OVERFLOW_MARKER] = to_byte_buffers(packed["large"])[0].view("<i8")
    return values
