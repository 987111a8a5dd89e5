"""Deduplication of stream events, regardless of how often or how late they are replayed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_events(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row per non-null event ID. State holds only the IDs, but never expires."""
    return drop_local_duplicates(stream_df, id_column).dropDuplicates([id_column])


def drop_local_duplicates(df: DataFrame, id_column: str) -> DataFrame:
    """Drop duplicate events within each Arrow batch, without a shuffle.

    Streaming deduplication has no map-side combine, so an event that a faulty producer keeps
    resending would otherwise cause severe skew on one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_column], return_index=True)[1])

    return df.mapInArrow(deduplicate_batches, df.schema)
