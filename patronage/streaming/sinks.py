"""Streaming sinks that write to stored tables with exactly-once semantics across restarts."""

import json
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.key_filters import split_by_keys
from patronage.operators.shaping import create_local_dataframe
from patronage.sources.folders import HadoopFolder
from patronage.sources.scratch import brief_staging
from patronage.sources.stored import StoredTable

Transform = Callable[[DataFrame], DataFrame]

# Deduplication state outgrows the heap, so use RocksDB unless the session overrides it.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


class MicroBatchTable:
    """A stored table that commits each micro-batch exactly once.

    Each batch is appended as a new version. To limit the version count, every ``fan_in`` versions
    in the same size tier are compacted into one. Passing ``merge``, a function that reduces rows to
    one per key, makes this a keyed table that is merged on compaction and on read. ``view``
    transforms the merged rows for readers. Set ``key`` if rows only merge within one value of that
    column: rows in the oldest (largest) version then skip the merge on read unless a later version
    contains their key.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        name: str,
        merge: Transform = lambda df: df,
        view: Transform = lambda df: df,
        key: str | None = None,
        fan_in: int = 16,
    ):
        self.stored = StoredTable(spark, output_dir, name)
        self._merge = merge
        self._view = view
        self._key = key
        self._fan_in = fan_in

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch. For a keyed table, it must already have one row per key."""
        if self.stored.notes().get("batch_id") == batch_id:
            # The batch is already committed, but it must be evaluated for Spark to save its state.
            df.write.save(format="noop", mode="append")
            return
        versions = self.stored.versions()
        num_retained = max(len(versions) - self._versions_to_fold(batch_id + 1), 0)
        if versions[num_retained:]:
            df = self._merge(self.stored.read(versions[num_retained:]).unionByName(df))
        self.stored.write(df, versions[:num_retained], {"batch_id": batch_id})

    def read(self) -> DataFrame:
        versions = self.stored.versions()
        if len(versions) <= 1:
            return self._view(self.stored.read(versions))
        if not self._key:
            return self._view(self._merge(self.stored.read(versions)))
        updates_df = self.stored.read(versions[1:])
        matched_df, unmatched_df = split_by_keys(
            self.stored.read(versions[:1]), updates_df, self._key
        )
        return self._view(
            self._merge(matched_df.unionByName(updates_df)).unionByName(unmatched_df)
        )

    def follow(
        self,
        stream_df: DataFrame,
        transform: Transform = lambda batch_df: batch_df,
        interval: str | None = None,
    ) -> DataFrame:
        """Call ``run_stream`` with this table as the only sink and return the table's contents."""
        run_stream(
            stream_df,
            self,
            lambda batch_df, batch_id: self.add(transform(batch_df), batch_id),
            interval,
        )
        return self.read()

    def _versions_to_fold(self, batch_count: int) -> int:
        """Return how many versions to compact: ``fan_in - 1`` for each size tier that fills up."""
        if batch_count == 0 or batch_count % self._fan_in:
            return 0
        return self._fan_in - 1 + self._versions_to_fold(batch_count // self._fan_in)


def run_stream(
    stream_df: DataFrame,
    table: MicroBatchTable,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> None:
    """Process all available data and return, or keep triggering at ``interval``, e.g. "1 minute".

    The checkpoint is stored inside the folder of ``table``, so it always stays with the data.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    write_batch = brief_staging()(write_batch)
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode("update")
        .trigger(**trigger)
    )
    with _use_state_store_defaults(stream_df.sparkSession):
        query = writer.start(checkpointLocation=f"{table.stored.path}/_stream")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.stored.exists():
        # No data has arrived yet. Write an empty batch with ID -1 to initialize the table schemas.
        write_batch(
            create_local_dataframe(
                stream_df.sparkSession, [], stream_df.schema.toDDL()
            ),
            -1,
        )


def load_or_compute(
    table: MicroBatchTable, name: str, compute: Callable[[], Any]
) -> Any:
    """Compute and persist a JSON value on a stream's first start, and load it on later starts."""
    folder = HadoopFolder(table.stored.spark, f"{table.stored.path}/_frozen")
    if f"{name}.json" not in folder.names():
        folder.create_text(f"{name}.json", json.dumps(compute()))
    return json.loads(folder.read_text(f"{name}.json"))


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults; a query copies the session config on start."""
    with _query_start_lock:
        unset_keys = [
            key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
