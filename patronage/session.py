"""Spark session setup, library configuration and concurrent job execution."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs reuse many small plans; the default cache size of 100 would force repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@dataclass(frozen=True)
class SizeThreshold:
    """A size threshold configurable per session. It affects the query plan, never the result."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


BROADCAST_MAX_ROWS = SizeThreshold("spark.patronage.broadcast.maxRows", 1_000_000)
BROADCAST_MAX_BYTES = SizeThreshold(
    "spark.patronage.broadcast.maxBytes", 128 * 1024 * 1024
)
KEY_FILTER_WORDS = SizeThreshold("spark.patronage.keyFilter.words", 4_000_000)
QUANTILE_SORT_ROWS = SizeThreshold("spark.patronage.quantiles.sortRows", 100_000)


def get_session(
    app_name: str = "patronage",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults; resource sizing is left to the cluster."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces the small ones."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    Their Spark jobs share the cluster, so one step can use the cores that another leaves idle.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
