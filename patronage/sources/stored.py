"""Versioned output tables with atomic overwrite and append.

Each write goes to a new version folder and becomes visible only once its commit file exists::

    rfm/v00000001/part-*.parquet
    rfm/v00000002/part-*.parquet      an interrupted write: uncommitted, never read
    rfm/_commits/v00000001.json       the latest commit lists the table's active versions

A failed job therefore leaves the previous data readable, and a table can be overwritten by a query
that reads from it. This module never deletes data; ``unused_folders`` lists what a retention
policy may remove. Concurrent writers to the same table are not supported.
"""

import json
import logging
import re
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronage.functions.sql_text import quoted
from patronage.session import run_concurrently
from patronage.sources.folders import HadoopFolder

log = logging.getLogger(__name__)

# JSON metadata committed atomically with the data, such as the writer's progress.
TableMetadata = dict[str, Any]

_VERSION_PATTERN = re.compile(r"v[0-9]{8}")


class StoredTable:
    """A named, versioned Parquet table in an output folder."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/{name}"
        self._folder = HadoopFolder(spark, self.path)
        self._commits = HadoopFolder(spark, f"{self.path}/_commits")

    def exists(self) -> bool:
        return bool(self.versions())

    def versions(self) -> list[str]:
        """Return the table's active versions, oldest first."""
        return self._commit().get("versions", [])

    def folders(self) -> list[str]:
        """Return the paths of the active versions, for use by external readers."""
        return [f"{self.path}/{version}" for version in self.versions()]

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded versions and of failed writes before the latest commit."""
        active_versions = self.versions()
        older_versions = [
            name
            for name in _list_versions(self._folder)
            if active_versions and name < active_versions[-1]
        ]
        return [
            f"{self.path}/{version}"
            for version in older_versions
            if version not in active_versions
        ]

    def notes(self, version: str | None = None) -> TableMetadata:
        """Return the metadata committed with ``version``, which defaults to the latest."""
        return self._commit(version).get("notes", {})

    def read(self, versions: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot or the given versions. Later writes do not affect the result."""
        versions = versions or self.versions()
        if not versions:
            raise FileNotFoundError(f"No finished table at {self.path}")
        schema = StructType.fromJson(self._commit(versions[-1])["schema"])
        paths = [f"{self.path}/{version}" for version in versions]
        # Without this option, partition discovery rejects partitions under multiple root paths.
        df = self.spark.read.load(
            paths, "parquet", schema, ignoreInvalidPartitionPaths=True
        )
        return df.selectExpr(*map(quoted, schema.names))

    def replace(
        self,
        rows: DataFrame,
        notes: TableMetadata | None = None,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Overwrite the table with ``rows`` and return the new version."""
        return self.write(rows, [], notes, partition_by)

    def append(
        self,
        rows: DataFrame,
        notes: TableMetadata | None = None,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Append ``rows`` to the table and return the new version."""
        return self.write(rows, self.versions(), notes, partition_by)

    def write(
        self,
        rows: DataFrame,
        retained_versions: Sequence[str],
        notes: TableMetadata | None = None,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Commit ``rows`` as a new version on top of ``retained_versions`` and return it."""
        latest_version = max(_list_versions(self._folder), default="v0")
        version = f"v{int(latest_version[1:]) + 1:08d}"
        rows.write.parquet(
            f"{self.path}/{version}", "errorifexists", list(partition_by) or None
        )
        commit = {
            "versions": [*retained_versions, version],
            "notes": notes or {},
            "schema": rows.schema.jsonValue(),
        }
        self._commits.create_text(f"{version}.json", json.dumps(commit))
        log.info("Wrote %s/%s", self.path, version)
        return version

    def _commit(self, version: str | None = None) -> dict[str, Any]:
        version = version or max(_list_versions(self._commits), default=None)
        return json.loads(self._commits.read_text(f"{version}.json")) if version else {}


def store(
    rows: DataFrame, folder: str, name: str, notes: TableMetadata | None = None
) -> DataFrame:
    """Overwrite the Parquet table ``name`` with ``rows`` and read the new version back."""
    table = StoredTable(rows.sparkSession, folder, name)
    return table.read([table.replace(rows, notes)])


def store_tables(
    tables: Mapping[str, DataFrame], folder: str, notes: TableMetadata | None = None
) -> dict[str, DataFrame]:
    """Write several independent tables concurrently using ``store``."""
    spark = next(iter(tables.values())).sparkSession
    writes = [partial(store, df, folder, name, notes) for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(spark, *writes)))


def _list_versions(folder: HadoopFolder) -> list[str]:
    names = (name.removesuffix(".json") for name in folder.names())
    return [name for name in names if _VERSION_PATTERN.fullmatch(name)]
