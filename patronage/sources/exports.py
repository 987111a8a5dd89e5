"""CSV exports published to a fixed folder for downstream systems.

``<output>/<name>`` contains only the current export. A new export is written to a staging folder
and moved into place once complete. The previous one is archived in ``<output>/_exports/<name>``
as an audit trail. Concurrent writers to the same export are not supported.
"""

import json
import logging
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronage.functions.sql_text import quoted
from patronage.sources.folders import HadoopFolder
from patronage.sources.stored import TableMetadata

log = logging.getLogger(__name__)

_MANIFEST_FILE = "_export.json"

# Standard CSV: header row, embedded quotes doubled, whitespace preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class Export:
    """A named CSV export in an output folder."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/{name}"
        self._archive = f"{folder.rstrip('/')}/_exports/{name}"
        self._folder = HadoopFolder(spark, self.path)

    def notes(self) -> TableMetadata:
        """Return the metadata recorded with the current export."""
        return self._label().get("notes", {})

    def read(self) -> DataFrame:
        """Read the current export. The DataFrame is valid until the export is replaced."""
        if not (manifest := self._label()):
            raise FileNotFoundError(f"No finished export at {self.path}")
        schema = StructType.fromJson(manifest["schema"])
        df = self.spark.read.load(self.path, "csv", schema, **_CSV_OPTIONS)
        return df.selectExpr(*map(quoted, schema.names))

    def replace(
        self,
        df: DataFrame,
        metadata: TableMetadata | None = None,
        partition_by: Sequence[str] = (),
    ) -> "Export":
        """Replace the export with ``df``. Fail if the folder is non-empty and has no manifest."""
        if self._folder.names() and not self._label():
            raise FileExistsError(
                f"{self.path} holds files that are not an earlier export"
            )
        export_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        staging_path = f"{self._archive}/draft-{export_id}"
        df.write.save(
            staging_path,
            "csv",
            "errorifexists",
            list(partition_by) or None,
            **_CSV_OPTIONS,
        )
        staging_folder = HadoopFolder(self.spark, staging_path)
        manifest = {"notes": metadata or {}, "schema": df.schema.jsonValue()}
        staging_folder.create_text(_MANIFEST_FILE, json.dumps(manifest))
        if self._folder.exists():
            self._folder.move_to(f"{self._archive}/until-{export_id}")
        staging_folder.move_to(self.path)
        log.info("Exported %s", self.path)
        return self

    def _label(self) -> dict:
        return (
            json.loads(self._folder.read_text(_MANIFEST_FILE))
            if _MANIFEST_FILE in self._folder.names()
            else {}
        )
