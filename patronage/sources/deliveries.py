"""Readers that load delivered CSV files as lines of text.

A delivery has the columns ``file_name``, ``line_text`` and ``at_start``. A parallel text scan
provides no line numbers, so ``at_start`` flags the lines in each file's first split. The first
of those lines is the header.
"""

import logging
import re
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.sql_text import literal
from patronage.operators.shaping import create_local_dataframe
from patronage.schema import AMOUNT_COLUMNS
from patronage.sources.folders import HadoopFolder
from patronage.sources.tables import FILES_PER_BATCH, create_file_stream_reader

log = logging.getLogger(__name__)

# File names that Spark's readers ignore, and the subset that writers create as metadata.
_HIDDEN_FILE_PATTERN = re.compile(r"_[^=]*|\..*|.*\._COPYING_", re.DOTALL)
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc", re.DOTALL)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the lines of all files in a folder. Large files are split across tasks."""
    return _with_relative_path(
        spark.read.text(folder, recursiveFileLookup=True), folder
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the lines of files arriving in a folder. A file never spans micro-batches."""
    reader = create_file_stream_reader(spark, files_per_batch)
    return _with_relative_path(reader.text(folder, recursiveFileLookup=True), folder)


def skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of each file or folder that is skipped because of its name.

    Spark treats names with a leading ``_`` or ``.`` as hidden, and this is not configurable.
    """
    names = _list_hidden_files(spark, folder)
    if names:
        log.warning(
            "Skipped %d hidden names in %s, such as %s", len(names), folder, names[0]
        )
    return create_local_dataframe(
        spark, [{"file_name": name} for name in names], "file_name string"
    )


def read_archived_lines(archive_df: DataFrame) -> DataFrame:
    """Build a delivery from a table of ``file_name``, 1-based ``line_no`` and ``line_text``."""
    return archive_df.selectExpr("file_name", "line_text", "line_no = 1 AS at_start")


def read_csv(
    spark: SparkSession, path: str | list[str], multi_line: bool = False
) -> DataFrame:
    """Read well-formed CSV files of one schema, inferring numbers but leaving dates as strings.

    ``multi_line`` allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    unmatchable_format = "'no dates'"
    return spark.read.csv(
        path,
        header=True,
        escape='"',
        multiLine=multi_line,
        inferSchema=True,
        enforceSchema=False,
        dateFormat=unmatchable_format,
        timestampFormat=unmatchable_format,
    )


def read_summary_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read well-formed customer CSVs of one schema, one record per line, in one splittable scan.

    Count and amount columns are resolved by name and cast to double. All others remain strings.
    """
    raw_df = spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    return raw_df.withColumns(
        {name: F.col(name).try_cast("double") for name in AMOUNT_COLUMNS}
    )


def fingerprint(spark: SparkSession, folder: str) -> str:
    """Return a digest of file paths, sizes and modification times, without reading contents."""
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    digest_expr = "bit_xor(xxhash64(path, length, modificationTime))"
    hidden_checksum = zlib.crc32("\0".join(_list_hidden_files(spark, folder)).encode())
    return files_df.selectExpr(
        f"concat_ws('-', count(*), hex({digest_expr}), {hidden_checksum})"
    ).first()[0]


def _list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    entries = (
        (path, path.rpartition("/")[2])
        for path in HadoopFolder(spark, folder).descendants()
    )
    return [
        p
        for p, name in entries
        if _HIDDEN_FILE_PATTERN.fullmatch(name)
        and not _METADATA_FILE_PATTERN.fullmatch(name)
    ]


def _with_relative_path(text_df: DataFrame, folder: str) -> DataFrame:
    """Select the delivery columns, with ``file_name`` as the path relative to ``folder``."""
    root = HadoopFolder(text_df.sparkSession, folder).uri() + "/"
    path = "_metadata.file_path"
    relative_path = f"if(startswith({path}, {literal(root)}), substring({path}, {len(root) + 1}), {path})"
    decoded_path = f"url_decode(replace({relative_path}, '+', '%2B'))"
    return text_df.selectExpr(
        f"if(contains({path}, '%'), {decoded_path}, {relative_path}) AS file_name",
        "value AS line_text",
        "_metadata.file_block_start = 0 AS at_start",
    )
