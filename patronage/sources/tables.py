"""Batch and streaming readers for the input tables, using their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from patronage.schema import AMOUNT_COLUMNS, SUMMARY_COLUMNS
from patronage.sources.folders import HadoopFolder, glob_literal

_SUMMARY_SCHEMA = ", ".join(
    f"{c} {'double' if c in AMOUNT_COLUMNS else 'string'}" for c in SUMMARY_COLUMNS
)

SCHEMAS = {
    "customer_summary": _SUMMARY_SCHEMA,
    "summary_csv_lines": "file_name string, line_no bigint, line_text string",
    "summary_updates": (
        "update_id bigint, change_type string, changed_at timestamp_ntz, "
        f"received_at timestamp_ntz, {_SUMMARY_SCHEMA}"
    ),
    "order_log": (
        "order_id bigint, master_id string, order_channel string, ordered_at timestamp_ntz, "
        "received_at timestamp_ntz, amount_minor bigint, categories array<string>"
    ),
    "campaigns": (
        "campaign_id bigint, campaign_name string, target_segments array<string>, "
        "interest_words array<string>"
    ),
    "segment_rules": "rule_id bigint, scheme string, code_pattern string, segment_label string",
}

FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return _select_declared_columns(
        spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet"), name
    )


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, for profiling and pass-through."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List the path, length and modification time of a table's files without opening them."""
    path = glob_literal(f"{data_dir}/{name}.parquet")
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "path", "length", "unix_micros(modificationTime) AS changed_at"
    )


def read_files(
    spark: SparkSession, data_dir: str, name: str, paths: Sequence[str]
) -> DataFrame:
    """Like ``read_table``, but read only the given ``paths`` from ``list_table_files``."""
    table_path = f"{data_dir}/{name}.parquet"
    reader = spark.read.schema(SCHEMAS[name])
    if HadoopFolder(spark, table_path).is_folder():
        reader = reader.option("basePath", table_path)
    return _select_declared_columns(reader.parquet(*map(glob_literal, paths)), name)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the existing and newly arriving files of a partitioned or unpartitioned table."""
    path = f"{data_dir}/{name}.parquet"
    if HadoopFolder(spark, path).is_folder():
        path = glob_literal(path)
    else:
        # The file source accepts a single file or a nonexistent path only as a glob pattern.
        path = f"{glob_literal(data_dir)}/{{{name}.parquet}}"
    return _select_declared_columns(
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(path),
        name,
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader that, unlike Spark's default, does not skip old files."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def _select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns, dropping any extras added by partition discovery."""
    return df.selectExpr(*(field.split()[0] for field in SCHEMAS[name].split(", ")))
