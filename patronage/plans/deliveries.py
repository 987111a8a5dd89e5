"""Reports on delivered CSV files, built from the archive table of their raw lines."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.ingest import (
    Intake,
    infer_column_types,
    count_outcomes_by_file,
)
from patronage.sources.deliveries import read_archived_lines
from patronage.sources.tables import read_table


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's accepted lines and its rejected lines by reason."""
    return count_outcomes_by_file(
        Intake.of(_read_delivery_lines(spark, data_dir)).lines
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to detect schema drift and text in numeric columns."""
    return infer_column_types(_read_delivery_lines(spark, data_dir))


def _read_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archived_lines(read_table(spark, data_dir, "summary_csv_lines"))
