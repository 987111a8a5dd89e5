"""Load a directory of customer CSV files into a typed table."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.ingest import Intake, rejected_lines
from patronage.sources.deliveries import read_lines, skipped_files
from patronage.sources.stored import TableMetadata, store_tables

OUTPUTS = ("customers", "rejected_lines", "skipped_files")


def load_customers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    extra_columns: bool = False,
    notes: TableMetadata | None = None,
) -> DataFrame:
    """Write deduplicated ``customers`` and quarantine invalid lines in ``rejected_lines``.

    ``skipped_files`` lists files that were ignored because their names mark them as hidden. With
    ``extra_columns``, any additional columns are kept as strings in the ``extras`` map.
    """
    ingested = Intake.of(read_lines(spark, input_dir), extra_columns)
    results = (
        ingested.customers,
        rejected_lines(ingested.failed_lines),
        skipped_files(spark, input_dir),
    )
    return store_tables(dict(zip(OUTPUTS, results)), output_dir, notes)["customers"]
