"""Build the RFM table and its reports from customer CSV files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.jobs.loading import load_customers
from patronage.operators.ingest import get_passthrough_columns
from patronage.operators.prepare import get_default_analysis_date
from patronage.operators.rfm import RFM_COLUMNS, Quintiles, with_metrics
from patronage.operators.segment_reports import (
    count_rf_cells,
    compute_mean_metrics,
    score_bands,
)
from patronage.schema import CUSTOMER_ID, INTERESTS
from patronage.sources.stored import TableMetadata, store, store_tables

OUTPUTS = ("rfm", "score_bands", "rf_cells", "segment_means")


def run_segmentation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: date | None = None,
    extra_columns: bool = False,
) -> DataFrame:
    """Load the files, segment the customers and return each segment's mean RFM metrics."""
    customers = load_customers(spark, input_dir, output_dir, extra_columns)
    as_of = as_of or get_default_analysis_date(customers)
    return publish_segments(customers, output_dir, as_of)


def publish_segments(
    customers: DataFrame,
    output_dir: str,
    as_of: date,
    notes: TableMetadata | None = None,
) -> DataFrame:
    """Write ``rfm`` and summaries by score, RF code and segment; return ``segment_means``."""
    metrics = with_metrics(customers, as_of)
    quintiles = Quintiles.of(metrics).checked()
    columns = (
        CUSTOMER_ID,
        *RFM_COLUMNS,
        INTERESTS,
        *get_passthrough_columns(customers),
    )
    rfm = store(quintiles.score(metrics).select(*columns), output_dir, "rfm", notes)
    reports = {
        "score_bands": score_bands(rfm, quintiles.edges()),
        "rf_cells": count_rf_cells(rfm),
        "segment_means": compute_mean_metrics(rfm),
    }
    return store_tables(reports, output_dir, notes)["segment_means"]
