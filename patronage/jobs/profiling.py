"""Data profiling and exploratory analysis of the customer table."""

from pyspark.sql import DataFrame, SparkSession

from patronage.jobs.loading import load_customers
from patronage.operators import histograms
from patronage.operators.prepare import prepare_customer_summary
from patronage.operators.profile import (
    TAIL_PERCENTILES,
    channel_summary,
    describe_numeric_columns,
    profile_columns,
    value_counts,
)
from patronage.operators.ranking import head_and_tail, get_top_n_rows
from patronage.schema import CHANNEL, CUSTOMER_ID, INTERESTS, ONLINE_SPEND
from patronage.session import run_concurrently
from patronage.sources.stored import store, store_tables

TOP_CUSTOMERS = 10


def run_exploration(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load the files and write profile, distribution, channel and top customer reports."""
    customers = prepare_customer_summary(load_customers(spark, input_dir, output_dir))
    reports = {
        "percentiles": describe_numeric_columns(
            customers, percentiles=TAIL_PERCENTILES
        ),
        "value_counts": value_counts(customers, [CHANNEL, INTERESTS]),
        "channel_summary": channel_summary(customers),
        "spend_histogram": histograms.histogram(customers, ONLINE_SPEND),
        "spend_auto_histogram": histograms.auto_histogram(customers, ONLINE_SPEND),
        "spend_box": histograms.box_plot_summary(customers, ONLINE_SPEND),
        "top_by_spend": get_top_n_rows(
            customers, "total_value", CUSTOMER_ID, TOP_CUSTOMERS
        ),
        "top_by_orders": get_top_n_rows(
            customers, "total_order", CUSTOMER_ID, TOP_CUSTOMERS
        ),
    }
    store_tables(reports, output_dir)
    return profile_customers(customers, output_dir)


def profile_customers(
    customers: DataFrame, output_dir: str, preview_rows: int = 5
) -> DataFrame:
    """Write ``column_profile``, ``table_shape`` and ``head_and_tail``; return the column profile."""

    def write_profile_and_shape() -> DataFrame:
        profile = store(profile_columns(customers), output_dir, "column_profile")
        shape = profile.selectExpr(
            "max(row_count) AS row_count", "int(count(*)) AS column_count"
        )
        store(shape, output_dir, "table_shape")
        return profile

    def write_preview() -> None:
        store(
            head_and_tail(customers, CUSTOMER_ID, preview_rows),
            output_dir,
            "head_and_tail",
        )

    return run_concurrently(
        customers.sparkSession, write_profile_and_shape, write_preview
    )[0]
