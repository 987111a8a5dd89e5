"""Data profiling queries for the customer table."""

from pyspark.sql import DataFrame, SparkSession

from patronage.jobs.profiling import profile_customers
from patronage.operators import histograms, profile
from patronage.operators.prepare import (
    ANALYSIS_LAG_DAYS,
    prepare_customer_summary,
    with_parsed_dates,
)
from patronage.operators.quantiles import (
    compute_grouped_quantiles,
    percents_to_fractions,
)
from patronage.operators.rfm import with_metrics
from patronage.plans import inputs
from patronage.schema import (
    AMOUNT_COLUMNS,
    CHANNEL,
    CUSTOMER_ID,
    INTERESTS,
    LAST_ORDER_DATE,
    ONLINE_SPEND,
    ORDER_DATE_COLUMNS,
    TOTAL_COLUMNS,
)
from patronage.sources.scratch import new_scratch_path
from patronage.sources.tables import read_raw_table


def customer_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column types, nulls and statistics, and write the table's shape, head and tail."""
    return profile_customers(
        _read_raw_customer_summary(spark, data_dir), new_scratch_path(spark, "profile")
    )


def customer_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of each data quality assumption made by the segmentation and models."""
    return profile.build_quality_report(
        inputs.customers(spark, data_dir), inputs.ANALYSIS_DATE
    )


def customer_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table size, customer count, latest order date and derived analysis date."""
    return profile.build_customer_overview(_read_raw_customer_summary(spark, data_dir))


def numeric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order counts, spend, totals and recency with exact tail percentiles."""
    metrics = with_metrics(inputs.customers(spark, data_dir), inputs.ANALYSIS_DATE)
    return profile.describe_numeric_columns(
        metrics, [*AMOUNT_COLUMNS, *TOTAL_COLUMNS, "recency"], profile.TAIL_PERCENTILES
    )


def date_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the first and last order date columns."""
    return profile.describe_date_columns(
        inputs.customers(spark, data_dir), ORDER_DATE_COLUMNS
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per channel and per full interests string, most frequent first."""
    return profile.value_counts(inputs.customers(spark, data_dir), [CHANNEL, INTERESTS])


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers, orders and spend by order channel."""
    return profile.channel_summary(inputs.customers(spark, data_dir))


def online_spend_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of online spend with ten equal-width bins."""
    return histograms.histogram(inputs.customers(spark, data_dir), ONLINE_SPEND)


def online_spend_auto_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of online spend with an automatically chosen number of bins."""
    return histograms.auto_histogram(inputs.customers(spark, data_dir), ONLINE_SPEND)


def online_spend_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for online spend."""
    return histograms.box_plot_summary(inputs.customers(spark, data_dir), ONLINE_SPEND)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts."""
    return profile.table_shape(_read_raw_customer_summary(spark, data_dir))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's position, data type and non-null count."""
    info = profile.get_column_info(_read_raw_customer_summary(spark, data_dir))
    return info.select("column_name", "column_position", "data_type", "non_null_count")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column."""
    return profile.get_column_info(_read_raw_customer_summary(spark, data_dir)).select(
        "column_name", "null_count"
    )


def null_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each column contains nulls."""
    return profile.get_column_info(_read_raw_customer_summary(spark, data_dir)).select(
        "column_name", "has_nulls"
    )


def has_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the table contains any nulls."""
    return null_flags(spark, data_dir).selectExpr("bool_or(has_nulls) AS has_nulls")


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, range and quartiles per numeric column, including totals."""
    return profile.describe_numeric_columns(
        prepare_customer_summary(inputs.customers(spark, data_dir))
    )


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 1st, 50th and 99th percentiles of total spend per channel."""
    percentiles = (1, 50, 99)
    prepared = prepare_customer_summary(inputs.customers(spark, data_dir))
    return compute_grouped_quantiles(
        prepared, [CHANNEL], ["total_value"], percents_to_fractions(*percentiles)
    ).selectExpr(
        CHANNEL,
        *(
            f"total_value_levels[{i}].quantile AS p{p:02d}"
            for i, p in enumerate(percentiles)
        ),
    )


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct customer IDs."""
    return inputs.customers(spark, data_dir).selectExpr(
        f"count(DISTINCT {CUSTOMER_ID}) AS customers"
    )


def latest_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest order date, ignoring unparseable values."""
    parsed = with_parsed_dates(inputs.customers(spark, data_dir))
    return parsed.selectExpr(f"max({LAST_ORDER_DATE}) AS latest_order_date")


def analysis_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default analysis date: ``ANALYSIS_LAG_DAYS`` after the latest order."""
    latest = latest_order_date(spark, data_dir)
    return latest.selectExpr(
        f"date_add(latest_order_date, {ANALYSIS_LAG_DAYS}) AS analysis_date"
    )


def _read_raw_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "customer_summary")
