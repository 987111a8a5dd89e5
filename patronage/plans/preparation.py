"""Queries that prepare the customer table: column selection, dates, totals and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions import calendar
from patronage.operators.outliers import Fences
from patronage.operators.prepare import (
    prepare_customer_summary,
    unreadable_dates,
    with_parsed_dates,
    with_totals,
)
from patronage.plans import inputs
from patronage.schema import (
    AMOUNT_COLUMNS,
    CUSTOMER_ID,
    FIRST_ORDER_DATE,
    LAST_ORDER_DATE,
    OFFLINE_SPEND,
    ONLINE_SPEND,
    ORDER_DATE_COLUMNS,
    TOTAL_COLUMNS,
)
from patronage.sources.scratch import new_scratch_path
from patronage.sources.stored import store
from patronage.sources.tables import read_raw_table


def prepare_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full table with parsed dates and totals, and write counts of unparseable dates."""
    customers = read_raw_table(spark, data_dir, "customer_summary")
    store(
        unreadable_dates(customers),
        new_scratch_path(spark, "preparation"),
        "unreadable_dates",
    )
    return prepare_customer_summary(customers)


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lower and upper outlier fences for order counts and spend."""
    report = Fences.of(inputs.customers(spark, data_dir)).report(spark)
    return report.withColumnsRenamed({"low_percentile": "p01", "up_percentile": "p99"})


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap outliers in order counts and spend at the rounded fences, then compute totals."""
    customers = inputs.customers(spark, data_dir)
    capped = with_totals(Fences.of(customers).cap(customers))
    return capped.select(CUSTOMER_ID, *AMOUNT_COLUMNS, *TOTAL_COLUMNS, "was_capped")


def cap_effect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare statistics for each order count and spend column before and after capping."""
    customers = inputs.customers(spark, data_dir)
    return Fences.of(customers).effect_on(customers)


def conditional_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap only online spend, leaving values within its fences unchanged."""
    customers = inputs.customers(spark, data_dir).select(CUSTOMER_ID, ONLINE_SPEND)
    return Fences.of(customers, [ONLINE_SPEND]).cap(customers)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five columns used to compute customer lifetime value."""
    return _load_prepared_customers(spark, data_dir).select(
        CUSTOMER_ID, *ORDER_DATE_COLUMNS, *TOTAL_COLUMNS
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the lifetime value input columns to the names the models use."""
    column_mapping = {CUSTOMER_ID: "customer_id", "total_order": "frequency"}
    return select_columns(spark, data_dir).withColumnsRenamed(column_mapping)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the free-text ``service_note`` column from the prepared table."""
    return prepare_customer_summary(
        read_raw_table(spark, data_dir, "customer_summary")
    ).drop("service_note")


def omnichannel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total orders and spend across online and offline purchases."""
    return _load_prepared_customers(spark, data_dir).select(CUSTOMER_ID, *TOTAL_COLUMNS)


def parse_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every date column and return them with the customer ID."""
    parsed = with_parsed_dates(read_raw_table(spark, data_dir, "customer_summary"))
    return parsed.select(
        CUSTOMER_ID, *(column for column in parsed.columns if "date" in column)
    )


def filter_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with more than one order."""
    return omnichannel_totals(spark, data_dir).filter("total_order > 1")


def days_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days from each customer's first order to their last and to the analysis date."""
    return _load_prepared_customers(spark, data_dir).select(
        CUSTOMER_ID,
        calendar.days_between(FIRST_ORDER_DATE, LAST_ORDER_DATE).alias("active_days"),
        calendar.days_between(FIRST_ORDER_DATE, inputs.ANALYSIS_DATE).alias("age_days"),
    )


def days_to_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same durations as ``days_between`` in fractional weeks."""
    return _load_prepared_customers(spark, data_dir).select(
        CUSTOMER_ID,
        calendar.weeks_between(FIRST_ORDER_DATE, LAST_ORDER_DATE).alias("active_weeks"),
        calendar.weeks_between(FIRST_ORDER_DATE, inputs.ANALYSIS_DATE).alias(
            "age_weeks"
        ),
    )


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uncapped spend per order; null for customers with no orders."""
    avg_order_value = F.try_divide("total_value", "total_order").alias(
        "average_order_value"
    )
    return _load_prepared_customers(spark, data_dir).select(
        CUSTOMER_ID, avg_order_value
    )


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round spend to whole currency units with the half-even rounding used for outlier caps."""
    rounded_columns = [
        F.bround(column).alias(column) for column in (OFFLINE_SPEND, ONLINE_SPEND)
    ]
    return _load_prepared_customers(spark, data_dir).select(
        CUSTOMER_ID, *rounded_columns
    )


def _load_prepared_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_customer_summary(inputs.customers(spark, data_dir))
