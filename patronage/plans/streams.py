"""Queries that run the streaming jobs over all currently available data."""

from pyspark.sql import DataFrame, SparkSession

from patronage.plans import inputs
from patronage.sources.scratch import new_scratch_path
from patronage.sources.tables import stream_table
from patronage.streaming import orders, updates


def stream_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streamed upserts and deletes to the customer table, handling late and duplicate events."""
    return updates.keep_customers_current(
        inputs.customers(spark, data_dir),
        stream_table(spark, data_dir, "summary_updates"),
        new_scratch_path(spark, "stream"),
    )


def stream_segment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a segment to each updated customer using the snapshot's quintile edges."""
    return updates.score_segments(
        inputs.customers(spark, data_dir),
        stream_table(spark, data_dir, "summary_updates"),
        new_scratch_path(spark, "stream"),
        inputs.ANALYSIS_DATE,
    )


def stream_clv_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast orders and lifetime value for each updated customer."""
    return updates.score_value(
        inputs.customers(spark, data_dir),
        stream_table(spark, data_dir, "summary_updates"),
        new_scratch_path(spark, "stream"),
        inputs.DEFAULT_VALUATION,
    )


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's order count, spend, and first and last order timestamps."""
    return orders.maintain_customer_totals(
        stream_table(spark, data_dir, "order_log"), new_scratch_path(spark, "stream")
    )


def stream_daily_channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sale count and revenue by day and channel."""
    return orders.maintain_daily_channel_sales(
        stream_table(spark, data_dir, "order_log"), new_scratch_path(spark, "stream")
    )


def stream_reactivated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lapsed customers who purchased again, so win-back offers can be stopped."""
    return orders.maintain_reactivations(
        inputs.customers(spark, data_dir),
        stream_table(spark, data_dir, "order_log"),
        new_scratch_path(spark, "stream"),
        inputs.ANALYSIS_DATE,
    )


def stream_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's purchases, flagging sessions closed by 90 days of inactivity."""
    return orders.maintain_activity_sessions(
        stream_table(spark, data_dir, "order_log"), new_scratch_path(spark, "stream")
    )
