"""Queries that build, update and reconcile the customer table from the order log and change feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.jobs.history import backfill_segments, month_starts
from patronage.jobs.merges import merge_order_files, merge_updates
from patronage.operators.cohorts import cohort_retention
from patronage.operators.orders import reconcile_customer_totals, build_customer_summary
from patronage.operators.segment_reports import compute_monthly_segment_trends
from patronage.plans import inputs
from patronage.schema import CHANNEL, INTERESTS
from patronage.sources.scratch import new_scratch_path
from patronage.sources.stored import store

HISTORY_MONTHS = month_starts(date(2019, 7, 1), inputs.POST_ORDERS_DATE)


def order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order log into a customer summary table and write it out."""
    summary_df = build_customer_summary(inputs.order_log(spark, data_dir))
    return store(summary_df, new_scratch_path(spark, "rollup"), "customer_summary")


def merge_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge orders placed since the snapshot into the stored customer totals."""
    merged_df = merge_order_files(
        inputs.customers(spark, data_dir),
        data_dir,
        new_scratch_path(spark, "order-merge"),
        since=inputs.SNAPSHOT_END,
    )
    return merged_df.drop(CHANNEL, INTERESTS)


def merge_summary_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed's upserts and deletes to the stored customer table."""
    return merge_updates(
        inputs.customers(spark, data_dir),
        inputs.load_summary_updates(spark, data_dir),
        new_scratch_path(spark, "update-merge"),
    )


def summary_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose stored totals do not match the order log."""
    return reconcile_customer_totals(
        inputs.customers(spark, data_dir),
        inputs.order_log(spark, data_dir),
        inputs.LOG_START,
        inputs.SNAPSHOT_END,
    )


def monthly_segment_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the segment history table from the order log and return monthly trends per segment."""
    orders_df = inputs.order_log(spark, data_dir)
    return compute_monthly_segment_trends(
        backfill_segments(
            orders_df, new_scratch_path(spark, "backfill"), HISTORY_MONTHS
        )
    )


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and actual revenue for each monthly acquisition cohort."""
    return cohort_retention(
        inputs.customers(spark, data_dir), inputs.order_log(spark, data_dir)
    )
