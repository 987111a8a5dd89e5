"""Queries for RFM scoring, segmentation and segment reports."""

from pyspark.sql import DataFrame, SparkSession

from patronage.functions import text
from patronage.operators import segment_reports
from patronage.operators.clusters import with_clusters
from patronage.operators.orders import purchases
from patronage.operators.profile import value_counts as count_values
from patronage.operators.rfm import (
    METRIC_COLUMNS,
    RFM_COLUMNS,
    SCORE_COLUMNS,
    SEGMENT_PATTERNS,
    Quintiles,
    score_within_groups,
    with_metrics,
)
from patronage.operators.rules import label_by_rules, skipped_rules
from patronage.operators.shaping import filter_without_pushdown
from patronage.plans import inputs
from patronage.schema import CHANNEL, CUSTOMER_ID
from patronage.session import run_concurrently
from patronage.sources.scratch import new_scratch_path
from patronage.sources.stored import store
from patronage.sources.tables import read_table


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM metrics, exact quintile scores and segment."""
    return inputs.load_segmented_customers(spark, data_dir).select(
        CUSTOMER_ID, *RFM_COLUMNS
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and mean RFM metrics for each segment."""
    return segment_reports.compute_mean_metrics(
        inputs.load_segmented_customers(spark, data_dir)
    )


def rfm_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bin edges, observed value range and customer count for each metric and score."""
    metrics_df = _load_rfm_metrics(spark, data_dir)
    quintiles = Quintiles.of(metrics_df).checked()
    return segment_reports.score_bands(quintiles.score(metrics_df), quintiles.edges())


def rf_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each cell of the recency-frequency grid."""
    return segment_reports.count_rf_cells(
        inputs.load_segmented_customers(spark, data_dir)
    )


def best_and_worst_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with the highest (55) or lowest (11) RF score."""
    extremes_df = filter_without_pushdown(
        inputs.load_segmented_customers(spark, data_dir), "rf_score IN ('55', '11')"
    )
    return extremes_df.select(
        CUSTOMER_ID, "rf_score", *METRIC_COLUMNS, "monetary_score"
    )


def rule_table_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label customers under each marketing rule set and write out the skipped rules."""
    rules_df = read_table(spark, data_dir, "segment_rules")
    labelled_df, _ = run_concurrently(
        spark,
        lambda: label_by_rules(
            inputs.load_segmented_customers(spark, data_dir), rules_df
        ),
        lambda: store(
            skipped_rules(rules_df), new_scratch_path(spark, "rules"), "skipped_rules"
        ),
    )
    return labelled_df


def rfm_segments_within_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment customers within each order channel."""
    metrics_df = _load_rfm_metrics(spark, data_dir).filter(f"{CHANNEL} IS NOT NULL")
    return score_within_groups(metrics_df, [CHANNEL]).select(
        CUSTOMER_ID, CHANNEL, *RFM_COLUMNS
    )


def segment_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each channel's customers and spend by segment."""
    return segment_reports.compute_channel_mix(
        inputs.load_segmented_customers(spark, data_dir)
    )


def segment_interest_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's affinity for each product category."""
    return segment_reports.compute_interest_affinity(
        inputs.load_segmented_customers(spark, data_dir)
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segment transitions between the snapshot and the end of the change feed."""
    before_df, after_df = run_concurrently(
        spark,
        lambda: inputs.load_segmented_customers(spark, data_dir),
        lambda: inputs.load_segmented_after_updates(spark, data_dir),
    )
    return segment_reports.compute_migration(before_df, after_df)


def segment_followup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate actual sales by segment from the analysis date onward."""
    followup_sales_df = purchases(
        inputs.order_log(spark, data_dir), since=inputs.ANALYSIS_DATE
    )
    return segment_reports.compute_followup_sales(
        inputs.load_segmented_customers(spark, data_dir), followup_sales_df
    )


def rfm_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into ten behavioural clusters and write each cluster's size and mean metrics."""
    output_dir = new_scratch_path(spark, "clusters")
    customers_df = inputs.load_segmented_customers(spark, data_dir).select(
        CUSTOMER_ID, *METRIC_COLUMNS, "segment"
    )
    clustered_df = store(with_clusters(customers_df), output_dir, "clusters")
    store(
        segment_reports.compute_mean_metrics(clustered_df, by="cluster_id"),
        output_dir,
        "cluster_means",
    )
    return clustered_df


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's unscored RFM metrics: days since last order, order count and spend."""
    return _load_rfm_metrics(spark, data_dir).select(CUSTOMER_ID, *METRIC_COLUMNS)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary quintile scores."""
    return inputs.load_segmented_customers(spark, data_dir).select(
        CUSTOMER_ID, *SCORE_COLUMNS
    )


def rf_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's two-digit RF code: recency score, then frequency score."""
    return inputs.load_segmented_customers(spark, data_dir).select(
        CUSTOMER_ID, "rf_score"
    )


def regex_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map RF codes to segments by per-row regex matching, which suits externally supplied codes."""
    label = text.regex_label("rf_score", SEGMENT_PATTERNS)
    return rf_code(spark, data_dir).withColumn("segment", label)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per score and per RF code, ranked by descending count."""
    return count_values(
        inputs.load_segmented_customers(spark, data_dir), [*SCORE_COLUMNS, "rf_score"]
    )


def _load_rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_metrics(inputs.customers(spark, data_dir), inputs.ANALYSIS_DATE)
