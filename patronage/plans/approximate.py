"""Approximate queries that accept a known error in exchange for fewer scans or smaller shuffles."""

from pyspark.sql import DataFrame, SparkSession

from patronage.models.forecasts import with_tiers
from patronage.operators import sketches
from patronage.operators.prepare import prepare_customer_summary
from patronage.operators.profile import TAIL_PERCENTILES
from patronage.operators.rfm import RFM_COLUMNS, Quintiles, with_metrics
from patronage.plans import inputs
from patronage.schema import AMOUNT_COLUMNS, CUSTOMER_ID, TOTAL_COLUMNS

# Maximum rank error of a bin boundary, as a fraction of all customers.
BOUNDARY_ERROR = 0.005


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail percentiles of order counts and spend in one scan, within 0.05% rank error."""
    prepared = prepare_customer_summary(inputs.customers(spark, data_dir))
    return sketches.approx_percentiles(
        prepared, [*AMOUNT_COLUMNS, *TOTAL_COLUMNS], TAIL_PERCENTILES
    )


def approx_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign approximate RFM segments. Customers near a quintile boundary may fall on either side."""
    metrics = with_metrics(inputs.customers(spark, data_dir), inputs.ANALYSIS_DATE)
    quintiles = Quintiles.of(metrics, rank_error=BOUNDARY_ERROR)
    return quintiles.score(metrics).select(CUSTOMER_ID, *RFM_COLUMNS)


def approx_clv_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign approximate CLV tiers. Customers near a quartile boundary may fall on either side."""
    clv_df = inputs.DEFAULT_VALUATION.with_value(
        inputs.load_materialized_features(spark, data_dir)
    )
    return with_tiers(clv_df, rank_error=BOUNDARY_ERROR).select(
        "customer_id", "clv", "tier"
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's distinct buyers per month and over the trailing twelve months."""
    return sketches.estimate_distinct_buyers(inputs.order_log(spark, data_dir))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with at least 0.1% of all sales, such as shared cards and resellers."""
    return sketches.find_heavy_hitter_accounts(inputs.order_log(spark, data_dir))
