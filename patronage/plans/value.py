"""Forecast and customer lifetime value (CLV) queries using the default model parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.jobs.lifetime_value import TOP_CUSTOMERS, publish_features
from patronage.models import value_reports
from patronage.models.forecasts import HORIZON_WEEKS, with_tiers
from patronage.models.scorecard import scorecard, with_segments_and_features
from patronage.operators.features import (
    FEATURES,
    filter_eligible_customers,
    build_model_features,
)
from patronage.operators.orders import purchases
from patronage.operators.ranking import get_top_n_rows, with_position
from patronage.operators.rfm import lapsed_customers
from patronage.operators.segment_reports import (
    compute_followup_sales,
    compute_migration,
)
from patronage.plans import inputs
from patronage.plans.inputs import ANALYSIS_DATE, DEFAULT_VALUATION
from patronage.schema import CHANNEL, CUSTOMER_ID, FIRST_ORDER_DATE, INTERESTS
from patronage.session import run_concurrently
from patronage.sources.scratch import materialize, new_scratch_path
from patronage.sources.stored import store

SCENARIO_MONTHS = (1, 3, 6, 12, 24)
SCENARIO_DISCOUNT_PERCENTS = (0, 1, 2)


def clv_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency and tenure in weeks, frequency and mean order value; quarantine ineligible buyers."""
    customers_df = inputs.customers(spark, data_dir)
    return publish_features(
        customers_df, new_scratch_path(spark, "features"), ANALYSIS_DATE
    )


def expected_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each repeat buyer's order count over the next 1, 4, 12 and 24 weeks."""
    forecast_df = DEFAULT_VALUATION.with_orders(
        inputs.features(spark, data_dir), list(HORIZON_WEEKS)
    )
    return forecast_df.select("customer_id", *HORIZON_WEEKS)


def expected_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat buyer's expected and observed mean order value."""
    order_value_df = DEFAULT_VALUATION.with_order_value(
        inputs.features(spark, data_dir)
    )
    return order_value_df.select(
        "customer_id", "frequency", "monetary_cltv_avg", "exp_average_value"
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat buyer's discounted six-month CLV and tier (A to D)."""
    return _load_tiered_customers(spark, data_dir).select(
        "customer_id", "exp_average_value", "clv", "tier"
    )


def clv_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and CLV range for each tier."""
    return value_reports.tier_summary(_load_tiered_customers(spark, data_dir))


def top_customers_by_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty customers by CLV."""
    tiered_df = _load_tiered_customers(spark, data_dir).select(
        "customer_id", *FEATURES, "clv", "tier"
    )
    return get_top_n_rows(tiered_df, "clv", "customer_id", TOP_CUSTOMERS)


def forecast_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank repeat buyers by expected orders at each of three horizons and by expected order value."""
    horizons = ["exp_sales_1_week", "exp_sales_1_month", "exp_sales_6_month"]
    order_forecasts_df = DEFAULT_VALUATION.with_orders(
        inputs.load_materialized_features(spark, data_dir), horizons
    )
    measures = [*horizons, "exp_average_value"]
    # Encode measures as integer indexes for the sort, then map them back to names.
    unpivoted_df = DEFAULT_VALUATION.with_order_value(order_forecasts_df).select(
        "customer_id", F.posexplode(F.array(*measures)).alias("measure", "forecast")
    )
    ranked_df = with_position(
        unpivoted_df.select("measure", "customer_id", "forecast"),
        [F.desc("forecast"), "customer_id"],
        "forecast_position",
        groups=["measure"],
    )
    return ranked_df.withColumn("measure", F.lit(measures)[F.col("measure")])


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of each customer's segment, order forecast, CLV and tier."""
    scorecard_df = _load_scorecard(spark, data_dir, CHANNEL).drop("exp_sales_3_month")
    return store(scorecard_df, new_scratch_path(spark, "scorecard"), "scorecard")


def segment_tier_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer count, spend and CLV by segment and tier."""
    return value_reports.segment_tier_matrix(_load_scorecard(spark, data_dir))


def campaign_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's audience size, expected orders and expected value."""
    campaigns_df = inputs.campaigns(spark, data_dir)
    return value_reports.campaign_values(
        _load_scorecard(spark, data_dir, INTERESTS), campaigns_df
    )


def probability_alive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat buyer's segment and probability of still being active."""
    features_df = with_segments_and_features(
        inputs.customers(spark, data_dir), ANALYSIS_DATE
    )
    p_alive = DEFAULT_VALUATION.purchases.probability_alive().alias("p_alive")
    return filter_eligible_customers(features_df).select(
        "customer_id", "segment", p_alive
    )


def win_back_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank lapsed repeat buyers by the incremental six-month value of reactivating them."""
    features_df = with_segments_and_features(
        inputs.customers(spark, data_dir), ANALYSIS_DATE
    )
    lapsed_df = lapsed_customers(filter_eligible_customers(features_df)).select(
        "customer_id", "segment", *FEATURES
    )
    at_risk_df = DEFAULT_VALUATION.with_value_at_risk(materialize(lapsed_df)).drop(
        *FEATURES
    )
    return with_position(
        at_risk_df, [F.desc("value_at_risk"), "customer_id"], "priority"
    )


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tier transitions from the snapshot to the end of the change feed; "absent" means no CLV."""

    def compute_updated_tiers() -> DataFrame:
        features_df = build_model_features(
            inputs.updated_customers(spark, data_dir), inputs.POST_UPDATES_DATE
        )
        materialized_df = materialize(features_df.select(CUSTOMER_ID, *FEATURES))
        return with_tiers(DEFAULT_VALUATION.with_value(materialized_df))

    before_df, after_df = run_concurrently(
        spark,
        lambda: _load_tiered_customers(spark, data_dir, CUSTOMER_ID),
        compute_updated_tiers,
    )
    return compute_migration(before_df, after_df, "tier")


def tier_followup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate actual sales by tier from the analysis date onward; buyers with no tier are "absent"."""
    followup_sales_df = purchases(
        inputs.order_log(spark, data_dir), since=ANALYSIS_DATE
    )
    return compute_followup_sales(
        _load_tiered_customers(spark, data_dir, CUSTOMER_ID), followup_sales_df, "tier"
    )


def clv_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer base's total CLV for five horizons and three discount rates."""
    return value_reports.value_scenarios(
        inputs.features(spark, data_dir),
        DEFAULT_VALUATION,
        SCENARIO_MONTHS,
        SCENARIO_DISCOUNT_PERCENTS,
    )


def clv_by_acquisition_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate CLV by acquisition quarter and channel."""
    return value_reports.value_by_cohort(
        _load_tiered_customers(spark, data_dir, FIRST_ORDER_DATE, CHANNEL)
    )


def clv_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of total CLV held by the top 1% of customers, the top 2% and so on."""
    clv_df = DEFAULT_VALUATION.with_value(
        inputs.load_materialized_features(spark, data_dir)
    )
    return value_reports.value_concentration(clv_df)


def join_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the feature table to a separate CLV table on customer ID."""
    features_df = inputs.load_materialized_features(spark, data_dir)
    clv_df = DEFAULT_VALUATION.with_value(features_df).select("customer_id", "clv")
    return features_df.join(clv_df, "customer_id", "left")


def _load_tiered_customers(
    spark: SparkSession, data_dir: str, *other_columns: str
) -> DataFrame:
    features_df = inputs.load_materialized_features(spark, data_dir, *other_columns)
    return with_tiers(DEFAULT_VALUATION.with_value(features_df))


def _load_scorecard(
    spark: SparkSession, data_dir: str, *other_columns: str
) -> DataFrame:
    customers_df = inputs.customers(spark, data_dir)
    return scorecard(customers_df, ANALYSIS_DATE, DEFAULT_VALUATION, other_columns)
