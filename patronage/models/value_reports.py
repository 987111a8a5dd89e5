"""Reports on the lifetime value of the customer base."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.sql_text import literal
from patronage.models.forecasts import (
    PROFILE_COLUMNS,
    TIERS,
    Valuation,
    forecasts_if_alive,
)
from patronage.operators.audiences import campaign_members
from patronage.operators.quantiles import (
    compute_grouped_quantiles,
    percents_to_fractions,
)
from patronage.operators.ranking import with_position
from patronage.operators.segment_reports import UNSCORED_LABEL
from patronage.operators.shaping import build_summary_rows
from patronage.schema import CHANNEL, FIRST_ORDER_DATE

_IN_TOP_TIER = f"tier = {literal(TIERS[-1])}"


def tier_summary(tiered_df: DataFrame, labels: Sequence[str] = TIERS) -> DataFrame:
    """Return the customer count and mean, min and max CLV per tier, including empty tiers."""

    def build_tier_row(label: str) -> dict[str, str]:
        tier_filter = f"FILTER (WHERE tier = {literal(label)})"
        return {
            "tier": literal(label),
            "customers": f"count(*) {tier_filter}",
            "clv_mean": f"avg(clv) {tier_filter}",
            "clv_min": f"min(clv) {tier_filter}",
            "clv_max": f"max(clv) {tier_filter}",
        }

    return build_summary_rows(
        tiered_df, [build_tier_row(label) for label in reversed(labels)]
    )


def segment_tier_matrix(scorecard: DataFrame) -> DataFrame:
    """Aggregate customer count, historical spend and CLV by RFM segment and value tier."""
    return (
        scorecard.fillna({"segment": UNSCORED_LABEL, "tier": "none"})
        .groupBy("segment", "tier")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("coalesce(sum(monetary), 0) AS monetary_sum"),
            F.expr("sum(clv) AS clv_sum"),
            F.expr("avg(clv) AS clv_mean"),
        )
    )


def campaign_values(scorecard: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the audience size, expected orders and total CLV of each campaign."""
    totals = (
        campaign_members(scorecard, campaigns)
        .groupBy("campaign_id")
        .agg(
            F.expr("count(*) AS members"),
            F.expr("count(clv) AS valued_members"),
            F.expr(f"count_if({_IN_TOP_TIER}) AS tier_a_members"),
            F.expr("sum(exp_sales_3_month) AS exp_sales_3_month_sum"),
            F.expr("sum(clv) AS clv_sum"),
        )
    )
    campaign_names = campaigns.select("campaign_id", "campaign_name")
    return campaign_names.join(totals, "campaign_id", "left").fillna(
        0, totals.columns[1:]
    )


def value_scenarios(
    features: DataFrame,
    valuation: Valuation,
    horizon_months: Sequence[int],
    discount_percents: Sequence[int],
) -> DataFrame:
    """Summarize CLV for each combination of horizon and monthly discount rate in a single scan.

    CLV is a per-customer factor times a factor shared by all customers with the same order count
    and age. Only the shared factor depends on the scenario, so the other is pre-aggregated.
    """
    scenarios = {
        f"scenario_{index}": scenario
        for index, scenario in enumerate(product(horizon_months, discount_percents))
    }
    forecasts = {
        name: replace(
            valuation, months=months, discount_rate=percent / 100
        ).discounted_orders()
        for name, (months, percent) in scenarios.items()
    }
    customer_factor = (
        valuation.purchases.probability_alive() * valuation.spend.expected_order_value()
    )
    profiles = features.groupBy(*PROFILE_COLUMNS).agg(
        F.expr("count(*) AS customers"),
        F.sum(customer_factor).alias("own_sum"),
        F.max(customer_factor).alias("own_max"),
    )
    rows = [
        {
            "horizon_months": str(months),
            "discount_percent": str(percent),
            "customers": "coalesce(sum(customers), 0)",
            "clv_sum": f"sum(own_sum * {name})",
            "clv_mean": f"sum(own_sum * {name}) / sum(customers)",
            "clv_max": f"max(own_max * {name})",
        }
        for name, (months, percent) in scenarios.items()
    ]
    return build_summary_rows(forecasts_if_alive(profiles, forecasts), rows)


def value_by_cohort(tiered_df: DataFrame) -> DataFrame:
    """Aggregate CLV by the quarter and channel of the first order, with exact medians."""
    cohort_keys = ["cohort_quarter", CHANNEL]
    members = tiered_df.filter(f"{CHANNEL} IS NOT NULL").withColumn(
        "cohort_quarter", F.trunc(FIRST_ORDER_DATE, "quarter")
    )
    totals = members.groupBy(cohort_keys).agg(
        F.expr("count(*) AS customers"),
        F.expr("sum(clv) AS clv_sum"),
        F.expr("avg(clv) AS clv_mean"),
        F.expr(f"count_if({_IN_TOP_TIER}) / count(*) AS tier_a_share"),
    )
    medians = compute_grouped_quantiles(
        members, cohort_keys, ["clv"], percents_to_fractions(50)
    )
    return totals.join(medians, cohort_keys).selectExpr(
        *totals.columns[:-1], "clv_levels[0].quantile AS clv_median", "tier_a_share"
    )


def value_concentration(clv_df: DataFrame) -> DataFrame:
    """Return the cumulative share of total CLV held by the top 1%, 2%, etc. of customers."""
    ranked_df = with_position(
        clv_df.select("customer_id", "clv"), [F.desc("clv"), "customer_id"], "position"
    )
    top_percent = F.expr(
        f"int((100 * position - 1) div {ranked_df.count()}) + 1 AS top_percent"
    )
    buckets = ranked_df.groupBy(top_percent).agg(
        F.expr("count(*) AS customers"), F.expr("sum(clv) AS clv_sum")
    )
    # Unpartitioned windows are safe here: they run over at most 100 buckets, not all customers.
    running_totals = buckets.selectExpr(
        "*", "sum(clv_sum) OVER (ORDER BY top_percent) AS so_far"
    )
    return running_totals.selectExpr(
        *buckets.columns, "try_divide(so_far, max(so_far) OVER ()) AS cumulative_share"
    )
