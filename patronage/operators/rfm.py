"""Recency, frequency and monetary (RFM) metrics, their quintile scores and segment names.

Scoring first finds the few customers at the quintile boundaries, then compares every row against
them. The customer table is never sorted or shuffled, and all its columns are preserved.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.calendar import DateOrColumnName, days_between
from patronage.functions.sql_text import literal
from patronage.operators.lookups import join_lookup
from patronage.operators.prepare import prepare_customer_summary
from patronage.operators.quantiles import (
    Distribution,
    get_bin_edge_levels,
    bin_number_sql,
    compute_distributions,
    compute_grouped_quantiles,
)
from patronage.operators.shaping import filter_without_pushdown
from patronage.schema import CUSTOMER_ID, LAST_ORDER_DATE, MINOR_UNITS

NUM_QUINTILES = 5
METRIC_COLUMNS = ("recency", "frequency", "monetary")
SCORE_COLUMNS = ("recency_score", "frequency_score", "monetary_score")
RFM_COLUMNS = (*METRIC_COLUMNS, *SCORE_COLUMNS, "rf_score", "segment")

# The ten segments, as regex patterns over the recency digit followed by the frequency digit.
# Campaigns refer to them by these exact spellings.
SEGMENT_PATTERNS = {
    "[12][12]": "hibernating",
    "[12][34]": "at_Risk",
    "[12]5": "cant_loose",
    "3[12]": "about_to_sleep",
    "33": "need_attention",
    "[34][45]": "loyal_customers",
    "41": "promising",
    "51": "new_customers",
    "[45][23]": "potential_loyalists",
    "5[45]": "champions",
}

# The segments in the two lowest recency quintiles.
LAPSED_SEGMENTS = ("hibernating", "at_Risk", "cant_loose")


def segment_customers(
    customers: DataFrame, as_of: DateOrColumnName, tiebreak: str = CUSTOMER_ID
) -> DataFrame:
    """Add metrics, exact scores and the segment to a raw or prepared customer summary.

    Order counts have so many ties that quintile boundaries must split equal values. Ties are
    broken by the string column ``tiebreak``, in byte order.
    """
    metrics = with_metrics(customers, as_of)
    return Quintiles.of(metrics, tiebreak).checked().score(metrics)


def with_spend_tiebreak(customers: DataFrame) -> DataFrame:
    """Add ``spend_order``, a tie-break key that sorts by descending spend, then customer id."""
    spend_desc_sql = f"coalesce(hex({2**62}L - bigint(rint(total_value * {MINOR_UNITS}))), 'unknown')"
    return prepare_customer_summary(customers).selectExpr(
        "*", f"{spend_desc_sql} || {CUSTOMER_ID} AS spend_order"
    )


def with_metrics(customers: DataFrame, as_of: DateOrColumnName) -> DataFrame:
    """Add days since the last order, order count and total spend, without capping outliers."""
    return prepare_customer_summary(customers).withColumns(
        {
            "recency": days_between(LAST_ORDER_DATE, as_of),
            "frequency": F.expr("total_order"),
            "monetary": F.expr("total_value"),
        }
    )


@dataclass(frozen=True)
class Quintiles:
    """Quintile boundaries of the three RFM metrics for a customer base."""

    metrics: Mapping[str, Distribution]

    @classmethod
    def of(
        cls,
        metrics: DataFrame,
        tiebreak: str | None = CUSTOMER_ID,
        rank_error: float = 0.0,
    ) -> "Quintiles":
        """Compute the boundaries exactly, or in fewer scans within a ``rank_error`` fraction of rows."""
        tiebreaks = {"frequency": tiebreak} if tiebreak else {}
        return cls(
            compute_distributions(
                metrics,
                METRIC_COLUMNS,
                get_bin_edge_levels(NUM_QUINTILES),
                tiebreaks,
                rank_error,
            )
        )

    def checked(self) -> "Quintiles":
        """Raise ``QuantileEdgeError`` if there are too few rows or distinct values for five scores."""
        for distribution in self.metrics.values():
            if distribution.count < 2 or not distribution.tiebreak:
                distribution.require_distinct_edges(NUM_QUINTILES)
        return self

    def edges(self) -> dict[str, list[float | None]]:
        """Return each metric's six interpolated bin edges, from minimum to maximum."""
        return {
            metric: [
                distribution.quantile(level)
                for level in get_bin_edge_levels(NUM_QUINTILES)
            ]
            for metric, distribution in self.metrics.items()
        }

    def score(self, metrics: DataFrame) -> DataFrame:
        bins = {
            metric: distribution.bin_number(NUM_QUINTILES)
            for metric, distribution in self.metrics.items()
        }
        return _with_scores(metrics, bins)


def score_within_groups(metrics: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Score customers within their group. Groups with fewer than two values get null scores."""
    inner_levels = get_bin_edge_levels(NUM_QUINTILES)[1:-1]
    tiebreaks = {"frequency": CUSTOMER_ID}
    group_quantiles = compute_grouped_quantiles(
        metrics, groups, METRIC_COLUMNS, inner_levels, tiebreaks
    )

    def build_bin_column(metric: str) -> Column:
        level_exprs = [f"{metric}_levels[{i}]" for i in range(len(inner_levels))]
        cut_points = [(f"{level}.value", f"{level}.key") for level in level_exprs]
        bin_sql = bin_number_sql(metric, cut_points, tiebreaks.get(metric))
        return F.expr(f"CASE WHEN {level_exprs[0]}.count > 1 THEN {bin_sql} END")

    joined = join_lookup(metrics, group_quantiles, groups, "left")
    scored = _with_scores(
        joined, {metric: build_bin_column(metric) for metric in METRIC_COLUMNS}
    )
    return scored.drop(*(f"{metric}_levels" for metric in METRIC_COLUMNS))


def score_by_edges(
    metrics: DataFrame, edges: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    """Score new rows using bin edges from an earlier run. Equal order counts get the same score."""

    def build_bin_column(metric: str) -> Column:
        cut_points = [(literal(edge), literal(b"")) for edge in edges[metric][1:-1]]
        return F.expr(bin_number_sql(metric, cut_points, tiebreak=None))

    return _with_scores(
        metrics, {metric: build_bin_column(metric) for metric in METRIC_COLUMNS}
    )


def with_segments(
    scored: DataFrame, patterns: Mapping[str, str] = SEGMENT_PATTERNS
) -> DataFrame:
    """Add the two-digit ``rf_score`` and its ``segment``, defaulting to the code if no pattern matches."""
    digits = range(1, NUM_QUINTILES + 1)
    codes = [f"{recency}{frequency}" for recency in digits for frequency in digits]
    segment_names = [
        next(
            (name for pattern, name in patterns.items() if re.fullmatch(pattern, code)),
            code,
        )
        for code in codes
    ]

    def lookup_by_scores(values: Sequence[str]) -> Column:
        index_sql = f"(recency_score - 1) * {NUM_QUINTILES} + frequency_score - 1"
        return F.expr(f"get(array({', '.join(map(literal, values))}), {index_sql})")

    return scored.withColumns(
        {
            "rf_score": lookup_by_scores(codes),
            "segment": lookup_by_scores(segment_names),
        }
    )


def lapsed_customers(segmented: DataFrame) -> DataFrame:
    return filter_without_pushdown(
        segmented, f"segment IN ({', '.join(map(literal, LAPSED_SEGMENTS))})"
    )


def _with_scores(metrics: DataFrame, bins: Mapping[str, Column]) -> DataFrame:
    """Convert bins to scores, where 5 is always best, and assign segments."""
    scores = {
        "recency_score": NUM_QUINTILES + 1 - bins["recency"],
        "frequency_score": bins["frequency"],
        "monetary_score": bins["monetary"],
    }
    return with_segments(metrics.withColumns(scores))
