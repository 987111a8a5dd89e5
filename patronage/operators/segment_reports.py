"""Reports on segmented customers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.sql_text import literal
from patronage.functions.text import parse_name_list
from patronage.operators.lookups import join_lookup
from patronage.operators.rfm import METRIC_COLUMNS, NUM_QUINTILES
from patronage.operators.shaping import inline_sql, share, filter_without_pushdown
from patronage.schema import (
    CHANNEL,
    CUSTOMER_ID,
    EXTRAS,
    INTERESTS,
    OFFLINE_SPEND,
    ONLINE_SPEND,
)

# Placeholder segment labels for customers without scores and customers missing from a table.
UNSCORED_LABEL = "unscored"
ABSENT_LABEL = "absent"


def compute_mean_metrics(customers: DataFrame, by: str = "segment") -> DataFrame:
    """Compute the customer count and mean recency, frequency and spend of each non-null group."""
    return (
        filter_without_pushdown(customers, f"{by} IS NOT NULL")
        .groupBy(by)
        .agg(F.expr("count(*) AS customers"), *_build_mean_aggregates())
    )


def score_bands(
    scored: DataFrame, edges: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    """Return the customer count, value range and bin edges per metric and score (always 15 rows)."""
    row_exprs = [
        {"metric": literal(m), "score": f"{m}_score", "value": f"double({m})"}
        for m in METRIC_COLUMNS
    ]
    unpivoted = scored.selectExpr(inline_sql(row_exprs))
    score_stats = unpivoted.groupBy("metric", "score").agg(
        F.expr("count(*) AS customers"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    )
    bands = [
        {
            "metric": literal(metric),
            "score": str(NUM_QUINTILES - index if metric == "recency" else index + 1),
            "lower_edge": f"double({literal(edges[metric][index])})",
            "upper_edge": f"double({literal(edges[metric][index + 1])})",
        }
        for metric in METRIC_COLUMNS
        for index in range(NUM_QUINTILES)
    ]
    return (
        scored.sparkSession.sql(f"SELECT {inline_sql(bands)}")
        .join(score_stats, ["metric", "score"], "left")
        .fillna({"customers": 0})
        .select(*score_stats.columns, "lower_edge", "upper_edge")
    )


def count_rf_cells(scored: DataFrame) -> DataFrame:
    """Count customers per cell of the 5x5 recency-frequency grid."""
    return (
        filter_without_pushdown(scored, "rf_score IS NOT NULL")
        .groupBy("rf_score", "segment")
        .agg(F.expr("count(*) AS customers"))
        .withColumn("customer_share", share("customers"))
    )


def compute_channel_mix(segmented: DataFrame) -> DataFrame:
    """Break down each channel's customers and their online and offline spend by segment."""
    channel_totals = (
        filter_without_pushdown(
            segmented.filter(f"{CHANNEL} IS NOT NULL"), "segment IS NOT NULL"
        )
        .groupBy(CHANNEL, "segment")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr(f"coalesce(sum({ONLINE_SPEND}), 0) AS online_spend"),
            F.expr(f"coalesce(sum({OFFLINE_SPEND}), 0) AS offline_spend"),
        )
    )
    channel_share = share("customers", CHANNEL).alias("channel_share")
    return channel_totals.select(
        CHANNEL, "segment", "customers", channel_share, "online_spend", "offline_spend"
    )


def compute_interest_affinity(segmented: DataFrame) -> DataFrame:
    """Compute the share of each segment interested in a category, and its lift over the overall share."""
    members = filter_without_pushdown(segmented, "segment IS NOT NULL")
    segment_sizes = members.groupBy("segment").agg(F.expr("count(*) AS members"))
    segment_sizes = segment_sizes.selectExpr("*", "sum(members) OVER () AS population")
    interest_counts = (
        members.select(
            "segment", F.explode(parse_name_list(INTERESTS)).alias("category")
        )
        .groupBy("segment", "category")
        .agg(F.expr("count(*) AS customers"))
    )
    overall_share = "sum(customers) OVER (PARTITION BY category) / population"
    return join_lookup(interest_counts, segment_sizes, ["segment"], "left").selectExpr(
        *interest_counts.columns,
        "customers / members AS segment_share",
        f"customers / members / ({overall_share}) AS lift",
    )


def compute_migration(
    before: DataFrame, after: DataFrame, label_col: str = "segment"
) -> DataFrame:
    """Count customer transitions between segments, or between values of another ``label_col``."""
    from_col = f"from_{label_col}"
    to_col = f"to_{label_col}"
    return (
        _select_labels(before, label_col, from_col)
        .join(_select_labels(after, label_col, to_col), CUSTOMER_ID, "full")
        .fillna(ABSENT_LABEL, [from_col, to_col])
        .groupBy(from_col, to_col)
        .agg(F.expr("count(*) AS customers"))
        .withColumn("from_share", share("customers", from_col))
    )


def explode_extra_columns(rfm: DataFrame) -> DataFrame:
    """Return one row per customer and extra column, with the segment and text value (null if missing)."""
    column_names = rfm.selectExpr(f"explode(map_keys({EXTRAS})) AS name").agg(
        F.collect_set("name")
    )
    return (
        rfm.withColumn("_names", column_names.scalar())
        .selectExpr("*", "explode(_names) AS column_name")
        .selectExpr(
            CUSTOMER_ID,
            "segment",
            "column_name",
            f"{EXTRAS}[column_name] AS value_text",
        )
    )


def compute_monthly_segment_trends(history: DataFrame) -> DataFrame:
    """Compute each segment's size, new entrants and mean metrics at every month start in ``history``."""
    # Each customer has one row per month regardless of order volume, so this window is not skewed.
    previous_sql = (
        f"lag(struct(as_of, segment)) OVER (PARTITION BY {CUSTOMER_ID} ORDER BY as_of)"
    )
    is_retained = (
        "previous.as_of = add_months(as_of, -1) AND previous.segment = segment"
    )
    return (
        history.selectExpr("*", f"{previous_sql} AS previous")
        .groupBy("as_of", "segment")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr(f"count(*) - count_if({is_retained}) AS entered_customers"),
            *_build_mean_aggregates(),
        )
    )


def compute_followup_sales(
    segmented: DataFrame, purchases: DataFrame, label_col: str = "segment"
) -> DataFrame:
    """Aggregate subsequent per-customer ``purchases`` by segment, or by another ``label_col``."""
    return (
        _select_labels(segmented, label_col, label_col)
        .join(purchases, CUSTOMER_ID, "full")
        .fillna(ABSENT_LABEL, [label_col])
        .groupBy(label_col)
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("count(sale_count) AS buyers"),
            F.expr("count(sale_count) / count(*) AS buyer_share"),
            F.expr("coalesce(sum(sale_count), 0) AS sale_count"),
            F.expr("coalesce(sum(revenue), 0) AS revenue"),
        )
    )


def _build_mean_aggregates() -> list[Column]:
    return [F.expr(f"avg({metric}) AS {metric}_mean") for metric in METRIC_COLUMNS]


def _select_labels(customers: DataFrame, label_col: str, name: str) -> DataFrame:
    return customers.select(
        CUSTOMER_ID, F.coalesce(label_col, F.lit(UNSCORED_LABEL)).alias(name)
    )
