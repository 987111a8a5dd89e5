"""Approximate aggregations with known error bounds, using Spark's mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.sql_text import literal, quoted
from patronage.operators.orders import sales
from patronage.operators.prepare import with_finite_numbers
from patronage.operators.shaping import build_summary_rows
from patronage.schema import CHANNEL, CUSTOMER_ID

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The final merge runs in one task, so the number of partial sketches must not grow with the table.
_MAX_PARTIAL_SKETCHES = 10_000
_NUM_MERGE_GROUPS = 64


def approx_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles in a single scan, each within ``rank_error`` of its true rank."""
    levels_sql = (
        f"array({', '.join(literal(percent / 100) for percent in percentiles)})"
    )
    accuracy = math.ceil(1 / rank_error)
    row_exprs = [
        {
            "column_name": literal(column),
            "value_count": f"count({quoted(column)})",
            "estimates": f"percentile_approx(double({quoted(column)}), {levels_sql}, {accuracy})",
        }
        for column in columns
    ]
    explode_levels_sql = (
        f"posexplode(array({', '.join(map(str, percentiles))})) AS (i, percent_level)"
    )
    return (
        build_summary_rows(
            with_finite_numbers(df).coalesce(_MAX_PARTIAL_SKETCHES), row_exprs
        )
        .selectExpr("*", explode_levels_sql)
        .selectExpr(
            "column_name", "percent_level", "value_count", "estimates[i] AS estimate"
        )
    )


def estimate_distinct_buyers(order_log: DataFrame) -> DataFrame:
    """Estimate each channel's distinct buyers per month and over the trailing twelve months.

    The trailing estimate merges the monthly HyperLogLog sketches, so the orders are scanned once.
    """
    monthly_sketches = (
        sales(
            order_log.filter(f"{CHANNEL} IS NOT NULL"),
            CUSTOMER_ID,
            CHANNEL,
            "ordered_at",
        )
        .groupBy(F.expr("trunc(date(ordered_at), 'month') AS order_month"), CHANNEL)
        .agg(
            F.expr("count(*) AS sale_count"),
            F.expr(
                f"hll_sketch_agg(xxhash64({CUSTOMER_ID}), {_HLL_LG_CONFIG_K}) AS sketch"
            ),
        )
    )
    trailing_year = f"""PARTITION BY {CHANNEL} ORDER BY 12 * year(order_month) + month(order_month)
                        RANGE 11 PRECEDING"""
    return monthly_sketches.selectExpr(
        "order_month",
        CHANNEL,
        "sale_count",
        "hll_sketch_estimate(sketch) AS buyers",
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({trailing_year})) AS buyers_12_months",
    )


def find_heavy_hitter_accounts(
    order_log: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return all accounts with at least ``min_share`` of sales, and none with under half of that.

    Uses a frequent-items sketch instead of an exact count per customer. The sketch is sized for an
    error below a quarter of ``min_share``, and the reporting threshold is three quarters of it.
    """
    num_candidates = math.ceil(2 / min_share)
    max_items_tracked = 10 * num_candidates
    sketches = (
        sales(order_log, CUSTOMER_ID)
        .selectExpr(
            CUSTOMER_ID,
            f"pmod(spark_partition_id(), {_NUM_MERGE_GROUPS}) AS merge_group",
        )
        .groupBy("merge_group")
        .agg(
            F.expr("count(*) AS sale_count"),
            F.expr(
                f"approx_top_k_accumulate({CUSTOMER_ID}, {max_items_tracked}) AS sketch"
            ),
        )
    )
    # Group by a constant to keep empty partitions out of the final merge, where Spark fails on them.
    return (
        sketches.groupBy(F.lit(True))
        .agg(
            F.expr("sum(sale_count) AS total_sales"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "total_sales", f"inline(approx_top_k_estimate(sketch, {num_candidates}))"
        )
        .filter(f"count >= {literal(0.75 * min_share)} * total_sales")
        .selectExpr(f"item AS {CUSTOMER_ID}", "count AS sale_estimate", "total_sales")
    )
