"""Summary tables for histograms and box plots."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.cleaning import finite_or_null
from patronage.functions.sql_text import literal
from patronage.operators.quantiles import compute_distributions, percents_to_fractions

_WHISKER_IQR_MULTIPLIER = 1.5


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Count values in equal-width, left-closed bins. The last bin also includes the maximum."""
    values = _select_finite_values(df, column)
    low, high = values.selectExpr("min(value)", "max(value)").first()
    if low is None:
        return _count_in_bins(values, 0.0, 1.0, bins).limit(0)
    return _count_in_bins(values, low, high, bins)


def auto_histogram(df: DataFrame, column: str) -> DataFrame:
    """Compute a histogram using the smaller of the Sturges and Freedman-Diaconis bin widths.

    Freedman-Diaconis is capped at ``2 * sqrt(n)`` bins to guard against extreme outliers.
    """
    values = _select_finite_values(df, column)
    levels = percents_to_fractions(0, 25, 75, 100)
    distribution = compute_distributions(values, ["value"], levels)["value"]
    low, lower_quartile, upper_quartile, high = map(distribution.quantile, levels)
    if low == high:
        return histogram(df, column, bins=1)
    value_range = high - low
    count = distribution.count
    sturges_width = value_range / (math.log2(count) + 1)
    fd_width = 2 * (upper_quartile - lower_quartile) / count ** (1 / 3)
    width = min(sturges_width, max(fd_width, value_range / (2 * math.sqrt(count))))
    return _count_in_bins(values, low, high, math.ceil(value_range / width))


def box_plot_summary(df: DataFrame, column: str) -> DataFrame:
    """Return the quartiles, whiskers (outermost values within 1.5 IQR) and outlier counts."""
    values = _select_finite_values(df, column)
    levels = percents_to_fractions(25, 50, 75)
    distribution = compute_distributions(values, ["value"], levels)["value"]
    q1, median, q3 = (
        f"double({literal(distribution.quantile(level))})" for level in levels
    )
    fence_offset = f"{literal(_WHISKER_IQR_MULTIPLIER)} * ({q3} - {q1})"
    lower_fence = f"{q1} - {fence_offset}"
    upper_fence = f"{q3} + {fence_offset}"
    inlier_filter = f"FILTER (WHERE value BETWEEN {lower_fence} AND {upper_fence})"
    return values.selectExpr(
        "count(*) AS value_count",
        f"min(value) {inlier_filter} AS lower_whisker",
        f"{q1} AS p25",
        f"{median} AS p50",
        f"{q3} AS p75",
        f"max(value) {inlier_filter} AS upper_whisker",
        f"count_if(value < {lower_fence}) AS low_outliers",
        f"count_if(value > {upper_fence}) AS high_outliers",
    )


def _select_finite_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(finite_or_null(column).cast("double").alias("value")).filter(
        "value IS NOT NULL"
    )


def _count_in_bins(values: DataFrame, low: float, high: float, bins: int) -> DataFrame:
    if low == high:
        low, high = low - 0.5, high + 0.5
    start = literal(low)
    width = literal((high - low) / bins)

    def bin_edge_sql(index: str) -> str:
        return f"if({index} = {bins}, {literal(high)}, {start} + ({index}) * {width})"

    # Assign bins by binary search, since dividing by the width can round into the wrong bin.
    binned_df = values.selectExpr("value", "0 AS passed")
    for power in reversed(range((bins - 1).bit_length())):
        candidate_index = f"least(passed + {2**power}, {bins - 1})"
        bin_index = f"if(value >= {start} + {candidate_index} * {width}, {candidate_index}, passed) AS passed"
        binned_df = binned_df.selectExpr("value", bin_index)
    unit_counts = binned_df.selectExpr("passed + 1 AS bin_no", "1L AS customers")
    zero_counts = values.sparkSession.range(1, bins + 1, numPartitions=1).selectExpr(
        "int(id)", "0L"
    )
    counts = (
        unit_counts.unionAll(zero_counts)
        .groupBy("bin_no")
        .agg(F.expr("sum(customers) AS customers"))
    )
    return counts.selectExpr(
        "bin_no",
        f"{bin_edge_sql('bin_no - 1')} AS lower_edge",
        f"{bin_edge_sql('bin_no')} AS upper_edge",
        "customers",
    )
