"""Queries that sort, rank and preview customers. Ties are broken by ID for deterministic results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.jobs.profiling import TOP_CUSTOMERS
from patronage.operators.prepare import prepare_customer_summary, with_finite_numbers
from patronage.operators.quantiles import build_quantile_label_column
from patronage.operators.ranking import (
    head_and_tail,
    get_top_n_rows,
    with_position,
    with_ascending_rank,
)
from patronage.plans import inputs
from patronage.schema import CHANNEL, CUSTOMER_ID, TOTAL_COLUMNS


def customer_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five customers, ordered by ID."""
    return head_and_tail(
        with_finite_numbers(inputs.customers(spark, data_dir)), CUSTOMER_ID
    )


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total spend."""
    return get_top_n_rows(
        _load_customer_totals(spark, data_dir),
        "total_value",
        CUSTOMER_ID,
        TOP_CUSTOMERS,
    )


def top_customers_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by order count."""
    return get_top_n_rows(
        _load_customer_totals(spark, data_dir),
        "total_order",
        CUSTOMER_ID,
        TOP_CUSTOMERS,
    )


def customer_global_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by descending spend, descending order count and ascending order count."""
    ranked_df = _load_customer_totals(spark, data_dir).drop(CHANNEL)
    for total_column, rank_column in (
        ("total_value", "spend_position"),
        ("total_order", "orders_position"),
    ):
        ranked_df = with_position(
            ranked_df, [F.desc_nulls_last(total_column), CUSTOMER_ID], rank_column
        )
    return with_ascending_rank(
        ranked_df, "total_order", "orders_position", "frequency_rank"
    )


def rank_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by ascending order count, breaking ties by ID."""
    order_counts_df = (
        _load_customer_totals(spark, data_dir)
        .select(CUSTOMER_ID, "total_order")
        .dropna()
    )
    return with_position(
        order_counts_df, ["total_order", CUSTOMER_ID], "frequency_rank"
    )


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a total spend quartile, where 4 is the highest."""
    totals_df = _load_customer_totals(spark, data_dir)
    quartile = build_quantile_label_column(totals_df, "total_value", range(1, 5))
    return totals_df.select(
        CUSTOMER_ID, "total_value", quartile.alias("spend_quartile")
    )


def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort customers by descending total spend, with nulls last."""
    return _load_customer_totals(spark, data_dir).orderBy(
        F.desc_nulls_last("total_value"), CUSTOMER_ID
    )


def _load_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_customer_summary(inputs.customers(spark, data_dir)).select(
        CUSTOMER_ID, CHANNEL, *TOTAL_COLUMNS
    )
