"""Streaming jobs over the order log.

No watermarks are used: a sale is attributed to its order date however late it arrives, and
replayed events are deduplicated across all micro-batches.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.key_filters import split_by_keys
from patronage.operators.orders import (
    IS_OFFLINE,
    first_sales,
    filter_orders_between,
    filter_paid_orders,
)
from patronage.operators.rfm import lapsed_customers, segment_customers
from patronage.operators.spells import merge_spells, build_partial_spells
from patronage.schema import CHANNEL, CUSTOMER_ID, LAST_ORDER_DATE, MINOR_UNITS
from patronage.sources.stored import StoredTable
from patronage.streaming import tables
from patronage.streaming.replays import deduplicate_events
from patronage.streaming.sinks import MicroBatchTable, run_stream

LATE_AFTER_HOURS = 24


def maintain_customer_totals(
    orders_df: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain per-customer order counts, spend and first/last order times in ``running_totals``."""
    totals_df = (
        _deduplicate_sales(
            orders_df, CUSTOMER_ID, CHANNEL, "ordered_at", "amount_minor"
        )
        .groupBy(CUSTOMER_ID)
        .agg(
            F.expr("count(*) AS frequency"),
            F.expr(f"count_if(NOT {IS_OFFLINE}) AS online_orders"),
            F.expr(f"sum(amount_minor) / {MINOR_UNITS} AS monetary"),
            F.expr("min(ordered_at) AS first_ordered_at"),
            F.expr("max(ordered_at) AS last_ordered_at"),
        )
    )
    return _maintain_aggregate(
        totals_df, tables.running_totals(orders_df.sparkSession, output_dir), interval
    )


def maintain_daily_channel_sales(
    orders_df: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain daily sales, revenue and late arrivals per channel in ``daily_channel_sales``."""
    with_channel_df = orders_df.filter(f"{CHANNEL} IS NOT NULL")
    is_late = f"received_at - ordered_at > INTERVAL {LATE_AFTER_HOURS} HOURS"
    daily_sales_df = (
        _deduplicate_sales(
            with_channel_df, CHANNEL, "ordered_at", "received_at", "amount_minor"
        )
        .groupBy(F.expr("date(ordered_at) AS order_day"), CHANNEL)
        .agg(
            F.expr("count(*) AS sale_count"),
            F.expr(f"sum(amount_minor) / {MINOR_UNITS} AS revenue"),
            F.expr(f"sum(amount_minor) / {MINOR_UNITS} / count(*) AS order_value_mean"),
            F.expr(f"count_if({is_late}) AS late_sales"),
        )
    )
    table = tables.daily_channel_sales(orders_df.sparkSession, output_dir)
    return _maintain_aggregate(daily_sales_df, table, interval)


def maintain_reactivations(
    snapshot_df: DataFrame,
    orders_df: DataFrame,
    output_dir: str,
    as_of: date,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``reactivations``: the first sale since ``as_of`` of each customer lapsed by then.

    Selecting the earliest sale is idempotent under replays, so no deduplication state is needed.
    """
    spark = orders_df.sparkSession
    lapsed_table = StoredTable(spark, output_dir, "lapsed_customers")
    if not lapsed_table.exists():
        lapsed_df = lapsed_customers(segment_customers(snapshot_df, as_of))
        lapsed_table.replace(lapsed_df.select(CUSTOMER_ID, "segment", LAST_ORDER_DATE))

    def find_reactivations(batch_df: DataFrame) -> DataFrame:
        matched_df, _ = split_by_keys(lapsed_table.read(), batch_df, CUSTOMER_ID)
        return (
            first_sales(batch_df)
            .join(matched_df, CUSTOMER_ID)
            .selectExpr(
                CUSTOMER_ID,
                "segment",
                "order_id",
                "ordered_at",
                f"amount_minor / {MINOR_UNITS} AS amount",
                f"datediff(date(ordered_at), {LAST_ORDER_DATE}) AS days_away",
            )
        )

    recent_df = filter_paid_orders(filter_orders_between(orders_df, since=as_of))
    recent_df = recent_df.select(CUSTOMER_ID, "order_id", "ordered_at", "amount_minor")
    return tables.reactivations(spark, output_dir).follow(
        recent_df, find_reactivations, interval
    )


def maintain_activity_sessions(
    orders_df: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain each customer's purchase sessions in ``activity_spells``.

    Spark's session windows require a watermark and shuffle all of a customer's orders to one task.
    Sessions are merged as intervals instead, so a late-arriving sale can still bridge two of them.
    """
    table = tables.activity_spells(orders_df.sparkSession, output_dir)
    sales_df = _deduplicate_sales(orders_df, CUSTOMER_ID, "ordered_at", "amount_minor")
    return table.follow(
        sales_df,
        lambda batch_df: merge_spells(build_partial_spells(batch_df)),
        interval,
    )


def _deduplicate_sales(orders_df: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_events(
        filter_paid_orders(orders_df).select("order_id", *columns), "order_id"
    )


def _maintain_aggregate(
    aggregate_df: DataFrame, table: MicroBatchTable, interval: str | None
) -> DataFrame:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(batch_df.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id)

    run_stream(aggregate_df, table, write_batch, interval)
    return table.read()
