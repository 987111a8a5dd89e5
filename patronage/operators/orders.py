"""Aggregate individual orders into per-customer metrics.

A shared card or a reseller can account for a large part of the log. To limit skew, orders are always
reduced with aggregates that combine map-side before they are joined or windowed by customer.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.calendar import days_between
from patronage.functions.sql_text import literal
from patronage.operators.prepare import prepare_customer_summary
from patronage.operators.ranking import get_first_row_per_key
from patronage.operators.shaping import inline_sql, share
from patronage.schema import (
    AMOUNT_COLUMNS,
    CHANNEL,
    CUSTOMER_ID,
    FIRST_ORDER_DATE,
    INTERESTS,
    LAST_ORDER_DATE,
    MINOR_UNITS,
    OFFLINE_ORDERS,
    OFFLINE_SPEND,
    ONLINE_ORDERS,
    ONLINE_SPEND,
    STORE_CHANNEL,
    SUMMARY_COLUMNS,
    TOTAL_COLUMNS,
)
from patronage.session import get_shuffle_partitions

INTEREST_LOOKBACK_DAYS = 365
IS_OFFLINE = f"{CHANNEL} <=> {literal(STORE_CHANNEL)}"

_SPEND_TOLERANCE = 0.5 / MINOR_UNITS
_BUCKETS_PER_PARTITION = 16


def filter_paid_orders(order_log: DataFrame) -> DataFrame:
    """Keep orders with a customer, a timestamp and a positive amount.

    Refunds and exchanges are excluded. Replayed orders are not deduplicated.
    """
    return order_log.filter(
        f"{CUSTOMER_ID} IS NOT NULL AND ordered_at IS NOT NULL AND amount_minor > 0"
    )


def sales(order_log: DataFrame, *columns: str, by_customer: bool = False) -> DataFrame:
    """Return deduplicated paid orders with their id and the given columns.

    With ``by_customer``, deduplication uses the shuffle from ``partition_by_customer``, so later
    per-customer steps need no further shuffle. Do not use this option for high-volume accounts.
    """
    paid_df = filter_paid_orders(order_log).select("order_id", *columns)
    if not by_customer:
        return paid_df.distinct()
    # After a shuffle, ``distinct`` would build two hash tables of the same rows in each task.
    dedup_window = Window.partitionBy(*paid_df.columns).orderBy("order_id")
    numbered_df = partition_by_customer(paid_df).withColumn(
        "_copy", F.row_number().over(dedup_window)
    )
    return numbered_df.filter("_copy = 1").drop("_copy")


def partition_by_customer(rows: DataFrame) -> DataFrame:
    """Repartition by customer id. A union of such DataFrames preserves the partitioning."""
    return rows.repartition(
        _get_customer_partition_count(rows.sparkSession), CUSTOMER_ID
    )


def is_busy_account(order_log: DataFrame) -> Column:
    """Return a predicate for customers whose orders would fill over an eighth of a customer partition.

    A single scan of the ids counts orders per hash bucket, and only buckets with over twice their
    expected share are collected. Other customers in those buckets match as false positives.
    """
    num_buckets = _BUCKETS_PER_PARTITION * _get_customer_partition_count(
        order_log.sparkSession
    )
    bucket = F.expr(f"pmod(xxhash64({CUSTOMER_ID}), {num_buckets})")
    bucket_counts_df = (
        order_log.filter(f"{CUSTOMER_ID} IS NOT NULL")
        .groupBy(bucket.alias("bucket"))
        .count()
    )
    hot_buckets_df = bucket_counts_df.withColumn("share", share("count")).filter(
        F.col("share") > 2 / num_buckets
    )
    return bucket.isin([row.bucket for row in hot_buckets_df.collect()])


def first_sales(rows: DataFrame) -> DataFrame:
    """Return each customer's earliest row, breaking ties by lowest order id."""
    return get_first_row_per_key(rows, [CUSTOMER_ID], ["ordered_at", "order_id"])


def filter_orders_between(
    order_log: DataFrame, since: date | None = None, until: date | None = None
) -> DataFrame:
    """Keep orders placed from ``since`` (inclusive) to ``until`` (exclusive)."""
    conditions = [
        f"ordered_at {comparison} {_midnight_timestamp_sql(day)}"
        for comparison, day in ((">=", since), ("<", until))
        if day
    ]
    return order_log.filter(" AND ".join(conditions) or "true")


def purchases(
    order_log: DataFrame, since: date | None = None, until: date | None = None
) -> DataFrame:
    """Return each customer's ``sale_count`` and ``revenue`` for a period."""
    return (
        sales(
            filter_orders_between(order_log, since, until), CUSTOMER_ID, "amount_minor"
        )
        .groupBy(CUSTOMER_ID)
        .agg(
            F.expr("count(*) AS sale_count"),
            F.expr(f"sum(amount_minor) / {MINOR_UNITS} AS revenue"),
        )
    )


def count_weekly_purchases(order_log: DataFrame, since: date, weeks: int) -> DataFrame:
    """Return each customer's ``sale_count`` per ``week`` of a period, numbering weeks from 1."""
    period_orders_df = filter_orders_between(
        order_log, since, since + timedelta(weeks=weeks)
    )
    week = F.expr(
        f"int(datediff(date(ordered_at), {literal(since)}) div 7) + 1 AS week"
    )
    by_week = sales(period_orders_df, CUSTOMER_ID, "ordered_at").groupBy(
        CUSTOMER_ID, week
    )
    return by_week.agg(F.expr("count(*) AS sale_count"))


def select_summary_sales(order_log: DataFrame) -> DataFrame:
    """Return ``sales`` with the columns needed to build a customer summary."""
    return sales(order_log, CUSTOMER_ID, CHANNEL, "ordered_at", "amount_minor")


def build_customer_summary(order_log: DataFrame) -> DataFrame:
    """Build a customer summary from the full log. Interests come from the log's last 365 days."""
    totals_df = _aggregate_customer_sales(select_summary_sales(order_log))
    paid_df = filter_paid_orders(order_log)
    latest_date = paid_df.selectExpr("date(max(ordered_at))").first()[0]
    since = latest_date and latest_date - timedelta(days=INTEREST_LOOKBACK_DAYS - 1)
    # Each set is bounded by the number of distinct categories, not by the customer's order count.
    interests_df = (
        filter_orders_between(paid_df, since)
        .selectExpr(CUSTOMER_ID, "explode(categories) AS category")
        .groupBy(CUSTOMER_ID)
        .agg(F.expr("sort_array(collect_set(category)) AS names"))
    )
    return totals_df.join(interests_df, CUSTOMER_ID, "left").selectExpr(
        *totals_df.columns, f"'[' || concat_ws(', ', names) || ']' AS {INTERESTS}"
    )


def build_initial_totals(snapshot: DataFrame) -> DataFrame:
    """Convert a customer summary to the schema that ``add_sales`` updates incrementally."""
    return prepare_customer_summary(snapshot).selectExpr(
        *SUMMARY_COLUMNS, "'unchanged' AS merge_action"
    )


def add_sales(stored: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Upsert the output of ``select_summary_sales`` into stored totals. Null stored amounts stay null.

    ``merge_action`` is relative to the original snapshot, so merging sales in several batches
    gives the same table as merging them all at once.
    """
    new_totals_df = _aggregate_customer_sales(new_sales)
    is_new_sql = "old.merge_action IS NULL"
    is_inserted_sql = f"({is_new_sql} OR old.merge_action = 'inserted')"
    return (
        stored.alias("old")
        .join(new_totals_df.alias("new"), CUSTOMER_ID, "full")
        .selectExpr(
            CUSTOMER_ID,
            f"if({is_new_sql}, new.{CHANNEL}, old.{CHANNEL}) AS {CHANNEL}",
            f"least(old.{FIRST_ORDER_DATE}, if({is_inserted_sql}, new.{FIRST_ORDER_DATE}, NULL)) AS {FIRST_ORDER_DATE}",
            f"greatest(old.{LAST_ORDER_DATE}, new.{LAST_ORDER_DATE}) AS {LAST_ORDER_DATE}",
            *(
                f"if({is_new_sql}, 0, old.{c}) + coalesce(new.{c}, 0) AS {c}"
                for c in AMOUNT_COLUMNS
            ),
            INTERESTS,
            f"""CASE WHEN {is_inserted_sql} THEN 'inserted'
                     WHEN new.{LAST_ORDER_DATE} IS NOT NULL THEN 'updated'
                     ELSE old.merge_action END AS merge_action""",
        )
    )


def compute_totals_as_of(
    order_log: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Compute each customer's totals for every ``as_of`` date, using only sales before that date."""
    rows = [
        {
            "as_of": literal(day),
            **_build_summary_aggregates(f"ordered_at < {_midnight_timestamp_sql(day)}"),
        }
        for day in as_of_dates
    ]
    return (
        select_summary_sales(filter_orders_between(order_log, until=max(as_of_dates)))
        .groupBy(CUSTOMER_ID)
        .agg(F.expr(inline_sql(rows)))
        .filter(f"{LAST_ORDER_DATE} IS NOT NULL")
    )


def build_monthly_totals_history(order_log: DataFrame) -> DataFrame:
    """Return each customer's running totals after every month with a purchase.

    A row is valid for month starts from ``valid_from`` (inclusive) to ``valid_until`` (exclusive).
    Its ``recency`` is measured at ``valid_from``.
    """
    monthly_df = (
        sales(order_log, CUSTOMER_ID, "ordered_at", "amount_minor")
        .groupBy(
            CUSTOMER_ID, F.expr("date_add(last_day(date(ordered_at)), 1) AS valid_from")
        )
        .agg(
            F.expr("max(ordered_at) AS last_ordered_at"),
            F.expr("count(*) AS orders"),
            F.expr("sum(amount_minor) AS amount_minor"),
        )
    )
    window_sql = f"OVER (PARTITION BY {CUSTOMER_ID} ORDER BY valid_from)"
    history_df = monthly_df.selectExpr(
        CUSTOMER_ID,
        "valid_from",
        f"lead(valid_from) {window_sql} AS valid_until",
        "last_ordered_at",
        f"double(sum(orders) {window_sql}) AS frequency",
        f"sum(amount_minor) {window_sql} / {MINOR_UNITS} AS monetary",
    )
    recency = days_between("last_ordered_at", "valid_from")
    return history_df.withColumn("recency", recency).drop("last_ordered_at")


def compute_month_start_metrics(
    history_df: DataFrame, month_starts: Sequence[date]
) -> DataFrame:
    """Compute RFM metrics at each ``as_of`` date for all customers with an earlier purchase."""
    dates_sql = ", ".join(map(literal, month_starts))
    return (
        history_df.selectExpr("*", f"explode(array({dates_sql})) AS as_of")
        .filter("as_of >= valid_from AND (as_of < valid_until OR valid_until IS NULL)")
        .withColumn("recency", F.expr("recency + datediff(as_of, valid_from)"))
        .select("as_of", CUSTOMER_ID, "recency", "frequency", "monetary")
    )


def reconcile_customer_totals(
    customers: DataFrame, order_log: DataFrame, log_start: date, snapshot_end: date
) -> DataFrame:
    """Return customers whose stored totals do not match their sales before ``snapshot_end``.

    Customers who first ordered before ``log_start`` cannot be checked and are excluded.
    """
    stored = prepare_customer_summary(customers).selectExpr(
        CUSTOMER_ID,
        *TOTAL_COLUMNS,
        f"coalesce({FIRST_ORDER_DATE} >= {literal(log_start)}, false) AS in_log",
    )
    log_totals_df = purchases(order_log, until=snapshot_end).toDF(
        CUSTOMER_ID, "log_orders", "log_value"
    )
    finding_sql = f"""
        CASE WHEN in_log IS NULL THEN 'no_summary'
             WHEN NOT in_log THEN NULL
             WHEN total_order IS NULL OR total_value IS NULL THEN 'totals_missing'
             WHEN total_order != log_orders THEN 'orders_differ'
             WHEN abs(total_value - log_value) > {literal(_SPEND_TOLERANCE)} THEN 'spend_differs'
        END AS finding"""
    return (
        stored.join(log_totals_df, CUSTOMER_ID, "full")
        .fillna(0, ["log_orders", "log_value"])
        .selectExpr(CUSTOMER_ID, finding_sql, *TOTAL_COLUMNS, "log_orders", "log_value")
        .filter("finding IS NOT NULL")
    )


def _get_customer_partition_count(spark: SparkSession) -> int:
    """Return twice the shuffle partition count, since each task does the work of two stages."""
    return 2 * get_shuffle_partitions(spark)


def _aggregate_customer_sales(customer_sales: DataFrame) -> DataFrame:
    """Return each customer's totals and the channel of their earliest sale, even if it is null."""
    return customer_sales.groupBy(CUSTOMER_ID).agg(
        F.expr(f"min_by({CHANNEL}, struct(ordered_at, order_id)) AS {CHANNEL}"),
        *(
            F.expr(f"{agg_sql} AS {name}")
            for name, agg_sql in _build_summary_aggregates().items()
        ),
    )


def _build_summary_aggregates(condition: str = "true") -> dict[str, str]:
    """Build SQL aggregates for a summary's two dates and four amounts over sales matching ``condition``."""
    is_online_sql = f"{condition} AND NOT {IS_OFFLINE}"
    is_offline_sql = f"{condition} AND {IS_OFFLINE}"
    return {
        FIRST_ORDER_DATE: f"date(min(if({condition}, ordered_at, NULL)))",
        LAST_ORDER_DATE: f"date(max(if({condition}, ordered_at, NULL)))",
        ONLINE_ORDERS: f"double(count_if({is_online_sql}))",
        OFFLINE_ORDERS: f"double(count_if({is_offline_sql}))",
        OFFLINE_SPEND: f"sum(if({is_offline_sql}, amount_minor, 0)) / {MINOR_UNITS}",
        ONLINE_SPEND: f"sum(if({is_online_sql}, amount_minor, 0)) / {MINOR_UNITS}",
    }


def _midnight_timestamp_sql(day: date) -> str:
    return f"TIMESTAMP_NTZ'{day.isoformat()}'"
