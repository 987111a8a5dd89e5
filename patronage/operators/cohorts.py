"""Retention and realized lifetime value by monthly acquisition cohort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.orders import is_busy_account, partition_by_customer, sales
from patronage.operators.prepare import with_parsed_dates
from patronage.schema import CUSTOMER_ID, FIRST_ORDER_DATE, MINOR_UNITS


def cohort_retention(customers: DataFrame, order_log: DataFrame) -> DataFrame:
    """Return buyers, sales and revenue per cohort for each month in which it had sales.

    A customer's cohort is the month of their earliest sale or stored first order. Customers with
    no sales in the order log still count toward the cohort size.
    """
    # Count each customer once per month, on their first row. Sales sort first within a month.
    customer_window = f"PARTITION BY {CUSTOMER_ID} ORDER BY order_month, sales DESC"
    activity = _build_customer_activity(customers, order_log).selectExpr(
        "*",
        f"min(order_month) OVER ({customer_window} ROWS UNBOUNDED PRECEDING) AS cohort_month",
        f"lag(order_month) OVER ({customer_window}) IS DISTINCT FROM order_month AS opens_month",
    )
    monthly_totals = activity.groupBy("cohort_month", "order_month").agg(
        F.expr("count_if(opens_month AND order_month = cohort_month) AS newcomers"),
        F.expr("count_if(opens_month AND sales > 0) AS buyers"),
        F.expr("sum(sales) AS sale_count"),
        F.expr("sum(amount) AS amount"),
    )
    running_window = "OVER (PARTITION BY cohort_month ORDER BY order_month)"
    cohort_size = f"sum(newcomers) {running_window}"
    return monthly_totals.selectExpr(
        "cohort_month",
        "order_month",
        "int(months_between(order_month, cohort_month)) AS month_no",
        f"{cohort_size} AS cohort_size",
        "buyers",
        f"buyers / {cohort_size} AS retention",
        "sale_count",
        f"amount / {MINOR_UNITS} AS revenue",
        f"sum(amount) {running_window} / {MINOR_UNITS} / {cohort_size} AS value_to_date",
    ).filter("buyers > 0")


def _build_customer_activity(customers: DataFrame, order_log: DataFrame) -> DataFrame:
    """Union sales and stored first orders into ``order_month``, ``sales`` and ``amount`` rows.

    The result is partitioned by customer, and most rows are shuffled only once. To avoid skew in
    downstream windows, only high-volume accounts are pre-aggregated, to one row per month.
    """
    is_hot_key = is_busy_account(order_log)
    columns = (CUSTOMER_ID, "ordered_at", "amount_minor")
    order_month = "trunc(date(ordered_at), 'month') AS order_month"
    regular_sales = sales(
        order_log.filter(~is_hot_key), *columns, by_customer=True
    ).selectExpr(CUSTOMER_ID, order_month, "1L AS sales", "amount_minor AS amount")
    hot_key_totals = (
        sales(order_log.filter(is_hot_key), *columns)
        .groupBy(CUSTOMER_ID, F.expr(order_month))
        .agg(F.expr("count(*) AS sales"), F.expr("sum(amount_minor) AS amount"))
    )
    first_orders = with_parsed_dates(
        customers.select(CUSTOMER_ID, FIRST_ORDER_DATE)
    ).dropna()
    first_months = first_orders.selectExpr(
        CUSTOMER_ID, f"trunc({FIRST_ORDER_DATE}, 'month')", "0", "NULL"
    )
    return regular_sales.unionAll(
        partition_by_customer(hot_key_totals.unionAll(first_months))
    )
