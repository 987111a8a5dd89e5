"""Tests for cohort retention. All customers and orders are synthetic."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from patronage.operators import cohorts
from patronage.operators.cohorts import cohort_retention
from tests.builders import customer, order, table
from tests.compare import assert_same_rows, sum_plan_metric, count_shuffled_rows

JANUARY, FEBRUARY, MARCH = (date(2021, month, 1) for month in (1, 2, 3))


def compute_retention(spark, customers, orders):
    return cohort_retention(
        table(spark, "customer_summary", customers), table(spark, "order_log", orders)
    )


def make_baseline_orders(num_buyers):
    return [
        order(n, f"c{n // 2}", f"2021-0{n % 2 + 1}-10") for n in range(2 * num_buyers)
    ]


def test_unskewed_orders_are_shuffled_once(spark):
    customers = [customer(f"c{n}", first="2021-01-01") for n in range(3000)]
    orders = make_baseline_orders(3000)
    result = compute_retention(spark, customers, orders)
    assert count_shuffled_rows(result, "master_id") < 1.1 * (
        len(customers) + len(orders)
    )


@pytest.mark.parametrize("different_orders", [1, 4000])
def test_hot_key_orders_are_not_sent_to_a_single_task(spark, different_orders):
    hot_key_orders = [
        order(-1 - n % different_orders, "card", "2021-03-01") for n in range(4000)
    ]
    result = compute_retention(spark, [], make_baseline_orders(3000) + hot_key_orders)
    assert count_shuffled_rows(result, "order_id") < 6100 + different_orders
    assert (
        sum_plan_metric(result, "WindowGroupLimit", "numOutputRows", "order_id") <= 6000
    )
    march_cohort = result.filter(F.col("cohort_month") == MARCH).select(
        "buyers", "sale_count"
    )
    assert_same_rows(march_cohort, [(1, different_orders)])


@pytest.mark.parametrize("busy", ["false", "true", "master_id = 'a'"])
def test_null_and_duplicate_handling_is_independent_of_hot_keys(spark, busy):
    customers = [
        *[customer("a", first="2021-01-20")] * 2,
        customer("a", first="2021-03-01"),
        customer("", first="2021-02-01"),
        customer("no sale", first="2021-01-01"),
        customer("undated", first="2021-02-30"),
        customer("never", first=None),
        customer(None, first="2021-01-01"),
    ]
    orders = [
        *[order(1, "a", "2021-01-31 23:59:59")] * 3,
        order(1, "a", "2021-01-31 23:59:59", amount_minor=5000),
        order(1, "a", "2021-02-01"),
        order(1, "", "2021-01-31 23:59:59"),
        order(None, "undated", "2021-03-14 02:30"),
        order(None, "undated", "2021-03-14 02:30", channel="store"),
        order(2, None, "2021-01-05"),
        order(3, "no sale", None),
        *(
            order(4, "no sale", "2020-01-05", amount_minor=amount)
            for amount in (None, 0, -1)
        ),
    ]
    with patch.object(cohorts, "is_busy_account", return_value=F.expr(busy)):
        result = compute_retention(spark, customers, orders)
    expected = [
        (JANUARY, JANUARY, 0, 3, 2, 2 / 3, 3, 25.0, 25 / 3),
        (JANUARY, FEBRUARY, 1, 3, 1, 1 / 3, 1, 10.0, 35 / 3),
        (MARCH, MARCH, 0, 1, 1, 1.0, 1, 10.0, 10.0),
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("customers", [[], [customer("a")]])
def test_empty_order_log_returns_no_cohort_rows(spark, customers):
    assert compute_retention(spark, customers, []).collect() == []
