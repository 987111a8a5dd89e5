import random
from itertools import accumulate
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from patronage.operators.ranking import (
    get_first_row_per_key,
    head_and_tail,
    last_per_key,
    with_position,
    with_running_total,
)
from patronage.plans import value
from patronage.plans.rankings import sort_descending
from tests.builders import add_parquet_file, customer, frame
from tests.compare import assert_same_rows


@pytest.fixture
def many_partitions(configure):
    configure("spark.sql.shuffle.partitions", 7)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_row_numbers_span_partitions_within_each_group(spark, many_partitions):
    rng = random.Random(1)
    rows = [(rng.choice("aaab"), rng.choice([1, 1, 1, 2, 3]), i) for i in range(400)]
    df = frame(spark, "g string, v int, id int", rows)
    expected = [
        (*row, position)
        for group in "ab"
        for position, row in enumerate(
            sorted((r for r in rows if r[0] == group), key=lambda r: (-r[1], r[2])),
            start=1,
        )
    ]
    assert_same_rows(with_position(df, [F.desc("v"), "id"], "place", ["g"]), expected)


def test_running_totals_span_partitions(spark, many_partitions):
    weights = [random.Random(i).randint(1, 9) for i in range(200)]
    df = frame(spark, "id int, w bigint", list(enumerate(weights))[::-1])
    expected = zip(range(200), weights, accumulate(weights))
    assert_same_rows(with_running_total(df, ["id"], "w", "total"), expected)


def test_head_and_tail_each_contain_all_rows_of_small_table(spark):
    result = head_and_tail(frame(spark, "id string", [("b",), ("a",)]), "id")
    assert_same_rows(
        result, [("head", 1, "a"), ("head", 2, "b"), ("tail", 1, "a"), ("tail", 2, "b")]
    )


def test_deduplication_by_key_orders_nulls_first(spark):
    df = frame(spark, "k string, t int, v string", [("a", 1, None), ("a", None, "x")])
    assert_same_rows(get_first_row_per_key(df, ["k"], ["t"]), [("a", None, "x")])
    assert_same_rows(last_per_key(df, ["k"], ["t"]), [("a", 1, None)])


def test_sorts_customers_by_spend_descending_with_nulls_last(spark, data_dir):
    rows = [
        (row.total_value, row.master_id)
        for row in sort_descending(spark, data_dir).collect()
    ]
    assert rows[-1][0] is None
    assert rows == sorted(
        rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1])
    )


def test_forecast_ranking_sorts_on_integer_encoded_measure(spark, tmp_path):
    # Synthetic test customers.
    tied_ids = [None, "", "a", "a", "b"]
    top_customer = customer(
        "z", last="2021-05-30", orders=(3.0, 1.0), spend=(40.0, 10.0)
    )
    invalid_rows = [
        customer("undated", first=None),
        customer("uncounted", orders=(None, None)),
    ]
    add_parquet_file(
        tmp_path,
        "customer_summary",
        [*map(customer, reversed(tied_ids)), top_customer, *invalid_rows],
    )
    with patch.object(value, "with_position", wraps=with_position) as position_spy:
        ranked_df = value.forecast_rankings(spark, str(tmp_path))
    measures = [
        "exp_sales_1_week",
        "exp_sales_1_month",
        "exp_sales_6_month",
        "exp_average_value",
    ]
    expected = [
        (m, key, rank) for m in measures for rank, key in enumerate(["z", *tied_ids], 1)
    ]
    assert_same_rows(ranked_df.drop("forecast"), expected)
    assert dict(position_spy.call_args.args[0].dtypes)["measure"] == "int"


def test_forecast_ranking_is_empty_for_empty_input(spark, tmp_path):
    add_parquet_file(tmp_path, "customer_summary", [])
    assert value.forecast_rankings(spark, str(tmp_path)).collect() == []
