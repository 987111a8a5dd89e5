from datetime import date
from unittest.mock import patch

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from patronage.jobs import merges
from patronage.jobs.history import (
    HistoryTable,
    backfill_segments,
    month_starts,
    refit_models,
)
from patronage.jobs.lifetime_value import publish_features
from patronage.jobs.merges import merge_order_files, merge_orders, merge_updates
from patronage.operators import quantiles
from patronage.plans import inputs, models, upkeep_sql
from patronage.plans.inputs_sql import build_features_cte
from patronage.sources.stored import StoredTable
from tests import brute_force
from tests.builders import add_parquet_file, customer, order, table, update
from tests.compare import assert_matches_sql, assert_same_rows, sum_plan_metric, run_sql
from tests.interruptions import stopped_before_commit


def test_order_merge_is_idempotent_across_partial_and_interrupted_runs(
    spark, data_dir, output_dir
):
    def run_merge(orders_df):
        snapshot_df = inputs.customers(spark, data_dir)
        merged_df = merge_orders(
            snapshot_df, orders_df, output_dir, inputs.SNAPSHOT_END
        )
        return merged_df.drop("order_channel", "interested_in_categories_12")

    orders_df = inputs.order_log(spark, data_dir)
    run_merge(orders_df.filter("month(ordered_at) > 8"))
    with stopped_before_commit("customer_totals", version=2):
        run_merge(orders_df)
    for _ in range(2):
        assert_matches_sql(run_merge(orders_df), upkeep_sql.MERGE_NEW_ORDERS, data_dir)


def test_incremental_merge_reads_only_new_files_and_affected_dates(
    spark, tmp_path, output_dir
):
    def run_merge():
        snapshot_df = table(spark, "customer_summary", [])
        totals_df = merge_order_files(
            snapshot_df, str(tmp_path / "in [1]"), output_dir, date(2021, 6, 1)
        )
        return totals_df.first().order_num_total_ever_online

    orders = [order(n, "a", f"2021-06-{n % 20 + 1:02d}") for n in range(100)]
    add_parquet_file(tmp_path / "in [1]", "order_log", orders)
    assert run_merge() == 100

    add_parquet_file(
        tmp_path / "in [1]", "order_log", [order(100, "a", "2021-07-01"), orders[3]]
    )
    original_append = StoredTable.append
    with (
        patch.object(merges, "read_files", wraps=merges.read_files) as read_spy,
        patch.object(
            StoredTable, "append", autospec=True, side_effect=original_append
        ) as append_spy,
    ):
        assert run_merge() == run_merge() == 101
    assert [len(call.args[-1]) for call in read_spy.call_args_list] == [1, 0]
    new_sales_df = append_spy.call_args_list[0].args[1]
    assert sum_plan_metric(new_sales_df, "Scan", "numOutputRows", "order_id") == 2 + 5


def test_merges_partitioned_order_log(spark, small_dir, tmp_path, output_dir):
    orders = pq.read_table(f"{small_dir}/order_log.parquet")
    pq.write_to_dataset(orders, tmp_path / "order_log.parquet", ["order_channel"])
    snapshot_df = inputs.customers(spark, small_dir)
    totals_df = merge_order_files(
        snapshot_df, str(tmp_path), output_dir, inputs.SNAPSHOT_END
    )
    totals_df = totals_df.drop("order_channel", "interested_in_categories_12")
    assert_matches_sql(totals_df, upkeep_sql.MERGE_NEW_ORDERS, small_dir)


def test_update_merge_handles_out_of_order_interrupted_and_repeated_runs(
    spark, data_dir, output_dir
):
    snapshot_df = inputs.customers(spark, data_dir)
    updates_df = inputs.load_summary_updates(spark, data_dir)
    merge_updates(snapshot_df, updates_df.filter("month(changed_at) = 8"), output_dir)
    state_table = StoredTable(spark, output_dir, "customer_state")
    count_before = state_table.read().count()
    with stopped_before_commit("customer_state", version=2):
        merge_updates(snapshot_df, updates_df, output_dir)
    assert state_table.read().count() == count_before
    merged_df = merge_updates(
        snapshot_df, updates_df.filter("month(changed_at) != 8"), output_dir
    )
    assert_matches_sql(merged_df, upkeep_sql.MERGE_SUMMARY_UPDATES, data_dir)


def test_merges_late_arriving_orders_and_updates(spark, data_dir, output_dir):
    snapshot_df = inputs.customers(spark, data_dir)
    orders_df = inputs.order_log(spark, data_dir)
    updates_df = inputs.load_summary_updates(spark, data_dir)
    for id_filter in ("> 100", "<= 100"):
        batch_df = orders_df.filter(f"order_id {id_filter}")
        totals_df = merge_orders(snapshot_df, batch_df, output_dir, inputs.SNAPSHOT_END)
        customers_df = merge_updates(
            snapshot_df, updates_df.filter(f"update_id {id_filter}"), output_dir
        )
    totals_df = totals_df.drop("order_channel", "interested_in_categories_12")
    assert_matches_sql(totals_df, upkeep_sql.MERGE_NEW_ORDERS, data_dir)
    assert_matches_sql(customers_df, upkeep_sql.MERGE_SUMMARY_UPDATES, data_dir)


def test_invalid_updates_are_quarantined_once(spark, output_dir):
    rows = [
        update(1, "upsert", "2021-07-01", customer(None)),
        update(2, "upsert", None, customer("a")),
        update(3, "merge", "2021-07-01", customer("a")),
    ]
    snapshot_df = table(spark, "customer_summary", [])
    updates_df = table(spark, "summary_updates", rows * 2)
    for _ in range(2):
        assert merge_updates(snapshot_df, updates_df, output_dir).isEmpty()
    quarantined_df = (
        StoredTable(spark, output_dir, "unusable_updates")
        .read()
        .select("update_id", "reason")
    )
    assert_same_rows(
        quarantined_df, [(1, "no_id"), (2, "no_time"), (3, "unknown_change_type")]
    )


def test_repeat_buyers_with_invalid_features_are_quarantined(spark, output_dir):
    invalid_rows = [
        customer("fractional_orders", orders=(1.5, 1.0)),
        customer("no_spend", spend=(0.0, 0.0)),
        customer("missing_date", first="unknown"),
        customer("dates_reversed", first="2021-02-01"),
        customer("after_analysis_date", last="2021-06-02"),
    ]
    valid_rows = [
        customer("fit"),
        customer("one", orders=(1, 0)),
        customer("none", orders=(0, 0)),
    ]
    customers_df = table(spark, "customer_summary", invalid_rows + valid_rows)
    features_df = publish_features(customers_df, output_dir, inputs.ANALYSIS_DATE)
    assert_same_rows(features_df, [("fit", 366 / 7, 517 / 7, 3.0, 10.0)])
    quarantined_df = StoredTable(spark, output_dir, "unfit_customers").read()
    expected = [(row["master_id"],) * 2 for row in invalid_rows]
    assert_same_rows(quarantined_df.select("customer_id", "unfit_reason"), expected)


def test_backfill_resumes_and_rebuilds_selected_months(spark, output_dir):
    def run_backfill(rows, **kwargs):
        history_df = backfill_segments(
            table(spark, "order_log", rows), output_dir, months, **kwargs
        )
        return history_df.selectExpr("month(as_of)", "master_id", "recency", "segment")

    months = month_starts(date(2021, 2, 1), date(2021, 4, 1))
    rows = [order(1, "a", "2021-01-31 12:00"), order(2, "b", "2021-02-01 00:00")]
    with stopped_before_commit("segment_history", version=2):
        run_backfill(rows, months_per_commit=2)

    # February has only one customer, so it produces no rows. March is already committed, so it
    # excludes the late-arriving order.
    rows.append(order(3, "a", "2021-02-27 00:00"))
    april_rows = [(4, "a", 33, "champions"), (4, "b", 59, "hibernating")]
    march_rows = [(3, "a", 28, "new_customers"), (3, "b", 28, "champions")]
    assert_same_rows(run_backfill(rows), march_rows + april_rows)
    rebuilt_df = run_backfill(rows, rebuild=[date(2021, 3, 1)])
    assert_same_rows(
        rebuilt_df, [(3, "a", 2, "champions"), (3, "b", 28, "hibernating"), *april_rows]
    )


def test_backfill_computes_quintiles_once_for_all_commits(spark, output_dir):
    rows = [
        *[order(1, "a", "2021-01-31 12:00")] * 2,
        order(1, "a", "2021-03-14 02:30"),
        order(2, "", "2021-01-01 00:00"),
        order(3, None, "2021-01-05"),
        order(4, "no sale", None),
        order(5, "no sale", "2021-01-05", amount_minor=None),
    ]
    months = [date(2021, 4, 1), date(2021, 1, 1), date(2021, 2, 1)]
    with patch.object(quantiles, "locate", wraps=quantiles.locate) as locate_spy:
        backfill_segments(
            table(spark, "order_log", rows), output_dir, months, months_per_commit=1
        )
    history = HistoryTable(spark, output_dir, "segment_history")
    assert len(history.table.versions()) == 3
    assert_same_rows(
        history.read().selectExpr(
            "month(as_of)", "master_id", "recency", "frequency", "segment"
        ),
        [
            (2, "", 31, 1.0, "hibernating"),
            (2, "a", 0, 1.0, "champions"),
            (4, "", 90, 1.0, "hibernating"),
            (4, "a", 17, 2.0, "champions"),
        ],
    )
    assert locate_spy.call_count == 1


def test_reading_history_without_committed_dates_raises(spark, output_dir):
    with pytest.raises(FileNotFoundError):
        HistoryTable(spark, output_dir, "segment_history").read()


def test_backfill_requires_month_start_dates(spark, output_dir):
    with pytest.raises(ValueError, match="first day"):
        backfill_segments(table(spark, "order_log", []), output_dir, [date(2021, 1, 2)])


def test_each_refit_matches_reference_fit_on_prior_sales(spark, shop_dir, tmp_path):
    orders = pq.read_table(f"{shop_dir}/order_log.parquet")
    expected = []
    for as_of in models.REFIT_DATES:
        input_dir = tmp_path / as_of.isoformat()
        add_parquet_file(
            input_dir,
            "order_log",
            orders.filter(pc.field("ordered_at") < as_of).to_pylist(),
        )
        features_cte = build_features_cte("rolled_up", f"DATE '{as_of}'")
        sql = f"WITH rolled_up AS ({upkeep_sql.ORDER_ROLLUP}), {features_cte} FROM features"
        features_pdf = run_sql(sql, str(input_dir)).df()
        params = [
            *brute_force.fit_purchases(features_pdf),
            *brute_force.fit_spend(features_pdf),
        ]
        expected.append((as_of, len(features_pdf), *params))
    assert_same_rows(
        models.rolling_model_refit(spark, shop_dir), expected, tolerance=1e-4
    )


def test_refit_without_buyers_is_recorded_and_not_recomputed(
    spark, small_dir, output_dir
):
    as_of = date(2021, 1, 1)
    for orders_df in (
        table(spark, "order_log", []),
        inputs.order_log(spark, small_dir),
    ):
        history_df = refit_models(orders_df, output_dir, [as_of])
        assert_same_rows(
            history_df.select("as_of", "customers", "r", "p"), [(as_of, 0, None, None)]
        )
