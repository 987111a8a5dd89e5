"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

import random
from dataclasses import replace
from unittest.mock import patch

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from patronage.operators.ranking import last_per_key
from patronage.plans import inputs, streams_sql
from patronage.plans.inputs import ANALYSIS_DATE, DEFAULT_VALUATION
from patronage.sources.stored import StoredTable
from patronage.sources.tables import stream_table
from patronage.streaming import orders, tables, updates
from patronage.streaming.deliveries import load_arriving_files
from patronage.streaming.replays import drop_local_duplicates
from patronage.streaming.sinks import MicroBatchTable
from tests import builders
from tests.builders import HEADER, add_parquet_file, csv_line, customer, frame, update
from tests.compare import assert_matches_sql, assert_same_rows, count_shuffled_rows
from tests.interruptions import stopped_before_commit

# Output table -> (source table, job taking (snapshot, stream, output_dir), reference SQL).
STREAMS = {
    "live_customers": (
        "summary_updates",
        updates.keep_customers_current,
        streams_sql.STREAM_SUMMARY_UPSERT,
    ),
    "segment_scores": (
        "summary_updates",
        lambda *args: updates.score_segments(*args, ANALYSIS_DATE),
        streams_sql.STREAM_SEGMENT_SCORING,
    ),
    "value_scores": (
        "summary_updates",
        lambda snapshot_df, *args: updates.score_value(
            snapshot_df,
            *args,
            replace(DEFAULT_VALUATION, months=1 if snapshot_df.isEmpty() else 6),
        ),
        streams_sql.STREAM_CLV_SCORING,
    ),
    "running_totals": (
        "order_log",
        lambda _, *args: orders.maintain_customer_totals(*args),
        streams_sql.STREAM_CUSTOMER_TOTALS,
    ),
    "daily_channel_sales": (
        "order_log",
        lambda _, *args: orders.maintain_daily_channel_sales(*args),
        streams_sql.STREAM_DAILY_CHANNEL_SALES,
    ),
    "reactivations": (
        "order_log",
        lambda *args: orders.maintain_reactivations(*args, ANALYSIS_DATE),
        streams_sql.STREAM_REACTIVATED_CUSTOMERS,
    ),
    "activity_spells": (
        "order_log",
        lambda _, *args: orders.maintain_activity_sessions(*args),
        streams_sql.STREAM_ACTIVITY_SPELLS,
    ),
}


@pytest.mark.parametrize("table", STREAMS)
def test_handles_out_of_order_and_replayed_input_across_restart(
    spark, data_dir, tmp_path, output_dir, table
):
    source, job, sql = STREAMS[table]
    rows = pq.read_table(f"{data_dir}/{source}.parquet").to_pylist()
    random.Random(1).shuffle(rows)
    third = len(rows) // 3
    add_parquet_file(tmp_path, source, rows[: 2 * third])
    add_parquet_file(tmp_path, source, rows[third:])

    def run_job(snapshot_df):
        return job(
            snapshot_df, stream_table(spark, str(tmp_path), source, 1), output_dir
        )

    snapshot_df = inputs.customers(spark, data_dir)
    with stopped_before_commit(table, version=3 if table == "live_customers" else 2):
        run_job(snapshot_df)
    # State initialised on the first run must persist even if the arguments change on restart.
    assert_matches_sql(run_job(snapshot_df.limit(0)), sql, data_dir)


@pytest.mark.parametrize(
    ("table", "column"),
    [
        *((table, "year_half") for table in STREAMS),
        ("daily_channel_sales", "order_channel"),
    ],
)
def test_handles_partitioned_input_across_restart(
    spark, small_dir, tmp_path, output_dir, table, column
):
    source, job, sql = STREAMS[table]
    rows = pq.read_table(f"{small_dir}/{source}.parquet")
    if column == "year_half":
        rows = rows.append_column(column, pc.divide(pc.month(rows["received_at"]), 7))
    snapshot_df = inputs.customers(spark, small_dir)
    # Micro-batches must not checkpoint DataFrames, as only some sessions clean up those files.
    with patch.object(
        type(snapshot_df), "checkpoint", side_effect=AssertionError("checkpointed")
    ):
        for new_rows in (rows[:-40], rows[-60:]):
            pq.write_to_dataset(new_rows, tmp_path / f"{source}.parquet", [column])
            files_per_batch = 1 if column == "year_half" else 10
            stream_df = stream_table(spark, str(tmp_path), source, files_per_batch)
            result = job(snapshot_df, stream_df, output_dir)
    assert_matches_sql(result, sql, small_dir)


def test_reading_live_customers_shuffles_only_changed_rows(spark, tmp_path, output_dir):
    snapshot_df = builders.table(
        spark, "customer_summary", [customer(str(n)) for n in range(300)]
    )
    add_parquet_file(
        tmp_path, "summary_updates", [update(1, "delete", "2021-07-02", customer("7"))]
    )
    updates_df = stream_table(spark, str(tmp_path), "summary_updates")
    live_df = updates.keep_customers_current(snapshot_df, updates_df, output_dir)
    assert count_shuffled_rows(live_df, "master_id") == 2 and live_df.count() == 299


def test_late_upsert_does_not_undo_delete_and_invalid_updates_are_quarantined_once(
    spark, tmp_path, output_dir
):
    invalid_update = update(3, "merge", "2021-07-03", customer("a"))
    for change in ((1, "delete", "2021-07-02"), (2, "upsert", "2021-07-01")):
        add_parquet_file(
            tmp_path,
            "summary_updates",
            [update(*change, customer("a")), invalid_update],
        )
        snapshot_df = builders.table(
            spark, "customer_summary", [customer("a"), customer("b")]
        )
        updates_df = stream_table(spark, str(tmp_path), "summary_updates")
        updates.keep_customers_current(snapshot_df, updates_df, output_dir)
    assert_same_rows(
        tables.live_customers(spark, output_dir).read().select("master_id"), [("b",)]
    )
    quarantined_df = tables.quarantined_updates(spark, output_dir).read()
    assert_same_rows(
        quarantined_df.select("update_id", "reason"), [(3, "unknown_change_type")]
    )


def test_batch_committed_before_failure_is_not_duplicated_on_restart(
    spark, small_dir, tmp_path, output_dir, monkeypatch
):
    def run_job():
        stream_df = stream_table(spark, str(tmp_path), "summary_updates")
        snapshot_df = inputs.customers(spark, small_dir)
        return updates.score_segments(snapshot_df, stream_df, output_dir, ANALYSIS_DATE)

    def add_then_fail(*args, original_add=MicroBatchTable.add):
        original_add(*args)
        raise InterruptedError("stopped on purpose")

    rows = pq.read_table(f"{small_dir}/summary_updates.parquet").to_pylist()
    add_parquet_file(tmp_path, "summary_updates", rows[:200])
    with monkeypatch.context() as patcher, pytest.raises(Exception, match="on purpose"):
        patcher.setattr(MicroBatchTable, "add", add_then_fail)
        run_job()
    add_parquet_file(tmp_path, "summary_updates", rows[100:])
    assert_matches_sql(run_job(), streams_sql.STREAM_SEGMENT_SCORING, small_dir)


def test_ingests_each_file_exactly_once(spark, tmp_path, output_dir):
    def write_csv(name, *lines):
        (landing_dir / name).write_text("\n".join([HEADER, *lines]))

    def ingest():
        accepted_df = load_arriving_files(
            spark, str(landing_dir), output_dir, files_per_batch=1
        )
        return accepted_df.select("file_name", "master_id")

    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    assert ingest().isEmpty()
    # Synthetic records; the last one is intentionally malformed.
    write_csv("a.csv", csv_line("x"), csv_line("x"), "", HEADER)
    with stopped_before_commit("accepted_lines", version=2):
        ingest()
    write_csv("b.csv", csv_line("x", online_orders="9"))
    write_csv("_north.csv", csv_line("y"))
    assert_same_rows(ingest(), [("a.csv", "x"), ("a.csv", "x"), ("b.csv", "x")])
    quarantined_df = StoredTable(spark, output_dir, "quarantined_lines").read()
    assert_same_rows(quarantined_df, [("a.csv", HEADER, "bad_number")])
    assert_same_rows(
        StoredTable(spark, output_dir, "skipped_files").read(), [("_north.csv",)]
    )


def test_deduplicates_hot_key_within_partitions_before_shuffle(spark):
    events_df = spark.range(0, 9000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, -1, id) AS event_id"
    )
    deduped_df = drop_local_duplicates(events_df, "event_id")
    assert deduped_df.filter("event_id = -1").count() == 3
    assert_same_rows(deduped_df.distinct(), events_df.distinct())


def test_compacts_batches_without_rewriting_base_version(spark, output_dir):
    def get_latest_records(df):
        return last_per_key(df, ["k"], ["v"])

    table = MicroBatchTable(spark, output_dir, "t", get_latest_records, fan_in=2)
    base_version = table.stored.replace(
        frame(spark, "k string, v int", [("a", -1), ("z", -1)])
    )
    version_counts = []
    for batch_id, key in enumerate("abaca"):
        table.add(frame(spark, "k string, v int", [(key, batch_id)]), batch_id)
        version_counts.append(len(table.stored.versions()))
    assert version_counts == [2, 2, 3, 2, 3]
    assert table.stored.versions()[0] == base_version
    assert_same_rows(table.read(), [("a", 4), ("b", 1), ("c", 3), ("z", -1)])


def test_stream_does_not_modify_session_config(spark, tmp_path, output_dir):
    original_conf = spark.conf.getAll
    (tmp_path / "order_log.parquet").mkdir()
    empty_stream_df = stream_table(spark, str(tmp_path), "order_log")
    assert orders.maintain_customer_totals(empty_stream_df, output_dir).isEmpty()
    assert spark.conf.getAll == original_conf
