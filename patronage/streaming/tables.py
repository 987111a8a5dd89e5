"""Keyed tables maintained by the streaming jobs. ``read()`` is safe while a stream is running."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.changes import current_customers, winning_changes
from patronage.operators.orders import first_sales
from patronage.operators.ranking import last_per_key
from patronage.operators.spells import merge_spells, spell_report
from patronage.schema import CHANNEL, CUSTOMER_ID
from patronage.streaming.sinks import MicroBatchTable


def live_customers(spark: SparkSession, output_dir: str) -> MicroBatchTable:
    return MicroBatchTable(
        spark,
        output_dir,
        "live_customers",
        winning_changes,
        current_customers,
        CUSTOMER_ID,
    )


def quarantined_updates(spark: SparkSession, output_dir: str) -> MicroBatchTable:
    return MicroBatchTable(spark, output_dir, "quarantined_updates", DataFrame.distinct)


def running_totals(spark: SparkSession, output_dir: str) -> MicroBatchTable:
    return _get_aggregate_table(spark, output_dir, "running_totals", [CUSTOMER_ID])


def daily_channel_sales(spark: SparkSession, output_dir: str) -> MicroBatchTable:
    return _get_aggregate_table(
        spark, output_dir, "daily_channel_sales", ["order_day", CHANNEL]
    )


def reactivations(spark: SparkSession, output_dir: str) -> MicroBatchTable:
    return MicroBatchTable(
        spark, output_dir, "reactivations", first_sales, key=CUSTOMER_ID
    )


def activity_spells(spark: SparkSession, output_dir: str) -> MicroBatchTable:
    return MicroBatchTable(
        spark, output_dir, "activity_spells", merge_spells, spell_report, CUSTOMER_ID
    )


def _get_aggregate_table(
    spark: SparkSession, output_dir: str, name: str, keys: Sequence[str]
) -> MicroBatchTable:
    """Return a table that upserts a streaming aggregate, keeping the latest batch's row per key."""
    get_latest_records = partial(last_per_key, keys=keys, order=["batch_id"])
    return MicroBatchTable(
        spark,
        output_dir,
        name,
        get_latest_records,
        lambda df: df.drop("batch_id"),
        keys[0],
    )
