"""Incremental merges into a stored customer table from the order log or a change feed.

Both merges bootstrap from a snapshot on the first run and read their own table afterwards. They
are idempotent and safe to interrupt: readers see the previous version until the new one commits.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.changes import (
    add_changes,
    current_customers,
    snapshot_as_changes,
    unusable_updates,
    filter_valid_changes,
)
from patronage.operators.key_filters import merge_changed_keys
from patronage.operators.orders import (
    add_sales,
    filter_orders_between,
    build_initial_totals,
    select_summary_sales,
)
from patronage.schema import CUSTOMER_ID
from patronage.session import run_concurrently
from patronage.sources.stored import StoredTable
from patronage.sources.tables import read_files, list_table_files


def merge_order_files(
    snapshot: DataFrame, data_dir: str, output_dir: str, since: date
) -> DataFrame:
    """Run ``merge_orders`` on only the new or modified order log files.

    Files are recorded in ``merged_files`` after they are merged. If the job stops before then,
    they are simply reprocessed on the next run.
    """
    spark = snapshot.sparkSession
    merged_files = StoredTable(spark, output_dir, "merged_files")
    files = list_table_files(spark, data_dir, "order_log").withColumn(
        "since", F.lit(since)
    )
    if (
        merged_files.exists()
        and StoredTable(spark, output_dir, "customer_totals").exists()
    ):
        files = files.join(merged_files.read(), files.columns, "anti")
    new_files = files.toArrow()
    orders = read_files(spark, data_dir, "order_log", new_files["path"].to_pylist())
    totals = merge_orders(snapshot, orders, output_dir, since)
    if len(new_files):
        merged_files.append(spark.createDataFrame(new_files, files.schema))
    return totals


def merge_orders(
    snapshot: DataFrame, order_log: DataFrame, output_dir: str, since: date
) -> DataFrame:
    """Merge sales on or after ``since`` into ``customer_totals`` and return the table.

    Each merge first appends its new sales to ``merged_sales``. The totals commit then records the
    versions it includes, so each sale is counted exactly once even if the job stops in between.
    Duplicates of an order share a timestamp, so deduplication only reads the ``order_day``
    partitions that appear in the input.
    """
    spark = snapshot.sparkSession
    totals_table = StoredTable(spark, output_dir, "customer_totals")
    sales_table = StoredTable(spark, output_dir, "merged_sales")
    applied_versions = totals_table.notes().get("counted_sales", [])

    orders = filter_orders_between(order_log, since)
    order_day_sql = "date(ordered_at) AS order_day"
    new_sales = select_summary_sales(orders).selectExpr("*", order_day_sql)
    if applied_versions:
        order_days = (
            orders.selectExpr(order_day_sql)
            .distinct()
            .toArrow()["order_day"]
            .to_pylist()
        )
        existing_sales = sales_table.read(applied_versions).filter(
            F.col("order_day").isin(order_days)
        )
        new_sales = new_sales.join(existing_sales, "order_id", "anti")
    version = sales_table.append(
        new_sales.hint("rebalance", "order_day"), partition_by=["order_day"]
    )
    new_sales = sales_table.read([version])
    if not applied_versions or not new_sales.isEmpty():
        current_totals = (
            totals_table.read() if applied_versions else build_initial_totals(snapshot)
        )
        merged = merge_changed_keys(current_totals, new_sales, CUSTOMER_ID, add_sales)
        totals_table.replace(merged, {"counted_sales": [*applied_versions, version]})
    return totals_table.read()


def merge_updates(
    snapshot: DataFrame, updates: DataFrame, output_dir: str
) -> DataFrame:
    """Apply a change feed to ``customer_state`` and return the non-deleted customers.

    Invalid updates are deduplicated and quarantined in ``unusable_updates``.
    """
    spark = snapshot.sparkSession

    def upsert_changes() -> DataFrame:
        table = StoredTable(spark, output_dir, "customer_state")
        current_state = (
            table.read() if table.exists() else snapshot_as_changes(snapshot)
        )
        merged = merge_changed_keys(
            current_state, filter_valid_changes(updates), CUSTOMER_ID, add_changes
        )
        return table.read([table.replace(merged)])

    def quarantine_invalid_updates() -> None:
        table = StoredTable(spark, output_dir, "unusable_updates")
        invalid_updates = unusable_updates(updates).distinct()
        if table.exists():
            invalid_updates = invalid_updates.join(table.read(), "update_id", "anti")
        table.append(invalid_updates)

    return current_customers(
        run_concurrently(spark, upsert_changes, quarantine_invalid_updates)[0]
    )
