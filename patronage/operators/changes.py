"""Apply a change feed of upserts and deletes to the customer table.

The stored state is the latest change per customer, including deletes as tombstones. The merge is
order-independent and idempotent, so changes can be batched arbitrarily, replayed, or arrive late.
"""

from pyspark.sql import DataFrame

from patronage.operators.key_filters import merge_changed_keys
from patronage.operators.prepare import with_finite_numbers
from patronage.operators.ranking import last_per_key
from patronage.schema import CUSTOMER_ID, ORDER_DATE_COLUMNS, SUMMARY_COLUMNS

_ORDERING_COLUMNS = ("changed_at", "update_id")
_CHANGE_COLUMNS = (*SUMMARY_COLUMNS, *_ORDERING_COLUMNS, "change_type")

_IS_VALID_CHANGE = f"{CUSTOMER_ID} IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('upsert', 'delete')"


def apply_updates(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the customer table with the updates applied and a ``last_update_id`` column."""
    snapshot = snapshot_as_changes(customers)
    changes = filter_valid_changes(updates)
    return current_customers(
        merge_changed_keys(snapshot, changes, CUSTOMER_ID, add_changes)
    )


def add_changes(winners: DataFrame, changes: DataFrame) -> DataFrame:
    return winning_changes(winners.unionByName(changes))


def filter_valid_changes(updates: DataFrame) -> DataFrame:
    return updates.filter(_IS_VALID_CHANGE).select(*_CHANGE_COLUMNS)


def unusable_updates(updates: DataFrame) -> DataFrame:
    """Return the invalid updates, each with its rejection ``reason``."""
    return updates.filter(f"({_IS_VALID_CHANGE}) IS NOT TRUE").selectExpr(
        "*",
        f"""CASE WHEN {CUSTOMER_ID} IS NULL THEN 'no_id'
                 WHEN changed_at IS NULL THEN 'no_time'
                 ELSE 'unknown_change_type' END AS reason""",
    )


def snapshot_as_changes(customers: DataFrame) -> DataFrame:
    """Convert snapshot rows to upserts with a null timestamp, so any real change overrides them."""
    return customers.selectExpr(
        *(
            f"string({c}) AS {c}" if c in ORDER_DATE_COLUMNS else c
            for c in SUMMARY_COLUMNS
        ),
        "cast(NULL AS timestamp_ntz) AS changed_at",
        "bigint(NULL) AS update_id",
        "'upsert' AS change_type",
    )


def winning_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each customer, breaking ties by highest ``update_id``."""
    return last_per_key(changes, [CUSTOMER_ID], _ORDERING_COLUMNS)


def current_customers(winners: DataFrame) -> DataFrame:
    """Return the customers whose latest change is not a delete."""
    upserts = winners.filter("change_type = 'upsert'")
    return with_finite_numbers(
        upserts.selectExpr(*SUMMARY_COLUMNS, "update_id AS last_update_id")
    )
