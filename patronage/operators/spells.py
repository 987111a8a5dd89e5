"""Sessionize each customer's sales into spells, split where an inactivity gap is exceeded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.schema import CUSTOMER_ID, MINOR_UNITS

INACTIVITY_GAP_DAYS = 90


def build_partial_spells(
    sales: DataFrame, silence_days: int = INACTIVITY_GAP_DAYS
) -> DataFrame:
    """Pre-aggregate sales into one partial spell per customer and ``silence_days``-day bucket.

    Sales in the same bucket always belong to the same spell, so this is lossless and reduces even
    the most active account to a few rows per year.
    """
    time_bucket = F.expr(f"floor(unix_date(date(ordered_at)) / {silence_days}) AS slot")
    single_sale_spells = sales.selectExpr(
        "*", "ordered_at AS spell_start", "ordered_at AS spell_end", "1L AS sale_count"
    )
    return (
        single_sale_spells.groupBy(CUSTOMER_ID, time_bucket)
        .agg(*_build_spell_aggregates())
        .drop("slot")
    )


def merge_spells(
    pieces: DataFrame, silence_days: int = INACTIVITY_GAP_DAYS
) -> DataFrame:
    """Merge partial spells that overlap or are within ``silence_days``. The result can be merged again."""
    window_sql = f"PARTITION BY {CUSTOMER_ID} ORDER BY spell_start, spell_end"
    max_previous_end = f"max(spell_end) OVER ({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        pieces.selectExpr(
            "*",
            f"spell_start - {max_previous_end} > INTERVAL {silence_days} DAYS AS opens",
        )
        .selectExpr("*", f"count_if(opens) OVER ({window_sql}) AS spell")
        .groupBy(CUSTOMER_ID, "spell")
        .agg(*_build_spell_aggregates())
        .drop("spell")
    )


def spell_report(
    spells: DataFrame, silence_days: int = INACTIVITY_GAP_DAYS
) -> DataFrame:
    """Return spells with their revenue and a ``lapsed`` flag.

    A spell is lapsed if it ended more than ``silence_days`` before the latest sale of any customer.
    """
    latest_sale = spells.selectExpr("max(spell_end)").scalar()
    return spells.withColumn("latest_sale", latest_sale).selectExpr(
        CUSTOMER_ID,
        "spell_start",
        "spell_end",
        "sale_count",
        f"amount_minor / {MINOR_UNITS} AS revenue",
        f"latest_sale - spell_end > INTERVAL {silence_days} DAYS AS lapsed",
    )


def _build_spell_aggregates() -> list[Column]:
    return [
        F.expr("min(spell_start) AS spell_start"),
        F.expr("max(spell_end) AS spell_end"),
        F.expr("sum(sale_count) AS sale_count"),
        F.expr("sum(amount_minor) AS amount_minor"),
    ]
