"""Preprocessing for every analysis: parse dates, replace non-finite numbers and add totals."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.cleaning import (
    finite_or_null,
    parse_date_strict,
    parse_timestamp_strict,
)
from patronage.functions.sql_text import literal, quoted
from patronage.operators.shaping import create_local_dataframe, build_summary_rows
from patronage.schema import (
    LAST_ORDER_DATE,
    OFFLINE_ORDERS,
    OFFLINE_SPEND,
    ONLINE_ORDERS,
    ONLINE_SPEND,
)

log = logging.getLogger(__name__)

# Days between the latest order and the default analysis date.
ANALYSIS_LAG_DAYS = 2

TIME_COLUMNS = ("updated_at",)


def prepare_customer_summary(customers: DataFrame) -> DataFrame:
    """Parse dates, replace non-finite numbers with null and add totals. Other columns are unchanged."""
    return with_totals(with_finite_numbers(with_parsed_dates(customers)))


def with_finite_numbers(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    return df.withColumns(
        {column: finite_or_null(column) for column in get_float_columns(df)}
    )


def with_totals(customers: DataFrame) -> DataFrame:
    """Add ``total_order`` and ``total_value`` as online plus offline, or null if either is null."""
    return customers.withColumns(
        {
            "total_order": F.expr(f"{ONLINE_ORDERS} + {OFFLINE_ORDERS}"),
            "total_value": F.expr(f"{ONLINE_SPEND} + {OFFLINE_SPEND}"),
        }
    )


def with_parsed_dates(
    df: DataFrame, timestamp_columns: Sequence[str] = TIME_COLUMNS
) -> DataFrame:
    """Parse string columns with ``date`` in their name: as timestamps if in ``timestamp_columns``, else as dates."""
    return df.withColumns(_build_date_parsers(df, timestamp_columns))


def unreadable_dates(
    df: DataFrame, timestamp_columns: Sequence[str] = TIME_COLUMNS
) -> DataFrame:
    """Count the non-null values in each date column that fail to parse."""
    parsers = _build_date_parsers(df, timestamp_columns)
    if not parsers:
        return create_local_dataframe(
            df.sparkSession, [], "column_name string, unreadable_count bigint"
        )
    parse_failures_df = df.select(
        [
            (F.col(quoted(c)).isNotNull() & parsed.isNull()).alias(c)
            for c, parsed in parsers.items()
        ]
    )
    rows = [
        {
            "column_name": literal(column),
            "unreadable_count": f"count_if({quoted(column)})",
        }
        for column in parsers
    ]
    return build_summary_rows(parse_failures_df, rows)


def get_default_analysis_date(customers: DataFrame) -> date:
    """Return the date two days after the latest order in the table."""
    latest_date = (
        with_parsed_dates(customers)
        .agg(F.expr(f"date(max({LAST_ORDER_DATE}))"))
        .first()[0]
    )
    if latest_date is None:
        raise ValueError(
            f"No readable {LAST_ORDER_DATE} to derive the analysis date from"
        )
    as_of = latest_date + timedelta(days=ANALYSIS_LAG_DAYS)
    log.info(
        "The latest order is from %s, so the analysis date is %s", latest_date, as_of
    )
    return as_of


def get_float_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type in ("double", "float")]


def _build_date_parsers(
    df: DataFrame, timestamp_columns: Sequence[str]
) -> dict[str, Column]:
    return {
        name: (
            parse_timestamp_strict(name)
            if name in timestamp_columns
            else parse_date_strict(name)
        )
        for name, data_type in df.dtypes
        if "date" in name and data_type == "string"
    }
