"""Data profiling: table shape, missing values, distributions and data quality checks."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from patronage.functions.cleaning import parse_date_strict
from patronage.functions.sql_text import literal, quoted
from patronage.operators.prepare import (
    ANALYSIS_LAG_DAYS,
    prepare_customer_summary,
    with_finite_numbers,
    with_parsed_dates,
)
from patronage.operators.quantiles import (
    Distribution,
    compute_distributions,
    percents_to_fractions,
)
from patronage.operators.ranking import with_position
from patronage.operators.shaping import inline_sql, build_summary_rows
from patronage.schema import (
    AMOUNT_COLUMNS,
    CHANNEL,
    CUSTOMER_ID,
    FIRST_ORDER_DATE,
    INTERESTS,
    LAST_ORDER_DATE,
    OFFLINE_ORDERS,
    ONLINE_ORDERS,
)

QUARTILES = (25, 50, 75)
# Percentiles that show where outliers begin in the upper tail.
TAIL_PERCENTILES = (1, 5, 25, 50, 75, 90, 95, 96, 97, 98, 99)


def table_shape(df: DataFrame) -> DataFrame:
    """Return the row and column counts."""
    return df.selectExpr("count(*) AS row_count", f"{len(df.columns)} AS column_count")


def get_column_info(df: DataFrame) -> DataFrame:
    """Return each column's position, type and null count. NaN and infinities count as null."""
    return build_summary_rows(
        with_finite_numbers(df), list(_build_column_info_exprs(df).values())
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Extend ``get_column_info`` with the mean, standard deviation, range and quartiles of numeric columns."""
    distributions = compute_distributions(
        df, get_numeric_columns(df), percents_to_fractions(*QUARTILES)
    )
    rows = [
        {
            **info_exprs,
            **_build_numeric_aggregates(distributions.get(column), QUARTILES),
        }
        for column, info_exprs in _build_column_info_exprs(df).items()
    ]
    return build_summary_rows(with_finite_numbers(df), rows)


def describe_numeric_columns(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    percentiles: Sequence[float] = QUARTILES,
) -> DataFrame:
    """Return the count, mean, sample standard deviation, range and exact percentiles per column.

    ``columns`` defaults to all numeric columns.
    """
    columns = columns or get_numeric_columns(df)
    if not columns:
        raise ValueError("The table has no numeric column to describe")
    distributions = compute_distributions(
        df, columns, percents_to_fractions(*percentiles)
    )
    rows = [
        {
            "column_name": literal(column),
            "value_count": f"count({quoted(column)})",
            **_build_numeric_aggregates(distributions[column], percentiles),
        }
        for column in columns
    ]
    return build_summary_rows(with_finite_numbers(df), rows)


def describe_date_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the range, quartiles and mean of date string columns, rounded down to whole days."""
    day_columns = {column: f"_day_{i}" for i, column in enumerate(columns)}
    epoch_days_df = df.withColumns(
        {
            day_column: F.unix_date(parse_date_strict(c))
            for c, day_column in day_columns.items()
        }
    )
    distributions = compute_distributions(
        epoch_days_df, list(day_columns.values()), percents_to_fractions(*QUARTILES)
    )

    def to_date_sql(epoch_day: float | None) -> str:
        return f"date_from_unix_date({'NULL' if epoch_day is None else math.floor(epoch_day)})"

    def build_row(column: str, day_column: str) -> dict[str, str]:
        floored_mean_sql = f"(sum({day_column}) - pmod(sum({day_column}), count({day_column}))) div count({day_column})"
        quartiles = zip(QUARTILES, percents_to_fractions(*QUARTILES))
        return {
            "column_name": literal(column),
            "value_count": f"count({day_column})",
            "unreadable_count": f"count({quoted(column)}) - count({day_column})",
            "min_date": f"date_from_unix_date(min({day_column}))",
            **{
                f"p{p}_date": to_date_sql(distributions[day_column].quantile(level))
                for p, level in quartiles
            },
            "max_date": f"date_from_unix_date(max({day_column}))",
            "mean_date": f"date_from_unix_date(int({floored_mean_sql}))",
        }

    return build_summary_rows(
        epoch_days_df,
        [build_row(column, day_column) for column, day_column in day_columns.items()],
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count customers per non-null value of each column, ranked by descending frequency."""
    unpivot_exprs = [
        {"column_name": literal(c), "value_text": f"string({quoted(c)})"}
        for c in columns
    ]
    counts_df = (
        df.selectExpr(inline_sql(unpivot_exprs))
        .filter("value_text IS NOT NULL")
        .groupBy("column_name", "value_text")
        .agg(F.expr("count(*) AS customers"))
    )
    sort_order = [F.desc("customers"), "value_text"]
    return with_position(
        counts_df, sort_order, "count_position", groups=["column_name"]
    )


def build_customer_overview(customers: DataFrame) -> DataFrame:
    """Return the table shape, exact customer count, latest order date and derived analysis date."""
    any_null_sql = " OR ".join(
        f"{quoted(column)} IS NULL" for column in customers.columns
    )
    flagged_df = with_finite_numbers(customers).selectExpr(
        CUSTOMER_ID, LAST_ORDER_DATE, f"{any_null_sql} AS gaps"
    )
    return with_parsed_dates(flagged_df).selectExpr(
        "count(*) AS row_count",
        f"{len(customers.columns)} AS column_count",
        f"count(DISTINCT {CUSTOMER_ID}) AS distinct_customers",
        "count_if(gaps) > 0 AS has_nulls",
        f"max({LAST_ORDER_DATE}) AS latest_order_date",
        f"date_add(max({LAST_ORDER_DATE}), {ANALYSIS_LAG_DAYS}) AS analysis_date",
    )


def build_quality_report(customers: DataFrame, as_of: date) -> DataFrame:
    """Count the customers that fail each data quality check for the segmentation and models."""
    checks = {
        "missing_channel": f"{CHANNEL} IS NULL",
        "missing_interests": f"{INTERESTS} IS NULL",
        "missing_date": f"{FIRST_ORDER_DATE} IS NULL OR {LAST_ORDER_DATE} IS NULL",
        "dates_reversed": f"{FIRST_ORDER_DATE} > {LAST_ORDER_DATE}",
        "after_analysis_date": f"greatest({FIRST_ORDER_DATE}, {LAST_ORDER_DATE}) > {literal(as_of)}",
        "missing_number": " OR ".join(f"{column} IS NULL" for column in AMOUNT_COLUMNS),
        "negative_number": f"least({', '.join(AMOUNT_COLUMNS)}) < 0",
        "fractional_count": " OR ".join(
            f"{column} != rint({column})" for column in (ONLINE_ORDERS, OFFLINE_ORDERS)
        ),
        "no_orders": "total_order = 0",
        "no_spend": "total_order > 0 AND total_value <= 0",
    }
    failures_df = prepare_customer_summary(customers).selectExpr(
        CUSTOMER_ID, *(f"{condition} AS {name}" for name, condition in checks.items())
    )
    rows = [
        {
            "check_name": literal(name),
            "failed_rows": f"count_if({name})",
            "failed_share": f"try_divide(count_if({name}), count(*))",
            "example_id": f"min({CUSTOMER_ID}) FILTER (WHERE {name})",
        }
        for name in checks
    ]
    return build_summary_rows(failures_df, rows)


def channel_summary(customers: DataFrame) -> DataFrame:
    """Aggregate customers, orders and spend by shopping channel, excluding null channels."""
    return (
        prepare_customer_summary(customers.filter(f"{CHANNEL} IS NOT NULL"))
        .groupBy(CHANNEL)
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("count(total_order) AS total_order_count"),
            F.expr("coalesce(sum(total_order), 0) AS total_order_sum"),
            F.expr("coalesce(sum(total_value), 0) AS total_value_sum"),
            F.expr("avg(total_value) AS total_value_mean"),
        )
    )


def get_numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def _build_column_info_exprs(df: DataFrame) -> dict[str, dict[str, str]]:
    return {
        column: {
            "column_name": literal(column),
            "column_position": str(position),
            "data_type": literal(data_type),
            "row_count": "count(*)",
            "non_null_count": f"count({quoted(column)})",
            "null_count": f"count(*) - count({quoted(column)})",
            "has_nulls": f"count(*) > count({quoted(column)})",
        }
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    }


def _build_numeric_aggregates(
    distribution: Distribution | None, percentiles: Sequence[float]
) -> dict[str, str]:
    """Build SQL for a numeric column's summary statistics. All are null for a non-numeric column."""
    value_sql = f"double({quoted(distribution.column) if distribution else 'NULL'})"
    return {
        "mean_value": f"avg({value_sql})",
        "std_value": f"stddev_samp({value_sql})",
        "min_value": f"min({value_sql})",
        **{
            _format_percentile_name(
                percent
            ): f"double({literal(distribution and distribution.quantile(level))})"
            for percent, level in zip(percentiles, percents_to_fractions(*percentiles))
        },
        "max_value": f"max({value_sql})",
    }


def _format_percentile_name(percent: float) -> str:
    """Format a percentile as a column name, e.g. ``p05`` for 5 and ``p99_9`` for 99.9."""
    whole, _, fraction = f"{percent:.12f}".rstrip("0").partition(".")
    return f"p{whole:0>2}_{fraction}".rstrip("_")
