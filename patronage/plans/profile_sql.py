"""DuckDB SQL equivalents of the profiling queries."""

from patronage.plans.inputs_sql import (
    AMOUNT_COLUMNS,
    AS_OF,
    FINITE_AMOUNTS,
    INTERESTS,
    METRICS_CTE,
    OFFLINE_ORDERS,
    ONLINE_ORDERS,
    ONLINE_SPEND,
    PREPARED_CTE,
    percentile_sql,
    strict_date_sql,
    union_all_sql,
)

_STORED_COLUMNS = (
    "master_id",
    "order_channel",
    "first_order_date",
    "last_order_date",
    *AMOUNT_COLUMNS,
    INTERESTS,
    "updated_at",
    "service_note",
)
_QUARTILES = (25, 50, 75)


def _statistics_sql(expr: str, percentiles: tuple[int, ...]) -> str:
    quantile_exprs = ", ".join(
        f"quantile_cont({expr}, {p / 100}) AS p{p:02d}" for p in percentiles
    )
    return f"""avg({expr}) AS mean_value, stddev_samp({expr}) AS std_value,
               min({expr}) AS min_value, {quantile_exprs}, max({expr}) AS max_value"""


def _describe_sql(columns: list[str], percentiles: tuple[int, ...]) -> str:
    selects = [
        f"""SELECT '{c}' AS column_name, count({c}) AS value_count,
                   {_statistics_sql(f"{c}::DOUBLE", percentiles)} FROM metrics"""
        for c in columns
    ]
    return f"WITH {METRICS_CTE} {union_all_sql(selects)}"


_COLUMN_PROFILE_SELECTS = [
    f"""SELECT '{c}' AS column_name, {position} AS column_position,
               '{"double" if c in AMOUNT_COLUMNS else "string"}' AS data_type, count(*) AS row_count,
               count({c}) AS non_null_count, count(*) - count({c}) AS null_count,
               count(*) > count({c}) AS has_nulls,
               {_statistics_sql(c if c in AMOUNT_COLUMNS else "NULL::DOUBLE", _QUARTILES)}
        FROM (SELECT * REPLACE ({FINITE_AMOUNTS}) FROM customer_summary)"""
    for position, c in enumerate(_STORED_COLUMNS, start=1)
]

CUSTOMER_PROFILE_JOB = union_all_sql(_COLUMN_PROFILE_SELECTS)

_QUALITY_CHECKS = {
    "missing_channel": "order_channel IS NULL",
    "missing_interests": f"{INTERESTS} IS NULL",
    "missing_date": "first_order_date IS NULL OR last_order_date IS NULL",
    "dates_reversed": "first_order_date > last_order_date",
    "after_analysis_date": f"first_order_date > {AS_OF} OR last_order_date > {AS_OF}",
    "missing_number": " OR ".join(f"{c} IS NULL" for c in AMOUNT_COLUMNS),
    "negative_number": " OR ".join(f"{c} < 0" for c in AMOUNT_COLUMNS),
    "fractional_count": f"{ONLINE_ORDERS} % 1 != 0 OR {OFFLINE_ORDERS} % 1 != 0",
    "no_orders": "total_order = 0",
    "no_spend": "total_order > 0 AND total_value <= 0",
}

CUSTOMER_QUALITY_REPORT = f"WITH {PREPARED_CTE} " + union_all_sql(
    [
        f"""SELECT '{name}' AS check_name, count(*) FILTER ({condition}) AS failed_rows,
                   failed_rows / nullif(count(*), 0) AS failed_share,
                   min(master_id) FILTER ({condition}) AS example_id FROM prepared"""
        for name, condition in _QUALITY_CHECKS.items()
    ]
)

TABLE_SHAPE = f"""
SELECT count(*) AS row_count, {len(_STORED_COLUMNS)} AS column_count FROM customer_summary"""

COLUMN_INFO = f"""
SELECT column_name, column_position, data_type, non_null_count FROM ({CUSTOMER_PROFILE_JOB})"""

NULL_COUNTS = f"SELECT column_name, null_count FROM ({CUSTOMER_PROFILE_JOB})"

NULL_FLAGS = f"SELECT column_name, has_nulls FROM ({CUSTOMER_PROFILE_JOB})"

HAS_NULLS = f"SELECT bool_or(has_nulls) AS has_nulls FROM ({CUSTOMER_PROFILE_JOB})"

CUSTOMER_TABLE_OVERVIEW = f"""
WITH {PREPARED_CTE}
SELECT count(*) AS row_count, {len(_STORED_COLUMNS)} AS column_count,
       count(DISTINCT master_id) AS distinct_customers, ({HAS_NULLS}) AS has_nulls,
       max(last_order_date) AS latest_order_date, max(last_order_date) + 2 AS analysis_date
FROM prepared"""

DISTINCT_CUSTOMERS = (
    "SELECT count(DISTINCT master_id) AS customers FROM customer_summary"
)

LATEST_ORDER_DATE = f"""
WITH {PREPARED_CTE} SELECT max(last_order_date) AS latest_order_date FROM prepared"""

NUMERIC_PERCENTILES = _describe_sql(
    [*AMOUNT_COLUMNS, "total_order", "total_value", "recency"],
    (1, 5, 25, 50, 75, 90, 95, 96, 97, 98, 99),
)

DESCRIBE = _describe_sql([*AMOUNT_COLUMNS, "total_order", "total_value"], _QUARTILES)

EXACT_QUANTILES = f"""
WITH {PREPARED_CTE}
SELECT order_channel, quantile_cont(total_value, 0.01) AS p01,
       quantile_cont(total_value, 0.5) AS p50, quantile_cont(total_value, 0.99) AS p99
FROM prepared WHERE order_channel IS NOT NULL AND total_value IS NOT NULL GROUP BY order_channel"""


def _epoch_day_to_date_sql(epoch_day: str) -> str:
    return f"DATE '1970-01-01' + floor({epoch_day})::INT"


_DATE_QUARTILES = ", ".join(
    f"{_epoch_day_to_date_sql(percentile_sql('d', p / 100))} AS p{p}_date"
    for p in _QUARTILES
)

DATE_COLUMN_SUMMARY = union_all_sql(
    [
        f"""SELECT '{c}' AS column_name, count(d) AS value_count,
                   count({c}) - count(d) AS unreadable_count, {_epoch_day_to_date_sql("min(d)")} AS min_date,
                   {_DATE_QUARTILES},
                   {_epoch_day_to_date_sql("max(d)")} AS max_date, {_epoch_day_to_date_sql("avg(d)")} AS mean_date
            FROM (SELECT {c}, {strict_date_sql(c)} - DATE '1970-01-01' AS d FROM customer_summary)"""
        for c in ("first_order_date", "last_order_date")
    ]
)

CATEGORY_VALUE_COUNTS = union_all_sql(
    [
        f"""SELECT '{c}' AS column_name, {c} AS value_text, count(*) AS customers,
                   row_number() OVER (ORDER BY count(*) DESC, {c}) AS count_position
            FROM customer_summary WHERE {c} IS NOT NULL GROUP BY {c}"""
        for c in ("order_channel", INTERESTS)
    ]
)

CHANNEL_SUMMARY = f"""
WITH {PREPARED_CTE}
SELECT order_channel, count(*) AS customers, count(total_order) AS total_order_count,
       coalesce(sum(total_order), 0) AS total_order_sum,
       coalesce(sum(total_value), 0) AS total_value_sum, avg(total_value) AS total_value_mean
FROM prepared WHERE order_channel IS NOT NULL GROUP BY order_channel"""

_ONLINE_SPEND_CTE = f"""spend AS (
    SELECT {ONLINE_SPEND} AS v FROM customer_summary WHERE isfinite({ONLINE_SPEND})
), shape AS (
    SELECT count(*) AS n, max(v) - min(v) AS span,
           min(v) - if(span = 0, 0.5, 0) AS lo, max(v) + if(span = 0, 0.5, 0) AS hi,
           {", ".join(f"{percentile_sql('v', p / 100)} AS p{p}" for p in _QUARTILES)}
    FROM spend)"""


def _histogram_sql(bin_count: str) -> str:
    return f"""
    WITH {_ONLINE_SPEND_CTE}, bins AS (
        SELECT *, lo + (bin_no - 1) * ((hi - lo) / k) AS lower_edge,
               if(bin_no = k, hi, lo + bin_no * ((hi - lo) / k)) AS upper_edge
        FROM (SELECT *, unnest(range(1, k + 1))::INT AS bin_no
              FROM (SELECT *, ({bin_count})::INT AS k FROM shape WHERE n > 0)))
    SELECT bin_no, lower_edge, upper_edge,
           count(v) FILTER (v < upper_edge OR bin_no = k) AS customers
    FROM bins LEFT JOIN spend ON v BETWEEN lower_edge AND upper_edge
    GROUP BY bin_no, lower_edge, upper_edge"""


ONLINE_SPEND_HISTOGRAM = _histogram_sql("10")

ONLINE_SPEND_AUTO_HISTOGRAM = _histogram_sql(
    """
    if(span = 0, 1, ceil(span / least(
        span / (log2(n) + 1), greatest(2 * (p75 - p25) / pow(n, 1 / 3), span / (2 * sqrt(n))))))"""
)

ONLINE_SPEND_BOX_SUMMARY = f"""
WITH {_ONLINE_SPEND_CTE}, limits AS (
    SELECT *, p25 - 1.5 * (p75 - p25) AS low, p75 + 1.5 * (p75 - p25) AS high FROM shape)
SELECT n AS value_count, (SELECT min(v) FROM spend WHERE v >= low) AS lower_whisker, p25, p50, p75,
       (SELECT max(v) FROM spend WHERE v <= high) AS upper_whisker,
       (SELECT count(*) FROM spend WHERE v < low) AS low_outliers,
       (SELECT count(*) FROM spend WHERE v > high) AS high_outliers
FROM limits"""

ANALYSIS_DATE = (
    f"SELECT latest_order_date + 2 AS analysis_date FROM ({LATEST_ORDER_DATE})"
)
