"""DuckDB SQL equivalents of the data preparation queries."""

from patronage.plans.inputs_sql import (
    AMOUNT_COLUMNS,
    AS_OF,
    FENCES_CTE,
    OFFLINE_ORDERS,
    OFFLINE_SPEND,
    ONLINE_ORDERS,
    ONLINE_SPEND,
    PREPARED_CTE,
    capped_amounts_sql,
    union_all_sql,
)

_UPDATED_AT_EXPR = "try_strptime(updated_at, '%Y-%m-%d %H:%M:%S')"

PREPARE_CUSTOMERS = f"""
WITH {PREPARED_CTE}
SELECT * REPLACE (CASE WHEN {_UPDATED_AT_EXPR}::VARCHAR = updated_at AND length(updated_at) = 19
                       THEN {_UPDATED_AT_EXPR} END AS updated_at)
FROM prepared"""

OUTLIER_FENCES = f"WITH {FENCES_CTE} SELECT * FROM fences"

_CAPPED_CTE = f"{FENCES_CTE}, capped AS ({capped_amounts_sql('customer_summary')})"

CAP_OUTLIERS = f"""
WITH {_CAPPED_CTE}
SELECT master_id, {", ".join(AMOUNT_COLUMNS)}, {ONLINE_ORDERS} + {OFFLINE_ORDERS} AS total_order,
       {ONLINE_SPEND} + {OFFLINE_SPEND} AS total_value, was_capped
FROM capped"""

CAP_EFFECT_REPORT = f"WITH {_CAPPED_CTE} " + union_all_sql(
    [
        f"""SELECT '{c}' AS column_name, count(raw.{c}) AS value_count,
                   count(*) FILTER (raw.{c} < low_fence) AS below_fence,
                   count(*) FILTER (raw.{c} > up_fence) AS above_fence,
                   avg(raw.{c}) AS mean_before, avg(capped.{c}) AS mean_after,
                   stddev_samp(raw.{c}) AS std_before, stddev_samp(capped.{c}) AS std_after,
                   min(raw.{c}) AS min_before, min(capped.{c}) AS min_after,
                   max(raw.{c}) AS max_before, max(capped.{c}) AS max_after
            FROM prepared raw JOIN capped USING (master_id) JOIN fences ON column_name = '{c}'"""
        for c in AMOUNT_COLUMNS
    ]
)

CONDITIONAL_UPDATE = f"""
WITH {_CAPPED_CTE}
SELECT master_id, capped.{ONLINE_SPEND},
       coalesce(raw.{ONLINE_SPEND} NOT BETWEEN low_fence AND up_fence, false) AS was_capped
FROM prepared raw JOIN capped USING (master_id) JOIN fences ON column_name = '{ONLINE_SPEND}'"""

SELECT_COLUMNS = f"""
WITH {PREPARED_CTE}
SELECT master_id, first_order_date, last_order_date, total_order, total_value FROM prepared"""

RENAME_COLUMNS = f"""
SELECT * RENAME (master_id AS customer_id, total_order AS frequency) FROM ({SELECT_COLUMNS})"""

DROP_COLUMNS = f"SELECT * EXCLUDE (service_note) FROM ({PREPARE_CUSTOMERS})"

OMNICHANNEL_TOTALS = (
    f"WITH {PREPARED_CTE} SELECT master_id, total_order, total_value FROM prepared"
)

PARSE_DATE_COLUMNS = f"""
SELECT master_id, first_order_date, last_order_date, updated_at FROM ({PREPARE_CUSTOMERS})"""

FILTER_REPEAT_BUYERS = f"{OMNICHANNEL_TOTALS} WHERE total_order > 1"

DAYS_BETWEEN = f"""
WITH {PREPARED_CTE}
SELECT master_id, (last_order_date - first_order_date)::INT AS active_days,
       ({AS_OF} - first_order_date)::INT AS age_days
FROM prepared"""

DAYS_TO_WEEKS = f"""
SELECT master_id, active_days / 7 AS active_weeks, age_days / 7 AS age_weeks
FROM ({DAYS_BETWEEN})"""

AVERAGE_ORDER_VALUE = f"""
WITH {PREPARED_CTE}
SELECT master_id, total_value / nullif(total_order, 0) AS average_order_value FROM prepared"""

ROUND_HALF_EVEN = f"""
WITH {PREPARED_CTE}
SELECT master_id, round_even({OFFLINE_SPEND}, 0) AS {OFFLINE_SPEND},
       round_even({ONLINE_SPEND}, 0) AS {ONLINE_SPEND}
FROM prepared"""
