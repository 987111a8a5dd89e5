"""DuckDB SQL equivalents of the ranking queries."""

from patronage.plans.inputs_sql import (
    FINITE_AMOUNTS,
    INTERESTS,
    PREPARED_CTE,
    rank_bin_sql,
)

CUSTOMER_HEAD_TAIL = f"""
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY master_id) AS row_position, master_id, order_channel,
           first_order_date, last_order_date, {FINITE_AMOUNTS}, {INTERESTS}
    FROM customer_summary)
SELECT 'head' AS table_end, * FROM numbered WHERE row_position <= 5
UNION ALL
SELECT 'tail', * FROM numbered WHERE row_position > (SELECT count(*) FROM numbered) - 5"""


def _top_ten_sql(sort_column: str) -> str:
    return f"""
    WITH {PREPARED_CTE}
    SELECT row_number() OVER (ORDER BY {sort_column} DESC NULLS LAST, master_id)::INT AS top_position,
           master_id, order_channel, total_order, total_value
    FROM prepared QUALIFY top_position <= 10"""


TOP_CUSTOMERS_BY_SPEND = _top_ten_sql("total_value")

TOP_CUSTOMERS_BY_ORDERS = _top_ten_sql("total_order")

CUSTOMER_GLOBAL_RANKS = f"""
WITH {PREPARED_CTE}
SELECT master_id, total_order, total_value,
       row_number() OVER (ORDER BY total_value DESC NULLS LAST, master_id) AS spend_position,
       row_number() OVER (ORDER BY total_order DESC NULLS LAST, master_id) AS orders_position,
       CASE WHEN total_order IS NOT NULL
            THEN row_number() OVER (ORDER BY total_order NULLS LAST, master_id)
       END AS frequency_rank
FROM prepared"""

RANK_FIRST = f"""
SELECT master_id, total_order, frequency_rank FROM ({CUSTOMER_GLOBAL_RANKS})
WHERE total_order IS NOT NULL"""

QUANTILE_BINS = f"""
WITH {PREPARED_CTE}
SELECT master_id, total_value, {rank_bin_sql(4, "total_value")} AS spend_quartile FROM prepared"""

SORT_DESCENDING = f"""
WITH {PREPARED_CTE}
SELECT master_id, order_channel, total_order, total_value FROM prepared
ORDER BY total_value DESC NULLS LAST, master_id"""
