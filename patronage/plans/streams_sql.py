"""DuckDB SQL queries that reproduce the final output of the streaming jobs."""

from patronage.plans.inputs_sql import (
    FENCES_CTE,
    METRICS_CTE,
    RFM_CTE,
    SALES_CTE,
    UPDATED_CUSTOMERS_CTE,
    features,
    metrics,
    segment_labels_sql,
    percentile_sql,
    valuation_sql,
)

_UPSERTS_CTE = """upserts AS (
    SELECT DISTINCT * FROM summary_updates
    WHERE change_type = 'upsert' AND master_id IS NOT NULL AND changed_at IS NOT NULL)"""

STREAM_SUMMARY_UPSERT = f"WITH {UPDATED_CUSTOMERS_CTE} SELECT * FROM updated"


def _bin_by_edges_sql(metric: str) -> str:
    edges = [
        f"(SELECT {percentile_sql(metric, quantile)} FROM metrics)"
        for quantile in (0.2, 0.4, 0.6, 0.8)
    ]
    return (
        "(1" + "".join(f" + (changed.{metric} > {edge})::INT" for edge in edges) + ")"
    )


STREAM_SEGMENT_SCORING = f"""
WITH {METRICS_CTE}, {_UPSERTS_CTE}, scored AS (
    SELECT update_id, master_id, 6 - {_bin_by_edges_sql("recency")} AS recency_score,
           {_bin_by_edges_sql("frequency")} AS frequency_score, {_bin_by_edges_sql("monetary")} AS monetary_score
    FROM ({metrics("upserts", "changed_at::DATE")}) changed)
SELECT * EXCLUDE (rf_score) FROM ({segment_labels_sql("FROM scored")})"""

STREAM_CLV_SCORING = f"""
WITH {FENCES_CTE}, {_UPSERTS_CTE}, features AS MATERIALIZED ({features("upserts", "changed_at::DATE")})
SELECT update_id, master_id, frequency, exp_sales_6_month, exp_average_value, clv
FROM ({valuation_sql("features", "update_id")})"""

STREAM_CUSTOMER_TOTALS = f"""
WITH {SALES_CTE}
SELECT master_id, count(*) AS frequency,
       count(*) FILTER (order_channel IS DISTINCT FROM 'store') AS online_orders,
       sum(amount_minor) / 1000 AS monetary, min(ordered_at) AS first_ordered_at,
       max(ordered_at) AS last_ordered_at
FROM sales GROUP BY master_id"""

STREAM_DAILY_CHANNEL_SALES = f"""
WITH {SALES_CTE}
SELECT ordered_at::DATE AS order_day, order_channel, count(*) AS sale_count,
       sum(amount_minor) / 1000 AS revenue, revenue / sale_count AS order_value_mean,
       count(*) FILTER (received_at > ordered_at + INTERVAL 24 HOURS) AS late_sales
FROM sales WHERE order_channel IS NOT NULL GROUP BY order_day, order_channel"""

STREAM_REACTIVATED_CUSTOMERS = f"""
WITH {RFM_CTE}, {SALES_CTE}
SELECT master_id, segment, order_id, ordered_at, amount_minor / 1000 AS amount,
       (ordered_at::DATE - last_order_date)::INT AS days_away
FROM rfm JOIN sales USING (master_id)
WHERE segment IN ('hibernating', 'at_Risk', 'cant_loose') AND ordered_at >= TIMESTAMP '2021-06-01'
QUALIFY row_number() OVER (PARTITION BY master_id ORDER BY ordered_at, order_id) = 1"""

STREAM_ACTIVITY_SPELLS = f"""
WITH {SALES_CTE}, gaps AS (
    SELECT *, ordered_at - INTERVAL 90 DAYS
              > lag(ordered_at) OVER (PARTITION BY master_id ORDER BY ordered_at) AS opens
    FROM sales
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY master_id ORDER BY ordered_at) AS spell
    FROM gaps)
SELECT master_id, min(ordered_at) AS spell_start, max(ordered_at) AS spell_end,
       count(*) AS sale_count, sum(amount_minor) / 1000 AS revenue,
       max(ordered_at) + INTERVAL 90 DAYS < (SELECT max(ordered_at) FROM sales) AS lapsed
FROM numbered GROUP BY master_id, spell"""
