"""DuckDB SQL equivalents of the table maintenance queries."""

from patronage.plans.inputs_sql import (
    AMOUNT_COLUMNS,
    INTERESTS,
    OFFLINE_ORDERS,
    OFFLINE_SPEND,
    ONLINE_ORDERS,
    ONLINE_SPEND,
    PREPARED_CTE,
    SALES_CTE,
    UPDATED_CUSTOMERS_CTE,
    strict_date_sql,
    rfm_segments_sql,
)

_ONLINE_FILTER = "FILTER (sales.order_channel IS DISTINCT FROM 'store')"
_OFFLINE_FILTER = "FILTER (sales.order_channel = 'store')"
_SUMMARY_AGGREGATES = f"""
    min(ordered_at)::DATE AS first_order_date, max(ordered_at)::DATE AS last_order_date,
    (count(*) {_ONLINE_FILTER})::DOUBLE AS {ONLINE_ORDERS},
    (count(*) {_OFFLINE_FILTER})::DOUBLE AS {OFFLINE_ORDERS},
    coalesce(sum(amount_minor) {_OFFLINE_FILTER}, 0) / 1000 AS {OFFLINE_SPEND},
    coalesce(sum(amount_minor) {_ONLINE_FILTER}, 0) / 1000 AS {ONLINE_SPEND}"""

ORDER_ROLLUP = f"""
WITH {SALES_CTE}, totals AS (
    SELECT master_id, first(order_channel ORDER BY ordered_at, order_id) AS order_channel, {_SUMMARY_AGGREGATES}
    FROM sales GROUP BY master_id
), recent AS (
    SELECT DISTINCT master_id, unnest(categories) AS category FROM sales
    WHERE ordered_at::DATE > (SELECT max(ordered_at)::DATE - 365 FROM sales)
), interests AS (
    SELECT master_id, string_agg(category, ', ' ORDER BY category) AS listed
    FROM recent GROUP BY master_id)
SELECT totals.*, '[' || coalesce(listed, '') || ']' AS {INTERESTS}
FROM totals LEFT JOIN interests USING (master_id)"""

_MERGED_AMOUNTS = ", ".join(
    f"if(kept.master_id IS NULL, added.{c}, kept.{c} + coalesce(added.{c}, 0)) AS {c}"
    for c in AMOUNT_COLUMNS
)

MERGE_NEW_ORDERS = f"""
WITH {PREPARED_CTE}, {SALES_CTE}, added AS (
    SELECT master_id, {_SUMMARY_AGGREGATES} FROM sales WHERE ordered_at >= TIMESTAMP '2021-05-31'
    GROUP BY master_id)
SELECT coalesce(kept.master_id, added.master_id) AS master_id,
       if(kept.master_id IS NULL, added.first_order_date, kept.first_order_date)
           AS first_order_date,
       greatest(kept.last_order_date, added.last_order_date) AS last_order_date, {_MERGED_AMOUNTS},
       CASE WHEN kept.master_id IS NULL THEN 'inserted'
            WHEN added.master_id IS NULL THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM prepared kept FULL JOIN added ON kept.master_id = added.master_id"""

MERGE_SUMMARY_UPDATES = f"WITH {UPDATED_CUSTOMERS_CTE} SELECT * FROM updated"

SUMMARY_ORDER_RECONCILIATION = f"""
WITH {PREPARED_CTE}, {SALES_CTE}, logged AS (
    SELECT master_id, count(*) AS orders, sum(amount_minor) / 1000 AS spend
    FROM sales WHERE ordered_at < TIMESTAMP '2021-05-31' GROUP BY master_id
), compared AS (
    SELECT master_id, prepared.master_id IS NULL AS unknown, total_order, total_value,
           coalesce(orders, 0) AS log_orders, coalesce(spend, 0) AS log_value
    FROM prepared FULL JOIN logged USING (master_id)
    WHERE prepared.master_id IS NULL OR first_order_date >= DATE '2019-06-01')
SELECT master_id,
       CASE WHEN unknown THEN 'no_summary'
            WHEN total_order IS NULL OR total_value IS NULL THEN 'totals_missing'
            WHEN total_order != log_orders THEN 'orders_differ'
            WHEN abs(total_value - log_value) > 0.0005 THEN 'spend_differs' END AS finding,
       total_order, total_value, log_orders, log_value
FROM compared WHERE finding IS NOT NULL"""

MONTHLY_SEGMENT_BACKFILL = f"""
WITH {SALES_CTE}, month_starts AS (
    SELECT unnest(generate_series(DATE '2019-07-01', DATE '2021-12-01', INTERVAL 1 MONTH)) AS start
), measured AS (
    SELECT start::DATE AS as_of, master_id,
           ((epoch_us(start) - epoch_us(max(ordered_at))) // 86400000000)::INT AS recency,
           count(*) AS frequency, sum(amount_minor) / 1000 AS monetary
    FROM month_starts JOIN sales ON ordered_at < start GROUP BY start, master_id
), history AS ({rfm_segments_sql("FROM measured", within="as_of")})
SELECT present.as_of, present.segment, count(*) AS customers,
       count(*) - count(past.master_id) AS entered_customers, avg(present.recency) AS recency_mean,
       avg(present.frequency) AS frequency_mean, avg(present.monetary) AS monetary_mean
FROM history present LEFT JOIN history past
     ON past.master_id = present.master_id AND past.segment = present.segment
    AND past.as_of = present.as_of - INTERVAL 1 MONTH
WHERE present.segment IS NOT NULL GROUP BY present.as_of, present.segment"""

COHORT_RETENTION_JOB = f"""
WITH {SALES_CTE}, cohorts AS (
    SELECT master_id, date_trunc('month', min(day))::DATE AS cohort_month
    FROM (SELECT master_id, ordered_at::DATE AS day FROM sales
          UNION ALL SELECT master_id, {strict_date_sql("first_order_date")} FROM customer_summary)
    WHERE day IS NOT NULL GROUP BY master_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
), cells AS (
    SELECT cohort_month, date_trunc('month', ordered_at)::DATE AS order_month,
           count(DISTINCT master_id) AS buyers, count(*) AS sale_count,
           sum(amount_minor) / 1000 AS revenue
    FROM sales JOIN cohorts USING (master_id) GROUP BY ALL)
SELECT cohort_month, order_month, datediff('month', cohort_month, order_month)::INT AS month_no,
       cohort_size, buyers, buyers / cohort_size AS retention, sale_count, revenue,
       sum(revenue) OVER (PARTITION BY cohort_month ORDER BY order_month) / cohort_size
           AS value_to_date
FROM cells JOIN sizes USING (cohort_month)"""
