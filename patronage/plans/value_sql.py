"""Customer lifetime value (CLV) queries in DuckDB SQL."""

from patronage.plans.inputs_sql import (
    POST_UPDATES_DATE,
    FEATURES_CTE,
    ORDER_VALUE_EXPR,
    P_ALIVE_EXPR,
    RFM_CTE,
    SALES_CTE,
    UPDATED_CUSTOMERS_CTE,
    VALUATION_CTE,
    members,
    monthly_values_sql,
    expected_orders_sql,
    union_all_sql,
    build_valuation_cte,
)

_FEATURE_COLUMNS = (
    "customer_id, recency_cltv_weekly, t_weekly, frequency, monetary_cltv_avg"
)

CLV_FEATURES = f"WITH {FEATURES_CTE} SELECT {_FEATURE_COLUMNS} FROM features"

EXPECTED_PURCHASES = f"""
WITH {VALUATION_CTE}
SELECT customer_id, exp_sales_1_week, exp_sales_1_month, exp_sales_3_month, exp_sales_6_month
FROM valued"""

EXPECTED_ORDER_VALUE = f"""
WITH {FEATURES_CTE}
SELECT customer_id, frequency, monetary_cltv_avg, {ORDER_VALUE_EXPR} AS exp_average_value
FROM features"""

CUSTOMER_LIFETIME_VALUE = f"""
WITH {VALUATION_CTE} SELECT customer_id, exp_average_value, clv, tier FROM valued"""

CLV_TIER_SUMMARY = f"""
WITH {VALUATION_CTE}
SELECT tier, count(clv) AS customers, avg(clv) AS clv_mean, min(clv) AS clv_min, max(clv) AS clv_max
FROM (SELECT unnest(['A', 'B', 'C', 'D']) AS tier) LEFT JOIN valued USING (tier) GROUP BY tier"""

TOP_CUSTOMERS_BY_CLV = f"""
WITH {VALUATION_CTE}
SELECT row_number() OVER (ORDER BY clv DESC, customer_id)::INT AS top_position,
       {_FEATURE_COLUMNS}, clv, tier
FROM valued QUALIFY top_position <= 20"""

FORECAST_RANKINGS = f"WITH {VALUATION_CTE} " + union_all_sql(
    [
        f"""SELECT '{m}' AS measure, customer_id, {m} AS forecast,
                   row_number() OVER (ORDER BY {m} DESC, customer_id) AS forecast_position
            FROM valued"""
        for m in (
            "exp_sales_1_week",
            "exp_sales_1_month",
            "exp_sales_6_month",
            "exp_average_value",
        )
    ]
)

CUSTOMER_SCORECARD = f"""
WITH {RFM_CTE}, {VALUATION_CTE}
SELECT master_id, rfm.order_channel, recency, rfm.frequency, monetary, segment,
       exp_sales_6_month, clv, tier
FROM rfm LEFT JOIN valued USING (master_id)"""

SEGMENT_TIER_MATRIX = f"""
SELECT coalesce(segment, 'unscored') AS segment, coalesce(tier, 'none') AS tier,
       count(*) AS customers, coalesce(sum(monetary), 0) AS monetary_sum, sum(clv) AS clv_sum,
       avg(clv) AS clv_mean
FROM ({CUSTOMER_SCORECARD}) GROUP BY 1, 2"""

CAMPAIGN_VALUE_FORECAST = f"""
WITH {RFM_CTE}, {VALUATION_CTE}
SELECT campaign_id, campaign_name, count(master_id) AS members, count(clv) AS valued_members,
       count(*) FILTER (tier = 'A') AS tier_a_members,
       coalesce(sum(exp_sales_3_month), 0) AS exp_sales_3_month_sum,
       coalesce(sum(clv), 0) AS clv_sum
FROM campaigns LEFT JOIN ({members("rfm")}) USING (campaign_id) LEFT JOIN valued USING (master_id)
GROUP BY campaign_id, campaign_name"""

PROBABILITY_ALIVE = f"""
WITH {RFM_CTE}, {FEATURES_CTE}
SELECT customer_id, segment, {P_ALIVE_EXPR} AS p_alive
FROM features JOIN (SELECT master_id, segment FROM rfm) USING (master_id)"""

WIN_BACK_PRIORITIES = f"""
WITH {RFM_CTE}, {FEATURES_CTE}, monthly AS (
    SELECT *, {expected_orders_sql("(4.345e0 * month)", alive="1")} AS orders
    FROM (SELECT *, unnest(range(1, 7)) AS month FROM features)
), gains AS (
    SELECT customer_id, {ORDER_VALUE_EXPR} / pow(1.01e0, month)
           * (orders - lag(orders, 1, 0) OVER (PARTITION BY customer_id ORDER BY month)) AS gain
    FROM monthly
), lapsed AS (
    SELECT customer_id, segment, p_alive, sum(gain ORDER BY gain) AS value_if_active,
           (1 - p_alive) * value_if_active AS value_at_risk
    FROM ({PROBABILITY_ALIVE}) JOIN gains USING (customer_id)
    WHERE segment IN ('hibernating', 'at_Risk', 'cant_loose')
    GROUP BY customer_id, segment, p_alive)
SELECT *, row_number() OVER (ORDER BY value_at_risk DESC, customer_id) AS priority FROM lapsed"""

TIER_MIGRATION = f"""
WITH earlier AS (WITH {VALUATION_CTE} SELECT master_id, tier FROM valued),
     later AS (WITH {UPDATED_CUSTOMERS_CTE}, {build_valuation_cte("updated", POST_UPDATES_DATE)}
               SELECT master_id, tier FROM valued),
     moves AS (SELECT coalesce(earlier.tier, 'absent') AS from_tier,
                      coalesce(later.tier, 'absent') AS to_tier
               FROM earlier FULL JOIN later USING (master_id))
SELECT from_tier, to_tier, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_tier) AS from_share
FROM moves GROUP BY from_tier, to_tier"""

TIER_FOLLOWUP_SALES = f"""
WITH {VALUATION_CTE}, {SALES_CTE}, later AS (SELECT * FROM sales WHERE ordered_at >= TIMESTAMP '2021-06-01')
SELECT coalesce(valued.tier, 'absent') AS tier,
       count(DISTINCT coalesce(valued.master_id, later.master_id)) AS customers,
       count(DISTINCT later.master_id) AS buyers, buyers / customers AS buyer_share,
       count(order_id) AS sale_count, coalesce(sum(amount_minor), 0) / 1000 AS revenue
FROM valued FULL JOIN later ON valued.master_id = later.master_id GROUP BY 1"""

CLV_SCENARIOS = f"""
WITH {FEATURES_CTE}, scenarios AS (
    SELECT horizon_months, unnest([0, 1, 2]) AS discount_percent
    FROM (SELECT unnest([1, 3, 6, 12, 24]) AS horizon_months)
), per_customer AS (
    SELECT horizon_months, discount_percent,
           sum(gain / pow(1 + discount_percent / 100, month)) AS clv
    FROM scenarios LEFT JOIN ({monthly_values_sql("features", "customer_id", 24)})
         ON month <= horizon_months
    GROUP BY horizon_months, discount_percent, customer_id)
SELECT horizon_months, discount_percent, count(clv) AS customers, sum(clv) AS clv_sum,
       avg(clv) AS clv_mean, max(clv) AS clv_max
FROM per_customer GROUP BY horizon_months, discount_percent"""

CLV_BY_ACQUISITION_COHORT = f"""
WITH {VALUATION_CTE}
SELECT date_trunc('quarter', first_order_date)::DATE AS cohort_quarter, order_channel,
       count(*) AS customers, sum(clv) AS clv_sum, avg(clv) AS clv_mean, median(clv) AS clv_median,
       avg((tier = 'A')::INT) AS tier_a_share
FROM valued WHERE order_channel IS NOT NULL GROUP BY cohort_quarter, order_channel"""

CLV_CONCENTRATION = f"""
WITH {VALUATION_CTE}, placed AS (
    SELECT clv, ceil(100 * row_number() OVER (ORDER BY clv DESC) / count(*) OVER ())::INT
                AS top_percent
    FROM valued)
SELECT top_percent, count(*) AS customers, sum(clv) AS clv_sum,
       sum(sum(clv)) OVER (ORDER BY top_percent) / sum(sum(clv)) OVER () AS cumulative_share
FROM placed GROUP BY top_percent"""

JOIN_CLV = f"WITH {VALUATION_CTE} SELECT {_FEATURE_COLUMNS}, clv FROM valued"
