"""Common table expressions shared by the DuckDB reference queries.

They use the most direct formulation, such as global window ranks, and share no code with the
Spark implementation, so they serve as an independent check of its results.
"""

ONLINE_ORDERS = "order_num_total_ever_online"
OFFLINE_ORDERS = "order_num_total_ever_offline"
OFFLINE_SPEND = "customer_value_total_ever_offline"
ONLINE_SPEND = "customer_value_total_ever_online"
INTERESTS = "interested_in_categories_12"
AMOUNT_COLUMNS = (ONLINE_ORDERS, OFFLINE_ORDERS, OFFLINE_SPEND, ONLINE_SPEND)

FINITE_AMOUNTS = ", ".join(
    f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in AMOUNT_COLUMNS
)


def strict_date_sql(column: str) -> str:
    parsed = f"try_strptime({column}::VARCHAR, '%Y-%m-%d')::DATE"
    return f"CASE WHEN {parsed}::VARCHAR = {column}::VARCHAR AND isfinite({parsed}) THEN {parsed} END"


def union_all_sql(selects: list[str]) -> str:
    return " UNION ALL ".join(f"({select})" for select in selects)


def rank_bin_sql(
    num_bins: int, column: str, within: str = "1", tiebreak: str = ""
) -> str:
    partition_by = f"PARTITION BY {within}, {column} IS NULL"
    rank = f"rank() OVER ({partition_by} ORDER BY {column}{tiebreak})"
    count = f"count({column}) OVER ({partition_by})"
    bin_number = f"greatest(1, ceil({num_bins} * ({rank} - 1) / ({count} - 1)))"
    return f"CASE WHEN {count} > 1 THEN {bin_number}::INT END"


def prepared(source: str) -> str:
    return f"""
    SELECT *, {ONLINE_ORDERS} + {OFFLINE_ORDERS} AS total_order,
           {ONLINE_SPEND} + {OFFLINE_SPEND} AS total_value
    FROM (SELECT * REPLACE ({FINITE_AMOUNTS},
                            {strict_date_sql("first_order_date")} AS first_order_date,
                            {strict_date_sql("last_order_date")} AS last_order_date)
          FROM {source})"""


def metrics(source: str, as_of: str) -> str:
    return f"""
    SELECT *, ({as_of} - last_order_date)::INT AS recency,
           total_order AS frequency, total_value AS monetary
    FROM ({prepared(source)})"""


def segment_labels_sql(scores_query: str) -> str:
    return f"""
    SELECT *, recency_score::VARCHAR || frequency_score::VARCHAR AS rf_score,
           [['hibernating', 'hibernating', 'at_Risk', 'at_Risk', 'cant_loose'],
            ['hibernating', 'hibernating', 'at_Risk', 'at_Risk', 'cant_loose'],
            ['about_to_sleep', 'about_to_sleep', 'need_attention', 'loyal_customers',
             'loyal_customers'],
            ['promising', 'potential_loyalists', 'potential_loyalists', 'loyal_customers',
             'loyal_customers'],
            ['new_customers', 'potential_loyalists', 'potential_loyalists', 'champions',
             'champions']][recency_score][frequency_score] AS segment
    FROM ({scores_query})"""


def rfm_segments_sql(metrics_query: str, within: str = "1") -> str:
    return segment_labels_sql(f"""
    SELECT *, 6 - {rank_bin_sql(5, "recency", within)} AS recency_score,
           {rank_bin_sql(5, "frequency", within, ", master_id")} AS frequency_score,
           {rank_bin_sql(5, "monetary", within)} AS monetary_score
    FROM ({metrics_query})""")


def members(segments_table: str) -> str:
    return f"""
    SELECT campaign_id, master_id, segment
    FROM {segments_table} JOIN campaigns ON list_contains(target_segments, segment)
    WHERE len(list_filter(interest_words, lambda w: w != '' AND contains({INTERESTS}, w))) > 0"""


def percentile_sql(column: str, fraction: float) -> str:
    """Build a percentile aggregate, interpolating explicitly so it is exact between tied values."""
    values = f"list({column} ORDER BY {column}) FILTER ({column} IS NOT NULL)"
    position = f"((count({column}) - 1) * {fraction})"
    lower, upper = (
        f"({values})[{round_fn}({position})::BIGINT + 1]"
        for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({upper} - {lower}) * ({position} - floor({position}))::DOUBLE)"


def capped_amounts_sql(source: str) -> str:
    """Build a query that prepares ``source`` and caps outliers; requires the ``fences`` CTE."""

    def fence_sql(bound: str, column: str) -> str:
        return f"(SELECT {bound} FROM fences WHERE column_name = '{column}')"

    is_below = {c: f"{c} < {fence_sql('low_fence', c)}" for c in AMOUNT_COLUMNS}
    is_above = {c: f"{c} > {fence_sql('up_fence', c)}" for c in AMOUNT_COLUMNS}
    capped_columns = ", ".join(
        f"""CASE WHEN {is_below[c]} THEN {fence_sql("low_cap", c)}
                 WHEN {is_above[c]} THEN {fence_sql("up_cap", c)} ELSE {c} END AS {c}"""
        for c in AMOUNT_COLUMNS
    )
    is_outlier = " OR ".join([*is_below.values(), *is_above.values()])
    return f"""
    SELECT * REPLACE ({capped_columns}), coalesce({is_outlier}, false) AS was_capped
    FROM ({prepared(source)})"""


def features(source: str, as_of: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT *, master_id AS customer_id,
               (last_order_date - first_order_date) / 7 AS recency_cltv_weekly,
               ({as_of} - first_order_date) / 7 AS t_weekly,
               {ONLINE_ORDERS} + {OFFLINE_ORDERS} AS frequency,
               ({ONLINE_SPEND} + {OFFLINE_SPEND}) / nullif(frequency, 0) AS monetary_cltv_avg
        FROM ({capped_amounts_sql(source)}))
    WHERE frequency > 1 AND frequency = floor(frequency) AND monetary_cltv_avg > 0
      AND recency_cltv_weekly BETWEEN 0 AND t_weekly"""


# Default model parameters, inlined: r = 0.66, alpha = 0.91, a = 2.13, b = 6.9 (BG/NBD) and
# p = 6.25, q = 3.74, v = 15.44 (Gamma-Gamma).
P_ALIVE_EXPR = """1 / (1 + 2.13e0 / (6.9e0 + frequency - 1)
    * pow((0.91e0 + t_weekly) / (0.91e0 + recency_cltv_weekly), 0.66e0 + frequency))"""
ORDER_VALUE_EXPR = """6.25e0 * (15.44e0 + frequency * monetary_cltv_avg)
    / (6.25e0 * frequency + 3.74e0 - 1)"""


def expected_orders_sql(weeks: str, alive: str = P_ALIVE_EXPR) -> str:
    """Build the expected order count from the BG/NBD formula, using Euler's transformation."""
    z = f"({weeks} / (0.91e0 + t_weekly + {weeks}))"
    c = "(2.13e0 + 6.9e0 + frequency - 1)"
    ratios = f"""list_transform(range(ceil(-45 / ln({z}))::INT + 20, -1, -1),
        lambda j: (2.13e0 + 6.9e0 - 1 - 0.66e0 + j) * (1.13e0 + j) * {z} / (({c} + j) * (j + 1)))"""
    series = f"list_reduce({ratios}, lambda total, ratio: 1 + total * ratio, 1e0)"
    return f"({c} / 1.13e0 * (1 - pow(1 - {z}, 1.13e0) * {series}) * {alive})"


def monthly_values_sql(source: str, key: str, months: int) -> str:
    """Build a query that explodes ``source`` by ``month``, with undiscounted value as ``gain``."""
    return f"""
    SELECT *, {ORDER_VALUE_EXPR}
              * (orders - lag(orders, 1, 0) OVER (PARTITION BY {key} ORDER BY month)) AS gain
    FROM (SELECT *, {expected_orders_sql("(4.345e0 * month)")} AS orders
          FROM (SELECT *, unnest(range(1, {months + 1})) AS month FROM {source}))"""


def valuation_sql(source: str, key: str) -> str:
    return f"""
    SELECT *, {ORDER_VALUE_EXPR} AS exp_average_value,
           {expected_orders_sql("1")} AS exp_sales_1_week, {expected_orders_sql("4")} AS exp_sales_1_month,
           {expected_orders_sql("12")} AS exp_sales_3_month, {expected_orders_sql("24")} AS exp_sales_6_month
    FROM {source} JOIN (SELECT {key}, sum(gain / pow(1.01e0, month) ORDER BY month) AS clv
                        FROM ({monthly_values_sql(source, key, 6)}) GROUP BY {key}) USING ({key})"""


def build_fences_cte(source: str) -> str:
    """Build the ``fences`` CTE, which holds the outlier bounds for each amount column."""
    percentile_queries = [
        f"""SELECT '{c}' AS column_name, {percentile_sql(c, 0.01)} AS p01, {percentile_sql(c, 0.99)} AS p99
            FROM {source} WHERE isfinite({c})"""
        for c in AMOUNT_COLUMNS
    ]
    return f"""fences AS MATERIALIZED (
    SELECT *, p01 - 1.5 * (p99 - p01) AS low_fence, p99 + 1.5 * (p99 - p01) AS up_fence,
           round_even(low_fence, 0) AS low_cap, round_even(up_fence, 0) AS up_cap
    FROM ({union_all_sql(percentile_queries)}))"""


def build_features_cte(source: str, as_of: str) -> str:
    """Build the ``fences`` and ``features`` CTEs."""
    return f"{build_fences_cte(source)}, features AS MATERIALIZED ({features(source, as_of)})"


def build_valuation_cte(source: str, as_of: str) -> str:
    """Build the ``fences``, ``features`` and ``valued`` CTEs."""
    return f"""{build_features_cte(source, as_of)}, valued AS (
    SELECT *, ['D', 'C', 'B', 'A'][{rank_bin_sql(4, "clv")}] AS tier
    FROM ({valuation_sql("features", "customer_id")}))"""


AS_OF = "DATE '2021-06-01'"
POST_UPDATES_DATE = "DATE '2021-09-02'"

PREPARED_CTE = f"prepared AS ({prepared('customer_summary')})"

METRICS_CTE = f"metrics AS ({metrics('customer_summary', AS_OF)})"

RFM_CTE = f"{METRICS_CTE}, rfm AS ({rfm_segments_sql('FROM metrics')})"

FENCES_CTE = f"{PREPARED_CTE}, {build_fences_cte('customer_summary')}"

FEATURES_CTE = build_features_cte("customer_summary", AS_OF)

VALUATION_CTE = build_valuation_cte("customer_summary", AS_OF)

SALES_CTE = """sales AS (
    SELECT DISTINCT * FROM order_log
    WHERE master_id IS NOT NULL AND ordered_at IS NOT NULL AND amount_minor > 0)"""

_SUMMARY_SELECT_LIST = f"""
    master_id, order_channel, first_order_date, last_order_date, {FINITE_AMOUNTS}, {INTERESTS}"""

UPDATED_CUSTOMERS_CTE = f"""winners AS (
    SELECT * FROM summary_updates
    WHERE master_id IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY master_id ORDER BY changed_at DESC, update_id DESC) = 1
), updated AS (
    SELECT {_SUMMARY_SELECT_LIST}, update_id AS last_update_id FROM winners WHERE change_type = 'upsert'
    UNION ALL
    SELECT {_SUMMARY_SELECT_LIST}, NULL FROM customer_summary ANTI JOIN winners USING (master_id))"""

RFM_AFTER_UPDATES_CTE = f"""{UPDATED_CUSTOMERS_CTE},
    later_rfm AS ({rfm_segments_sql(metrics("updated", POST_UPDATES_DATE))})"""
