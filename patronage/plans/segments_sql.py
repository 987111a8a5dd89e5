"""DuckDB SQL equivalents of the segmentation queries."""

from patronage.plans.inputs_sql import (
    INTERESTS,
    METRICS_CTE,
    OFFLINE_SPEND,
    ONLINE_SPEND,
    RFM_CTE,
    RFM_AFTER_UPDATES_CTE,
    SALES_CTE,
    rfm_segments_sql,
    union_all_sql,
)

_SCORE_COLUMNS = "recency_score, frequency_score, monetary_score"
_RFM_COLUMNS = f"recency, frequency, monetary, {_SCORE_COLUMNS}, rf_score, segment"

SEGMENT_MEANS = """
SELECT segment, count(*) AS customers, avg(recency) AS recency_mean,
       avg(frequency) AS frequency_mean, avg(monetary) AS monetary_mean
FROM rfm WHERE segment IS NOT NULL GROUP BY segment"""

RFM_SEGMENTS = f"WITH {RFM_CTE} SELECT master_id, {_RFM_COLUMNS} FROM rfm"

SEGMENT_SUMMARY = f"WITH {RFM_CTE} {SEGMENT_MEANS}"


def _score_band_sql(metric: str, score: int) -> str:
    quintile = 6 - score if metric == "recency" else score
    score_filter = f"FILTER ({metric}_score = {score})"
    return f"""
    SELECT '{metric}' AS metric, {score} AS score, count(*) {score_filter} AS customers,
           min({metric}::DOUBLE) {score_filter} AS min_value,
           max({metric}::DOUBLE) {score_filter} AS max_value,
           quantile_cont({metric}::DOUBLE, {(quintile - 1) / 5}) AS lower_edge,
           quantile_cont({metric}::DOUBLE, {quintile / 5}) AS upper_edge
    FROM rfm"""


RFM_SCORE_BANDS = f"WITH {RFM_CTE} " + union_all_sql(
    [
        _score_band_sql(metric, score)
        for metric in ("recency", "frequency", "monetary")
        for score in range(1, 6)
    ]
)

RF_CELL_COUNTS = f"""
WITH {RFM_CTE}
SELECT rf_score, segment, count(*) AS customers, count(*) / sum(count(*)) OVER () AS customer_share
FROM rfm WHERE rf_score IS NOT NULL GROUP BY rf_score, segment"""

BEST_AND_WORST_CUSTOMERS = f"""
WITH {RFM_CTE}
SELECT master_id, rf_score, recency, frequency, monetary, monetary_score
FROM rfm WHERE rf_score IN ('55', '11')"""

RULE_TABLE_SEGMENTS = f"""
WITH {RFM_CTE}, usable AS MATERIALIZED (
    SELECT * FROM segment_rules
    WHERE scheme IS NOT NULL AND segment_label IS NOT NULL
      AND try(regexp_matches('', code_pattern)) IS NOT NULL
), coded AS (
    SELECT master_id, rf_score || monetary_score::VARCHAR AS rfm_code FROM rfm)
SELECT master_id, scheme, rfm_code,
       coalesce(arg_min(segment_label, rule_id) FILTER (regexp_matches(rfm_code, code_pattern)),
                rfm_code) AS segment_label
FROM coded JOIN usable ON rfm_code IS NOT NULL GROUP BY master_id, scheme, rfm_code"""

RFM_SEGMENTS_WITHIN_CHANNEL = f"""
WITH {METRICS_CTE}
SELECT master_id, order_channel, {_RFM_COLUMNS}
FROM ({rfm_segments_sql("FROM metrics WHERE order_channel IS NOT NULL", within="order_channel")})"""

SEGMENT_CHANNEL_MIX = f"""
WITH {RFM_CTE}
SELECT order_channel, segment, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY order_channel) AS channel_share,
       coalesce(sum({ONLINE_SPEND}), 0) AS online_spend,
       coalesce(sum({OFFLINE_SPEND}), 0) AS offline_spend
FROM rfm WHERE order_channel IS NOT NULL AND segment IS NOT NULL GROUP BY order_channel, segment"""

SEGMENT_INTEREST_AFFINITY = rf"""
WITH {RFM_CTE}, population AS (
    SELECT *, count(*) OVER (PARTITION BY segment) AS members, count(*) OVER () AS everyone
    FROM rfm WHERE segment IS NOT NULL
), pieces AS (
    SELECT DISTINCT master_id, segment, members, everyone,
           regexp_replace(unnest(regexp_split_to_array({INTERESTS}, '[,\[\]]')), '^ +| +$', '', 'g')
               AS category
    FROM population)
SELECT segment, category, count(*) AS customers, count(*) / members AS segment_share,
       count(*) / members / (sum(count(*)) OVER (PARTITION BY category) / everyone) AS lift
FROM pieces WHERE category != '' GROUP BY segment, category, members, everyone"""

SEGMENT_MIGRATION = f"""
WITH {RFM_CTE}, {RFM_AFTER_UPDATES_CTE}, moves AS (
    SELECT if(rfm.master_id IS NULL, 'absent', coalesce(rfm.segment, 'unscored')) AS from_segment,
           if(later.master_id IS NULL, 'absent', coalesce(later.segment, 'unscored')) AS to_segment
    FROM rfm FULL JOIN later_rfm later ON rfm.master_id = later.master_id)
SELECT from_segment, to_segment, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS from_share
FROM moves GROUP BY from_segment, to_segment"""

SEGMENT_FOLLOWUP_SALES = f"""
WITH {RFM_CTE}, {SALES_CTE}, later AS (SELECT * FROM sales WHERE ordered_at >= TIMESTAMP '2021-06-01')
SELECT if(rfm.master_id IS NULL, 'absent', coalesce(rfm.segment, 'unscored')) AS segment,
       count(DISTINCT coalesce(rfm.master_id, later.master_id)) AS customers,
       count(DISTINCT later.master_id) AS buyers, buyers / customers AS buyer_share,
       count(order_id) AS sale_count, coalesce(sum(amount_minor), 0) / 1000 AS revenue
FROM rfm FULL JOIN later ON rfm.master_id = later.master_id GROUP BY 1"""

RFM_METRICS = (
    f"WITH {METRICS_CTE} SELECT master_id, recency, frequency, monetary FROM metrics"
)

RFM_SCORES = f"WITH {RFM_CTE} SELECT master_id, {_SCORE_COLUMNS} FROM rfm"

RF_CODE = f"WITH {RFM_CTE} SELECT master_id, rf_score FROM rfm"

REGEX_LABEL = f"WITH {RFM_CTE} SELECT master_id, rf_score, segment FROM rfm"

VALUE_COUNTS = f"WITH {RFM_CTE} " + union_all_sql(
    [
        f"""SELECT '{c}' AS column_name, {c}::VARCHAR AS value_text, count(*) AS customers,
                   row_number() OVER (ORDER BY count(*) DESC, {c}) AS count_position
            FROM rfm WHERE {c} IS NOT NULL GROUP BY {c}"""
        for c in ("recency_score", "frequency_score", "monetary_score", "rf_score")
    ]
)
