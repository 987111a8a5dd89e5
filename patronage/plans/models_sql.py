"""DuckDB SQL equivalent of the only model diagnostic that does not need a fitted model."""

from patronage.plans.inputs_sql import FEATURES_CTE

FREQUENCY_SPEND_CORRELATION = f"""
WITH {FEATURES_CTE}, ranked AS (
    SELECT x, y, rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS x_rank,
           rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2 AS y_rank
    FROM (SELECT frequency AS x, monetary_cltv_avg AS y FROM features))
SELECT count(*) AS customers, nullif(corr(x, y), 'nan') AS pearson,
       nullif(corr(x_rank, y_rank), 'nan') AS spearman
FROM ranked"""
