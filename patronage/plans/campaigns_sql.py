"""DuckDB SQL equivalents of the campaign audience queries."""

from patronage.plans.inputs_sql import (
    INTERESTS,
    RFM_CTE,
    RFM_AFTER_UPDATES_CTE,
    members,
)

JOIN_INTERESTS = f"WITH {RFM_CTE} SELECT master_id, segment, {INTERESTS} FROM rfm"

LOYAL_WOMEN_EXPORT_JOB = f"""{JOIN_INTERESTS}
WHERE segment IN ('champions', 'loyal_customers') AND {INTERESTS} LIKE '%KADIN%'"""

MEN_CHILDREN_AUDIENCE_JOB = f"""{JOIN_INTERESTS}
WHERE segment IN ('hibernating', 'cant_loose', 'new_customers')
  AND regexp_matches({INTERESTS}, 'COCUK|ERKEK')"""

TARGET_AUDIENCE = f"""{JOIN_INTERESTS}
WHERE segment IN ('at_Risk', 'cant_loose') AND regexp_matches({INTERESTS}, 'KADIN|ERKEK')"""

CSV_EXPORT = f"SELECT master_id FROM ({MEN_CHILDREN_AUDIENCE_JOB})"

CAMPAIGN_AUDIENCES = f"WITH {RFM_CTE} {members('rfm')}"

CAMPAIGN_OVERLAP = f"""
WITH {RFM_CTE}, sized AS (
    SELECT *, count(*) OVER (PARTITION BY campaign_id) AS members FROM ({members("rfm")}))
SELECT a.campaign_id AS campaign_id_a, b.campaign_id AS campaign_id_b, a.members AS members_a,
       b.members AS members_b, count(*) AS shared_members,
       count(*) / (a.members + b.members - count(*)) AS overlap_share
FROM sized a JOIN sized b ON a.master_id = b.master_id AND a.campaign_id < b.campaign_id
GROUP BY a.campaign_id, b.campaign_id, a.members, b.members"""

AUDIENCE_DELTA_EXPORT = f"""
WITH {RFM_CTE}, {RFM_AFTER_UPDATES_CTE}
SELECT campaign_id, master_id, if(earlier.segment IS NULL, 'add', 'remove') AS delta_type
FROM ({members("rfm")}) earlier FULL JOIN ({members("later_rfm")}) later
     USING (campaign_id, master_id)
WHERE earlier.segment IS NULL OR later.segment IS NULL"""

INTEREST_CONTAINS = f"""
SELECT master_id, {INTERESTS} LIKE '%KADIN%' AS women,
       regexp_matches({INTERESTS}, 'COCUK|ERKEK') AS men_or_children
FROM customer_summary"""
