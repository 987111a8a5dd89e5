"""DuckDB SQL equivalents of the reports on delivered CSV files."""

from patronage.plans.inputs_sql import AMOUNT_COLUMNS, INTERESTS, strict_date_sql

_DATE_COLUMNS = ("first_order_date", "last_order_date")
_COLUMNS = ("master_id", "order_channel", *_DATE_COLUMNS, *AMOUNT_COLUMNS, INTERESTS)
_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"

SUMMARY_COLUMNS = ", ".join(_COLUMNS)

_SPLIT_LINES_CTE = f"""split AS (
    SELECT *, line_text != '' AND regexp_full_match(line_text || ',', '(({_CSV_FIELD_PATTERN}),)+') AS sound,
           list_transform(regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1),
               lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')) AS fields
    FROM summary_csv_lines
), headers AS (
    SELECT file_name, fields AS names FROM split WHERE line_no = 1 AND sound
), lines AS (
    SELECT * FROM split LEFT JOIN headers USING (file_name) WHERE line_no != 1)"""

VALIDATED_LINES_CTE = f"""{_SPLIT_LINES_CTE}, texts AS (
    SELECT *, {", ".join(f"fields[list_position(names, '{c}')] AS {c}" for c in _COLUMNS)}
    FROM lines
), checked AS (
    SELECT * REPLACE ({", ".join(f"try_cast({c} AS DOUBLE) AS {c}" for c in AMOUNT_COLUMNS)},
                      {", ".join(f"{strict_date_sql(c)} AS {c}" for c in _DATE_COLUMNS)}),
           CASE WHEN line_text = '' THEN 'empty'
                WHEN list_sort(list_filter(names, lambda n: list_contains({list(_COLUMNS)}, n)))
                     IS DISTINCT FROM {sorted(_COLUMNS)} THEN 'bad_header'
                WHEN NOT sound OR len(fields) != len(names) THEN 'bad_shape'
                WHEN master_id IS NULL THEN 'no_id'
                WHEN {" OR ".join(f"NOT regexp_full_match({c}, '{_NUMBER_PATTERN}')" for c in AMOUNT_COLUMNS)}
                     THEN 'bad_number'
                WHEN {" OR ".join(f"{c} IS NOT NULL AND {strict_date_sql(c)} IS NULL" for c in _DATE_COLUMNS)}
                     THEN 'bad_date' END AS flaw
    FROM texts)"""

CLASSIFIED_LINES_CTE = f"""{VALIDATED_LINES_CTE}, accepted AS (
    SELECT * FROM (SELECT DISTINCT {SUMMARY_COLUMNS} FROM checked WHERE flaw IS NULL)
    QUALIFY count(*) OVER (PARTITION BY master_id) = 1
), judged AS (
    SELECT file_name,
           coalesce(flaw, if(master_id IN (SELECT master_id FROM accepted), 'accepted', 'conflict'))
               AS outcome
    FROM checked)"""

CSV_REJECT_REPORT = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT file_name, outcome, count(*) AS line_count,
       count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS file_share
FROM judged GROUP BY file_name, outcome"""

CSV_SCHEMA_INFERENCE = f"""
WITH {_SPLIT_LINES_CTE}, cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS place, unnest(fields) AS value
    FROM lines WHERE sound AND len(fields) = len(names)
), named AS (
    SELECT file_name, generate_subscripts(names, 1) AS place, unnest(names) AS column_name
    FROM headers)
SELECT file_name, place::INT AS column_position, column_name,
       CASE WHEN count(value) = 0 THEN NULL
            WHEN bool_and(regexp_full_match(coalesce(value, ''), '-?[0-9]{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '{_NUMBER_PATTERN}')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(value) AS value_count, count(cells.place) - count(value) AS null_count
FROM named LEFT JOIN cells USING (file_name, place) GROUP BY file_name, place, column_name"""
