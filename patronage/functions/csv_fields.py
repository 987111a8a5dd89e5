"""Expressions for parsing a CSV line into fields.

Spark's CSV reader silently repairs stray quotes and applies one schema to all files. Ingestion
needs to detect malformed lines and allow each file to have its own column order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions.sql_text import literal, quoted

# Matches a quoted or unquoted field and its trailing comma. Possessive quantifiers prevent a
# regex stack overflow on long fields.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'


def split_raw_fields(line: str) -> Column:
    """Split a line into fields, keeping quotes and stopping at a stray or unclosed quote."""
    line_sql = quoted(line)
    regex_split_sql = (
        f"regexp_extract_all({line_sql} || ',', {literal(_FIELD_PATTERN)}, 1)"
    )
    return F.expr(
        f"""if(contains({line_sql}, '"'), {regex_split_sql}, split({line_sql}, ','))"""
    )


def is_well_formed(line: str, fields: str) -> Column:
    """Check that the raw fields rejoin to the original line, meaning its quoting is valid."""
    return F.expr(f"array_join({quoted(fields)}, ',') = {quoted(line)}")


def field_value_sql(field: str) -> str:
    """Return SQL that unquotes and unescapes the raw ``field``. Empty fields become null."""
    unquoted_sql = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""
        CASE WHEN {field} IN ('', '""') THEN NULL
             WHEN startswith({field}, '"') THEN {unquoted_sql}
             ELSE {field} END"""
