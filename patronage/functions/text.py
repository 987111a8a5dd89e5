"""Text matching and labelling expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions.sql_text import literal, quoted


def contains_any(column: str, words: Iterable[str]) -> Column:
    """Check whether the column contains any of the words as a literal, case-sensitive substring."""
    conditions = [f"contains({quoted(column)}, {literal(word)})" for word in words]
    return F.expr(" OR ".join(conditions) or "false")


def regex_label(column: str, labels: Mapping[str, str]) -> Column:
    """Return the label of the first matching pattern, or the original value if none matches."""
    column_sql = quoted(column)
    cases = [
        f"WHEN {column_sql} RLIKE {literal(pattern)} THEN {literal(label)}"
        for pattern, label in labels.items()
    ]
    return F.expr(
        f"CASE {' '.join(cases)} ELSE {column_sql} END" if cases else column_sql
    )


def parse_name_list(column: str) -> Column:
    """The different names in a text such as ``[ERKEK, KADIN]``, without surrounding spaces."""
    name_pattern = literal(r"[^,\[\] ](?:[^,\[\]]*[^,\[\] ])?")
    return F.expr(
        f"array_distinct(regexp_extract_all({quoted(column)}, {name_pattern}, 0))"
    )
