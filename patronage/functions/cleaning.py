"""Strict parsing of dirty data. Invalid values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions.sql_text import literal, quoted

_DATE_REGEX = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATE_PATTERN = rf"^{_DATE_REGEX}\z"
TIMESTAMP_PATTERN = rf"^{_DATE_REGEX} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z"
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"^-?[0-9]{1,18}\z"


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinities with null, since Spark sorts NaN and +inf above finite values."""
    column_sql = quoted(column)
    return F.expr(
        f"CASE WHEN abs({column_sql}) < double('infinity') THEN {column_sql} END"
    )


def parse_date_strict(column: str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` string as a date."""
    return _cast_if_matching(column, DATE_PATTERN, "date")


def parse_timestamp_strict(column: str) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as a ``timestamp_ntz``."""
    return _cast_if_matching(column, TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_number_strict(column: str) -> Column:
    """Parse digits with an optional minus sign and decimal part as a double."""
    return _cast_if_matching(column, NUMBER_PATTERN, "double")


def _cast_if_matching(column: str, pattern: str, data_type: str) -> Column:
    column_sql = quoted(column)
    return F.expr(
        f"CASE WHEN {column_sql} RLIKE {literal(pattern)} THEN try_cast({column_sql} AS {data_type}) END"
    )
