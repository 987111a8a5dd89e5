"""Elapsed time in whole days and in weeks."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions.sql_text import literal, quoted

# A date literal, or the name of a date or timestamp_ntz column.
DateOrColumnName = date | str


def days_between(start: DateOrColumnName, end: DateOrColumnName) -> Column:
    """Return the number of 24-hour days from ``start`` to ``end``, rounded down.

    Unlike ``datediff``, this does not count date boundaries: 30 hours from 18:00 is one day,
    not two.
    """
    return F.expr(_days_between_sql(start, end))


def weeks_between(start: DateOrColumnName, end: DateOrColumnName) -> Column:
    """Return the whole days from ``start`` to ``end`` as a fractional number of weeks."""
    return F.expr(f"({_days_between_sql(start, end)}) / 7D")


def _days_between_sql(start: DateOrColumnName, end: DateOrColumnName) -> str:
    start_sql, end_sql = (
        quoted(x) if isinstance(x, str) else literal(x) for x in (start, end)
    )
    # Spark resolves the type check at planning time, so the correction adds no cost for dates.
    is_partial_day = f"typeof({start_sql}) != 'date' AND {_time_of_day_sql(end_sql)} < {_time_of_day_sql(start_sql)}"
    return f"datediff({end_sql}, {start_sql}) - int({is_partial_day})"


def _time_of_day_sql(timestamp_sql: str) -> str:
    return f"(cast({timestamp_sql} AS timestamp_ntz) - cast(date({timestamp_sql}) AS timestamp_ntz))"
