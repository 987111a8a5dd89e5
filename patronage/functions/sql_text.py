"""Quoting and escaping of identifiers and literals for Spark SQL expressions.

This library writes formulas as SQL strings because they stay close to the mathematical notation
and need one JVM call per expression instead of one per operator.
"""

import json
from datetime import date
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | bytes | date | float | None) -> str:
    """Format a value as a SQL literal. Numbers are rendered as full-precision doubles."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    if isinstance(value, bytes):
        return f"X'{value.hex()}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return f"double('{float(value)!r}')"


def constant(value: Any, data_type: str) -> Column:
    """Build a constant column of the given type from nested lists and dicts.

    Spark does not inline such constants in generated code, so iterations that differ only in
    the constant reuse the same compiled code.
    """
    return F.expr(f"from_json({literal(json.dumps(value))}, {literal(data_type)})")
