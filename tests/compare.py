"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import contextlib
import io
import math
import os
from collections.abc import Iterable, Sequence
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from patronage.sources.tables import SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Run ``sql`` in DuckDB with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
    return connection.execute(sql)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    duckdb_types = [
        (name, str(dtype).lower()) for name, dtype, *_ in expected.description
    ]
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in duckdb_types
    ]
    assert_same_rows(df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence[Any]],
    expected: DataFrame | Iterable[Sequence[Any]],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, comparing floats with a relative ``tolerance``."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-200)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def sum_plan_metric(df: DataFrame, node_name: str, metric: str, column: str) -> int:
    """Execute ``df`` and sum ``metric`` over the ``node_name`` plan nodes that output ``column``."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes.extend(
                node.children().apply(i) for i in range(node.children().size())
            )
        if node.nodeName().startswith(node_name) and column in list(
            node.schema().fieldNames()
        ):
            total += node.metrics().apply(metric).value()
    return total


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the rows written by shuffles that include ``column``."""
    return sum_plan_metric(df, "Exchange", "shuffleRecordsWritten", column)


def _sort_rows(rows: DataFrame | Iterable[Sequence[Any]]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, collected_rows), key=sort_key)
