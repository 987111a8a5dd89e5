"""DataFrame reshaping helpers shared by the other operators."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.functions.sql_text import literal, quoted


def inline_sql(rows: Sequence[Mapping[str, str]]) -> str:
    """Build SQL that expands one input row into ``rows``, each a mapping of column names to SQL."""
    structs = (
        ", ".join(f"{literal(name)}, {sql}" for name, sql in row.items())
        for row in rows
    )
    return (
        f"inline(array({', '.join(f'named_struct({fields})' for fields in structs)}))"
    )


def build_summary_rows(df: DataFrame, rows: Sequence[Mapping[str, str]]) -> DataFrame:
    """Compute a fixed set of aggregate rows in one scan. All rows are returned even for empty input."""
    return df.selectExpr(inline_sql(rows))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted parameters, that can be read without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def share(count_col: str, *partition_cols: str) -> Column:
    """Divide ``count_col`` by its group total. Intended for aggregates with few rows per group."""
    partition_clause = (
        f"PARTITION BY {', '.join(map(quoted, partition_cols))}"
        if partition_cols
        else ""
    )
    return F.expr(
        f"{quoted(count_col)} / sum({quoted(count_col)}) OVER ({partition_clause})"
    )


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive derived columns, computing each of them only once.

    Spark pushes a plain ``where`` below projections by inlining their expressions, so a predicate
    on scores would parse the same date a dozen times per row. A generator is not pushed down.
    """
    generator_sql = f"explode(CASE WHEN {condition} THEN array(true) END) AS _kept"
    return df.selectExpr("*", generator_sql).drop("_kept")
