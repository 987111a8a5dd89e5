"""Helpers for comparing corpus query results with DuckDB."""

from pyspark.sql import DataFrame

from tests import compare


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    create_views_sql = "".join(
        f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet');"
        for name in ("documents", "conversations")
    )
    compare.assert_matches_sql(df, create_views_sql + sql, data_dir)
