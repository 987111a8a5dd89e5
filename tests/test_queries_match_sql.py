"""Compare each query that has reference SQL against that SQL's result in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from patronage.plans.catalogue import QUERIES
from patronage.session import BROADCAST_MAX_ROWS, QUANTILE_SORT_ROWS
from tests.compare import assert_matches_sql, get_physical_plan


def find_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if find_reference_sql(name)])
def test_query_matches_sql(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(result, find_reference_sql(name), data_dir)
    plan = get_physical_plan(result)
    for slow_operator in (
        "EvalPython",
        "InPandas",
        "CartesianProduct",
        "NestedLoopJoin",
    ):
        assert slow_operator not in plan


@pytest.mark.parametrize(
    "name", ["rfm_segments_within_channel", "csv_reject_report", "rank_first"]
)
def test_large_table_plans_match_sql(spark, data_dir, configure, name):
    configure(BROADCAST_MAX_ROWS.key, 0)
    configure(QUANTILE_SORT_ROWS.key, 20)
    assert_matches_sql(
        QUERIES[name](spark, data_dir), find_reference_sql(name), data_dir
    )


def test_ranks_and_salted_joins_recover_from_shuffle_output_loss(
    spark, data_dir, configure
):
    configure(BROADCAST_MAX_ROWS.key, 0)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranks_df = QUERIES["customer_global_ranks"](spark, data_dir)
    ranks_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_sql(ranks_df, find_reference_sql("customer_global_ranks"), data_dir)
