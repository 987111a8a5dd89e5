import numpy as np
import pandas as pd
import pytest

from patronage.plans import approximate, segments_sql, value_sql
from patronage.plans.inputs_sql import PREPARED_CTE, SALES_CTE
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(params=["shop_dir", "medium_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_bins_within_error(bins: pd.Series, ranks: pd.Series, num_bins: int) -> None:
    n = ranks.count()
    rank_tolerance = approximate.BOUNDARY_ERROR * n + 1
    min_bins, max_bins = (
        np.ceil(num_bins * ((ranks + shift).clip(1, n) - 1) / (n - 1)).clip(lower=1)
        for shift in (-rank_tolerance, rank_tolerance)
    )
    assert bins.isna().equals(ranks.isna())
    assert bins.between(min_bins, max_bins)[ranks.notna()].all()
    assert bins[ranks.dropna().sort_values().index].is_monotonic_increasing
    assert (bins.groupby(ranks).nunique() == 1).all()


def test_percentiles_are_within_rank_error(spark, tables):
    customers = run_sql(f"WITH {PREPARED_CTE} FROM prepared", tables).df()
    estimates = approximate.approx_percentiles(spark, tables).collect()
    assert len(estimates) == 66
    for column, percent, count, estimate in estimates:
        values = customers[column].dropna()
        assert count == len(values)
        assert (values < estimate).sum() <= (percent / 100 + 0.0005) * count + 1
        assert (values <= estimate).sum() >= (percent / 100 - 0.0005) * count - 1


def test_rfm_scores_differ_only_near_bin_boundaries(spark, tables):
    rows = approximate.approx_rfm_segments(spark, tables)
    exact = run_sql(segments_sql.RFM_METRICS, tables).fetchall()
    assert_same_rows(rows.select(rows.columns[:4]), exact)
    rows = rows.toPandas().sort_values("master_id")
    assert_bins_within_error(6 - rows.recency_score, rows.recency.rank(method="min"), 5)
    assert_bins_within_error(
        rows.frequency_score, rows.frequency.rank(method="first"), 5
    )
    assert_bins_within_error(rows.monetary_score, rows.monetary.rank(method="min"), 5)


def test_clv_tiers_differ_only_near_bin_boundaries(spark, tables):
    rows = approximate.approx_clv_tiers(spark, tables).toPandas()
    exact = run_sql(
        f"SELECT customer_id, clv FROM ({value_sql.JOIN_CLV})", tables
    ).fetchall()
    assert_same_rows(zip(rows.customer_id, rows.clv), exact)
    assert_bins_within_error(
        rows.tier.map("_DCBA".index), rows.clv.rank(method="min"), 4
    )


def test_distinct_buyers_are_within_five_percent(spark, data_dir):
    sql = f"""
        WITH {SALES_CTE}, dated AS (SELECT *, date_trunc('month', ordered_at)::DATE AS m FROM sales)
        SELECT cell.m, cell.order_channel, count(*) FILTER (dated.m = cell.m),
               count(DISTINCT master_id) FILTER (dated.m = cell.m), count(DISTINCT master_id)
        FROM (SELECT DISTINCT m, order_channel FROM dated) cell JOIN dated
             ON dated.order_channel = cell.order_channel
            AND dated.m BETWEEN cell.m - INTERVAL 11 MONTHS AND cell.m
        GROUP BY ALL"""
    exact = sorted(run_sql(sql, data_dir).fetchall())
    estimated = sorted(approximate.approx_distinct_buyers(spark, data_dir).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    exact_counts, estimated_counts = (
        np.array([row[3:] for row in rows]) for rows in (exact, estimated)
    )
    assert (
        abs(estimated_counts - exact_counts) <= np.maximum(0.05 * exact_counts, 2)
    ).all()


def test_finds_heavy_hitters_when_buyers_exceed_sketch_capacity(spark, tmp_path):
    buyer_expr = """CASE WHEN id % 3 = 0 THEN 'shared card' WHEN id % 999 = 1 THEN 'reseller'
                    WHEN id % 2100 = 2 THEN 'keen' ELSE string(id) END"""
    orders = spark.range(0, 300_000, numPartitions=5).selectExpr(
        "id AS order_id",
        f"{buyer_expr} AS master_id",
        "TIMESTAMP_NTZ'2021-01-01' AS ordered_at",
        "1L AS amount_minor",
    )
    duplicates = orders.where("master_id = 'keen'")
    orders.unionAll(duplicates).unionAll(duplicates).write.parquet(
        f"{tmp_path}/order_log.parquet"
    )
    reseller, shared_card = sorted(
        approximate.approx_heavy_accounts(spark, str(tmp_path)).collect()
    )
    assert (reseller.master_id, shared_card.master_id) == ("reseller", "shared card")
    assert shared_card.total_sales == 300_000
    assert abs(shared_card.sale_estimate - 100_000) <= 150
    assert abs(reseller.sale_estimate - 301) <= 150
