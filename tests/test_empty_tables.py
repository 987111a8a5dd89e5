"""Tests that reports return the expected row counts when the input tables are empty."""

import pyarrow.parquet as pq
import pytest

from patronage.plans.catalogue import QUERIES
from patronage.sources.tables import SCHEMAS

EMPTY_INPUT_ROW_COUNTS = {
    "customer_profile_job": 11,
    "customer_quality_report": 10,
    "date_column_summary": 2,
    "online_spend_auto_histogram": 0,
    "online_spend_box_summary": 1,
    "customer_global_ranks": 0,
    "clv_tier_summary": 4,
    "clv_scenarios": 15,
    "clv_concentration": 0,
    "bgnbd_fit": 1,
    "frequency_calibration": 7,
    "model_parameter_intervals": 7,
    "penalty_search": 4,
    "order_rollup": 0,
    "approx_percentiles": 66,
    "approx_heavy_accounts": 0,
}


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tables_dir / f"{name}.parquet")
    return str(tables_dir)


@pytest.mark.filterwarnings("ignore::patronage.models.fitting.ModelWarning")
@pytest.mark.parametrize(("name", "rows"), EMPTY_INPUT_ROW_COUNTS.items())
def test_row_count_for_empty_input(spark, empty_dir, name, rows):
    assert len(QUERIES[name](spark, empty_dir).collect()) == rows
