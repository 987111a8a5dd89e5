"""Tests for training a model once and reusing it for batch and streaming scoring."""

import pandas as pd
import pyarrow.parquet as pq
import pytest

from patronage.cli import main
from patronage.jobs.lifetime_value import publish_lifetime_value, score_with_fit
from patronage.models import newton
from patronage.models.fitting import ConvergenceError, ModelWarning
from patronage.plans import inputs, inputs_sql, models
from patronage.sources.stored import StoredTable
from tests import brute_force
from tests.builders import add_parquet_file, update
from tests.compare import assert_same_rows, run_sql


def test_scores_updated_customers_with_saved_model(spark, small_dir):
    train_pdf = brute_force.load_features(small_dir)
    features_sql = inputs_sql.features("updated", inputs_sql.POST_UPDATES_DATE)
    pdf = run_sql(
        f"WITH {inputs_sql.FENCES_CTE}, {inputs_sql.UPDATED_CUSTOMERS_CTE} {features_sql}",
        small_dir,
    ).df()
    expected = []
    for run_no, (penalties, horizon) in models.SCORING_RUNS.items():
        purchase_params = brute_force.fit_purchases(train_pdf, penalties[0])
        spend_params = brute_force.fit_spend(train_pdf, penalties[1])
        clv = brute_force.lifetime_value(pdf, purchase_params, spend_params, *horizon)
        orders = brute_force.expected_orders(pdf, 24, *purchase_params)
        order_value = brute_force.expected_order_value(pdf, *spend_params)
        tiers = pd.qcut(clv, 4, labels=list("DCBA"))
        columns = (pdf.customer_id, pdf.frequency, orders, order_value, clv, tiers)
        expected += [(run_no, *row) for row in zip(*columns)]
    assert_same_rows(models.stored_model_scoring_job(spark, small_dir), expected, 1e-3)


def test_batch_and_stream_scores_match_for_same_model_and_date(
    spark, small_dir, tmp_path, output_dir
):
    customers = pq.read_table(f"{small_dir}/customer_summary.parquet").to_pylist()
    updates = [
        update(n, "upsert", "2021-07-01 12:00", row) for n, row in enumerate(customers)
    ]
    add_parquet_file(tmp_path, "summary_updates", updates)
    model_dir = tmp_path / "fit"
    main(
        [
            "train",
            f"--data={small_dir}",
            f"--output={model_dir}",
            "--analysis-date=2021-06-01",
        ]
    )

    scoring_args = [
        f"--fit={model_dir}",
        f"--output={output_dir}",
        "--months=9",
        "--discount=0.03",
    ]
    main(["score", f"--data={small_dir}", "--analysis-date=2021-07-01", *scoring_args])
    main(["stream", "value", f"--data={tmp_path}", *scoring_args])
    batch_df = StoredTable(spark, output_dir, "clv").read()
    stream_df = StoredTable(spark, output_dir, "value_scores").read()
    assert batch_df.count() > 300
    assert_same_rows(
        stream_df.select("master_id", "clv"), batch_df.select("customer_id", "clv")
    )


def test_unconverged_fit_is_recorded_and_rejected_for_scoring(
    spark, small_dir, output_dir, monkeypatch
):
    def score():
        score_with_fit(customers_df, output_dir, output_dir, inputs.ANALYSIS_DATE)

    customers_df = inputs.customers(spark, small_dir)
    with pytest.raises(FileNotFoundError):
        score()
    monkeypatch.setattr(newton, "_MAX_STEPS", 1)
    with pytest.warns(ModelWarning), pytest.raises(ConvergenceError):
        publish_lifetime_value(customers_df, output_dir, inputs.ANALYSIS_DATE)
    params_df = StoredTable(spark, output_dir, "model_parameters").read()
    assert_same_rows(params_df.select("estimate", "converged"), [(None, False)] * 7)
    with pytest.raises(ConvergenceError):
        score()
