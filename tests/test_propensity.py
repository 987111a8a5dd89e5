"""Tests for the repurchase propensity model, evaluated on holdout orders."""

import pytest

from patronage.jobs.propensity import run_propensity
from patronage.models.propensity import predict_repurchase_probability
from patronage.plans import inputs
from patronage.plans.inputs import ANALYSIS_DATE
from patronage.plans.inputs_sql import SALES_CTE
from patronage.sources.stored import StoredTable
from tests.builders import order, table
from tests.compare import assert_matches_sql, assert_same_rows

OBSERVED_SQL = f"""
WITH {SALES_CTE}, dated AS (SELECT *, ordered_at::DATE - DATE '2021-06-01' AS day FROM sales)
SELECT master_id, -max(day) FILTER (day < 0)::INT AS recency,
       count(*) FILTER (day < 0) AS frequency,
       sum(amount_minor) FILTER (day < 0) / 1000 AS monetary,
       bool_or(day BETWEEN 0 AND 167) AS bought
FROM dated GROUP BY master_id HAVING frequency > 0"""


def roc_area(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_model_outperforms_recency_and_base_rate_baselines(
    spark, medium_dir, output_dir
):
    result = run_propensity(
        inputs.order_log(spark, medium_dir), output_dir, ANALYSIS_DATE
    )
    assert_matches_sql(result.drop("p_buy"), OBSERVED_SQL, medium_dir)
    pdf = result.toPandas()
    aucs = {
        score: roc_area(pdf.eval(score), pdf.bought) for score in ("p_buy", "-recency")
    }
    assert aucs["p_buy"] > aucs["-recency"] > 0.7
    assert ((pdf.p_buy - pdf.bought) ** 2).mean() < 0.9 * pdf.bought.var()

    assert_same_rows(
        StoredTable(spark, output_dir, "propensity_ranking").read(), aucs.items()
    )
    calibration = (
        StoredTable(spark, output_dir, "propensity_calibration").read().toPandas()
    )
    assert calibration.customers @ calibration.observed_share == pytest.approx(
        pdf.bought.sum()
    )


def test_predictions_are_independent_of_future_sales_and_partitioning(spark, data_dir):
    orders_df = inputs.order_log(spark, data_dir)
    history_df = orders_df.where("ordered_at < '2021-06-01'").repartition(3)
    assert_same_rows(
        *(
            predict_repurchase_probability(df, ANALYSIS_DATE)
            for df in (orders_df, history_df)
        )
    )


@pytest.mark.parametrize(
    "days", [[], ["2021-05-31"], ["2021-05-01", "2021-05-20", "2021-05-30"]]
)
def test_returns_probabilities_with_insufficient_training_history(
    spark, output_dir, days
):
    orders_df = table(
        spark, "order_log", [order(n, day, day) for n, day in enumerate(days)]
    )
    rows = (
        run_propensity(orders_df, output_dir, ANALYSIS_DATE)
        .orderBy("master_id")
        .collect()
    )
    probabilities = [row.p_buy for row in rows]
    assert len(rows) == len(days)
    assert probabilities == sorted(probabilities) and all(
        0 < p <= 1 for p in probabilities
    )
