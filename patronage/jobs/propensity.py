"""Predict each buyer's repurchase probability and evaluate it against subsequent orders."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from patronage.models import propensity
from patronage.session import run_concurrently
from patronage.sources.stored import store, store_tables


def run_propensity(
    order_log: DataFrame,
    output_dir: str,
    as_of: date,
    horizon_days: int = propensity.HORIZON_DAYS,
) -> DataFrame:
    """Write and return ``propensity``, and write its evaluation reports.

    ``propensity_ranking`` compares the model with a recency-only baseline, and
    ``propensity_calibration`` compares predictions with outcomes.
    """
    predictions = propensity.predict_repurchase_probability(
        order_log, as_of, horizon_days
    )
    labeled = propensity.with_outcome(predictions, order_log, as_of, horizon_days)
    outcomes = store(labeled, output_dir, "propensity")
    ranking_tasks = [
        partial(propensity.ranking_quality, outcomes, score)
        for score in ("p_buy", "-recency")
    ]
    reports = {
        "propensity_ranking": DataFrame.unionAll(
            *run_concurrently(order_log.sparkSession, *ranking_tasks)
        ),
        "propensity_calibration": propensity.calibration(outcomes),
    }
    store_tables(reports, output_dir)
    return outcomes
