"""Repurchase propensity model, trained on order-level data.

Unlike the lifetime value models, this also covers one-time buyers. It is a logistic regression on
purchase history features as of one horizon before the analysis date, labelled by whether the
customer bought in between. Each Newton step is one aggregation over all customers.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.sql_text import constant, literal
from patronage.models.fitting import ConvergenceError
from patronage.models.newton import NewtonSearch
from patronage.operators.orders import filter_orders_between, filter_paid_orders, sales
from patronage.operators.ranking import with_running_total
from patronage.schema import CUSTOMER_ID, MINOR_UNITS
from patronage.sources.scratch import held, stage_as_parquet

HORIZON_DAYS = 168

# Regression terms, each scaled to a spread of about one, mapped to their prior weights.
_INITIAL_TERM_WEIGHTS = {
    "1D": 0.0,
    "log1p(recency) - 4": -0.5,
    "sqrt(recency) / 6 - 2": 0.0,
    "log1p(age) - 5": 0.0,
    "ln(frequency)": 0.5,
    "double(frequency = 1)": 0.0,
    "log1p(recent_sales)": 0.0,
    "log1p(recency * (frequency - 1) / (age - recency + 7))": 0.0,
    "log1p(monetary / frequency) - 2": 0.0,
}
# Strength of the prior, expressed as an equivalent number of customers.
_PRIOR_STRENGTH = 1.0


@dataclass(frozen=True)
class PropensityModel:
    """Logistic regression ``weights``, trained on a label window of ``outcome_days``."""

    weights: tuple[float, ...]
    outcome_days: int

    def chance(self, days: int) -> Column:
        """Return the probability of a sale within ``days``, assuming a constant hazard rate."""
        logit = " + ".join(
            f"{literal(w)} * ({term})"
            for w, term in zip(self.weights, _INITIAL_TERM_WEIGHTS)
        )
        return F.expr(
            f"1 - pow(1 + exp({logit}), {literal(-days / self.outcome_days)})"
        )


def predict_repurchase_probability(
    order_log: DataFrame, as_of: date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict ``p_buy``, each existing customer's probability of a sale in the next ``days``.

    Only sales before ``as_of`` are used. A history shorter than two horizons is split in half for
    training.
    """
    history = filter_paid_orders(filter_orders_between(order_log, until=as_of))
    history_days = history.selectExpr(
        f"datediff({literal(as_of)}, date(min(ordered_at)))"
    ).first()[0]
    outcome_days = max(1, min(days, (history_days or 0) // 2))
    features = stage_as_parquet(
        sales(history, CUSTOMER_ID, "ordered_at", "amount_minor")
        .groupBy(CUSTOMER_ID)
        .agg(
            _purchase_history_features(as_of, outcome_days).alias("now"),
            _purchase_history_features(
                as_of - timedelta(outcome_days), outcome_days
            ).alias("earlier"),
        ),
        "habits",
    )
    training_df = features.filter("earlier.frequency > 0").selectExpr(
        "earlier.*", "now.frequency > earlier.frequency AS bought"
    )
    model = PropensityModel(_fit_weights(training_df), outcome_days)
    return features.select(CUSTOMER_ID, "now.*").select(
        CUSTOMER_ID,
        "recency",
        "frequency",
        "monetary",
        model.chance(days).alias("p_buy"),
    )


def with_outcome(
    predictions: DataFrame, order_log: DataFrame, as_of: date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Add the ``bought`` label: whether the customer purchased in the ``days`` from ``as_of``."""
    holdout_orders = filter_paid_orders(
        filter_orders_between(order_log, as_of, as_of + timedelta(days))
    )
    buyers = holdout_orders.selectExpr(CUSTOMER_ID, "true AS bought").distinct()
    return predictions.join(buyers, CUSTOMER_ID, "left").fillna({"bought": False})


def ranking_quality(outcomes: DataFrame, score: str) -> DataFrame:
    """Return one row with the exact ROC AUC of the SQL expression ``score``. Ties count as half."""
    score_counts = outcomes.groupBy(F.expr(f"{score} AS level")).agg(
        F.expr("count_if(bought) AS buyers"), F.expr("count_if(NOT bought) AS others")
    )
    return with_running_total(
        score_counts, ["level"], "others", "others_so_far"
    ).selectExpr(
        f"{literal(score)} AS score",
        """try_divide(sum(buyers * (others_so_far - others / 2)),
                      double(sum(buyers)) * sum(others)) AS roc_area""",
    )


def calibration(outcomes: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare predicted and observed purchase rates in equal-width bins of ``p_buy``."""
    bin_start = F.expr(
        f"least(int(p_buy * {num_bins}), {num_bins - 1}) / {num_bins} AS p_from"
    )
    return outcomes.groupBy(bin_start).agg(
        F.expr("count(*) AS customers"),
        F.expr("avg(p_buy) AS predicted_share"),
        F.expr("avg(int(bought)) AS observed_share"),
        F.expr("avg(pow(p_buy - int(bought), 2)) AS squared_error"),
    )


def _purchase_history_features(cutoff: date, recent_days: int) -> Column:
    """Build a struct of aggregates over a customer's sales before ``cutoff``."""
    days_ago = f"datediff({literal(cutoff)}, date(ordered_at))"
    cutoff_filter = f"FILTER (WHERE {days_ago} > 0)"
    return F.expr(
        f"""struct(min({days_ago}) {cutoff_filter} AS recency, max({days_ago}) AS age,
                   count(*) {cutoff_filter} AS frequency,
                   sum(amount_minor) {cutoff_filter} / {MINOR_UNITS} AS monetary,
                   count_if({days_ago} BETWEEN 1 AND {recent_days}) AS recent_sales)"""
    )


def _fit_weights(training_df: DataFrame) -> tuple[float, ...]:
    """Fit the maximum a posteriori weights, or return the prior if all labels are the same."""
    feature_cols = [f"x{index}" for index in range(len(_INITIAL_TERM_WEIGHTS))]
    logit = " + ".join(
        f"weights[{index}] * {name}" for index, name in enumerate(feature_cols)
    )
    pairs = combinations_with_replacement(feature_cols, 2)
    agg_exprs = (
        "sum(greatest(odds, 0) + log1p(exp(-abs(odds))) - y * odds)",
        f"array({', '.join(f'sum((p - y) * {name})' for name in feature_cols)})",
        f"array({', '.join(f'sum(p * (1 - p) * {a} * {b})' for a, b in pairs)})",
    )
    prior = np.array(list(_INITIAL_TERM_WEIGHTS.values()))
    search = NewtonSearch(prior)
    with held(
        training_df.selectExpr("int(bought)", *_INITIAL_TERM_WEIGHTS).toDF(
            "y", *feature_cols
        )
    ) as inputs:
        count, positive_count = inputs.selectExpr("count(*)", "count_if(y = 1)").first()
        if positive_count in (0, count):
            return tuple(prior)
        while not search.finished:
            with_weights = inputs.withColumn(
                "weights", constant(list(search.point), "array<double>")
            )
            scored = with_weights.selectExpr(
                "*", f"{logit} AS odds", "1 / (1 + exp(-odds)) AS p"
            )
            loss, gradient, upper_triangle = scored.selectExpr(*agg_exprs).first()
            hessian = np.zeros((len(feature_cols), len(feature_cols)))
            hessian[np.triu_indices(len(feature_cols))] = upper_triangle
            hessian += np.triu(hessian, 1).T
            prior_gradient = _PRIOR_STRENGTH * (search.point - prior)
            search.advance(
                (loss + prior_gradient @ (search.point - prior) / 2) / count,
                (gradient + prior_gradient) / count,
                (hessian + _PRIOR_STRENGTH * np.eye(len(feature_cols))) / count,
            )
    if not search.converged:
        raise ConvergenceError(
            f"The propensity model found no optimum in {search.steps} scans"
        )
    return tuple(search.point)
