"""NumPy reference implementations of the BG/NBD and Gamma-Gamma models, to verify the Spark jobs."""

import math

import numpy as np
import pandas as pd

from patronage.plans.inputs_sql import FEATURES_CTE, SALES_CTE
from tests.compare import run_sql

log_gamma = np.vectorize(math.lgamma)


def load_features(data_dir: str) -> pd.DataFrame:
    """Load the model features and each customer's sales in the 24 weeks after the analysis date."""
    sql = f"""
        WITH {FEATURES_CTE}, {SALES_CTE}, later AS (
            SELECT master_id, count(*) AS later_orders, sum(amount_minor) / 1000 AS later_revenue
            FROM sales WHERE ordered_at::DATE - DATE '2021-06-01' BETWEEN 0 AND 167
            GROUP BY master_id)
        SELECT * REPLACE (coalesce(later_orders, 0) AS later_orders,
                          coalesce(later_revenue, 0) AS later_revenue)
        FROM features LEFT JOIN later USING (master_id) ORDER BY master_id"""
    return run_sql(sql, data_dir).df()


def log_beta(a, b):
    return log_gamma(a) + log_gamma(b) - log_gamma(a + b)


def purchase_objective(
    features: pd.DataFrame, penalty: float = 0.001, scale: float | None = None
):
    scale = scale or features.t_weekly.max()
    x = features.frequency.to_numpy()
    unique_x, inverse = np.unique(x, return_inverse=True)
    recency = features.recency_cltv_weekly.to_numpy() / scale
    age = features.t_weekly.to_numpy() / scale

    def objective(r, alpha, a, b):
        s = alpha / scale
        common = (
            log_gamma(r + unique_x)[inverse]
            - log_gamma(r)
            + r * np.log(s)
            - log_beta(a, b)
        )
        active = log_beta(a, b + unique_x)[inverse] - (r + x) * np.log(s + age)
        churned = log_beta(a + 1, b + np.maximum(unique_x - 1, 0))[inverse] - (
            r + x
        ) * np.log(s + recency)
        log_likelihood = common + np.logaddexp(
            active, np.where(x > 0, churned, -np.inf)
        )
        return penalty * (r * r + s * s + a * a + b * b) - log_likelihood.mean()

    return objective


def spend_objective(features: pd.DataFrame, penalty: float = 0.01):
    x = features.frequency.to_numpy()
    m = features.monetary_cltv_avg.to_numpy()
    unique_x, inverse = np.unique(x, return_inverse=True)

    def objective(p, q, v):
        log_likelihood = (
            q * np.log(v)
            - log_beta(p * unique_x, q)[inverse]
            + (p * x - 1) * np.log(m)
            + p * x * np.log(x)
            - (p * x + q) * np.log(x * m + v)
        )
        return penalty * (p * p + q * q + v * v) - log_likelihood.mean()

    return objective


def minimise(objective, initial_params, tolerance: float = 1e-6) -> np.ndarray:
    """Minimise ``objective`` with a derivative-free Nelder-Mead search over the log parameters."""

    def evaluate(point):
        return objective(*np.exp(point)), point

    origin = np.log(initial_params)
    simplex = [
        evaluate(origin),
        *(evaluate(origin + 0.3 * axis) for axis in np.eye(len(origin))),
    ]
    while np.ptp([point for _, point in simplex], axis=0).max() > tolerance:
        simplex.sort(key=lambda vertex: vertex[0])
        centroid = np.mean([point for _, point in simplex[:-1]], axis=0)
        direction = centroid - simplex[-1][1]
        reflected = evaluate(centroid + direction)
        if reflected[0] < simplex[0][0]:
            simplex[-1] = min(
                reflected,
                evaluate(centroid + 2 * direction),
                key=lambda vertex: vertex[0],
            )
        elif reflected[0] < simplex[-2][0]:
            simplex[-1] = reflected
        elif (contracted := evaluate(centroid - direction / 2))[0] < simplex[-1][0]:
            simplex[-1] = contracted
        else:
            simplex = [evaluate((point + simplex[0][1]) / 2) for _, point in simplex]
    return np.exp(simplex[0][1])


def fit_purchases(features: pd.DataFrame, penalty: float = 0.001) -> np.ndarray:
    return minimise(purchase_objective(features, penalty), [1, 10, 1, 1])


def fit_spend(features: pd.DataFrame, penalty: float = 0.01) -> np.ndarray:
    return minimise(spend_objective(features, penalty), [1, 1, 1])


def expected_orders(features: pd.DataFrame, weeks: float, r, alpha, a, b) -> np.ndarray:
    """Compute the expected number of orders per customer over the next ``weeks`` weeks.

    Integrates numerically over the dropout probability, which avoids the hypergeometric series.
    """
    columns = ["frequency", "recency_cltv_weekly", "t_weekly"]
    x, recency, age = features[columns].to_numpy().T[:, :, None]
    logit = np.arange(-200, 30, 0.05)
    dropout = 1 / (1 + np.exp(-logit))
    density = np.exp(
        a * logit - (a + b + x) * np.logaddexp(0, logit) - log_beta(a, b + x)
    )
    orders = -np.expm1(-(r + x) * np.log1p(dropout * weeks / (alpha + age))) / dropout
    churn_odds = (
        a / (b + x - 1) * ((alpha + age) / (alpha + recency)) ** (r + x) * (x > 0)
    )
    return (orders * density * 0.05 / (1 + churn_odds)).sum(axis=1)


def expected_order_value(features: pd.DataFrame, p, q, v) -> np.ndarray:
    individual_weight = p * features.frequency / (p * features.frequency + q - 1)
    return (
        individual_weight * features.monetary_cltv_avg
        + (1 - individual_weight) * p * v / (q - 1)
    ).to_numpy()


def lifetime_value(
    features: pd.DataFrame, purchase_params, spend_params, months=6, discount_rate=0.01
) -> np.ndarray:
    cumulative_orders = [
        expected_orders(features, 4.345 * month, *purchase_params)
        for month in range(months + 1)
    ]
    monthly_orders = enumerate(np.diff(cumulative_orders, axis=0), start=1)
    discounted_orders = sum(
        orders / (1 + discount_rate) ** month for month, orders in monthly_orders
    )
    return expected_order_value(features, *spend_params) * discounted_orders
