from dataclasses import asdict, astuple, replace

import numpy as np
import pandas as pd
import pytest

from patronage.models.diagnostics import (
    frequency_calibration,
    frequency_spend_correlation,
)
from patronage.models.forecasts import Forecast, Valuation, with_forecasts
from patronage.models.purchases import PurchaseModel
from patronage.models.ranges import QUANTILE_LEVELS, with_clv_quantiles
from patronage.models.spend import SpendModel
from patronage.plans.inputs import DEFAULT_VALUATION
from tests import brute_force
from tests.builders import frame
from tests.compare import assert_same_rows

COLUMNS = ["frequency", "recency_cltv_weekly", "t_weekly", "monetary_cltv_avg"]

# Pairs of input features and expected outputs (12-week orders, 24-week orders, order value, CLV).
WORKED_EXAMPLES = [
    ((5, 17, 30, 180), (0.34774726, 0.59905006, 168.328920, 103.687548)),
    ((2, 0, 1, 50), (1.89693896, 2.32071618, 47.342520, 109.589695)),
    ((20, 200, 220, 95.5), (0.67909062, 1.30415383, 94.206983, 128.140131)),
    ((200, 100, 101, 120), (19.60552595, 35.36994379, 119.814566, 4382.306882)),
    ((2, 0, 2 / 7, 10), (4.14055568, 4.79036938, 14.534121, 69.229821)),
]
EXTREME_CASES = [
    (0, 0, 30, 9),
    (2, 0, 0, 9),
    (2, 10, 400, 9),
    (5, 17, 30, 9),
    (300, 1.3, 1.3, 9),
]


def features(spark, rows):
    return frame(spark, ", ".join(f"{column} double" for column in COLUMNS), rows)


def test_valuation_matches_worked_examples(spark):
    input_df = features(spark, [inputs for inputs, _ in WORKED_EXAMPLES])
    result = DEFAULT_VALUATION.with_value(
        input_df, ["exp_sales_3_month", "exp_sales_6_month"]
    )
    expected = [map(float, inputs + outputs) for inputs, outputs in WORKED_EXAMPLES]
    assert_same_rows(result, expected, tolerance=1e-7)


def test_forecast_matches_bgnbd_paper_example(spark):
    forecast = Forecast.orders(
        PurchaseModel(r=0.243, alpha=4.414, a=0.793, b=2.426), weeks=39
    )
    result = with_forecasts(
        features(spark, [(2, 30.43, 38.86, 1)]), {"orders": forecast}
    )
    assert result.first().orders == pytest.approx(1.226028, abs=1e-6)


def test_forecasts_match_numerical_integration_for_extreme_inputs_and_a_near_one(spark):
    forecasts = {
        f"f{i}_{weeks}": Forecast.orders(
            PurchaseModel(r=2.0, alpha=0.9, a=a, b=1.7), weeks
        )
        for i, a in enumerate((0.2, 1 - 1e-12, 1.0, 1 + 1e-9, 6.0))
        for weeks in (0, 1, 104)
    }
    result = with_forecasts(features(spark, EXTREME_CASES), forecasts).toPandas()
    for name, forecast in forecasts.items():
        (weeks,) = forecast.weights
        expected = brute_force.expected_orders(result, weeks, *astuple(forecast.model))
        assert result[name].to_numpy() == pytest.approx(expected, rel=1e-9, abs=0), name


def test_undiscounted_clv_equals_order_value_times_expected_orders(spark):
    valuation = replace(DEFAULT_VALUATION, months=3, discount_rate=0.0, month_length=4)
    result = valuation.with_value(
        features(spark, EXTREME_CASES), ["exp_sales_3_month"]
    ).toPandas()
    expected = result.exp_average_value * result.exp_sales_3_month
    assert list(result.clv) == pytest.approx(list(expected))


def test_long_inactivity_yields_zero_without_overflow(spark):
    churned_df = features(spark, [(5000, 0, 300, 9)])
    assert (
        churned_df.select(DEFAULT_VALUATION.purchases.probability_alive()).first()[0]
        == 0
    )
    quantiles = with_clv_quantiles(churned_df, DEFAULT_VALUATION).select(
        "clv", *QUANTILE_LEVELS, "p_no_order"
    )
    assert_same_rows(quantiles, [(0.0, 0.0, 0.0, 0.0, 1.0)])


def test_valuation_round_trips_through_dict():
    assert Valuation.from_dict(asdict(DEFAULT_VALUATION)) == DEFAULT_VALUATION


def test_calibration_returns_probability_of_each_order_count(spark):
    probs = [0.097612, 0.260634, 0.166600, 0.112807, 0.079540, 0.057871, 0.043189]
    result = frequency_calibration(
        features(spark, [(5, 17, 30, 9)]), DEFAULT_VALUATION.purchases
    )
    assert_same_rows(
        result, [(k, int(k == 5), p) for k, p in enumerate(probs)], tolerance=2e-5
    )


def test_correlation_is_null_for_constant_feature(spark):
    result = frequency_spend_correlation(features(spark, [(2, 1, 1, 5), (2, 1, 1, 6)]))
    assert_same_rows(result, [(2, None, None)])


def simulate_customer_values(
    row: pd.Series, valuation: Valuation, num_draws: int = 100_000
) -> np.ndarray:
    """Return Monte Carlo samples of a customer's discounted six-month spend, simulating each order."""
    rng = np.random.default_rng(1)
    (r, alpha, a, b), (p, q, v) = astuple(valuation.purchases), astuple(valuation.spend)
    x, recency, tenure, avg_order_value = row[COLUMNS]
    purchase_rate = rng.gamma(r + x, 1 / (alpha + tenure), num_draws)
    dropout_prob = rng.beta(a, b + x, num_draws)
    spend_rate_param = rng.gamma(p * x + q, 1 / (v + x * avg_order_value), num_draws)
    churn_odds = a / (b + x - 1) * ((alpha + tenure) / (alpha + recency)) ** (r + x)
    active = rng.random(num_draws) < 1 / (1 + churn_odds)
    weeks = np.zeros(num_draws)
    value = np.zeros(num_draws)
    while active.any():
        weeks += rng.exponential(1 / purchase_rate)
        active &= weeks <= 6 * 4.345
        value += (
            active
            * rng.gamma(p, 1 / spend_rate_param)
            * 1.01 ** -np.ceil(weeks / 4.345)
        )
        active &= rng.random(num_draws) > dropout_prob
    return value


def test_clv_quantiles_match_monte_carlo_simulation(spark):
    valuation = Valuation(
        PurchaseModel(2.0, 16.0, 0.97, 4.9), SpendModel(3.6, 1.7, 3.3)
    )
    customers = [
        (2, 0, 1, 10),
        (2, 10, 300, 10),
        (5, 17, 30, 180),
        (9, 130, 149, 9),
        (60, 9, 9, 4),
    ]
    for _, row in (
        with_clv_quantiles(features(spark, customers), valuation).toPandas().iterrows()
    ):
        values = simulate_customer_values(row, valuation)
        assert (values == 0).mean() == pytest.approx(row.p_no_order, abs=0.005)
        assert values.mean() == pytest.approx(row.clv, rel=0.02, abs=0.01)
        for name, level in QUANTILE_LEVELS.items():
            assert (values < row[name]).mean() <= level + 0.01
            assert (values <= row[name]).mean() >= level - 0.01


def test_max_quantile_level_is_not_clipped_and_higher_levels_are_rejected(spark):
    valuation = Valuation(
        PurchaseModel(2.0, 16.0, 0.97, 4.9), SpendModel(0.5, 1.5, 3.3)
    )
    high_variance_df = features(spark, [(2, 50, 52, 10)])
    row = (
        with_clv_quantiles(high_variance_df, valuation, {"top": 0.999})
        .toPandas()
        .iloc[0]
    )
    assert (
        simulate_customer_values(row, valuation, 400_000) > row.top
    ).mean() <= 0.0011
    with pytest.raises(ValueError, match="0.999"):
        with_clv_quantiles(high_variance_df, valuation, {"top": 0.9999})
