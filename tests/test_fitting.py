from dataclasses import astuple

import numpy as np
import pandas as pd
import pytest

from patronage.models import fitting, newton
from patronage.models.fitting import (
    ConvergenceError,
    FitResult,
    ModelWarning,
    fit_models,
)
from patronage.models.newton import NewtonSearch
from patronage.models.purchases import fit_purchase_model
from patronage.models.spend import SPEND_LIKELIHOOD, SpendModel, fit_spend_model
from patronage.models.training import fit_clv_models
from patronage.operators.features import FEATURES
from patronage.plans import inputs, models
from patronage.plans.inputs_sql import SALES_CTE
from tests import brute_force
from tests.builders import add_parquet_file, customer, frame, order
from tests.compare import assert_same_rows, run_sql
from tests.made_up_shop import write_synthetic_tables

TOLERANCE = 1e-4


@pytest.fixture(scope="module")
def rows(shop_dir):
    return brute_force.load_features(shop_dir)


@pytest.fixture(scope="module")
def purchases(rows):
    return brute_force.fit_purchases(rows).tolist()


@pytest.fixture(scope="module")
def spend(rows):
    return brute_force.fit_spend(rows).tolist()


@pytest.fixture
def bulk_dir(tmp_path):
    """Write the synthetic dataset plus six customers who each placed 60 orders on one day."""
    write_synthetic_tables(tmp_path)
    day = "2021-03-01"
    buyers = [
        customer(f"bulk{n}", "web", day, day, (60.0, 0.0), (600.0, 0.0))
        for n in range(6)
    ]
    add_parquet_file(tmp_path, "customer_summary", buyers)
    add_parquet_file(
        tmp_path,
        "order_log",
        [order(10**6 + n, f"bulk{n % 6}", day) for n in range(360)],
    )
    return str(tmp_path)


def read_stored_report(result_df):
    """Read the full stored table backing a query result."""
    return result_df.sparkSession.read.parquet(*result_df.inputFiles())


def create_features_df(spark, rows: pd.DataFrame):
    schema = ", ".join(f"{name} double" for name in FEATURES)
    return frame(spark, schema, rows[list(FEATURES)].to_numpy(float).tolist())


def test_purchase_fit_matches_reference_optimum(spark, shop_dir, rows, purchases):
    (fit,) = models.bgnbd_fit(spark, shop_dir).collect()
    assert fit[:-1] == pytest.approx((len(rows), *purchases), rel=TOLERANCE)
    minimum = brute_force.purchase_objective(rows)(*purchases)
    assert fit.objective == pytest.approx(minimum, abs=1e-8)


def test_spend_fit_matches_reference_optimum(spark, shop_dir, rows, spend):
    (fit,) = models.gamma_gamma_fit(spark, shop_dir).collect()
    assert fit[:-1] == pytest.approx((len(rows), *spend), rel=TOLERANCE)
    assert fit.objective == pytest.approx(
        brute_force.spend_objective(rows)(*spend), abs=1e-8
    )


def test_both_fits_match_reference_on_larger_dataset(spark, medium_dir):
    rows = brute_force.load_features(medium_dir)
    purchase_fit, spend_fit = fit_clv_models(inputs.features(spark, medium_dir))
    assert astuple(purchase_fit.model) == pytest.approx(
        brute_force.fit_purchases(rows), rel=TOLERANCE
    )
    assert astuple(spend_fit.model) == pytest.approx(
        brute_force.fit_spend(rows), rel=TOLERANCE
    )
    assert max(purchase_fit.scans, spend_fit.scans) <= 8


def fit_reference_by_channel(rows):
    return [
        (
            channel,
            len(group),
            *brute_force.fit_purchases(group),
            *brute_force.fit_spend(group),
        )
        for channel, group in rows.groupby("order_channel")
        if len(group) >= 50
    ]


def test_large_channels_are_fitted_separately(spark, shop_dir, rows):
    assert_same_rows(
        models.models_by_channel(spark, shop_dir),
        fit_reference_by_channel(rows),
        TOLERANCE,
    )


def test_non_converging_channel_is_reported_without_affecting_others(spark, data_dir):
    """One outlier web customer has 60 orders in zero elapsed time, making the likelihood unbounded."""
    with pytest.warns(ModelWarning, match="'web'.*did not converge"):
        fits = models.models_by_channel(spark, data_dir)
    non_web = brute_force.load_features(data_dir).query("order_channel != 'web'")
    web = brute_force.load_features(data_dir).query("order_channel == 'web'")
    expected_web = (
        "web",
        len(web),
        None,
        None,
        None,
        None,
        *brute_force.fit_spend(web),
    )
    assert_same_rows(
        fits, [*fit_reference_by_channel(non_web), expected_web], TOLERANCE
    )
    report = read_stored_report(fits).where(
        "NOT purchases_converged AND spend_converged"
    )
    assert_same_rows(report.select("order_channel"), [("web",)])


@pytest.mark.filterwarnings("ignore::patronage.models.fitting.ModelWarning")
def test_same_day_bulk_buyers_yield_null_purchase_parameters(
    spark, bulk_dir, monkeypatch
):
    monkeypatch.setattr(newton, "_MAX_STEPS", 15)
    fit = models.bgnbd_fit(spark, bulk_dir)
    assert fit.first()[1:] == (None,) * 5 and fit.first().customers > 200
    assert read_stored_report(fit).select("converged", "scans").first() == (False, 15)

    intervals = models.model_parameter_intervals(spark, bulk_dir)
    assert {row.parameter for row in intervals.collect() if any(row[1:])} == {
        "p",
        "q",
        "v",
    }
    assert read_stored_report(intervals).where("converged").count() == 3

    history = models.rolling_model_refit(spark, bulk_dir).orderBy("as_of").collect()
    assert [row.alpha is None for row in history] == [False, False, True, True]
    assert all(row.q for row in history)


def test_unconverged_fit_raises_convergence_error():
    fit = FitResult(
        "all", 0.01, customers=9, model=SpendModel(1, 1, 1), converged=False, scans=60
    )
    with pytest.raises(ConvergenceError):
        fit.trusted_model()


def test_fits_all_groups_when_per_scan_limit_is_exceeded(spark, rows, monkeypatch):
    monkeypatch.setattr(fitting, "_GROUPS_PER_SCAN", 1)
    features = create_features_df(spark, rows).selectExpr(
        "*", "frequency > 4 AS frequent"
    )
    fits = fit_models(SPEND_LIKELIHOOD, features, [0.01], by="frequent")
    expected = [
        (key, *brute_force.fit_spend(group))
        for key, group in rows.groupby(rows.frequency > 4)
    ]
    assert_same_rows(
        [(fit.group, *astuple(fit.model)) for fit in fits], expected, TOLERANCE
    )


def test_customers_without_repeat_orders_can_be_fitted(spark, rows):
    mixed = pd.concat(
        [rows, rows.head(100).assign(frequency=0.0, recency_cltv_weekly=0.0)]
    )
    fit = fit_purchase_model(create_features_df(spark, mixed))
    assert fit.converged
    assert astuple(fit.model) == pytest.approx(
        brute_force.fit_purchases(mixed), rel=TOLERANCE
    )


def test_standard_errors_match_bootstrap(spark, shop_dir, rows, purchases, spend):
    def fit_bootstrap_sample(seed):
        sample = rows.sample(frac=1, replace=True, random_state=seed)
        objective = brute_force.purchase_objective(sample, scale=rows.t_weekly.max())
        return [
            *brute_force.minimise(objective, purchases, 1e-3),
            *brute_force.minimise(brute_force.spend_objective(sample), spend, 1e-3),
        ]

    result = models.model_parameter_intervals(spark, shop_dir).toPandas()
    bootstrap_std = np.std([fit_bootstrap_sample(seed) for seed in range(400)], axis=0)
    assert list(result.parameter) == ["r", "alpha", "a", "b", "p", "q", "v"]
    assert list(result.estimate) == pytest.approx(purchases + spend, rel=TOLERANCE)
    assert list(result.std_error) == pytest.approx(bootstrap_std, rel=0.15)
    assert np.allclose(
        result.interval_high, result.estimate + 1.96 * result.std_error, 1e-12
    )
    assert np.allclose(
        result.interval_low, result.estimate - 1.96 * result.std_error, 1e-12
    )


def test_calibration_matches_published_probability_formula(
    spark, shop_dir, rows, purchases
):
    r, alpha, a, b = purchases
    log_gamma = brute_force.log_gamma
    log_beta = brute_force.log_beta
    time_ratio = rows.t_weekly / (alpha + rows.t_weekly)
    nbd_pmf = [
        np.exp(log_gamma(r + k) - log_gamma(r) - log_gamma(k + 1))
        * (1 - time_ratio) ** r
        * time_ratio**k
        for k in range(7)
    ]

    def expected_customers(k):
        p_active = np.exp(log_beta(a, b + k) - log_beta(a, b)) * nbd_pmf[k]
        p_churned = (
            np.exp(log_beta(a + 1, b + k - 1) - log_beta(a, b))
            * (1 - sum(nbd_pmf[:k]))
            * (k > 0)
        )
        return (p_active + p_churned).sum()

    expected = [
        (k, int((rows.frequency == k).sum()), expected_customers(k)) for k in range(7)
    ]
    assert_same_rows(models.frequency_calibration(spark, shop_dir), expected, TOLERANCE)


def test_backtest_compares_uncapped_customers(spark, shop_dir, rows, purchases, spend):
    uncapped = rows[~rows.was_capped]
    orders = brute_force.expected_orders(uncapped, 24, *purchases)
    uncapped = uncapped.assign(
        orders=orders,
        revenue=orders * brute_force.expected_order_value(uncapped, *spend),
    )
    expected = [
        (
            int(band),
            len(group),
            group.orders.sum(),
            int(group.later_orders.sum()),
            group.revenue.sum(),
            group.later_revenue.sum(),
            (group.orders - group.later_orders).abs().mean(),
        )
        for band, group in uncapped.groupby(uncapped.frequency.clip(upper=10))
    ]
    assert_same_rows(models.forecast_backtest(spark, shop_dir), expected, TOLERANCE)


def test_tracking_reports_cumulative_forecast_and_actual_orders_by_week(
    spark, shop_dir, rows, purchases
):
    uncapped = rows[~rows.was_capped]
    sales = run_sql(f"WITH {SALES_CTE} FROM sales", shop_dir).df()
    order_times = sales.ordered_at[sales.master_id.isin(uncapped.master_id)]
    days = (order_times - pd.Timestamp(inputs.ANALYSIS_DATE)).dt.days
    expected = [
        (
            week,
            brute_force.expected_orders(uncapped, week, *purchases).sum(),
            int(days.between(0, 7 * week - 1).sum()),
        )
        for week in range(1, 25)
    ]
    assert_same_rows(models.forecast_tracking(spark, shop_dir), expected, TOLERANCE)


def test_penalty_search_selects_lowest_holdout_rmse(spark, shop_dir, rows):
    uncapped = rows[~rows.was_capped]
    candidates = []
    for number, penalty in enumerate(models.PENALTY_CANDIDATES, start=1):
        parameters = brute_force.fit_purchases(rows, penalty)
        errors = (
            brute_force.expected_orders(uncapped, 24, *parameters)
            - uncapped.later_orders
        )
        candidates.append(
            (number, penalty, *parameters, float(np.sqrt((errors**2).mean())))
        )
    min_rmse = min(candidate[-1] for candidate in candidates)
    expected = [(*candidate, candidate[-1] == min_rmse) for candidate in candidates]
    assert_same_rows(models.penalty_search(spark, shop_dir), expected, TOLERANCE)


def test_clv_prediction_intervals_cover_most_holdout_revenue(
    spark, shop_dir, rows, purchases, spend
):
    intervals = rows.merge(models.clv_prediction_intervals(spark, shop_dir).toPandas())
    assert len(intervals) == len(rows)
    expected = brute_force.lifetime_value(intervals, purchases, spend)
    assert list(intervals.clv) == pytest.approx(expected, rel=1e-3)
    assert intervals.clv_median.between(intervals.clv_low, intervals.clv_high).all()
    assert (
        intervals.later_revenue.between(intervals.clv_low, intervals.clv_high).mean()
        >= 0.8
    )


@pytest.mark.parametrize(
    ("fit", "flaw"),
    [
        (fit_purchase_model, {"frequency": 2.5}),
        (fit_purchase_model, {"recency_cltv_weekly": 1e6}),
        (fit_purchase_model, {"t_weekly": np.nan}),
        (fit_spend_model, {"monetary_cltv_avg": 0.0}),
    ],
)
def test_rejects_invalid_inputs(spark, rows, fit, flaw):
    with pytest.raises(ValueError, match="^2 rows break"):
        fit(create_features_df(spark, pd.concat([rows, rows.head(2).assign(**flaw)])))


def test_warns_when_no_customers_churn(spark, rows):
    with pytest.warns(ModelWarning, match="a tends to 0"):
        fit_purchase_model(
            create_features_df(spark, rows.assign(recency_cltv_weekly=rows.t_weekly))
        )


def test_warns_on_large_monetary_values(spark, rows):
    inflated = rows.assign(monetary_cltv_avg=rows.monetary_cltv_avg * 1e4)
    with pytest.warns(ModelWarning, match="q is at most 1"):
        fit = fit_spend_model(create_features_df(spark, inflated))
    assert astuple(fit.model) == pytest.approx(
        brute_force.fit_spend(inflated), rel=TOLERANCE
    )


def test_zero_tenure_customers_yield_null_parameters(spark, rows):
    zero_tenure = rows.assign(recency_cltv_weekly=0.0, t_weekly=0.0)
    with pytest.warns(ModelWarning, match="did not converge"):
        fit = fit_purchase_model(create_features_df(spark, zero_tenure))
    assert (fit.customers, fit.model.r, fit.objective) == (len(rows), None, None)


def test_newton_search_converges_on_rosenbrock_function():
    search = NewtonSearch(np.array([-1.2, 1.0]))
    while not search.finished:
        x, y = search.point
        search.advance(
            (1 - x) ** 2 + 100 * (y - x * x) ** 2,
            np.array([-2 * (1 - x) - 400 * x * (y - x * x), 200 * (y - x * x)]),
            np.array([[2 - 400 * y + 1200 * x * x, -400 * x], [-400 * x, 200]]),
        )
    assert search.converged
    assert search.point == pytest.approx([1, 1], abs=1e-4)


def test_newton_search_stops_unconverged_on_unbounded_objective():
    search = NewtonSearch(np.zeros(1))
    while not search.finished:
        search.advance(search.point[0], np.ones(1), np.zeros((1, 1)))
    assert not search.converged
