"""Queries that fit and evaluate the purchase and spend models."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronage.jobs.history import month_starts, refit_models
from patronage.jobs.lifetime_value import publish_fit, score_with_fit
from patronage.jobs.propensity import run_propensity
from patronage.models import diagnostics, training
from patronage.models.fitting import fit_model
from patronage.models.likelihood import Likelihood
from patronage.models.purchases import (
    PURCHASE_LIKELIHOOD,
    PURCHASE_PENALTY,
    fit_purchase_model,
)
from patronage.models.ranges import QUANTILE_LEVELS, with_clv_quantiles
from patronage.models.spend import SPEND_LIKELIHOOD, SPEND_PENALTY
from patronage.operators.orders import purchases, count_weekly_purchases
from patronage.plans import inputs
from patronage.schema import CHANNEL
from patronage.session import run_concurrently
from patronage.sources.scratch import new_scratch_path
from patronage.sources.stored import store

MIN_CHANNEL_CUSTOMERS = 50
HOLDOUT_WEEKS = 24
PENALTY_CANDIDATES = (0.0001, 0.001, 0.01, 0.1)
REFIT_DATES = month_starts(date(2020, 6, 1), inputs.POST_ORDERS_DATE, every=6)
# Run number -> ((purchase penalty, spend penalty), (horizon in months, monthly discount rate)).
SCORING_RUNS = {1: ((0.001, 0.01), (6, 0.01)), 2: ((0.0001, 0.001), (12, 0.02))}

_PARAMETERS = (*PURCHASE_LIKELIHOOD.parameters, *SPEND_LIKELIHOOD.parameters)


def bgnbd_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the BG/NBD purchase model to all repeat buyers and write its convergence status."""
    return _build_fit_report(spark, data_dir, PURCHASE_LIKELIHOOD, PURCHASE_PENALTY)


def gamma_gamma_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Gamma-Gamma spend model to all repeat buyers and write its convergence status."""
    return _build_fit_report(spark, data_dir, SPEND_LIKELIHOOD, SPEND_PENALTY)


def models_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both models per channel with at least 50 repeat buyers and write convergence status."""
    features = inputs.features(spark, data_dir)
    fits = training.fit_clv_models_by_group(features, CHANNEL, MIN_CHANNEL_CUSTOMERS)
    report = store(fits, new_scratch_path(spark, "models"), "channel_fits")
    return report.select(CHANNEL, "customers", *_PARAMETERS)


def rolling_model_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit both models from the order log at six-month intervals to detect parameter drift."""
    orders = inputs.order_log(spark, data_dir)
    history = refit_models(orders, new_scratch_path(spark, "refit"), REFIT_DATES)
    return history.select("as_of", "customers", *_PARAMETERS)


def model_parameter_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the seven parameters with standard errors and 95% CIs; null without an optimum."""
    fits = training.fit_clv_models(inputs.features(spark, data_dir), std_errors=True)
    parameters_df = training.build_parameter_table(spark, fits).coalesce(1)
    return store(
        parameters_df, new_scratch_path(spark, "models"), "parameter_intervals"
    ).drop("converged")


def frequency_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed customers per order count with the fitted purchase model's predictions."""
    features = inputs.features(spark, data_dir)
    return diagnostics.frequency_calibration(
        features, fit_purchase_model(features).trusted_model()
    )


def frequency_spend_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the spend model's assumption that order value and frequency are uncorrelated."""
    return diagnostics.frequency_spend_correlation(inputs.features(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the fitted models' 24-week forecasts against holdout orders."""
    features = inputs.load_materialized_features(spark, data_dir, "was_capped")
    valuation = training.fit_valuation(features)
    return diagnostics.backtest(
        features, valuation, _load_holdout_purchases(spark, data_dir), HOLDOUT_WEEKS
    )


def forecast_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the purchase model's forecast with actual weekly orders to find when they diverge."""
    features = inputs.load_materialized_features(spark, data_dir, "was_capped")
    model = fit_purchase_model(features).trusted_model()
    actuals = count_weekly_purchases(
        inputs.order_log(spark, data_dir), inputs.ANALYSIS_DATE, HOLDOUT_WEEKS
    )
    return diagnostics.weekly_tracking(features, model, actuals, HOLDOUT_WEEKS)


def penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate four regularization penalties for the purchase model against holdout orders."""
    return diagnostics.penalty_search(
        inputs.load_materialized_features(spark, data_dir, "was_capped"),
        PENALTY_CANDIDATES,
        _load_holdout_purchases(spark, data_dir),
        HOLDOUT_WEEKS,
    )


def clv_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each repeat buyer's six-month CLV: mean, p10, p50, p90 and probability of zero."""
    features = inputs.load_materialized_features(spark, data_dir)
    intervals = with_clv_quantiles(features, training.fit_valuation(features))
    return intervals.select("customer_id", "clv", *QUANTILE_LEVELS, "p_no_order")


def stored_model_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score updated customers with two sets of models fitted and saved before the change feed."""
    updated_customers = inputs.updated_customers(spark, data_dir)

    def fit_and_score(run_no: int) -> DataFrame:
        (penalties, clv_params), model_dir = SCORING_RUNS[run_no], new_scratch_path(
            spark, "stored-fit"
        )
        publish_fit(
            inputs.customers(spark, data_dir),
            model_dir,
            inputs.ANALYSIS_DATE,
            *penalties,
        )
        clv = score_with_fit(
            updated_customers,
            model_dir,
            f"{model_dir}/later",
            inputs.POST_UPDATES_DATE,
            *clv_params,
        )
        columns = ("frequency", "exp_sales_6_month", "exp_average_value", "clv", "tier")
        return clv.selectExpr(f"{run_no} AS run_no", "customer_id", *columns)

    return DataFrame.unionAll(
        *run_concurrently(spark, *(partial(fit_and_score, n) for n in SCORING_RUNS))
    )


def repurchase_propensity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 24-week repurchase probability and outcome per buyer, including one-time buyers."""
    orders = inputs.order_log(spark, data_dir)
    return run_propensity(
        orders, new_scratch_path(spark, "propensity"), inputs.ANALYSIS_DATE
    )


def _build_fit_report(
    spark: SparkSession, data_dir: str, likelihood: Likelihood, penalty: float
) -> DataFrame:
    fit = fit_model(likelihood, inputs.features(spark, data_dir), penalty)
    fit_df = training.build_fits_table(spark, likelihood, [fit])
    report = store(fit_df, new_scratch_path(spark, "models"), "fit")
    return report.select("customers", *likelihood.parameters, "objective")


def _load_holdout_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    holdout_end = inputs.ANALYSIS_DATE + timedelta(weeks=HOLDOUT_WEEKS)
    return purchases(
        inputs.order_log(spark, data_dir), since=inputs.ANALYSIS_DATE, until=holdout_end
    )
