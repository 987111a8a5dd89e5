"""Fit the purchase and spend models and build tables of the fitted parameters."""

from collections.abc import Iterable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from patronage.models.fitting import FitResult, fit_models
from patronage.models.forecasts import Valuation
from patronage.models.likelihood import Likelihood
from patronage.models.purchases import (
    PURCHASE_LIKELIHOOD,
    PURCHASE_PENALTY,
    fit_purchase_model,
)
from patronage.models.spend import SPEND_LIKELIHOOD, SPEND_PENALTY, fit_spend_model
from patronage.operators.shaping import create_local_dataframe
from patronage.session import run_concurrently

# Standard normal critical value for a two-sided 95% confidence interval.
_Z_SCORE_95 = 1.96


def fit_clv_models(
    features: DataFrame,
    purchase_penalty: float = PURCHASE_PENALTY,
    spend_penalty: float = SPEND_PENALTY,
    std_errors: bool = False,
) -> tuple[FitResult, FitResult]:
    """Fit the purchase and spend models concurrently on all rows."""
    purchase_fit, spend_fit = run_concurrently(
        features.sparkSession,
        lambda: fit_purchase_model(features, purchase_penalty, std_errors),
        lambda: fit_spend_model(features, spend_penalty, std_errors),
    )
    return purchase_fit, spend_fit


def fit_valuation(features: DataFrame) -> Valuation:
    """Return a ``Valuation`` built from models fitted to ``features``."""
    return Valuation(*(fit.trusted_model() for fit in fit_clv_models(features)))


def fit_clv_models_by_group(
    features: DataFrame, group_column: str, min_customers: int = 1
) -> DataFrame:
    """Return one row per group with its size, seven fitted parameters and convergence flags."""

    def fit_groups(
        likelihood: Likelihood, penalty: float, converged_column: str
    ) -> DataFrame:
        fits = fit_models(likelihood, features, [penalty], group_column, min_customers)
        fits_df = build_fits_table(
            features.sparkSession, likelihood, fits, dict(features.dtypes)[group_column]
        )
        renamed_df = fits_df.withColumnsRenamed(
            {"group": group_column, "converged": converged_column}
        )
        return renamed_df.select(
            group_column, "customers", *likelihood.parameters, converged_column
        )

    purchase_fits_df, spend_fits_df = run_concurrently(
        features.sparkSession,
        lambda: fit_groups(
            PURCHASE_LIKELIHOOD, PURCHASE_PENALTY, "purchases_converged"
        ),
        lambda: fit_groups(SPEND_LIKELIHOOD, SPEND_PENALTY, "spend_converged"),
    )
    return purchase_fits_df.join(spend_fits_df, [group_column, "customers"])


def build_fits_table(
    spark: SparkSession,
    likelihood: Likelihood,
    fits: Iterable[FitResult],
    group_type: str = "string",
) -> DataFrame:
    """Return one row per fit of a single model."""
    parameter_schema = ", ".join(f"{name} double" for name in likelihood.parameters)
    return create_local_dataframe(
        spark,
        [{**asdict(fit), **asdict(fit.model)} for fit in fits],
        f"""group {group_type}, penalty double, customers bigint, {parameter_schema},
            objective double, converged boolean, scans int""",
    )


def build_parameter_table(spark: SparkSession, fits: Sequence[FitResult]) -> DataFrame:
    """Return one row per parameter, with a 95% confidence interval if it has a standard error."""
    rows = [
        {
            "parameter": name,
            "estimate": estimate,
            "std_error": (fit.std_errors or {}).get(name),
            "converged": fit.converged,
        }
        for fit in fits
        for name, estimate in asdict(fit.model).items()
    ]
    schema = "parameter string, estimate double, std_error double, converged boolean"
    return create_local_dataframe(spark, rows, schema).selectExpr(
        "*",
        f"estimate - {_Z_SCORE_95}D * std_error AS interval_low",
        f"estimate + {_Z_SCORE_95}D * std_error AS interval_high",
    )
