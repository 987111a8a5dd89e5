"""Customer lifetime value (CLV) job: cap outliers, fit models, then score and tier repeat buyers.

Training persists everything that scoring needs, so customers can be rescored later in batch or
streaming mode without refitting.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.jobs.loading import load_customers
from patronage.models.diagnostics import frequency_calibration
from patronage.models.forecasts import DISCOUNT_RATE, MONTHS, Valuation, with_tiers
from patronage.models.purchases import PURCHASE_PENALTY
from patronage.models.spend import SPEND_PENALTY
from patronage.models.stored_fit import StoredFit, build_fit_record
from patronage.models.training import fit_clv_models, build_parameter_table
from patronage.models.value_reports import tier_summary
from patronage.operators.features import (
    FEATURES,
    filter_eligible_customers,
    get_ineligible_repeat_buyers,
    with_features,
)
from patronage.operators.ingest import get_passthrough_columns
from patronage.operators.outliers import Fences
from patronage.operators.prepare import get_default_analysis_date
from patronage.operators.ranking import get_top_n_rows
from patronage.sources.stored import TableMetadata, store, store_tables

OUTPUTS = (
    "clv_features",
    "unfit_customers",
    "model_fit",
    "model_parameters",
    "clv",
    "top_customers",
    "tier_summary",
    "calibration",
)

TOP_CUSTOMERS = 20

_HORIZONS = ("exp_sales_3_month", "exp_sales_6_month")


def run_lifetime_value(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: date | None = None,
    purchase_penalty: float = PURCHASE_PENALTY,
    spend_penalty: float = SPEND_PENALTY,
    months: int = MONTHS,
    discount_rate: float = DISCOUNT_RATE,
    extra_columns: bool = False,
) -> DataFrame:
    """Load the files, fit the models and return the lifetime value table."""
    customers = load_customers(spark, input_dir, output_dir, extra_columns)
    as_of = as_of or get_default_analysis_date(customers)
    return publish_lifetime_value(
        customers,
        output_dir,
        as_of,
        purchase_penalty,
        spend_penalty,
        months,
        discount_rate,
    )


def publish_lifetime_value(
    customers: DataFrame,
    output_dir: str,
    as_of: date,
    purchase_penalty: float = PURCHASE_PENALTY,
    spend_penalty: float = SPEND_PENALTY,
    months: int = MONTHS,
    discount_rate: float = DISCOUNT_RATE,
    notes: TableMetadata | None = None,
) -> DataFrame:
    """Write and return ``clv``. Also write the fit and top customer, tier and calibration reports."""
    fit, features = publish_fit(
        customers, output_dir, as_of, purchase_penalty, spend_penalty, notes
    )
    clv = _publish_clv(
        features, fit.valuation(months, discount_rate), output_dir, notes
    )
    reports = {
        "top_customers": get_top_n_rows(clv, "clv", "customer_id", TOP_CUSTOMERS),
        "tier_summary": tier_summary(clv),
        "calibration": frequency_calibration(features, fit.purchases),
    }
    store_tables(reports, output_dir, notes)
    return clv


def publish_fit(
    customers: DataFrame,
    output_dir: str,
    as_of: date,
    purchase_penalty: float = PURCHASE_PENALTY,
    spend_penalty: float = SPEND_PENALTY,
    notes: TableMetadata | None = None,
) -> tuple[StoredFit, DataFrame]:
    """Fit both models, write ``model_fit`` and ``model_parameters``, and return fit and features.

    If the optimizer does not converge, the results are written before ``ConvergenceError`` is
    raised.
    """
    spark = customers.sparkSession
    fences = Fences.of(customers)
    features = publish_features(customers, output_dir, as_of, fences, notes)
    fits = fit_clv_models(features, purchase_penalty, spend_penalty)
    parameters = build_parameter_table(spark, fits).select(
        "parameter", "estimate", "converged"
    )
    reports = {
        "model_fit": build_fit_record(spark, as_of, fences, *fits),
        "model_parameters": parameters,
    }
    store_tables(reports, output_dir, notes)
    return StoredFit(fences, *(fit.trusted_model() for fit in fits)), features


def publish_features(
    customers: DataFrame,
    output_dir: str,
    as_of: date,
    fences: Fences | None = None,
    notes: TableMetadata | None = None,
) -> DataFrame:
    """Write and return ``clv_features``; quarantine ineligible repeat buyers in ``unfit_customers``.

    If ``fences`` is not given, the outlier bounds are computed from ``customers``.
    """
    features = with_features((fences or Fences.of(customers)).cap(customers), as_of)
    columns = ("customer_id", *FEATURES, *get_passthrough_columns(customers))
    tables = {
        "clv_features": filter_eligible_customers(features).select(*columns),
        "unfit_customers": get_ineligible_repeat_buyers(features).hint("rebalance"),
    }
    return store_tables(tables, output_dir, notes)["clv_features"]


def score_with_fit(
    customers: DataFrame,
    fit_dir: str,
    output_dir: str,
    as_of: date,
    months: int = MONTHS,
    discount_rate: float = DISCOUNT_RATE,
) -> DataFrame:
    """Write and return ``clv`` using the outlier bounds and models saved in ``fit_dir``."""
    fit = StoredFit.load(customers.sparkSession, fit_dir)
    valuation = fit.valuation(months, discount_rate)
    features = publish_features(customers, output_dir, as_of, fit.fences)
    return _publish_clv(features, valuation, output_dir)


def _publish_clv(
    features: DataFrame,
    valuation: Valuation,
    output_dir: str,
    notes: TableMetadata | None = None,
) -> DataFrame:
    return store(
        with_tiers(valuation.with_value(features, _HORIZONS)), output_dir, "clv", notes
    )
