"""Persisted model fits, used to score customers later without refitting."""

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.models.fitting import ConvergenceError, FitResult
from patronage.models.forecasts import DISCOUNT_RATE, MONTHS, Valuation
from patronage.models.purchases import PurchaseModel
from patronage.models.spend import SpendModel
from patronage.operators.outliers import Fences
from patronage.operators.shaping import create_local_dataframe
from patronage.sources.stored import StoredTable

_FIT_RECORD_SCHEMA = """
    as_of date, customers bigint, fence_percentiles map<string, array<double>>, fence_reach double,
    purchase_penalty double, r double, alpha double, a double, b double,
    purchases_converged boolean,
    spend_penalty double, p double, q double, v double, spend_converged boolean"""


@dataclass(frozen=True)
class StoredFit:
    """The purchase and spend models, and the outlier fences used to cap their training data."""

    fences: Fences
    purchases: PurchaseModel
    spend: SpendModel

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "StoredFit":
        """Load the latest ``model_fit`` from a folder. Raise if it is missing or unconverged."""
        (row,) = StoredTable(spark, folder, "model_fit").read().collect()
        if not (row.purchases_converged and row.spend_converged):
            raise ConvergenceError(f"The fit in {folder} found no optimum")
        return cls(
            Fences(row.fence_percentiles, row.fence_reach),
            PurchaseModel(row.r, row.alpha, row.a, row.b),
            SpendModel(row.p, row.q, row.v),
        )

    def valuation(
        self, months: int = MONTHS, discount_rate: float = DISCOUNT_RATE
    ) -> Valuation:
        return Valuation(self.purchases, self.spend, months, discount_rate)


def build_fit_record(
    spark: SparkSession,
    as_of: date,
    fences: Fences,
    purchase_fit: FitResult,
    spend_fit: FitResult,
) -> DataFrame:
    """Build the single-row ``model_fit`` table. A model without an optimum has null parameters."""
    row = {
        "as_of": as_of,
        "customers": purchase_fit.customers,
        "fence_percentiles": dict(fences.percentiles),
        "fence_reach": fences.reach,
        "purchase_penalty": purchase_fit.penalty,
        "purchases_converged": purchase_fit.converged,
        "spend_penalty": spend_fit.penalty,
        "spend_converged": spend_fit.converged,
    }
    return create_local_dataframe(
        spark,
        [row | asdict(purchase_fit.model) | asdict(spend_fit.model)],
        _FIT_RECORD_SCHEMA,
    )
