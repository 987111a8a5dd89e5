"""The Gamma-Gamma model of spend per order (Fader and Hardie, 2013).

A customer's order values follow a gamma distribution of shape p, whose rate varies between
customers as Gamma(q, v). The model inputs are ``frequency`` and ``monetary_cltv_avg``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.sql_text import literal
from patronage.models.fitting import FitResult, fit_model
from patronage.models.likelihood import GammaTerm, Likelihood, SearchSetup

SPEND_PENALTY = 0.01


@dataclass(frozen=True)
class SpendModel:
    """Gamma-Gamma parameters; ``v`` is in the currency of the spend columns."""

    p: float
    q: float
    v: float

    def expected_order_value(self) -> Column:
        """Return the customer's mean order value, shrunk toward the population mean.

        Shrinkage is strongest for customers with few orders.
        """
        p, q, v = map(literal, (self.p, self.q, self.v))
        return F.expr(
            f"{p} * ({v} + frequency * monetary_cltv_avg) / ({p} * frequency + {q} - 1)"
        )

    def concern(self) -> str | None:
        if self.q <= 1:
            return "q is at most 1, so the population has no mean order value."
        return None


def fit_spend_model(
    features: DataFrame, penalty: float = SPEND_PENALTY, std_errors: bool = False
) -> FitResult:
    """Fit the model to all rows. Spend is not rescaled, so the penalty depends on the currency."""
    return fit_model(SPEND_LIKELIHOOD, features, penalty, std_errors)


SPEND_LIKELIHOOD = Likelihood(
    name="spend model",
    model=SpendModel,
    inputs=("frequency", "monetary_cltv_avg"),
    size_input="monetary_cltv_avg",
    is_valid="""frequency > 0 AND frequency = rint(frequency) AND monetary_cltv_avg > 0
        AND frequency * monetary_cltv_avg < double('infinity')""",
    steps=(
        ("frequency * monetary_cltv_avg AS spend",),
        (
            "-frequency * log1p(v / spend) AS by_p",
            "-log1p(spend / v) AS by_q",
            "p * frequency + q AS shape",
            "1 / (spend + v) AS per_rate",
        ),
    ),
    value="p * by_p + q * by_q - ln(monetary_cltv_avg)",
    gradient={"p": "by_p", "q": "by_q", "v": "q / v - shape * per_rate"},
    hessian={
        ("p", "v"): "-frequency * per_rate",
        ("q", "v"): "1 / v - per_rate",
        ("v", "v"): "shape * per_rate * per_rate - q / (v * v)",
    },
    gamma_terms=lambda frequency: (
        GammaTerm(+1, {"p": frequency, "q": 1}),
        GammaTerm(-1, {"p": frequency}),
        GammaTerm(-1, {"q": 1}),
    ),
    # Initialize so that the model's mean order value, p * v / (q - 1), matches the observed mean.
    setup=lambda population: SearchSetup(start=(3.0, 2.0, population.mean_size / 3)),
)
