"""The BG/NBD model of repeat buying and dropout (Fader, Hardie and Lee, 2005).

While active, a customer orders at a rate drawn from Gamma(r, alpha). After each order they churn
permanently with a probability drawn from Beta(a, b). The inputs are ``frequency``, the weeks
from first to last order (``recency_cltv_weekly``) and the customer's age in weeks (``t_weekly``).
"""

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.sql_text import literal
from patronage.models.fitting import FitResult, fit_model
from patronage.models.likelihood import GammaTerm, Likelihood, Population, SearchSetup

PURCHASE_PENALTY = 0.001

_MIN_DROPOUT_THRESHOLD = 1e-3


@dataclass(frozen=True)
class PurchaseModel:
    """BG/NBD parameters; ``alpha`` is in weeks."""

    r: float
    alpha: float
    a: float
    b: float

    def probability_alive(self) -> Column:
        """Return the probability that a customer is still active.

        This is 1 when ``frequency`` is 0, because churn can only follow an order.
        """
        r, alpha, a, b = map(literal, (self.r, self.alpha, self.a, self.b))
        inactivity_term = f"pow(({alpha} + t_weekly) / ({alpha} + recency_cltv_weekly), {r} + frequency)"
        return F.expr(
            f"if(frequency = 0, 1D, 1 / (1 + {a} / ({b} + frequency - 1) * {inactivity_term}))"
        )

    def concern(self) -> str | None:
        if self.a < _MIN_DROPOUT_THRESHOLD:
            return "a tends to 0, so the model sees no customer ever leaving."
        return None


def fit_purchase_model(
    features: DataFrame, penalty: float = PURCHASE_PENALTY, std_errors: bool = False
) -> FitResult:
    """Fit the model to all rows. The penalty applies to ``alpha`` divided by the maximum age."""
    return fit_model(PURCHASE_LIKELIHOOD, features, penalty, std_errors)


def with_orders_if_alive(df: DataFrame) -> DataFrame:
    """Add ``orders_if_alive``, an active customer's expected orders over the next ``weeks``.

    ``df`` must have ``frequency``, ``t_weekly``, ``weeks`` and the four parameters as columns.

    The published formula overflows for new, high-frequency customers and divides by ``a - 1``,
    which is often close to zero after fitting. Applying Euler's transformation to its
    hypergeometric series avoids the overflow. Every term except the leading 1 then has the factor
    ``a - 1``, which cancels the division. Terms decay like powers of ``z``, and the series is
    truncated once it reaches double precision.
    """
    with_helpers = df.selectExpr(
        "*",
        "weeks / (alpha + t_weekly + weeks) AS _z",
        "log1p(weeks / (alpha + t_weekly)) AS _growth",
        "a + b + frequency - 1 AS _c",
        "a + b - r - 1 AS _d",
        "a - 1 AS _e",
    )
    num_terms = "int(coalesce((38 + 3 * a) / -ln(_z), 0) + greatest(-_d, 0)) + 1"
    series = f"""_d * _z / _c * aggregate(sequence({num_terms}, 1, -1), 1D,
                     (tail, j) -> 1 + tail * _z * (_d + j) * (_e + j) / ((_c + j) * (j + 1D)))"""
    leading_term = "if(_e = 0, _growth, -expm1(-_e * _growth) / _e)"
    return with_helpers.selectExpr(
        *df.columns,
        f"_c * ({leading_term} - exp(-_e * _growth) * {series}) AS orders_if_alive",
    )


def _build_search_setup(population: Population) -> SearchSetup | None:
    """Build a setup that scales time by the maximum age, shifting the objective by a constant."""
    max_age = population.max_size
    if not max_age or not population.mean_orders:
        return None
    # Initialise the purchase rate assuming customers stay active for half of their age.
    weeks_per_order = population.mean_size / 2 / population.mean_orders
    return SearchSetup(
        start=(2.0, 2.0 * weeks_per_order, 1.0, 4.0),
        units=(1.0, max_age, 1.0, 1.0),
        offset=-population.mean_orders * math.log(max_age),
    )


# A customer is either still active or churned after their last order. ``odds`` is the log-odds of
# churn, ``odds_<parameter>`` is its partial derivative, and ``gone`` is the churn probability.
_CUSTOMER_HESSIAN_TERMS = {
    ("r", "alpha"): "1 / alpha - per_age + gone * (per_age - per_recency)",
    (
        "alpha",
        "alpha",
    ): """-r / (alpha * alpha)
        + shape * ((1 - gone) * per_age * per_age + gone * per_recency * per_recency)""",
    ("a", "a"): "-gone * odds_a * odds_a",
    ("b", "b"): "gone * odds_b * odds_b",
}

PURCHASE_LIKELIHOOD = Likelihood(
    name="purchase model",
    model=PurchaseModel,
    inputs=("frequency", "recency_cltv_weekly", "t_weekly"),
    size_input="t_weekly",
    is_valid="""frequency >= 0 AND frequency = rint(frequency) AND recency_cltv_weekly >= 0
        AND recency_cltv_weekly <= t_weekly AND frequency + t_weekly < double('infinity')""",
    steps=(
        (
            "r + frequency AS shape",
            "ln(alpha + t_weekly) AS log_age",
            "1 / (alpha + t_weekly) AS per_age",
            "1 / (alpha + recency_cltv_weekly) AS per_recency",
            "ln((alpha + t_weekly) / (alpha + recency_cltv_weekly)) AS odds_r",
            "1 / a AS odds_a",
            "-1 / (b + greatest(frequency - 1, 0)) AS odds_b",
        ),
        (
            "shape * (per_age - per_recency) AS odds_alpha",
            "if(frequency = 0, double('-infinity'), ln(-a * odds_b) + shape * odds_r) AS odds",
        ),
        ("1 / (1 + exp(-odds)) AS gone",),
    ),
    value="r * ln(alpha) - shape * log_age + greatest(odds, 0) + log1p(exp(-abs(odds)))",
    gradient={
        "r": "ln(alpha) - log_age + gone * odds_r",
        "alpha": "r / alpha - shape * per_age + gone * odds_alpha",
        "a": "gone * odds_a",
        "b": "gone * odds_b",
    },
    hessian={
        (
            i,
            j,
        ): f"gone * (1 - gone) * odds_{i} * odds_{j} + ({_CUSTOMER_HESSIAN_TERMS.get((i, j), 0)})"
        for i, j in combinations_with_replacement(("r", "alpha", "a", "b"), 2)
    },
    gamma_terms=lambda order_counts: (
        GammaTerm(+1, {"r": 1}, order_counts),
        GammaTerm(-1, {"r": 1}),
        GammaTerm(+1, {"b": 1}, order_counts),
        GammaTerm(-1, {"b": 1}),
        GammaTerm(-1, {"a": 1, "b": 1}, order_counts),
        GammaTerm(+1, {"a": 1, "b": 1}),
    ),
    setup=_build_search_setup,
)
