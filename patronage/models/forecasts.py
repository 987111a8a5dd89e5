"""Expected orders, lifetime value and value tiers from the purchase and spend models.

The expensive part of a forecast is a long series expansion that depends only on a customer's
order count and age in days. It is computed once per distinct pair (a profile) and joined back,
so its cost is independent of the number of customers.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.sql_text import constant, quoted
from patronage.models.purchases import PurchaseModel, with_orders_if_alive
from patronage.models.spend import SpendModel
from patronage.operators.lookups import join_lookup
from patronage.operators.quantiles import build_quantile_label_column

# Order forecasts use four-week months; lifetime value uses the average calendar month.
HORIZON_WEEKS = {
    "exp_sales_1_week": 1,
    "exp_sales_1_month": 4,
    "exp_sales_3_month": 12,
    "exp_sales_6_month": 24,
}
WEEKS_PER_MONTH = 4.345

# Default lifetime value horizon and monthly discount rate.
MONTHS = 6
DISCOUNT_RATE = 0.01

# Lifetime value quartile labels, lowest first.
TIERS = ("D", "C", "B", "A")

PROFILE_COLUMNS = ("frequency", "t_weekly")


@dataclass(frozen=True)
class Forecast:
    """A weighted sum of cumulative expected orders at several horizons, given in weeks."""

    model: PurchaseModel
    weights: Mapping[float, float]

    @classmethod
    def orders(cls, model: PurchaseModel, weeks: float) -> "Forecast":
        return cls(model, {weeks: 1.0})


@dataclass(frozen=True)
class Valuation:
    """The purchase and spend models, with the lifetime value horizon and monthly discount rate.

    ``month_length`` uses the same time unit as the features, e.g. 30 if they are in days.
    """

    purchases: PurchaseModel
    spend: SpendModel
    months: int = MONTHS
    discount_rate: float = DISCOUNT_RATE
    month_length: float = WEEKS_PER_MONTH

    def __post_init__(self):
        if self.months < 1 or not self.discount_rate > -1:
            raise ValueError(
                "A valuation needs at least one month and a discount above -1"
            )

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> "Valuation":
        """Deserialise a valuation stored as JSON. This is the inverse of ``dataclasses.asdict``."""
        purchases = PurchaseModel(**values["purchases"])
        spend = SpendModel(**values["spend"])
        return cls(**{**values, "purchases": purchases, "spend": spend})

    def with_orders(self, features: DataFrame, horizons: Sequence[str]) -> DataFrame:
        """Add the expected orders for each of the named ``HORIZON_WEEKS``."""
        return with_forecasts(features, self._order_forecasts(horizons))

    def with_order_value(self, features: DataFrame) -> DataFrame:
        """Add ``exp_average_value``, the expected value of a customer's future orders."""
        return features.withColumn(
            "exp_average_value", self.spend.expected_order_value()
        )

    def with_value(
        self, features: DataFrame, horizons: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``exp_average_value``, the discounted ``clv`` and any order forecasts."""
        forecasts = {
            **self._order_forecasts(horizons),
            "_orders": self.discounted_orders(),
        }
        value_df = self.with_order_value(with_forecasts(features, forecasts))
        return value_df.selectExpr(
            "* EXCEPT (_orders)", "_orders * exp_average_value AS clv"
        )

    def with_value_at_risk(self, features: DataFrame) -> DataFrame:
        """Add ``p_alive``, ``value_if_active`` and ``value_at_risk``, the expected churn loss."""
        forecast_df = _with_forecasts_if_alive(
            features, {"_orders": self.discounted_orders()}
        )
        value_df = forecast_df.select(
            *map(quoted, features.columns),
            self.purchases.probability_alive().alias("p_alive"),
            (F.col("_orders") * self.spend.expected_order_value()).alias(
                "value_if_active"
            ),
        )
        return value_df.selectExpr(
            "*", "(1 - p_alive) * value_if_active AS value_at_risk"
        )

    def discounted_orders(self) -> Forecast:
        """Build a forecast of total monthly orders, discounted by ``(1 + discount_rate) ** month``.

        Summation by parts expresses this as a weighted sum of cumulative orders.
        """
        factors = [
            (1 + self.discount_rate) ** -month for month in range(1, self.months + 1)
        ]
        deltas = enumerate(
            (current - next_ for current, next_ in pairwise([*factors, 0.0])), start=1
        )
        return Forecast(
            self.purchases,
            {month * self.month_length: delta for month, delta in deltas},
        )

    def _order_forecasts(self, horizons: Sequence[str]) -> dict[str, Forecast]:
        return {
            name: Forecast.orders(self.purchases, HORIZON_WEEKS[name])
            for name in horizons
        }


def with_tiers(
    clv_df: DataFrame, labels: Sequence[str] = TIERS, rank_error: float = 0.0
) -> DataFrame:
    """Add ``tier``, the quantile bin of ``clv``."""
    return clv_df.withColumn(
        "tier", build_quantile_label_column(clv_df, "clv", labels, rank_error)
    )


def with_forecasts(features: DataFrame, forecasts: Mapping[str, Forecast]) -> DataFrame:
    """Add one column per forecast. Null features give null forecasts."""
    joined = _with_forecasts_if_alive(features, forecasts)
    forecast_cols = [
        (F.col(name) * forecast.model.probability_alive()).alias(name)
        for name, forecast in forecasts.items()
    ]
    return joined.select(*map(quoted, features.columns), *forecast_cols)


def forecasts_if_alive(
    profiles: DataFrame, forecasts: Mapping[str, Forecast]
) -> DataFrame:
    """Add one column per forecast, conditional on the customer being active.

    ``profiles`` must be unique on ``PROFILE_COLUMNS``.
    """
    model_horizons = dict.fromkeys(
        (f.model, weeks) for f in forecasts.values() for weeks in f.weights
    )
    horizons = [
        {
            **asdict(model),
            "weeks": weeks,
            "weights": [
                f.weights.get(weeks, 0) * (f.model == model) for f in forecasts.values()
            ],
        }
        for model, weeks in model_horizons
    ]
    fields = "r: double, alpha: double, a: double, b: double, weeks: double, weights: array<double>"
    exploded = repartition_profiles(profiles).select(
        "*", F.inline(constant(horizons, f"array<struct<{fields}>>"))
    )
    agg_exprs = [
        F.expr(f"sum(weights[{index}] * orders_if_alive) AS {quoted(name)}")
        for index, name in enumerate(forecasts)
    ]
    return with_orders_if_alive(exploded).groupBy(*profiles.columns).agg(*agg_exprs)


def repartition_profiles(profiles: DataFrame) -> DataFrame:
    """Repartition across all cores, as Spark would coalesce this small but CPU-heavy dataset."""
    return profiles.repartition(
        profiles.sparkSession.sparkContext.defaultParallelism, "t_weekly"
    )


def _with_forecasts_if_alive(
    features: DataFrame, forecasts: Mapping[str, Forecast]
) -> DataFrame:
    profiles = features.select(*PROFILE_COLUMNS).distinct()
    return join_lookup(
        features, forecasts_if_alive(profiles, forecasts), PROFILE_COLUMNS, "left"
    )
