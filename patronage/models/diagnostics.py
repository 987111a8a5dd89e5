"""Model diagnostics: in-sample calibration, assumption checks and holdout validation."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.sql_text import literal
from patronage.models.fitting import fit_models
from patronage.models.forecasts import (
    PROFILE_COLUMNS,
    Forecast,
    Valuation,
    forecasts_if_alive,
    with_forecasts,
)
from patronage.models.purchases import PURCHASE_LIKELIHOOD, PurchaseModel
from patronage.operators.lookups import Lookup
from patronage.operators.ranking import with_running_total
from patronage.operators.shaping import build_summary_rows
from patronage.schema import CUSTOMER_ID
from patronage.session import run_concurrently
from patronage.sources.scratch import materialize

_MAX_FREQUENCY_BAND = 10


def frequency_calibration(
    features: DataFrame, model: PurchaseModel, max_orders: int = 6
) -> DataFrame:
    """Compare observed customer counts with the model's exact expected counts, per order count.

    A customer has k orders if they either stay active and order exactly k times, or churn
    after the k-th order when they would otherwise have ordered at least k times.
    """
    r, alpha, a, b = map(literal, (model.r, model.alpha, model.a, model.b))
    profile_counts = features.groupBy("frequency", "t_weekly").agg(
        F.expr("count(*) AS customers")
    )
    probabilities = profile_counts.selectExpr(
        "*",
        f"t_weekly / ({alpha} + t_weekly) AS elapsed",
        f"pow({alpha} / ({alpha} + t_weekly), {r}) AS exactly_0",
        *(
            f"exactly_{k} * elapsed * ({r} + {k}) / {k + 1} AS exactly_{k + 1}"
            for k in range(max_orders)
        ),
    )

    def survival_sql(order_count: int) -> str:
        return " * ".join(
            ["1", *(f"({b} + {i}) / ({a} + {b} + {i})" for i in range(order_count))]
        )

    def build_row(k: int) -> dict[str, str]:
        p_at_least_k = " - ".join(["1", *(f"exactly_{j}" for j in range(k))])
        p_churn = f"{survival_sql(k - 1)} - {survival_sql(k)}"
        probability = (
            f"{survival_sql(k)} * exactly_{k} + ({p_churn}) * ({p_at_least_k})"
        )
        return {
            "order_count": str(k),
            "observed_customers": f"coalesce(sum(customers) FILTER (WHERE frequency = {k}), 0)",
            "expected_customers": f"coalesce(sum(customers * ({probability})), 0)",
        }

    return build_summary_rows(
        probabilities, [build_row(k) for k in range(max_orders + 1)]
    )


def frequency_spend_correlation(features: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlations of order count and order value.

    Both should be near 0.
    """
    pair_counts = materialize(
        features.selectExpr("frequency AS x", "monetary_cltv_avg AS y")
        .groupBy("x", "y")
        .agg(F.expr("count(*) AS n"))
    )
    (count, x_mean, y_mean), x_ranks, y_ranks = run_concurrently(
        features.sparkSession,
        pair_counts.selectExpr(
            "sum(n)", "sum(n * x) / sum(n)", "sum(n * y) / sum(n)"
        ).first,
        lambda: Lookup(_compute_average_ranks(pair_counts, "x")),
        lambda: _compute_average_ranks(pair_counts, "y"),
    )

    def correlation_sql(dx: str, dy: str) -> str:
        ratio = f"sum(n * {dx} * {dy}) / sqrt(sum(n * {dx} * {dx})) / sqrt(sum(n * {dy} * {dy}))"
        return f"if(min(x) < max(x) AND min(y) < max(y), greatest(-1, least(1, {ratio})), NULL)"

    mean_rank = f"({literal(count)} + 1) / 2"
    pearson = correlation_sql(f"(x - {literal(x_mean)})", f"(y - {literal(y_mean)})")
    spearman = correlation_sql(f"(x_rank - {mean_rank})", f"(y_rank - {mean_rank})")
    # Each order value has at most one row per order count, so the join on y is not skewed.
    ranked = x_ranks.attach_to(pair_counts, ["x"]).join(y_ranks, "y")
    return ranked.selectExpr(
        "coalesce(sum(n), 0) AS customers",
        f"{pearson} AS pearson",
        f"{spearman} AS spearman",
    )


def backtest(
    features: DataFrame, valuation: Valuation, purchases: DataFrame, weeks: int
) -> DataFrame:
    """Compare forecasts with actual ``purchases`` over the next ``weeks``, by frequency band."""
    forecasts = {"orders": Forecast.orders(valuation.purchases, weeks)}
    comparison = _with_actual_purchases(with_forecasts(features, forecasts), purchases)
    band = F.expr(f"int(least(frequency, {_MAX_FREQUENCY_BAND})) AS frequency_band")
    return (
        valuation.with_order_value(comparison)
        .groupBy(band)
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("sum(orders) AS predicted_orders"),
            F.expr("sum(sale_count) AS actual_orders"),
            F.expr("sum(orders * exp_average_value) AS predicted_revenue"),
            F.expr("sum(revenue) AS actual_revenue"),
            F.expr("avg(abs(orders - sale_count)) AS orders_mae"),
        )
    )


def weekly_tracking(
    features: DataFrame, model: PurchaseModel, weekly_purchases: DataFrame, weeks: int
) -> DataFrame:
    """Return cumulative predicted and actual orders per holdout week for uncapped customers."""
    uncapped = features.filter("NOT was_capped")
    week_columns = {week: f"by_week_{week}" for week in range(1, weeks + 1)}
    active_counts = uncapped.groupBy(*PROFILE_COLUMNS).agg(
        F.sum(model.probability_alive()).alias("active")
    )
    forecasts = {
        name: Forecast.orders(model, week) for week, name in week_columns.items()
    }
    predicted = build_summary_rows(
        forecasts_if_alive(active_counts, forecasts),
        [
            {
                "week": str(week),
                "predicted_orders": f"coalesce(sum(active * {name}), 0)",
            }
            for week, name in week_columns.items()
        ],
    )
    actual = (
        weekly_purchases.join(
            uncapped.selectExpr(f"customer_id AS {CUSTOMER_ID}"), CUSTOMER_ID, "semi"
        )
        .groupBy("week")
        .agg(F.expr("sum(sale_count) AS orders"))
    )
    # The unpartitioned window is safe because there is only one row per week.
    return predicted.join(actual, "week", "left").selectExpr(
        "week",
        "predicted_orders",
        "sum(coalesce(orders, 0)) OVER (ORDER BY week) AS actual_orders",
    )


def penalty_search(
    features: DataFrame, penalties: Sequence[float], purchases: DataFrame, weeks: int
) -> DataFrame:
    """Fit the purchase model for each penalty and flag the one with the lowest holdout RMSE.

    All candidates are fitted in the same scans. Those that do not converge get null parameters.
    """
    models = [
        fit.model if fit.converged else PURCHASE_LIKELIHOOD.blank_model()
        for fit in fit_models(PURCHASE_LIKELIHOOD, features, penalties)
    ]
    forecasts = {
        f"orders_{i}": Forecast.orders(model, weeks) for i, model in enumerate(models)
    }
    rows = [
        {
            "candidate": str(number),
            "penalty": literal(penalty),
            **{
                name: f"double({literal(value)})"
                for name, value in asdict(model).items()
            },
            "holdout_rmse": f"sqrt(avg(pow({orders_col} - sale_count, 2)))",
        }
        for number, (penalty, model, orders_col) in enumerate(
            zip(penalties, models, forecasts), 1
        )
    ]
    metrics = build_summary_rows(
        _with_actual_purchases(with_forecasts(features, forecasts), purchases), rows
    )
    return metrics.selectExpr(
        "*",
        "row_number() OVER (ORDER BY holdout_rmse NULLS LAST, penalty) = 1 AS is_best",
    )


def _compute_average_ranks(counts: DataFrame, column: str) -> DataFrame:
    """Return the rank of each distinct value of ``column``, averaged over ties."""
    tie_counts = counts.groupBy(column).agg(F.expr("sum(n) AS ties"))
    cumulative = with_running_total(tie_counts, [column], "ties", "last_rank")
    return cumulative.selectExpr(column, f"last_rank - (ties - 1) / 2 AS {column}_rank")


def _with_actual_purchases(predictions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Join actual purchases, excluding capped customers, whose forecasts are deliberately low."""
    actuals = purchases.withColumnRenamed(CUSTOMER_ID, "customer_id")
    joined = predictions.filter("NOT was_capped").join(actuals, "customer_id", "left")
    return joined.fillna(0, ["sale_count", "revenue"])
