"""Prediction intervals for customer lifetime value (CLV), computed without simulation.

Under the purchase model the number of future orders has an exact distribution. Under the spend
model the sum of k orders follows a scaled F distribution. Their mixture, in units of the
customer's typical order value, depends only on order count and age. Its tail probabilities are
therefore precomputed once per such pair, and quantiles are interpolated from that lookup table.

There are two approximations: Paulson's cube-root form of the F distribution, and discounting every
order by the customer's mean discount factor. With typical parameters they cost less than one
percentage point of coverage. Order counts over eight standard deviations above the mean, or with
a probability below 1e-7, are dropped, which is why quantile levels are limited to 99.9%.
"""

from collections.abc import Mapping
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.sql_text import literal, quoted
from patronage.models.forecasts import PROFILE_COLUMNS, Valuation, repartition_profiles
from patronage.operators.lookups import Lookup
from patronage.session import run_concurrently

# The low and high levels bound an 80% prediction interval.
QUANTILE_LEVELS = {"clv_low": 0.1, "clv_median": 0.5, "clv_high": 0.9}

_GRID_STEPS = 64
_NEGLIGIBLE_PROBABILITY = 1e-7
_MAX_QUANTILE_LEVEL = 0.999


def with_clv_quantiles(
    features: DataFrame,
    valuation: Valuation,
    levels: Mapping[str, float] = QUANTILE_LEVELS,
) -> DataFrame:
    """Add the expected ``clv``, its quantiles, and the probability of no orders, ``p_no_order``."""
    if not all(0 < level <= _MAX_QUANTILE_LEVEL for level in levels.values()):
        raise ValueError(
            f"Levels must lie above 0 and at most at {_MAX_QUANTILE_LEVEL}"
        )
    max_level = max(levels.values())
    profiles = repartition_profiles(features.select(*PROFILE_COLUMNS).distinct())
    clv_df, tail_lookup = run_concurrently(
        features.sparkSession,
        lambda: valuation.with_value(features),
        lambda: Lookup(
            _compute_spend_tail_probabilities(
                _compute_order_count_pmf(profiles, valuation), valuation, max_level
            )
        ),
    )
    customers = (
        tail_lookup.attach_to(clv_df, PROFILE_COLUMNS, "left")
        .withColumn("_alive", valuation.purchases.probability_alive())
        .selectExpr(
            "*",
            "1 - _alive * _any_order AS p_no_order",
            "try_divide(clv, _alive * _mean_spend) * _reach AS _grid_top",
            *(
                f"{_tail_probability_sql(level)} AS _beyond_{name}"
                for name, level in levels.items()
            ),
        )
        .selectExpr("*", *map(_count_points_below_sql, levels))
    )
    return customers.selectExpr(
        *map(quoted, clv_df.columns),
        "p_no_order",
        *map(_interpolate_quantile_sql, levels),
    )


def _tail_probability_sql(level: float) -> str:
    """Return SQL for the tail probability at ``level``.

    It is conditioned on the customer being active, to match the lookup table.
    """
    return f"float({literal(1 - level)} / greatest(_alive, {literal(1 - level)}))"


def _count_points_below_sql(name: str) -> str:
    """Return SQL that counts the grid points below the quantile ``name`` by binary search."""
    step_sizes = ", ".join(
        str(2**power) for power in reversed(range(_GRID_STEPS.bit_length()))
    )
    search_step = (
        f"(i, jump) -> if(get(_tail, i + jump - 1) > _beyond_{name}, i + jump, i)"
    )
    return f"aggregate(array({step_sizes}), 0, {search_step}) AS {name}"


def _interpolate_quantile_sql(name: str) -> str:
    """Return SQL that interpolates the quantile ``name`` between adjacent grid points.

    The column ``name`` must already hold the number of grid points below the quantile.
    """
    prev_tail = f"get(_tail, {name} - 1)"
    next_tail = f"coalesce(get(_tail, {name}), 0)"
    grid_position = (
        f"{name} - 1 + ({prev_tail} - _beyond_{name}) / ({prev_tail} - {next_tail})"
    )
    value = f"_grid_top * pow(({grid_position}) / {_GRID_STEPS}, 3)"
    return (
        f"CASE WHEN {name} > 0 THEN {value} WHEN clv IS NOT NULL THEN 0 END AS {name}"
    )


def _compute_order_count_pmf(profiles: DataFrame, valuation: Valuation) -> DataFrame:
    """Compute the probability (``chance``) that an active customer places exactly ``k`` orders.

    Rows start at ``k = 1``. Higher counts with negligible probability are dropped.
    """
    model = valuation.purchases
    r, alpha, a, b = map(literal, (model.r, model.alpha, model.a, model.b))
    horizon_weeks = literal(valuation.months * valuation.month_length)
    running_window = f"OVER (PARTITION BY {', '.join(PROFILE_COLUMNS)} ORDER BY k ROWS UNBOUNDED PRECEDING)"
    return (
        profiles.selectExpr(
            "*",
            f"{r} + frequency AS shape",
            f"{horizon_weeks} / ({alpha} + t_weekly) AS pace",
        )
        .selectExpr(
            "*", "int(shape * pace + 8 * sqrt(shape * pace * (1 + pace))) + 4 AS most"
        )
        .selectExpr("*", "explode(sequence(1, most)) AS k")
        .selectExpr("*", f"1 - {a} / ({a} + {b} + frequency + k - 1) AS stays")
        .selectExpr(
            "*",
            f"exp(sum(ln(stays)) {running_window}) / stays AS still_there",
            f"""exp(sum(ln((shape + k - 1) / k * pace / (1 + pace))) {running_window} - shape * log1p(pace))
                AS wants_exactly""",
        )
        .selectExpr(
            "*",
            f"""1 - pow(1 + pace, -shape) - sum(wants_exactly) {running_window} + wants_exactly
                AS wants_at_least""",
        )
        .selectExpr(
            *PROFILE_COLUMNS,
            "most",
            "k",
            "still_there * (stays * wants_exactly + (1 - stays) * wants_at_least) AS chance",
        )
        .filter(f"k = 1 OR chance > {literal(_NEGLIGIBLE_PROBABILITY)}")
    )


def _order_value_quantile_sql(
    numerator_variance: float, denominator_variance: str, level: float
) -> str:
    """Return SQL for the ``level`` quantile of one order, in units of the typical order value.

    Inverts Paulson's approximation by solving a quadratic. The mean of several orders has lower
    variance, so a grid that extends to this value covers every quantile.
    """
    z = max(NormalDist().inv_cdf(level), 0)
    denominator_mean = f"(1 - {denominator_variance})"
    scaled_variance = f"({literal(z * z)} * {denominator_variance})"
    leading_coef = f"({denominator_mean} * {denominator_mean} - {scaled_variance})"
    cross_term = f"({denominator_mean} * {literal(1 - numerator_variance)})"
    constant_term = literal((1 - numerator_variance) ** 2 - z * z * numerator_variance)
    root = f"({cross_term} + sqrt({cross_term} * {cross_term} - {leading_coef} * {constant_term})) / {leading_coef}"
    error_message = literal(
        f"The spend model is too uncertain for a quantile at {level}"
    )
    return f"if({leading_coef} <= 0, raise_error({error_message}), pow({root}, 3))"


def _compute_spend_tail_probabilities(
    order_count_pmf: DataFrame, valuation: Valuation, max_level: float
) -> DataFrame:
    """Compute the tail probabilities of total spend for each profile.

    ``_tail[i]`` is the probability of spending more than ``_reach * (i / _GRID_STEPS) ** 3`` times
    the typical order value.
    """
    p = literal(valuation.spend.p)
    q = literal(valuation.spend.q)
    posterior_shape = f"({p} * frequency + {q})"
    numerator_variance = 1 / (9 * (valuation.spend.p or 1))
    max_order_value = _order_value_quantile_sql(
        numerator_variance, f"1 / (9 * {posterior_shape})", max_level
    )
    grid = (
        order_count_pmf.selectExpr(
            "*", f"greatest(4D, {max_order_value}) * most AS _reach"
        )
        .selectExpr("*", f"explode(sequence(0, {_GRID_STEPS})) AS i")
        .selectExpr(
            "*",
            f"cbrt(_reach / k) * i / {_GRID_STEPS} AS root",
            f"1 / (9 * k * {p}) AS order_noise",
            f"1 / (9 * {posterior_shape}) AS level_noise",
        )
        .selectExpr(
            "*",
            """((1 - level_noise) * root - (1 - order_noise))
               / sqrt(level_noise * root * root + order_noise) AS z""",
        )
    )
    # Page's logistic approximation of the normal tail, with a maximum error of 0.00015.
    tail_probability = "if(i = 0, 1, 1 / (1 + exp(z * (1.5976D + 0.070566D * z * z))))"
    grid_points = grid.groupBy(*PROFILE_COLUMNS, "_reach", "i").agg(
        F.expr(f"sum(chance * {tail_probability}) AS tail"),
        F.expr("sum(chance * k) AS orders"),
    )
    return grid_points.groupBy(*PROFILE_COLUMNS, "_reach").agg(
        F.expr("sort_array(collect_list(float(tail)), false) AS _tail"),
        F.expr("max(tail) AS _any_order"),
        F.expr(
            f"max(orders) * {posterior_shape} / ({posterior_shape} - 1) AS _mean_spend"
        ),
    )
