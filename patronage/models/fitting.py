"""Penalised maximum-likelihood estimation using a small number of Spark aggregations.

Customers with identical inputs are first grouped into weighted rows. Inputs are discrete (whole
days, counts and money amounts), so the row count plateaus as the customer base grows. Each Newton
step is then one aggregation over those rows that sums the log-likelihood, gradient and Hessian
for all groups and penalties at once.
"""

import logging
import warnings
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, product
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from patronage.functions.sql_text import constant, literal, quoted
from patronage.models.likelihood import Likelihood, Model, Population
from patronage.models.newton import NewtonSearch
from patronage.sources.scratch import materialize

log = logging.getLogger(__name__)

_GROUPS_PER_SCAN = 128
_EVERYONE = "all customers"


class ModelWarning(UserWarning):
    """A fit did not converge, or its parameters make forecasts unreliable."""


class ConvergenceError(RuntimeError):
    """Raised when forecasts are requested from a fit that did not converge."""


@dataclass(frozen=True)
class FitResult:
    """Fit result for one group and penalty. Parameters are null if the fit did not converge."""

    group: Any
    penalty: float
    customers: int
    model: Model
    objective: float | None = None
    converged: bool = False
    scans: int = 0
    std_errors: Mapping[str, float] | None = None

    def trusted_model(self) -> Model:
        """Return the model, or raise ``ConvergenceError`` if the search ran without converging."""
        if self.scans and not self.converged:
            name = type(self.model).__name__
            raise ConvergenceError(
                f"The {name} had no optimum after {self.scans} scans"
            )
        return self.model


def fit_model(
    likelihood: Likelihood,
    features: DataFrame,
    penalty: float,
    std_errors: bool = False,
) -> FitResult:
    """Minimise ``-mean(log-likelihood) + penalty * sum(parameter ** 2)`` over all rows."""
    return fit_models(likelihood, features, [penalty], std_errors=std_errors)[0]


def fit_models(
    likelihood: Likelihood,
    features: DataFrame,
    penalties: Sequence[float],
    by: str | None = None,
    min_customers: int = 1,
    std_errors: bool = False,
) -> list[FitResult]:
    """Fit one model per penalty and non-null value of ``by`` with at least ``min_customers`` rows.

    Invalid inputs raise ``ValueError``. Every fit is logged, and non-converged or unreliable fits
    emit a ``ModelWarning``.
    """
    group = F.expr(quoted(by) if by else literal(_EVERYONE)).alias("group")
    weighted_df = materialize(
        features.groupBy(group, *likelihood.inputs)
        .agg(F.expr("count(*) AS weight"))
        .filter("group IS NOT NULL")
    )
    fits = []
    for populations in batched(
        _iter_populations(likelihood, weighted_df, min_customers), _GROUPS_PER_SCAN
    ):
        problems = [
            _OptimizationProblem(likelihood, p, penalty)
            for p in populations
            for penalty in penalties
        ]
        _solve(likelihood, weighted_df, problems)
        for problem in problems:
            errors = (
                _compute_std_errors(weighted_df, problem)
                if std_errors and problem.solved
                else None
            )
            fits.append(problem.outcome(errors))
            _report_fit(likelihood, fits[-1])
    if not fits and not by:
        return [
            FitResult(_EVERYONE, penalty, 0, likelihood.blank_model())
            for penalty in penalties
        ]
    return fits


class _OptimizationProblem:
    """The objective for one population and penalty, minimised over the log-parameters."""

    def __init__(self, likelihood: Likelihood, population: Population, penalty: float):
        self.likelihood = likelihood
        self.population = population
        self.penalty = penalty
        self.setup = likelihood.setup(population)
        self.search = NewtonSearch(np.log(self.setup.start)) if self.setup else None

    @property
    def point(self) -> np.ndarray:
        return np.exp(self.search.point)

    @property
    def solved(self) -> bool:
        return bool(self.search and self.search.converged)

    def advance(self, sums: Row) -> None:
        """Compute the penalised objective from Spark's sums and take one Newton step."""
        params = self.point
        value, gradient, hessian = self._mean_likelihood(sums)
        # Apply the chain rule to convert the gradient and Hessian to log-parameter space.
        log_space_gradient = gradient * params
        log_space_hessian = hessian * np.outer(params, params) + np.diag(
            log_space_gradient
        )
        penalty_terms = self.penalty * (params / self.setup.units) ** 2
        self.search.advance(
            penalty_terms.sum() - value + self.setup.offset,
            2 * penalty_terms - log_space_gradient,
            np.diag(4 * penalty_terms) - log_space_hessian,
        )

    def outcome(self, std_errors: Mapping[str, float] | None) -> FitResult:
        common_fields = (self.population.group, self.penalty, self.population.customers)
        scans = self.search.steps if self.search else 0
        if not self.solved:
            return FitResult(*common_fields, self.likelihood.blank_model(), scans=scans)
        model = self.likelihood.model(*self.point.tolist())
        return FitResult(
            *common_fields, model, self.search.value, True, scans, std_errors
        )

    def _mean_likelihood(self, sums: Row) -> list[np.ndarray]:
        """Return the mean log-likelihood, gradient and Hessian, including the log-gamma terms."""
        param_names = self.likelihood.parameters
        population = self.population
        hessian = np.zeros((len(param_names), len(param_names)))
        for pair, total in zip(self.likelihood.hessian, sums.hessian):
            i, j = map(param_names.index, pair)
            hessian[i, j] = hessian[j, i] = total
        gamma_part = self.likelihood.gamma_part(population.order_counts, self.point)
        return [
            (np.array(total, float) + np.tensordot(population.weights, per_count, 1))
            / population.customers
            for total, per_count in zip(
                (sums.value, sums.gradient, hessian), gamma_part
            )
        ]


def _iter_populations(
    likelihood: Likelihood, weighted_df: DataFrame, min_customers: int
) -> Iterator[Population]:
    size_col = likelihood.size_input
    frequency_stats = weighted_df.groupBy("group", "frequency").agg(
        F.expr("sum(weight) AS weight"),
        F.expr(f"sum(weight * {size_col}) AS size_sum"),
        F.expr(f"max({size_col}) AS max_size"),
        F.expr(f"sum(if({likelihood.is_valid}, 0, weight)) AS invalid"),
    )
    group_stats = frequency_stats.groupBy("group").agg(
        F.expr("string(group) AS key"),
        F.expr("sum(weight) AS customers"),
        F.expr("sum(invalid) AS invalid"),
        F.expr("sum(size_sum) / sum(weight) AS mean_size"),
        F.expr("max(max_size) AS max_size"),
        F.expr(
            "collect_list(array(frequency, weight)) FILTER (WHERE invalid = 0) AS counts"
        ),
    )
    for row in group_stats.filter(f"customers >= {min_customers}").toLocalIterator():
        if row.invalid:
            rule = " ".join(likelihood.is_valid.split())
            raise ValueError(
                f"{row.invalid} rows break the {likelihood.name}'s rule: {rule}"
            )
        order_counts, weights = np.array(sorted(row.counts), float).T
        yield Population(
            row.group, row.key, order_counts, weights, row.mean_size, row.max_size
        )


def _solve(
    likelihood: Likelihood,
    weighted_df: DataFrame,
    problems: Sequence[_OptimizationProblem],
) -> None:
    """Iterate until every search finishes. Each scan returns one row per unfinished problem."""
    agg_exprs = [
        F.expr(f"sum(weight * ({likelihood.value})) AS value"),
        _weighted_sums(likelihood.gradient.values()).alias("gradient"),
        _weighted_sums(likelihood.hessian.values()).alias("hessian"),
    ]
    while pending := [p for p in problems if p.search and not p.search.finished]:
        for sums in (
            _join_current_parameters(weighted_df, pending)
            .groupBy("problem")
            .agg(*agg_exprs)
            .collect()
        ):
            pending[sums.problem].advance(sums)


def _join_current_parameters(
    weighted_df: DataFrame, problems: Sequence[_OptimizationProblem]
) -> DataFrame:
    """Explode each row once per problem in its group, adding parameter and helper columns."""
    likelihood = problems[0].likelihood
    params_by_group: dict[str, list[dict[str, float]]] = {}
    for index, problem in enumerate(problems):
        params = dict(zip(likelihood.parameters, problem.point.tolist()), problem=index)
        params_by_group.setdefault(problem.population.key, []).append(params)
    fields = ", ".join(f"{name}: double" for name in likelihood.parameters)
    params_map = constant(
        params_by_group, f"map<string, array<struct<problem: int, {fields}>>>"
    )
    df = weighted_df.select(
        "*", F.inline(F.try_element_at(params_map, F.expr("string(group)")))
    )
    for step in likelihood.steps:
        df = df.selectExpr("*", *step)
    return df


def _compute_std_errors(
    weighted_df: DataFrame, problem: _OptimizationProblem
) -> dict[str, float]:
    """Compute sandwich standard errors, which approximate a customer-level bootstrap in one scan.

    The inverse Hessian alone is not enough, because the penalty and capping bias the model.
    """
    inv_hessian = np.linalg.pinv(problem.search.hessian) * np.outer(
        problem.point, problem.point
    )
    covariance = inv_hessian @ _gradient_covariance(weighted_df, problem) @ inv_hessian
    variances = np.maximum(np.diag(covariance), 0) / problem.population.customers
    return dict(zip(problem.likelihood.parameters, np.sqrt(variances).tolist()))


def _gradient_covariance(
    weighted_df: DataFrame, problem: _OptimizationProblem
) -> np.ndarray:
    """Compute the covariance of the per-customer gradients.

    Each gradient is a customer-specific SQL term plus a log-gamma term shared per order count.
    """
    likelihood = problem.likelihood
    population = problem.population
    terms = likelihood.gradient.values()
    product_terms = [f"({a}) * ({b})" for a, b in product(terms, repeat=2)]
    by_frequency = _join_current_parameters(weighted_df, [problem]).groupBy("frequency")
    frequency_sums = by_frequency.agg(
        _weighted_sums(terms), _weighted_sums(product_terms)
    )
    _, sql_grad, sql_products = map(np.array, zip(*sorted(frequency_sums.collect())))
    _, gamma_grad, _ = likelihood.gamma_part(population.order_counts, problem.point)
    total_grad = sql_grad + population.weights[:, None] * gamma_grad
    products = (
        sql_products.sum(axis=0).reshape(len(terms), -1)
        + sql_grad.T @ gamma_grad
        + gamma_grad.T @ total_grad
    )
    mean = total_grad.sum(axis=0) / population.customers
    return products / population.customers - np.outer(mean, mean)


def _weighted_sums(terms: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(f'sum(weight * ({term}))' for term in terms)})")


def _report_fit(likelihood: Likelihood, fit: FitResult) -> None:
    prefix = f"The {likelihood.name} for {fit.group!r} (penalty {fit.penalty})"
    log.info(
        "%s: %s, converged=%s after %d scans",
        prefix,
        fit.model,
        fit.converged,
        fit.scans,
    )
    if not fit.converged:
        warnings.warn(f"{prefix} did not converge.", ModelWarning, stacklevel=3)
    elif message := fit.model.concern():
        warnings.warn(f"{prefix}: {message}", ModelWarning, stacklevel=3)
