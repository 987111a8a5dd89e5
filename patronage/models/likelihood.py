"""The likelihood specification that each model provides to the fitting job.

Most of a customer's log-likelihood is a SQL expression that Spark sums. Spark has no log-gamma
function, but those terms depend only on the order count, so they are evaluated on the driver once
per distinct count. There are few distinct counts: they are capped integers, and k distinct values
require about k * k / 2 orders.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple, Protocol

import numpy as np

Derivatives = tuple[np.ndarray, np.ndarray, np.ndarray]


class Model(Protocol):
    """A dataclass of fitted parameters."""

    def concern(self) -> str | None:
        """Return a warning message if the parameters make forecasts unreliable, otherwise None."""


class GammaTerm(NamedTuple):
    """``sign * lgamma(offset + sum(factor * parameter))``, with one array entry per order count."""

    sign: int
    factors: Mapping[str, np.ndarray | float]
    offset: np.ndarray | float = 0.0


@dataclass(frozen=True)
class Population:
    """Group statistics: customers per order count, and the mean and maximum of ``size_input``.

    ``key`` is the group value cast to a string by Spark.
    """

    group: Any
    key: str
    order_counts: np.ndarray
    weights: np.ndarray
    mean_size: float
    max_size: float

    @property
    def customers(self) -> int:
        return int(self.weights.sum())

    @property
    def mean_orders(self) -> float:
        return float(np.average(self.order_counts, weights=self.weights))


class SearchSetup(NamedTuple):
    """Initial parameters, their scales in the penalty term, and a constant objective offset."""

    start: Sequence[float]
    units: Sequence[float] | float = 1.0
    offset: float = 0.0


@dataclass(frozen=True)
class Likelihood:
    """A model's per-customer log-likelihood.

    Attributes:
        name: Model name used in log and error messages.
        model: Factory that builds a model from its parameters.
        inputs: Feature columns used by the model.
        size_input: Input column whose scale determines the initial parameters.
        is_valid: SQL predicate that every row must satisfy.
        steps: SQL for helper columns. Each step may use the inputs, parameters and earlier steps.
        value: SQL for the log-likelihood without its log-gamma terms.
        gradient: SQL for the partial derivative of ``value`` with respect to each parameter.
        hessian: SQL for the second derivatives, one per unordered pair. Omitted pairs are zero.
        gamma_terms: Returns the log-gamma terms for an array of order counts.
        setup: Returns a population's ``SearchSetup``, or None if the model is not identifiable.
    """

    name: str
    model: Callable[..., Model]
    inputs: Sequence[str]
    size_input: str
    is_valid: str
    steps: Sequence[Sequence[str]]
    value: str
    gradient: Mapping[str, str]
    hessian: Mapping[tuple[str, str], str]
    gamma_terms: Callable[[np.ndarray], Sequence[GammaTerm]]
    setup: Callable[[Population], SearchSetup | None]

    @property
    def parameters(self) -> list[str]:
        return list(self.gradient)

    def blank_model(self) -> Model:
        """Return a model with null parameters, which produces null forecasts."""
        return self.model(**dict.fromkeys(self.parameters))

    def gamma_part(self, order_counts: np.ndarray, params: np.ndarray) -> Derivatives:
        """Evaluate the log-gamma terms' value, gradient and Hessian per order count."""
        values = gradients = hessians = 0.0
        for sign, factors, offset in self.gamma_terms(order_counts):
            coeffs = np.column_stack(
                [
                    np.full_like(order_counts, factors.get(name, 0))
                    for name in self.parameters
                ]
            )
            value, digamma, trigamma = _log_gamma(coeffs @ params + offset)
            values += sign * value
            gradients += sign * digamma[:, None] * coeffs
            hessians += (
                sign * trigamma[:, None, None] * coeffs[:, :, None] * coeffs[:, None, :]
            )
        return values, gradients, hessians


def _log_gamma(z: np.ndarray) -> Derivatives:
    """Return log-gamma, digamma and trigamma. The last two use asymptotic series at z + 16."""
    shift_terms = 1 / (z[:, None] + np.arange(16))
    w = 1 / (z + 16)
    digamma = (
        -np.log(w)
        - w / 2
        - w**2 / 12
        + w**4 / 120
        - w**6 / 252
        - shift_terms.sum(axis=1)
    )
    trigamma = (
        w + w**2 / 2 + w**3 / 6 - w**5 / 30 + w**7 / 42 + (shift_terms**2).sum(axis=1)
    )
    return np.array([math.lgamma(value) for value in z]), digamma, trigamma
