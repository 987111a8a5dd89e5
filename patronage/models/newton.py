"""Damped Newton's method for objectives where each evaluation is a Spark job."""

import numpy as np

_MAX_STEPS = 60
_LONGEST_MOVE = 1.5
# Newton's method converges quadratically, so a final step this small leaves an error near 1e-6.
_LAST_MOVE = 1e-3
_NEGLIGIBLE_GAIN = 1e-11
_LEAST_CURVATURE = 1e-12


class NewtonSearch:
    """Ask-and-tell minimiser: evaluate the objective at ``point``, then call ``advance``.

    The caller evaluates the objective, so multiple searches can share one scan of the data. A
    search that is ``finished`` but not ``converged`` has no valid result.
    """

    def __init__(self, start: np.ndarray):
        self.point = start
        self.value = float("inf")
        self.hessian = np.eye(len(start))
        self.converged = False
        self.steps = 0
        self._best = start

    @property
    def finished(self) -> bool:
        return self.converged or self.steps >= _MAX_STEPS

    def advance(self, value: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        self.steps += 1
        if np.isfinite([value, *gradient, *hessian.flat]).all() and value <= self.value:
            self._best, self.value, self.hessian = self.point, float(value), hessian
            self._move_downhill(gradient)
        else:
            self.point = self._best + (self.point - self._best) / 4

    def _move_downhill(self, gradient: np.ndarray) -> None:
        # Use absolute eigenvalues to get a descent direction where the objective is not convex.
        eigvals, eigvecs = np.linalg.eigh(self.hessian)
        step = -eigvecs @ (
            eigvecs.T @ gradient / np.maximum(np.abs(eigvals), _LEAST_CURVATURE)
        )
        step_size = np.abs(step).max()
        predicted_decrease = -gradient @ step / 2
        self.point = self._best + step / max(1.0, step_size / _LONGEST_MOVE)
        if step_size < _LAST_MOVE or predicted_decrease < _NEGLIGIBLE_GAIN:
            self.converged = True
            self.value -= float(predicted_decrease)
