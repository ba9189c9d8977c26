"""Fit bounded sampling rates whose expected token totals are closest to per-domain targets.

A document with ``n`` tokens, posterior ``p`` and rate ``r`` adds ``r * n * p[k]`` tokens to domain
``k``. Projected gradient steps minimize the squared errors of these totals, each divided by its
target so that small domains also count. A step updates every rate by ``p`` times one short vector,
so the steps accumulate in a coefficient vector (``RateFit.pull``), and a rate is ``1 + p @ coefs``
clipped to its bounds. Per-document rates are never stored or collected.

Each step preconditions the gradient with a Hessian rebuilt from the unclipped rows, and its line
search evaluates many step sizes in one pass over the documents. Weak regularization towards a rate
of 1 selects the most uniform of equally good fits. The penalty starts higher and is reduced as the
fit converges.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Applies a function to each batch's token counts and posteriors, and sums the results.
type Summation = Callable[
    [Callable[[np.ndarray, np.ndarray], np.ndarray], tuple], np.ndarray
]

# Smaller targets, including 0, are weighted as if they were this fraction of all tokens.
_MIN_SCALE = 1e-3

# Regularization schedule: the residual allowed per unit coefficient, as a fraction of the target.
_TIES = (1e-2, 1e-4, 1e-6)

_EARLY_TOLERANCE_FACTOR = 100
_STEP_LENGTHS = 2 ** np.arange(2, -14, -0.5)
_MAX_PASSES = 1000


class RateFit(NamedTuple):
    pull: np.ndarray
    totals: np.ndarray
    passes: int


def fit_rate_coefficients(
    sum_over_docs: Summation,
    base_totals: np.ndarray,
    targets: np.ndarray,
    max_rate: float,
    tolerance: float,
) -> RateFit:
    """Return the least-squares fit, whether or not the targets are feasible.

    Args:
        base_totals: Each domain's token total at a rate of 1.
        tolerance: The fit converges when no domain's gradient exceeds this fraction of its target.

    Raises:
        ArithmeticError: The fit does not converge, e.g. when rounding errors exceed the tolerance.
    """
    num_domains = len(targets)
    scales = np.maximum(targets, _MIN_SCALE * base_totals.sum())
    penalties = [strength * scales for strength in _TIES]
    abs_tolerance = tolerance * scales
    coefs = np.zeros(num_domains)
    direction = np.zeros(num_domains)
    step_sizes = np.zeros(1)
    initial_slope = 0.0
    for passes in range(1, _MAX_PASSES):
        trial_coefs = coefs + np.outer(step_sizes, direction)
        sums = sum_over_docs(
            _make_trial_evaluator(trial_coefs, max_rate),
            (len(trial_coefs), num_domains + 1, num_domains),
        )
        slopes = (targets - sums[:, 0] - penalties[0] * trial_coefs) @ direction

        # The slope never increases with step size. Refine the line search where it drops sharply.
        best = np.abs(slopes).argmin()
        num_overshoots = np.count_nonzero(slopes < 0)
        if num_overshoots and abs(slopes[best]) > initial_slope / 2:
            bracket = np.append(step_sizes, 0)[num_overshoots - 1 : num_overshoots + 1]
            step_sizes = np.linspace(*bracket, len(_STEP_LENGTHS))
            continue
        coefs = trial_coefs[best]
        totals = sums[best, 0]
        hessian = sums[best, 1:]
        while True:
            gradient = targets - totals - penalties[0] * coefs
            is_final_stage = len(penalties) == 1
            if (
                np.abs(gradient)
                > abs_tolerance * (1 if is_final_stage else _EARLY_TOLERANCE_FACTOR)
            ).any():
                break
            if is_final_stage:
                return RateFit(coefs, totals, passes)
            del penalties[0]
        direction = np.linalg.solve(hessian + np.diag(penalties[0]), gradient)
        step_sizes = _STEP_LENGTHS
        initial_slope = gradient @ direction
    raise ArithmeticError(f"The totals {totals} do not settle to within {tolerance}")


def _make_trial_evaluator(
    trial_coefs: np.ndarray, max_rate: float
) -> Callable[..., np.ndarray]:
    def evaluate(tokens: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
        """Return each trial's domain totals and its Hessian over the unclipped rows."""
        domain_tokens = (posteriors * tokens[:, None]).T
        raw_rates = 1 + trial_coefs @ posteriors.T
        rates = raw_rates.clip(0, max_rate)
        hessians = [
            (domain_tokens * is_unclipped) @ posteriors
            for is_unclipped in rates == raw_rates
        ]
        return np.concatenate([(rates @ domain_tokens.T)[:, None], hessians], axis=1)

    return evaluate
