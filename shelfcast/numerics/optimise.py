"""Vectorised damped Newton optimiser for batches of small, independent problems."""

from collections.abc import Callable
from itertools import combinations

import numpy as np

# Both callables take the indices of the problems to evaluate and one point per problem.
LossFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]
DerivativesFunction = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

MAX_ITERATIONS = 400
RELATIVE_TOLERANCE = 1e-8
PROBE_DISTANCE = 0.01
_INITIAL_DAMPING = 1e-2
_MAX_DAMPING = 1e6
_FINITE_DIFFERENCE_STEP = 1e-4


def _evaluate_loss_batch(
    loss: LossFunction, problem_ids: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Evaluate the loss at several points per problem in a single call."""
    flat_losses = loss(
        np.repeat(problem_ids, points.shape[1]), points.reshape(-1, points.shape[2])
    )
    return flat_losses.reshape(points.shape[:2])


def make_numeric_derivatives(loss: LossFunction) -> DerivativesFunction:
    """Return a function that approximates the gradient and Hessian of ``loss`` by finite differences."""

    def compute_derivatives(
        problem_ids: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_dims = points.shape[1]
        steps = np.eye(n_dims) * _FINITE_DIFFERENCE_STEP
        i, j = np.array(list(combinations(range(n_dims), 2))).T
        offsets = np.vstack([np.zeros(n_dims), steps, -steps, steps[i] + steps[j]])
        losses = _evaluate_loss_batch(loss, problem_ids, points[:, None] + offsets)
        centre, forward, backward, mixed = np.split(
            losses, [1, 1 + n_dims, 1 + 2 * n_dims], axis=1
        )
        hessian = (forward - 2 * centre + backward)[:, :, None] * np.eye(n_dims)
        hessian[:, i, j] = hessian[:, j, i] = (
            mixed - forward[:, i] - forward[:, j] + centre
        )
        return (forward - backward) / (
            2 * _FINITE_DIFFERENCE_STEP
        ), hessian / _FINITE_DIFFERENCE_STEP**2

    return compute_derivatives


def _newton_step(
    gradient: np.ndarray, hessian: np.ndarray, is_free: np.ndarray, damping: np.ndarray
) -> np.ndarray:
    """Compute a damped step in the free coordinates. Absolute eigenvalues ensure descent near saddle points."""
    is_valid = np.isfinite(hessian) & is_free[:, :, None] & is_free[:, None, :]
    eigvals, eigvecs = np.linalg.eigh(np.where(is_valid, hessian, 0.0))
    eigvals = np.abs(eigvals)
    eigvals += damping[:, None] * eigvals.max(axis=1, keepdims=True)
    scaled_gradient = np.einsum("pij,pi->pj", eigvecs, gradient * is_free) / np.where(
        eigvals > 0, eigvals, np.inf
    )
    return -np.einsum("pij,pj->pi", eigvecs, scaled_gradient) * is_free


def minimise(
    loss: LossFunction,
    derivatives: DerivativesFunction,
    start: np.ndarray,
    bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find a local minimum of each problem's non-negative loss, with coordinates in ``[-bounds, bounds]``.

    A problem converges when Newton steps stall and no nearby point along an axis has a lower loss,
    so its result is independent of the rest of the batch. Returns the best points found and a mask
    of the problems that converged within ``MAX_ITERATIONS``.
    """
    points = start.copy()
    best_losses = loss(np.arange(len(points)), points)
    damping = np.full(len(points), _INITIAL_DAMPING)
    probe_offsets = (
        np.vstack([np.eye(len(bounds)), -np.eye(len(bounds))]) * PROBE_DISTANCE
    )
    is_active = np.isfinite(best_losses) & (best_losses > 0)

    def try_step(problem_ids: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Accept each problem's best candidate if it lowers the loss, and return the relative improvement."""
        candidates = np.clip(candidates, -bounds, bounds)
        losses = np.nan_to_num(
            _evaluate_loss_batch(loss, problem_ids, candidates), nan=np.inf
        )
        improvement = 1 - losses.min(axis=1) / best_losses[problem_ids]
        improved = np.flatnonzero(improvement > 0)
        points[problem_ids[improved]] = candidates[
            improved, losses[improved].argmin(axis=1)
        ]
        best_losses[problem_ids[improved]] = losses[improved].min(axis=1)
        return improvement

    for _ in range(MAX_ITERATIONS):
        active = np.flatnonzero(is_active & (best_losses > 0))
        if not len(active):
            break
        current = points[active]
        gradient, hessian = derivatives(active, current)
        is_free = (np.abs(current) < bounds) | (current * gradient > 0)
        improvement = try_step(
            active,
            (current + _newton_step(gradient, hessian, is_free, damping[active]))[
                :, None
            ],
        )
        damping[active] = np.where(
            improvement > 0, damping[active] / 5, np.maximum(damping[active] * 10, 1e-6)
        )

        stalled = active[
            (np.abs(improvement) < RELATIVE_TOLERANCE)
            | (damping[active] > _MAX_DAMPING)
        ]
        if len(stalled):
            is_active[stalled] = (
                try_step(stalled, points[stalled, None] + probe_offsets)
                > 100 * RELATIVE_TOLERANCE
            )
            damping[stalled] = _INITIAL_DAMPING
    return points, ~(is_active & (best_losses > 0))
