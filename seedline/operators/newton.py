"""Newton's method for logistic regression on a batch of rows.

The loss, gradient and Hessian are sums over rows, so each task computes partial sums and Spark
aggregates them. The first element of a weight vector is the intercept.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

MAX_ITERATIONS = 1000
# The solver converges when a step's predicted decrease is below this fraction of the objective.
TOLERANCE = 1e-10
# Samples per chunk, small enough for the intermediate arrays to fit in the CPU cache.
_CHUNK = 1024
# Above this margin, double precision rounds the probability to 1 and the loss to the margin.
_SATURATION_MARGIN = 40.0


class SolverState(NamedTuple):
    """Solver state: the ``weights`` to evaluate next, and the best weights and objective so far.

    ``from_guess`` indicates a warm start rather than zero initialization.
    """

    weights: list[float]
    best: list[float]
    objective: float = float("inf")
    done: bool = False
    from_guess: bool = False


def build_design_matrix(
    batch: pa.RecordBatch | pa.Table, features: tuple[str, ...]
) -> np.ndarray:
    """Build a matrix with one column per sample: 1 for the intercept, then the features.

    Columns for wins are negated, so a positive margin always indicates a misclassification.
    """
    values = np.array(
        [np.ones(batch.num_rows), *(batch[name].to_numpy() for name in features)]
    )
    return values * (1 - 2 * batch["label"].to_numpy())


def compute_loss_sums(
    matrix: np.ndarray, weights: np.ndarray, sample_weights: np.ndarray | int = 1
):
    """Return the summed log loss, gradient and Hessian, concatenated, for each row of ``weights``.

    Only the Hessian's upper triangle is stored. ``sample_weights`` gives the number of times
    each sample counts, indexed by model and sample.
    """
    row_idx, col_idx = np.triu_indices(len(matrix))
    sample_weights = np.broadcast_to(sample_weights, (len(weights), matrix.shape[1]))
    sums = np.zeros((len(weights), 1 + len(matrix) + len(row_idx)))
    for start in range(0, matrix.shape[1], _CHUNK):
        x = matrix[:, start : start + _CHUNK]
        mask = sample_weights[:, start : start + _CHUNK]
        margin = weights @ x
        odds = np.exp(np.minimum(margin, _SATURATION_MARGIN))
        loss = np.maximum(np.log1p(odds), margin) * mask
        residual = odds / (1 + odds) * mask
        curvature = residual / (1 + odds)
        # Pairwise feature products are only worth computing when several models reuse them.
        if len(weights) > 1:
            hessian = curvature @ (x[row_idx] * x[col_idx]).T
        else:
            hessian = ((x * curvature) @ x.T)[None, row_idx, col_idx]
        sums += np.column_stack([loss.sum(axis=1), residual @ x.T, hessian])
    return sums


def step(
    search: SolverState,
    loss_sums: np.ndarray,
    c: float,
    active_mask: list[bool] | None = None,
) -> SolverState:
    """Take one Newton step on ``summed loss + |weights|^2 / 2c``, with an unpenalized intercept.

    ``loss_sums`` must be evaluated at ``search.weights``. If that point is worse than the best so
    far, the previous step overshot and is halved. A warm start that overshoots restarts from zero
    instead, because it misclassifies outliers so badly that they contribute no curvature. Weights
    excluded by ``active_mask`` are held fixed.
    """
    weights = np.array(search.weights)
    size = len(search.weights)
    ridge = np.r_[0.0, np.full(size - 1, 1 / c)]
    objective = float(loss_sums[0] + ridge @ weights**2 / 2)
    if not objective <= search.objective * (1 + TOLERANCE):
        if search.from_guess:
            return SolverState([0.0] * size, [0.0] * size)
        return search._replace(weights=((weights + search.best) / 2).tolist())

    active_idx = np.arange(size) if active_mask is None else np.flatnonzero(active_mask)
    gradient = (loss_sums[1 : size + 1] + ridge * weights)[active_idx]
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = loss_sums[size + 1 :]
    hessian = (upper + np.triu(upper, 1).T + np.diag(ridge))[
        np.ix_(active_idx, active_idx)
    ]
    # Feature scales differ by orders of magnitude, so precondition the system before solving it.
    scale = 1 / np.sqrt(np.diag(hessian) + np.finfo(float).eps)
    delta = (
        scale * np.linalg.lstsq(hessian * np.outer(scale, scale), gradient * scale)[0]
    )
    weights[active_idx] -= delta
    converged = bool(gradient @ delta <= TOLERANCE * max(objective, 1.0))
    return SolverState(
        weights.tolist(), search.weights, objective, converged, search.from_guess
    )


def solve(matrix: np.ndarray, c: float) -> SolverState:
    """Fit a model on a single in-memory design matrix."""
    initial_weights = [0.0] * len(matrix)
    state = SolverState(initial_weights, initial_weights)
    for _ in range(MAX_ITERATIONS):
        state = step(state, compute_loss_sums(matrix, np.array([state.weights]))[0], c)
        if state.done:
            break
    return state


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
