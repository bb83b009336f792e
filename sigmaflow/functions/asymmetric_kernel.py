"""Likelihood and fit of a GARCH(1,1) in which falls raise volatility more, or less, than rises.

The model of Glosten, Jagannathan and Runkle (1993), with ``x`` the window's returns times 100
and ``d`` 1 after a fall, else 0::

    h_0 = omega + p * mean(x^2),        p = alpha + gamma / 2 + beta
    h_k = omega + (alpha + gamma * d_(k-1)) * x_(k-1)^2 + beta * h_(k-1)

subject to ``omega > 0``, ``alpha >= 0``, ``alpha + gamma >= 0``, ``beta >= 0`` and ``p <= 1``. It is fitted
in terms of ``(omega, up, down, beta)``, where ``up = alpha`` and ``down = alpha + gamma`` are the weights of
squares after rises and after falls; with ``up = down`` it is the symmetric model.

The fit starts from the symmetric optimum and takes only steps that raise the likelihood, so its
likelihood is never below the symmetric one. Steps are Fisher scoring: the expected Hessian
needs first derivatives only, and is never indefinite. Windows are columns, as in ``garch_kernel``.
"""

from __future__ import annotations

import numpy as np

from sigmaflow.functions.garch_kernel import (COLUMNS, OMEGA_FLOOR, SCAN_MIN_BETA, _carry, _dot, _runs, _scan, _weights)

#: Bounds that can hold a step back, by the parameters' weights: omega, p = 1, up, down, beta.
_NORMALS = np.array([[1.0, 0, 0, 0], [0, 0.5, 0.5, 1], [0, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 1]])


def _recursion(inputs: np.ndarray, beta: np.ndarray, start: np.ndarray) -> np.ndarray:
    """``y_k = inputs_(k-1) + beta * y_(k-1)`` for any beta."""
    y = _scan(inputs, np.maximum(beta, SCAN_MIN_BETA), start)
    small = np.flatnonzero(beta < SCAN_MIN_BETA)
    if small.size:  # every pass leaves less than a thousandth of the error
        part = y[..., small]
        for _ in range(6):
            part[1:] = inputs[..., small] + beta[small] * part[:-1]
        y[..., small] = part
    return y


def _variances(rises: np.ndarray, falls: np.ndarray, m2: np.ndarray, p: np.ndarray) -> np.ndarray:
    """``h_0..h_W`` with parameters ``p``, one row for each of omega, up, down and beta."""
    return _recursion(p[0] + p[1] * rises + p[2] * falls, p[3], p[0] + ((p[1] + p[2]) / 2 + p[3]) * m2)


def loglik(x: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood and next day's variance of each window of scaled returns ``x``."""
    squares = x * x
    h = _variances(np.where(x < 0, 0, squares), np.where(x < 0, squares, 0), squares.mean(axis=0), p)
    return -0.5 * (np.log(h[:-1]) + squares / h[:-1]).sum(axis=0), h[-1]


def forecast_variance(x: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Next day's variance alone, of each window of scaled returns ``x``."""
    omega, up, down, beta = p
    h = omega + ((up + down) / 2 + beta) * (x * x).mean(axis=0)
    for day in np.ascontiguousarray(x):
        h = omega + np.where(day < 0, down, up) * (day * day) + beta * h
    return h


def _column_scores(x: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n, m2, beta, weights = len(x), (x * x).mean(axis=0), p[3], _weights(p[3])
    omega, up, down = p[:3, :, None]
    x = _runs(x)
    squares = x * x
    falls = np.where(x < 0, squares, 0)
    rises = squares - falls
    h = _carry(omega + up * rises + down * falls, beta, p[0] + ((p[1] + p[2]) / 2 + beta) * m2, weights)
    h[:, n:] = 1
    inverse = 1 / h
    d = [_carry(v, beta, start, weights) for v, start in (
        (np.ones_like(h), np.ones_like(m2)), (rises, m2 / 2), (falls, m2 / 2), (h, m2))]
    for part in d:
        part *= inverse
        part[:, n:] = 0
    squares *= inverse
    squares -= 1
    hessian = np.empty((len(m2), 4, 4))
    for i in range(4):
        for j in range(i, 4):
            hessian[:, i, j] = hessian[:, j, i] = 0.5 * _dot(d[i], d[j])
    return np.stack([0.5 * _dot(squares, part) for part in d], axis=1), hessian


def _scores(x: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient ``(m, 4)`` and expected negative Hessian ``(m, 4, 4)`` of the log-likelihood."""
    gradients, hessians = zip(*(_column_scores(x[:, s:s + COLUMNS], p[:, s:s + COLUMNS])
                                for s in range(0, x.shape[1], COLUMNS)))
    return np.concatenate(gradients), np.concatenate(hessians)


def _inside(p: np.ndarray) -> np.ndarray:
    """The parameters brought back within their bounds."""
    p = np.maximum(p, np.array([OMEGA_FLOOR, 0, 0, 0])[:, None])
    total = (p[1] + p[2]) / 2 + p[3]
    p[1:] /= np.maximum(total, 1)
    return p


def _steps(gradient: np.ndarray, hessian: np.ndarray, damping: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Damped scoring steps; a bound that the gradient pushes against is kept, and the step runs along it."""
    hessian = hessian + damping[:, None, None] * np.einsum("mii->mi", hessian)[:, :, None] * np.eye(4) + 1e-12 * np.eye(4)
    at_bound = np.stack([p[0] <= OMEGA_FLOOR * 1.0001, (p[1] + p[2]) / 2 + p[3] >= 1 - 1e-10, *(p[1:] <= 1e-12)])
    pushed = gradient @ _NORMALS.T * np.array([-1, 1, -1, -1, -1]) > 0
    held = (at_bound.T & pushed) @ (1 << np.arange(5))
    steps = np.zeros_like(gradient)
    for bounds in np.unique(held):
        some = held == bounds
        _, sizes, axes = np.linalg.svd(_NORMALS[[k for k in range(5) if bounds >> k & 1]] if bounds else np.zeros((1, 4)))
        free = axes[(sizes > 1e-12).sum():].T
        if free.shape[1]:
            inner = np.einsum("ia,mij,jb->mab", free, hessian[some], free)
            steps[some] = np.linalg.solve(inner, (gradient[some] @ free)[:, :, None])[:, :, 0] @ free.T
    return steps.T


def fit(x: np.ndarray, omega: np.ndarray, alpha: np.ndarray, beta: np.ndarray, max_iter: int = 200,
        tol: float = 1e-9) -> tuple[np.ndarray, np.ndarray]:
    """Parameters ``(omega, up, down, beta)`` and log-likelihood of every window (column) of ``x``.

    ``omega``, ``alpha`` and ``beta`` are the symmetric optimum. Windows whose likelihood is undefined
    there (all returns 0) keep it.
    """
    p = np.stack([omega, alpha, alpha, beta]).astype(np.float64)
    with np.errstate(all="ignore"):
        best, _ = loglik(x, p)
        damping = np.full(x.shape[1], 1e-3)
        moving = np.isfinite(best) & (x != 0).any(axis=0)
        for _ in range(max_iter):
            now = np.flatnonzero(moving)
            if not len(now):
                break
            gradient, hessian = _scores(x[:, now], p[:, now])
            tried = _inside(p[:, now] + _steps(gradient, hessian, damping[now], p[:, now]))
            reached, _ = loglik(x[:, now], tried)
            gained = reached - best[now]
            better = gained >= 0
            p[:, now[better]], best[now[better]] = tried[:, better], reached[better]
            damping[now] = np.where(better, np.maximum(damping[now] * 0.3, 1e-9), damping[now] * 10)
            moving[now] = np.where(better, gained > tol * (1 + np.abs(reached)), damping[now] < 1e9)
    return p, best
