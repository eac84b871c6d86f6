"""Fitting additive Holt-Winters by least squares, for one short monthly series.

The model, in error-correction form with a 12-month additive season:

    e[t] = y[t] - (l + b + s[t-12])        (0 in a gap month)
    l   <- l + b + alpha * e
    b   <- b + alpha * beta * e
    s[t] = s[t-12] + gamma * e
    forecast k: l + k * b + latest season of that calendar month

For fixed weights every one-step error is an affine function of the 14
starting values (level, trend, 12 seasons), so the best start is a linear
least-squares problem.  The weights (0 <= beta <= alpha <= 1, 0 <= gamma <=
1 - alpha) are first ranked on a grid with the gaps filled in: then the errors
are the same matrix for all series of a length, so each grid point is one matrix
product for many series.  From the lowest hollows of the grid, a few damped
Gauss-Newton steps on the exact errors lead to the minimum.  Each series is standardised
first, which keeps the fit well-conditioned and makes a constant shift of the
input shift the forecast.

This runs inside Spark tasks, some thousand small series per call.
"""

from __future__ import annotations

import numpy as np

PERIOD = 12
FITS = 200  # candidates worked out at once: bounds the memory of a call
RANKED = 64  # series ranked on the grid at once, for the same reason
STARTS = 4  # grid points from which each series is fitted
STEPS = 6


def _feasible(pts: np.ndarray) -> np.ndarray:
    """Whether the last axis (alpha, beta, gamma) holds allowed weights."""
    alpha, beta, gamma = np.moveaxis(pts, -1, 0)
    return (pts >= 0).all(axis=-1) & (alpha <= 1) & (beta <= alpha + 1e-12) & (gamma <= 1 - alpha + 1e-12)


def _grid(step: float) -> np.ndarray:
    """All allowed weights on a grid."""
    axis = np.round(np.arange(0.0, 1.0 + step / 2, step), 10)
    pts = np.stack(np.meshgrid(axis, axis, axis, indexing="ij"), axis=-1).reshape(-1, 3)
    return pts[_feasible(pts)]


def _propagate(z: np.ndarray, present: np.ndarray, params: np.ndarray):
    """Affine error rows and final state for a batch of series with a weight triple each.

    ``z`` and ``present`` are (B, n).  Returns D (B, n, 14), d (B, n) with errors
    e = d - D @ x0 (zero rows for gap months), and the final state as P (B, 14, 14),
    q (B, 14) with x_n = P @ x0 + q.
    """
    count, n = z.shape
    size = 2 + PERIOD
    state = np.zeros((size, size + 1, count))  # a row for each part of the state: its factors of x0, then q; series lie side by side
    state[range(size), range(size)] = 1.0
    errors = np.empty((n, size + 1, count))
    here = present.T.astype(float)
    alpha, gamma = here * params[:, 0], here * params[:, 2]
    ab = alpha * params[:, 1]
    for t in range(n):
        j = 2 + t % PERIOD
        state[0] += state[1]
        error = np.add(state[0], state[j], out=errors[t])
        error[size] -= z[:, t]
        state[0] -= alpha[t] * error
        state[1] -= ab[t] * error
        state[j] -= gamma[t] * error
        error *= here[t]
    errors, state = np.ascontiguousarray(errors.transpose(2, 0, 1)), state.transpose(2, 0, 1)
    return errors[:, :, :size], -errors[:, :, size], state[:, :, :size], state[:, :, size]


def _residuals(z: np.ndarray, present: np.ndarray, params: np.ndarray) -> np.ndarray:
    """One-step errors from the best starting values, for each series with its weight triple.

    Normal equations with a tiny ridge, which picks the near-minimum-norm start
    along the one direction (level against season) the data cannot tell apart.
    """
    out = np.empty(z.shape)
    for a in range(0, len(z), FITS):
        at = slice(a, a + FITS)
        d_mat, d_vec, _, _ = _propagate(z[at], present[at], params[at])
        d_t = d_mat.transpose(0, 2, 1)
        gram = d_t @ d_mat
        ridge = 1e-10 * np.trace(gram, axis1=1, axis2=2)[:, None, None] + 1e-300
        x0 = np.linalg.solve(gram + ridge * np.eye(gram.shape[1])[None], d_t @ d_vec[:, :, None])
        out[at] = d_vec - (d_mat @ x0)[:, :, 0]
    return out


def _profile_sse(z: np.ndarray, present: np.ndarray, params: np.ndarray) -> np.ndarray:
    """Least SSE over the starting values, for each series with its weight triple."""
    r = _residuals(z, present, params)
    return np.einsum("gm,gm->g", r, r)


def _filled(z: np.ndarray, present: np.ndarray) -> np.ndarray:
    """``z`` with gap months from a trend and a season fitted to the others, plus what their neighbours are off by."""
    out, t = z.copy(), np.arange(z.shape[1])
    shape = np.c_[t + 1.0, t[:, None] % PERIOD == np.arange(PERIOD)]
    known = present[:, :, None] * shape
    gram = known.transpose(0, 2, 1) @ known + 1e-6 * np.eye(shape.shape[1])
    usual = np.linalg.solve(gram, known.transpose(0, 2, 1) @ z[:, :, None])[:, :, 0] @ shape.T
    for i in np.flatnonzero(~present.all(axis=1)):
        gap, has = ~present[i], present[i]
        out[i, gap] = usual[i, gap] + np.interp(t[gap], t[has], z[i, has] - usual[i, has])
    return out


def _ranked(z: np.ndarray, present: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """The ``STARTS`` points of ``grid`` to fit each series from, by the SSE once its gaps are filled: (series, starts).

    Points below all their neighbours come first, as each may lead to a minimum of its own.

    Errors ``e`` and values ``y`` are tied by ``y = K e + G x0``, where ``K`` holds what
    an error adds to later months and ``G`` what the starting values do.
    """
    t = np.arange(z.shape[1])
    lag = t[:, None] - t
    alpha, beta, gamma = grid.T[:, :, None, None]
    to_errors = np.linalg.inv(np.where(lag > 0, alpha * (1 + beta * lag) + gamma * (lag % PERIOD == 0), lag == 0))
    start = to_errors @ np.c_[t + 1.0, t[:, None] % PERIOD == np.arange(PERIOD)]  # a level is equal seasons
    lengths, out = len(t) - np.argmax(present[:, ::-1], axis=1), np.empty((len(z), STARTS), dtype=int)
    apart = np.abs(grid[:, None] - grid).max(axis=2)
    near = np.argsort(apart, axis=1, kind="stable")[:, :27]
    near = np.where(np.take_along_axis(apart, near, axis=1) < 0.11, near, np.arange(len(grid))[:, None])
    for n in np.unique(lengths):  # both matrices of a shorter series are the first rows and columns
        basis, own = np.linalg.qr(start[:, :n])[0], np.flatnonzero(lengths == n)
        for a in range(0, len(own), RANKED):
            at = own[a:a + RANKED]
            errors = to_errors[:, :n, :n] @ _filled(z[at, :n], present[at, :n]).T
            errors -= basis @ (basis.transpose(0, 2, 1) @ errors)
            sse = np.einsum("gnb,gnb->gb", errors, errors)
            hollow = sse <= sse[near].min(axis=1)
            out[at] = np.lexsort((sse, ~hollow), axis=0)[:STARTS].T
    return out


def _weights(u: np.ndarray) -> np.ndarray:
    """Weights from alpha, beta as a share of alpha and gamma as a share of 1 - alpha, each free between 0 and 1."""
    return np.stack([u[:, 0], u[:, 0] * u[:, 1], (1 - u[:, 0]) * u[:, 2]], axis=1)


def _step(slope: np.ndarray, bend: np.ndarray, u: np.ndarray) -> np.ndarray:
    """The step from ``u`` to the least value of a quadratic within 0 and 1, one coordinate after another."""
    step = np.zeros_like(u)
    for i in [0, 1, 2] * 15:
        down = (slope[:, i] + np.einsum("bj,bj->b", bend[:, i], step)) / bend[:, i, i]
        step[:, i] = np.clip(step[:, i] - down, -u[:, i], 1 - u[:, i])
    return step


def _refined(z: np.ndarray, present: np.ndarray, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and SSE after ``STEPS`` damped Gauss-Newton steps from ``params``; a step that doesn't help is not taken."""
    alpha, beta, gamma = np.clip(params[:, 0], 0.03, 0.97), params[:, 1], params[:, 2]  # at 0 and 1 a share has no effect, so no slope
    u = np.clip(np.stack([alpha, beta / alpha, gamma / (1 - alpha)], axis=1), 0, 1)
    r, damping, on = _residuals(z, present, _weights(u)), np.full(len(z), 0.01), np.arange(len(z))
    sse = np.einsum("gm,gm->g", r, r)
    for _ in range(STEPS):
        change = np.empty((len(on), z.shape[1], 3))
        for i in range(3):
            by, near = np.where(u[on, i] > 0.5, -0.01, 0.01), u[on]
            near[:, i] += by
            change[:, :, i] = (_residuals(z[on], present[on], _weights(near)) - r[on]) / by[:, None]
        bend = change.transpose(0, 2, 1) @ change
        own = np.einsum("bii->bi", bend)
        bend = bend + (damping[on, None] * (own + 1e-3 * own.max(axis=1, keepdims=True)) + 1e-12)[:, :, None] * np.eye(3)
        step = _step(np.einsum("bmi,bm->bi", change, r[on]), bend, u[on])
        moves = np.abs(step).max(axis=1) > 1e-4
        on = on[moves]  # the others have arrived
        tried = np.clip(u[on] + step[moves], 0, 1)
        r_tried = _residuals(z[on], present[on], _weights(tried))
        sse_tried = np.einsum("gm,gm->g", r_tried, r_tried)
        better = sse_tried < sse[on]
        u[on[better]], r[on[better]], sse[on[better]] = tried[better], r_tried[better], sse_tried[better]
        damping[on] *= np.where(better, 0.2, 10.0)
    return _weights(u), sse


def fit_weights(z: np.ndarray, present: np.ndarray) -> np.ndarray:
    """Weights minimising each series' profile SSE."""
    grid = _grid(0.1)
    moving = np.broadcast_to([[0.7, 0.7, 0.0], [1.0, 1.0, 0.0]], (len(z), 2, 3))  # a quickly changing trend, which filled gaps may hide
    starts = np.concatenate([grid[_ranked(z, present, grid)], moving], axis=1)
    each = starts.shape[1]
    params, sse = _refined(np.repeat(z, each, axis=0), np.repeat(present, each, axis=0), starts.reshape(-1, 3))
    return params.reshape(-1, each, 3)[np.arange(len(z)), np.argmin(sse.reshape(-1, each), axis=1)]


def forecasts(series: list[np.ndarray], h: int, min_present: int = 2 * PERIOD) -> list[np.ndarray | None]:
    """Point forecasts for ``h`` months after each monthly series (NaN marks a gap month).

    None for a series with fewer than ``min_present`` months present.
    """
    out: list[np.ndarray | None] = [None] * len(series)
    chosen = [i for i, y in enumerate(series) if h > 0 and (~np.isnan(y)).sum() >= min_present]
    if not chosen:
        return out
    y = np.full((len(chosen), max(len(series[i]) for i in chosen)), np.nan)  # months after a series' end count as gaps
    for row, i in enumerate(chosen):
        y[row, :len(series[i])] = series[i]
    present = ~np.isnan(y)
    mu, sd = np.nanmean(y, axis=1), np.nanstd(y, axis=1)
    sd[sd == 0] = 1.0
    z = np.where(present, (y - mu[:, None]) / sd[:, None], 0.0)
    params, k = fit_weights(z, present), np.arange(1, h + 1)
    for a in range(0, len(chosen), FITS):
        d_mat, d_vec, p, q = _propagate(z[a:a + FITS], present[a:a + FITS], params[a:a + FITS])
        for row, i in enumerate(chosen[a:a + FITS]):
            x0, *_ = np.linalg.lstsq(d_mat[row], d_vec[row], rcond=1e-11)
            state, n = p[row] @ x0 + q[row], len(series[i])
            ahead = k - (z.shape[1] - n)  # the level has gone on to the end of the longest series
            out[i] = mu[a + row] + sd[a + row] * (state[0] + ahead * state[1] + state[2 + (n + k - 1) % PERIOD])
    return out


def forecast(y: np.ndarray, h: int, min_present: int = 2 * PERIOD) -> np.ndarray | None:
    """``forecasts`` for a single series."""
    return forecasts([y], h, min_present)[0]


def fitted_sse(y: np.ndarray, fc_params: np.ndarray) -> float:
    """Least SSE (in the series' own units) reachable with the given weights."""
    present = ~np.isnan(y)
    z = np.where(present, y, 0.0)
    return float(_profile_sse(z[None], present[None], np.asarray(fc_params, dtype=float)[None])[0])
