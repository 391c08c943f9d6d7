"""Augmented Dickey-Fuller unit-root test with a constant, for one series.

Regress dy_t on a constant, y_{t-1} and dy_{t-1..t-p} by least squares (Said
and Dickey, 1984). The lag p is chosen by AIC on the sample common to every
candidate, ties to the smaller lag, then refitted on all usable rows. The
p-value uses MacKinnon's (1994) response-surface approximation for the
constant-only case with one variable.
"""

from __future__ import annotations

import math

import numpy as np

# MacKinnon (1994) constant-only, one-variable p-value approximation:
# statistics above TAU_MAX give 1, below TAU_MIN give 0; at or below TAU_STAR the
# small-p quadratic applies, above it the large-p cubic; p = Phi(polynomial(tau)).
TAU_MAX = 2.74
TAU_MIN = -18.83
TAU_STAR = -1.61
SMALL_P = (2.1659, 1.4412, 0.038269)
LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)


def mackinnon_p(stat: float) -> float:
    if stat > TAU_MAX:
        return 1.0
    if stat < TAU_MIN:
        return 0.0
    coef = SMALL_P if stat <= TAU_STAR else LARGE_P
    value = sum(c * stat ** i for i, c in enumerate(coef))
    return 0.5 * math.erfc(-value / math.sqrt(2.0))


def max_lag(n: int) -> int:
    return max(0, min(int(math.floor(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2))


def _design(y: np.ndarray, p: int, start: int):
    dy = np.diff(y)
    rows = range(start, len(dy))
    x = np.array([[1.0, y[t]] + [dy[t - i] for i in range(1, p + 1)] for t in rows])
    target = np.array([dy[t] for t in rows])
    return x, target


def _ols(x: np.ndarray, target: np.ndarray):
    beta, _, rank, _ = np.linalg.lstsq(x, target, rcond=None)
    resid = target - x @ beta
    return beta, float(resid @ resid), rank


def adf(y: np.ndarray) -> dict | None:
    """Statistic, p-value, chosen lag and observations; None when the test is undefined."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 4 or not np.all(np.isfinite(y)) or np.all(y == y[0]):
        return None
    pmax = max_lag(n)
    best = None
    for p in range(pmax + 1):
        x, target = _design(y, p, pmax)
        if len(target) <= x.shape[1]:
            continue
        _, ssr, _ = _ols(x, target)
        nobs = len(target)
        aic = nobs * math.log(ssr / nobs) + 2 * x.shape[1] if ssr > 0 else -math.inf
        if best is None or aic < best[0]:
            best = (aic, p)
    if best is None:
        return None
    p = best[1]
    x, target = _design(y, p, p)
    beta, ssr, rank = _ols(x, target)
    nobs, k = x.shape
    if rank < k or nobs <= k or ssr <= 0:
        return None
    cov = ssr / (nobs - k) * np.linalg.inv(x.T @ x)
    stat = float(beta[1] / math.sqrt(cov[1, 1]))
    return {"adf_stat": stat, "p_value": mackinnon_p(stat), "lag": p, "n_obs": nobs}


def differencing_order(y: np.ndarray, alpha: float = 0.05, max_order: int = 2) -> int | None:
    """Smallest d in 0..max_order whose d-times-differenced series tests stationary."""
    series = np.asarray(y, dtype=float)
    for d in range(max_order + 1):
        result = adf(series)
        if result is not None and result["p_value"] < alpha:
            return d
        series = np.diff(series)
    return None
