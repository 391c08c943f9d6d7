"""Seasonal ARIMA(1,1,1)(1,1,1,12) for one monthly series, fitted by conditional sum of squares.

Model: (1 - phi B)(1 - Phi B^12)(1 - B)(1 - B^12) y_t = (1 + theta B)(1 + Theta B^12) e_t,
no constant, stationarity and invertibility not enforced. Pre-sample values
are zero (Box and Jenkins, 1970); the coefficients are found with damped
Gauss-Newton (Levenberg-Marquardt) steps from zero. Spark runs this helper
once per series inside a grouped pandas function; a series is a few dozen
months, so plain numpy is enough.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

SEASON = 12
# Differencing (1 - B)(1 - B^12) uses up this many points.
LOST_TO_DIFFERENCING = SEASON + 1
# Weight of the pull of all four coefficients towards 0, in months' worth of the differenced
# series' variance. The same for every series: a short one, which says little about its seasonal
# terms, stays close to 0, and a long one follows its data.
PULL_TO_ZERO = 4.0


def difference(y: np.ndarray) -> np.ndarray:
    """Regular and seasonal difference: w_t = (1 - B)(1 - B^12) y_t."""
    d1 = y[1:] - y[:-1]
    return d1[SEASON:] - d1[:-SEASON]


def residuals(w: np.ndarray, params: np.ndarray) -> np.ndarray:
    """One-step innovations of the differenced series, with zero pre-sample values."""
    phi, theta, sphi, stheta = (float(p) for p in params)
    both_ar, both_ma = phi * sphi, theta * stheta
    wl = np.asarray(w, dtype=float).tolist()
    n = len(wl)
    e = [0.0] * n
    for t in range(n):
        v = wl[t]
        if t >= 1:
            v -= phi * wl[t - 1] + theta * e[t - 1]
            if t >= SEASON:
                v -= sphi * wl[t - SEASON] + stheta * e[t - SEASON]
                if t > SEASON:
                    v -= both_ma * e[t - SEASON - 1] - both_ar * wl[t - SEASON - 1]
        e[t] = v
    return np.array(e)


def fit(y: np.ndarray, max_iter: int = 100) -> np.ndarray:
    """Coefficients (phi, theta, Phi, Theta) minimizing the conditional sum of squares plus the pull to 0."""
    w = difference(np.asarray(y, dtype=float))
    if len(w) == 0:
        raise ValueError("series too short to difference")
    pull = math.sqrt(PULL_TO_ZERO * float(w @ w) / len(w))

    def errors(coefficients: np.ndarray) -> np.ndarray:
        return np.concatenate([residuals(w, coefficients), pull * coefficients])

    params = np.zeros(4)
    e = errors(params)
    sse = float(e @ e)
    if not math.isfinite(sse):
        raise ValueError("non-finite values in series")
    lam = 1e-3
    for _ in range(max_iter):
        jac = np.empty((len(e), len(params)))
        for i in range(len(params)):
            step = 1e-6 * max(1.0, abs(params[i]))
            shifted = params.copy()
            shifted[i] += step
            jac[:, i] = (errors(shifted) - e) / step
        grad = jac.T @ e
        normal = jac.T @ jac
        if not np.all(np.isfinite(normal)) or float(np.abs(grad).max(initial=0.0)) == 0.0:
            break
        improved = False
        while lam < 1e10:
            damped = normal + lam * np.diag(np.maximum(np.diag(normal), 1e-12))
            try:
                delta = np.linalg.solve(damped, -grad)
            except np.linalg.LinAlgError:
                lam *= 10
                continue
            trial = params + delta
            e_trial = errors(trial)
            sse_trial = float(e_trial @ e_trial)
            if math.isfinite(sse_trial) and sse_trial < sse:
                gain = (sse - sse_trial) / max(sse, 1e-300)
                params, e, sse = trial, e_trial, sse_trial
                lam = max(lam / 10, 1e-12)
                improved = True
                break
            lam *= 10
        if not improved or gain < 1e-10:
            break
    return params


def _psi_weights(params: np.ndarray, n: int) -> np.ndarray:
    """MA(infinity) weights of the undifferenced model, psi_0 .. psi_{n-1}."""
    phi, theta, sphi, stheta = (float(p) for p in params)
    ar = np.zeros(SEASON + 2)
    ar[0], ar[1], ar[SEASON], ar[SEASON + 1] = 1.0, -phi, -sphi, phi * sphi
    diff = np.zeros(SEASON + 2)
    diff[0], diff[1], diff[SEASON], diff[SEASON + 1] = 1.0, -1.0, -1.0, 1.0
    a = np.polynomial.polynomial.polymul(ar, diff)
    m = np.zeros(SEASON + 2)
    m[0], m[1], m[SEASON], m[SEASON + 1] = 1.0, theta, stheta, theta * stheta
    psi = np.zeros(n)
    for j in range(n):
        value = m[j] if j < len(m) else 0.0
        for i in range(1, min(j, len(a) - 1) + 1):
            value -= a[i] * psi[j - i]
        psi[j] = value if j > 0 else 1.0
    return psi


def forecast(y: np.ndarray, params: np.ndarray, horizon: int, alpha: float = 0.2):
    """Mean forecast and central (1 - alpha) interval for steps 1..horizon."""
    y = np.asarray(y, dtype=float)
    w = difference(y)
    e = residuals(w, params)
    sigma2 = float(e @ e) / len(w) if len(w) else 0.0
    phi, theta, sphi, stheta = (float(p) for p in params)
    wf = list(w)
    ef = list(e)

    def at(seq, i):
        return seq[i] if i >= 0 else 0.0

    for _ in range(horizon):
        t = len(wf)
        value = (phi * at(wf, t - 1) + sphi * at(wf, t - SEASON) - phi * sphi * at(wf, t - SEASON - 1)
                 + theta * at(ef, t - 1) + stheta * at(ef, t - SEASON)
                 + theta * stheta * at(ef, t - SEASON - 1))
        wf.append(value)
        ef.append(0.0)
    yf = list(y)
    for _ in range(horizon):
        t = len(yf)
        yf.append(wf[t - LOST_TO_DIFFERENCING] + yf[t - 1] + yf[t - SEASON] - yf[t - SEASON - 1])
    mean = np.array(yf[len(y):])
    psi = _psi_weights(params, horizon)
    z = NormalDist().inv_cdf(1.0 - alpha / 2.0)
    half = z * np.sqrt(sigma2 * np.cumsum(psi * psi))
    return mean, mean - half, mean + half


def one_step_predictions(y: np.ndarray, params: np.ndarray) -> np.ndarray:
    """In-sample one-step-ahead predictions y_t - e_t for t >= 13, coefficients held fixed."""
    y = np.asarray(y, dtype=float)
    e = residuals(difference(y), params)
    return y[LOST_TO_DIFFERENCING:] - e
