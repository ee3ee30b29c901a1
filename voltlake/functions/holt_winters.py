"""Additive Holt-Winters smoothing fitted to one daily series (numpy kernel).

Runs inside a grouped pandas task, one series per task.  The model, in error
correction form with damping phi (phi = 1 for an undamped trend):

    e_t   = y_t - (l + phi b + s_{t-m})
    l    <- l + phi b + alpha e_t
    b    <- phi b + alpha beta e_t
    s_t  <- s_{t-m} + gamma e_t
    yhat_{T+h} = l + (phi + ... + phi^h) b + s_{T+h-m}

For fixed smoothing parameters the one-step errors are affine in the initial
state (level, trend, m seasonal terms), so the best initial state is a linear
least-squares solve.  The smoothing parameters come from a coarse-to-fine grid
search that evaluates every candidate of a round in one vectorised pass.
"""

from __future__ import annotations

import itertools

import numpy as np


def _errors(y: np.ndarray, params: np.ndarray, init: np.ndarray, period: int) -> np.ndarray:
    """One-step errors for P parameter sets and S initial states: shape (P, S, n)."""
    alpha, beta, gamma, phi = (params[:, i][:, None] for i in range(4))
    p, s = params.shape[0], init.shape[0]
    level = np.broadcast_to(init[:, 0], (p, s)).copy()
    trend = np.broadcast_to(init[:, 1], (p, s)).copy()
    season = np.broadcast_to(init[:, 2:].T[:, None, :], (period, p, s)).copy()
    out = np.empty((p, s, len(y)))
    for t, yt in enumerate(y):
        j = t % period
        damped = phi * trend
        e = yt - (level + damped + season[j])
        out[:, :, t] = e
        level = level + damped + alpha * e
        trend = damped + alpha * beta * e
        season[j] = season[j] + gamma * e
    return out


def _best_init(y: np.ndarray, params: np.ndarray, period: int):
    """Least-squares initial state and SSE for each parameter set."""
    k = 2 + period
    basis = np.vstack([np.zeros(k), np.eye(k)])
    errs = _errors(y, params, basis, period)          # (P, k+1, n)
    c = errs[:, 0, :]                                 # errors with a zero initial state
    g = c[:, None, :] - errs[:, 1:, :]                # e = c - G theta
    gtg = np.einsum("pkn,pln->pkl", g, g)
    # level and seasonal terms are collinear (a constant can move between
    # them); a tiny ridge picks the minimum-norm split without changing the fit
    ridge = 1e-9 * np.trace(gtg, axis1=1, axis2=2)[:, None, None] / k + 1e-12
    gtg = gtg + ridge * np.eye(k)
    gtc = np.einsum("pkn,pn->pk", g, c)
    theta = np.linalg.solve(gtg, gtc[..., None])[..., 0]
    resid = c - np.einsum("pkn,pk->pn", g, theta)
    return theta, np.einsum("pn,pn->p", resid, resid)


def fit(y, period: int = 7, damped: bool = False, rounds: int = 3):
    """Fit smoothing parameters and initial state to ``y``; returns a state dict or None if too short."""
    y = np.asarray(y, dtype=float)
    if len(y) < 2 * period:
        return None
    grid = np.linspace(0.02, 0.98, 7)
    phis = np.linspace(0.80, 0.98, 4) if damped else np.array([1.0])
    centre, width = None, None
    best = None
    for r in range(rounds):
        if centre is None:
            axes = [grid, grid, grid, phis]
        else:
            axes = []
            for i, c in enumerate(centre):
                if i == 3 and not damped:
                    axes.append(np.array([1.0]))
                    continue
                lo_b, hi_b = (0.80, 0.995) if i == 3 else (0.0, 1.0)
                axes.append(np.clip(np.linspace(c - width[i], c + width[i], 5), lo_b, hi_b))
        params = np.array(list(itertools.product(*axes)))
        theta, sse = _best_init(y, params, period)
        i = int(np.argmin(sse))
        if best is None or sse[i] < best[2]:
            best = (params[i], theta[i], sse[i])
        centre = best[0]
        width = np.array([0.16, 0.16, 0.16, 0.045]) / (2.5 ** r)
    return _final_state(y, best[0], best[1], period)


def _final_state(y, params, theta, period):
    alpha, beta, gamma, phi = params
    level, trend = theta[0], theta[1]
    season = list(theta[2:])
    for t, yt in enumerate(y):
        j = t % period
        damped = phi * trend
        e = yt - (level + damped + season[j])
        level = level + damped + alpha * e
        trend = damped + alpha * beta * e
        season[j] = season[j] + gamma * e
    return {"alpha": alpha, "beta": beta, "gamma": gamma, "phi": phi, "level": level, "trend": trend,
            "season": season, "n": len(y), "period": period}


def forecast(state, horizon: int) -> np.ndarray:
    """Forecasts for steps 1..horizon after the fitted series."""
    phi, n, m = state["phi"], state["n"], state["period"]
    steps = np.arange(1, horizon + 1)
    if phi == 1.0:
        cum = steps.astype(float)
    else:
        cum = phi * (1 - phi ** steps) / (1 - phi)
    season = np.array([state["season"][(n + h - 1) % m] for h in steps])
    return state["level"] + cum * state["trend"] + season
