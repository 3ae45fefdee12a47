"""Linear models solved from distributed moments.

One pass over the rows (``augur.core.moments``) yields, per group, the count,
means and covariance of features and targets. Least squares, ridge, lasso
and elastic net (by coordinate descent on the covariance), their inference
statistics and cross-validated errors all follow from these d x d summaries,
so fitting cost is one scan however many penalties or folds are tried.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from augur.core.moments import Moments
from augur.core.special import student_t_sf, t_quantile


def combine(parts: Sequence[Moments]) -> Moments:
    """Moments of the union of disjoint row sets."""
    n = sum(p.n for p in parts)
    mean = sum(p.n * p.mean for p in parts) / n
    cov = sum(p.n * (p.cov + np.outer(p.mean - mean, p.mean - mean)) for p in parts) / n
    return Moments(n=n, mean=mean, cov=cov)


def remove(total: Moments, part: Moments) -> Moments:
    """Moments of ``total`` without the rows of ``part`` (a subset)."""
    n = total.n - part.n
    mean = (total.n * total.mean - part.n * part.mean) / n
    scatter = total.n * total.cov - part.n * part.cov \
        - (n * part.n / total.n) * np.outer(mean - part.mean, mean - part.mean)
    return Moments(n=n, mean=mean, cov=scatter / n)


def standardized(m: Moments, xs: Sequence[int], y: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Correlation-scale system for standardized features (population std,
    0 replaced by 1): ``(G, c, sd)`` with ``G = Z'Z / n`` and ``c = Z'y / n``."""
    xs = list(xs)
    sd = np.sqrt(np.clip(np.diag(m.cov)[xs], 0, None))
    sd = np.where(sd == 0, 1.0, sd)
    g = m.cov[np.ix_(xs, xs)] / np.outer(sd, sd)
    c = m.cov[xs, y] / sd
    return g, c, sd


def elastic_net_cd(g: np.ndarray, c: np.ndarray, alpha: float, l1_ratio: float,
                   tol: float = 1e-13, max_iter: int = 100000) -> np.ndarray:
    """Minimise ``½ w'Gw - c'w + alpha (l1 |w|₁ + (1 - l1)/2 |w|²)``, which is
    ``SSE/(2n) + penalty`` on centred data, by cyclic coordinate descent."""
    d = len(c)
    w = np.zeros(d)
    l1 = alpha * l1_ratio
    l2 = alpha * (1 - l1_ratio)
    for _ in range(max_iter):
        biggest = 0.0
        for j in range(d):
            rho = c[j] - g[j] @ w + g[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (g[j, j] + l2) if g[j, j] + l2 > 0 else 0.0
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest < tol:
            break
    return w


def ols_summary(m: Moments, xs: Sequence[int], y: int, names: Sequence[str]) -> list[dict]:
    """Least squares with intercept and its inference table: coefficient,
    standard error, t, two-sided p, 95% interval per term; R², adjusted R²,
    F, AIC and BIC (Gaussian log-likelihood at variance SSE/n)."""
    xs = list(xs)
    n = m.n
    p = len(xs) + 1
    b0, w, sse = m.ols(y, xs)
    sxx = m.cov[np.ix_(xs, xs)] * n
    dof = n - p
    sigma2 = sse / dof
    cov_w = sigma2 * np.linalg.pinv(sxx)
    mx = m.mean[xs]
    var_b0 = sigma2 / n + mx @ cov_w @ mx
    sst = m.cov[y, y] * n
    r2 = 1 - sse / sst
    adj = 1 - (1 - r2) * (n - 1) / dof
    f = ((sst - sse) / (p - 1)) / (sse / dof)
    llf = -n / 2 * (math.log(2 * math.pi) + math.log(sse / n) + 1)
    aic = -2 * llf + 2 * p
    bic = -2 * llf + p * math.log(n)
    tq = t_quantile(0.975, dof)
    rows = []
    for name, coef, var in [("intercept", b0, var_b0)] + list(zip(names, w, np.diag(cov_w))):
        se = math.sqrt(max(var, 0.0))
        t = coef / se if se > 0 else float("nan")
        pv = 2 * student_t_sf(abs(t), dof) if se > 0 else float("nan")
        row = dict(term=name, coef=coef, std_err=se, t=t, p=pv, ci_low=coef - tq * se,
                   ci_high=coef + tq * se, r2=r2, adj_r2=adj, f=f, aic=aic, bic=bic)
        rows.append({k: (v if isinstance(v, str) else _float(v)) for k, v in row.items()})
    return rows


def ridge_standardized(m: Moments, xs: Sequence[int], y: int, alpha: float) -> tuple[float, np.ndarray]:
    """Intercept and coefficients on standardized features minimising
    ``SSE + alpha × Σw²`` (intercept unpenalised)."""
    g, c, _ = standardized(m, xs, y)
    w = np.linalg.solve(g * m.n + alpha * np.eye(len(c)), c * m.n) if alpha > 0 else \
        np.linalg.lstsq(g, c, rcond=None)[0]
    return float(m.mean[y]), w


def _float(v) -> float | None:
    v = float(v)
    return None if math.isnan(v) else v
