"""Tail probabilities for test statistics, in plain Python.

They are applied to aggregated rows only (one row per tested column), never
to row-level data.
"""

from __future__ import annotations

import math


def normal_sf(z: float) -> float:
    """P(Z > z) for a standard normal."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def _gamma_series(a: float, x: float) -> float:
    total = term = 1.0 / a
    ap = a
    for _ in range(10000):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * 1e-15:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_cf(a: float, x: float) -> float:
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_sf(stat: float, dof: float) -> float:
    """P(X > stat) for a chi-square variable with ``dof`` degrees of freedom
    (regularised upper incomplete gamma)."""
    if stat is None or dof is None or dof <= 0:
        return float("nan")
    if math.isinf(stat):
        return 0.0
    if stat <= 0:
        return 1.0
    a, x = dof / 2.0, stat / 2.0
    if x < a + 1.0:
        return max(0.0, 1.0 - _gamma_series(a, x))
    return _gamma_cf(a, x)


def kolmogorov_sf(z: float) -> float:
    """P(K > z) of the Kolmogorov distribution."""
    if z <= 0:
        return 1.0
    if z < 0.27:
        return 1.0
    if z < 1.0:
        k = math.sqrt(2 * math.pi) / z
        w = math.exp(-math.pi ** 2 / (8 * z * z))
        cdf = k * sum(w ** ((2 * i - 1) ** 2) for i in range(1, 6))
        return max(0.0, 1.0 - cdf)
    return max(0.0, min(1.0, 2 * sum((-1) ** (i - 1) * math.exp(-2 * i * i * z * z) for i in range(1, 101))))


def ks_two_sample_p(d: float, n1: float, n2: float) -> float:
    """Two-sided p-value of the two-sample Kolmogorov-Smirnov statistic ``d``
    by the asymptotic distribution with Stephens' small-sample correction."""
    en = n1 * n2 / (n1 + n2)
    root = math.sqrt(en)
    return kolmogorov_sf((root + 0.12 + 0.11 / root) * d)


def student_t_sf(t: float, dof: float) -> float:
    """P(T > t) for Student's t (regularised incomplete beta by continued fraction)."""
    x = dof / (dof + t * t)
    p = 0.5 * _betainc(dof / 2.0, 0.5, x)
    return p if t >= 0 else 1.0 - p


def _betacf(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def _betainc(a: float, b: float, x: float) -> float:
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x))
    if x < (a + 1) / (a + b + 2):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1 - x) / b


def t_quantile(p: float, dof: float) -> float:
    """Inverse of the Student t CDF by bisection on ``student_t_sf``."""
    lo, hi = -1e3, 1e3
    for _ in range(200):
        mid = (lo + hi) / 2
        if 1.0 - student_t_sf(mid, dof) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def f_sf(f: float, d1: float, d2: float) -> float:
    """P(F > f) for the F distribution."""
    if f <= 0:
        return 1.0
    x = d2 / (d2 + d1 * f)
    return _betainc(d2 / 2.0, d1 / 2.0, x)
