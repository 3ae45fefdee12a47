"""L2-penalised binary logistic regression by Newton steps over Spark rows.

Each step is one pass: every partition adds up its gradient and Hessian for
the current weights (a ``(d+1)²`` block, with ``d`` the feature count), the
blocks are summed by a grouped aggregate and only those sums reach the
driver. Newton needs about ten passes to reach machine precision where a
first-order solver takes hundreds, which matters for recursive elimination,
where the model is refitted once per removed feature.

The objective is ``½|w|² + C Σ loss``, the intercept unpenalised.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from augur.core.frames import col


def design(df: DataFrame, features: Sequence[str], label: str, weight: str | None = None) -> DataFrame:
    """``_y, _w, _x0.._x{d-1}`` doubles; cache the result before fitting."""
    return df.select(col(label).cast("double").alias("_y"),
                     (col(weight).cast("double") if weight else F.lit(1.0)).alias("_w"),
                     *[col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(features)])


def _step_sums(rows: DataFrame, use: Sequence[int], beta: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Gradient, Hessian and loss of the weighted log loss at ``beta``
    (intercept first), summed over all rows in one aggregate."""
    names = [f"_x{i}" for i in use]
    k = len(names) + 1
    iu, ju = np.triu_indices(k)

    def partial(batches):
        grad = np.zeros(k)
        hess = np.zeros((k, k))
        loss = 0.0
        for pdf in batches:
            if pdf.empty:
                continue
            z = np.hstack([np.ones((len(pdf), 1)), pdf[names].to_numpy(dtype=float)])
            y = pdf["_y"].to_numpy(dtype=float)
            w = pdf["_w"].to_numpy(dtype=float)
            eta = z @ beta
            p = 1.0 / (1.0 + np.exp(-eta))
            grad += z.T @ (w * (p - y))
            hess += (z * (w * p * (1 - p))[:, None]).T @ z
            loss += float(np.sum(w * (np.logaddexp(0.0, eta) - y * eta)))
        yield pd.DataFrame({
            "i": np.concatenate([iu, np.arange(k), [-1]]).astype("int32"),
            "j": np.concatenate([ju, np.full(k, -1), [-1]]).astype("int32"),
            "s": np.concatenate([hess[iu, ju], grad, [loss]])})

    sums = rows.select("_y", "_w", *names).mapInPandas(partial, "i int, j int, s double") \
        .groupBy("i", "j").agg(F.sum("s").alias("s")).collect()
    grad = np.zeros(k)
    hess = np.zeros((k, k))
    loss = 0.0
    for r in sums:
        if r["i"] == -1:
            loss = r["s"]
        elif r["j"] == -1:
            grad[r["i"]] = r["s"]
        else:
            hess[r["i"], r["j"]] = hess[r["j"], r["i"]] = r["s"]
    return grad, hess, loss


def fit(rows: DataFrame, use: Sequence[int], c: float = 1.0, tol: float = 1e-10,
        max_iter: int = 100, start: np.ndarray | None = None) -> tuple[float, np.ndarray]:
    """``(intercept, coefficients)`` over the design columns ``use``.

    Damped Newton: a step is halved until the penalised objective falls, so
    the iteration converges from any start; ``start`` warms it up.
    """
    k = len(use) + 1
    beta = np.zeros(k) if start is None else np.asarray(start, float).copy()
    penalty = np.full(k, 1.0 / c)
    penalty[0] = 0.0

    def objective(loss, b):
        return loss + 0.5 * float(np.sum(penalty * b * b))

    grad, hess, loss = _step_sums(rows, use, beta)
    current = objective(loss, beta)
    for _ in range(max_iter):
        g = grad + penalty * beta
        h = hess + np.diag(penalty)
        step = np.linalg.solve(h + 1e-12 * np.eye(k), g)
        if float(np.max(np.abs(step))) < tol:
            break
        scale = 1.0
        while True:
            trial = beta - scale * step
            t_grad, t_hess, t_loss = _step_sums(rows, use, trial)
            value = objective(t_loss, trial)
            if value <= current + 1e-12 * abs(current) or scale < 1e-6:
                break
            scale /= 2.0
        beta, grad, hess, current = trial, t_grad, t_hess, value
        if float(np.max(np.abs(scale * step))) < tol:
            break
    return float(beta[0]), beta[1:]
