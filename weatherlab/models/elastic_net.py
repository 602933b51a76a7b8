"""Exact elastic-net fit from distributed sufficient statistics.

The objective over n rows with standardized features z and label y is

    (1 / 2n) * sum (y - b - z.w)^2 + lam * (alpha * |w|_1 + (1 - alpha) / 2 * |w|_2^2)

with an unpenalized intercept b. Its minimizer depends on the data only
through the means and the cross-products of z and y, which Spark gathers in a
single aggregation (a few dozen numbers whatever n is). Cyclic coordinate
descent on that small covariance system then converges to machine precision.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sufficient_statistics(df: DataFrame, features: list[str], label: str) -> tuple[int, np.ndarray, float, np.ndarray, np.ndarray]:
    """n, feature means, label mean, centred covariance (1/n) and feature-label covariance."""
    exprs = [F.count(F.lit(1)).alias("n"), F.avg(label).alias("my")]
    exprs += [F.avg(f).alias(f"m{i}") for i, f in enumerate(features)]
    for i, a in enumerate(features):
        exprs.append(F.covar_pop(a, label).alias(f"cy{i}"))
        for j in range(i, len(features)):
            exprs.append(F.covar_pop(a, features[j]).alias(f"c{i}_{j}"))
    row = df.agg(*exprs).first()
    k = len(features)
    n = int(row["n"])
    means = np.array([row[f"m{i}"] or 0.0 for i in range(k)])
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    cy = np.array([row[f"cy{i}"] or 0.0 for i in range(k)])
    return n, means, float(row["my"] or 0.0), cov, cy


def coordinate_descent(cov: np.ndarray, cy: np.ndarray, lam: float, alpha: float, tol: float = 1e-12, max_sweeps: int = 100000) -> np.ndarray:
    """Minimize 1/2 w'Cw - cy'w + lam(alpha|w|_1 + (1-alpha)/2 |w|^2) by cyclic updates."""
    k = len(cy)
    w = np.zeros(k)
    l1 = lam * alpha
    l2 = lam * (1 - alpha)
    for _ in range(max_sweeps):
        largest = 0.0
        for j in range(k):
            rho = cy[j] - cov[j] @ w + cov[j, j] * w[j]
            denom = cov[j, j] + l2
            new = 0.0 if denom == 0 else np.sign(rho) * max(abs(rho) - l1, 0.0) / denom
            largest = max(largest, abs(new - w[j]))
            w[j] = new
        if largest <= tol:
            return w
    raise ArithmeticError(f"no convergence to {tol} within {max_sweeps} sweeps")


def fit_elastic_net(df: DataFrame, features: list[str], label: str, lam: float = 0.01, alpha: float = 0.5) -> tuple[np.ndarray, float]:
    """Coefficients and intercept minimizing the objective above over all rows of ``df``."""
    _, means, my, cov, cy = sufficient_statistics(df, features, label)
    w = coordinate_descent(cov, cy, lam, alpha)
    return w, float(my - means @ w)


def fit_standardized(df: DataFrame, features: list[str], label: str, lam: float = 0.01, alpha: float = 0.5) -> tuple[np.ndarray, float]:
    """The same fit on features scaled to mean 0 and sample standard deviation 1.

    The covariances of the raw features are rescaled, so the rows are read once.
    A constant feature gets coefficient 0.
    """
    n, _, my, cov, cy = sufficient_statistics(df, features, label)
    deviation = np.sqrt(np.diag(cov) * n / max(n - 1, 1))
    scale = np.divide(1.0, deviation, out=np.zeros_like(deviation), where=deviation > 0)
    return coordinate_descent(cov * np.outer(scale, scale), cy * scale, lam, alpha), my


def objective(z: np.ndarray, y: np.ndarray, w: np.ndarray, b: float, lam: float = 0.01, alpha: float = 0.5) -> float:
    """The elastic-net objective for in-memory arrays (used to check fits)."""
    r = y - b - z @ w
    return float(r @ r / (2 * len(y)) + lam * (alpha * np.abs(w).sum() + (1 - alpha) / 2 * (w @ w)))
