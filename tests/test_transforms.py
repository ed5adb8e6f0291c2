"""The power-transform fit on the daily sheet table against a brute-force search."""

from __future__ import annotations

import math

import numpy as np

from plantcast.operators import selection as S
from plantcast.plans import queries as Q


def loglik(x: np.ndarray, lam: float) -> float:
    pos = x >= 0
    psi = np.empty_like(x)
    if abs(lam) < 1e-12:
        psi[pos] = np.log1p(x[pos])
    else:
        psi[pos] = np.expm1(lam * np.log1p(x[pos])) / lam
    if abs(2 - lam) < 1e-12:
        psi[~pos] = -np.log1p(-x[~pos])
    else:
        psi[~pos] = -np.expm1((2 - lam) * np.log1p(-x[~pos])) / (2 - lam)
    return -len(x) / 2 * math.log(psi.var()) + (lam - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))


def brute_force(x: np.ndarray) -> float:
    grid = np.linspace(-10, 10, 20001)
    values = np.array([loglik(x, g) for g in grid])
    best = grid[int(np.nanargmax(values))]
    fine = np.linspace(max(-10, best - 0.001), min(10, best + 0.001), 201)
    return float(fine[int(np.nanargmax([loglik(x, g) for g in fine]))])


def test_lambdas_match_a_brute_force_search(spark, sf001):
    fitted = {r.column_name: r["lambda"] for r in Q.yeo_johnson_fit(spark, sf001).collect()}
    daily, _ = Q.sheet_daily_table(spark, sf001)
    pdf = daily.toPandas()
    assert fitted
    for column, lam in fitted.items():
        x = pdf[column].to_numpy(dtype=float)
        if np.all(x == x[0]):
            assert lam == 1.0
            continue
        best = brute_force(x)
        assert abs(lam - best) <= 1e-3 or abs(loglik(x, lam) - loglik(x, best)) < 1e-6, column


def test_transform_standardises_each_column(spark, sf001):
    long = Q.yeo_johnson_transform(spark, sf001).toPandas()
    for _, group in long.groupby("column_name"):
        values = group["value"].to_numpy()
        assert abs(values.mean()) < 1e-9
        assert abs(values.std() - 1.0) < 1e-9 or values.std() == 0.0


def test_python_loglik_agrees(spark):
    values = [0.5, 1.5, 3.0, 7.0, 0.0, 2.2]
    assert math.isclose(S.yeo_johnson_loglik(values, 0.3), loglik(np.array(values), 0.3))
