"""Support-vector regression: kernel features, optimality and the search jobs, on made-up rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from plover.models import svr
from plover.plans import selection_jobs


def make_rows(n=200, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.integers(-30, 120, n).astype(float)
    level = rng.choice(["A", "B", "C"], n)
    y = np.round(1.5 * x + pd.Series(level).map({"A": 0.0, "B": 5.0, "C": -5.0}).to_numpy() + rng.normal(0, 12.0, n))
    y[:3] += 300.0  # a few gross outliers, which the loss tolerates
    return pd.DataFrame({"fold": np.arange(n) % 5 + 1, "x": x, "level": level, "y": y})


def kernel(x, level, degree):
    return (np.outer(x, x) + (level[:, None] == level) + 1.0) ** degree


def dual_optimum(k, y, cost, eps, sweeps=3000):
    """Largest dual objective found by exact steps on pairs of multipliers, whose sum stays zero: a lower bound of the primal one."""
    a, f, rng = np.zeros(len(y)), np.zeros(len(y)), np.random.default_rng(0)
    for _ in range(sweeps):
        up = np.where(a < cost, y - f - eps * np.where(a >= 0, 1, -1), -np.inf)
        down = np.where(a > -cost, y - f - eps * np.where(a > 0, 1, -1), np.inf)
        i, j = int(up.argmax()), int(down.argmin())
        if up[i] - down[j] < 1e-6:
            break
        step = (up[i] - down[j]) / max(k[i, i] + k[j, j] - 2 * k[i, j], 1e-12)
        step = min(step, cost - a[i], a[j] + cost, *([-a[i]] if a[i] < 0 else []), *([a[j]] if a[j] > 0 else []))
        a[i] += step
        a[j] -= step
        f += step * (k[i] - k[j])
    return float(-0.5 * a @ k @ a + a @ y - eps * np.abs(a).sum())


@pytest.mark.parametrize("degree", [1, 2, 3, 4])
def test_features_reproduce_the_kernel(degree):
    rng = np.random.default_rng(degree)
    x, level = rng.normal(size=12), rng.integers(0, 3, 12)
    a, b = svr.kernel_weights(degree)
    products = np.outer(x, x)[..., None] ** np.arange(degree + 1)
    assert np.allclose(products @ a + (level[:, None] == level) * (products @ b), kernel(x, level, degree))


def test_objective_matches_the_dual(spark):
    pdf = make_rows()
    rows = svr.collapse(spark.createDataFrame(pdf), "x", "level", "y")
    models = [svr.SvrModel(cost, fold, degree) for cost, fold, degree in [(1.0, 1, 1), (5.0, 2, 1), (1.0, 1, 2)]]
    svr.fit_models(rows, models)
    for m in models:
        train = pdf[pdf["fold"] != m.test_fold]
        xs, ys = (train["x"] - m.mx) / m.sx, (train["y"] - m.my) / m.sy
        assert np.isclose(xs.std(ddof=0), 1) and np.isclose(ys.mean(), 0)
        best = dual_optimum(kernel(xs.to_numpy(), train["level"].to_numpy(), m.degree), ys.to_numpy(), m.cost, 0.1, 20_000)
        assert m.converged and best * (1 - 1e-6) <= m.objective <= best * 1.01
    for m, (n, rmse) in zip(models, svr.held_out_rmse(rows, models)):
        test = pdf[pdf["fold"] == m.test_fold]
        x = ((test["x"] - m.mx) / m.sx).to_numpy()
        a, b = map(np.sqrt, svr.kernel_weights(m.degree))
        f = m.b + sum(m.w[j - 1] * a[j] * x**j for j in range(1, m.degree + 1))
        f = f + sum(np.array([m.v[v][j] for v in test["level"]]) * b[j] * x**j for j in range(m.degree))
        assert n == len(test) and np.isclose(rmse, np.sqrt(np.mean((test["y"] - m.my - m.sy * f) ** 2)))


def test_unfinished_fits_say_so(spark):
    rows = svr.collapse(spark.createDataFrame(make_rows()), "x", "level", "y")
    (m,) = svr.fit_models(rows, [svr.SvrModel(1.0)], max_passes=2)
    assert not m.converged


def test_jobs(spark, small_dir):
    fit = {r.term: r.coefficient for r in selection_jobs.svr_fit(spark, small_dir, k=3).collect()}
    assert fit["converged"] == 1 and fit["dep_delay"] > 0 and fit["objective"] > 0
    linear = selection_jobs.carrier_svr_grid_search(spark, small_dir, costs=[1.0, 5.0], k=3).collect()
    both = selection_jobs.svr_polynomial_search(spark, small_dir, costs=[1.0, 5.0], degrees=(1, 2), k=3).collect()
    assert [r.cost for r in linear] == [1.0, 5.0] and [(r.cost, r.degree) for r in both] == [(1, 1), (5, 1), (1, 2), (5, 2)]
    for found in (linear, both):
        assert [r.mean_rmse for r in found if r.best] == [min(r.mean_rmse for r in found)]
    assert np.allclose([r.mean_rmse for r in linear], [r.mean_rmse for r in both[:2]], rtol=1e-3)


def test_rows_that_differ_in_their_fold_are_evaluated_once(spark):
    pdf = pd.DataFrame({"fold": [1, 2, 3, 3, 1], "x": [5.0] * 4 + [6.0], "level": "A", "y": 7.0})
    rows = svr.collapse(spark.createDataFrame(pdf), "x", "level", "y")
    found = svr._training_rows(rows, ["A"], [0, 1, 3]).orderBy("x").collect()
    assert [tuple(r) for r in found] == [(0, 5.0, 7.0, 4.0, 3.0, 2.0), (0, 6.0, 7.0, 1.0, 0.0, 1.0)]
