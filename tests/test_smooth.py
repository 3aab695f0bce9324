"""Smoothers and densities against direct NumPy computations on small
made-up data, including ties, repeats and a degenerate group."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from plover.models.distributions import t_quantile
from plover.operators import smooth


def brute_loess(x, y, span, points=80):
    n = len(x)
    q = int(math.floor(span * n))
    grid = np.linspace(x.min(), x.max(), points)
    out = []
    for p in grid:
        d = np.abs(x - p)
        h = np.sort(d)[q - 1]
        if h == 0:
            out.append(None)  # no row lies strictly inside a zero radius
            continue
        w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0)
        u = x - p
        used = np.unique(x[w > 0])
        if len(used) == 0:
            out.append(None)
            continue
        for deg in (2, 1, 0):
            if len(used) > deg:
                A = np.vstack([u**k for k in range(deg + 1)]).T
                W = np.diag(w)
                beta = np.linalg.solve(A.T @ W @ A, A.T @ W @ y)
                out.append(beta[0])
                break
    return grid, out


def test_loess_matches_direct_fit(spark):
    rng = np.random.default_rng(1)
    x = np.repeat(np.arange(1960, 2000, dtype=float), 2)[:70]
    y = np.sin(x / 5.0) + rng.normal(0, 0.1, len(x))
    rows = [("a", float(a), float(b)) for a, b in zip(x, y)] + [("b", 1.0, 2.0), ("b", 2.0, 3.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = smooth.loess(df, ["g"], "x", "y", span=0.75, min_neighbours=3).orderBy("g", "point").collect()
    assert {r.g for r in got} == {"a"}
    grid, fit = brute_loess(x, y, 0.75)
    assert [r.x for r in got] == pytest.approx(list(grid))
    assert [r.fit for r in got] == pytest.approx(fit, rel=1e-6, abs=1e-9)


def test_loess_small_span_falls_back(spark):
    x = np.array([1.0, 1.0, 2.0, 3.0, 3.0, 4.0, 6.0, 8.0])
    y = np.array([1.0, 2.0, 2.0, 5.0, 3.0, 1.0, 0.0, 2.0])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    got = smooth.loess(df, [], "x", "y", span=0.25, points=20).orderBy("point").collect()
    grid, fit = brute_loess(x, y, 0.25, 20)
    assert [r.fit is None for r in got] == [f is None for f in fit]
    pairs = [(r.fit, f) for r, f in zip(got, fit) if f is not None]
    assert [a for a, _ in pairs] == pytest.approx([b for _, b in pairs], rel=1e-6, abs=1e-9)


def test_linear_smooth_band(spark):
    x = np.array([1.0, 2.0, 3.0, 4.0, 5.0, 5.0])
    y = np.array([2.0, 2.5, 3.9, 4.1, 5.5, 5.0])
    rows = [("a", float(a), float(b)) for a, b in zip(x, y)] + [("two", 1.0, 1.0), ("two", 2.0, 3.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = smooth.linear_smooth(df, ["g"], "x", "y").orderBy("g", "point").collect()
    a = [r for r in got if r.g == "a"]
    b, c = np.polyfit(x, y, 1)
    n = len(x)
    s = math.sqrt(np.sum((y - (b * x + c)) ** 2) / (n - 2))
    sxx = np.sum((x - x.mean()) ** 2)
    p = a[10]
    se = s * math.sqrt(1 / n + (p.x - x.mean()) ** 2 / sxx)
    assert p.fit == pytest.approx(b * p.x + c)
    assert p.se == pytest.approx(se)
    assert p.upper - p.fit == pytest.approx(t_quantile(0.975, n - 2) * se)
    two = [r for r in got if r.g == "two"]
    assert len(two) == 80 and all(r.se is None and r.lower is None for r in two)


def test_kernel_density_matches_direct_sum(spark):
    v = np.array([1.0, 2.0, 2.0, 3.5, 7.0, -1.0])
    df = spark.createDataFrame([("a", float(a)) for a in v] + [("c", 4.0), ("c", 4.0)], "g string, v double")
    got = smooth.kernel_density(df, ["g"], "v", points=16).orderBy("g", "point").collect()
    a = [r for r in got if r.g == "a"]
    n = len(v)
    iqr = np.percentile(v, 75) - np.percentile(v, 25)
    bw = 0.9 * min(v.std(ddof=1), iqr / 1.34) * n ** -0.2
    grid = np.linspace(v.min() - 3 * bw, v.max() + 3 * bw, 16)
    dens = [np.sum(np.exp(-0.5 * ((g - v) / bw) ** 2)) / math.sqrt(2 * math.pi) / (n * bw) for g in grid]
    assert a[0].bandwidth == pytest.approx(bw)
    assert [r.density for r in a] == pytest.approx(dens, rel=1e-9)
    c = [r for r in got if r.g == "c"]
    assert c[0].bandwidth == pytest.approx(0.9 * 4.0 * 2 ** -0.2)


def test_kernel_density_of_a_dominant_group_and_across_a_gap(spark):
    rng = np.random.default_rng(8)
    v = np.concatenate([rng.normal(size=30_000), rng.uniform(-1000, 1000, 5000), [50_000.0]])  # long tails and a gap
    df = spark.createDataFrame([("big", float(a)) for a in v] + [("small", 1.0), ("small", 2.0)], "g string, v double")
    for by, rows in ((["g"], df), ([], df.where("g = 'big'").drop("g"))):
        got = [r for r in smooth.kernel_density(rows, by, "v", points=64).orderBy("point").collect() if not by or r.g == "big"]
        assert len(got) == 64
        bw = got[0].bandwidth
        want = [np.exp(-0.5 * ((r.x - v) / bw) ** 2).sum() / math.sqrt(2 * math.pi) / (len(v) * bw) for r in got]
        assert [r.density for r in got] == pytest.approx(want, rel=1e-9, abs=0)
    assert len(set(np.floor(v / (smooth.KERNEL_REACH * bw)))) > 20  # so many bands, each a join key of its own


def test_penalised_spline_follows_a_curve(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 10, 3000)
    y = np.sin(x) + rng.normal(0, 0.2, len(x))
    df = spark.createDataFrame([("a", float(a), float(b)) for a, b in zip(x, y)], "g string, x double, y double")
    got = smooth.auto_smooth(df, ["g"], "x", "y", threshold=1000).collect()
    assert {r.method for r in got} == {"spline"} and len(got) == 80
    err = [abs(r.fit - math.sin(r.x)) for r in got]
    assert max(err) < 0.15


def test_auto_smooth_uses_loess_for_small_groups(spark):
    df = spark.createDataFrame([(float(i), float(i % 7)) for i in range(50)], "x double, y double")
    got = smooth.auto_smooth(df, [], "x", "y").collect()
    assert {r.method for r in got} == {"loess"} and len(got) == 80


def reference_band(operator, here, y):
    """Fit, standard error and t degrees of freedom from the full smoother matrix."""
    rest = np.eye(len(y)) - operator
    a = rest.T @ rest
    s = np.sqrt(((rest @ y) ** 2).sum() / np.trace(a))
    return here @ y, s * np.sqrt((here**2).sum(1)), np.trace(a) ** 2 / np.trace(a @ a)


def made_up_curve(n, seed=5):
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 12, n)
    return x, 40 + 20 * np.sin(x) + rng.normal(0, 5, n)


def test_loess_band_matches_the_smoother_matrix(spark):
    x, y = made_up_curve(60)
    df = spark.createDataFrame(pd.DataFrame({"g": [None] * 60, "x": x, "y": y}), "g string, x double, y double")
    got = smooth.loess_band(df, ["g"], "x", "y").orderBy("point").toPandas().astype(float)
    plain = smooth.loess(df.drop("g"), [], "x", "y").orderBy("point").toPandas()

    def weights(at):
        d = np.abs(x - at)
        h = np.sort(d)[44]
        w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0)
        v = np.vander(x - at, 3, increasing=True)
        return np.linalg.solve(v.T @ (w[:, None] * v), v.T * w)[0]

    fit, se, dof = reference_band(np.array([weights(p) for p in x]), np.array([weights(p) for p in got["x"]]), y)
    assert np.allclose(got["fit"], fit) and np.allclose(got["fit"], plain["fit"]) and np.allclose(got["se"], se)
    assert np.allclose((got["upper"] - got["lower"]) / 2 / se, t_quantile(0.975, dof))


def test_loess_band_in_tiles_with_repeated_x(spark, monkeypatch):
    monkeypatch.setattr(smooth, "TILE", 16)
    x, y = made_up_curve(150)
    x = np.round(x * 4) / 4  # some 48 distinct values, so three tiles a side
    df = spark.createDataFrame(pd.DataFrame({"g": "a", "x": x, "y": y}), "g string, x double, y double")
    few = spark.createDataFrame([("few", float(i), 2.0 * i) for i in range(5)] + [("tied", 1.0, 1.0)] * 9, "g string, x double, y double")
    want = smooth.loess_band(df, ["g"], "x", "y").orderBy("point").toPandas().drop(columns="g").astype(float)
    grouped = smooth.loess(df.union(few), ["g"], "x", "y", level=0.95).orderBy("point").toPandas()
    assert grouped[grouped.g != "a"][["se", "lower", "upper"]].isna().all(axis=None) and set(grouped.g) == {"a", "few", "tied"}
    for got in (grouped[grouped.g == "a"].drop(columns="g"), smooth.loess(df, [], "x", "y", level=0.95).orderBy("point").toPandas()):
        assert np.allclose(got.astype(float), want, rtol=1e-7)


def test_spline_band_matches_the_smoother_matrix(spark):
    x, y = made_up_curve(300)
    df = spark.createDataFrame(pd.DataFrame({"g": [None] * 300, "x": x, "y": y}), "g string, x double, y double")
    few = spark.createDataFrame([("few", 1.0, 2.0)], "g string, x double, y double")
    lam = 1e-4
    got = smooth.penalised_spline(df.unionByName(few), ["g"], "x", "y", lambdas=[lam], min_rows=11).orderBy("point").toPandas()
    assert len(got) == 80 and got["g"].isna().all()
    got = got.drop(columns="g").astype(float)
    knots = np.array(df.selectExpr(f"percentile_approx(x, array({','.join(str((j + 1) / 11) for j in range(10))}), 10000)").first()[0])

    def basis(at):
        t, k = [(np.asarray(v) - x.min()) / (x.max() - x.min()) for v in (at, knots)]
        return np.hstack([t[:, None] ** np.arange(4), np.maximum(t[:, None] - k, 0) ** 3])

    z = basis(x)
    inner = np.linalg.solve(z.T @ z + lam * 300 * np.diag([0.0] * 4 + [1.0] * 10) + 3e-8 * np.eye(14), z.T)
    fit, se, dof = reference_band(z @ inner, basis(got["x"]) @ inner, y)
    assert np.allclose(got["fit"], fit, rtol=1e-5) and np.allclose(got["se"], se, rtol=1e-5)
    assert np.allclose((got["upper"] - got["lower"]) / 2 / se, t_quantile(0.975, dof), rtol=1e-5)


def test_monthly_wind_panels(spark, small_dir):
    from plover.plans import storms

    got = storms.monthly_wind_smoother(spark, small_dir).toPandas()
    assert not got.duplicated(["basin", "season", "point"]).any()
    assert got["season"].isna().any() and got["season"].notna().any()
    banded = got.dropna(subset=["se"])
    assert len(banded) and (banded["lower"] <= banded["fit"]).all() and (banded["fit"] <= banded["upper"]).all()


def test_delay_band_by_time_of_day(spark, small_dir):
    from plover.plans import exploratory

    plain = exploratory.delay_loess_by_time_of_day(spark, small_dir).orderBy("point").toPandas()
    got = exploratory.delay_loess_by_time_of_day(spark, small_dir, level=0.95).orderBy("point").toPandas()
    assert np.allclose(got["fit"], plain["fit"]) and (got["lower"] < got["fit"]).all() and (got["fit"] < got["upper"]).all()
