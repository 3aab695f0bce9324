"""Linear models against NumPy on the rows, folds, bootstrap weights and
the t quantile."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import duck_views
from plover.models import linear as lm
from plover.models import selection as sel
from plover.models.distributions import t_quantile
from plover.plans import regression as rg


def design(small_dir):
    con = duck_views(small_dir)
    rows = con.sql(f"SELECT distance, day_of_week, arr_delay FROM ontime WHERE {rg.SCREEN_SQL}").fetchnumpy()
    d = rows["distance"].astype(float) / 1000
    dow = rows["day_of_week"]
    X = np.column_stack([np.ones(len(d)), d] + [(dow == k).astype(float) for k in range(2, 8)])
    return X, rows["arr_delay"].astype(float)


def test_summary_matches_numpy(spark, small_dir):
    X, y = design(small_dir)
    b, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ b
    s2 = resid @ resid / (len(y) - X.shape[1])
    se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
    got = {r.term: r for r in rg.delay_regression_summary(spark, small_dir).collect()}
    for k, term in enumerate(lm.DELAY_TERMS):
        assert got[term].coefficient == pytest.approx(b[k], rel=1e-8, abs=1e-8)
        assert got[term].std_error == pytest.approx(se[k], rel=1e-8)
        assert got[term].upper - got[term].lower == pytest.approx(4 * se[k], rel=1e-8)
        assert got[term].p_value == pytest.approx(math.erfc(abs(b[k] / se[k]) / math.sqrt(2)), rel=1e-6)
        assert got[term].n == len(y)


def test_coordinate_descent_matches_row_updates(spark, small_dir):
    X, y = design(small_dir)
    b = np.zeros(X.shape[1])
    sweeps, converged = 0, False
    for sweep in range(1, 12):
        old = b.copy()
        for j in range(X.shape[1]):
            partial = y - X @ b + X[:, j] * b[j]
            b[j] = (partial @ X[:, j]) / (X[:, j] @ X[:, j])
        sweeps = sweep
        if np.abs(b - old).sum() <= 0.001:
            converged = True
            break
    got = rg.delay_coordinate_descent(spark, small_dir).collect()
    assert [r.coefficient for r in got] == pytest.approx(list(b), rel=1e-7, abs=1e-7)
    assert got[0].sweeps == sweeps and got[0].converged == converged


def test_gradient_descent_matches_row_updates(spark, small_dir):
    X, y = design(small_dir)
    n = len(y)
    b = np.zeros(X.shape[1])
    b[0] = y.mean()
    trace = []
    for step in range(1, 101):
        new = b - 0.4 * X.T @ (X @ b - y) / n
        change = np.abs(new - b).sum()
        b = new
        trace.append((step, math.sqrt(np.mean((y - X @ b) ** 2)), change))
        if change <= 0.001:
            break
    got = rg.delay_gradient_descent(spark, small_dir).orderBy("step").collect()
    assert len(got) == len(trace)
    last = got[-1]
    assert last.coefficients == pytest.approx(list(b), rel=1e-7, abs=1e-7)
    assert last.rmse == pytest.approx(trace[-1][1], rel=1e-7)


def test_cross_validation_matches_numpy(spark, small_dir):
    folds = {r.flight_id: r.fold for r in sel.kfold_assign(
        lm.screened(spark.read.parquet(f"{small_dir}/ontime.parquet")).select("flight_id"), 10, 42).collect()}
    con = duck_views(small_dir)
    rows = con.sql(f"SELECT flight_id, distance, day_of_week, arr_delay FROM ontime WHERE {rg.SCREEN_SQL}").fetchnumpy()
    d, dow, y = rows["distance"] / 1000.0, rows["day_of_week"], rows["arr_delay"].astype(float)
    X = np.column_stack([np.ones(len(d)), d] + [(dow == k).astype(float) for k in range(2, 8)])
    f = np.array([folds[i] for i in rows["flight_id"]])
    got = {r.fold: r for r in rg.ols_cross_validation(spark, small_dir).collect()}
    for k in range(1, 11):
        b, *_ = np.linalg.lstsq(X[f != k], y[f != k], rcond=None)
        err = y[f == k] - X[f == k] @ b
        assert got[k].n_test == (f == k).sum()
        assert got[k].rmse == pytest.approx(math.sqrt(np.mean(err**2)), rel=1e-7)


def test_fold_sizes_and_empty_folds(spark):
    df = spark.range(95).withColumnRenamed("id", "flight_id")
    sizes = sorted(r["count"] for r in sel.kfold_assign(df, 10, 7).groupBy("fold").count().collect())
    assert sizes == [5] + [10] * 9
    with pytest.raises(ValueError):
        sel.kfold_assign(spark.range(11).withColumnRenamed("id", "flight_id"), 10, 7)


def test_folds_do_not_depend_on_partitioning(spark):
    a = sel.kfold_assign(spark.range(500).withColumnRenamed("id", "flight_id").repartition(1), 10, 3)
    b = sel.kfold_assign(spark.range(500).withColumnRenamed("id", "flight_id").repartition(7), 10, 3)
    assert sorted(a.collect()) == sorted(b.collect())


def test_poisson_weights_have_mean_one(spark):
    u = spark.range(200000).select(((F.col("id") + 0.5) / 200000.0).alias("u"))
    w = u.select(sel.poisson_weight(F.col("u")).alias("w"))
    stats = w.agg(F.avg("w"), F.var_pop("w"), F.max("w")).first()
    assert stats[0] == pytest.approx(1.0, abs=1e-3)
    assert stats[1] == pytest.approx(1.0, abs=1e-2)


def test_bootstrap_hashes_each_row_once_per_replicate(spark):
    df = spark.createDataFrame([(1, 10)], "id long, v int")
    plan = sel.bootstrap_mean(df, "v", "id", 3, 42)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("md5(") == 1


def test_bootstrap_of_repeated_and_missing_keys(spark):
    """Rows with the same key get the same weight, those without a key the largest one."""
    df = spark.createDataFrame([(1, 10), (1, 10), (2, None), (None, 5), (3, -7)], "id long, v int")
    cdf = sel.poisson_one_cdf()

    def weight(replicate, key):
        u = int(hashlib.md5(f"42:{replicate}:{key}".encode()).hexdigest()[:13], 16) / 2**52
        return next(k for k, p in enumerate(cdf) if u < p)

    expected = []
    for r in (1, 2, 3):
        w = [weight(r, 1), weight(r, 1), len(cdf), weight(r, 3)]
        expected.append((r, sum(w), pytest.approx(np.dot(w, [10, 10, 5, -7]) / sum(w))))
    assert [tuple(x) for x in sel.bootstrap_mean(df, "v", "id", 3, 42).orderBy("replicate").collect()] == expected
    assert sel.bootstrap_mean(df.limit(0), "v", "id", 3, 42).collect() == []


def test_r_squared_can_be_negative(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 2.0), (3.0, 1.0)], "y double, p double")
    sse, sst = df.select(*sel.r_squared_parts(F.col("y"), F.col("p"))).first()
    assert 1 - sse / sst == pytest.approx(-3.0)


def test_t_quantile():
    assert t_quantile(0.975, 1) == pytest.approx(12.7062047, rel=1e-7)
    assert t_quantile(0.975, 10) == pytest.approx(2.2281389, rel=1e-7)
    assert t_quantile(0.025, 5) == pytest.approx(-2.5705818, rel=1e-7)
