"""Support-vector regression jobs for one carrier: a single fit on its
training folds, the cross-validated grid search over the cost C, and the
search over cost and polynomial degree."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from plover.models import selection as sel
from plover.models import svr
from plover.plans.regression import carrier_rows

COSTS = [1.0, 2.0, 3.0, 4.0, 5.0]  # the cost grid of the search, 1 to 5


def _carrier_folds(spark: SparkSession, data_dir: str, carrier: str | None, k: int, seed: int) -> DataFrame:
    rows = carrier_rows(spark, data_dir, carrier).filter("dest IS NOT NULL")
    return sel.kfold_assign(rows.select("flight_id", "dep_delay", "dest", "arr_delay"), k, seed)


def svr_fit(
    spark: SparkSession,
    data_dir: str,
    carrier: str | None = None,
    cost: float = 1.0,
    epsilon: float = 0.1,
    k: int = 10,
    seed: int = 42,
    test_fold: int = 1,
) -> DataFrame:
    """Linear epsilon-insensitive SVR of arrival delay on departure delay and
    destination, fitted on one carrier's training folds (all folds but
    ``test_fold``).  Coefficients are on the standardised scale; the last
    rows give the training means and scales used to standardise, the objective
    and whether the fit converged (1 or 0)."""
    rows = svr.collapse(_carrier_folds(spark, data_dir, carrier, k, seed), "dep_delay", "dest", "arr_delay")
    (m,) = svr.fit_models(rows, [svr.SvrModel(cost, test_fold)], eps=epsilon)
    out = [("intercept", m.b), ("dep_delay", float(m.w[0]))]
    out += [(f"dest={lv}", v[0]) for lv, v in sorted(m.v.items())]
    out += [("mean_dep_delay", m.mx), ("scale_dep_delay", m.sx), ("mean_arr_delay", m.my), ("scale_arr_delay", m.sy),
            ("objective", m.objective), ("converged", m.converged)]
    return spark.createDataFrame([(t, float(c)) for t, c in out], "term string, coefficient double")


def _search(rows: DataFrame, grid: list[tuple[float, int]], k: int, epsilon: float) -> list[tuple]:
    """Per cost and degree: mean RMSE over the folds, their number, whether it is the first minimum, and whether all fits converged."""
    models = [svr.SvrModel(c, f, d) for (c, d), f in itertools.product(grid, range(1, k + 1))]
    rows = rows.persist()
    try:
        scores = svr.held_out_rmse(rows, svr.fit_models(rows, models, eps=epsilon))
    finally:
        rows.unpersist()
    means = [sum(rmse for _, rmse in scores[i : i + k]) / k for i in range(0, len(models), k)]
    return [
        (c, d, means[i], k, i == means.index(min(means)), all(m.converged for m in models[i * k : i * k + k]))
        for i, (c, d) in enumerate(grid)
    ]


def carrier_svr_grid_search(
    spark: SparkSession,
    data_dir: str,
    carrier: str | None = None,
    costs: list[float] | None = None,
    epsilon: float = 0.1,
    k: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Choose the cost C of the linear SVR by k-fold cross-validated RMSE:
    all (C, fold) models advance together in shared passes; the mean of the
    fold RMSEs is reported per C and the first minimum is marked best."""
    rows = svr.collapse(_carrier_folds(spark, data_dir, carrier, k, seed), "dep_delay", "dest", "arr_delay")
    result = _search(rows, [(c, 1) for c in (costs or COSTS)], k, epsilon)
    return spark.createDataFrame(
        [(c, *rest) for c, _, *rest in result], "cost double, mean_rmse double, folds int, best boolean, converged boolean"
    )


def svr_polynomial_search(
    spark: SparkSession,
    data_dir: str,
    carrier: str | None = None,
    costs: list[float] | None = None,
    degrees: tuple[int, ...] = (1, 2, 3),
    epsilon: float = 0.1,
    k: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Grid search over cost and degree of the polynomial kernel
    ``(u'v + 1)^degree`` on departure delay and destination, by k-fold
    cross-validated RMSE as in :func:`carrier_svr_grid_search`."""
    rows = svr.collapse(_carrier_folds(spark, data_dir, carrier, k, seed), "dep_delay", "dest", "arr_delay")
    grid = [(c, d) for d in degrees for c in (costs or COSTS)]
    result = _search(rows, grid, k, epsilon)
    return spark.createDataFrame(result, "cost double, degree int, mean_rmse double, folds int, best boolean, converged boolean")
