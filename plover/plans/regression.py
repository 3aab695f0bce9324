"""Delay regression jobs: design rows, Gram matrix, direct, coordinate and
gradient fits, fit quality, folds and cross-validation, the bootstrap, and
the synthetic-draws recovery check."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.models import linear as lm
from plover.models import selection as sel
from plover.operators import user
from plover.session import read_table


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ontime")


def _screened(spark: SparkSession, data_dir: str) -> DataFrame:
    return lm.screened(_flights(spark, data_dir))


def _delay_normals(spark: SparkSession, data_dir: str) -> lm.Normal:
    return lm.normal_equations(_screened(spark, data_dir), lm.delay_features(), lm.delay_label())


def busiest_carrier(spark: SparkSession, data_dir: str) -> str:
    """The carrier with the most flights (ties to the smaller code)."""
    top = _flights(spark, data_dir).groupBy("unique_carrier").count().orderBy(
        F.desc("count"), F.asc("unique_carrier")
    ).first()
    return top["unique_carrier"] if top else ""


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design rows of the delay regression: features and label per flight."""
    return lm.design_rows(_flights(spark, data_dir))


SCREEN_SQL = (
    "arr_delay IS NOT NULL AND distance IS NOT NULL AND day_of_week IS NOT NULL "
    "AND arr_delay > -30 AND arr_delay < 720"
)

DESIGN_MATRIX_SQL = f"""
SELECT flight_id,
  [1.0, distance / 1000.0, CAST(day_of_week = 2 AS DOUBLE), CAST(day_of_week = 3 AS DOUBLE),
   CAST(day_of_week = 4 AS DOUBLE), CAST(day_of_week = 5 AS DOUBLE), CAST(day_of_week = 6 AS DOUBLE),
   CAST(day_of_week = 7 AS DOUBLE)] AS features,
  CAST(arr_delay AS DOUBLE) AS label
FROM ontime WHERE {SCREEN_SQL}
"""


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """X'X, X'y, y'y and the row count of the delay regression in one pass,
    as long rows ``(i, j, value)``."""
    sums = lm.gram_sums(_screened(spark, data_dir), lm.delay_features(), lm.delay_label())
    return lm.gram_long(sums, 9)


GRAM_MATRIX_SQL = f"""
WITH z AS (
  SELECT [1.0, distance / 1000.0, CAST(day_of_week = 2 AS DOUBLE), CAST(day_of_week = 3 AS DOUBLE),
          CAST(day_of_week = 4 AS DOUBLE), CAST(day_of_week = 5 AS DOUBLE), CAST(day_of_week = 6 AS DOUBLE),
          CAST(day_of_week = 7 AS DOUBLE), CAST(arr_delay AS DOUBLE)] AS z
  FROM ontime WHERE {SCREEN_SQL}
),
ij AS (SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j FROM range(9) a(i), range(9) b(j))
SELECT i, j, sum(z[i + 1] * z[j + 1]) AS value FROM z, ij GROUP BY i, j
"""


def _block_gram(pdf: pd.DataFrame) -> pd.DataFrame:
    """Standard block function: the 9 x 9 cross products of one block."""
    import numpy as np

    if len(pdf) == 0:
        return pd.DataFrame({"i": [], "j": [], "value": []})
    d = pdf["distance"].to_numpy(dtype="float64") / 1000.0
    dow = pdf["day_of_week"].to_numpy()
    y = pdf["arr_delay"].to_numpy(dtype="float64")
    z = np.column_stack([np.ones(len(pdf)), d] + [(dow == k).astype("float64") for k in range(2, 8)] + [y])
    g = z.T @ z
    i, j = np.meshgrid(np.arange(9), np.arange(9), indexing="ij")
    return pd.DataFrame({"i": i.ravel().astype("int32"), "j": j.ravel().astype("int32"), "value": g.ravel()})


def blockwise_gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Gram matrix by a user function on blocks of rows: each Arrow
    batch gives its partial cross products, which are then summed per cell.
    The shuffle carries 81 numbers per batch, whatever the block sizes."""
    rows = _screened(spark, data_dir).select("distance", "day_of_week", "arr_delay")
    partial = user.map_batches(rows, _block_gram, "i int, j int, value double")
    return partial.groupBy("i", "j").agg(F.sum("value").alias("value"))


def delay_regression_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of arrival delay on distance / 1000 and day of week with standard
    errors, two-SE intervals and normal p-values."""
    return lm.ols_summary(spark, _delay_normals(spark, data_dir), lm.DELAY_TERMS)


def delay_coordinate_descent(
    spark: SparkSession, data_dir: str, tol: float = 0.001, max_sweeps: int = 11
) -> DataFrame:
    """Cyclic coordinate descent from zero on the one-pass Gram matrix."""
    b, sweeps, converged = lm.coordinate_descent(_delay_normals(spark, data_dir), tol, max_sweeps)
    rows = [(t, float(c), sweeps, converged) for t, c in zip(lm.DELAY_TERMS, b)]
    return spark.createDataFrame(rows, "term string, coefficient double, sweeps int, converged boolean")


def delay_gradient_descent(
    spark: SparkSession, data_dir: str, alpha: float = 0.4, tol: float = 0.001, max_steps: int = 100
) -> DataFrame:
    """Batch gradient descent trace from the one-pass Gram matrix."""
    trace = lm.gradient_descent(_delay_normals(spark, data_dir), alpha, tol, max_steps)
    schema = "step int, coefficients array<double>, rmse double, l1_change double"
    return spark.createDataFrame(trace, schema)


def ols_fit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the delay regression on all screened rows, score them, and report
    n, SSE, RMSE and R-squared per year (around each year's own mean)."""
    rows = _screened(spark, data_dir)
    b = lm.normal_equations(rows, lm.delay_features(), lm.delay_label()).solve()
    pred = lm.linear_prediction(b, lm.delay_features())
    y = lm.delay_label()
    sse, sst = sel.r_squared_parts(y, pred)
    per_year = rows.groupBy("year").agg(F.count(F.lit(1)).alias("n"), sse.alias("sse"), sst.alias("_sst"))
    return per_year.select(
        "year",
        "n",
        "sse",
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        F.when(F.col("_sst") != 0, 1 - F.col("sse") / F.col("_sst")).alias("r_squared"),
    )


def carrier_rows(spark: SparkSession, data_dir: str, carrier: str | None) -> DataFrame:
    """One carrier's flights with both delays present (the fold population)."""
    if carrier is None:
        carrier = busiest_carrier(spark, data_dir)
    return _flights(spark, data_dir).filter(
        (F.col("unique_carrier") == carrier) & F.col("arr_delay").isNotNull() & F.col("dep_delay").isNotNull()
    )


def kfold_assign(
    spark: SparkSession, data_dir: str, carrier: str | None = None, k: int = 10, seed: int = 42
) -> DataFrame:
    """Reproducible k folds of one carrier's complete flights."""
    rows = carrier_rows(spark, data_dir, carrier).select("flight_id")
    return sel.kfold_assign(rows, k, seed).select("flight_id", "fold")


def _fold_sql(population: str, seed: int = 42, k: int = 10) -> str:
    return f"""
WITH p AS ({population}),
h AS (SELECT flight_id, CAST(('0x' || substr(md5('{seed}:' || CAST(flight_id AS VARCHAR)), 1, 13)) AS BIGINT) AS h FROM p),
r AS (SELECT flight_id, row_number() OVER (ORDER BY h, flight_id) AS pos, count(*) OVER () AS n FROM h)
SELECT flight_id, CAST(ceil(pos / ceil(n / {k})) AS INTEGER) AS fold FROM r
"""


BUSIEST_CARRIER_SQL = "(SELECT unique_carrier FROM ontime GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"

KFOLD_ASSIGN_SQL = _fold_sql(
    "SELECT flight_id FROM ontime WHERE unique_carrier = "
    + BUSIEST_CARRIER_SQL
    + " AND arr_delay IS NOT NULL AND dep_delay IS NOT NULL"
)


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    carrier: str | None = None,
    k: int = 10,
    seed: int = 42,
    test_fold: int = 1,
) -> DataFrame:
    """Test set (one fold) and training set (the rest), stacked with a role."""
    return sel.holdout_split(kfold_assign(spark, data_dir, carrier, k, seed), test_fold)


HOLDOUT_SPLIT_SQL = (
    "SELECT flight_id, fold, CASE WHEN fold = 1 THEN 'test' ELSE 'train' END AS role FROM ("
    + KFOLD_ASSIGN_SQL
    + ")"
)


def ols_cross_validation(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Ten-fold cross-validated RMSE of the delay regression."""
    rows = _screened(spark, data_dir).select("flight_id", "arr_delay", "distance", "day_of_week")
    folded = sel.kfold_assign(rows, k, seed)
    out = sel.cross_validate_ols(folded, lm.delay_features(), lm.delay_label(), k)
    return spark.createDataFrame(out, "fold int, n_test bigint, rmse double")


def bootstrap_mean_delay(spark: SparkSession, data_dir: str, replicates: int = 20, seed: int = 42) -> DataFrame:
    """Poisson-bootstrap replicates of the mean arrival delay."""
    return sel.bootstrap_mean(_flights(spark, data_dir), "arr_delay", "flight_id", replicates, seed)


BOOTSTRAP_MEAN_DELAY_SQL = f"""
WITH x AS (
  SELECT r.replicate, arr_delay,
    CAST(('0x' || substr(md5('42:' || CAST(r.replicate AS VARCHAR) || ':' || CAST(flight_id AS VARCHAR)), 1, 13)) AS BIGINT)
      / 4503599627370496.0 AS u
  FROM ontime, (SELECT CAST(i AS INTEGER) AS replicate FROM range(1, 21) t(i)) r
  WHERE arr_delay IS NOT NULL
),
w AS (SELECT replicate, arr_delay, {sel.poisson_weight_sql('u')} AS w FROM x)
SELECT replicate, CAST(sum(w) AS BIGINT) AS weight,
  CASE WHEN sum(w) > 0 THEN sum(w * arr_delay) / sum(w) END AS mean
FROM w GROUP BY 1
"""

DRAW_TERMS = ["intercept", "x1", "x2", "x3"]


def draws_regression(draws: DataFrame, spark: SparkSession) -> DataFrame:
    """OLS of y on x1, x2, x3 with standard errors, intervals and p-values."""
    features = [F.lit(1.0), F.col("x1"), F.col("x2"), F.col("x3")]
    ne = lm.normal_equations(draws, features, F.col("y"))
    return lm.ols_summary(spark, ne, DRAW_TERMS)


def synthetic_regression_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit over all regression draws, to check that the
    generating coefficients are recovered within their intervals."""
    return draws_regression(read_table(spark, data_dir, "xy_draws"), spark)


DRAWS_SCHEMA = T.StructType([T.StructField(c, T.DoubleType()) for c in ("y", "x1", "x2", "x3")])


# With one numeric predictor and one factor the least-squares fit has a
# closed form: the slope is the pooled within-day covariance over the pooled
# within-day variance, and a row's fitted value is its day's mean delay plus
# the slope times its distance from the day's mean distance.
_SCREENED_ROWS = f"""
s AS (
  SELECT flight_id, year, day_of_week AS g, distance / 1000.0 AS x, CAST(arr_delay AS DOUBLE) AS y
  FROM ontime WHERE {SCREEN_SQL}
)"""

OLS_FIT_QUALITY_SQL = f"""
WITH {_SCREENED_ROWS},
d AS (SELECT g, avg(x) AS mx, avg(y) AS my FROM s GROUP BY g),
b AS (SELECT sum((s.x - d.mx) * (s.y - d.my)) / sum((s.x - d.mx) * (s.x - d.mx)) AS b FROM s JOIN d USING (g)),
p AS (SELECT s.year, s.y, d.my + b.b * (s.x - d.mx) AS pred FROM s JOIN d USING (g) CROSS JOIN b)
SELECT year, count(*) AS n, sum((y - pred) * (y - pred)) AS sse,
  sqrt(sum((y - pred) * (y - pred)) / count(*)) AS rmse,
  CASE WHEN var_pop(y) * count(*) <> 0 THEN 1 - sum((y - pred) * (y - pred)) / (var_pop(y) * count(*)) END AS r_squared
FROM p GROUP BY year
"""

OLS_CROSS_VALIDATION_SQL = f"""
WITH {_SCREENED_ROWS},
h AS (SELECT flight_id, CAST(('0x' || substr(md5('42:' || CAST(flight_id AS VARCHAR)), 1, 13)) AS BIGINT) AS h FROM s),
r AS (SELECT flight_id, row_number() OVER (ORDER BY h, flight_id) AS pos, count(*) OVER () AS n FROM h),
f AS (SELECT s.*, CAST(ceil(r.pos / ceil(r.n / 10)) AS INTEGER) AS fold FROM s JOIN r USING (flight_id)),
k AS (SELECT DISTINCT fold AS k FROM f),
t AS (
  SELECT k.k, f.g, count(*) AS n, sum(f.x) AS sx, sum(f.y) AS sy, sum(f.x * f.x) AS sxx, sum(f.x * f.y) AS sxy
  FROM k JOIN f ON f.fold <> k.k GROUP BY 1, 2
),
b AS (SELECT k, sum(sxy - sx * sy / n) / sum(sxx - sx * sx / n) AS b FROM t GROUP BY k)
SELECT f.fold, count(*) AS n_test,
  sqrt(avg(power(f.y - (t.sy / t.n + b.b * (f.x - t.sx / t.n)), 2))) AS rmse
FROM f JOIN t ON t.k = f.fold AND t.g = f.g JOIN b ON b.k = f.fold
GROUP BY f.fold
"""
