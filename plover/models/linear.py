"""Linear least squares from sufficient statistics.

One Spark aggregate computes the cross products ``Z'Z`` of the design and
response ``Z = [X, y]`` (the Gram matrix) in a single pass: each task sums
its rows into the few dozen accumulators and only those partial sums are
shuffled.  Everything else - the direct solve, standard errors, coordinate
descent, gradient descent and cross-validation - works on P x P matrices on
the Spark driver and never touches the rows again.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Terms of the delay regression, in design order.
DELAY_TERMS = ["intercept", "distance", "day2", "day3", "day4", "day5", "day6", "day7"]


def screen_condition() -> Column:
    """The model screen: arr_delay, distance and day_of_week present and
    -30 < arr_delay < 720 (both bounds strict, unlike ``between``)."""
    return (
        F.col("arr_delay").isNotNull()
        & F.col("distance").isNotNull()
        & F.col("day_of_week").isNotNull()
        & (F.col("arr_delay") > -30)
        & (F.col("arr_delay") < 720)
    )


def delay_features() -> list[Column]:
    """Intercept, distance in thousands of miles and dummies for days 2..7
    (Monday, day 1, is the baseline)."""
    dummies = [(F.col("day_of_week") == d).cast("double") for d in range(2, 8)]
    return [F.lit(1.0), F.col("distance") / 1000.0, *dummies]


def delay_label() -> Column:
    return F.col("arr_delay").cast("double")


def screened(flights: DataFrame) -> DataFrame:
    return flights.filter(screen_condition())


def design_rows(flights: DataFrame) -> DataFrame:
    """``(flight_id, features, label)`` for the screened flights."""
    return screened(flights).select(
        "flight_id", F.array(*delay_features()).alias("features"), delay_label().alias("label")
    )


def gram_sums(df: DataFrame, features: Sequence[Column], label: Column, by: Sequence[str] = ()) -> DataFrame:
    """One aggregate: ``g_i_j = sum(z_i z_j)`` for ``i <= j`` over ``z = [features, label]``,
    per group ``by``.  Partial sums are combined map-side, so the shuffle
    carries one row of accumulators per task and group."""
    z = [*features, label]
    sums = []
    for i in range(len(z)):
        for j in range(i, len(z)):
            sums.append(F.sum(z[i] * z[j]).alias(f"g_{i}_{j}"))
    return df.groupBy(*by).agg(*sums) if by else df.agg(*sums)


def gram_from_row(row, size: int) -> np.ndarray:
    """Symmetric matrix from one row of :func:`gram_sums`."""
    g = np.zeros((size, size))
    for i in range(size):
        for j in range(i, size):
            v = row[f"g_{i}_{j}"]
            g[i, j] = g[j, i] = 0.0 if v is None else float(v)
    return g


def gram_long(sums: DataFrame, size: int) -> DataFrame:
    """Gram sums as long rows ``(i, j, value)``, both triangles."""
    entries = []
    for i in range(size):
        for j in range(size):
            a, b = min(i, j), max(i, j)
            entries.append(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(f"g_{a}_{b}").alias("value")))
    return sums.select(F.explode(F.array(*entries)).alias("e")).select("e.i", "e.j", "e.value")


@dataclass(frozen=True)
class Normal:
    """Normal equations: ``xtx`` (P x P), ``xty`` (P), ``yty`` and ``n``."""

    xtx: np.ndarray
    xty: np.ndarray
    yty: float
    n: float

    @classmethod
    def from_gram(cls, g: np.ndarray) -> Normal:
        p = g.shape[0] - 1
        return cls(g[:p, :p], g[:p, p], float(g[p, p]), float(g[0, 0]))

    def __sub__(self, other: Normal) -> Normal:
        return Normal(self.xtx - other.xtx, self.xty - other.xty, self.yty - other.yty, self.n - other.n)

    def solve(self) -> np.ndarray:
        p = self.xtx.shape[0]
        if np.linalg.matrix_rank(self.xtx) < p:
            raise ValueError("the design is rank-deficient; its coefficients are not identified")
        return np.linalg.solve(self.xtx, self.xty)

    def sse(self, b: np.ndarray) -> float:
        """Sum of squared residuals of coefficients ``b`` on these rows."""
        return float(self.yty - 2.0 * b @ self.xty + b @ self.xtx @ b)


def normal_equations(df: DataFrame, features: Sequence[Column], label: Column) -> Normal:
    """Run the one-pass Gram aggregate and return the normal equations."""
    row = gram_sums(df, features, label).first()
    return Normal.from_gram(gram_from_row(row, len(features) + 1))


def normal_p_value(t: float) -> float:
    """Two-sided p-value of ``t`` under the standard normal."""
    return math.erfc(abs(t) / math.sqrt(2.0))


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("std_error", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("n", T.LongType()),
    ]
)


def term_estimates(spark: SparkSession, normal: Normal | None, terms: Sequence[str]) -> DataFrame:
    """``term``, ``coefficient``, ``std_error`` and ``n`` for rows that may not determine a fit.

    Coefficients are null while the rows don't determine them, standard errors
    also while there are no more rows than terms; None stands for no rows.
    """
    n = 0 if normal is None else int(round(normal.n))
    coefficients = errors = [None] * len(terms)
    if n and np.linalg.matrix_rank(normal.xtx) == len(terms):
        b = normal.solve()
        coefficients = b.tolist()
        if n > len(terms):
            variance = max(normal.sse(b), 0.0) / (n - len(terms))
            errors = np.sqrt(variance * np.diag(np.linalg.inv(normal.xtx))).tolist()
    return spark.createDataFrame([(t, b, e, n) for t, b, e in zip(terms, coefficients, errors)], "term string, coefficient double, std_error double, n bigint")


def ols_summary(spark: SparkSession, ne: Normal, terms: Sequence[str]) -> DataFrame:
    """Coefficients with standard errors (``s^2 = RSS / (n - P)``), intervals
    of two standard errors and normal p-values, one row per term."""
    b = ne.solve()
    p = len(terms)
    s2 = ne.sse(b) / (ne.n - p)
    cov = s2 * np.linalg.inv(ne.xtx)
    rows = []
    for k, term in enumerate(terms):
        se = math.sqrt(max(cov[k, k], 0.0))
        rows.append(
            (term, float(b[k]), se, float(b[k] - 2 * se), float(b[k] + 2 * se),
             normal_p_value(b[k] / se) if se > 0 else None, int(round(ne.n)))
        )
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def coordinate_descent(ne: Normal, tol: float = 0.001, max_sweeps: int = 11) -> tuple[np.ndarray, int, bool]:
    """Cyclic coordinate descent from zero on the normal equations.

    Each update sets ``b_j = (x_j'y - sum_{k != j} x_j'x_k b_k) / x_j'x_j``,
    which equals ``sum(x_j (y - X b + x_j b_j)) / sum(x_j^2)`` on the rows.
    Stops after the first sweep whose L1 change is at most ``tol`` or after
    ``max_sweeps`` sweeps.
    """
    p = ne.xtx.shape[0]
    b = np.zeros(p)
    for sweep in range(1, max_sweeps + 1):
        before = b.copy()
        for j in range(p):
            b[j] = (ne.xty[j] - ne.xtx[j] @ b + ne.xtx[j, j] * b[j]) / ne.xtx[j, j]
        if np.abs(b - before).sum() <= tol:
            return b, sweep, True
    return b, max_sweeps, False


def gradient_descent(
    ne: Normal, alpha: float = 0.4, tol: float = 0.001, max_steps: int = 100
) -> list[tuple[int, list[float], float, float]]:
    """Batch gradient descent from ``[mean(y), 0, ...]``.

    Step k: ``b_k = b_(k-1) - alpha X'(X b_(k-1) - y) / n``.  Returns the
    trace ``(step, coefficients, rmse, l1_change)`` until the first step with
    ``l1_change <= tol`` or ``max_steps``.
    """
    p = ne.xtx.shape[0]
    b = np.zeros(p)
    b[0] = ne.xty[0] / ne.n
    trace = []
    for step in range(1, max_steps + 1):
        grad = (ne.xtx @ b - ne.xty) / ne.n
        new = b - alpha * grad
        change = float(np.abs(new - b).sum())
        b = new
        rmse = math.sqrt(max(ne.sse(b), 0.0) / ne.n)
        trace.append((step, [float(x) for x in b], rmse, change))
        if change <= tol:
            break
    return trace


def linear_prediction(coefficients: Sequence[float], features: Sequence[Column]) -> Column:
    """``features . coefficients`` as one column expression (literals)."""
    terms = [F.lit(float(c)) * f for c, f in zip(coefficients, features)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out
