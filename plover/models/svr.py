"""Epsilon-insensitive support-vector regression with a polynomial kernel,
fitted in the primal with Spark aggregates, many models at once.

The inputs are one numeric feature ``x``, standardised on the training rows as
is the response, and one categorical feature with a 0/1 column per level. For
such inputs ``u`` the kernel ``(u'v + 1)^degree`` is an inner product of few
explicit features: powers of ``x``, and powers of ``x`` within the row's own level
(:func:`kernel_weights`). So a model is one polynomial per level, and
degree 1 is the linear SVR. It minimises

    0.5 |coefficients|^2 + C sum_i max(0, |y_i - f(x_i)| - epsilon).

The kink of the loss is smoothed over a width that shrinks, and damped Newton
steps are taken. Each step is one Spark job over the same cached rows:
a task evaluates all models on an Arrow batch with array operations and emits one
row of sums per level. The Newton systems, of a few unknowns per
level, are solved on the Spark driver, which holds the models anyway. A fit has
converged when, at the smallest width, a step promises to lower the objective by
less than a stated part of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class SvrModel:
    """One model of a search: its cost, held-out fold (0: none) and degree, then what the fit finds.

    ``b`` is the intercept, ``w[j - 1]`` belongs to the power j of x and
    ``v[level][j]`` to the power j of x within a level.
    """

    cost: float
    test_fold: int = 0
    degree: int = 1
    mx: float = 0.0
    sx: float = 1.0
    my: float = 0.0
    sy: float = 1.0
    b: float = 0.0
    w: np.ndarray = field(default_factory=lambda: np.zeros(0))
    v: dict[str, np.ndarray] = field(default_factory=dict)
    objective: float = math.inf
    converged: bool = False


def kernel_weights(degree: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the explicit features of ``(x x' + [same level] + 1)^degree``.

    The kernel equals ``sum_j a[j] (x x')^j + [same level] sum_j b[j] (x x')^j``;
    features are the powers of x times the root of their weight.
    """
    choose = np.array([math.comb(degree, j) for j in range(degree + 1)], float)
    return choose, choose * (2.0 ** np.arange(degree, -1, -1) - 1)


def collapse(df: DataFrame, x: str, level: str, y: str, fold: str | None = "fold") -> DataFrame:
    """Distinct ``(fold, x, level, y)`` with their row counts as ``weight``; rows with a null are left out."""
    rows = df.select(
        (F.col(fold) if fold else F.lit(1)).alias("fold"), F.col(x).cast("double").alias("x"),
        F.col(level).alias("level"), F.col(y).cast("double").alias("y"),
    ).dropna()
    return rows.groupBy("fold", "x", "level", "y").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def _standardise(rows: DataFrame, models: list[SvrModel]) -> None:
    w, x, y = F.col("weight"), F.col("x"), F.col("y")
    moments = {r[0]: np.array(r[1:], float) for r in rows.groupBy("fold").agg(
        F.sum(w), F.sum(w * x), F.sum(w * x * x), F.sum(w * y), F.sum(w * y * y)).collect()}
    for m in models:
        n, sx, sxx, sy, syy = sum((v for f, v in moments.items() if f != m.test_fold), np.zeros(5))
        if n < 2:
            raise ValueError(f"fewer than two training rows outside fold {m.test_fold}")
        m.mx, m.my = float(sx / n), float(sy / n)
        m.sx = math.sqrt(max(sxx / n - m.mx**2, 0.0)) or 1.0
        m.sy = math.sqrt(max(syy / n - m.my**2, 0.0)) or 1.0


class Grid:
    """The settings of all models as arrays, and their polynomials.

    Each model has its own scale of x. Rows are evaluated in one scale shared by
    all, so that residuals and sums are matrix products of the rows' powers of x.
    """

    def __init__(self, models: Sequence[SvrModel], polynomials: Sequence[np.ndarray], eps: float):
        self.eps, self.degree = eps, max(m.degree for m in models)
        self.cost, self.fold = np.array([m.cost for m in models]), np.array([m.test_fold for m in models])
        mx, sx, my, self.sy = (np.array([getattr(m, k) for m in models]) for k in ("mx", "sx", "my", "sy"))
        self.centre, self.spread = mx.mean(), sx.mean()
        top = 2 * self.degree + 1
        # shift[j, i] is the part of the shared power i in a model's own power j.
        self.shift = np.zeros((top, top, len(models)))
        for j in range(top):
            for i in range(j + 1):
                self.shift[j, i] = math.comb(j, i) * (self.spread / sx) ** i * ((self.centre - mx) / sx) ** (j - i)
        self.weights = np.zeros((polynomials[0].shape[1], self.degree + 2, len(models)))
        for k, poly in enumerate(polynomials):
            self.weights[:, 1:, k] = -poly.T @ self.shift[: len(poly), : self.degree + 1, k]
        self.weights[:, 0], self.weights[:, 1] = 1 / self.sy, self.weights[:, 1] - my / self.sy

    def blocks(self, batch: pd.DataFrame, size: int = 256) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
        """Level, place, design (y and the powers of x) and residuals under every model of short runs of rows, which are sorted by level."""
        code, x = batch["code"].to_numpy(), (batch["x"].to_numpy() - self.centre) / self.spread
        design = np.column_stack([batch["y"].to_numpy(), x[:, None] ** np.arange(2 * self.degree + 1)])
        starts = np.flatnonzero(np.diff(code, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(code)]):
            for at in range(start, end, size):  # short runs stay in the processor's cache
                run = slice(at, min(at + size, end))
                yield code[at], run, design[run], design[run, : self.degree + 2] @ self.weights[code[at]]

    def newton_sums(self, design: np.ndarray, r: np.ndarray, c: np.ndarray, delta: np.ndarray) -> np.ndarray:
        """Sums over rows by kind and model, with the weights ``c``.

        These are the smoothed loss, the loss, and the first and second
        derivatives times the shared powers of x.
        """
        size = np.abs(r)
        z = np.maximum(size - self.eps, 0)
        slope = np.minimum(z / delta, 1)
        # Beyond the band the loss is straight; the curvature of reweighted least squares keeps steps short there.
        bend = c * (z > 0) / np.where(z >= delta, np.maximum(size, delta), delta)
        powers = design[:, 1:].T
        smooth = np.einsum("rm,rm,rm->m", c, slope, z - slope * (delta / 2))
        first = np.copysign(c * slope, r)
        return np.vstack([smooth, np.einsum("rm,rm->m", c, z), powers[: self.degree + 1] @ first, powers @ bend])

    def in_own_scale(self, sums: np.ndarray) -> np.ndarray:
        """The sums of :meth:`newton_sums` by level, with each model's own powers of x; by level, model and kind."""
        d = self.degree + 1
        first = np.einsum("jim,lim->lmj", self.shift[:d, :d], sums[:, 2 : 2 + d])
        bend = np.einsum("jim,lim->lmj", self.shift, sums[:, 2 + d :])
        return np.concatenate([sums[:, :2].transpose(0, 2, 1), first, bend], axis=2)


class Newton:
    """Damped Newton steps of one model; a step that raises the smoothed objective is taken back and shortened."""

    def __init__(self, model: SvrModel, levels: int):
        d = self.degree = model.degree
        a, b = kernel_weights(d)
        self.ra, self.rb = np.sqrt(a), np.sqrt(b[:d])
        self.ra[0] = 1.0  # the intercept is free, so the kernel's own constant adds nothing
        self.at = self.trial = (np.zeros(d + 1), np.zeros((levels, d)))
        self.best, self.damping, self.width = None, 1e-3, 0

    def polynomials(self) -> np.ndarray:
        """Coefficients of the trial point by power and level."""
        g, v = self.trial
        out = np.repeat((self.ra * g)[:, None], len(v), axis=1)
        out[:-1] += (v * self.rb).T
        return out

    def judge(self, sums: np.ndarray, degree: int) -> None:
        """Keep the trial point if its ``sums`` show a lower smoothed objective, else shorten the next step."""
        d, (g, v) = self.degree, self.trial
        first, second = sums[:, 2 : 3 + d], sums[:, 3 + degree : 4 + degree + 2 * d]
        norm = 0.5 * float(g[1:] @ g[1:] + (v * v).sum())
        smooth, loss = sums[:, :2].sum(0)
        if self.best is None or norm + smooth <= self.best[0]:
            grad = np.append(0.0, g[1:]) - self.ra * first.sum(0), v - self.rb * first[:, :d]
            self.damping = max(self.damping / 4, 1e-9)
            self.at, self.best, self.objective = self.trial, (norm + smooth, grad, second), float(norm + loss)
        else:
            self.damping *= 6

    def step(self) -> float:
        """Set the next trial point and return the decrease expected of it; the levels' coefficients are solved for first."""
        (_, (gg, gv), second), d = self.best, self.degree
        powers = np.add.outer(np.arange(d + 1), np.arange(d + 1))
        h = second[:, powers]
        shared = h.sum(0) * np.outer(self.ra, self.ra) + np.diag([1e-9] + [1.0] * d)
        cross = h[:, :, :d] * np.outer(self.ra, self.rb)
        own = h[:, :d, :d] * np.outer(self.rb, self.rb) + np.eye(d)
        shared[np.diag_indices(d + 1)] *= 1 + self.damping
        own[:, np.arange(d), np.arange(d)] *= 1 + self.damping
        solved = np.linalg.solve(own, np.concatenate([cross.transpose(0, 2, 1), gv[:, :, None]], axis=2))
        left = shared - np.einsum("lij,ljk->ik", cross, solved[:, :, :-1])
        dg = np.linalg.lstsq(left, gg - np.einsum("lij,lj->i", cross, solved[:, :, -1]), rcond=None)[0]
        dv = solved[:, :, -1] - solved[:, :, :-1] @ dg
        self.trial = self.at[0] - dg, self.at[1] - dv
        return 0.5 * float(gg @ dg + (gv * dv).sum())

    def advance(self, sums: np.ndarray, degree: int, tolerance: float) -> None:
        """Take in the sums of the trial point and set the next one, with a smaller smoothing width once this one is settled."""
        self.judge(sums, degree)
        if self.step() <= tolerance * self.best[0]:
            self.trial, self.best, self.damping, self.width = self.at, None, 1e-3, self.width + 1


def _with_codes(rows: DataFrame, levels: list[str]) -> DataFrame:
    codes = rows.sparkSession.createDataFrame(list(enumerate(levels)), "code int, level string")
    return rows.join(F.broadcast(codes), "level").select("fold", "x", "code", "y", "weight")


def _training_rows(rows: DataFrame, levels: list[str], folds: list[int]) -> DataFrame:
    """Distinct ``(code, x, y)`` with the weight outside each of ``folds``.

    Rows that differ only in their fold have the same residuals, so they are
    evaluated once. A level lies in few partitions, so tasks send few sums."""
    outside = [F.sum(F.when(F.col("fold") != f, F.col("weight")).otherwise(0.0)).alias(f"outside_{f}") for f in folds]
    distinct = _with_codes(rows, levels).groupBy("code", "x", "y").agg(*outside)
    return distinct.repartitionByRange("code", "x", "y").sortWithinPartitions("code")


def _newton_pass(rows: DataFrame, grid: Grid, delta: np.ndarray) -> np.ndarray:
    """Sums of one pass by level, model and kind; tasks emit one row per level that they saw."""
    outside = [f"outside_{f}" for f in np.unique(grid.fold)]
    column = np.unique(grid.fold, return_inverse=True)[1]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            weight = batch[outside].to_numpy()
            for level, run, design, r in grid.blocks(batch):
                sums = grid.newton_sums(design, r, weight[run][:, column] * grid.cost, delta)
                total[level] = total[level] + sums if level in total else sums
        yield pd.DataFrame({"level": list(total), "sums": [t.tobytes() for t in total.values()]})

    out = np.zeros((len(grid.weights), 4 + 3 * grid.degree, len(grid.cost)))
    for level, sums in rows.mapInPandas(add, "level int, sums binary").collect():
        out[level] += np.frombuffer(sums).reshape(out.shape[1:])
    return grid.in_own_scale(out)


def fit_models(
    rows: DataFrame,
    models: list[SvrModel],
    eps: float = 0.1,
    widths: Sequence[float] = (1.0, 0.1, 0.01),
    tolerance: float = 1e-4,
    max_passes: int = 150,
) -> list[SvrModel]:
    """Fit all ``models`` on their training folds of the collapsed ``rows`` (from :func:`collapse`).

    Each model goes through the smoothing ``widths`` at its own pace. A model
    that isn't done after ``max_passes`` has ``converged`` false. The driver
    holds one small polynomial per model and level, so the categorical feature
    has to be one whose coefficients fit in memory, like airports.
    """
    levels = sorted(r[0] for r in rows.select("level").distinct().collect())
    _standardise(rows, models)
    coded = _training_rows(rows, levels, sorted({m.test_fold for m in models})).persist()
    try:
        fits, active = [Newton(m, len(levels)) for m in models], list(range(len(models)))
        for _ in range(max_passes):
            grid = Grid([models[i] for i in active], [fits[i].polynomials() for i in active], eps)
            sums = _newton_pass(coded, grid, np.array([widths[fits[i].width] for i in active]))
            for k, i in enumerate(active):
                fits[i].advance(sums[:, k], grid.degree, tolerance)
            active = [i for i in active if fits[i].width < len(widths)]
            if not active:
                break
    finally:
        coded.unpersist()
    for i, (m, fit) in enumerate(zip(models, fits)):
        shared, own = fit.at
        m.b, m.w, m.v = float(shared[0]), shared[1:], dict(zip(levels, own))
        m.objective, m.converged = fit.objective, i not in active
    return models


def held_out_rmse(rows: DataFrame, models: list[SvrModel]) -> list[tuple[float, float]]:
    """Per model: rows and RMSE, in the response's units, on its test fold. Levels without training rows have coefficients 0."""
    levels = sorted(models[0].v)
    fits = [Newton(m, len(levels)) for m in models]
    for m, fit in zip(models, fits):
        fit.trial = np.append(m.b, m.w), np.array([m.v[level] for level in levels])
    grid = Grid(models, [fit.polynomials() for fit in fits], 0.0)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sse = np.zeros(len(models)), np.zeros(len(models))
        for batch in batches:
            batch = batch.sort_values("code")
            fold, weight = batch["fold"].to_numpy()[:, None], batch["weight"].to_numpy()[:, None]
            for _, run, _, r in grid.blocks(batch):
                held_out = weight[run] * (fold[run] == grid.fold)
                n += held_out.sum(0)
                sse += (held_out * (r * grid.sy) ** 2).sum(0)
        yield pd.DataFrame({"model": range(len(models)), "n": n, "sse": sse})

    parts = _with_codes(rows, levels).mapInPandas(add, "model int, n double, sse double")
    sums = parts.groupBy("model").agg(F.sum("n").alias("n"), F.sum("sse").alias("sse")).orderBy("model").collect()
    return [(r["n"], math.sqrt(r["sse"] / r["n"]) if r["n"] else math.nan) for r in sums]
