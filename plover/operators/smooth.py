"""Statistics behind smoothed plots: kernel densities, least-squares lines
with confidence bands, and local polynomial (loess) smoothers.

Each works on per-group sufficient statistics: rows are first collapsed to
one row per group and distinct x value (with counts and sums), so the
pairwise work - grid points against data values - grows with the number of
distinct values, not with the rows.  Grids are generated per group with
``sequence`` and ``explode``.  Only the default smoother's small matrices, one
set for each group, are solved in Python on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.models.distributions import t_quantile


def _grid(stats: DataFrame, by: Sequence[str], lo: str, hi: str, points: int) -> DataFrame:
    """``points`` equally spaced x values from ``lo`` to ``hi`` per group."""
    step = (F.col(hi) - F.col(lo)) / F.lit(float(points - 1))
    return stats.withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points)))).withColumn(
        "x", F.col(lo) + (F.col("point") - 1) * step
    )


def _pair(grid: DataFrame, values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Every grid point of a group with every collapsed value of the group.

    Without groups the grid (a fixed number of points, independent of the
    data) is broadcast to the values.
    """
    if by:
        return grid.join(values, list(by))
    return values.join(F.broadcast(grid.withColumn("_k", F.lit(0))), F.lit(0) == F.col("_k")).drop("_k")


def _t_reach(level: float):
    """Column function: Student's t quantile of a two-sided ``level`` for a column of degrees of freedom, null unless positive."""

    @F.pandas_udf("double")
    def reach(freedom: pd.Series) -> pd.Series:
        return freedom.map({d: t_quantile(0.5 + level / 2, d) for d in freedom.unique() if d > 0})

    return reach


def _pair_spread(points: DataFrame, values: DataFrame, by: Sequence[str], parts: int = 64) -> DataFrame:
    """The pairs of :func:`_pair` where the points are as many as the values: neither is broadcast, and a group is spread over ``parts`` keys."""
    near = points.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return near.join(values.withColumn("_part", F.pmod(F.xxhash64("_x"), F.lit(parts)).cast("int")), [*by, "_part"]).drop("_part")


#: Beyond so many bandwidths the Gaussian kernel is 0 in double precision.
KERNEL_REACH = 39.0


def kernel_density(df: DataFrame, by: Sequence[str], value: Column | str, points: int = 512) -> DataFrame:
    """Gaussian kernel density per group on ``points`` grid points.

    Bandwidth: ``0.9 min(sd, IQR / 1.34) n^(-1/5)``; when that minimum is 0,
    ``sd`` if positive, else the absolute common value, else 1.  The grid
    runs from ``min - 3 bw`` to ``max + 3 bw``.  Groups need n >= 2.

    Values and grid points meet by bands as wide as the kernel reaches, so a
    dominant group is spread over many tasks, and the more rows it has, the
    narrower its bands are.
    """
    v = F.col(value) if isinstance(value, str) else value
    base = df.select(*by, v.alias("_v")).filter(F.col("_v").isNotNull())
    for b in by:
        base = base.filter(F.col(b).isNotNull())
    stats = base.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp("_v").alias("_sd"),
        F.percentile("_v", [0.25, 0.75]).alias("_q"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    ).filter(F.col("_n") >= 2)
    iqr = (F.col("_q")[1] - F.col("_q")[0]) / 1.34
    small = F.least(F.col("_sd"), iqr)
    common = F.abs(F.col("_min"))
    lo = (
        F.when(small > 0, small)
        .when(F.col("_sd") > 0, F.col("_sd"))
        .when(common > 0, common)
        .otherwise(F.lit(1.0))
    )
    stats = stats.withColumn("bandwidth", 0.9 * lo * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    stats = stats.withColumn("_lo", F.col("_min") - 3 * F.col("bandwidth")).withColumn(
        "_hi", F.col("_max") + 3 * F.col("bandwidth")
    )
    stats = stats.select(*by, "_n", "bandwidth", "_lo", "_hi")
    band = lambda x: F.floor((x - F.col("_lo")) / (KERNEL_REACH * F.col("bandwidth")))
    grid = _grid(stats, by, "_lo", "_hi", points)
    near = grid.withColumn("_band", F.explode(F.sequence(band(F.col("x")) - 1, band(F.col("x")) + 1)))
    counts = base.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ends = stats.select(*by, "bandwidth", "_lo")
    banded = (counts.join(ends, list(by)) if by else counts.join(F.broadcast(ends), F.lit(True))).select(*by, "_v", "_c", band(F.col("_v")).alias("_band"))
    z = (F.col("x") - F.col("_v")) / F.col("bandwidth")
    phi = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    pairs = near.join(banded, [*by, "_band"], "left")
    return pairs.groupBy(*by, "point", "x", "bandwidth", "_n").agg(
        (F.sum(F.coalesce(F.col("_c") * phi, F.lit(0.0))) / (F.first("_n") * F.first("bandwidth"))).alias("density")
    ).select(*by, F.col("point").cast("int").alias("point"), "x", "density", "bandwidth")


def linear_smooth(
    df: DataFrame,
    by: Sequence[str],
    x: Column | str,
    y: Column | str,
    points: int = 80,
    level: float = 0.95,
) -> DataFrame:
    """Least-squares line per group at ``points`` x values from the
    smallest to the largest x, with a ``level`` confidence band:
    ``se = s sqrt(1/n + (x - mean x)^2 / Sxx)``, ``s^2 = RSS / (n - 2)``,
    band ``fit -+ t(n - 2) se``; se and band are null when n = 2.
    Groups need at least two distinct x values.

    The per-group moments come from one aggregate, and executors compute one
    t quantile for each group.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    base = df.select(*by, xc.cast("double").alias("_x"), yc.cast("double").alias("_y"))
    base = base.filter(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    for b in by:
        base = base.filter(F.col(b).isNotNull())
    stats = base.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("_x").alias("_nx"),
        F.avg("_x").alias("_mx"),
        F.regr_sxx("_y", "_x").alias("_sxx"),
        F.regr_sxy("_y", "_x").alias("_sxy"),
        F.regr_syy("_y", "_x").alias("_syy"),
        F.regr_slope("_y", "_x").alias("_b"),
        F.regr_intercept("_y", "_x").alias("_a"),
        F.min("_x").alias("_lo"),
        F.max("_x").alias("_hi"),
    ).filter(F.col("_nx") >= 2)
    stats = stats.withColumn("_t", _t_reach(level)((F.col("_n") - 2).cast("double")))
    rss = F.greatest(F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx"), F.lit(0.0))
    s = F.when(F.col("_n") > 2, F.sqrt(rss / (F.col("_n") - 2)))
    grid = _grid(stats, by, "_lo", "_hi", points)
    fit = F.col("_a") + F.col("_b") * F.col("x")
    se = s * F.sqrt(1.0 / F.col("_n") + F.pow(F.col("x") - F.col("_mx"), 2) / F.col("_sxx"))
    t = F.col("_t")
    return grid.select(
        *by,
        F.col("point").cast("int").alias("point"),
        "x",
        fit.alias("fit"),
        se.alias("se"),
        (fit - t * se).alias("lower"),
        (fit + t * se).alias("upper"),
    )


def _local_fits(pairs: DataFrame, by: Sequence[str], at: str) -> DataFrame:
    """The local quadratic fit at every point of ``pairs``, told apart by ``at``; the pairs have the point's ``x`` and neighbour count ``_q``.

    Besides ``fit`` returns what makes it linear in y: a row at distance ``u``
    from the point counts ``w(u) (_a0 + _a1 u + _a2 u^2)``, ``w`` being the tricube
    weight within ``_h``; ``_norm`` is the sum of the squares of these over all rows.
    """
    pairs = pairs.withColumn("_u", F.col("_x") - F.col("x"))
    pairs = pairs.withColumn("_d", F.abs("_u"))
    part = [*by, at]
    running = Window.partitionBy(*part).orderBy("_d").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*part)
    pairs = pairs.withColumn("_cum", F.sum("_c").over(running))
    pairs = pairs.withColumn("_h", F.min(F.when(F.col("_cum") >= F.col("_q"), F.col("_d"))).over(whole))
    r = F.col("_d") / F.col("_h")
    w = F.when(F.col("_d") < F.col("_h"), F.pow(1 - F.pow(r, 3), 3)).otherwise(F.lit(0.0))
    pairs = pairs.withColumn("_w", w)
    u, c, sy, wt = F.col("_u"), F.col("_c"), F.col("_sy"), F.col("_w")
    sums = [F.sum(wt * c * F.pow(u, k)).alias(f"S{k}") for k in range(5)]
    sums += [F.sum(wt * sy * F.pow(u, k)).alias(f"T{k}") for k in range(3)]
    sums += [F.sum(wt * wt * c * F.pow(u, k)).alias(f"R{k}") for k in range(5)]
    sums += [F.count_if(wt > 0).alias("_m"), F.any_value("_h").alias("_h")]
    m = pairs.groupBy(*dict.fromkeys([*part, "x"])).agg(*sums)
    S, T, R = ([F.col(f"{name}{k}") for k in range(n)] for name, n in (("S", 5), ("T", 3), ("R", 5)))
    minors = S[2] * S[4] - S[3] * S[3], S[2] * S[3] - S[1] * S[4], S[1] * S[3] - S[2] * S[2]
    det3, det2 = S[0] * minors[0] + S[1] * minors[1] + S[2] * minors[2], S[0] * S[2] - S[1] * S[1]
    none = F.lit(0.0)
    solved = (
        F.when((F.col("_m") >= 3) & (det3 != 0), F.array(*[v / det3 for v in minors]))
        .when((F.col("_m") >= 2) & (det2 != 0), F.array(S[2] / det2, -S[1] / det2, none))
        .when(S[0] > 0, F.array(1 / S[0], none, none))
    )
    m = m.withColumn("_a", solved).withColumns({f"_a{k}": F.col("_a")[k] for k in range(3)})
    A = [F.col(f"_a{k}") for k in range(3)]
    norm = A[0] * A[0] * R[0] + 2 * A[0] * A[1] * R[1] + (A[1] * A[1] + 2 * A[0] * A[2]) * R[2] + 2 * A[1] * A[2] * R[3] + A[2] * A[2] * R[4]
    fit = A[0] * T[0] + A[1] * T[1] + A[2] * T[2]
    return m.select(*dict.fromkeys([*part, "x"]), fit.alias("fit"), "_h", *A, norm.alias("_norm"))


#: Distinct x values on one side of a tile of the smoother's matrix.
TILE = 512


def _residual_freedom(fits: DataFrame, per_x: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group ``_s``, the residual standard error, and ``_dof``, the degrees of freedom of its t distribution.

    With L the operator that turns y into fits, both need the traces of
    ``A = (I - L)'(I - L)`` and ``A^2``. Rows of equal x have equal rows in L, so a matrix M
    over the distinct x values with their counts is enough. Its tiles are
    computed apart from each other: each is a product of two strips of L, which follow
    from the few numbers that :func:`_local_fits` gives for each x.
    """
    tile, same = TILE, F.lit(True)
    points = fits.withColumnsRenamed({b: f"_by_{b}" for b in by})
    for b in by:
        same = same & (F.col(b) == F.col(f"_by_{b}"))
    rows = per_x.join(points, same & (F.col("_x") == F.col("x"))).drop(*[f"_by_{b}" for b in by])
    group = Window.partitionBy(*by, F.lit(0))
    ranked = rows.withColumn("_tiles", F.ceil(F.count("*").over(group) / tile).cast("int"))
    tiles = F.flatten(F.transform(F.sequence(F.lit(1), F.col("_tiles")), lambda i: F.transform(F.sequence(F.lit(1), i), lambda j: F.struct(i.alias("i"), j.alias("j")))))
    spread = ranked.select(*by, "_x", "_c", "_h", "_a0", "_a1", "_a2", F.explode(tiles).alias("_t")).select("*", "_t.*").drop("_t")

    def traces(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_x")
        x, c, h, *a = (group[k].to_numpy(float) for k in ("_x", "_c", "_h", "_a0", "_a1", "_a2"))
        own = [slice((int(group[k].iloc[0]) - 1) * tile, int(group[k].iloc[0]) * tile) for k in ("i", "j")]

        def strip(at: slice, of: slice) -> np.ndarray:
            u = x[None, of] - x[at, None]
            near = np.maximum(1 - (np.abs(u) / h[at, None]) ** 3, 0) ** 3
            return near * (a[0][at, None] + u * (a[1][at, None] + u * a[2][at, None]))

        i, j = own
        m = strip(i, j) + strip(j, i).T
        for start in range(0, len(x), tile):
            at = slice(start, start + tile)
            m -= (c[at, None] * strip(at, i)).T @ strip(at, j)
        squares = float((c[i, None] * c[None, j] * m * m).sum())
        return pd.DataFrame({"_mc": [float((c[i] * np.diag(m)).sum()) if i == j else 0.0], "_mcmc": [squares if i == j else 2 * squares]})

    def of_tile(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        out = traces(group)
        for k, b in enumerate(by):
            out.insert(k, b, [key[k]])
        return out

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for b in by for f in [per_x.schema[b]]) + "_mc double, _mcmc double"
    sums = spread.groupBy(*by, "i", "j").applyInPandas(of_tile, schema).groupBy(*by).agg(F.sum("_mc").alias("_mc"), F.sum("_mcmc").alias("_mcmc"))
    squared = F.col("_syy") - 2 * F.col("fit") * F.col("_sy") + F.col("_c") * F.col("fit") * F.col("fit")
    left = rows.groupBy(*by).agg(F.sum("_c").alias("_n"), F.greatest(F.sum(squared), F.lit(0.0)).alias("_rss"), F.count_if(F.col("fit").isNull()).alias("_open"))
    both = left.join(sums, list(by)) if by else left.join(F.broadcast(sums), F.lit(True))  # without groups one row each
    tr, tr2 = F.col("_n") - F.col("_mc"), F.col("_n") - 2 * F.col("_mc") + F.col("_mcmc")
    sound = (F.col("_open") == 0) & (F.col("_n") >= 7) & (tr > 1e-8) & (tr2 > 0)
    return both.select(*by, F.when(sound, F.sqrt(F.col("_rss") / tr)).alias("_s"), F.when(sound, tr * tr / tr2).alias("_dof"))


def loess(
    df: DataFrame,
    by: Sequence[str],
    x: Column | str,
    y: Column | str,
    span: float = 0.75,
    points: int = 80,
    min_neighbours: int = 0,
    level: float | None = None,
) -> DataFrame:
    """Local quadratic regression per group at ``points`` grid points.

    At grid point p the neighbourhood radius h is the q-th smallest
    ``|x - p|`` with ``q = floor(span * n)`` (ties counted); rows get the
    tricube weight ``(1 - (|x - p| / h)^3)^3`` inside h.  The fit is the
    value at p of the weighted least-squares quadratic in ``x - p``; with
    fewer than three distinct weighted x values the weighted line, then the
    weighted mean.  Groups with ``q < min_neighbours`` are omitted.

    Rows are reduced to ``(group, x, count, sum y)`` first: the weights
    depend only on x, so every weighted moment is a sum over distinct x.
    The radius is a running count over the distances of one grid point, a
    window partitioned by group and point; the moment sums reuse that
    partitioning, and the 3 x 3 solve is done in column expressions.

    With a ``level`` (such as 0.95) the standard error ``se`` and a confidence band
    (``lower``, ``upper``) are added. They are null for groups under 7 rows, and
    where the fit at some x is undefined. The band's work grows with the cube of
    the number of distinct x values, not with the rows, so round x if it has more than
    some thousand values.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    base = df.select(*by, xc.cast("double").alias("_x"), yc.cast("double").alias("_y"))
    base = base.filter(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    for b in by:
        base = base.filter(F.col(b).isNotNull())
    squares = [] if level is None else [F.sum(F.col("_y") * F.col("_y")).alias("_syy")]
    per_x = base.groupBy(*by, "_x").agg(F.count(F.lit(1)).alias("_c"), F.sum("_y").alias("_sy"), *squares)
    stats = per_x.groupBy(*by).agg(
        F.sum("_c").alias("_n"), F.min("_x").alias("_lo"), F.max("_x").alias("_hi")
    ).withColumn("_q", F.floor(F.lit(span) * F.col("_n")))
    stats = stats.filter(F.col("_q") >= max(min_neighbours, 1))
    grid = _grid(stats, by, "_lo", "_hi", points).select(*by, "point", "x", "_q")
    fits = _local_fits(_pair(grid, per_x, by), by, "point")
    shown = [*by, F.col("point").cast("int").alias("point"), "x", "fit"]
    if level is None:
        return fits.select(*shown)
    own = per_x.select(*by, F.col("_x").alias("x"))
    own = own.join(stats.select(*by, "_q"), list(by)) if by else own.join(F.broadcast(stats.select("_q")), F.lit(True))
    freedom = _residual_freedom(_local_fits(_pair_spread(own, per_x, by), by, "x"), per_x, by).withColumn("_t", _t_reach(level)("_dof"))
    banded = fits.join(freedom, list(by)) if by else fits.join(F.broadcast(freedom), F.lit(True))
    se = F.col("_s") * F.sqrt(F.greatest("_norm", F.lit(0.0)))
    return banded.select(*shown, se.alias("se"), (F.col("fit") - F.col("_t") * se).alias("lower"), (F.col("fit") + F.col("_t") * se).alias("upper"))


BAND_COLUMNS = "point int, x double, fit double, se double, lower double, upper double"


def _group_schema(df: DataFrame, by: Sequence[str]) -> str:
    return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for b in by for f in [df.schema[b]]) + BAND_COLUMNS


def _band(x: np.ndarray, fit: np.ndarray, spread: np.ndarray, rss: float, tr: float, tr2: float, n: int, level: float) -> pd.DataFrame:
    """Points of one group with ``se = s * spread``, ``s^2 = rss / tr`` and Student's t for ``tr^2 / tr2`` degrees of freedom.

    ``tr`` and ``tr2`` are the traces of A and A^2, A being the squared residual
    operator. There is no band for fewer than 7 rows or without residual freedom.
    """
    se = reach = np.full(len(x), np.nan)
    if n >= 7 and tr > 1e-8 and tr2 > 0:
        se = math.sqrt(max(rss, 0.0) / tr) * spread
        reach = t_quantile(0.5 + level / 2, tr * tr / tr2) * se
    out = pd.DataFrame({"x": x, "fit": fit, "se": se, "lower": fit - reach, "upper": fit + reach}).astype(object)
    out = out.where(out.notna(), None)
    out.insert(0, "point", np.arange(1, len(x) + 1))
    return out


def _loess_row(at: float, x: np.ndarray, q: int) -> np.ndarray:
    """How much each row's y counts in the local quadratic fit at ``at``; not a number if no row is near enough."""
    d = np.abs(x - at)
    h = np.partition(d, q - 1)[q - 1]
    near = np.flatnonzero(d < h)
    row = np.zeros(len(x))
    if not len(near):
        return row * np.nan
    root = np.sqrt((1 - (d[near] / h) ** 3) ** 3)
    terms = np.vander((x[near] - at) / h, min(3, len(np.unique(x[near]))), increasing=True)
    row[near] = np.linalg.pinv(terms * root[:, None])[0] * root
    return row


def loess_band(
    df: DataFrame, by: Sequence[str], x: str, y: str, span: float = 0.75, points: int = 80, level: float = 0.95
) -> DataFrame:
    """Local quadratic regression as in :func:`loess`, with a ``level`` confidence band.

    The band needs the fit's dependence on every row at every row, a square
    matrix, so this is for groups of known, small size (see
    :func:`auto_smooth`). A null in ``by`` is a group; nulls in x or y are left out.
    """
    rows = df.select(*by, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")).dropna(subset=["_x", "_y"])

    def fit(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["_x", "_y"])
        at, value = group["_x"].to_numpy(), group["_y"].to_numpy()
        n, q = len(at), math.floor(span * len(at))
        if q < 1:
            return pd.DataFrame(columns=[*by, "point", "x", "fit", "se", "lower", "upper"])
        grid = np.linspace(at[0], at[-1], points)
        here = np.array([_loess_row(p, at, q) for p in grid])
        tr = tr2 = rss = 0.0
        if n >= 7:
            rest = np.eye(n) - np.array([_loess_row(p, at, q) for p in at])
            a = rest.T @ rest
            tr, tr2, rss = float(np.trace(a)), float((a * a).sum()), float(((rest @ value) ** 2).sum())
        out = _band(grid, here @ value, np.sqrt((here**2).sum(1)), rss, tr, tr2, n, level)
        for k, b in enumerate(by):
            out.insert(k, b, [key[k]] * points)
        return out

    return rows.groupBy(*by).applyInPandas(fit, _group_schema(rows, by))


def _spline_basis(x: Column, knots: Column, k: int, lo: Column, hi: Column) -> list[Column]:
    """Cubic regression-spline basis on x scaled to [0, 1]: 1, t, t^2, t^3
    and (t - knot)_+^3 for ``k`` interior knots (an array column)."""
    t = (x - lo) / F.when(hi > lo, hi - lo).otherwise(F.lit(1.0))
    cols = [F.lit(1.0), t, t * t, t * t * t]
    for j in range(k):
        kt = (F.element_at(knots, j + 1) - lo) / F.when(hi > lo, hi - lo).otherwise(F.lit(1.0))
        cols.append(F.when(t > kt, F.pow(t - kt, 3)).otherwise(F.lit(0.0)))
    return cols


def penalised_spline(
    df: DataFrame,
    by: Sequence[str],
    x: str,
    y: str,
    knots: int = 10,
    points: int = 80,
    lambdas: Sequence[float] = tuple(10.0**e for e in range(-12, 2)),
    min_rows: int = 1,
    level: float = 0.95,
) -> DataFrame:
    """Penalised cubic regression spline per group with a ``level`` confidence
    band, the smoothing parameter chosen by generalised cross-validation.

    Interior knots sit at the group's quantiles (``percentile_approx``).  One
    grouped aggregate gives each group's cross products of the basis and y;
    fit and band follow from these small matrices alone, which executors
    solve group by group.  Groups under ``min_rows`` rows are left out.  A null
    in ``by`` is a group.
    """
    base = df.select(*by, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")).dropna(subset=["_x", "_y"])
    probs = [(j + 1) / (knots + 1) for j in range(knots)]
    stats = base.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_x").alias("_lo"), F.max("_x").alias("_hi"),
        F.percentile_approx("_x", probs, 10000).alias("_knots"),
    ).filter(F.col("_n") >= min_rows).withColumnsRenamed({b: f"_by_{b}" for b in by})
    same = F.lit(True)
    for b in by:
        same = same & F.col(b).eqNullSafe(F.col(f"_by_{b}"))
    rows = base.join(stats, same)
    z = [*_spline_basis(F.col("_x"), F.col("_knots"), knots, F.col("_lo"), F.col("_hi")), F.col("_y")]
    size = len(z) - 1
    upper = np.triu_indices(size + 1)
    sums = F.array(*[F.sum(z[i] * z[j]) for i, j in zip(*upper)]).alias("_sums")
    grams = rows.groupBy(*by).agg(sums, *[F.any_value(c).alias(c) for c in ("_n", "_lo", "_hi", "_knots")])
    penalty = np.diag([0.0] * 4 + [1.0] * knots)

    def solve(g) -> pd.DataFrame:
        m = np.zeros((size + 1, size + 1))
        m[upper] = g["_sums"]
        m += np.triu(m, 1).T
        xtx, xty, yty, n = m[:size, :size], m[:size, size], m[size, size], g["_n"]
        best = None
        for lam in lambdas:
            inverse = np.linalg.inv(xtx + lam * n * penalty + 1e-10 * n * np.eye(size))
            beta, hat = inverse @ xty, inverse @ xtx
            rss = max(float(yty - 2 * beta @ xty + beta @ xtx @ beta), 0.0)
            gcv = n * rss / max(n - np.trace(hat), 1e-9) ** 2
            if best is None or gcv < best[0]:
                best = gcv, rss, beta, inverse, hat
        _, rss, beta, inverse, hat = best
        width = (g["_hi"] - g["_lo"]) or 1.0
        at = np.linspace(g["_lo"], g["_hi"], points)
        t = ((at - g["_lo"]) / width)[:, None]
        basis = np.hstack([t ** np.arange(4), np.maximum(t - (np.asarray(g["_knots"]) - g["_lo"]) / width, 0) ** 3])
        spread = np.sqrt(np.maximum(np.einsum("pi,ij,pj->p", basis, hat @ inverse, basis), 0))
        # The hat matrix H is symmetric and shares its non-zero eigenvalues with `hat`, so traces of powers of I - H follow.
        rest = np.eye(size) - hat
        squared = rest @ rest
        tr, tr2 = n - size + np.trace(squared), n - size + np.trace(squared @ squared)
        return _band(at, basis @ beta, spread, rss, float(tr), float(tr2), n, level)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for g in batch.to_dict("records"):
                out = solve(g)
                for k, b in enumerate(by):
                    out.insert(k, b, [None if pd.isna(g[b]) else g[b]] * points)
                yield out

    return grams.mapInPandas(fit, _group_schema(base, by))


def auto_smooth(
    df: DataFrame,
    by: Sequence[str],
    x: Column | str,
    y: Column | str,
    threshold: int = 1000,
    points: int = 80,
    min_spline_rows: int = 1,
) -> DataFrame:
    """The default scatter smoother, with a 95% confidence band: loess (span
    0.75) when the largest group has fewer than ``threshold`` rows, otherwise a
    penalised cubic regression spline for groups of ``min_spline_rows`` or
    more.  Adds ``method``."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    rows = df.select(*by, xc.alias("_sx"), yc.alias("_sy")).filter(F.col("_sx").isNotNull() & F.col("_sy").isNotNull())
    sizes = rows.groupBy(*by).count() if by else rows.groupBy().count()
    largest = sizes.agg(F.max("count")).first()[0] or 0
    if largest < threshold:
        return loess_band(rows, by, "_sx", "_sy", 0.75, points).withColumn("method", F.lit("loess"))
    return penalised_spline(rows, by, "_sx", "_sy", points=points, min_rows=min_spline_rows).withColumn("method", F.lit("spline"))
