"""Exact order statistics, quantiles, box plots and histograms.

All exact statistics here work on *value counts*: rows are first reduced to
``(group, value, count)`` with a partial (map-side) aggregate, so a group
with a third of all rows still shrinks to one entry per distinct value
before any shuffle, and no task ever holds a group's raw rows.  Ranks are
then read off a running count over the sorted distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, by: Sequence[str], value: Column | str, name: str = "v") -> DataFrame:
    """``(by..., v, c)``: how often each non-null value occurs per group."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        df.select(*by, v.alias(name))
        .filter(F.col(name).isNotNull())
        .groupBy(*by, name)
        .agg(F.count(F.lit(1)).alias("c"))
    )


def with_ranks(counts: DataFrame, by: Sequence[str], v: str = "v") -> DataFrame:
    """Add ``cum`` (rows up to and including this value) and ``n`` (rows in
    the group) to a value-count table."""
    w = Window.partitionBy(*by).orderBy(v).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(*by)
    return counts.withColumn("cum", F.sum("c").over(w)).withColumn("n", F.sum("c").over(total))


def kth(rank: Column, v: str = "v") -> Column:
    """Aggregate: the ``rank``-th smallest value (1-based) of the group, on a
    table from :func:`with_ranks`."""
    return F.min(F.when(F.col("cum") >= rank, F.col(v)))


def interpolate(lo: Column, hi: Column, frac: Column) -> Column:
    return lo + (hi - lo) * frac


def quantile_parts(p: float) -> tuple[Column, Column, Column]:
    """Ranks and weight of the type-7 quantile: position ``1 + p (n - 1)``."""
    pos = F.lit(1.0) + F.lit(p) * (F.col("n") - 1)
    return F.floor(pos), F.ceil(pos), pos - F.floor(pos)


def quantile(p: float, v: str = "v") -> Column:
    """Aggregate: quantile ``p`` by linear interpolation between order
    statistics (``1 + p (n - 1)``), on a table from :func:`with_ranks`."""
    lo, hi, frac = quantile_parts(p)
    return interpolate(kth(lo, v).cast("double"), kth(hi, v).cast("double"), F.first(frac))


def median(v: str = "v") -> Column:
    return quantile(0.5, v)


def as_double(c: Column) -> Column:
    return c.cast("double")


def five_number(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Tukey's five numbers per group: min, lower hinge, median, upper hinge,
    max, with hinge depth ``d = floor((n + 3) / 2) / 2``."""
    ranked = with_ranks(value_counts(df, by, value), by)
    n = F.col("n")
    d = F.floor((n + 3) / 2) / 2
    fd, cd = F.floor(d), F.ceil(d)
    return ranked.groupBy(*by).agg(
        as_double(kth(F.lit(1))).alias("min"),
        ((as_double(kth(fd)) + as_double(kth(cd))) / 2).alias("lower_hinge"),
        median().alias("median"),
        ((as_double(kth(n + 1 - fd)) + as_double(kth(n + 1 - cd))) / 2).alias("upper_hinge"),
        as_double(kth(n)).alias("max"),
    )


def boxplot_stats(df: DataFrame, by: Sequence[str], value: Column | str) -> DataFrame:
    """Box-plot numbers per group: n, quartiles (type 7), whiskers at the
    most extreme values within 1.5 IQR of the box, and the outlier count.

    Quartiles are computed as window aggregates over each group's value
    counts, so the whisker pass that follows reuses the same partitioning and
    needs no join and no second shuffle.
    """
    ranked = with_ranks(value_counts(df, by, value), by)
    g = Window.partitionBy(*by)
    cols = {}
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        lo, hi, frac = quantile_parts(p)
        xlo = F.min(F.when(F.col("cum") >= lo, F.col("v"))).over(g).cast("double")
        xhi = F.min(F.when(F.col("cum") >= hi, F.col("v"))).over(g).cast("double")
        cols[name] = interpolate(xlo, xhi, frac)
    boxed = ranked.withColumns(cols)
    iqr = F.col("q3") - F.col("q1")
    boxed = boxed.withColumn("_lf", F.col("q1") - 1.5 * iqr).withColumn("_uf", F.col("q3") + 1.5 * iqr)
    return boxed.groupBy(*by).agg(
        F.first("n").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("v") >= F.col("_lf"), F.col("v"))).cast("double").alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("_uf"), F.col("v"))).cast("double").alias("upper_whisker"),
        # A value lies below the lower whisker exactly when it lies below the
        # lower fence (the whisker is the smallest value at or above it), and
        # likewise above, so outliers are counted in the same pass.
        F.sum(
            F.when((F.col("v") < F.col("_lf")) | (F.col("v") > F.col("_uf")), F.col("c")).otherwise(0)
        ).cast("bigint").alias("outliers"),
    )


def right_closed_bin(y: Column, edges: Sequence[float]) -> Column:
    """Bin number of ``y`` for increasing ``edges`` e0 < ... < ek: bin i holds
    (e(i-1), e(i)], bin 1 also e0; null outside [e0, ek].

    Built as a balanced tree of comparisons, so a row costs log2(k) tests.
    """
    edges = [float(e) for e in edges]
    if any(b <= a for a, b in zip(edges, edges[1:])) or len(edges) < 2:
        raise ValueError("breaks must be at least two strictly increasing numbers")

    def tree(lo: int, hi: int) -> Column:  # bins lo..hi, y known in (e[lo-1], e[hi]]
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(y <= F.lit(edges[mid]), tree(lo, mid)).otherwise(tree(mid + 1, hi))

    k = len(edges) - 1
    return F.when((y >= F.lit(edges[0])) & (y <= F.lit(edges[-1])), tree(1, k))


def histogram(df: DataFrame, by: Sequence[str], value: Column | str, edges: Sequence[float]) -> DataFrame:
    """Counts in right-closed bins per group, zero counts included.

    One row per group having a non-null value and per bin 1..k, with the
    bin's ``lower`` and ``upper`` edge.  The zero fill needs no join: each
    group's at most k non-empty bins are gathered into a small map and the
    k bins are generated from it.
    """
    y = F.col(value) if isinstance(value, str) else value
    k = len(edges) - 1
    binned = df.select(*by, y.alias("_y")).filter(F.col("_y").isNotNull())
    binned = binned.withColumn("_bin", right_closed_bin(F.col("_y"), edges))
    per_bin = binned.groupBy(*by, "_bin").agg(F.count(F.lit(1)).alias("_n"))
    per_group = per_bin.groupBy(*by).agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("_bin").isNotNull(), F.struct("_bin", "_n")))
        ).alias("_m")
    )
    lowers = F.array(*[F.lit(float(e)) for e in edges[:-1]])
    uppers = F.array(*[F.lit(float(e)) for e in edges[1:]])
    return (
        per_group.select(*by, "_m", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("bin"))
        .select(
            *by,
            "bin",
            F.element_at(lowers, F.col("bin")).alias("lower"),
            F.element_at(uppers, F.col("bin")).alias("upper"),
            F.coalesce(F.element_at("_m", F.col("bin")), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def sturges_histogram(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Histogram with per-group default bins: about ``ceil(log2(n) + 1)``
    equal bins of a round width covering the group's range.

    The per-group edges are computed from one aggregate of count, min and
    max, joined back on the group key (one row per group).
    """
    y = F.col(value)
    base = df.select(*by, y.alias("_y")).filter(F.col("_y").isNotNull())
    stats = base.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_y").alias("_lo"), F.max("_y").alias("_hi")
    )
    k = F.greatest(F.ceil(F.log2(F.col("_n")) + 1), F.lit(1))
    raw = (F.col("_hi") - F.col("_lo")) / k
    power = F.pow(F.lit(10.0), F.floor(F.log10(raw)))
    step = (
        F.when(raw <= 0, F.lit(1.0))
        .when(raw <= power * 1.000000001, power)
        .when(raw <= 2 * power * 1.000000001, 2 * power)
        .when(raw <= 5 * power * 1.000000001, 5 * power)
        .otherwise(10 * power)
    )
    stats = stats.withColumn("_w", step)
    stats = stats.withColumn("_e0", F.floor(F.col("_lo") / F.col("_w")) * F.col("_w"))
    stats = stats.withColumn(
        "_k", F.greatest(F.ceil((F.col("_hi") - F.col("_e0")) / F.col("_w")), F.lit(1)).cast("int")
    )
    joined = base.join(stats, list(by))
    binned = joined.withColumn(
        "_bin",
        # clamp to 1.._k: the last edge covers the maximum by construction,
        # so a larger index can only come from rounding
        F.least(F.greatest(F.ceil((F.col("_y") - F.col("_e0")) / F.col("_w")), F.lit(1)), F.col("_k")).cast("int"),
    )
    per_bin = binned.groupBy(*by, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    per_group = per_bin.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("_bin", "_c"))).alias("_m"))
    full = per_group.join(stats, list(by)).select(
        *by, "_m", "_e0", "_w", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("bin")
    )
    return full.select(
        *by,
        "bin",
        (F.col("_e0") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        (F.col("_e0") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce(F.element_at("_m", F.col("bin")), F.lit(0)).cast("bigint").alias("count"),
    )
