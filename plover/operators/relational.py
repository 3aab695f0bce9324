"""General relational operators used across the jobs: grouped summaries,
frequency tables, factor codes, tagged unions, labels per group, extremes
with their positions, and comparisons against a table-wide aggregate.

Each is a few native DataFrame calls; they exist so the jobs state their
intent once and so the null handling is the same everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_medians(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Exact median of each column per group, each column skipping its own
    nulls; a group whose values are all null keeps a null median.  The
    partial aggregate holds value counts, not rows."""
    return df.groupBy(*keys).agg(*[F.median(c).alias(f"median_{c}") for c in cols])


def group_moments(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Count of non-null values, mean and sample standard deviation."""
    return df.groupBy(*keys).agg(
        F.count(col).alias("n"), F.avg(col).alias("mean"), F.stddev_samp(col).alias("sd")
    )


def top_frequencies(df: DataFrame, col: str, k: int, name: str = "count") -> DataFrame:
    """The ``k`` most frequent values with their counts and 1-based rank
    (ties by value).  A partial count, then a top-k."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(name))
    top = counts.orderBy(F.desc(name), F.asc(col)).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc(name), F.asc(col))).alias("rank"), col, name)


def encode_factor(df: DataFrame, col: str, code: str = "code") -> DataFrame:
    """Sorted distinct non-null levels with 1-based codes (the level table,
    one row per level, so its window is small)."""
    levels = df.select(col).filter(F.col(col).isNotNull()).distinct()
    return levels.select(col, F.row_number().over(Window.orderBy(col)).alias(code))


def union_tagged(frames: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Stack frames by column name, keeping duplicates, with a source tag."""
    out = None
    for name, frame in frames.items():
        tagged = frame.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no frames to stack")
    return out


def group_concat(df: DataFrame, keys: Sequence[str], cols: Sequence[str], order: Sequence[str], sep: str) -> DataFrame:
    """Per group, each column's values joined by ``sep`` in ``order``."""
    by = ", ".join(f"`{o}`" for o in order)
    literal = "'" + sep.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return df.groupBy(*keys).agg(
        *[F.expr(f"listagg(`{c}`, {literal}) WITHIN GROUP (ORDER BY {by})").alias(c) for c in cols]
    )


def arg_extrema(df: DataFrame, keys: Sequence[str], value: str, position: str) -> DataFrame:
    """Per group: smallest and largest value and the first position holding
    each; null values are ignored."""
    present = F.col(value).isNotNull()
    return df.groupBy(*keys).agg(
        F.min_by(position, F.when(present, F.struct(F.col(value), F.col(position)))).alias(f"min_{position}"),
        F.min(value).alias(f"min_{value}"),
        F.min_by(position, F.when(present, F.struct(-F.col(value), F.col(position)))).alias(f"max_{position}"),
        F.max(value).alias(f"max_{value}"),
    )


def filter_by_scalar(df: DataFrame, col: str, other: DataFrame, other_col: str, agg=F.min, op: str = ">=") -> DataFrame:
    """Rows whose ``col`` compares with an aggregate of another table, e.g.
    seasons no older than the first tracked season.  The aggregate is one
    row, attached by a broadcast join."""
    scalar = other.agg(agg(other_col).alias("_scalar"))
    cond = {">=": F.col(col) >= F.col("_scalar"), ">": F.col(col) > F.col("_scalar"),
            "<=": F.col(col) <= F.col("_scalar"), "<": F.col(col) < F.col("_scalar"),
            "=": F.col(col) == F.col("_scalar")}[op]
    return df.join(F.broadcast(scalar), cond, "inner").drop("_scalar")


def split_fields(line: Column, sep: str, positions: Sequence[int]) -> list[Column]:
    """Fields at 1-based ``positions`` of a line split at every ``sep``
    (quotes are not special); a missing field is null."""
    parts = F.split(line, sep if sep not in ".^$|?*+()[]{}\\" else "\\" + sep, -1)
    return [F.get(parts, p - 1) for p in positions]


def count_distinct_values(df: DataFrame, col: str, name: str = "distinct") -> DataFrame:
    """Exact number of distinct non-null values of a column."""
    return df.agg(F.count_distinct(col).alias(name))


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with no null in any of ``cols``."""
    return df.dropna(subset=list(cols))


def screen_rows(df: DataFrame, col: str, lo: float, hi: float, required: Sequence[str] = ()) -> DataFrame:
    """Complete cases on ``required`` with ``lo < col < hi`` (both strict)."""
    return drop_missing(df, [col, *required]).filter((F.col(col) > lo) & (F.col(col) < hi))


def broadcast_if_small(table: DataFrame, rows: int = 200_000) -> DataFrame:
    """The table with a broadcast hint if it has at most ``rows`` rows, which must be narrow; larger ones are shuffled.

    The table is counted up to that number, so it should be cheap to compute."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table
