"""Iso-lines of height grids by marching squares.

A grid arrives as rows of a matrix ``(grid_id, row_idx, heights)``.  Each
matrix row is joined to the next one of the same grid, which gives every
cell its four corners without exploding single points; cells are then
expanded per contour level and the crossing points on the four cell edges
are found by linear interpolation, all in column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cells(grid_rows: DataFrame, grid: str = "grid_id", row: str = "row_idx", values: str = "heights") -> DataFrame:
    """One row per grid cell: top-left corner ``(row_idx, col_idx)`` and the
    corner heights ``z00`` (top left), ``z01`` (top right), ``z10`` (bottom
    left) and ``z11`` (bottom right).  Cells with a missing corner are
    dropped."""
    top = grid_rows.select(F.col(grid).alias("_g"), F.col(row).alias("_r"), F.col(values).alias("_top"))
    bottom = grid_rows.select(
        F.col(grid).alias("_g"), (F.col(row) - 1).alias("_r"), F.col(values).alias("_bottom")
    )
    pairs = top.join(bottom, ["_g", "_r"])
    width = F.least(F.size("_top"), F.size("_bottom"))
    cell = F.transform(
        F.sequence(F.lit(1), width - 1),
        lambda c: F.struct(
            c.alias("col_idx"),
            F.element_at("_top", c).alias("z00"),
            F.element_at("_top", c + 1).alias("z01"),
            F.element_at("_bottom", c).alias("z10"),
            F.element_at("_bottom", c + 1).alias("z11"),
        ),
    )
    out = pairs.filter(width >= 2).select(
        F.col("_g").alias(grid), F.col("_r").alias(row), F.explode(cell).alias("_c")
    ).select(grid, row, "_c.*")
    return out.dropna(subset=["z00", "z01", "z10", "z11"])


def pretty_levels(lo: Column, hi: Column, n: int = 10) -> Column:
    """About ``n`` round levels (steps of 1, 2 or 5 times a power of ten)
    inside ``[lo, hi]``, as an array column."""
    raw = (hi - lo) / F.lit(float(n))
    power = F.pow(F.lit(10.0), F.floor(F.log10(raw)))
    step = (
        F.when(raw <= power * 1.000000001, power)
        .when(raw <= 2 * power * 1.000000001, 2 * power)
        .when(raw <= 5 * power * 1.000000001, 5 * power)
        .otherwise(10 * power)
    )
    first = F.ceil(lo / step)
    last = F.floor(hi / step)
    return F.when(
        hi > lo, F.transform(F.sequence(first, last), lambda k: k * step)
    ).otherwise(F.array().cast("array<double>"))


def contour_segments(cell_table: DataFrame, by: Sequence[str], levels: Column) -> DataFrame:
    """Iso-line segments per cell and level.

    ``levels`` is an array column (per row, so levels may differ per grid).
    A corner at or above the level counts as above.  Saddle cells (four
    crossings) are split by the cell-centre mean.  Output: ``by``, level,
    cell ``row_idx``, ``col_idx``, segment number and its end points, with
    x the column index and y the row index.
    """
    lv = cell_table.withColumn("level", F.explode(levels))
    L = F.col("level")
    z00, z01, z10, z11 = (F.col(c) for c in ("z00", "z01", "z10", "z11"))
    r, c = F.col("row_idx").cast("double"), F.col("col_idx").cast("double")

    def edge(za, zb, dxa, dya, dxb, dyb):
        t = (L - za) / (zb - za)
        return F.when(
            (za >= L) != (zb >= L),
            F.struct(
                (c + F.lit(float(dxa)) + t * F.lit(float(dxb - dxa))).alias("x"),
                (r + F.lit(float(dya)) + t * F.lit(float(dyb - dya))).alias("y"),
            ),
        )

    top = edge(z00, z01, 0, 0, 1, 0)
    right = edge(z01, z11, 1, 0, 1, 1)
    bottom = edge(z10, z11, 0, 1, 1, 1)
    left = edge(z00, z10, 0, 0, 0, 1)
    pts = F.filter(F.array(top, right, bottom, left), lambda p: p.isNotNull())
    lv = lv.withColumn("_p", pts).filter(F.size("_p") >= 2)
    centre_above = ((z00 + z01 + z10 + z11) / 4) >= L
    same = centre_above == (z00 >= L)
    p = F.col("_p")
    two = F.array(F.struct(p[0].alias("a"), p[1].alias("b")))
    # four crossings in edge order top, right, bottom, left
    four = F.when(
        same,
        F.array(F.struct(p[0].alias("a"), p[1].alias("b")), F.struct(p[2].alias("a"), p[3].alias("b"))),
    ).otherwise(
        F.array(F.struct(p[3].alias("a"), p[0].alias("b")), F.struct(p[1].alias("a"), p[2].alias("b")))
    )
    segs = F.when(F.size(p) == 2, two).otherwise(four)
    out = lv.select(*by, "level", "row_idx", "col_idx", F.posexplode(segs).alias("segment", "_s"))
    return out.select(
        *by,
        "level",
        "row_idx",
        "col_idx",
        (F.col("segment") + 1).alias("segment"),
        F.col("_s.a.x").alias("x_from"),
        F.col("_s.a.y").alias("y_from"),
        F.col("_s.b.x").alias("x_to"),
        F.col("_s.b.y").alias("y_to"),
    )
