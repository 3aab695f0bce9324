"""Exploratory-statistics jobs: the numbers behind the country-panel, gauge
level, terrain and delay plots (extremes, histograms, densities, facets,
ordered series, linear and loess smoothers, melted grids and contours)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.functions.scalar import clamp, time_of_day
from plover.operators import contours, relational, smooth, stats
from plover.session import read_table


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_panel")


def _levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "level_series")


# --- gauge levels -----------------------------------------------------------


def level_extreme_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and value of each gauge's lowest and highest level (earliest
    year on a tie)."""
    out = relational.arg_extrema(_levels(spark, data_dir), ["series_id"], "level", "year")
    return out.select("series_id", "min_year", "min_level", "max_year", "max_level")


LEVEL_EXTREME_YEARS_SQL = """
SELECT series_id,
  min(year) FILTER (WHERE level = mn) AS min_year, min(mn) AS min_level,
  min(year) FILTER (WHERE level = mx) AS max_year, min(mx) AS max_level
FROM (SELECT *, min(level) OVER (PARTITION BY series_id) AS mn, max(level) OVER (PARTITION BY series_id) AS mx
      FROM level_series)
GROUP BY series_id
"""


def level_histogram(spark: SparkSession, data_dir: str, breaks: list[float] | None = None) -> DataFrame:
    """Histogram of gauge levels per series in right-closed bins: given
    ``breaks``, or per series about ``ceil(log2(n) + 1)`` bins of a round
    width covering its range."""
    levels = _levels(spark, data_dir)
    if breaks:
        return stats.histogram(levels, ["series_id"], "level", breaks)
    return stats.sturges_histogram(levels, ["series_id"], "level")


# --- country panel ----------------------------------------------------------


def panel_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density of real GDP growth per country on 512 points."""
    return smooth.kernel_density(_panel(spark, data_dir), ["country"], "realgdpgr", 512)


PANEL_KERNEL_DENSITY_SQL = """
WITH v AS (SELECT country, realgdpgr AS v FROM country_panel WHERE country IS NOT NULL AND realgdpgr IS NOT NULL),
s AS (
  SELECT country, count(*) AS n, stddev_samp(v) AS sd, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
         min(v) AS mn, max(v) AS mx
  FROM v GROUP BY 1 HAVING count(*) >= 2
),
b AS (
  SELECT *, 0.9 * (CASE WHEN least(sd, (q3 - q1) / 1.34) > 0 THEN least(sd, (q3 - q1) / 1.34)
                        WHEN sd > 0 THEN sd WHEN abs(mn) > 0 THEN abs(mn) ELSE 1.0 END) * pow(n, -0.2) AS bw
  FROM s
),
g AS (
  SELECT country, n, bw, CAST(p AS INTEGER) AS point,
         (mn - 3 * bw) + (p - 1) * ((mx + 3 * bw) - (mn - 3 * bw)) / 511.0 AS x
  FROM b, range(1, 513) t(p)
)
SELECT g.country, g.point, g.x, sum(exp(-0.5 * pow((g.x - v.v) / g.bw, 2)) / sqrt(2 * pi())) / (g.n * g.bw) AS density,
       g.bw AS bandwidth
FROM g JOIN v ON g.country = v.country
GROUP BY g.country, g.point, g.x, g.n, g.bw
"""


def panel_facet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-by-decade panels with counts and ranges, including the empty
    panels of the two-factor layout.

    The decade levels form a small array (one entry per observed decade)
    that is attached to every country and exploded, then the per-panel
    aggregates are joined on; no row-level cross product is formed.
    """
    panel = _panel(spark, data_dir).filter(F.col("country").isNotNull())
    panel = panel.withColumn("decade", (10 * F.floor(F.col("year") / 10)).cast("int"))
    per_panel = panel.groupBy("country", "decade").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("realgdpgr").alias("min_growth"),
        F.max("realgdpgr").alias("max_growth"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
    )
    decades = panel.agg(F.array_sort(F.collect_set("decade")).alias("_decades"))
    countries = panel.select("country").distinct()
    layout = countries.join(F.broadcast(decades), how="inner").select(
        "country", F.explode("_decades").alias("decade")
    )
    return layout.join(per_panel, ["country", "decade"], "left").select(
        "country",
        "decade",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "min_growth",
        "max_growth",
        "min_year",
        "max_year",
    )


PANEL_FACET_SUMMARY_SQL = """
WITH p AS (SELECT *, CAST(10 * floor(year / 10) AS INTEGER) AS decade FROM country_panel WHERE country IS NOT NULL),
a AS (
  SELECT country, decade, count(*) AS n, min(realgdpgr) AS min_growth, max(realgdpgr) AS max_growth,
         min(year) AS min_year, max(year) AS max_year
  FROM p GROUP BY 1, 2
),
l AS (SELECT c.country, d.decade FROM (SELECT DISTINCT country FROM p) c, (SELECT DISTINCT decade FROM p) d)
SELECT l.country, l.decade, coalesce(a.n, 0) AS n, a.min_growth, a.max_growth, a.min_year, a.max_year
FROM l LEFT JOIN a ON l.country = a.country AND l.decade = a.decade
"""


def panel_linear_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of real GDP growth on year per country at 80
    points with a 95% confidence band."""
    return smooth.linear_smooth(_panel(spark, data_dir), ["country"], "year", "realgdpgr", 80, 0.95)


def panel_ordered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's points numbered in year order (ties by growth), as a
    line plot draws them; the window is per country."""
    panel = _panel(spark, data_dir).filter(F.col("country").isNotNull() & F.col("realgdpgr").isNotNull())
    w = Window.partitionBy("country").orderBy("year", "realgdpgr")
    return panel.select("country", F.row_number().over(w).alias("seq"), "year", "realgdpgr")


PANEL_ORDERED_SERIES_SQL = """
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY year, realgdpgr) AS INTEGER) AS seq, year, realgdpgr
FROM country_panel WHERE country IS NOT NULL AND realgdpgr IS NOT NULL
"""


def panel_loess_smooth(spark: SparkSession, data_dir: str, span: float = 0.75) -> DataFrame:
    """Local quadratic smoother of real GDP growth on year per country at
    80 points; countries with fewer than 3 neighbours are omitted."""
    return smooth.loess(_panel(spark, data_dir), ["country"], "year", "realgdpgr", span, 80, min_neighbours=3)


def delay_loess_by_time_of_day(spark: SparkSession, data_dir: str, span: float = 0.75, level: float | None = None) -> DataFrame:
    """Local quadratic smoother of censored departure delay against the
    scheduled time of day, 6 am to midnight, at 80 points; with a confidence
    band if a ``level`` is given."""
    flights = read_table(spark, data_dir, "ontime")
    rows = flights.select(
        time_of_day("crs_dep_time").alias("hour"), clamp("dep_delay", 0, 60).alias("delay")
    ).filter(F.col("hour").between(6, 24))
    return smooth.loess(rows, [], "hour", "delay", span, 80, level=level)


# --- terrain ----------------------------------------------------------------


def terrain_melt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide height matrices to long ``(grid_id, row_idx, col_idx, height)``."""
    terrain = read_table(spark, data_dir, "terrain")
    return terrain.select("grid_id", "row_idx", F.posexplode("heights").alias("_pos", "height")).select(
        "grid_id", "row_idx", (F.col("_pos") + 1).alias("col_idx"), "height"
    )


TERRAIN_MELT_SQL = """
SELECT grid_id, row_idx, CAST(generate_subscripts(heights, 1) AS INTEGER) AS col_idx, unnest(heights) AS height
FROM terrain
"""


def terrain_contours(spark: SparkSession, data_dir: str, levels: list[float] | None = None) -> DataFrame:
    """Iso-line segments of each height grid: at the given ``levels``, or by
    default at about ten round levels inside each grid's range."""
    terrain = read_table(spark, data_dir, "terrain")
    cell_table = contours.cells(terrain)
    if levels:
        lv = F.array(*[F.lit(float(v)) for v in levels])
        return contours.contour_segments(cell_table, ["grid_id"], lv)
    ranges = terrain.groupBy("grid_id").agg(F.min(F.array_min("heights")).alias("_lo"), F.max(F.array_max("heights")).alias("_hi"))
    with_levels = cell_table.join(ranges, "grid_id")
    return contours.contour_segments(
        with_levels, ["grid_id"], contours.pretty_levels(F.col("_lo"), F.col("_hi"), 10)
    )
