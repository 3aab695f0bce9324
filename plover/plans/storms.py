"""Storm-track jobs: cleaning, per-season counts, damage against wind,
season labels and panels, track segments, wind cells, tiles, the column
summary and seasons with jitter."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.functions import scalar as fx
from plover.operators import ordering, relational, stats
from plover.operators.ranks import values_at
from plover.session import read_table, run_dir

UNNAMED = ["UNNAMED", "NONAME:UNNAMED"]  # names that mark an unnamed storm
# The map box of the North Atlantic track plot: longitude and latitude limits.
ATLANTIC_BOX = {"lon_min": -138.0, "lon_max": -20.0, "lat_min": 3.0, "lat_max": 55.0}
# Wind bands of the tile map, in knots: tropical-storm and hurricane-category
# thresholds (34, 64, 83, 96, 113, 137) between a calm floor and a cap.
WIND_BREAKS = [0.0, 34.0, 64.0, 83.0, 96.0, 113.0, 137.0, 200.0]

NUMERIC_COLUMNS = [
    "season", "num", "latitude", "longitude", "wind_kt", "pressure_mb", "degrees_north", "deegrees_east",
]


def _fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "storm_fixes")


def clean_fixes(fixes: DataFrame) -> DataFrame:
    """Drop sentinel positions (-999), calm or unrecorded wind (0 or null)
    and unnamed storms (a null name is kept); remove every space from the
    basin code (the North Atlantic becomes the text NA); add the storm key
    ``name.season`` (null name written NA) and the English month name."""
    kept = fixes.filter(
        (F.col("latitude") > -999)
        & (F.col("longitude") > -999)
        & (F.col("wind_kt") > 0)
        & fx.not_in_keep_null("name", UNNAMED)
    )
    return kept.withColumns(
        {
            "basin": fx.strip_spaces("basin"),
            "storm_key": fx.paste(["name", "season"], "."),
            "month_name": fx.month_name(fx.month_number_from_iso("iso_time")),
        }
    )


CLEAN_COLUMNS = [
    "serial_num", "season", "num", "basin", "sub_basin", "name", "iso_time", "nature", "latitude",
    "longitude", "wind_kt", "pressure_mb", "degrees_north", "deegrees_east", "storm_key", "month_name",
]

CLEAN_FIXES_SQL = """
SELECT serial_num, season, num, replace(basin, ' ', '') AS basin, sub_basin, name, iso_time, nature,
  latitude, longitude, wind_kt, pressure_mb, degrees_north, deegrees_east,
  coalesce(name, 'NA') || '.' || CAST(season AS VARCHAR) AS storm_key,
  CASE CAST(substr(iso_time, 6, 2) AS INTEGER)
    WHEN 1 THEN 'January' WHEN 2 THEN 'February' WHEN 3 THEN 'March' WHEN 4 THEN 'April'
    WHEN 5 THEN 'May' WHEN 6 THEN 'June' WHEN 7 THEN 'July' WHEN 8 THEN 'August'
    WHEN 9 THEN 'September' WHEN 10 THEN 'October' WHEN 11 THEN 'November' WHEN 12 THEN 'December' END
    AS month_name
FROM storm_fixes
WHERE latitude > -999 AND longitude > -999 AND wind_kt > 0
  AND (name IS NULL OR name NOT IN ('UNNAMED', 'NONAME:UNNAMED'))
"""


def storm_track_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw storm fixes and write the cleaned table (Parquet,
    one new folder per run); returns the written table."""
    out = run_dir(spark, "storm_track_clean", out_dir)
    clean_fixes(_fixes(spark, data_dir)).select(*CLEAN_COLUMNS).write.parquet(out)
    return spark.read.parquet(out)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_fixes(_fixes(spark, data_dir))


def storm_season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of cleaned fixes per season and basin."""
    return _clean(spark, data_dir).groupBy("season", "basin").agg(F.count(F.lit(1)).alias("fixes"))


STORM_SEASON_COUNTS_SQL = f"SELECT season, basin, count(*) AS fixes FROM ({CLEAN_FIXES_SQL}) GROUP BY 1, 2"


def wind_by_name(clean: DataFrame) -> DataFrame:
    """Mean and maximum wind of each distinct non-null storm name, over all
    its kept fixes, with the lower-cased name as the join key."""
    return (
        clean.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.avg("wind_kt").alias("avg_wind"), F.max("wind_kt").alias("max_wind"))
        .select(F.lower("name").alias("name"), "avg_wind", "max_wind")
    )


def storm_damage_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damage records joined to the mean and maximum wind of their storm
    name, names matched without regard to case; damage parsed as a number."""
    impacts = read_table(spark, data_dir, "storm_impacts").select(
        F.lower("name").alias("name"), "season", "deaths", fx.parse_money("damage").alias("damage")
    )
    wind = wind_by_name(_clean(spark, data_dir))
    return impacts.join(wind, "name", "inner").select(
        "name", "season", "deaths", "damage", "avg_wind", "max_wind"
    )


STORM_DAMAGE_WIND_SQL = f"""
WITH w AS (
  SELECT lower(name) AS name, avg(wind_kt) AS avg_wind, max(wind_kt) AS max_wind
  FROM ({CLEAN_FIXES_SQL}) WHERE name IS NOT NULL GROUP BY name
)
SELECT lower(i.name) AS name, i.season, i.deaths,
  TRY_CAST(trim(regexp_replace(trim(i.damage), '\\$', '')) AS DOUBLE) AS damage, w.avg_wind, w.max_wind
FROM storm_impacts i JOIN w ON lower(i.name) = w.name
"""


def season_labels(impacts: DataFrame, first_season: Column | int | None) -> DataFrame:
    """Per season: the damage records' lower-cased names, ``name: deaths``
    and ``name: damage`` labels joined by newlines in name order (ties by
    deaths, nulls last, then damage text); a null prints as NA."""
    rows = impacts.select(
        F.col("season").try_cast("int").alias("season"),
        F.lower("name").alias("name"),
        "deaths",
        F.col("damage").alias("damage_text"),
    ).filter(F.col("season").isNotNull())
    if first_season is not None:
        rows = rows.filter(F.col("season") >= first_season)
    rows = rows.withColumns(
        {
            "name_deaths": fx.paste([F.col("name"), F.col("deaths")], ": "),
            "name_damage": fx.paste([F.col("name"), F.col("damage_text")], ": "),
        }
    )
    order = "ORDER BY name, deaths NULLS LAST, damage_text NULLS LAST"
    return rows.groupBy("season").agg(
        F.expr(f"listagg(coalesce(name, 'NA'), '\\n') WITHIN GROUP ({order})").alias("names"),
        F.expr(f"listagg(name_deaths, '\\n') WITHIN GROUP ({order})").alias("name_deaths"),
        F.expr(f"listagg(name_damage, '\\n') WITHIN GROUP ({order})").alias("name_damage"),
    )


def storm_season_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season labels for the track panels, for seasons no older than the
    first season among the cleaned fixes."""
    impacts = read_table(spark, data_dir, "storm_impacts")
    labels = season_labels(impacts, None)
    return relational.filter_by_scalar(labels, "season", _clean(spark, data_dir), "season", F.min, ">=")


STORM_SEASON_LABELS_SQL = f"""
WITH r AS (
  SELECT TRY_CAST(season AS INTEGER) AS season, lower(name) AS name, deaths, damage AS damage_text
  FROM storm_impacts
)
SELECT season,
  string_agg(coalesce(name, 'NA'), chr(10) ORDER BY name, deaths NULLS LAST, damage_text NULLS LAST) AS names,
  string_agg(coalesce(name, 'NA') || ': ' || coalesce(CAST(deaths AS VARCHAR), 'NA'), chr(10)
             ORDER BY name, deaths NULLS LAST, damage_text NULLS LAST) AS name_deaths,
  string_agg(coalesce(name, 'NA') || ': ' || coalesce(damage_text, 'NA'), chr(10)
             ORDER BY name, deaths NULLS LAST, damage_text NULLS LAST) AS name_damage
FROM r
WHERE season IS NOT NULL AND season >= (SELECT min(season) FROM ({CLEAN_FIXES_SQL}))
GROUP BY season
"""


def track_segments(
    clean: DataFrame,
    lon_min: float,
    lon_max: float,
    lat_min: float,
    lat_max: float,
) -> DataFrame:
    """Consecutive fixes of each storm linked into segments carrying the
    wind of the first fix; a fix outside the closed box is masked and breaks
    the track but keeps its number.  The window is per storm, so each
    storm's fixes are sorted within one task and no window spans the table."""
    w = Window.partitionBy("storm_key").orderBy("iso_time", "latitude", "longitude", "wind_kt")
    inside = F.col("longitude").between(lon_min, lon_max) & F.col("latitude").between(lat_min, lat_max)
    seq = clean.select(
        "storm_key", "season", "longitude", "latitude", "wind_kt", inside.alias("_in"),
        F.row_number().over(w).alias("seq"),
    )
    nxt = Window.partitionBy("storm_key").orderBy("seq")
    linked = seq.select(
        "storm_key", "season", "seq",
        F.col("longitude").alias("lon_from"), F.col("latitude").alias("lat_from"),
        F.lead("longitude").over(nxt).alias("lon_to"), F.lead("latitude").over(nxt).alias("lat_to"),
        "wind_kt", "_in", F.lead("_in").over(nxt).alias("_in_next"),
    )
    return linked.filter(F.col("_in") & F.col("_in_next")).select(
        "storm_key", "season", F.col("seq").cast("int").alias("seq"),
        "lon_from", "lat_from", "lon_to", "lat_to", "wind_kt",
    )


def storm_track_segments(
    spark: SparkSession,
    data_dir: str,
    lon_min: float = ATLANTIC_BOX["lon_min"],
    lon_max: float = ATLANTIC_BOX["lon_max"],
    lat_min: float = ATLANTIC_BOX["lat_min"],
    lat_max: float = ATLANTIC_BOX["lat_max"],
) -> DataFrame:
    """Track segments of North Atlantic storms inside the map box."""
    clean = _clean(spark, data_dir).filter(F.col("basin") == "NA")
    return track_segments(clean, lon_min, lon_max, lat_min, lat_max)


STORM_TRACK_SEGMENTS_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_FIXES_SQL}) WHERE basin = 'NA'),
s AS (
  SELECT storm_key, season, longitude, latitude, wind_kt,
    longitude BETWEEN -138.0 AND -20.0 AND latitude BETWEEN 3.0 AND 55.0 AS inside,
    row_number() OVER (PARTITION BY storm_key ORDER BY iso_time, latitude, longitude, wind_kt) AS seq
  FROM c
),
l AS (
  SELECT storm_key, season, seq, longitude AS lon_from, latitude AS lat_from,
    lead(longitude) OVER (PARTITION BY storm_key ORDER BY seq) AS lon_to,
    lead(latitude) OVER (PARTITION BY storm_key ORDER BY seq) AS lat_to,
    wind_kt, inside, lead(inside) OVER (PARTITION BY storm_key ORDER BY seq) AS inside_next
  FROM s
)
SELECT storm_key, season, CAST(seq AS INTEGER) AS seq, lon_from, lat_from, lon_to, lat_to, wind_kt
FROM l WHERE inside AND inside_next
"""


def wind_cells(clean: DataFrame) -> DataFrame:
    """Exact median wind per one-degree cell, cells right-closed: the cell
    of a fix is ``(ceil(longitude), ceil(latitude))``."""
    return (
        clean.select(
            F.ceil("longitude").cast("int").alias("lon_hi"),
            F.ceil("latitude").cast("int").alias("lat_hi"),
            "wind_kt",
        )
        .groupBy("lon_hi", "lat_hi")
        .agg(F.count(F.lit(1)).alias("fixes"), F.median("wind_kt").alias("median_wind"))
    )


def storm_wind_cells(spark: SparkSession, data_dir: str, from_season: int | None = None) -> DataFrame:
    """Median wind of cleaned fixes per one-degree cell, empty cells omitted."""
    clean = _clean(spark, data_dir)
    if from_season is not None:
        clean = clean.filter(F.col("season") >= from_season)
    return wind_cells(clean)


STORM_WIND_CELLS_SQL = f"""
SELECT CAST(ceil(longitude) AS INTEGER) AS lon_hi, CAST(ceil(latitude) AS INTEGER) AS lat_hi,
  count(*) AS fixes, quantile_cont(wind_kt, 0.5) AS median_wind
FROM ({CLEAN_FIXES_SQL}) GROUP BY 1, 2
"""


def storm_season_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One panel per season with North Atlantic tracks or labels: fix and
    storm counts from the tracks, labels from the damage records (a full
    outer join on season)."""
    clean = _clean(spark, data_dir)
    tracks = (
        clean.filter(F.col("basin") == "NA")
        .groupBy("season")
        .agg(F.count(F.lit(1)).alias("fixes"), F.count_distinct("storm_key").alias("storms"))
    )
    labels = storm_season_labels(spark, data_dir)
    joined = tracks.join(labels, "season", "full")
    return joined.select(
        "season",
        F.coalesce("fixes", F.lit(0)).cast("bigint").alias("fixes"),
        F.coalesce("storms", F.lit(0)).cast("bigint").alias("storms"),
        "names", "name_deaths", "name_damage",
    )


STORM_SEASON_PANELS_SQL = f"""
WITH t AS (
  SELECT season, count(*) AS fixes, count(DISTINCT storm_key) AS storms
  FROM ({CLEAN_FIXES_SQL}) WHERE basin = 'NA' GROUP BY 1
),
l AS ({STORM_SEASON_LABELS_SQL})
SELECT coalesce(t.season, l.season) AS season, coalesce(t.fixes, 0) AS fixes, coalesce(t.storms, 0) AS storms,
  l.names, l.name_deaths, l.name_damage
FROM t FULL OUTER JOIN l ON t.season = l.season
"""


def column_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Min, type-7 quartiles, mean, max and null count of each column.

    One pass takes the ends, means and counts of all columns. The order
    statistics around the quartiles are then narrowed down by histograms, so the
    distinct values of a column never meet in one task.
    """
    each = {c: (F.min(c), F.max(c), F.avg(c), F.count(c), F.count_if(F.col(c).isNull())) for c in columns}
    row = df.agg(*[F.struct(*[x.cast("double" if i < 3 else "bigint").alias(f"x{i}") for i, x in enumerate(xs)]).alias(c) for c, xs in each.items()]).first()
    places = {c: [1 + p * (row[c][3] - 1) for p in (0.25, 0.5, 0.75)] for c in columns if row[c][3]}
    ranks = {c: sorted({f(x) for x in xs for f in (math.floor, math.ceil)}) for c, xs in places.items()}
    found = values_at(df, ranks, {c: (row[c][0], row[c][1], row[c][3]) for c in ranks})
    out = []
    for c in columns:
        low, high, mean, _, nulls = row[c]
        value = dict(zip(ranks.get(c, []), found.get(c, [])))
        q = [value[math.floor(x)] + (value[math.ceil(x)] - value[math.floor(x)]) * (x % 1) for x in places.get(c, [])] or [None] * 3
        out.append((c, low, q[0], q[1], mean, q[2], high, nulls))
    return df.sparkSession.createDataFrame(out, "column string, min double, q1 double, median double, mean double, q3 double, max double, nulls bigint")


def storm_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of each numeric column of the raw fixes (sentinels included)."""
    return column_summary(_fixes(spark, data_dir), NUMERIC_COLUMNS)


STORM_COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", CAST(min({c}) AS DOUBLE) AS min, quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q1,
  quantile_cont(CAST({c} AS DOUBLE), 0.5) AS median, avg({c}) AS mean, quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q3,
  CAST(max({c}) AS DOUBLE) AS max, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM storm_fixes"""
    for c in NUMERIC_COLUMNS
)


def latest_tiles(clean: DataFrame, breaks: list[float]) -> DataFrame:
    """One value per position: the wind of the last fix in the order
    (iso_time, wind_kt, pressure_mb, serial_num), and its band."""
    order = F.struct("iso_time", "wind_kt", "pressure_mb", "serial_num")
    tiles = clean.groupBy("longitude", "latitude").agg(F.max_by("wind_kt", order).alias("wind_kt"))
    return tiles.withColumn("band", stats.right_closed_bin(F.col("wind_kt"), breaks))


def storm_latest_tiles(spark: SparkSession, data_dir: str, breaks: list[float] | None = None) -> DataFrame:
    """Tile table of the storm map: latest wind per position and its band."""
    return latest_tiles(_clean(spark, data_dir), breaks or WIND_BREAKS)


def _band_sql(breaks: list[float]) -> str:
    whens = " ".join(f"WHEN wind_kt <= {b} THEN {i}" for i, b in enumerate(breaks[1:], start=1))
    return f"CASE WHEN wind_kt < {breaks[0]} OR wind_kt > {breaks[-1]} THEN NULL {whens} END"


STORM_LATEST_TILES_SQL = f"""
WITH r AS (
  SELECT longitude, latitude, wind_kt,
    row_number() OVER (PARTITION BY longitude, latitude
      ORDER BY iso_time DESC NULLS LAST, wind_kt DESC NULLS LAST, pressure_mb DESC NULLS LAST,
               serial_num DESC NULLS LAST) AS rn
  FROM ({CLEAN_FIXES_SQL})
)
SELECT longitude, latitude, wind_kt, CAST({_band_sql(WIND_BREAKS)} AS INTEGER) AS band FROM r WHERE rn = 1
"""


def row_fingerprint(df: DataFrame) -> Column:
    """A hash of all of a row's values, a stand-in key for rows without an id."""
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in df.columns])))


def jitter(df: DataFrame, value: str, seed: int, key: Column) -> DataFrame:
    """Add uniform noise to ``value`` of up to a fifth of the smallest gap
    between its distinct values, either way.

    The gap is found on the distinct values (a small table); the noise is
    a seeded hash of ``key``, so it does not depend on partitioning.
    """
    gaps = df.select(value).distinct().withColumn(
        "_gap", F.col(value) - F.lag(value).over(Window.orderBy(value))
    )
    gap = gaps.agg(F.min(F.when(F.col("_gap") > 0, F.col("_gap")))).first()[0]
    amount = 0.4 * float(gap) if gap is not None else 0.0
    u = ordering.seeded_uniform(seed, key)
    return df.withColumn(f"{value}_jitter", F.col(value) + (u - 0.5) * F.lit(amount))


def jittered_seasons(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Cleaned fixes with reproducible noise on the season, for a scatter plot."""
    clean = _clean(spark, data_dir)
    # Equal rows are numbered, so that each has a draw of its own; which of them has which number makes no difference.
    same = Window.partitionBy("_row").orderBy("_row")
    rows = clean.withColumn("_row", row_fingerprint(clean)).withColumn("_copy", F.row_number().over(same))
    out = jitter(rows, "season", seed, F.concat_ws("#", "_row", "_copy"))
    return out.select("serial_num", "season", "wind_kt", "season_jitter")


def storm_wind_smoother(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default smoother of damage against mean wind and against maximum
    wind (one panel per wind measure): loess for small panels, a penalised
    cubic regression spline for large ones."""
    from plover.operators.smooth import auto_smooth

    joined = storm_damage_wind(spark, data_dir)
    long = joined.select("damage", F.lit("avg_wind").alias("measure"), F.col("avg_wind").alias("wind")).unionByName(
        joined.select("damage", F.lit("max_wind").alias("measure"), F.col("max_wind").alias("wind"))
    )
    return auto_smooth(long, ["measure"], "wind", "damage")


def storm_basin_extract(
    spark: SparkSession, data_dir: str, basins: Sequence[str] = ("NA",), first_season: int = 1989
) -> DataFrame:
    """Cleaned fixes of the given basins from ``first_season`` on, the base of
    a storm map.  ``season_range`` names the first and last season kept, for
    the map's title.  ``NA`` is the North Atlantic."""
    kept = _clean(spark, data_dir).filter(F.col("basin").isin(list(basins)) & (F.col("season") >= first_season))
    seasons = kept.agg(F.concat_ws(" - ", F.min("season"), F.max("season")))
    return kept.select(
        "serial_num", "season", "basin", "name", "iso_time", "latitude", "longitude", "wind_kt",
        seasons.scalar().alias("season_range"),
    )


STORM_BASIN_EXTRACT_SQL = f"""
SELECT serial_num, season, basin, name, iso_time, latitude, longitude, wind_kt,
  min(season) OVER () || ' - ' || max(season) OVER () AS season_range
FROM ({CLEAN_FIXES_SQL}) WHERE basin = 'NA' AND season >= 1989
"""


def monthly_wind_smoother(spark: SparkSession, data_dir: str, seed: int = 290) -> DataFrame:
    """Smoothed wind by month with a 95% confidence band, in panels per basin
    (``season`` null) and per basin and season, by the default smoother.

    Months are spread by up to a fifth either way, reproducibly for each fix.
    Where a layout's largest panel calls for splines, panels under 11 rows are
    left out of it.
    """
    from plover.operators.smooth import auto_smooth

    u = ordering.seeded_uniform(seed, F.concat_ws(":", "serial_num", "iso_time"))
    rows = _clean(spark, data_dir).select(
        "basin", "season", "wind_kt", (F.substring("iso_time", 6, 2).try_cast("int") - 0.2 + 0.4 * u).alias("month")
    )
    layouts = [auto_smooth(rows, by, "month", "wind_kt", min_spline_rows=11) for by in (["basin"], ["basin", "season"])]
    both = layouts[0].withColumn("season", F.lit(None).cast("int")).unionByName(layouts[1])
    return both.select("basin", "season", "point", "x", "fit", "se", "lower", "upper")
