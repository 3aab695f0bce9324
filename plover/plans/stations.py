"""Daily weather-station files: fixed-width lines of one month each.

A line has 269 ASCII characters: station (11), year (4), month (2), element
(4) and then, for each of 31 days, a value (5) and its measurement, quality
and source flags (1 each).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.session import read_table, run_dir

MISSING = -9999
#: Five characters: digits, perhaps after a minus sign, behind leading spaces.
VALUE = "(?:[-0-9][0-9]{4}| [-0-9][0-9]{3}| {2}[-0-9][0-9]{2}| {3}[-0-9][0-9]| {4}[0-9])"
ASCII = r"[\x00-\x7F]"
VALID_LINE = (
    rf"^{ASCII}{{11}}(?:[1-9][0-9]{{3}}|0[1-9][0-9]{{2}}|00[1-9][0-9]|000[1-9])(?:0[1-9]|1[0-2]){ASCII}{{4}}"
    rf"(?:{VALUE}{ASCII}{{3}}){{31}}\z"
)


def observations(records: DataFrame) -> DataFrame:
    """One row per station, day and element for the valid lines of ``records``.

    Days without a value and days that the month doesn't have are left out.
    """
    month = F.make_date(F.substring("line", 12, 4).cast("int"), F.substring("line", 16, 2).cast("int"), F.lit(1))
    days = (
        records.filter(F.col("line").rlike(VALID_LINE))
        .select("line", month.alias("month"))
        .select("line", "month", F.explode(F.sequence(F.lit(0), F.dayofmonth(F.last_day("month")) - 1)).alias("day"))
    )

    def part(offset: int, length: int):
        return F.substring(F.col("line"), F.lit(offset) + 8 * F.col("day"), F.lit(length))

    flags = [F.nullif(part(27 + k, 1), F.lit(" ")).alias(f"{name}_flag") for k, name in enumerate(("measurement", "quality", "source"))]
    return days.select(
        F.substring("line", 1, 11).alias("station"),
        F.date_add("month", F.col("day")).alias("obs_date"),
        F.substring("line", 18, 4).alias("element"),
        F.trim(part(22, 5)).cast("int").alias("value"),
        *flags,
    ).filter(F.col("value") != MISSING)


def damaged_lines(records: DataFrame) -> DataFrame:
    """The lines that :func:`observations` can't read, unchanged, with their file."""
    return records.filter(~F.coalesce(F.col("line").rlike(VALID_LINE), F.lit(False))).select("file_path", "line")


def daily_station_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the station files' observations as a typed table and their
    damaged lines to a quarantine, both in a new folder, and return the table."""
    out = run_dir(spark, "daily_station_load", out_dir)
    records = read_table(spark, data_dir, "daily_records")
    damaged_lines(records).write.parquet(f"{out}/quarantine")
    observations(records).write.parquet(f"{out}/observations")
    return spark.read.parquet(f"{out}/observations")


DAILY_STATION_LOAD_SQL = rf"""
WITH valid AS (
  SELECT line, make_date(CAST(substr(line, 12, 4) AS INTEGER), CAST(substr(line, 16, 2) AS INTEGER), 1) AS month
  FROM daily_records WHERE regexp_matches(line, '{VALID_LINE}', 's')
),
days AS (SELECT line, month, unnest(generate_series(0, day(last_day(month)) - 1)) AS d FROM valid)
SELECT substr(line, 1, 11) AS station, month + CAST(d AS INTEGER) AS obs_date, substr(line, 18, 4) AS element,
  CAST(trim(substr(line, 22 + 8 * d, 5)) AS INTEGER) AS value, nullif(substr(line, 27 + 8 * d, 1), ' ') AS measurement_flag,
  nullif(substr(line, 28 + 8 * d, 1), ' ') AS quality_flag, nullif(substr(line, 29 + 8 * d, 1), ' ') AS source_flag
FROM days WHERE CAST(trim(substr(line, 22 + 8 * d, 5)) AS INTEGER) <> {MISSING}
"""


def station_monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means of each station and element beside the long-term normal of that calendar month.

    Values that failed a quality check are left out. Several observations of a
    day count as one, and every year weighs the same in the normal, so months
    with missing days don't count for less.
    """
    passed = observations(read_table(spark, data_dir, "daily_records")).where(F.col("quality_flag").isNull())
    series, month = ["station", "element"], [F.year("obs_date").alias("year"), F.month("obs_date").alias("month")]
    daily = passed.groupBy(*series, "obs_date").agg(F.avg("value").alias("value"))
    monthly = daily.groupBy(*series, *month).agg(F.count("*").cast("int").alias("days"), F.avg("value").alias("mean_value"))
    same_month = Window.partitionBy(*series, "month")  # one row for each year
    return monthly.withColumns({"normal": F.avg("mean_value").over(same_month), "years": F.count("*").over(same_month).cast("int")}).select(
        *series, "year", "month", "days", "mean_value", "normal", "years"
    )


STATION_MONTHLY_NORMALS_SQL = f"""
WITH d AS (
  SELECT station, element, obs_date, avg(value) AS value FROM ({DAILY_STATION_LOAD_SQL}) WHERE quality_flag IS NULL GROUP BY ALL
),
m AS (
  SELECT station, element, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
    CAST(count(*) AS INTEGER) AS days, avg(value) AS mean_value
  FROM d GROUP BY ALL
),
n AS (SELECT station, element, month, avg(mean_value) AS normal, CAST(count(*) AS INTEGER) AS years FROM m GROUP BY ALL)
SELECT station, element, year, month, days, mean_value, normal, years FROM m JOIN n USING (station, element, month)
"""
