"""The flight table as a schedule: repeated records merged, and connections between flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.relational import broadcast_if_small
from plover.session import ensure_checkpoint_dir, read_table, run_dir
from plover.sources.delivered import ONTIME_FIELDS
from plover.sources.notes import publish


def merge_repeats(df: DataFrame, key: str) -> DataFrame:
    """Rows that agree in every column but ``key`` as one row with the smallest key, and their number as ``copies``.

    Nulls agree with each other. Few rows are repeated, so a hash of 8 bytes for
    each row is counted first, and only rows whose hash occurs more than once
    are shuffled as a whole.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rest = [c for c in df.columns if c != key]
    code = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in rest])
    repeated = df.select(code.alias("_code")).groupBy("_code").count().where("count > 1").select("_code", F.lit(True).alias("_repeated")).checkpoint()
    marked = df.withColumn("_code", code).join(broadcast_if_small(repeated), "_code", "left").drop("_code")
    single = marked.where("_repeated is null").drop("_repeated").withColumn("copies", F.lit(1).cast("bigint"))
    merged = marked.where("_repeated").groupBy(*rest).agg(F.min(key).alias(key), F.count("*").alias("copies"))
    return single.unionByName(merged)


def merged_flights(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The flight table without flights that were recorded under several record numbers.

    The merged table, with all columns and the number of ``copies``, is written
    and published as the current version of ``out_dir``.
    """
    out = run_dir(spark, "merged_flights", out_dir)
    merge_repeats(read_table(spark, data_dir, "ontime"), "flight_id").write.parquet(f"{out}/flights")
    publish(spark, out)
    return spark.read.parquet(f"{out}/flights").select(
        "flight_id", "copies", "year", "month", "day_of_month", "unique_carrier", "flight_num", "tail_num", "origin", "dest", "dep_delay", "arr_delay"
    )


MERGED_FLIGHTS_SQL = f"""
SELECT min(flight_id) AS flight_id, count(*) AS copies, year, month, day_of_month, unique_carrier, flight_num, tail_num, origin, dest, dep_delay, arr_delay
FROM ontime GROUP BY {", ".join(name for _, name, _ in ONTIME_FIELDS)}
"""


def minutes(hhmm: Column) -> Column:
    """Minutes after midnight of a clock time written as ``hhmm``."""
    return 60 * F.floor(hhmm / 100) + hhmm % 100


def missed_connections(spark: SparkSession, data_dir: str, least: int = 30, most: int = 180) -> DataFrame:
    """Connections that the schedule offers at each airport and year, and those that delays broke.

    A connection leaves between ``least`` and ``most`` minutes after an arrival,
    and not back to where the first flight came from. Flights meet by airport and
    stretch of time, each as long as that span, so a busy airport is spread over as
    many keys as its schedule has stretches. Equal flights are counted before they meet.
    """
    flights = read_table(spark, data_dir, "ontime")
    day = F.concat("year", F.lit("-"), "month", F.lit("-"), "day_of_month").try_cast("date")
    leaves, lands = minutes(F.col("crs_dep_time")), minutes(F.col("crs_arr_time"))
    midnight = F.unix_date(day).cast("bigint") * 1440
    timed = flights.select(
        "origin", "dest", "year", "arr_delay", "dep_delay", (midnight + leaves).alias("dep"),
        (midnight + lands + F.when(lands < leaves - 720, 1440).otherwise(0)).alias("arr"),
    ).where("dep is not null and arr is not null")
    span = most - least + 1
    stretch = lambda t: F.floor(t / F.lit(span))
    first = timed.groupBy(F.col("dest").alias("airport"), F.col("origin").alias("from"), "arr", "arr_delay").agg(F.count("*").alias("a"))
    first = first.withColumn("stretch", F.explode(F.sequence(stretch(F.col("arr") + least), stretch(F.col("arr") + most))))
    second = timed.groupBy(F.col("origin").alias("airport"), F.col("dest").alias("to"), "year", "dep", "dep_delay").agg(F.count("*").alias("b"))
    pairs = first.join(second.withColumn("stretch", stretch(F.col("dep"))), ["airport", "stretch"]).where(
        (F.col("dep") - F.col("arr")).between(least, most) & (F.col("to") != F.col("from"))
    )
    times, left = F.col("a") * F.col("b"), F.col("dep") - F.col("arr") + F.col("dep_delay") - F.col("arr_delay")
    total = lambda condition: F.sum(F.when(condition, times).otherwise(0))
    return pairs.groupBy("airport", "year").agg(F.sum(times).alias("planned"), total(left < least).alias("missed"), total(left.isNull()).alias("unknown"))


MISSED_CONNECTIONS_SQL = """
WITH t AS (
  SELECT *, 60 * (crs_dep_time // 100) + crs_dep_time % 100 AS d, 60 * (crs_arr_time // 100) + crs_arr_time % 100 AS r,
    1440 * date_diff('day', DATE '1970-01-01', TRY_CAST(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE)) AS m
  FROM ontime
),
f AS (
  SELECT origin, dest, year, arr_delay, dep_delay, m + d AS dep, m + r + CASE WHEN r < d - 720 THEN 1440 ELSE 0 END AS arr
  FROM t WHERE m + d IS NOT NULL AND r IS NOT NULL
)
SELECT b.origin AS airport, b.year, count(*) AS planned, count(*) FILTER (WHERE b.dep - a.arr + b.dep_delay - a.arr_delay < 30) AS missed,
  count(*) FILTER (WHERE b.dep_delay IS NULL OR a.arr_delay IS NULL) AS unknown
FROM f a JOIN f b ON a.dest = b.origin AND b.dest <> a.origin AND b.dep BETWEEN a.arr + 30 AND a.arr + 180
GROUP BY 1, 2
"""
