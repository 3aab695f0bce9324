"""Storage jobs: columnar snapshots, key-sorted lookups, appendable CSV
folders and even rewrites, over the typed flight table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.plans.flights import busiest_origin
from plover.session import read_table, run_dir
from plover.sources import keyed
from plover.sources import snapshot as snap
from plover.sources.notes import current_run
from plover.sources.sinks import write_csv


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ontime")


def columnar_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the flight table as a Parquet snapshot and reload it unchanged."""
    out = run_dir(spark, "columnar_snapshot", out_dir)
    snap.write_snapshot(_flights(spark, data_dir), out)
    return snap.read_snapshot(spark, out)


COLUMNAR_SNAPSHOT_SQL = "SELECT * FROM ontime"


def flight_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """The folder of the flights stored by (origin, distance).

    An existing store is used as long as the files of the flight table are the
    same; otherwise a new one is written and becomes the current version. Flights of one
    busy origin are spread over several files by their ``flight_id``."""
    run = run_dir(spark, "flight_store", out_dir)
    about = keyed.state_of_files(spark, f"{data_dir.rstrip('/')}/ontime.parquet")
    found = current_run(spark, run.rpartition("/")[0], about)
    if found is None:
        keyed.write_store(_flights(spark, data_dir), run, ["origin", "distance"], ["flight_id"], ["tail_num"], about)
    return found or run


def keyed_origin_lookup(
    spark: SparkSession,
    data_dir: str,
    code: str | None = None,
    max_distance: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """All flights of one origin, optionally under ``max_distance``, from the
    store of :func:`flight_store`.  Only files whose key range holds the origin
    are opened."""
    if code is None:
        code = busiest_origin(spark, data_dir)
    below = {} if max_distance is None else {"distance": max_distance}
    return keyed.lookup(spark, flight_store(spark, data_dir, out_dir), {"origin": code}, below).select(
        "flight_id", "origin", "distance", "dest", "arr_delay", "dep_delay"
    )


KEYED_ORIGIN_LOOKUP_SQL = """
SELECT flight_id, origin, distance, dest, arr_delay, dep_delay FROM ontime
WHERE origin = (SELECT origin FROM ontime GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
"""

APPEND_COLUMNS = ["flight_id", "year", "origin", "dest", "arr_delay", "dep_delay"]
APPEND_SCHEMA = T.StructType(
    [
        T.StructField("flight_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("origin", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("arr_delay", T.IntegerType()),
        T.StructField("dep_delay", T.IntegerType()),
    ]
)


def latest_years(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """The two latest years of the flight table (defaults of the append job)."""
    rows = _flights(spark, data_dir).select("year").distinct().orderBy(F.desc("year")).limit(2).collect()
    if len(rows) < 2:
        raise ValueError("the flight table holds fewer than two years")
    return int(rows[1][0]), int(rows[0][0])


def csv_append_sink(
    spark: SparkSession,
    data_dir: str,
    year_a: int | None = None,
    year_b: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write one year's flights as headerless CSV to a new folder, append a
    second year, and read the folder back with the declared schema."""
    if year_a is None or year_b is None:
        year_a, year_b = latest_years(spark, data_dir)
    if year_a == year_b:
        raise ValueError("year_a and year_b must differ")
    out = run_dir(spark, "csv_append_sink", out_dir)
    flights = _flights(spark, data_dir).select(*APPEND_COLUMNS)
    write_csv(flights.filter(F.col("year") == year_a), out, mode="errorifexists")
    write_csv(flights.filter(F.col("year") == year_b), out, mode="append")
    return spark.read.schema(APPEND_SCHEMA).option("header", False).option("nullValue", "NA").csv(out)


CSV_APPEND_SINK_SQL = """
SELECT flight_id, year, origin, dest, arr_delay, dep_delay FROM ontime
WHERE year IN (SELECT DISTINCT year FROM ontime ORDER BY year DESC LIMIT 2)
"""


def rebalance_files(spark: SparkSession, data_dir: str, n: int = 8, out_dir: str | None = None) -> DataFrame:
    """Rewrite the flight table into exactly ``n`` files of even size and
    report the row count of each written file."""
    out = run_dir(spark, "rebalance_files", out_dir)
    snap.rebalance_files(_flights(spark, data_dir), out, n)
    return snap.file_row_counts(spark, out)
