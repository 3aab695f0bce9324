"""Jobs over the raw delivered flight CSV lines (table ``ontime_csv``).

These are the batch jobs of the flight-delay workload: grouped exact medians,
per-origin line counts, extraction of one origin's lines to text files, the
typed load with its quarantine, and SQL over the parsed file.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.session import read_table, run_dir
from plover.sources import delivered as dv
from plover.sources import notes
from plover.sources.sinks import write_single_text_file, write_text

log = logging.getLogger(__name__)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ontime_csv")


def _delay_medians(lines: DataFrame, keys: dict[int, str], report: Callable[[int], None] | None) -> DataFrame:
    """Exact medians of both delays per group of fields; ``keys`` maps field positions to output names."""
    needed = [p for p in [*keys, 15, 16] if p in dv.NUMERIC_POSITIONS]
    skipped = dv.malformed_lines(lines, needed).count()
    report(skipped) if report else log.info("%d malformed lines skipped", skipped)
    recs = dv.flight_records(lines, [*keys, 15, 16], needed, text_as_written=True)
    return recs.groupBy(*[F.col(dv.COLUMN_NAMES[p - 1]).alias(name) for p, name in keys.items()]).agg(
        F.median("arr_delay").alias("median_arr_delay"),
        F.median("dep_delay").alias("median_dep_delay"),
    )


def route_delay_medians(
    spark: SparkSession,
    data_dir: str,
    report: Callable[[int], None] | None = None,
) -> DataFrame:
    """Exact median arrival and departure delay per carrier, month, origin and
    destination, from the delivered CSV lines.

    A line counts when it has the 29 declared fields, is not a header and its
    month and two delays are integers or NA.  ``F.median`` is exact: its
    partial aggregate keeps value counts per group on the map side, so the
    shuffle carries at most one entry per distinct delay of a group, and a
    hot route never has its raw rows gathered in one place.  ``report``
    receives the number of malformed lines that were skipped; without it the
    number is logged.
    """
    keys = {9: "carrier", 2: "month", 17: "origin", 18: "dest"}
    return _delay_medians(_lines(spark, data_dir), keys, report)


ROUTE_DELAY_MEDIANS_SQL = r"""
WITH l AS (SELECT DISTINCT file_path, line_no, line FROM ontime_csv),
c AS (
  SELECT string_split(CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END, ',') AS a
  FROM l
)
SELECT a[9] AS carrier, TRY_CAST(a[2] AS INTEGER) AS month, a[17] AS origin, a[18] AS dest,
       quantile_cont(CAST(TRY_CAST(a[15] AS INTEGER) AS DOUBLE), 0.5) AS median_arr_delay,
       quantile_cont(CAST(TRY_CAST(a[16] AS INTEGER) AS DOUBLE), 0.5) AS median_dep_delay
FROM c
WHERE len(a) = 29 AND a[1] <> 'Year'
  AND regexp_full_match(a[2], 'NA|[+-]?[0-9]+')
  AND regexp_full_match(a[15], 'NA|[+-]?[0-9]+')
  AND regexp_full_match(a[16], 'NA|[+-]?[0-9]+')
GROUP BY ALL
"""


def route_delay_medians_by_day(
    spark: SparkSession,
    data_dir: str,
    report: Callable[[int], None] | None = None,
) -> DataFrame:
    """Exact median delays per origin, destination and day of week, from the
    delivered CSV lines.  The day takes the month's place in deciding which
    lines are malformed; otherwise as :func:`route_delay_medians`."""
    return _delay_medians(_lines(spark, data_dir), {17: "origin", 18: "dest", 4: "day_of_week"}, report)


ROUTE_DELAY_MEDIANS_BY_DAY_SQL = r"""
WITH l AS (SELECT DISTINCT file_path, line_no, line FROM ontime_csv),
c AS (
  SELECT string_split(CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END, ',') AS a
  FROM l
)
SELECT a[17] AS origin, a[18] AS dest, TRY_CAST(a[4] AS INTEGER) AS day_of_week,
       quantile_cont(CAST(TRY_CAST(a[15] AS INTEGER) AS DOUBLE), 0.5) AS median_arr_delay,
       quantile_cont(CAST(TRY_CAST(a[16] AS INTEGER) AS DOUBLE), 0.5) AS median_dep_delay
FROM c
WHERE len(a) = 29 AND a[1] <> 'Year'
  AND regexp_full_match(a[4], 'NA|[+-]?[0-9]+')
  AND regexp_full_match(a[15], 'NA|[+-]?[0-9]+')
  AND regexp_full_match(a[16], 'NA|[+-]?[0-9]+')
GROUP BY ALL
"""


def origin_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of valid delivered flight records per origin airport.

    Header lines are dropped at the parse, so no header text can appear as
    an origin, and a file delivered twice counts once.
    """
    recs = dv.flight_records(_lines(spark, data_dir), [17], required_numeric=[], text_as_written=True)
    return recs.groupBy("origin").agg(F.count(F.lit(1)).alias("flights"))


ORIGIN_LINE_COUNTS_SQL = r"""
WITH l AS (SELECT DISTINCT file_path, line_no, line FROM ontime_csv),
c AS (
  SELECT string_split(CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END, ',') AS a
  FROM l
)
SELECT a[17] AS origin, count(*) AS flights
FROM c WHERE len(a) = 29 AND a[1] <> 'Year'
GROUP BY 1
"""


def busiest_line_origin(spark: SparkSession, data_dir: str) -> str:
    """The most frequent origin field among delivered data lines (ties go to
    the smaller code); used as the default code of the origin jobs."""
    lines = dv.once_per_line(dv.line_fields(_lines(spark, data_dir), 17).select("file_path", "line_no", "value"))
    top = (
        lines.groupBy(F.col("value").alias("origin"))
        .count()
        .orderBy(F.desc("count"), F.asc("origin"))
        .first()
    )
    return top["origin"] if top else ""


def origin_line_extract(
    spark: SparkSession,
    data_dir: str,
    code: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Raw lines whose origin field contains ``code``, written as text twice:
    as a folder of many part files and as a folder of exactly one part file.

    The result is the extracted line table ``(file_path, line_no, line)``,
    read back from the many-file folder's source rows.
    """
    if code is None:
        code = busiest_line_origin(spark, data_dir)
    out = run_dir(spark, "origin_line_extract", out_dir)
    picked = (
        dv.data_lines(_lines(spark, data_dir), 17)
        .filter(dv.field(F.col("fields"), 17).contains(code))
        .select("file_path", "line_no", F.col("text").alias("line"))
    )
    write_text(picked.select("line"), f"{out}/parts")
    write_single_text_file(picked.select("line"), f"{out}/single")
    return picked


def origin_line_extract_sql(code: str) -> str:
    """SQL stating the lines :func:`origin_line_extract` picks for ``code``."""
    return ORIGIN_LINE_EXTRACT_SQL.replace("{code}", code.replace("'", "''"))


ORIGIN_LINE_EXTRACT_SQL = r"""
WITH l AS (SELECT DISTINCT file_path, line_no, line FROM ontime_csv),
c AS (
  SELECT file_path, line_no,
         CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM l
),
s AS (SELECT file_path, line_no, t, string_split(t, ',') AS a FROM c),
d AS (SELECT * FROM s WHERE len(a) >= 17 AND a[1] <> 'Year'),
top AS (SELECT a[17] AS o FROM d GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT file_path, line_no, t AS line FROM d
WHERE contains(a[17], coalesce(NULLIF('{code}', ''), (SELECT o FROM top)))
"""


def ontime_typed_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the delivered lines into the typed flight table.

    Valid lines (29 fields, not a header, every numeric field an integer or
    NA) become typed rows keyed by ``(file_path, line_no)``; the other
    non-header lines are set aside as ``quarantine``.  The typed rows are
    written as the Parquet snapshot ``flights`` and the snapshot is read back, so later jobs
    never parse text again.  Every run writes both tables into its own folder
    and publishes them last: ``notes.read_current(spark, out_dir, "flights")`` finds exactly
    the newest complete load, also while a run is under way or after one failed.
    """
    out = run_dir(spark, "ontime_typed_load", out_dir)
    lines = _lines(spark, data_dir)
    dv.typed_flights(lines).write.parquet(f"{out}/flights")
    dv.malformed_lines(lines).write.parquet(f"{out}/quarantine")
    notes.publish(spark, out)
    return spark.read.parquet(f"{out}/flights")


def _typed_sql_body() -> str:
    cols = []
    for i, (_, name, kind) in enumerate(dv.ONTIME_FIELDS, start=1):
        if kind == "int":
            cols.append(f"TRY_CAST(NULLIF(a[{i}], 'NA') AS INTEGER) AS {name}")
        else:
            cols.append(f"NULLIF(a[{i}], 'NA') AS {name}")
    checks = " AND ".join(
        f"regexp_full_match(a[{p}], 'NA|[+-]?[0-9]+')" for p in dv.NUMERIC_POSITIONS
    )
    return (
        "WITH l AS (SELECT DISTINCT file_path, line_no, line FROM ontime_csv),\n"
        "c AS (SELECT file_path, line_no, string_split(CASE WHEN right(line, 1) = chr(13) "
        "THEN left(line, length(line) - 1) ELSE line END, ',') AS a FROM l),\n"
        "v AS (SELECT file_path, line_no, " + ", ".join(cols) + " FROM c\n"
        "WHERE len(a) = 29 AND a[1] <> 'Year' AND " + checks + ")\n"
    )


#: SQL stating the typed rows of the delivered CSV (a view named ``v``).
TYPED_FLIGHTS_SQL = _typed_sql_body()
ONTIME_TYPED_LOAD_SQL = TYPED_FLIGHTS_SQL + "SELECT * FROM v"


def ontime_sql_filter(
    spark: SparkSession,
    data_dir: str,
    code: str | None = None,
    max_distance: int = 1000,
) -> DataFrame:
    """``SELECT * FROM file WHERE Origin = code AND Distance < max_distance``
    over the parsed delivered CSV exposed as the SQL table ``file``.

    The parse is a lazy view, so Catalyst pushes the filter into it and only
    the matching lines leave the first stage.
    """
    if code is None:
        code = busiest_line_origin(spark, data_dir)
    recs = dv.typed_flights(_lines(spark, data_dir))
    renamed = recs.select(
        "file_path",
        "line_no",
        *[F.col(name).alias(header) for header, name, _ in dv.ONTIME_FIELDS],
    )
    renamed.createOrReplaceTempView("file")
    return spark.sql(
        "SELECT file_path, line_no, Origin, Dest, Distance, ArrDelay, DepDelay "
        "FROM file WHERE Origin = :code AND Distance < :max_distance",
        args={"code": code, "max_distance": max_distance},
    )


ONTIME_SQL_FILTER_SQL = (
    TYPED_FLIGHTS_SQL
    + ", top AS (SELECT a[17] AS o FROM c WHERE len(a) >= 17 AND a[1] <> 'Year' "
    "GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)\n"
    "SELECT file_path, line_no, origin AS Origin, dest AS Dest, distance AS Distance, "
    "arr_delay AS ArrDelay, dep_delay AS DepDelay FROM v "
    "WHERE origin = (SELECT o FROM top) AND distance < 1000"
)


def distinct_tail_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct texts of the tail-number field (field 11) of the delivered
    lines, like ``cut -d, -f11 | sort -u``; NA and empty text are values."""
    return dv.line_fields(_lines(spark, data_dir), 11).select(F.col("value").alias("tail_num")).distinct()


DISTINCT_TAIL_NUMBERS_SQL = r"""
WITH l AS (SELECT DISTINCT file_path, line_no, line FROM ontime_csv),
c AS (SELECT string_split(CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END, ',') AS a FROM l)
SELECT DISTINCT a[11] AS tail_num FROM c WHERE len(a) >= 11 AND a[1] <> 'Year'
"""


def delivered_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: its header, valid data and malformed lines (each
    line once), the report that goes with a load's quarantine."""
    parsed = dv.split_lines(_lines(spark, data_dir))
    kind = (
        F.when(F.col("is_header"), "header").when(dv.valid_condition(), "valid").otherwise("malformed")
    )
    once = dv.once_per_line(parsed.select("file_path", "line_no", kind.alias("kind")))
    return once.groupBy("file_path").agg(
        F.count_if(F.col("kind") == "header").alias("headers"),
        F.count_if(F.col("kind") == "valid").alias("valid"),
        F.count_if(F.col("kind") == "malformed").alias("malformed"),
    )


DELIVERED_LINE_QUALITY_SQL = (
    TYPED_FLIGHTS_SQL
    + """, k AS (
  SELECT c.file_path, c.line_no,
    CASE WHEN c.a[1] = 'Year' THEN 'header'
         WHEN v.file_path IS NOT NULL THEN 'valid' ELSE 'malformed' END AS kind
  FROM c LEFT JOIN v USING (file_path, line_no)
)
SELECT file_path, count(*) FILTER (WHERE kind = 'header') AS headers,
  count(*) FILTER (WHERE kind = 'valid') AS valid, count(*) FILTER (WHERE kind = 'malformed') AS malformed
FROM k GROUP BY 1
"""
)


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per year and origin in the loaded table and in the delivered
    lines, and how many more were delivered than loaded.

    Each side is counted before the two meet, so what is joined is one row
    per year and origin.  A null year or origin is a group like any other.
    """
    keys = ["year", "origin"]
    loaded = read_table(spark, data_dir, "ontime").groupBy(*keys).agg(F.count(F.lit(1)).alias("loaded"))
    delivered = dv.flight_records(_lines(spark, data_dir), [1, 17]).groupBy(*keys).agg(F.count(F.lit(1)).alias("delivered"))
    both = loaded.unionByName(delivered, allowMissingColumns=True).groupBy(*keys).agg(
        *[F.coalesce(F.sum(side), F.lit(0)).alias(side) for side in ("loaded", "delivered")]
    )
    return both.withColumn("difference", F.col("delivered") - F.col("loaded"))


DELIVERY_RECONCILIATION_SQL = TYPED_FLIGHTS_SQL + """
SELECT year, origin, CAST(sum(l) AS BIGINT) AS loaded, CAST(sum(d) AS BIGINT) AS delivered, CAST(sum(d) - sum(l) AS BIGINT) AS difference
FROM (SELECT year, origin, 1 AS l, 0 AS d FROM ontime UNION ALL SELECT year, origin, 0, 1 FROM v)
GROUP BY 1, 2
"""
