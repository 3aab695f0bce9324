"""Delivered flight CSV files, read as raw lines.

Flight records arrive as CSV files with a header line in every file, ``NA``
for missing values and fields split at every comma (quotes are not special).
The files are dirty: lines can be truncated, carry an extra field, hold a
letter in a number, run several records together or end with a carriage
return, and a file can be delivered twice.

The raw form is a line table ``(file_path, line_no, line)``; the same shape is
produced by :func:`plover.sources.text.read_numbered_lines` from files on
disk.  All parsing below is done with native column expressions, so it stays
inside whole-stage code generation and never enters Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 29 fields of a delivered flight record in file order:
# (header name, column name of the typed flight table, Spark type).
ONTIME_FIELDS = [
    ("Year", "year", "int"),
    ("Month", "month", "int"),
    ("DayofMonth", "day_of_month", "int"),
    ("DayOfWeek", "day_of_week", "int"),
    ("DepTime", "dep_time", "int"),
    ("CRSDepTime", "crs_dep_time", "int"),
    ("ArrTime", "arr_time", "int"),
    ("CRSArrTime", "crs_arr_time", "int"),
    ("UniqueCarrier", "unique_carrier", "string"),
    ("FlightNum", "flight_num", "int"),
    ("TailNum", "tail_num", "string"),
    ("ActualElapsedTime", "actual_elapsed_time", "int"),
    ("CRSElapsedTime", "crs_elapsed_time", "int"),
    ("AirTime", "air_time", "int"),
    ("ArrDelay", "arr_delay", "int"),
    ("DepDelay", "dep_delay", "int"),
    ("Origin", "origin", "string"),
    ("Dest", "dest", "string"),
    ("Distance", "distance", "int"),
    ("TaxiIn", "taxi_in", "int"),
    ("TaxiOut", "taxi_out", "int"),
    ("Cancelled", "cancelled", "int"),
    ("CancellationCode", "cancellation_code", "string"),
    ("Diverted", "diverted", "int"),
    ("CarrierDelay", "carrier_delay", "int"),
    ("WeatherDelay", "weather_delay", "int"),
    ("NASDelay", "nas_delay", "int"),
    ("SecurityDelay", "security_delay", "int"),
    ("LateAircraftDelay", "late_aircraft_delay", "int"),
]

N_FIELDS = len(ONTIME_FIELDS)
HEADER_NAMES = [h for h, _, _ in ONTIME_FIELDS]
COLUMN_NAMES = [c for _, c, _ in ONTIME_FIELDS]
NUMERIC_POSITIONS = [i + 1 for i, (_, _, t) in enumerate(ONTIME_FIELDS) if t == "int"]

NA = "NA"


def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return, and only one."""
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def field(fields: Column, position: int) -> Column:
    """The 1-based field ``position`` of a split record, null when absent."""
    return F.get(fields, position - 1)


def typed_field(fields: Column, position: int, text_as_written: bool = False) -> Column:
    """Field ``position`` as its declared type, with the text NA as null, or,
    with ``text_as_written``, null in numeric fields only."""
    _, name, kind = ONTIME_FIELDS[position - 1]
    raw = field(fields, position)
    value = raw if text_as_written and kind != "int" else F.when(raw != NA, raw)
    if kind == "int":
        value = value.try_cast("int")
    return value.alias(name)


def split_lines(lines: DataFrame) -> DataFrame:
    """Line table to ``(file_path, line_no, line, text, fields, n_fields, is_header)``.

    ``text`` is the line with one trailing carriage return removed, ``fields``
    its comma fields (trailing empty fields kept).  No rows are dropped.
    """
    text = strip_one_cr(F.col("line"))
    return (
        lines.select("file_path", "line_no", "line", text.alias("text"))
        .withColumn("fields", F.split(F.col("text"), ",", -1))
        .withColumn("n_fields", F.size("fields"))
        .withColumn("is_header", (F.col("text") == "Year") | F.col("text").startswith("Year,"))
    )


def record_pattern(required_numeric: Sequence[int] = NUMERIC_POSITIONS) -> str:
    """One anchored regular expression for a full data line: exactly 29
    comma fields, those at ``required_numeric`` an integer or NA."""
    numeric = "(?:NA|[+-]?[0-9]+)"
    fields = [numeric if i in set(required_numeric) else "[^,]*" for i in range(1, N_FIELDS + 1)]
    return "^" + ",".join(fields) + r"\z"


def valid_condition(required_numeric: Sequence[int] = NUMERIC_POSITIONS) -> Column:
    """A full data line: exactly 29 fields, not a header, and each listed
    field an integer or NA.  One regular expression per line, so the check
    does not split the line once per field."""
    return F.col("text").rlike(record_pattern(required_numeric)) & ~F.col("is_header")


def once_per_line(df: DataFrame) -> DataFrame:
    """Keep one row per ``(file_path, line_no)``.

    A file delivered twice repeats every line byte for byte, and every other
    column here is computed from the line, so rows that share the key are
    equal and a plain ``distinct`` removes the copies.  Because every column
    is then a grouping key, Catalyst can push later filters below the
    de-duplicating shuffle, and callers project to the columns they need
    first, so the shuffle carries only those.
    """
    return df.distinct()


def flight_records(
    lines: DataFrame,
    positions: Sequence[int],
    required_numeric: Sequence[int] = NUMERIC_POSITIONS,
    text_as_written: bool = False,
) -> DataFrame:
    """Valid data lines as typed columns for the given 1-based field positions.

    Output columns: ``file_path``, ``line_no`` and the typed fields named as in
    the flight table.  Each delivered line appears once.
    """
    parsed = split_lines(lines).filter(valid_condition(required_numeric))
    cols = [typed_field(F.col("fields"), p, text_as_written) for p in positions]
    return once_per_line(parsed.select("file_path", "line_no", *cols))


def typed_flights(lines: DataFrame) -> DataFrame:
    """All 29 fields of every valid line, typed as in the flight table."""
    return flight_records(lines, range(1, N_FIELDS + 1))


def malformed_lines(lines: DataFrame, required_numeric: Sequence[int] = NUMERIC_POSITIONS) -> DataFrame:
    """Quarantine: non-header lines that are not valid data lines, once each,
    as ``(file_path, line_no, line)`` with the text as delivered."""
    parsed = split_lines(lines)
    bad = parsed.filter(~F.col("is_header") & ~valid_condition(required_numeric))
    return once_per_line(bad.select("file_path", "line_no", "line"))


def line_fields(lines: DataFrame, position: int) -> DataFrame:
    """``file_path``, ``line_no`` and ``value``, the text of the field at ``position``, of every
    non-header line that has one; lines that were delivered twice are still there twice."""
    parsed = split_lines(lines).filter(~F.col("is_header") & (F.col("n_fields") >= position))
    return parsed.select("file_path", "line_no", field(F.col("fields"), position).alias("value"))


def data_lines(lines: DataFrame, min_fields: int) -> DataFrame:
    """Non-header lines with at least ``min_fields`` comma fields, once each,
    as ``(file_path, line_no, text, fields)``.  Copies are removed on the
    narrow ``(file_path, line_no, text)``; the fields are split again after
    the shuffle, and filters on them are pushed below it."""
    parsed = split_lines(lines).filter(~F.col("is_header") & (F.col("n_fields") >= min_fields))
    once = once_per_line(parsed.select("file_path", "line_no", "text"))
    return once.withColumn("fields", F.split(F.col("text"), ",", -1))
