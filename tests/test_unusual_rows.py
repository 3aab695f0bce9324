"""Rows that the delivered tables hold rarely: late files, repeats, the text NA and split characters.

All rows here are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from plover.plans import delivered_flights, files, storms
from plover.sources import delivered as dv
from plover.sources import sinks
from plover.streaming import follow

HEADER = ",".join(dv.HEADER_NAMES)
MONTH = 30 * 86400


def flight_line(origin: str, year: int) -> str:
    return f"{year},1,1,1,1,1,1,1,AA,1,N1,1,1,1,5,6,{origin},LAX,100,1,1,0,NA,0,NA,NA,NA,NA,NA"


def test_streams_take_files_of_any_age_once(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(landing)

    def deliver(name, origin, age):
        path, at = os.path.join(landing, name), 1_700_000_000 - age
        with open(path, "w") as f:
            f.write(f"{HEADER}\n{flight_line(origin, 2001)}\n")
        os.utime(path, (at, at))

    def run():
        follow.follow_flight_records(spark, landing, out, f"{out}-ck").awaitTermination()
        follow.follow_origin_counts(spark, landing, f"{out}-counts", f"{out}-counts-ck").awaitTermination()

    deliver("new.csv", "SFO", 5 * MONTH)
    run()
    deliver("late.csv", "JFK", 12 * MONTH)  # stamped long before the newest file
    deliver("next.csv", "ORD", 0)
    run()
    deliver("new.csv", "SFO", -5 * MONTH)  # delivered again months later
    run()
    assert sorted(r.origin for r in follow.read_flight_records(spark, out).collect()) == ["JFK", "ORD", "SFO"]
    counts = {r.origin: r.flights for r in follow.read_origin_counts(spark, f"{out}-counts").collect()}
    assert counts == {"JFK": 1, "ORD": 1, "SFO": 1}


def test_the_text_na_is_an_airport_and_skipped_lines_are_counted(spark, tmp_path):
    lines = [HEADER, flight_line("NA", 2001), flight_line("SFO", 2001), flight_line("SFO", 2001).replace(",100,", ",far,"), "short"]
    table = [("a.csv", datetime(2020, 1, 1), i, line) for i, line in enumerate(lines, 1)]
    spark.createDataFrame(table, "file_path string, modified_at timestamp_ntz, line_no int, line string").write.parquet(str(tmp_path / "ontime_csv.parquet"))
    counts = {r.origin: r.flights for r in delivered_flights.origin_line_counts(spark, str(tmp_path)).collect()}
    assert counts == {"NA": 1, "SFO": 2}
    skipped = []
    medians = delivered_flights.route_delay_medians(spark, str(tmp_path), skipped.append).collect()
    assert sorted(r.origin for r in medians) == ["NA", "SFO"]
    assert skipped == [1]  # the distance isn't needed here, so only the short line is skipped


def test_flags_inside_a_long_character(spark):
    line = "x" * 28 + "é" + "x" * 6 + "S" + "x" * 10
    got = spark.createDataFrame([(line,)], "line string").select(files.fixed_width_flags(F.col("line")).alias("f")).first().f
    assert got == "Ã" + "S" + "x"


def test_a_file_in_both_tables_is_one_file(spark):
    at = datetime(2020, 1, 1)
    csv = spark.createDataFrame([("f", at, 1, "ab"), ("f", at, 1, "ab"), ("f", at, 2, "é")], "file_path string, modified_at timestamp_ntz, line_no int, line string")
    daily = spark.createDataFrame([("f", datetime(2021, 1, 1), "abc")], "file_path string, modified_at timestamp_ntz, line string")
    assert [tuple(r) for r in files.catalog_lines(csv, daily).collect()] == [("f", datetime(2021, 1, 1), 3, 10)]


def test_repeated_fixes_have_their_own_noise(spark, small_dir):
    first, again = (storms.jittered_seasons(spark, small_dir).toPandas() for _ in range(2))
    assert first.season_jitter.nunique() == len(first)
    assert sorted(first.season_jitter) == sorted(again.season_jitter)
    assert (first.season_jitter - first.season).abs().max() <= 0.2


def test_csv_keeps_outer_white_space(spark, tmp_path):
    sinks.write_csv(spark.createDataFrame([(" A ", 1)], "a string, b int"), str(tmp_path / "out"))
    assert [r.value for r in spark.read.text(str(tmp_path / "out")).collect()] == [" A ,1"]
