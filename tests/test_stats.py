"""Exact order statistics, box plots, histograms and scalar functions on
hand-sized inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plover.functions import scalar as fx
from plover.operators import stats


def test_type7_quartiles_and_box(spark):
    df = spark.createDataFrame([("g", float(v)) for v in range(1, 7)], "g string, y double")
    out = stats.boxplot_stats(df, ["g"], "y").collect()[0]
    assert (out.q1, out.median, out.q3) == pytest.approx((2.25, 3.5, 4.75))
    assert out.lower_whisker == 1 and out.upper_whisker == 6 and out.outliers == 0


def test_box_outliers_counted_with_repeats(spark):
    vals = [1, 2, 2, 3, 3, 3, 4, 100, 100]
    df = spark.createDataFrame([("g", float(v)) for v in vals], "g string, y double")
    out = stats.boxplot_stats(df, ["g"], "y").collect()[0]
    assert out.upper_whisker == 4 and out.outliers == 2 and out.n == 9


def test_five_number(spark):
    df = spark.createDataFrame([("g", v) for v in range(1, 7)] + [("h", 5)], "g string, y int")
    got = {r.g: tuple(r)[1:] for r in stats.five_number(df, ["g"], "y").collect()}
    assert got["g"] == (1, 2, 3.5, 5, 6)
    assert got["h"] == (5, 5, 5, 5, 5)


def test_histogram_right_closed_with_zero_bins(spark):
    df = spark.createDataFrame([("g", v) for v in (0.0, 10.0, 11.0, 20.0, 25.0, None)], "g string, y double")
    out = sorted((r.bin, r["count"]) for r in stats.histogram(df, ["g"], "y", [0, 10, 20, 30, 40]).collect())
    assert out == [(1, 2), (2, 2), (3, 1), (4, 0)]


def test_sturges_bins_cover_all_values(spark):
    df = spark.createDataFrame([("g", float(v)) for v in range(0, 100, 3)], "g string, y double")
    out = stats.sturges_histogram(df, ["g"], "y").collect()
    assert sum(r["count"] for r in out) == 34
    assert min(r.lower for r in out) <= 0 and max(r.upper for r in out) >= 99


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [("ana", None, "$1.5", -5), (None, 3, "$$2", 30), ("x", 1, "unknown", 90), ("y", 2, " $3 ", None)],
        "name string, deaths int, damage string, d int",
    )
    out = df.select(
        fx.paste(["name", "deaths"], ": ").alias("p"),
        fx.parse_money("damage").alias("m"),
        fx.clamp("d", 0, 60).alias("c"),
        fx.not_in_keep_null("name", ["x"]).alias("keep"),
    ).collect()
    assert [r.p for r in out] == ["ana: NA", "NA: 3", "x: 1", "y: 2"]
    assert [r.m for r in out] == [1.5, None, None, 3.0]
    assert [r.c for r in out] == [0, 30, 60, None]
    assert [r.keep for r in out] == [True, True, False, True]


def test_month_name_and_time_of_day(spark):
    df = spark.createDataFrame([("1999-07-04 06:00:00", 1830)], "t string, hhmm int")
    r = df.select(fx.month_name(fx.month_number_from_iso("t")).alias("m"), fx.time_of_day("hhmm").alias("h")).first()
    assert r.m == "July" and r.h == pytest.approx(18.5)


def test_right_closed_bin_edges(spark):
    df = spark.range(1).select(F.array(*[F.lit(v) for v in (-1.0, 0.0, 0.5, 1.0, 2.0, 2.5)]).alias("a"))
    col = F.explode("a").alias("y")
    out = [r.b for r in df.select(col).select(stats.right_closed_bin(F.col("y"), [0, 1, 2]).alias("b")).collect()]
    assert out == [None, 1, 1, 1, 2, None]
