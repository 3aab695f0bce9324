"""Shared relational operators on hand-sized inputs with known answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from plover.operators import relational as rel


def test_group_medians_skip_nulls_per_column(spark):
    df = spark.createDataFrame([("g", 1, None), ("g", 4, 2), ("g", None, 8), ("h", None, None)], "k string, a int, d int")
    got = {r.k: (r.median_a, r.median_d) for r in rel.group_medians(df, ["k"], ["a", "d"]).collect()}
    assert got == {"g": (2.5, 5.0), "h": (None, None)}


def test_screen_is_strict_and_drops_nulls(spark):
    df = spark.createDataFrame([(v,) for v in (-30, -29, 719, 720, None)], "y int")
    assert sorted(r.y for r in rel.screen_rows(df, "y", -30, 720).collect()) == [-29, 719]


def test_arg_extrema_first_position_wins(spark):
    df = spark.createDataFrame([("s", p, v) for p, v in zip((1, 2, 3, 4), (3.0, 1.0, 1.0, 3.0))] + [("t", 1, None)],
                               "k string, pos int, v double")
    got = {r.k: tuple(r)[1:] for r in rel.arg_extrema(df, ["k"], "v", "pos").collect()}
    assert got["s"] == (2, 1.0, 1, 3.0)
    assert got["t"] == (None, None, None, None)


def test_frequencies_factor_codes_and_union(spark):
    df = spark.createDataFrame([(v,) for v in ("b", "a", "b", "c", "c", None)], "x string")
    top = [(r.rank, r.x, r["count"]) for r in rel.top_frequencies(df, "x", 2).collect()]
    assert top == [(1, "b", 2), (2, "c", 2)]
    codes = sorted((r.x, r.code) for r in rel.encode_factor(df, "x").collect())
    assert codes == [("a", 1), ("b", 2), ("c", 3)]
    both = rel.union_tagged({"one": df, "two": df.limit(2)})
    assert both.count() == 8 and both.filter(F.col("source") == "two").count() == 2


def test_filter_by_scalar_and_group_concat(spark):
    labels = spark.createDataFrame([(1990, "b"), (1990, "a"), (1980, "z")], "season int, name string")
    tracks = spark.createDataFrame([(1985,), (1999,)], "season int")
    kept = rel.filter_by_scalar(labels, "season", tracks, "season", F.min, ">=")
    joined = rel.group_concat(kept, ["season"], ["name"], ["name"], "\n").collect()
    assert [(r.season, r.name) for r in joined] == [(1990, "a\nb")]


def test_split_fields_ignores_quotes(spark):
    df = spark.createDataFrame([('a,"b,c",d',), ("x",)], "line string")
    got = df.select(*rel.split_fields(F.col("line"), ",", [1, 2, 4])).collect()
    assert tuple(got[0]) == ("a", '"b', "d") and tuple(got[1]) == ("x", None, None)
