"""Pure text helpers: shell wildcards and line splitting, checked against
the standard library on generated inputs."""

from __future__ import annotations

import fnmatch
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plover.functions import text as tx


def python_regex(java: str) -> str:
    return java.replace(r"\z", r"\Z")


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab*?.[]!", max_size=6), st.text(alphabet="ab./[]!", max_size=6))
def test_glob_matches_like_fnmatch(pattern, name):
    expected = fnmatch.fnmatchcase(name, pattern)
    assert bool(re.match(python_regex(tx.glob_regex(pattern)), name, re.S)) == expected


def test_glob_on_names_does_not_cross_slashes():
    rx = python_regex(tx.glob_regex("*.csv", slash_special=True))
    assert re.match(rx, "a.csv") and not re.match(rx, "dir/a.csv")


def test_lines_and_words(spark):
    df = spark.createDataFrame([("a\nb\r\n\nc\n",), ("",), ("x y\t z\x0bw\x0c",), (None,)], "t string")
    rows = df.select(tx.lines(F.col("t")).alias("l"), tx.words(F.col("t")).alias("w"),
                     tx.word_count(F.col("t")).alias("n"), tx.line_feeds(F.col("t")).alias("f")).collect()
    assert rows[0].l == ["a", "b\r", "", "c"] and rows[0].f == 4
    assert rows[1].l == [] and rows[1].n == 0
    assert rows[2].w == ["x", "y", "z", "w"] and rows[2].n == 4
    assert rows[3].n == 0 and rows[3].f == 0
