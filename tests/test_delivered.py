"""Parsing of delivered CSV lines: headers, carriage returns, malformed
lines and files delivered twice."""

from __future__ import annotations

from plover.sources import delivered as dv

HEADER = ",".join(dv.HEADER_NAMES)
GOOD = "2001,4,1,3,1056,1105,1315,1326,AA,3346,N1,139,141,NA,-11,+9,SFO,LAX,805,NA,NA,0,NA,0,NA,NA,NA,NA,NA"


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def test_valid_invalid_and_copies(spark):
    # made-up delivered lines: a header, good lines, a truncated line, a
    # letter in a delay, an extra field, a trailing carriage return, and a
    # file delivered twice
    rows = [
        ("a.csv", 1, HEADER),
        ("a.csv", 2, GOOD),
        ("a.csv", 3, GOOD.replace("-11", "1x")),
        ("a.csv", 4, GOOD + ",extra"),
        ("a.csv", 5, GOOD + "\r"),
        ("a.csv", 6, "2001,4,1"),
        ("a.csv", 7, ""),
        ("b.csv", 1, HEADER),
        ("b.csv", 2, GOOD.replace("SFO", "A0 (1)")),
        ("b.csv", 2, GOOD.replace("SFO", "A0 (1)")),
    ]
    lines = lines_df(spark, rows)
    typed = {(r.file_path, r.line_no): r for r in dv.typed_flights(lines).collect()}
    assert sorted(typed) == [("a.csv", 2), ("a.csv", 5), ("b.csv", 2)]
    rec = typed[("a.csv", 2)]
    assert rec.tail_num == "N1" and rec.air_time is None and rec.arr_delay == -11 and rec.dep_delay == 9
    assert typed[("a.csv", 5)].late_aircraft_delay is None
    assert typed[("b.csv", 2)].origin == "A0 (1)"
    bad = sorted((r.file_path, r.line_no) for r in dv.malformed_lines(lines).collect())
    assert bad == [("a.csv", 3), ("a.csv", 4), ("a.csv", 6), ("a.csv", 7)]


def test_only_one_carriage_return_is_removed(spark):
    lines = lines_df(spark, [("a.csv", 1, GOOD + "\r\r")])
    assert dv.typed_flights(lines).count() == 0
    assert dv.malformed_lines(lines).count() == 1


def test_numeric_checks_can_be_limited(spark):
    lines = lines_df(spark, [("a.csv", 2, GOOD.replace(",805,", ",8o5,"))])
    assert dv.typed_flights(lines).count() == 0
    assert dv.flight_records(lines, [17], required_numeric=[2, 15, 16]).count() == 1
