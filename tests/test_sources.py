"""Round trips of the file sources and sinks on small files the tests write."""

from __future__ import annotations

import bz2
import os

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.sources import csv as csvsrc
from plover.sources import sinks, text, workbooks


def test_numbered_lines_plain_and_bz2(spark, tmp_path):
    root = tmp_path / "files"
    (root / "y1").mkdir(parents=True)
    (root / "y1" / "a.csv").write_text("h\nl1\nl2\r\n\nl4\n")
    with open(root / "y1" / "b.csv.bz2", "wb") as fh:
        fh.write(bz2.compress(b"h\nx1\nx2\n"))
    got = text.read_numbered_lines(spark, str(root)).select("file_path", "line_no", "line").collect()
    by = {(os.path.basename(r.file_path), r.line_no): r.line for r in got}
    assert by == {("a.csv", 1): "h", ("a.csv", 2): "l1", ("a.csv", 3): "l2\r", ("a.csv", 4): "", ("a.csv", 5): "l4",
                  ("b.csv.bz2", 1): "h", ("b.csv.bz2", 2): "x1", ("b.csv.bz2", 3): "x2"}


def test_numbered_lines_across_splits(spark, tmp_path):
    path = tmp_path / "big.txt"
    path.write_text("".join(f"line {i}\n" for i in range(1, 20001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = text.read_numbered_lines(spark, str(path))
        assert got.rdd.getNumPartitions() > 1
        assert got.filter(F.concat(F.lit("line "), F.col("line_no").cast("string")) != F.col("line")).count() == 0
        assert got.count() == 20000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_file_catalog_filters_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1\n")
    (tmp_path / "b.txt").write_text("22\n")
    got = text.file_catalog(spark, str(tmp_path), glob="*.csv").collect()
    assert [(os.path.basename(r.file_path), r.bytes) for r in got] == [("a.csv", 2)]


def test_csv_append_and_declared_read(spark, tmp_path):
    out = str(tmp_path / "csv")
    df = spark.createDataFrame([(1, "a", None), (2, None, 5)], "id long, s string, v int")
    sinks.write_csv(df.filter("id = 1"), out)
    sinks.write_csv(df.filter("id = 2"), out, mode="append")
    back = csvsrc.read_csv_declared(spark, out, "id long, s string, v int", null_value="NA")
    assert sorted(back.collect()) == sorted(df.collect())
    text_lines = [line for f in os.listdir(out) if f.startswith("part") for line in open(os.path.join(out, f))]
    assert not any(line.startswith("id") for line in text_lines)


def test_single_text_file(spark, tmp_path):
    out = str(tmp_path / "one")
    sinks.write_single_text_file(spark.range(0, 100, 1, 4).select(F.col("id").cast("string")), out)
    parts = [f for f in os.listdir(out) if f.startswith("part")]
    assert len(parts) == 1


def test_workbook_sheet_by_name(spark, tmp_path):
    import zipfile

    sheet = ('<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
             '<sheetData><row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>year</t></is></c></row>'
             '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2"><v>1999</v></c></row>'
             '<row r="3"><c r="B3"><v>2000</v></c></row></sheetData></worksheet>')
    other = sheet.replace("1999", "1")
    with zipfile.ZipFile(tmp_path / "w.xlsx", "w") as z:
        z.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                   '<sheet name="other" sheetId="1" r:id="rId1"/><sheet name="panel" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/s1.xml"/><Relationship Id="rId2" Target="worksheets/s2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   '<si><t>country</t></si><si><t>Chile</t></si></sst>')
        z.writestr("xl/worksheets/s1.xml", other)
        z.writestr("xl/worksheets/s2.xml", sheet)
    schema = T.StructType([T.StructField("country", T.StringType()), T.StructField("year", T.IntegerType())])
    got = sorted(workbooks.read_workbooks(spark, str(tmp_path), "panel", schema).collect(), key=lambda r: r.year)
    assert [(r.country, r.year) for r in got] == [("Chile", 1999), (None, 2000)]


def test_inferred_csv_keeps_na_text(spark, tmp_path):
    pdf = pd.DataFrame({"basin": ["NA", "", "EP"], "season": [1990, 1991, 1992], "t": ["1990-01-01 00:00:00"] * 3})
    path = tmp_path / "s.csv"
    pdf.to_csv(path, index=False)
    got = csvsrc.read_csv_inferred(spark, str(path))
    assert dict(got.dtypes) == {"basin": "string", "season": "int", "t": "string"}
    assert [r.basin for r in got.orderBy("season").collect()] == ["NA", None, "EP"]


def test_grep_and_shapes_on_disk(spark, tmp_path):
    import time as _time

    from plover.plans import files

    for i, body in enumerate(["h,a\n1,x\n2,y\n", "h,a\n3,x\n", "h,a\n4,x\n5,x\n"]):
        p = tmp_path / f"f{i}.csv"
        p.write_text(body)
        os.utime(p, (1_000_000 + i * 100, 1_000_000 + i * 100))
    (tmp_path / "skip.txt").write_text("1,x\n")
    _time.sleep(0.1)
    hits = files.grep_recent_files_on_disk(spark, str(tmp_path), "*.csv", 2, ",x$").collect()
    assert sorted((os.path.basename(r.file_path), r.line_no) for r in hits) == [("f1.csv", 2), ("f2.csv", 2), ("f2.csv", 3)]
    shapes = {os.path.basename(r.file_path): r for r in files.csv_shapes_on_disk(spark, str(tmp_path), "*.csv").collect()}
    assert shapes["f0.csv"].lines == 3 and shapes["f0.csv"].header == "h,a" and shapes["f0.csv"].columns == 2
    assert shapes["f1.csv"].first_record == "3,x"
