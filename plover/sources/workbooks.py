"""Spreadsheet workbooks (.xlsx) read on the executors.

Each workbook is one binary file; a task opens it as a zip archive, finds
the named sheet through the workbook's relationships, and turns the sheet's
rows into records (first row = header).  Only the Python standard library is
used, so nothing has to be installed on the cluster.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``C12``."""
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _sheet_path(z: zipfile.ZipFile, sheet: str) -> str | None:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    rid = None
    for s in book.iterfind("m:sheets/m:sheet", _NS):
        if s.get("name") == sheet:
            rid = s.get(f"{{{_NS['r']}}}id")
    if rid is None:
        return None
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for r in rels.iterfind("rel:Relationship", _NS):
        if r.get("Id") == rid:
            target = r.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return None


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.iterfind("m:si", _NS)]


def sheet_rows(content: bytes, sheet: str) -> list[list[str | None]]:
    """The rows of sheet ``sheet`` as lists of cell texts (None if empty)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        path = _sheet_path(z, sheet)
        if path is None:
            return []
        strings = _shared_strings(z)
        root = ET.fromstring(z.read(path))
    rows = []
    for row in root.iterfind("m:sheetData/m:row", _NS):
        cells: dict[int, str | None] = {}
        for pos, c in enumerate(row.iterfind("m:c", _NS)):
            idx = _column_index(c.get("r")) if c.get("r") else pos
            kind = c.get("t")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                v = c.find("m:v", _NS)
                text = v.text if v is not None else None
                if kind == "s" and text is not None:
                    text = strings[int(text)]
            cells[idx] = text if text != "" else None
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _convert(values: list, kind: T.DataType) -> pd.Series:
    if isinstance(kind, (T.IntegerType, T.LongType)):
        num = pd.to_numeric(pd.Series(values, dtype="object"), errors="coerce")
        return num.round().astype("Int64")
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return pd.to_numeric(pd.Series(values, dtype="object"), errors="coerce").astype("float64")
    return pd.Series(values, dtype="object")


def read_workbooks(spark: SparkSession, path: str, sheet: str, schema: T.StructType, glob: str = "*.xlsx") -> DataFrame:
    """Rows of sheet ``sheet`` of every workbook under ``path``, typed by
    ``schema`` (the header row names the columns; it is dropped, empty
    cells are null, columns absent from a workbook are null)."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("content")
    )
    names = [f.name for f in schema.fields]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for content in pdf["content"]:
                rows = sheet_rows(bytes(content), sheet)
                if not rows:
                    continue
                header = [h.strip() if isinstance(h, str) else h for h in rows[0]]
                body = rows[1:]
                cols = {}
                for f in schema.fields:
                    i = header.index(f.name) if f.name in header else None
                    vals = [(r[i] if i is not None and i < len(r) else None) for r in body]
                    cols[f.name] = _convert(vals, f.dataType)
                yield pd.DataFrame(cols, columns=names)

    return files.mapInPandas(parse, schema)
