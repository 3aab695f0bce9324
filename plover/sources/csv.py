"""CSV readers: declared schemas (no inference) and inferred ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv_declared(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    header: bool = False,
    null_value: str | None = None,
) -> DataFrame:
    """Read CSV files with a declared schema: no inference pass, columns
    named and typed by ``schema``; with ``header`` the first line of every
    file is dropped.  Compressed files (bz2, gzip) are read directly."""
    reader = spark.read.schema(schema).option("header", header).option("mode", "PERMISSIVE")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read CSV files inferring numeric column types from the text.

    Only empty fields are missing: text such as ``NA`` stays text (a basin
    code).  Date and time texts stay text as well (the timestamp patterns
    are set to a form with a literal ``T`` and zone that plain
    ``YYYY-MM-DD HH:MM:SS`` text never matches), to be parsed explicitly
    where a job needs them.
    """
    return (
        spark.read.option("header", header)
        .option("inferSchema", True)
        .option("nullValue", "")
        .option("preferDate", False)
        .option("dateFormat", "yyyy-MM-dd'T'")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSS")
        .csv(path)
    )
