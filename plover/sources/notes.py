"""Small logs of finished work, and versions of a folder that readers can trust.

A note is one line in a JSON file of its own, moved into place in one step. It
is written after the data that it speaks of, so whoever follows the notes meets
complete data only, whatever failed half-way beside it. Nothing is overwritten
or deleted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

VERSION = "version bigint, run string, about string"


def add_note(spark: SparkSession, log: str, schema: str, *values) -> None:
    """Append one note to the folder ``log``."""
    spark.createDataFrame([values], schema).coalesce(1).write.mode("append").json(log)


def read_notes(spark: SparkSession, log: str, schema: str) -> list[Row]:
    """All notes of a log; none if it doesn't exist yet."""
    try:
        return spark.read.schema(schema).json(log).collect()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def publish(spark: SparkSession, run: str, about: str = "") -> None:
    """Make the complete folder ``run`` the current version of the folder that holds it.

    ``about`` says what the version was made from. Of runs that are published at
    the same time, the one whose name sorts last is current.
    """
    base, _, name = run.rpartition("/")
    last = max((n["version"] for n in read_notes(spark, f"{base}/versions", VERSION)), default=0)
    add_note(spark, f"{base}/versions", VERSION, last + 1, name, about)


def current_run(spark: SparkSession, base: str, about: str | None = None) -> str | None:
    """The folder of the newest version of ``base``, or of the newest one made from ``about``; None without one."""
    notes = [n for n in read_notes(spark, f"{base}/versions", VERSION) if about is None or n["about"] == about]
    return f"{base}/{max(notes, key=lambda n: (n['version'], n['run']))['run']}" if notes else None


def read_current(spark: SparkSession, base: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of the newest version of ``base``."""
    run = current_run(spark, base.rstrip("/"))
    if run is None:
        raise FileNotFoundError(f"no complete version in {base}")
    return spark.read.parquet(f"{run}/{table}")
