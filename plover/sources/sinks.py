"""Writers: text folders, a single part file, and CSV that can be appended to."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column string DataFrame as a folder of text part files,
    one line per row, as many parts as the data has partitions."""
    df.write.mode(mode).text(path)


def write_single_text_file(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a small one-column result as exactly one text part file.

    ``repartition(1)`` adds a shuffle, so the upstream scan and filter still
    run in parallel and only the final rows meet in one task; ``coalesce(1)``
    would pull the whole upstream stage into a single task.
    """
    df.repartition(1).write.mode(mode).text(path)


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    null_value: str = "NA",
    header: bool = False,
) -> None:
    """Write CSV (headerless by default) with ``null_value`` for nulls.

    ``mode="append"`` adds new part files beside the existing ones, which is
    how a second batch joins the first in the same folder.
    """
    (
        df.write.mode(mode)
        .option("header", header)
        .option("nullValue", null_value)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
