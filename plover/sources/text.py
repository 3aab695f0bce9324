"""Plain text files on disk as line tables, and file catalogues.

:func:`read_numbered_lines` gives files the same ``(file_path, line_no,
line)`` shape as the delivered-line table, so every line job runs on either.
Line numbers are exact without a whole-file window: a text file may be split
into several blocks read by different tasks, so each line is numbered within
its block (the block's rows arrive in order from one task) and shifted by
the line counts of the file's earlier blocks - a small table with one row
per block.  Compressed files such as bz2 are read directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_numbered_lines(
    spark: SparkSession,
    path: str | list[str],
    glob: str | None = None,
    modified_after: str | None = None,
    recursive: bool = True,
) -> DataFrame:
    """``(file_path, modified_at, line_no, line)`` for every line of the
    text files under ``path`` (optionally filtered by a file-name glob and a
    modification time).

    The scan is read twice (once for per-block counts), so both passes see
    the same deterministic file splits.
    """
    # Only a line feed ends a line, so a carriage return stays in the text.
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower()).option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if modified_after:
        reader = reader.option("modifiedAfter", modified_after)
    raw = text_with_positions(reader.text(path))
    return number_lines(raw)


def split_offsets(raw: DataFrame) -> DataFrame:
    """One row per split of a text file: ``_first``, the id of its first line, and
    ``_before``, the number of lines in earlier splits of the file.

    ``raw`` has the columns that :func:`number_lines` needs."""
    blocks = raw.groupBy("file_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return blocks.select("file_path", "_block", "_first", "_before")


def number_lines(raw: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """Exact line numbers for lines read by the text source.

    ``raw`` has ``file_path``, ``modified_at``, ``_block`` (the split's
    start offset), ``_mid`` (``monotonically_increasing_id`` taken right at
    the scan) and ``line``.  Lines of one split are read in order by one
    task, so ``_mid - min(_mid)`` numbers them within the split; earlier
    splits of the same file add their counts (one small row per split).

    Callers that use the lines several times can keep the :func:`split_offsets`
    of ``raw`` and pass them as ``offsets``.
    """
    numbered = raw.join(split_offsets(raw) if offsets is None else offsets, ["file_path", "_block"])
    return numbered.select(
        "file_path",
        F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
        (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
    )


def text_with_positions(reader_df: DataFrame, with_ids: bool = True) -> DataFrame:
    """Columns of a text-source DataFrame needed by :func:`number_lines`.

    ``_mid`` must be taken directly above the scan; streaming queries add it
    per micro-batch instead (``with_ids=False``)."""
    cols = [
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    ]
    if with_ids:
        cols.append(F.monotonically_increasing_id().alias("_mid"))
    return reader_df.select(*cols)


def file_catalog(
    spark: SparkSession,
    path: str,
    glob: str | None = None,
    modified_after: str | None = None,
    recursive: bool = True,
) -> DataFrame:
    """``(file_path, modified_at, bytes)`` of the files under ``path``,
    selected by name and age.  The file contents are never read: the binary
    file source only lists and stats the files when ``content`` is not
    selected."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if modified_after:
        reader = reader.option("modifiedAfter", modified_after)
    return reader.load(path).select(
        F.col("path").alias("file_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("length").alias("bytes"),
    )
