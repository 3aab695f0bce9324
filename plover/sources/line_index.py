"""A sparse index of lines: where each block of a file stands in the order of all lines.

A block holds the lines of one file whose numbers share a bucket of
``bitmap_bucket_number``, up to 32,768. The distinct line numbers of a block are
counted with a bitmap of 4 KB, so building the index shuffles one bitmap for each
block and task instead of the lines. A range of positions then reads only the
blocks that it overlaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def index_blocks(lines: DataFrame) -> DataFrame:
    """One row per block: ``file_path``, ``block``, its lowest and highest ``line_no``
    (``low``, ``high``), and the positions of its ``first`` and ``last`` line.

    Positions count the distinct lines from 1, by ``file_path``, then ``line_no``.
    Lines without a path or number have none.
    """
    number = F.col("line_no").cast("bigint")
    counted = (
        lines.where("file_path IS NOT NULL AND line_no IS NOT NULL")
        .groupBy("file_path", F.bitmap_bucket_number(number).alias("block"))
        .agg(F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(number))).alias("n"), F.min("line_no").alias("low"), F.max("line_no").alias("high"))
    )
    # One window spans the files, the other the blocks of a file; neither sees a line.
    files = counted.groupBy("file_path").agg(F.sum("n").alias("all"))
    files = files.select("file_path", (F.sum("all").over(Window.orderBy("file_path")) - F.col("all")).alias("before"))
    last = F.col("before") + F.sum("n").over(Window.partitionBy("file_path").orderBy("block"))
    return counted.join(files, "file_path").withColumn("last", last).select("file_path", "block", "low", "high", (F.col("last") - F.col("n") + 1).alias("first"), "last")


def lines_between(lines: DataFrame, blocks: DataFrame, start: int, stop: int) -> DataFrame:
    """``position``, ``file_path``, ``line_no`` and ``line`` of the lines at positions ``start`` to ``stop``.

    ``blocks`` is the index of ``lines``. Blocks that follow each other hold lines
    that follow each other, so the blocks wanted are a range of paths and numbers, which
    the scan gets as a filter on constants. Lines are numbered block by block.
    """
    wanted = blocks.where((F.col("last") >= start) & (F.col("first") <= stop))
    ends = wanted.agg(F.min(F.struct("file_path", "low")).alias("low"), F.max(F.struct("file_path", "high")).alias("high")).first()
    if ends["low"] is None:
        return lines.select(F.lit(0).cast("bigint").alias("position"), "file_path", "line_no", "line").limit(0)
    (low_path, low), (high_path, high) = ends["low"], ends["high"]
    path, number = F.col("file_path"), F.col("line_no")
    inside = path.between(low_path, high_path) & ((path > low_path) | (number >= low)) & ((path < high_path) | (number <= high))
    picked = lines.where(inside).groupBy("file_path", "line_no").agg(F.min("line").alias("line"))
    placed = picked.withColumn("block", F.bitmap_bucket_number(number.cast("bigint"))).join(wanted.select("file_path", "block", "first"), ["file_path", "block"])
    within = F.row_number().over(Window.partitionBy("file_path", "block").orderBy("line_no"))
    numbered = placed.select((F.col("first") + within - 1).alias("position"), "file_path", "line_no", "line")
    return numbered.where(F.col("position").between(start, stop))
