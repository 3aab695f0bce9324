"""Binary columnar snapshots and even rewrites.

Parquet replaces text parsing on every later read: a typed, compressed,
column-pruned copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.ordering import index_rows


def write_snapshot(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a typed Parquet snapshot to a new folder."""
    df.write.mode(mode).parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Reload a snapshot: no parsing, types and nulls as written."""
    return spark.read.parquet(path)


def rebalance_files(df: DataFrame, path: str, n: int, mode: str = "errorifexists") -> None:
    """Rewrite ``df`` as exactly ``n`` Parquet files whose row counts differ
    by at most one, whatever the skew of the input files.

    Rows get gapless numbers in their physical order (no sort), and each file
    takes a run of them.  The one task that writes a file has to read all its
    rows, so they travel as compressed columns, a fraction of the size of rows.
    """
    least, larger = divmod(df.count(), n)  # the first files hold one row more
    row = F.col("_row")
    file_no = F.greatest(F.floor(row / F.lit(least + 1)), F.floor((row - larger) / F.lit(max(least, 1)))).cast("int")
    numbered = index_rows(df, "_row").withColumn("_file", file_no).drop("_row")
    blocks = numbered.mapInArrow(_pack, "file int, block binary").repartitionById(n, "file")
    blocks.mapInArrow(_unpack, df.schema).write.mode(mode).parquet(path)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run of rows with the same ``_file`` as one compressed block."""
    for batch in batches:
        files = batch["_file"].to_numpy()
        starts = np.flatnonzero(np.diff(files, prepend=-1)).tolist()
        rows = batch.drop_columns(["_file"])
        for start, end in zip(starts, [*starts[1:], len(files)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(rows.slice(start, end - start))
            yield pa.RecordBatch.from_pydict({"file": pa.array([files[start]], pa.int32()), "block": pa.array([sink.getvalue().to_pybytes()], pa.binary())})


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_buffer())


def file_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """``(file_no, rows)``: the row count of every data file of a Parquet
    folder, files numbered 1.. in name order (a small table)."""
    from pyspark.sql import Window

    counts = spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("_f")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.select(F.row_number().over(Window.orderBy("_f")).alias("file_no"), "rows")
