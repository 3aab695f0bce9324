"""Row numbering, slices, samples, rebalanced files and contours."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plover.operators import contours, ordering
from plover.plans.files import delivered_line_index, slice_lines
from plover.sources import snapshot
from plover.sources.line_index import index_blocks


def test_number_rows_is_gapless_and_ordered(spark):
    df = spark.range(1000).select(
        (F.col("id") % 7).alias("a"), F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id") % 11).alias("b"),
        F.col("id").alias("k"),
    ).repartition(5)
    order = [F.asc("a"), F.asc_nulls_last("b"), F.asc("k")]
    got = ordering.number_rows(df, order).orderBy("row_no").collect()
    assert [r.row_no for r in got] == list(range(1, 1001))
    expected = sorted(df.collect(), key=lambda r: (r.a, r.b is None, r.b if r.b is not None else 0, r.k))
    assert [r.k for r in got] == [r.k for r in expected]


def test_index_rows_gapless(spark):
    got = sorted(r.row_index for r in ordering.index_rows(spark.range(0, 300, 1, 6)).collect())
    assert got == list(range(300))


def test_slice_lines_with_gaps_and_copies(spark):
    rows = [("b", 1, "b1"), ("a", 1, "a1"), ("a", 3, "a3"), ("a", 3, "a3"), ("c", 2, "c2"), ("b", 2, "b2")]
    df = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    got = [(r.position, r.line) for r in slice_lines(df, 2, 4).orderBy("position").collect()]
    assert got == [(2, "a3"), (3, "b1"), (4, "b2")]


def test_line_index_over_blocks_and_its_reuse(spark, small_dir, tmp_path):
    rows = [(f, n, f"{f}{n}") for f, step, top in (("a", 7, 100_000), ("b", 1, 5), ("c", 40_000, 120_001)) for n in range(1, top, step)]
    df = spark.createDataFrame([*rows, *rows[::5], (None, 1, "x"), ("a", None, "x")], "file_path string, line_no int, line string")
    blocks = index_blocks(df).checkpoint()
    assert blocks.count() == 8 and blocks.agg({"last": "max"}).first()[0] == len(rows)
    for start, stop in ((1, 3), (4681, 4683), (14_280, 14_295), (len(rows), len(rows) + 9), (len(rows) + 1, len(rows) + 2)):
        got = [(r.position, r.line) for r in slice_lines(df, start, stop, blocks).orderBy("position").collect()]
        assert got == [(i, rows[i - 1][2]) for i in range(start, stop + 1) if i <= len(rows)]
    first = delivered_line_index(spark, small_dir, str(tmp_path)).inputFiles()
    assert delivered_line_index(spark, small_dir, str(tmp_path)).inputFiles() == first


def test_exact_sample_size(spark):
    df = spark.range(100).withColumnRenamed("id", "flight_id")
    assert ordering.exact_sample(df, 17, 5, "flight_id").count() == 17
    assert ordering.exact_sample(df, 1000, 5, "flight_id").count() == 100


def test_rebalance_writes_even_files(spark, tmp_path):
    df = spark.range(0, 1003, 1, 3).union(spark.range(0, 10, 1, 1))
    out = str(tmp_path / "even")
    snapshot.rebalance_files(df, out, 6)
    counts = sorted(r.rows for r in snapshot.file_row_counts(spark, out).collect())
    files = [f for f in os.listdir(out) if f.endswith(".parquet")]
    assert len(files) == 6 and sum(counts) == 1013 and max(counts) - min(counts) <= 1


def test_contour_of_a_single_cell_and_a_saddle(spark):
    grid = spark.createDataFrame([(1, 1, [0.0, 2.0]), (1, 2, [2.0, 0.0])], "grid_id long, row_idx int, heights array<double>")
    cells = contours.cells(grid)
    segs = contours.contour_segments(cells, ["grid_id"], F.array(F.lit(1.0), F.lit(5.0))).collect()
    assert len(segs) == 2 and all(s.level == 1.0 for s in segs)
    ends = sorted(sorted([(s.x_from, s.y_from), (s.x_to, s.y_to)]) for s in segs)
    # centre mean 1 >= level: the two low corners are cut off
    assert ends == [[(1.0, 1.5), (1.5, 1.0)], [(1.5, 2.0), (2.0, 1.5)]]


def test_contour_simple_edge(spark):
    grid = spark.createDataFrame([(1, 1, [0.0, 0.0]), (1, 2, [4.0, 4.0])], "grid_id long, row_idx int, heights array<double>")
    segs = contours.contour_segments(contours.cells(grid), ["grid_id"], F.array(F.lit(1.0))).collect()
    assert len(segs) == 1
    s = segs[0]
    assert sorted([(s.x_from, s.y_from), (s.x_to, s.y_to)]) == [(1.0, 1.25), (2.0, 1.25)]
    assert pytest.approx(s.y_from) == 1.25


def test_rows_travel_to_even_files_as_compressed_columns(spark, tmp_path):
    table = spark.range(0, 5000, 1, 3).selectExpr(
        "id", "if(id % 3 = 0, null, cast(id % 7 as int)) AS n", "concat('LAX', id % 5) AS name", "array(id, null) AS pair", "timestamp_seconds(id) AS t"
    )
    out = str(tmp_path / "even")
    snapshot.rebalance_files(table, out, 4)
    back = spark.read.parquet(out)
    assert back.schema.simpleString() == table.schema.simpleString() and back.exceptAll(table).isEmpty() and back.count() == 5000
    assert sorted(r.rows for r in snapshot.file_row_counts(spark, out).collect()) == [1250] * 4
    batch = pa.RecordBatch.from_pydict({f"c{j}": np.arange(9000) % 50 for j in range(20)} | {"_file": np.arange(9000) // 5000})
    blocks = list(snapshot._pack([batch]))
    assert [b["file"][0].as_py() for b in blocks] == [0, 1] and sum(b.nbytes for b in blocks) < batch.nbytes / 5
    assert sum(b.num_rows for b in snapshot._unpack(blocks)) == 9000
