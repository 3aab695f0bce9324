"""Versions of a folder, the keyed store with its file index, and ranks without a sort."""

from __future__ import annotations

import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from plover.operators.ranks import rows_at, values_at
from plover.plans import delivered_flights as dfl
from plover.plans import storage
from plover.sources import keyed, notes
from plover.sources import delivered as dv


def test_readers_find_the_newest_complete_load(spark, small_dir, tmp_path, monkeypatch):
    base = str(tmp_path / "loads")
    with pytest.raises(FileNotFoundError):
        notes.read_current(spark, base, "flights")
    first = dfl.ontime_typed_load(spark, small_dir, base)
    assert notes.read_current(spark, base, "flights").inputFiles() == first.inputFiles()
    second = dfl.ontime_typed_load(spark, small_dir, base)
    assert set(notes.read_current(spark, base, "flights").inputFiles()) == set(second.inputFiles()) != set(first.inputFiles())

    def fail(lines):
        raise RuntimeError("stopped between the two tables")

    monkeypatch.setattr(dv, "malformed_lines", fail)
    with pytest.raises(RuntimeError):
        dfl.ontime_typed_load(spark, small_dir, base)
    assert len(glob.glob(f"{base}/run-*/flights")) == 3
    assert set(notes.read_current(spark, base, "flights").inputFiles()) == set(second.inputFiles())
    assert notes.read_current(spark, base, "quarantine").columns == ["file_path", "line_no", "line"]


def test_lookups_open_matching_files_only(spark, tmp_path):
    run = str(tmp_path / "store/run-1")
    # One key holds a third of all rows; some keys and distances are missing.
    rows = [(i, "HUB" if i % 3 == 0 else f"A{i % 40:02}" if i % 50 else None, i % 900 if i % 7 else None) for i in range(6000)]
    table = spark.createDataFrame(rows, "id long, place string, miles int")
    keyed.write_store(table, run, ["place", "miles"], ["id"], ["id"], partitions=12)
    assert notes.current_run(spark, str(tmp_path / "store")) == run
    everything = len(glob.glob(f"{run}/rows/part-*"))
    for place, below in [("HUB", None), ("HUB", 100), ("A07", None), ("A07", 300), ("A08", 0), ("none", None), (None, None)]:
        equal, under = {"place": place}, {} if below is None else {"miles": below}
        want = sorted(i for i, p, m in rows if p == place and p is not None and (below is None or m is not None and m < below))
        got = keyed.lookup(spark, run, equal, under)
        assert sorted(r.id for r in got.collect()) == want and got.columns == table.columns
        opened = keyed.files_for(spark, run, equal, under)
        assert set(map(os.path.basename, got.inputFiles())) <= set(map(os.path.basename, opened)) or not opened
        assert len(opened) < everything / 2
        if place == "HUB" and below is None:
            assert len(opened) >= 3  # the busy key is spread over files
    assert keyed.lookup(spark, run, {"place": "HUB"}).where("id = 3").count() == 1


def test_store_is_reused_until_the_table_changes(spark, small_dir, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    flights = spark.read.parquet(f"{small_dir}/ontime.parquet")
    flights.where("year < 2005").write.parquet(f"{data}/ontime.parquet")
    stores = lambda: len(glob.glob(f"{out}/run-*"))
    origins = [r.origin for r in flights.groupBy("origin").count().orderBy(F.desc("count")).limit(3).collect()]
    for code in origins:
        got = storage.keyed_origin_lookup(spark, data, code, 800, out)
        want = flights.where((F.col("year") < 2005) & (F.col("origin") == code) & (F.col("distance") < 800))
        assert sorted(r.flight_id for r in got.collect()) == sorted(r.flight_id for r in want.collect())
    assert stores() == 1
    flights.where("year >= 2005").write.mode("append").parquet(f"{data}/ontime.parquet")
    got = storage.keyed_origin_lookup(spark, data, origins[0], out_dir=out)
    assert got.count() == flights.where(F.col("origin") == origins[0]).count() and stores() == 2


def test_rows_at_ranks_equal_a_sort(spark):
    rng = random.Random(2)
    for codes, bits in ((2**20, 20), (5, 3), (1, 1)):  # many different codes, heavy ties, a single code
        rows = [(rng.randrange(codes), i) for i in range(3000)]
        table = spark.createDataFrame(rows, "c long, k long").repartition(4)
        ranks = sorted({1, 3000, *rng.sample(range(1, 3001), 6)})
        want = [sorted(rows)[r - 1] for r in ranks]
        assert rows_at(table, F.col("c"), F.col("k"), ranks, bits, step=4, few=10) == want
        assert rows_at(table, F.col("c"), F.col("k"), ranks, bits) == want
    assert rows_at(table, F.col("c"), F.col("k"), [], 1) == []


def test_folds_need_no_shuffle_of_rows(spark):
    from plover.models.selection import kfold_assign

    plan = kfold_assign(spark.range(2000).withColumnRenamed("id", "flight_id"), 10, 3)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Sort" not in plan


def test_values_at_ranks_equal_a_sort(spark):
    rng = random.Random(6)
    columns = {
        "even": [rng.random() for _ in range(4000)], "tied": [rng.randrange(3) for _ in range(4000)], "one": [7.5] * 4000,
        "wild": [rng.choice([-1, 1]) * 10 ** rng.uniform(-30, 30) for _ in range(4000)], "holes": [None if i % 3 else i / 7 for i in range(4000)],
    }
    table = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} {'int' if c == 'tied' else 'double'}" for c in columns)).repartition(3)
    values = {c: sorted(float(x) for x in v if x is not None) for c, v in columns.items()}
    ranks = {c: sorted({1, len(v) // 3, len(v) // 2, len(v)}) for c, v in values.items()}
    got = values_at(table, ranks, {c: (v[0], v[-1], len(v)) for c, v in values.items()}, parts=16, few=20)
    assert got == {c: [values[c][r - 1] for r in ranks[c]] for c in columns}
