"""User-function wrappers and the streaming file followers."""

from __future__ import annotations

import os
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from plover.operators import user
from plover.plans.flights import _median_reducer
from plover.sources import delivered as dv
from plover.streaming import follow
from plover.streaming.batches import BatchTables


def test_reduce_groups_with_keys_across_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rng = np.random.default_rng(3)
        rows = [("C", 1, f"O{k % 5}", "D", int(rng.integers(-5, 5)) if k % 4 else None, int(rng.integers(0, 9)))
                for k in range(400)]
        df = spark.createDataFrame(rows, "unique_carrier string, month int, origin string, dest string, arr_delay int, dep_delay int")
        schema = ("unique_carrier string, month int, origin string, dest string, arr_n bigint, dep_n bigint, "
                  "median_arr_delay double, median_dep_delay double")
        got = {r.origin: r for r in user.reduce_groups(df, ["unique_carrier", "month", "origin", "dest"],
                                                       ["arr_delay", "dep_delay"], _median_reducer, schema).collect()}
        pdf = pd.DataFrame(rows, columns=["c", "m", "origin", "d", "arr", "dep"])
        for origin, g in pdf.groupby("origin"):
            assert got[origin].arr_n == g["arr"].notna().sum()
            assert got[origin].median_arr_delay == pytest.approx(g["arr"].dropna().median())
            assert got[origin].median_dep_delay == pytest.approx(g["dep"].median())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_reduce_associative_is_partition_independent(spark):
    def init(pdf):
        return pdf.groupby("k", as_index=False).agg(n=("v", "count"), s=("v", "sum"))

    def combine(pdf):
        return pdf.groupby("k", as_index=False).agg(n=("n", "sum"), s=("s", "sum"))

    df = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    out = []
    for parts in (1, 5):
        r = user.reduce_associative(df.repartition(parts), ["k"], init, combine, lambda p: p,
                                    "k long, n long, s long", "k long, n long, s long")
        out.append(sorted(r.collect()))
    assert out[0] == out[1]
    assert sum(r.n for r in out[0]) == 1000


HEADER = ",".join(dv.HEADER_NAMES)


def flight_line(origin: str, year: int) -> str:
    return f"{year},1,1,1,1,1,1,1,AA,1,N1,1,1,1,5,6,{origin},LAX,100,1,1,0,NA,0,NA,NA,NA,NA,NA"


def test_follow_files_survives_restarts_and_repeats(spark, tmp_path):
    landing, out, ck = (str(tmp_path / p) for p in ("in", "out", "ck"))
    os.makedirs(landing)

    def deliver(name, lines):
        with open(os.path.join(landing, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")

    # made-up flight files; the second wave repeats the first file
    deliver("f1.csv", [HEADER, flight_line("SFO", 2001), flight_line("SFO", 2001), "bad,line"])
    follow.follow_flight_records(spark, landing, out, ck).awaitTermination()
    follow.follow_origin_counts(spark, landing, out + "_counts", ck + "_counts").awaitTermination()
    time.sleep(1)
    deliver("f1.csv", [HEADER, flight_line("SFO", 2001), flight_line("SFO", 2001), "bad,line"])
    deliver("f2.csv", [HEADER, flight_line("JFK", 2002)])
    follow.follow_flight_records(spark, landing, out, ck).awaitTermination()
    follow.follow_origin_counts(spark, landing, out + "_counts", ck + "_counts").awaitTermination()
    recs = follow.read_flight_records(spark, out)
    keys = sorted((os.path.basename(r.file_path), r.line_no) for r in recs.collect())
    assert keys == [("f1.csv", 2), ("f1.csv", 3), ("f2.csv", 2)]
    assert follow.read_quarantine(spark, out).count() == 1
    counts = {(r.origin, r.year): r.flights for r in follow.read_origin_counts(spark, out + "_counts").collect()}
    assert counts == {("SFO", 2001): 2, ("JFK", 2002): 1}


def test_lines_of_split_files_are_numbered_without_a_shuffle(spark, tmp_path, monkeypatch):
    landing, out, plans = str(tmp_path / "in"), str(tmp_path / "out"), []
    os.makedirs(landing)
    # made-up flight files; one is split many times, one is empty
    lines = [HEADER] + ["bad,line" if i % 50 == 0 else flight_line("SFO", 2001) for i in range(2, 401)]
    for name, text in {"long.csv": "\n".join(lines) + "\n", "empty.csv": "", "header.csv": HEADER}.items():
        with open(os.path.join(landing, name), "w") as fh:
            fh.write(text)
    add = BatchTables.add

    def keep_plans(self, session, batch_id, tables):
        plans.extend(t._jdf.queryExecution().executedPlan().toString() for t in tables.values())
        add(self, session, batch_id, tables)

    monkeypatch.setattr(BatchTables, "add", keep_plans)
    settings = {"spark.sql.files.maxPartitionBytes": "4k", "spark.sql.autoBroadcastJoinThreshold": "8k"}  # less than the files have
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        follow.follow_flight_records(spark, landing, out, str(tmp_path / "ck")).awaitTermination()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert len(plans) == 2
    assert all("BroadcastHashJoin" in p and "SortMergeJoin" not in p for p in plans)
    assert sorted(r.line_no for r in follow.read_flight_records(spark, out).collect()) == [i for i in range(2, 401) if i % 50]
    assert sorted(r.line_no for r in follow.read_quarantine(spark, out).collect()) == list(range(50, 401, 50))


def test_delay_regression_follows_files(spark, tmp_path):
    landing, out, ck = (str(tmp_path / p) for p in ("in", "out", "ck"))
    os.makedirs(landing)
    rng = np.random.default_rng(3)
    used = []
    # made-up flights, delivered in three waves; the last wave repeats the first file
    for wave in range(3):
        lines = [HEADER, "bad,line"]
        for k in range(30 if wave else 5):
            day, delay, miles = k % 7 + 1, int(rng.integers(-20, 200)), int(rng.integers(100, 3000))
            lines.append(f"2001,1,1,{day},1,1,1,1,AA,1,N1,1,1,1,{delay},6,SFO,LAX,{miles},1,1,0,NA,0,NA,NA,NA,NA,NA")
            used.append([delay, 1, miles / 1000, *[float(day == d) for d in range(2, 8)]])
        lines.append("2001,1,1,1,1,1,1,1,AA,1,N1,1,1,1,900,6,SFO,LAX,500,1,1,0,NA,0,NA,NA,NA,NA,NA")  # beyond the screen
        with open(os.path.join(landing, f"{wave}.csv"), "w") as fh:
            fh.write("\n".join(lines) + "\n")
        if wave == 2:
            os.utime(os.path.join(landing, "0.csv"))
        follow.follow_delay_regression(spark, landing, out, ck).awaitTermination()
        fit = follow.read_delay_regression(spark, out).toPandas()
        assert set(fit["n"]) == {len(used)}
        if wave == 0:
            assert fit["coefficient"].isna().all() and fit["std_error"].isna().all()
    z = np.array(used)
    x, y = z[:, 1:], z[:, 0]
    b, rss = np.linalg.lstsq(x, y, rcond=None)[:2]
    assert np.allclose(fit["coefficient"], b)
    assert np.allclose(fit["std_error"], np.sqrt(rss[0] / (len(y) - 8) * np.diag(np.linalg.inv(x.T @ x))))


def test_a_key_is_reduced_part_by_part(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        def total(parts):
            n = key = count = 0
            for part in parts:
                key, n, count = part["k"].iat[0], n + part["v"].sum(), count + 1
            yield pd.DataFrame({"k": [key], "total": [n], "parts": [count]})

        rows = spark.range(2500).selectExpr("if(id < 2000, 0, id % 5) AS k", "id AS v")
        got = {r.k: (r.total, r.parts) for r in user.reduce_group_parts(rows, ["k"], total, "k long, total long, parts int").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {}
    for i in range(2500):
        want[0 if i < 2000 else i % 5] = want.get(0 if i < 2000 else i % 5, 0) + i
    assert {k: t for k, (t, _) in got.items()} == want
    assert got[0][1] > 10  # the large key came in many parts


def test_mappers_get_long_texts_in_parts(spark):
    """Made-up texts of one Arrow batch reach the mapper a few at a time, and none is lost."""
    texts = spark.range(0, 300, 1, 1).select("id", F.repeat(F.lit("ab "), 1000).alias("text")).union(spark.sql("SELECT 300L, repeat('x', 9000)"))

    def sizes(pdf):
        return pd.DataFrame({"rows": [len(pdf)], "chars": [int(pdf["text"].str.len().sum())]})

    parts = user.flat_map_records(texts, sizes, "rows long, chars long", part_size=7000).collect()
    assert sum(p.rows for p in parts) == 301 and sum(p.chars for p in parts) == 909_000
    assert all(p.chars <= 7000 or p.rows == 1 for p in parts) and len(parts) == 151
