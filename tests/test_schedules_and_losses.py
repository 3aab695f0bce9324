"""Merged flights, connections and the death regression on hand-sized and given tables."""

from __future__ import annotations

import numpy as np
import pytest

from plover.plans import schedules, storm_losses
from plover.sources import notes


def test_merging_repeats_again_changes_nothing(spark, small_dir, tmp_path):
    out = str(tmp_path / "merged")
    merged = schedules.merged_flights(spark, small_dir, out)
    flights = spark.read.parquet(f"{small_dir}/ontime.parquet")
    assert merged.agg({"copies": "sum"}).first()[0] == flights.count() > merged.count()
    table = notes.read_current(spark, out, "flights").drop("copies").select(flights.columns)
    again = schedules.merge_repeats(table, "flight_id")
    assert again.where("copies > 1").count() == 0 and again.drop("copies").select(flights.columns).exceptAll(table).count() == 0


def test_nulls_agree_and_text_is_exact(spark):
    rows = [(5, "a", None), (3, "a", None), (4, None, "a"), (6, "A", None), (7, "a ", None), (8, None, None), (9, None, None), (2, "a", None)]
    got = schedules.merge_repeats(spark.createDataFrame(rows, "id int, x string, y string"), "id")
    assert sorted((r.id, r.copies) for r in got.collect()) == [(2, 3), (4, 1), (6, 1), (7, 1), (8, 2)]


def test_connections_over_midnight(spark, tmp_path):
    columns = "flight_id long, year int, month int, day_of_month int, crs_dep_time int, crs_arr_time int, origin string, dest string, arr_delay int, dep_delay int"
    rows = [  # made-up flights
        (1, 2001, 12, 31, 2200, 2330, "AAA", "HUB", 10, 0),  # lands before midnight
        (2, 2001, 12, 31, 2200, 30, "BBB", "HUB", 50, 0),  # lands after midnight
        (3, 2002, 1, 1, 100, 200, "HUB", "CCC", 0, 5),  # 90 and 30 minutes later; the second connection breaks
        (4, 2002, 1, 1, 110, 200, "HUB", "AAA", 0, None),  # back to AAA doesn't count; from BBB it can't be judged
        (5, 2002, 1, 1, 231, 300, "HUB", "DDD", 0, 0),  # 181 and 121 minutes later
        (6, 2001, 2, 30, 100, 200, "HUB", "CCC", 0, 0), (7, 2002, 1, 1, None, 200, "HUB", "CCC", 0, 0),
    ]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/ontime.parquet")
    assert [tuple(r) for r in schedules.missed_connections(spark, str(tmp_path)).collect()] == [("HUB", 2002, 4, 1, 1)]


def test_death_regression(spark, small_dir, data_root, tmp_path):
    few = storm_losses.storm_death_regression(spark, small_dir).toPandas()  # a single record determines nothing
    assert few["coefficient"].isna().all() and few["std_error"].isna().all() and set(few["n"]) == {1}
    small_dir = f"{data_root}/sf0.01"
    rows = np.array(storm_losses.deaths_by_route(spark, small_dir).collect(), float)
    x = np.column_stack([np.ones(len(rows)), rows[:, 1:]])
    b, rss = np.linalg.lstsq(x, rows[:, 0])[:2]
    got = storm_losses.storm_death_regression(spark, small_dir).toPandas()
    assert list(got["term"]) == ["intercept", "gulf", "peak_wind"] and set(got["n"]) == {len(rows)}
    assert list(got["coefficient"]) == pytest.approx(b) and len(rss) == 1
    assert list(got["std_error"]) == pytest.approx(np.sqrt(rss[0] / (len(rows) - 3) * np.diag(np.linalg.inv(x.T @ x))))
    for table in ("storm_fixes", "storm_impacts"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert [tuple(r) for r in storm_losses.storm_death_regression(spark, str(tmp_path)).collect()] == [(t, None, None, 0) for t in got["term"]]
