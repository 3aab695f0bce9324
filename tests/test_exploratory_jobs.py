"""Exploratory jobs on the small tables against direct computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import duck_views
from plover.models.distributions import t_quantile
from plover.plans import exploratory as ex
from test_smooth import brute_loess


def test_delay_loess_matches_direct_fit(spark, small_dir):
    rows = duck_views(small_dir).sql(
        "SELECT floor(crs_dep_time / 100) + (crs_dep_time % 100) / 60.0 AS x, "
        "CASE WHEN dep_delay < 0 THEN 0 WHEN dep_delay > 60 THEN 60 ELSE dep_delay END AS y "
        "FROM ontime WHERE crs_dep_time IS NOT NULL AND dep_delay IS NOT NULL"
    ).fetchnumpy()
    keep = (rows["x"] >= 6) & (rows["x"] <= 24)
    x, y = rows["x"][keep].astype(float), rows["y"][keep].astype(float)
    grid, fit = brute_loess(x, y, 0.75)
    got = ex.delay_loess_by_time_of_day(spark, small_dir).orderBy("point").collect()
    assert [r.x for r in got] == pytest.approx(list(grid))
    assert [r.fit for r in got] == pytest.approx(fit, rel=1e-6, abs=1e-6)


def test_panel_linear_smooth_matches_numpy(spark, small_dir):
    con = duck_views(small_dir)
    got = ex.panel_linear_smooth(spark, small_dir)
    country = got.select("country").first()[0]
    rows = con.sql(
        "SELECT CAST(year AS DOUBLE) AS x, realgdpgr AS y FROM country_panel "
        f"WHERE country = '{country}' AND year IS NOT NULL AND realgdpgr IS NOT NULL"
    ).fetchnumpy()
    x, y = rows["x"], rows["y"]
    b, a = np.polyfit(x, y, 1)
    n = len(x)
    s = math.sqrt(np.sum((y - (a + b * x)) ** 2) / (n - 2))
    sxx = np.sum((x - x.mean()) ** 2)
    for r in got.filter(F.col("country") == country).collect():
        se = s * math.sqrt(1 / n + (r.x - x.mean()) ** 2 / sxx)
        assert r.fit == pytest.approx(a + b * r.x, rel=1e-7, abs=1e-7)
        assert r.se == pytest.approx(se, rel=1e-7)
        assert r.upper == pytest.approx(r.fit + t_quantile(0.975, n - 2) * se, rel=1e-7)


def test_contour_segments_stay_in_their_cells(spark, small_dir):
    segs = ex.terrain_contours(spark, small_dir).collect()
    assert segs
    for s in segs:
        for x, y in ((s.x_from, s.y_from), (s.x_to, s.y_to)):
            assert s.col_idx - 1e-9 <= x <= s.col_idx + 1 + 1e-9
            assert s.row_idx - 1e-9 <= y <= s.row_idx + 1 + 1e-9
