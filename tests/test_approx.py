"""Approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import math

from conftest import duck_views
from plover.plans import flights as fl


def test_approx_medians_within_rank_bound(spark, small_dir):
    got = {(r.unique_carrier, r.month, r.origin, r.dest): r for r in fl.route_delay_medians_approx(spark, small_dir).collect()}
    con = duck_views(small_dir)
    groups = con.sql(
        "SELECT unique_carrier, month, origin, dest, list(arr_delay ORDER BY arr_delay) FILTER (WHERE arr_delay IS NOT NULL), "
        "list(dep_delay ORDER BY dep_delay) FILTER (WHERE dep_delay IS NOT NULL) FROM ontime GROUP BY ALL"
    ).fetchall()
    assert len(groups) == len(got)
    for key_arr in groups:
        key, arr, dep = tuple(key_arr[:4]), key_arr[4] or [], key_arr[5] or []
        for values, approx in ((arr, got[key].approx_arr_delay), (dep, got[key].approx_dep_delay)):
            m = len(values)
            if m == 0:
                assert approx is None
                continue
            target = math.ceil(m / 2)
            first = values.index(approx) + 1
            last = m - values[::-1].index(approx)
            distance = 0 if first <= target <= last else min(abs(first - target), abs(last - target))
            assert distance <= 0.01 * m + 1


def test_approx_distinct_tails_within_bound(spark, small_dir):
    got = {(r.unique_carrier, r.year): r.approx_tails for r in fl.distinct_tails_approx(spark, small_dir).collect()}
    exact = duck_views(small_dir).sql(
        "SELECT unique_carrier, year, count(DISTINCT tail_num) FROM ontime GROUP BY ALL").fetchall()
    assert len(exact) == len(got)
    for c, y, e in exact:
        assert abs(got[(c, y)] - e) <= math.ceil(0.05 * e)
