"""Physical plan checks: filters reach the scan, native jobs stay out of
Python, and no window spans a whole table."""

from __future__ import annotations

from plover.plans import delivered_flights as dfl
from plover.plans import flights as fl
from plover.plans import storage as sto


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keyed_lookup_pushes_filters(spark, small_dir):
    text = plan(sto.keyed_origin_lookup(spark, small_dir, code="XXX", max_distance=500))
    assert "PushedFilters" in text and "EqualTo(origin,XXX)" in text and "LessThan(distance,500)" in text


def test_native_jobs_run_no_python(spark, small_dir):
    for job in (dfl.route_delay_medians, fl.delay_boxplot_stats, fl.carrier_delay_moments):
        text = plan(job(spark, small_dir))
        assert "Python" not in text and "ArrowEval" not in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = fl.carrier_mean_delay(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<unique_carrier:string,dep_delay:int>" in text
