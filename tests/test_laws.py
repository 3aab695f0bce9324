"""Laws the jobs must keep: totals add up, results do not depend on the
number of partitions, and rows are neither lost nor duplicated."""

from __future__ import annotations

from pyspark.sql import functions as F

from plover.plans import delivered_flights as dfl
from plover.plans import documents as doc
from plover.plans import exploratory as ex
from plover.plans import flights as fl
from plover.plans import regression as rg
from plover.plans import storms as st
from plover.sources import delivered as dv


def test_origin_counts_add_up_to_valid_lines(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/ontime_csv.parquet")
    valid = dv.flight_records(lines, [17], required_numeric=[]).count()
    counts = dfl.origin_line_counts(spark, small_dir)
    assert counts.agg(F.sum("flights")).first()[0] == valid
    assert counts.filter(F.col("origin") == "Origin").count() == 0


def test_word_totals_agree(spark, small_dir):
    total = doc.word_count(spark, small_dir).agg(F.sum("occurrences")).first()[0]
    assert doc.user_flat_map_words(spark, small_dir).count() == total
    assert doc.text_counts(spark, small_dir).agg(F.sum("words")).first()[0] == total


def test_melt_keeps_every_element(spark, small_dir):
    terrain = spark.read.parquet(f"{small_dir}/terrain.parquet")
    assert ex.terrain_melt(spark, small_dir).count() == terrain.agg(F.sum(F.size("heights"))).first()[0]


def test_season_counts_add_up(spark, small_dir):
    total = st.storm_season_counts(spark, small_dir).agg(F.sum("fixes")).first()[0]
    assert total == st.clean_fixes(spark.read.parquet(f"{small_dir}/storm_fixes.parquet")).count()


def test_holdout_split_is_a_partition(spark, small_dir):
    split = rg.holdout_split(spark, small_dir, test_fold=3)
    rows = split.collect()
    assert len({r.flight_id for r in rows}) == len(rows)
    assert all((r.role == "test") == (r.fold == 3) for r in rows)


def test_results_do_not_depend_on_partitions(spark, small_dir):
    jobs = [dfl.route_delay_medians, fl.delay_boxplot_stats, fl.global_row_numbers, rg.bootstrap_mean_delay,
            fl.user_group_reducer]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(map(tuple, job(spark, small_dir).collect()), key=repr) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_line_quality_accounts_for_every_line(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/ontime_csv.parquet")
    distinct = lines.select("file_path", "line_no").distinct().count()
    q = dfl.delivered_line_quality(spark, small_dir).agg(
        F.sum("headers"), F.sum("valid"), F.sum("malformed")
    ).first()
    assert q[0] + q[1] + q[2] == distinct
    assert q[1] == dfl.ontime_typed_load(spark, small_dir).count()


def test_level_histogram_counts_every_level(spark, small_dir):
    levels = spark.read.parquet(f"{small_dir}/level_series.parquet").filter(F.col("level").isNotNull())
    expected = {r.series_id: r["count"] for r in levels.groupBy("series_id").count().collect()}
    hist = ex.level_histogram(spark, small_dir)
    got = {r.series_id: r.total for r in hist.groupBy("series_id").agg(F.sum("count").alias("total")).collect()}
    assert got == expected
    bounds = levels.groupBy("series_id").agg(F.min("level").alias("lo"), F.max("level").alias("hi"))
    edges = hist.groupBy("series_id").agg(F.min("lower").alias("e0"), F.max("upper").alias("ek"))
    for r in bounds.join(edges, "series_id").collect():
        assert r.e0 <= r.lo and r.ek >= r.hi
