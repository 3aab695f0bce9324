"""Each job against SQL that states its result, run by DuckDB on the same
tables, on the smallest scale and on the table copy with odd rows."""

from __future__ import annotations

import os

import pytest

from helpers import assert_same
from conftest import duck_views
from plover.plans import delivered_flights as dfl
from plover.plans import documents as doc
from plover.plans import exploratory as ex
from plover.plans import files as fs
from plover.plans import flights as fl
from plover.plans import regression as rg
from plover.plans import schedules as sch
from plover.plans import stations as sta
from plover.plans import storage as sto
from plover.plans import storm_losses as sl
from plover.plans import storms as st

CASES = [
    (dfl.route_delay_medians, dfl.ROUTE_DELAY_MEDIANS_SQL),
    (dfl.route_delay_medians_by_day, dfl.ROUTE_DELAY_MEDIANS_BY_DAY_SQL),
    (dfl.delivery_reconciliation, dfl.DELIVERY_RECONCILIATION_SQL),
    (dfl.origin_line_counts, dfl.ORIGIN_LINE_COUNTS_SQL),
    (dfl.origin_line_extract, dfl.origin_line_extract_sql("")),
    (dfl.ontime_typed_load, dfl.ONTIME_TYPED_LOAD_SQL),
    (dfl.ontime_sql_filter, dfl.ONTIME_SQL_FILTER_SQL),
    (dfl.distinct_tail_numbers, dfl.DISTINCT_TAIL_NUMBERS_SQL),
    (dfl.delivered_line_quality, dfl.DELIVERED_LINE_QUALITY_SQL),
    (fl.carrier_mean_delay, fl.CARRIER_MEAN_DELAY_SQL),
    (fl.carrier_delay_moments, fl.CARRIER_DELAY_MOMENTS_SQL),
    (fl.delay_range, fl.DELAY_RANGE_SQL),
    (fl.busiest_destinations, fl.BUSIEST_DESTINATIONS_SQL),
    (fl.tail_number_count, fl.TAIL_NUMBER_COUNT_SQL),
    (fl.screened_row_count, fl.SCREENED_ROW_COUNT_SQL),
    (fl.dest_factor_codes, fl.DEST_FACTOR_CODES_SQL),
    (fl.user_group_reducer, fl.USER_GROUP_REDUCER_SQL),
    (fl.user_associative_combine, fl.USER_ASSOCIATIVE_COMBINE_SQL),
    (fl.user_record_flags, fl.USER_RECORD_FLAGS_SQL),
    (fl.censored_delay_histogram, fl.CENSORED_DELAY_HISTOGRAM_SQL),
    (fl.delay_boxplot_stats, fl.DELAY_BOXPLOT_STATS_SQL),
    (fl.five_number_summary, fl.FIVE_NUMBER_SUMMARY_SQL),
    (fl.exact_sample, fl.EXACT_SAMPLE_SQL),
    (fl.head_tail_rows, fl.HEAD_TAIL_ROWS_SQL),
    (fl.global_row_numbers, fl.GLOBAL_ROW_NUMBERS_SQL),
    (rg.design_matrix, rg.DESIGN_MATRIX_SQL),
    (rg.gram_matrix, rg.GRAM_MATRIX_SQL),
    (rg.blockwise_gram_matrix, rg.GRAM_MATRIX_SQL),
    (rg.kfold_assign, rg.KFOLD_ASSIGN_SQL),
    (rg.holdout_split, rg.HOLDOUT_SPLIT_SQL),
    (rg.bootstrap_mean_delay, rg.BOOTSTRAP_MEAN_DELAY_SQL),
    (rg.ols_fit_quality, rg.OLS_FIT_QUALITY_SQL),
    (rg.ols_cross_validation, rg.OLS_CROSS_VALIDATION_SQL),
    (st.storm_track_clean, st.CLEAN_FIXES_SQL),
    (st.storm_basin_extract, st.STORM_BASIN_EXTRACT_SQL),
    (st.storm_season_counts, st.STORM_SEASON_COUNTS_SQL),
    (st.storm_damage_wind, st.STORM_DAMAGE_WIND_SQL),
    (st.storm_season_labels, st.STORM_SEASON_LABELS_SQL),
    (st.storm_track_segments, st.STORM_TRACK_SEGMENTS_SQL),
    (st.storm_wind_cells, st.STORM_WIND_CELLS_SQL),
    (st.storm_season_panels, st.STORM_SEASON_PANELS_SQL),
    (st.storm_column_summary, st.STORM_COLUMN_SUMMARY_SQL),
    (st.storm_latest_tiles, st.STORM_LATEST_TILES_SQL),
    (ex.level_extreme_years, ex.LEVEL_EXTREME_YEARS_SQL),
    (ex.panel_kernel_density, ex.PANEL_KERNEL_DENSITY_SQL),
    (ex.panel_facet_summary, ex.PANEL_FACET_SUMMARY_SQL),
    (ex.panel_ordered_series, ex.PANEL_ORDERED_SERIES_SQL),
    (ex.terrain_melt, ex.TERRAIN_MELT_SQL),
    (doc.word_count, doc.WORD_COUNT_SQL),
    (doc.grep_lines, doc.GREP_LINES_SQL),
    (doc.grep_matches, doc.GREP_MATCHES_SQL),
    (doc.text_counts, doc.TEXT_COUNTS_SQL),
    (doc.content_buckets, doc.CONTENT_BUCKETS_SQL),
    (doc.document_character_map, doc.DOCUMENT_CHARACTER_MAP_SQL),
    (doc.user_flat_map_words, doc.USER_FLAT_MAP_WORDS_SQL),
    (doc.user_sql_words, doc.USER_FLAT_MAP_WORDS_SQL),
    (fs.csv_file_shapes, fs.CSV_FILE_SHAPES_SQL),
    (fs.line_slice, fs.LINE_SLICE_SQL),
    (fs.recent_files_grep, fs.RECENT_FILES_GREP_SQL),
    (fs.file_catalog, fs.FILE_CATALOG_SQL),
    (fs.daily_flag_search, fs.DAILY_FLAG_SEARCH_SQL),
    (sta.daily_station_load, sta.DAILY_STATION_LOAD_SQL),
    (sta.station_monthly_normals, sta.STATION_MONTHLY_NORMALS_SQL),
    (sl.storm_claim_reconciliation, sl.STORM_CLAIM_RECONCILIATION_SQL),
    (sl.deaths_by_route, sl.DEATHS_BY_ROUTE_SQL),
    (sch.merged_flights, sch.MERGED_FLIGHTS_SQL),
    (sch.missed_connections, sch.MISSED_CONNECTIONS_SQL),
    (sto.columnar_snapshot, sto.COLUMNAR_SNAPSHOT_SQL),
    (sto.keyed_origin_lookup, sto.KEYED_ORIGIN_LOOKUP_SQL),
    (sto.csv_append_sink, sto.CSV_APPEND_SINK_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def table_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {request.param}")
    return path


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, table_dir, job, sql):
    actual = job(spark, table_dir).toPandas()
    expected = duck_views(table_dir).sql(sql).df()
    assert_same(actual[list(expected.columns)], expected)
    assert list(actual.columns) == list(expected.columns)
