"""Each job against the same result stated in DuckDB SQL, over the dirty test tables."""

import pytest

from skymesh.plans import (analytics_jobs, extract_jobs, extract_sql, geo_jobs, geo_sql,
                           ingest_jobs, ingest_sql, run_jobs)
from support import assert_same_rows, duckdb_frame

CASES = [
    (geo_jobs.boundary_scan, geo_sql.BOUNDARY_SCAN_SQL),
    (geo_jobs.boundary_dissolve, geo_sql.BOUNDARY_DISSOLVE_SQL),
    (geo_jobs.point_in_polygon_join, geo_sql.POINT_IN_POLYGON_SQL),
    (geo_jobs.region_mask, geo_sql.REGION_MASK_SQL),
    (geo_jobs.region_mask_buffered, geo_sql.REGION_MASK_BUFFERED_SQL),
    (geo_jobs.nearest_postal_join, geo_sql.NEAREST_POSTAL_SQL),
    (geo_jobs.master_project, geo_sql.MASTER_PROJECT_SQL),
    (geo_jobs.grid_keep_ids, geo_sql.GRID_KEEP_IDS_SQL),
    (geo_jobs.grid_summary, geo_sql.GRID_SUMMARY_SQL),
    (geo_jobs.mask_coverage, geo_sql.MASK_COVERAGE_SQL),
    (geo_jobs.cell_batches, geo_sql.CELL_BATCHES_SQL),
    (geo_jobs.distinct_coordinates, geo_sql.DISTINCT_COORDINATES_SQL),
    (geo_jobs.geo_enrich, geo_sql.GEO_ENRICH_SQL),
    (geo_jobs.lineage_last, geo_sql.LINEAGE_LAST_SQL),
    (ingest_jobs.weather_history_load, ingest_sql.WEATHER_HISTORY_LOAD_SQL),
    (ingest_jobs.weather_forecast_load, ingest_sql.WEATHER_FORECAST_LOAD_SQL),
    (ingest_jobs.air_quality_history_load, ingest_sql.AIR_QUALITY_HISTORY_LOAD_SQL),
    (ingest_jobs.air_quality_forecast_load, ingest_sql.AIR_QUALITY_FORECAST_LOAD_SQL),
    (ingest_jobs.hourly_flatten, ingest_sql.HOURLY_FLATTEN_SQL),
    (ingest_jobs.union_batches, ingest_sql.UNION_BATCHES_SQL),
    (ingest_jobs.lineage_stamp, ingest_sql.LINEAGE_STAMP_SQL),
    (ingest_jobs.schema_conform, ingest_sql.SCHEMA_CONFORM_SQL),
    (ingest_jobs.dataset_csv_scan, ingest_sql.DATASET_CSV_SCAN_SQL),
    (ingest_jobs.nan_to_null_rows, ingest_sql.NAN_TO_NULL_SQL),
    (ingest_jobs.postal_tsv_scan, ingest_sql.POSTAL_TSV_SCAN_SQL),
    (ingest_jobs.union_old_new, ingest_sql.UNION_OLD_NEW_SQL),
    (extract_jobs.latest_per_key, extract_sql.LATEST_PER_KEY_SQL),
    (extract_jobs.rows_by_data_type, extract_sql.ROWS_BY_DATA_TYPE_SQL),
    (extract_jobs.table_row_count, extract_sql.TABLE_ROW_COUNT_SQL),
    (extract_jobs.trailing_window_rows, extract_sql.TRAILING_WINDOW_SQL),
    (extract_jobs.forecast_horizon_rows, extract_sql.FORECAST_HORIZON_SQL),
    (extract_jobs.local_time, extract_sql.LOCAL_TIME_SQL),
    (extract_jobs.check_ranges, extract_sql.CHECK_RANGES_SQL),
    (extract_jobs.check_ranges_weather, extract_sql.CHECK_RANGES_WEATHER_SQL),
    (extract_jobs.check_not_null, extract_sql.CHECK_NOT_NULL_SQL),
    (extract_jobs.check_data_type, extract_sql.CHECK_DATA_TYPE_SQL),
    (extract_jobs.check_primary_key, extract_sql.CHECK_PRIMARY_KEY_SQL),
    (extract_jobs.check_foreign_key, extract_sql.CHECK_FOREIGN_KEY_SQL),
    (extract_jobs.revision_counts, extract_sql.REVISION_COUNTS_SQL),
    (extract_jobs.recent_runs, extract_sql.RECENT_RUNS_SQL),
    (extract_jobs.run_outcomes, extract_sql.RUN_OUTCOMES_SQL),
    (extract_jobs.pending_partitions, extract_sql.PENDING_PARTITIONS_SQL),
    (analytics_jobs.cross_source_join, extract_sql.CROSS_SOURCE_JOIN_SQL),
    (analytics_jobs.district_daily_air_quality, extract_sql.DISTRICT_DAILY_AIR_QUALITY_SQL),
    (analytics_jobs.forecast_vs_observed_air, extract_sql.FORECAST_VS_OBSERVED_AIR_SQL),
    (analytics_jobs.aqi_exceedance_hours, extract_sql.AQI_EXCEEDANCE_HOURS_SQL),
    (analytics_jobs.state_forecast_temperature, extract_sql.STATE_FORECAST_TEMPERATURE_SQL),
    (analytics_jobs.location_sample, extract_sql.LOCATION_SAMPLE_SQL),
    (analytics_jobs.facts_by_location, extract_sql.FACTS_BY_LOCATION_SQL),
    (analytics_jobs.weather_daily_summary, extract_sql.WEATHER_DAILY_SUMMARY_SQL),
    (run_jobs.daily_extract, extract_sql.DAILY_EXTRACT_SQL),
    (run_jobs.forecast_extract, extract_sql.FORECAST_EXTRACT_SQL),
    (run_jobs.combined_load, extract_sql.COMBINED_LOAD_SQL),
    (run_jobs.full_refresh, extract_sql.COMBINED_LOAD_SQL),
    (run_jobs.csv_export, ingest_sql.WEATHER_HISTORY_LOAD_SQL),
    (run_jobs.grid_master_build, geo_sql.MASTER_PROJECT_SQL),
    (run_jobs.historical_extract, extract_sql.HISTORICAL_EXTRACT_SQL),
    (run_jobs.parquet_backfill, extract_sql.PARQUET_BACKFILL_SQL),
    (run_jobs.incremental_upsert_stream, extract_sql.INCREMENTAL_UPSERT_STREAM_SQL),
]
ORDERED = {extract_jobs.recent_runs, analytics_jobs.location_sample}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), duckdb_frame(sql, odd_root), ordered=job in ORDERED)


def test_dataset_sort_is_ordered(spark, odd_root):
    rows = extract_jobs.dataset_sort(spark, odd_root).select(
        "cell_id", "valid_time", "data_type").collect()
    keys = [(r[0], r[1], (r[2] is None, r[2] or "")) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == extract_jobs.latest_per_key(spark, odd_root).count()
