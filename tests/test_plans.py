"""Physical plans: spatial joins are equi-joins, filters reach the scans."""

import contextlib
import io

from skymesh.plans import extract_jobs, geo_jobs, ingest_jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_spatial_joins_have_no_nested_loops(spark, small_root):
    geography = geo_jobs.GridGeography(geo_jobs.Geography(spark, small_root))
    for df in (geography.labels, geography.mask, geography.pincodes,
               geography.buffered_mask(0.5)):
        text = plan_text(df)
        assert "CartesianProduct" not in text
        assert "BroadcastNestedLoopJoin" not in text


def test_load_filters_reach_the_parquet_scan(spark, small_root):
    text = plan_text(ingest_jobs.weather_history_load(spark, small_root))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("EqualTo(data_type,historical)" in line and "LessThan(start_s" in line
               and "GreaterThan(end_s" in line for line in pushed)
    assert "BroadcastHashJoin LeftSemi" in text


def test_trailing_window_pushes_time_filter(spark, small_root):
    text = plan_text(extract_jobs.trailing_window_rows(spark, small_root))
    assert "GreaterThanOrEqual(time" in text and "LessThan(time" in text


def test_column_pruning_in_counts(spark, small_root):
    text = plan_text(extract_jobs.rows_by_data_type(spark, small_root))
    assert "ReadSchema" in text


def test_dimension_is_broadcast_to_the_facts(spark, small_root):
    from skymesh.plans import analytics_jobs
    text = plan_text(analytics_jobs.district_daily_air_quality(spark, small_root))
    assert "BroadcastHashJoin" in text


def test_mask_does_not_read_postal_points(spark, small_root):
    from skymesh.plans import geo_jobs
    assert "postal_points" not in plan_text(geo_jobs.region_mask(spark, small_root))
