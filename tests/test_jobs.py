"""Run commands end to end on a small made-up landing folder, plus resumability."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from geo_fixtures import postal_row, ring, write_folder
from skymesh.operators.grid import GridSpec
from skymesh.plans import run_jobs
from skymesh.plans.ingest_jobs import DEFAULT_RUN
from skymesh.session import new_run_dir
from skymesh.streaming.upsert_stream import read_stream_table, run_upsert_stream

UTC = dt.timezone.utc
BOX = GridSpec(lat_min=6.5, lat_max=9.0, lon_min=68.0, lon_max=70.5, res=0.5)
RESPONSE = ("cell_id int, src_lat float, src_lon float, start_s long, end_s long, step_s int, "
            "series array<array<float>>, data_type string, landed_at timestamp")


def _epoch(day, hour=18, minute=30):
    return int(dt.datetime(2024, 6, day, hour, minute, tzinfo=UTC).timestamp())


def landing(spark, catalog_root, forecasts=True, air_history_value=1.0):
    """A made-up country square with one observed and one forecast response per source."""
    folder = tempfile.mkdtemp(prefix="landing-")
    square = [ring((68.25, 6.75), (70.25, 6.75), (70.25, 8.75), (68.25, 8.75))]
    write_folder(spark, folder, [(1, "S", "D", [square])], [postal_row("600001", 7.5, 69.0)])
    catalog = spark.read.parquet(os.path.join(catalog_root, "variable_catalog.parquet"))
    catalog.write.parquet(os.path.join(folder, "variable_catalog.parquet"))
    spark.read.parquet(os.path.join(catalog_root, "run_log.parquet")).limit(0).write.parquet(
        os.path.join(folder, "run_log.parquet"))
    cell = 1 * BOX.n_lon + 2  # (7.0, 69.0)
    for source, table, n in (("weather", "weather_responses", 46),
                             ("air_quality", "air_responses", 17)):
        value = air_history_value if source == "air_quality" else 1.0
        hist = (cell, 7.0, 69.0, _epoch(12), _epoch(15), 3600, [[value] * 72] * n, "historical",
                dt.datetime(2024, 6, 16, tzinfo=UTC))
        fc = (cell, 7.0, 69.0, _epoch(19), _epoch(26), 3600, [[2.0] * 168] * n, "forecast",
              dt.datetime(2024, 6, 20, 1, tzinfo=UTC))
        rows = [hist] + ([fc] if forecasts else [])
        spark.createDataFrame(rows, RESPONSE).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def test_combined_run_stores_history_and_skips_missing_forecast(spark, small_root):
    root = landing(spark, small_root, forecasts=False)
    store = run_jobs.Store(new_run_dir(spark, "t-store"))
    outcomes = {(o.source, o.phase): o for o in
                run_jobs.run_all(spark, root, store, "2024-06-20", BOX)}
    assert outcomes[("weather", "historical")].status == "success"
    assert outcomes[("weather", "historical")].rows_written == 72
    assert outcomes[("air_quality", "forecast")].status == "skipped"
    assert outcomes[("air_quality", "forecast")].rows_written == 0
    log = spark.read.parquet(store.run_log).orderBy("run_id").collect()
    assert [(r.source, r.phase) for r in log] == [
        ("weather", "historical"), ("air_quality", "historical"),
        ("weather", "forecast"), ("air_quality", "forecast")]
    assert len({r.insertion_id for r in log}) == 1
    facts = spark.read.parquet(store.facts("weather"))
    assert facts.count() == 72
    again = run_jobs.run_combined(spark, root, store, "2024-06-20", spec=BOX)
    assert spark.read.parquet(store.facts("weather")).count() == 72  # reloading changes nothing
    assert len(spark.read.parquet(store.run_log).collect()) == 8 and again


def test_failed_checks_write_nothing(spark, small_root):
    root = landing(spark, small_root, air_history_value=-4.0)  # negative pm2_5 breaks a rule
    store = run_jobs.Store(new_run_dir(spark, "t-store"))
    outcomes = {(o.source, o.phase): o for o in
                run_jobs.run_combined(spark, root, store, "2024-06-20", spec=BOX)}
    assert outcomes[("air_quality", "historical")].status == "failed"
    assert outcomes[("weather", "forecast")].status == "success"
    air = spark.read.parquet(store.facts("air_quality"))
    assert air.where(F.col("data_type") == "historical").count() == 0
    assert air.count() == 168


def test_historical_extract_resumes(spark, small_root):
    root = landing(spark, small_root)
    out = new_run_dir(spark, "t-hist")
    first = run_jobs.run_historical(spark, root, out, "2024-05-01", "2024-07-31", 1,
                                    ("weather",), DEFAULT_RUN, BOX).collect()
    assert {(r.chunk_start, r.rows) for r in first} == {
        (dt.date(2024, 5, 1), 0), (dt.date(2024, 6, 1), 72), (dt.date(2024, 7, 1), 0)}
    assert run_jobs.run_historical(spark, root, out, "2024-05-01", "2024-07-31", 1,
                                   ("weather",), DEFAULT_RUN, BOX).count() == 0
    more = run_jobs.run_historical(spark, root, out, "2024-05-01", "2024-08-31", 1,
                                   ("weather",), DEFAULT_RUN, BOX).collect()
    assert [r.chunk_start for r in more] == [dt.date(2024, 8, 1)]
    assert spark.read.parquet(f"{out}/weather-1m-20240501").count() == 72
    # Longer chunks give a whole copy of their own; a shorter range has nothing left to do.
    redo = run_jobs.run_historical(spark, root, out, "2024-05-01", "2024-08-31", 3, ("weather",),
                                   DEFAULT_RUN, BOX).collect()
    assert {(r.chunk_start, r.rows) for r in redo} == {(dt.date(2024, 5, 1), 72), (dt.date(2024, 8, 1), 0)}
    assert spark.read.parquet(f"{out}/weather-3m-20240501").count() == 72
    assert run_jobs.run_historical(spark, root, out, "2024-05-01", "2024-06-13", 3, ("weather",),
                                   DEFAULT_RUN, BOX).count() == 0
    assert spark.read.parquet(f"{out}/weather-3m-20240501").count() == 72


def test_a_stopped_extract_loses_only_the_chunk_at_work(spark, small_root, monkeypatch):
    root, out = landing(spark, small_root), new_run_dir(spark, "t-stopped")
    load = run_jobs.load_facts

    def stop_in_july(raw, vars_, cells, request, *args):
        if request.window.start.month == 7:
            raise RuntimeError("stopped halfway")
        return load(raw, vars_, cells, request, *args)

    monkeypatch.setattr(run_jobs, "load_facts", stop_in_july)
    args = (spark, root, out, "2024-05-01", "2024-08-31", 1, ("weather",), DEFAULT_RUN, BOX)
    with pytest.raises(RuntimeError):
        run_jobs.run_historical(*args)
    monkeypatch.setattr(run_jobs, "load_facts", load)
    assert [r.chunk_start.month for r in run_jobs.run_historical(*args).collect()] == [7, 8]
    assert spark.read.parquet(f"{out}/weather-1m-20240501").count() == 72


def test_backfill_skips_finished_batches(spark, small_root):
    root = landing(spark, small_root)
    out = new_run_dir(spark, "t-backfill")
    first = run_jobs.run_backfill(spark, root, out, spec=BOX, batch_size=4).collect()
    assert sum(r.rows for r in first) == 72 and sum(r.n_cells for r in first) > 0
    assert run_jobs.run_backfill(spark, root, out, spec=BOX, batch_size=4).count() == 0
    redo = run_jobs.run_backfill(spark, root, out, spec=BOX, batch_size=3).collect()
    assert sum(r.rows for r in redo) == 72  # another layout redoes everything


def test_stream_equals_batch_whatever_the_batching(spark, small_root):
    from skymesh.plans.ingest_jobs import source_variables
    from skymesh.plans.geo_jobs import Geography, GridGeography
    root = small_root
    vars_ = source_variables(spark, root, "air_quality")
    cells = GridGeography(Geography(spark, root)).mask.select("cell_id")
    landed = spark.read.parquet(os.path.join(root, "air_responses.parquet"))
    folder = tempfile.mkdtemp(prefix="stream-landing-")
    # Files in reverse landing order, one response per file: late rows arrive last.
    for i, row in enumerate(landed.orderBy(F.desc("landed_at")).collect()):
        spark.createDataFrame([row], landed.schema).write.parquet(f"{folder}/part-{i:03d}")
    store = new_run_dir(spark, "t-stream")
    table, ckpt = f"{store}/facts", f"{store}/_checkpoint"
    run_upsert_stream(spark, f"{folder}/*", landed.schema, vars_, "air_quality", cells, table,
                      ckpt, files_per_batch=1)
    streamed = read_stream_table(spark, table, vars_)
    once = new_run_dir(spark, "t-stream-once")
    run_upsert_stream(spark, f"{folder}/*", landed.schema, vars_, "air_quality", cells,
                      f"{once}/facts", f"{once}/_checkpoint")
    expected = read_stream_table(spark, f"{once}/facts", vars_)
    assert streamed.count() == expected.count() > 0
    assert streamed.exceptAll(expected).count() == 0
    run_upsert_stream(spark, f"{folder}/*", landed.schema, vars_, "air_quality", cells, table,
                      ckpt, files_per_batch=1)
    assert read_stream_table(spark, table, vars_).exceptAll(expected).count() == 0


def test_stream_restart_picks_up_new_files_only(spark, small_root):
    from skymesh.plans.ingest_jobs import source_variables
    from skymesh.plans.geo_jobs import Geography, GridGeography
    vars_ = source_variables(spark, small_root, "air_quality")
    cells = GridGeography(Geography(spark, small_root)).mask.select("cell_id")
    landed = spark.read.parquet(os.path.join(small_root, "air_responses.parquet"))
    rows = landed.orderBy("landed_at").collect()
    folder = tempfile.mkdtemp(prefix="stream-restart-")
    half = len(rows) // 2
    for i, row in enumerate(rows[:half]):
        spark.createDataFrame([row], landed.schema).write.parquet(f"{folder}/part-{i:03d}")
    store = new_run_dir(spark, "t-restart")
    table, ckpt = f"{store}/facts", f"{store}/_checkpoint"
    run_upsert_stream(spark, f"{folder}/*", landed.schema, vars_, "air_quality", cells, table,
                      ckpt)
    for i, row in enumerate(rows[half:], start=half):
        spark.createDataFrame([row], landed.schema).write.parquet(f"{folder}/part-{i:03d}")
    run_upsert_stream(spark, f"{folder}/*", landed.schema, vars_, "air_quality", cells, table,
                      ckpt)
    once = new_run_dir(spark, "t-restart-once")
    run_upsert_stream(spark, f"{folder}/*", landed.schema, vars_, "air_quality", cells,
                      f"{once}/facts", f"{once}/_checkpoint")
    got = read_stream_table(spark, table, vars_)
    want = read_stream_table(spark, f"{once}/facts", vars_)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
