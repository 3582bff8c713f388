"""Gaps, the national index, forecast skill, run reconciliation and recurring runs, on made-up rows."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from skymesh.functions.air_index import LEVELS, daily_air_index
from skymesh.operators.gaps import missing_runs
from skymesh.operators.lineage import RunContext
from skymesh.operators.skill import error_measures
from skymesh.plans import audit_jobs, run_jobs
from skymesh.session import new_run_dir
from test_jobs import BOX, landing

UTC = dt.timezone.utc
START = dt.datetime(2024, 3, 1, 18, 30, tzinfo=UTC)
HOUR = dt.timedelta(hours=1)


def test_gaps_between_at_both_ends_and_without_rows(spark):
    # Cell 1 has hours 2, 3 and 6 of 10, hour 2 twice and one hour off the axis; cell 2 has all, cell 3 none.
    hours = [(1, 2), (1, 2), (1, 3), (1, 6), (1, 4.5), (1, -1), (1, 10)] + [(2, h) for h in range(10)]
    present = spark.createDataFrame([(c, START + h * HOUR) for c, h in hours], "cell_id int, valid_time timestamp")
    cells = spark.createDataFrame([(1,), (2,), (3,)], "cell_id int")
    first = int(START.timestamp())
    found = missing_runs(present, cells, ["cell_id"], first, first + 10 * 3600).select(
        "cell_id", (F.unix_seconds("gap_start") - first) / 3600, (F.unix_seconds("gap_end") - first) / 3600, "steps")
    assert sorted(map(tuple, found.collect())) == [(1, 0, 1, 2), (1, 4, 5, 2), (1, 7, 9, 3), (3, 0, 9, 10)]


def test_history_gaps_per_source(spark, small_root):
    root = landing(spark, small_root)  # 72 hours from 2024-06-12 18:30 UTC in one cell, for both sources
    rows = audit_jobs.history_gaps(spark, root, "2024-06-12", "2024-06-16", BOX).collect()
    first, at = dt.datetime(2024, 6, 11, 18, 30), 1 * BOX.n_lon + 2
    own = sorted((r.source, r.gap_start, r.gap_end, r.hours) for r in rows if r.cell_id == at)
    ends = [(first, first + 23 * HOUR, 24), (first + 96 * HOUR, first + 119 * HOUR, 24)]
    assert own == [(s, *gap) for s in ("air_quality", "weather") for gap in ends]
    assert {(r.gap_start, r.hours) for r in rows if r.cell_id != at} == {(first, 120)}


def air_rows(spark, rows):
    """Hourly rows from local midnight: (cell, hour, {pollutant: value})."""
    return spark.createDataFrame(
        [(c, START + h * HOUR, *[values.get(p) for p in LEVELS]) for c, h, values in rows],
        "cell_id int, valid_time timestamp, " + ", ".join(f"{p} float" for p in LEVELS))


def test_air_index_needs_sixteen_values_three_pollutants_and_particles(spark):
    rows = [(1, h, {"pm10": 75.0, "pm2_5": 45.0 if h < 16 else None, "nitrogen_dioxide": 40.0 if h < 15 else -1.0,
                    "sulphur_dioxide": 380.0 if h < 16 else math.nan}) for h in range(24)]
    rows += [(2, h, {"nitrogen_dioxide": 1.0, "sulphur_dioxide": 1.0, "ozone": 1.0}) for h in range(24)]
    rows += [(3, h, {"pm10": 1.0, "ozone": 1.0}) for h in range(24)]
    # Every pollutant at the level of 100: the first one listed is the main one.
    rows += [(4, h, {p: float(levels[1]) for p, levels in LEVELS.items()}) for h in range(24)]
    rows += [(5, h, {"pm10": 9000.0, "pm2_5": 315.0, "ozone": 0.0}) for h in range(24)]
    found = {r.cell_id: (r.aqi, r.main_pollutant, r.n_pollutants) for r in daily_air_index(air_rows(spark, rows)).collect()}
    assert found == {1: (200.0, "sulphur_dioxide", 3), 4: (100.0, "pm10", 6), 5: (500.0, "pm10", 3)}


def test_eight_hour_means_reach_into_the_day_before(spark):
    ozone = [0.0] * 17 + [160.0] * 7 + [8.0] * 24  # the day before ends with seven high hours
    rows = [(1, h, {"pm10": 0.0, "pm2_5": 0.0, "ozone": v}) for h, v in enumerate(ozone)]
    found = {r.local_date.day: r.aqi for r in daily_air_index(air_rows(spark, rows)).collect()}
    # Greatest means: seven of 160 and one of 0 on the first day, seven of 160 and one of 8 on the second.
    assert found == {2: pytest.approx(100 + (140 - 100) / 68 * 100), 3: pytest.approx(100 + (141 - 100) / 68 * 100)}


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_air_index_against_plain_python(spark, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    facts = audit_jobs.observed_facts(spark, root).select("cell_id", F.unix_micros("valid_time").alias("t"), *LEVELS)
    cells, hour, shift = {}, 3600 * 10**6, 19800 * 10**6
    for row in facts.collect():
        cells.setdefault(row.cell_id, []).append(row)
    expected = {}
    for cell, rows in cells.items():
        for day in {(r.t + shift) // (24 * hour) for r in rows}:
            today, found = [r for r in rows if (r.t + shift) // (24 * hour) == day], []
            for place, (p, levels) in enumerate(LEVELS.items()):
                good = lambda some: [r[p] for r in some if r[p] is not None and r[p] >= 0]
                if len(good(today)) < 16:
                    continue
                spans = [today] if p not in ("ozone", "carbon_monoxide") else [
                    [x for x in rows if r.t - 8 * hour < x.t <= r.t] for r in today]
                level = max(sum(good(s)) / len(good(s)) for s in spans if good(s))
                points = list(zip((0, *levels), (0, 50, 100, 200, 300, 400)))
                (x0, y0), (x1, y1) = next((s for s in zip(points, points[1:]) if level <= s[1][0]), points[-2:])
                found.append((min(500.0, y0 + (level - x0) * (y1 - y0) / (x1 - x0)), -place, p))
            if len(found) >= 3 and {"pm10", "pm2_5"} & {p for *_, p in found}:
                expected[cell, dt.date(1970, 1, 1) + dt.timedelta(day)] = (*max(found)[::2], len(found))
    got = {(r.cell_id, r.local_date): (r.aqi, r.main_pollutant, r.n_pollutants)
           for r in audit_jobs.national_aqi_daily(spark, root).collect()}
    assert got.keys() == expected.keys() and got
    for key, (aqi, name, n) in expected.items():
        assert got[key] == (pytest.approx(aqi), name, n)


def test_error_measures_skip_missing_values(spark):
    pairs = spark.createDataFrame([(1, 3.0, 1.0, None, 1.0), (1, 1.0, 5.0, None, 2.0), (2, 1.0, None, 4.0, 4.0)],
                                  "lead_day int, f_a float, o_a float, f_b float, o_b float")
    found = {(r.variable, r.lead_day): tuple(r)[2:] for r in error_measures(pairs, ["a", "b"], ["lead_day"]).collect()}
    assert found == {("a", 1): (2, -1.0, 3.0, pytest.approx(10 ** 0.5)), ("b", 2): (1, 0.0, 0.0, 0.0)}


def test_every_issued_forecast_counts_once(spark, small_root):
    root = landing(spark, small_root)  # forecasts of 2.0 from 2024-06-20 local, landed once
    table = os.path.join(root, "weather_responses.parquet")
    landed = spark.read.parquet(table)
    observed = landed.where("data_type = 'forecast'").select(
        "cell_id", "src_lat", "src_lon", "start_s", (F.col("start_s") + 30 * 3600).alias("end_s"), "step_s",
        F.transform("series", lambda a: F.transform(F.slice(a, 1, 30), lambda _: F.lit(5).cast("float"))).alias("series"),
        F.lit("historical").alias("data_type"), "landed_at")
    earlier = landed.where("data_type = 'forecast'").withColumn("start_s", F.col("start_s") - 86400).withColumn(
        "end_s", F.col("end_s") - 86400)
    everything = landed.unionByName(observed).unionByName(earlier).collect()
    repeated = everything + [r for r in everything if r.data_type == "forecast"]
    spark.createDataFrame(repeated, landed.schema).write.mode("overwrite").parquet(table)
    rows = audit_jobs.forecast_skill(spark, root, spec=BOX).collect()
    assert {r.variable for r in rows} >= {"temperature_2m", "precipitation"} and len({r.variable for r in rows}) == 42
    assert {(r.lead_day, r.n_pairs, r.bias, r.mae, r.rmse) for r in rows} == {
        (0, 24, -3.0, 3.0, 3.0), (1, 6 + 24, -3.0, 3.0, 3.0), (2, 6, -3.0, 3.0, 3.0)}


def test_reconciliation_keeps_unmatched_groups_and_every_stored_row(spark, odd_root):
    rows = audit_jobs.run_reconciliation(spark, odd_root).collect()
    stored = spark.read.parquet(os.path.join(odd_root, "aq_extracts.parquet"))
    assert sum(r.stored_rows for r in rows) == stored.count()
    assert len({(r.insertion_id, r.data_type) for r in rows}) == len(rows)
    unnamed = [r for r in rows if r.insertion_id is None or r.data_type is None]
    assert unnamed and all(r.logged_rows is None and r.stored_rows >= r.stored_keys > 0 for r in unnamed)
    assert any(r.logged_rows is not None and r.stored_rows for r in rows)


def test_runs_with_their_own_identity_cells_and_a_missing_source(spark, small_root):
    root, store = landing(spark, small_root), run_jobs.Store(new_run_dir(spark, "t-recurring"))
    runs = [RunContext.mint(), RunContext.mint(), None]
    missing = {"weather": os.path.join(tempfile.mkdtemp(), "not-landed")}
    first, second, third = [
        {(o.source, o.phase): o for o in run_jobs.run_combined(
            spark, root, store, "2024-06-20", run, BOX, buffer=buffer, into_dataset=True, landed=landed)}
        for run, buffer, landed in zip(runs, (0.0, 0.3, None), ({}, missing, {}))]
    assert [o["weather", "historical"].status for o in (first, second, third)] == ["success", "skipped", "success"]
    assert "not-landed" in second["weather", "forecast"].error
    assert second["air_quality", "forecast"].rows_written == 168
    log = spark.read.parquet(store.run_log).groupBy("insertion_id").count().collect()
    assert [r["count"] for r in log] == [4, 4, 4]
    last = {r.insertion_id for r in log} - {r.insertion_id for r in runs if r}
    for source in ("weather", "air_quality"):
        rows = spark.read.parquet(store.dataset(source))
        assert rows.count() == 72 + 168
        assert {r.insertion_id for r in rows.select("insertion_id").distinct().collect()} == last
