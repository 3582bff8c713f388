"""Fact versions, quota use and grid migration, on made-up rows and against plain Python."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skymesh.operators.grid import GridSpec
from skymesh.plans import audit_jobs, migration_jobs
from skymesh.plans.extract_jobs import dataset_csv_scan, latest_per_key
from skymesh.plans.ingest_jobs import source_variables
from skymesh.session import new_run_dir


def same(value):
    return None if isinstance(value, float) and math.isnan(value) else value


def test_versions_give_back_earlier_reports(spark, odd_root):
    names = [v.name for v in source_variables(spark, odd_root, "air_quality")]
    versions = audit_jobs.fact_versions(spark, odd_root).collect()
    rows = [r for r in dataset_csv_scan(spark, odd_root).collect() if r.inserted_at]
    times = sorted({r.inserted_at for r in rows})
    assert sum(v.deliveries for v in versions) == len({(r.cell_id, r.valid_time, r.data_type, r.inserted_at) for r in rows})
    for t in times[::max(1, len(times) // 5)]:
        latest = {}
        for r in rows:
            key = r.cell_id, r.valid_time, r.data_type
            rank = (r.inserted_at, r.insertion_id or "", [(v is not None, math.isnan(v or 0), v) for v in r[1:3] + r[4:21]])
            if r.inserted_at <= t and (key not in latest or rank > latest[key][0]):
                latest[key] = rank, [same(r[c]) for c in names]
        current = {(v.cell_id, v.valid_time, v.data_type): [v[c] for c in names] for v in versions
                   if v.current_from <= t and (v.current_to is None or v.current_to > t)}
        assert current == {key: values for key, (_, values) in latest.items()}


def test_peaks_look_back_across_stretches(spark):
    start = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    seconds = [0, 59, 60, 3599, 3600, 3660, 7100, 7259]
    requests = spark.createDataFrame([("a", start + dt.timedelta(seconds=s), float(i + 1)) for i, s in enumerate(seconds)],
                                     "host string, landed_at timestamp, cost double")
    found = audit_jobs.sliding_peaks(requests, {"minute": 60, "hour": 3600}).orderBy("landed_at").collect()
    for i, row in enumerate(found):
        for name, width in (("minute", 60), ("hour", 3600)):
            assert row[name] == sum(j + 1.0 for j, s in enumerate(seconds) if seconds[i] - width < s <= seconds[i])


@pytest.mark.parametrize("sf", ["odd", "sf0.1"])
def test_quota_use_against_plain_python(spark, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    requests = defaultdict(list)
    for source, table, n in (("weather", "weather_responses", 46), ("air_quality", "air_responses", 17)):
        for r in spark.read.parquet(f"{root}/{table}.parquet").withColumn("series", F.sha2(F.to_json("series"), 256)).distinct().collect():
            host = {"historical": "archive", "forecast": "forecast"}.get(r.data_type) if source == "weather" else source
            requests[host].append((r.landed_at, max(n / 14, 1) * max((r.end_s - r.start_s) / 86400 / 14, 1)))
    found = {(r.host, r.usage_date): r for r in audit_jobs.quota_usage(spark, root).collect()}
    assert found.keys() == {(h, t.date()) for h, own in requests.items() if h for t, _ in own}
    for (host, day), row in found.items():
        own = requests[host]
        spans = [max(sum(c for s, c in own if dt.timedelta(0) <= t - s < dt.timedelta(seconds=w)) for t, _ in own if t.date() == day)
                 for w in (60, 3600)]
        month = sum(c for t, c in own if (t.year, t.month) == (day.year, day.month) and t.date() <= day)
        calls = sum(c for t, c in own if t.date() == day)
        assert tuple(row)[2:6] == pytest.approx((calls, *spans, month))
        assert row.exceeded == (spans[0] > 600 or spans[1] > 5000 or calls > 10_000 or month > 300_000)


def test_migrated_rows_keep_their_place_and_move_once(spark, odd_root):
    old, out = GridSpec(6.5, 37.5, 68.0, 97.5, 0.5), new_run_dir(spark, "t-migration")
    new, facts = old.with_res(0.25), latest_per_key(spark, odd_root).checkpoint()
    columns = ("cell_id int, latitude float, longitude float, resolution_deg float, in_india boolean, state string, "
               "district string, pincode string")
    kept = [r.cell_id for r in facts.select("cell_id").distinct().collect() if 0 <= r.cell_id < old.n_cells][::2]
    points = {2 * (c // 60) * 119 + 2 * (c % 60): c for c in kept}
    dimension = spark.createDataFrame([(n, 6.5 + n // 119 / 4, 68 + n % 119 / 4, 0.25, True, "S", "D", "1")
                                       for n in [*points, 1]], columns)
    for _ in range(2):
        rows = {r.cell_id: r for r in migration_jobs.migrate_facts(spark, facts, dimension, old, new, out).collect()}
        assert {c: r.old_cell_id for c, r in rows.items()} == {**points, 1: None}
        aside = spark.read.parquet(f"{out}/set_aside").count()
        assert rows[1].moved_rows == 0 and sum(r.moved_rows for r in rows.values()) + aside == facts.count()
    moved = spark.read.parquet(f"{out}/facts").select(*facts.columns)
    back = moved.join(spark.createDataFrame(list(points.items()), "cell_id int, was int"), "cell_id").withColumn("cell_id", F.col("was"))
    assert back.select(facts.columns).exceptAll(facts).count() == 0
