"""Grid ids, time axes, windows, chunks, readers and range rules."""

import datetime as dt
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skymesh.functions.periods import forecast_days, forecast_window, month_chunks, trailing_window
from skymesh.functions.timefns import local_date, local_wall_time
from skymesh.operators.flatten import flatten_responses, mismatched_responses
from skymesh.operators.grid import DEFAULT_GRID, grid_generate, request_batches
from skymesh.operators.quality import WEATHER_RULES, AIR_QUALITY_RULES, range_violations
from skymesh.sources.catalog import Variable
from skymesh.sources.postal import read_postal_points

UTC = dt.timezone.utc


def test_grid_ids_and_coordinates(spark):
    cells = {r.cell_id: (r.lat, r.lon) for r in grid_generate(spark).collect()}
    assert len(cells) == 3780
    assert cells[0] == (6.5, 68.0) and cells[60] == (7.0, 68.0) and cells[3779] == (37.5, 97.5)
    coarse = DEFAULT_GRID.with_res(1.0)
    assert (coarse.n_lat, coarse.n_lon) == (32, 30)
    assert max(r.lon for r in grid_generate(spark, coarse).collect()) == 97.0


def test_request_batches_are_consecutive(spark):
    cells = grid_generate(spark).where(F.pmod("cell_id", F.lit(7)) != 0)
    rows = sorted(request_batches(cells, 50, bucket_cells=100).collect())
    ids = sorted(r.cell_id for r in cells.collect())
    assert [r.cell_id for r in rows] == ids
    assert [r.position for r in rows] == list(range(1, len(ids) + 1))
    assert all(r.batch_id == (r.position - 1) // 50 for r in rows)


VARS = [Variable(0, "temperature_2m", "real"), Variable(1, "weather_code", "smallint")]
RESPONSE = ("cell_id int, src_lat float, src_lon float, start_s long, end_s long, step_s int, "
            "series array<array<float>>, data_type string, landed_at timestamp")


def _response(spark, rows):
    landed = dt.datetime(2024, 6, 2, tzinfo=UTC)
    return spark.createDataFrame([r + ("historical", landed) for r in rows], RESPONSE)


def test_flatten_axis_is_half_open_and_checked(spark):
    start = int(dt.datetime(2024, 6, 1, 18, 30, tzinfo=UTC).timestamp())
    rows = [
        (1, 10.0, 70.0, start, start + 3 * 3600, 3600, [[1.0, float("nan"), 3.0], [2.4, 2.5, 3.6]]),
        (2, 10.0, 70.0, start, start, 3600, [[], []]),                          # empty axis
        (3, 10.0, 70.0, start, start + 2 * 3600, 3600, [[1.0, 2.0], [1.0]]),   # one value short
    ]
    df = _response(spark, rows)
    out = flatten_responses(df, VARS).orderBy("cell_id", "valid_time").collect()
    assert [r.cell_id for r in out] == [1, 1, 1]
    times = [r.valid_time.replace(tzinfo=None) for r in out]
    assert [t.strftime("%H:%M") for t in times] == ["18:30", "19:30", "20:30"]
    assert out[1].temperature_2m is None
    assert [r.weather_code for r in out] == [2, 3, 4]  # rounded half away from zero
    bad = mismatched_responses(df, 2).collect()
    assert [r.cell_id for r in bad] == [3]


def test_local_dates_and_wall_time(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 31, 18, 30, tzinfo=UTC),),
                                (dt.datetime(2024, 5, 31, 18, 29, tzinfo=UTC),)], "ts timestamp")
    rows = df.select(local_date("ts").alias("d"), local_wall_time("ts").alias("w")).collect()
    assert rows[0].d == dt.date(2024, 6, 1) and rows[0].w == dt.datetime(2024, 6, 1, 0, 0)
    assert rows[1].d == dt.date(2024, 5, 31) and rows[1].w == dt.datetime(2024, 5, 31, 23, 59)


def test_windows_and_horizons():
    w = trailing_window("2024-01-20", 5, 3)
    assert (w.start, w.end) == (dt.date(2024, 1, 13), dt.date(2024, 1, 15))
    assert forecast_days("air_quality", 10) == 7
    assert forecast_days("air_quality", 0) == 7
    assert forecast_days("weather", 0) == 7
    with pytest.raises(ValueError):
        forecast_days("weather", 17)
    fw = forecast_window("weather", "2024-06-20", 3)
    assert (fw.start, fw.end) == (dt.date(2024, 6, 20), dt.date(2024, 6, 22))


def test_month_chunks_and_availability(spark):
    got = [(r.chunk_start, r.chunk_end) for r in
           month_chunks(spark, "2025-01-15", "2025-06-10", 2).orderBy("chunk_start").collect()]
    assert got == [(dt.date(2025, 1, 15), dt.date(2025, 2, 28)),
                   (dt.date(2025, 3, 1), dt.date(2025, 4, 30)),
                   (dt.date(2025, 5, 1), dt.date(2025, 6, 10))]
    assert month_chunks(spark, "2025-02-01", "2025-01-01", 1).count() == 0
    aq = [(r.chunk_start, r.chunk_end) for r in month_chunks(
        spark, "2022-04-01", "2022-09-30", 3, ["air_quality"]).orderBy("chunk_start").collect()]
    assert aq == [(dt.date(2022, 8, 1), dt.date(2022, 9, 30))]


@settings(max_examples=15, deadline=None)
@given(st.dates(dt.date(2020, 1, 1), dt.date(2026, 12, 31)), st.integers(0, 800),
       st.integers(1, 5))
def test_chunks_tile_the_range(spark, start, length, months):
    end = start + dt.timedelta(days=length)
    chunks = sorted((r.chunk_start, r.chunk_end)
                    for r in month_chunks(spark, start, end, months).collect())
    assert chunks[0][0] == start and chunks[-1][1] == end
    for (a, b), (c, _) in zip(chunks, chunks[1:]):
        assert c == b + dt.timedelta(days=1) and c.day == 1
    assert all(a <= b for a, b in chunks)


def test_postal_tsv_keeps_leading_zeros_and_drops_missing_coordinates(spark):
    folder = tempfile.mkdtemp(prefix="postal-")
    path = f"{folder}/points.txt"
    # Made-up postal rows.
    lines = ["IN\t012345\t Ālpha \tState\t01\tDist\t02\tSub\t03\t10.5\t76.25\t4",
             "IN\t560001\tBeta\tState\t01\tDist\t02\tSub\t03\t\t77.5\t4",
             "IN\t012345\t Ālpha \tState\t01\tDist\t02\tSub\t03\t10.5\t76.25\t4"]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = read_postal_points(spark, path, "tsv").collect()
    assert len(rows) == 2
    assert rows[0].pincode == "012345" and rows[0].place == " Ālpha " and rows[0].lat == 10.5


def test_range_rules(spark):
    df = spark.createDataFrame(
        [(1, 10.0, 70.0, 100.0, 5.0, 1.0, 900.0), (2, 10.0, 70.0, 100.5, 5.0, 1.0, 1.0),
         (3, 10.0, 70.0, None, 5.0, 1.0, 1.0), (4, 40.0, 70.0, 50.0, -1.0, 1.0, -2.0)],
        "cell_id int, src_lat double, src_lon double, relative_humidity_2m double, "
        "cloud_cover double, precipitation double, us_aqi double")
    weather = [r for r in WEATHER_RULES if r.column in df.columns]
    got = {r.cell_id: r.rules for r in range_violations(df, weather, ["cell_id"]).collect()}
    assert got == {2: ["relative_humidity_2m"], 4: ["cloud_cover", "src_lat"]}
    air = [r for r in AIR_QUALITY_RULES if r.column in df.columns]
    got = {r.cell_id: r.rules for r in range_violations(df, air, ["cell_id"]).collect()}
    assert got == {4: ["src_lat", "us_aqi"]}
