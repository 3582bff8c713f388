"""Corrected forecasts and traced air, on made-up rows."""

import datetime as dt
import math
import os
import random
import tempfile

import pytest

from skymesh.operators.grid import GridSpec
from skymesh.operators.trajectories import trace_origins
from skymesh.plans.model_jobs import forecast_correction

UTC = dt.timezone.utc
HOUR = dt.timedelta(hours=1)
BOX = GridSpec(lat_min=6.5, lat_max=9.0, lon_min=68.0, lon_max=70.0, res=0.5)
WIND = "cell_id int, valid_time timestamp, speed float, direction float"
AIR = "cell_id int, valid_time timestamp, level float"


def traced_alone(cell, at, winds):
    """One start followed step by step."""
    lat, lon, moves = 6.5 + cell // BOX.n_lon * 0.5, 68.0 + cell % BOX.n_lon * 0.5, 0

    def nearest():
        row, column = math.floor((lat - 6.5) / 0.5 + 0.5), math.floor((lon - 68.0) / 0.5 + 0.5)
        return row * BOX.n_lon + column if 0 <= row < BOX.n_lat and 0 <= column < BOX.n_lon else None

    while moves < 24 and (wind := winds.get((nearest(), at - moves * HOUR))) and None not in wind:
        speed, angle = wind[0], math.radians(wind[1])
        lat, lon = (lat + speed * math.cos(angle) / 111.2,
                    lon + speed * math.sin(angle) / (111.2 * math.cos(math.radians(lat))))
        moves += 1
    return moves, pytest.approx(lat), pytest.approx(lon), nearest()


def test_traces_equal_single_steps(spark):
    pick = random.Random(7)
    first = dt.datetime(2024, 3, 1, 0, 30, tzinfo=UTC)
    winds = {(cell, first + h * HOUR): (float(pick.randrange(30)), float(pick.randrange(360)))
             for cell in range(BOX.n_cells) for h in range(72) if pick.random() < 0.97}
    for key in pick.sample(sorted(winds), 20):
        winds[key] = (None, 90.0)
    # On the full hour there is no wind at all; before the first hour neither.
    starts = [(cell, first + h * HOUR) for cell in range(BOX.n_cells) for h in (0, 5, 23, 24, 40, 71)]
    starts += [(3, first + HOUR / 2), (3, first - HOUR)]
    found = trace_origins(spark.createDataFrame([(*s, 160.0) for s in starts], AIR),
                          spark.createDataFrame([(*k, *v) for k, v in winds.items()], WIND), BOX).collect()
    assert len(found) == len(starts)
    got = {(r.cell_id, r.valid_time.astimezone(UTC)): tuple(r)[3:] for r in found}
    assert got == {s: traced_alone(*s, winds) for s in starts}
    assert {m for m, *_ in got.values()} >= {0, 1, 24} and None in {r[3] for r in got.values()}


def test_traces_without_winds_or_starts(spark):
    start = spark.createDataFrame([(7, dt.datetime(2024, 3, 1, tzinfo=UTC), 200.0)], AIR)
    nothing = spark.createDataFrame([], WIND)
    assert [tuple(r)[3:] for r in trace_origins(start, nothing, BOX).collect()] == [(0, 7.0, 69.0, 7)]
    assert trace_origins(start.limit(0), nothing, BOX).collect() == []


def extracts(spark, odd_root, rows):
    """A landed folder whose extract rows hold (cell, time, data type, inserted_at, pm2_5)."""
    folder = tempfile.mkdtemp(prefix="extracts-")
    catalog = spark.read.parquet(os.path.join(odd_root, "variable_catalog.parquet"))
    catalog.write.parquet(os.path.join(folder, "variable_catalog.parquet"))
    schema = spark.read.parquet(os.path.join(odd_root, "aq_extracts.parquet")).schema
    full = [{"cell_id": c, "time": t, "data_type": kind, "insertion_id": f"run-{at}", "inserted_at": at, "pm2_5": v}
            for c, t, kind, at, v in rows]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in full], schema).write.parquet(
        os.path.join(folder, "aq_extracts.parquet"))
    return folder


def air_rows(late=0.0):
    """Forecasts that miss a daily wave at random, and observations a week later, ``late`` higher from July on."""
    pick, rows = random.Random(3), []
    for issue in range(-20, 20, 2):
        at = dt.datetime(2024, 7, 1, 2, tzinfo=UTC) + dt.timedelta(days=issue)
        for h in range(48):
            time, level = at + h * HOUR, 40 + 15 * math.sin(h / 24 * 2 * math.pi)
            seen = at + dt.timedelta(days=7)
            rows.append((5, time, "forecast", at, max(0.0, level + pick.gauss(0, 15))))
            rows.append((5, time, "historical", seen, level + (late if seen.month >= 7 else 0.0)))
    return rows


def corrections(spark, root):
    return {(r.cell_id, r.valid_time.astimezone(UTC)): r for r in forecast_correction(spark, root).collect()}


def test_corrections_miss_less_and_know_nothing_later(spark, odd_root):
    first = corrections(spark, extracts(spark, odd_root, air_rows()))
    assert len(first) == 10 * 48
    miss = {c: sum(abs(r[c] - r.observed) for r in first.values()) for c in ("forecast", "corrected")}
    assert miss["corrected"] < 0.6 * miss["forecast"]
    changed = corrections(spark, extracts(spark, odd_root, air_rows(late=500.0)))
    assert {k: pytest.approx(r.corrected) for k, r in first.items()} == {k: r.corrected for k, r in changed.items()}
    assert all(changed[k].observed > r.observed for k, r in first.items())


def test_corrections_of_odd_values_and_without_a_past(spark, odd_root):
    at = dt.datetime(2024, 8, 1, tzinfo=UTC)
    values = [5.0, math.inf, math.nan, -1.0, None, 0.0]
    odd = [(1, at + h * HOUR, "forecast", at, v) for h, v in enumerate(values)]
    odd += [(1, at, "historical", at, math.nan), (1, at + 5 * HOUR, "historical", None, 3.0)]
    alone = corrections(spark, extracts(spark, odd_root, odd))
    assert {k[1].hour: (r.forecast, r.corrected, r.observed) for k, r in alone.items()} == {
        0: (5.0, 5.0, None), 1: (math.inf, math.inf, None), 5: (0.0, 0.0, 3.0)}
    learnt = corrections(spark, extracts(spark, odd_root, odd + air_rows()))
    assert all(learnt[k].corrected >= 0 for k in alone)
