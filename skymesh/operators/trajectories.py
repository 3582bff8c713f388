"""Following the wind backwards from places and hours to where their air came from."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymesh.operators.grid import GridSpec

HOUR = 3_600_000_000
KM_PER_DEGREE = 111.2


def nearest_cells(lat: np.ndarray, lon: np.ndarray, spec: GridSpec) -> np.ndarray:
    """Ids of the grid cells nearest in latitude and in longitude (halfway: the greater), -1 off the grid."""
    row = np.floor((lat - spec.lat_min) / spec.res + 0.5)
    column = np.floor((lon - spec.lon_min) / spec.res + 0.5)
    inside = (row >= 0) & (row < spec.n_lat) & (column >= 0) & (column < spec.n_lon)
    return np.where(inside, row * spec.n_lon + column, -1).astype(np.int64)


def follow_wind(starts: pd.DataFrame, winds: pd.DataFrame, spec: GridSpec, hours: int) -> pd.DataFrame:
    """``starts(cell_id, at, ...)`` with ``hours_back`` and the origin, all moved together hour by hour.

    ``winds`` holds one speed (km/h) and one direction (where it comes from) per ``cell_id`` and ``at``.
    """
    keys = winds["at"].to_numpy(np.int64) * spec.n_cells + winds["cell_id"].to_numpy(np.int64)
    order = np.argsort(keys)
    keys = np.append(keys[order], np.iinfo(np.int64).max)
    speed = np.append(winds["speed"].to_numpy(np.float64)[order], 0.0)
    angle = np.radians(np.append(winds["direction"].to_numpy(np.float64)[order], 0.0))

    cell, at = starts["cell_id"].to_numpy(np.int64), starts["at"].to_numpy(np.int64)
    lat = np.round(spec.lat_min + cell // spec.n_lon * spec.res, 4)
    lon = np.round(spec.lon_min + cell % spec.n_lon * spec.res, 4)
    moves, moving = np.zeros(len(starts), np.int32), np.arange(len(starts))
    for back in range(hours):
        cells = nearest_cells(lat[moving], lon[moving], spec)
        wanted = (at[moving] - back * HOUR) * spec.n_cells + cells
        wind = np.searchsorted(keys, wanted)
        blown = (cells >= 0) & (keys[wind] == wanted)
        moving, wind = moving[blown], wind[blown]
        north = speed[wind] * np.cos(angle[wind]) / KM_PER_DEGREE
        east = speed[wind] * np.sin(angle[wind]) / (KM_PER_DEGREE * np.cos(np.radians(lat[moving])))
        lat[moving] += north
        lon[moving] += east
        moves[moving] += 1
    return starts.assign(hours_back=moves, origin_lat=lat, origin_lon=lon, origin_cell_id=nearest_cells(lat, lon, spec))


def trace_origins(starts: DataFrame, winds: DataFrame, spec: GridSpec, hours: int = 24) -> DataFrame:
    """``starts(cell_id, valid_time, level)`` with ``hours_back, origin_lat, origin_lon, origin_cell_id``.

    ``winds(cell_id, valid_time, speed, direction)`` has one row per cell and time.  A
    trace goes back at most ``hours`` hours and stops where there is no wind of that
    hour; ``origin_cell_id`` is NULL off the grid.

    Rows meet in stretches of ``hours`` hours; each sees the winds of its own and the
    stretch before, so all moves of a trace take one shuffle.  A stretch has at most one
    row per cell and time, so the grid bounds what a task holds, however many years there are.
    """
    length = hours * HOUR
    stretch = F.floor(F.unix_micros("valid_time") / F.lit(length))
    # Times count from the start of the stretch.
    at = (F.unix_micros("valid_time") - F.col("stretch") * length).alias("at")
    dealt = starts.withColumn("stretch", stretch).select("stretch", "cell_id", at, "level")
    blowing = (winds.where("speed IS NOT NULL AND direction IS NOT NULL")
               .select("*", F.explode(F.array(stretch, stretch + 1)).alias("stretch"))
               .select("stretch", "cell_id", at, "speed", "direction"))
    traced = dealt.groupBy("stretch").cogroup(blowing.groupBy("stretch")).applyInPandas(
        lambda some, wind: follow_wind(some, wind, spec, hours),
        "stretch long, cell_id int, at long, level float, hours_back int, "
        "origin_lat double, origin_lon double, origin_cell_id int")
    return traced.select(
        "cell_id", F.timestamp_micros(F.col("stretch") * length + F.col("at")).alias("valid_time"), "level", "hours_back",
        "origin_lat", "origin_lon", F.when(F.col("origin_cell_id") >= 0, F.col("origin_cell_id")).alias("origin_cell_id"))
