"""Latitude/longitude grids with row-major cell ids."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


@dataclass(frozen=True)
class GridSpec:
    """An inclusive box and a resolution in degrees."""
    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float
    res: float

    @property
    def n_lat(self) -> int:
        return math.ceil((self.lat_max + 1e-9 - self.lat_min) / self.res)

    @property
    def n_lon(self) -> int:
        return math.ceil((self.lon_max + 1e-9 - self.lon_min) / self.res)

    @property
    def n_cells(self) -> int:
        return self.n_lat * self.n_lon

    def with_res(self, res: float) -> "GridSpec":
        return GridSpec(self.lat_min, self.lat_max, self.lon_min, self.lon_max, res)


# Default region: the configured country's bounding box at 0.5 degrees.
DEFAULT_GRID = GridSpec(lat_min=6.5, lat_max=37.5, lon_min=68.0, lon_max=97.5, res=0.5)
# Cells asked for in one upstream request.
CELLS_PER_REQUEST = 50


def grid_generate(spark: SparkSession, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """All mesh points of the box: cell_id, lat, lon (doubles rounded to 4 places).

    ``cell_id = lat_index * n_lon + lon_index``; generated in parallel from
    ``spark.range``, so the grid never passes through the driver.
    """
    n_lon = spec.n_lon
    ids = spark.range(spec.n_cells)
    return ids.select(
        F.col("id").cast("int").alias("cell_id"),
        F.bround(F.lit(spec.lat_min) + F.floor(F.col("id") / F.lit(n_lon)) * F.lit(spec.res), 4)
        .cast("double").alias("lat"),
        F.bround(F.lit(spec.lon_min) + F.pmod(F.col("id"), F.lit(n_lon)) * F.lit(spec.res), 4)
        .cast("double").alias("lon"))


def keep_ids(grid: DataFrame, ids: DataFrame) -> DataFrame:
    """Grid rows whose cell_id is in ``ids`` (ids outside the grid give nothing); no renumbering."""
    return grid.join(ids.select(F.col("cell_id").cast("int").alias("cell_id")).distinct(),
                     "cell_id", "left_semi")


def summarize(cells: DataFrame) -> DataFrame:
    """n_cells and the coordinate extent of a set of cells (NULL extents when empty)."""
    return cells.agg(F.count("*").alias("n_cells"),
                     F.min("lat").alias("lat_min"), F.max("lat").alias("lat_max"),
                     F.min("lon").alias("lon_min"), F.max("lon").alias("lon_max"))


def request_batches(cells: DataFrame, size: int = CELLS_PER_REQUEST,
                    bucket_cells: int = 1 << 16) -> DataFrame:
    """Consecutive batches of ``size`` cells in cell_id order: cell_id, batch_id, position.

    The rank avoids a single-task global window: cells are numbered within
    buckets of consecutive ids, and each bucket is offset by the counts of the
    buckets before it (one row per bucket, a small table).
    """
    keyed = cells.select("cell_id").withColumn(
        "_bucket", F.floor(F.col("cell_id") / F.lit(bucket_cells)).cast("long"))
    counts = keyed.groupBy("_bucket").agg(F.count("*").alias("_cnt"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_cnt").over(
            Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    local = keyed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_bucket").orderBy("cell_id")))
    ranked = local.join(offsets, "_bucket").select(
        "cell_id", (F.col("_offset") + F.col("_local")).alias("position"))
    return ranked.select(
        "cell_id",
        F.floor((F.col("position") - 1) / F.lit(size)).cast("int").alias("batch_id"),
        F.col("position").cast("long").alias("position"))
