"""Moving stored facts and their location dimension to another grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymesh.operators.grid import DEFAULT_GRID, GridSpec, grid_generate
from skymesh.operators.joins import bounded_by_grid
from skymesh.plans.extract_jobs import latest_per_key
from skymesh.plans.geo_jobs import Geography, GridGeography
from skymesh.session import new_run_dir
from skymesh.sinks.store import accumulate_dataset, store_dimension


def renumbered_cells(spark: SparkSession, old: GridSpec, new: GridSpec) -> DataFrame:
    """``old_cell_id, cell_id`` of the points that both grids have."""
    points = grid_generate(spark, old).withColumnRenamed("cell_id", "old_cell_id")
    return points.join(grid_generate(spark, new), ["lat", "lon"]).select("old_cell_id", "cell_id")


def migrate_facts(spark: SparkSession, facts: DataFrame, dimension: DataFrame, old: GridSpec, new: GridSpec,
                  out: str) -> DataFrame:
    """Store ``facts`` and ``dimension`` under the cell ids of the grid ``new``; one row per new cell.

    ``out`` gets the tables ``grid_master``, ``facts`` and ``set_aside``: rows whose
    cell is off the old grid or not in the new dimension, with their old ids.  The old
    tables are only read.  Facts are merged by key, so a job that is run again, after a stop or by
    mistake, moves no row twice.
    """
    store_dimension(spark, dimension, new, f"{out}/grid_master")
    cells = spark.read.parquet(f"{out}/grid_master")
    ids = bounded_by_grid(renumbered_cells(spark, old, new).join(cells, "cell_id", "left_semi").checkpoint(), old)
    rows = facts.withColumnRenamed("cell_id", "old_cell_id")
    moved = rows.join(ids, "old_cell_id").select(facts.columns)
    accumulate_dataset(spark, moved, f"{out}/facts")
    accumulate_dataset(spark, facts.join(ids.select(F.col("old_cell_id").alias("cell_id")), "cell_id", "left_anti"),
                       f"{out}/set_aside")
    counts = spark.read.schema(facts.schema).parquet(f"{out}/facts").groupBy("cell_id").agg(
        F.count("*").alias("moved_rows"), F.min("valid_time").alias("first_time"), F.max("valid_time").alias("last_time"))
    return cells.join(ids, "cell_id", "left").join(bounded_by_grid(counts, new), "cell_id", "left").select(
        "cell_id", "latitude", "longitude", "state", "district", "pincode", "old_cell_id",
        F.coalesce("moved_rows", F.lit(0)).cast("long").alias("moved_rows"), "first_time", "last_time")


def grid_migration(spark: SparkSession, root: str, old: GridSpec = DEFAULT_GRID, res: float = 0.25) -> DataFrame:
    """The stored air-quality facts on a grid twice as fine, whose cells keep what was fetched already."""
    new = old.with_res(res)
    dimension = GridGeography(Geography(spark, root), new).dimension.checkpoint()
    return migrate_facts(spark, latest_per_key(spark, root), dimension, old, new, new_run_dir(spark, "migration"))
