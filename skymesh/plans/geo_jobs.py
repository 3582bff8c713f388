"""Grid, mask and location-dimension jobs.

The location dimension labels every grid cell kept by the country mask with
its state and district (the polygon strictly containing it) and the nearest
postal code within 0.6 degrees.  Only cell ids link facts to locations.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymesh.operators import geo
from skymesh.operators.grid import (DEFAULT_GRID, CELLS_PER_REQUEST, GridSpec, grid_generate,
                                    keep_ids, request_batches, summarize)
from skymesh.operators.joins import MAX_BROADCAST_CELLS
from skymesh.session import work_root
from skymesh.sources.boundaries import polygon_names, ring_edges
from skymesh.sources.catalog import AIR_QUALITY
from skymesh.sources.extracts import read_extracts
from skymesh.sources.postal import read_postal_points
from skymesh.sources.tables import read_table, table_path

# Nearest postal code: planar distance cap in degrees, and the tile width of its search.
POSTAL_CAP_DEG = 0.6
POSTAL_TILE_DEG = 0.625
# Default buffer grown around the region when masking with a buffer.
DEFAULT_BUFFER_DEG = 0.5
# Edge tables up to this many rows are broadcast to the point side (a few tens of MB).
MAX_BROADCAST_EDGES = 500_000
# Tasks that share the rows of one source coordinate when labels are too many to broadcast.
COORDINATE_PARTS = 16


@dataclass
class Geography:
    """Boundaries of one data folder, with the derived edge and outline tables."""
    spark: SparkSession
    root: str

    @cached_property
    def boundaries(self) -> DataFrame:
        return read_table(self.spark, self.root, "boundaries")

    @cached_property
    def edges(self) -> DataFrame:
        return ring_edges(self.boundaries)

    @cached_property
    def outline(self) -> DataFrame:
        return geo.outline_edges(self.edges)

    @cached_property
    def small_edges(self) -> bool:
        """Whether the edges, spread over tiles for the joins, are few enough to broadcast."""
        return geo.spread_rows(self.edges) <= MAX_BROADCAST_EDGES

    @cached_property
    def names(self) -> DataFrame:
        return polygon_names(self.boundaries)

    @cached_property
    def postal(self) -> DataFrame:
        return read_postal_points(self.spark, table_path(self.root, "postal_points"))

    def label(self, points: DataFrame) -> DataFrame:
        """pid, px, py, polygon_id, on_edge, state, district for each point."""
        inside = geo.containment(points, self.edges, small_edges=self.small_edges)
        return (points.join(inside, "pid", "left")
                .withColumn("on_edge", F.coalesce("on_edge", F.lit(False)))
                .join(self.names, "polygon_id", "left"))

    def pincodes(self, labelled: DataFrame) -> DataFrame:
        """pid, pincode, distance: the nearest postal point of each point that has a state."""
        queries = labelled.where(F.col("state").isNotNull()).select("pid", "px", "py")
        return geo.nearest_neighbour(queries, self.postal, "pincode", POSTAL_CAP_DEG,
                                     POSTAL_TILE_DEG)


@dataclass
class GridGeography:
    """A grid over one data folder's boundaries: labels, mask and dimension.

    Each instance computes from the tables as they are; a run makes one and
    passes its results on.  Only the containment test, a row for each cell at most, is
    kept for the instance, and the mask never touches the postal points.
    """
    geo_: Geography
    spec: GridSpec = DEFAULT_GRID

    @cached_property
    def grid(self) -> DataFrame:
        return grid_generate(self.geo_.spark, self.spec)

    @cached_property
    def points(self) -> DataFrame:
        return geo.as_points(self.grid, "cell_id", "lon", "lat")

    @cached_property
    def inside(self) -> DataFrame:
        """The polygon, if any, that contains each point."""
        work_root(self.geo_.spark)
        return geo.containment(self.points, self.geo_.edges, small_edges=self.geo_.small_edges).checkpoint()

    @cached_property
    def labels(self) -> DataFrame:
        """Every grid cell: cell_id, lat, lon, polygon_id, state, district."""
        found = self.inside.select(F.col("pid").alias("cell_id"), "polygon_id")
        return (self.grid.join(found, "cell_id", "left").join(self.geo_.names, "polygon_id", "left")
                .select("cell_id", "lat", "lon", "polygon_id", "state", "district"))

    @cached_property
    def mask(self) -> DataFrame:
        """Grid cells inside the country: cell_id, lat, lon."""
        kept = geo.mask_points(self.points, self.inside, self.geo_.outline,
                               small_outline=self.geo_.small_edges)
        return self.grid.join(kept.select(F.col("pid").alias("cell_id")), "cell_id", "left_semi").select(
            "cell_id", "lat", "lon")

    @cached_property
    def kept_ids(self) -> DataFrame:
        return self.mask.select("cell_id")

    def cells(self, buffer: float | None = 0.0) -> DataFrame:
        """Ids of the cells a run works on: those of the country grown by ``buffer``
        degrees, or with None every cell of the box."""
        return (self.grid if buffer is None else self.buffered_mask(buffer)).select("cell_id")

    def buffered_mask(self, buffer: float) -> DataFrame:
        if buffer <= 0:
            return self.mask
        outside = self.grid.join(self.kept_ids, "cell_id", "left_anti").select(
            F.col("cell_id").alias("pid"), F.col("lon").alias("px"), F.col("lat").alias("py"))
        small = geo.spread_rows(self.geo_.edges, buffer) <= MAX_BROADCAST_EDGES
        near = geo.points_near_segments(outside, self.geo_.outline, buffer, small_segments=small)
        ids = self.kept_ids.unionByName(near.select(F.col("pid").alias("cell_id")))
        return self.grid.join(ids, "cell_id", "left_semi")

    @cached_property
    def pincodes(self) -> DataFrame:
        """Every grid cell: cell_id, pincode, distance (NULL without a state or a point in reach)."""
        near = self.geo_.pincodes(self.labels.select(
            F.col("cell_id").alias("pid"), F.col("lon").alias("px"), F.col("lat").alias("py"), "state"))
        return self.grid.select("cell_id").join(near.withColumnRenamed("pid", "cell_id"), "cell_id", "left")

    @cached_property
    def dimension(self) -> DataFrame:
        """The location dimension: one row per masked cell, eight columns."""
        return self.dimension_of(self.kept_ids)

    def dimension_of(self, ids: DataFrame) -> DataFrame:
        """The location dimension of the given cells."""
        cells = self.labels.join(ids, "cell_id", "left_semi").join(self.pincodes, "cell_id", "left")
        return shape_dimension(cells, self.spec.res)


def shape_dimension(cells: DataFrame, res: float) -> DataFrame:
    """Shape labelled cells (cell_id, lat, lon, state, district, pincode) into
    cell_id, latitude, longitude, resolution_deg, in_india, state, district,
    pincode; a cell on a district border has NULL labels and ``in_india`` false."""
    return cells.select(
        F.col("cell_id").cast("int").alias("cell_id"),
        F.col("lat").cast("float").alias("latitude"),
        F.col("lon").cast("float").alias("longitude"),
        F.lit(res).cast("float").alias("resolution_deg"),
        F.col("state").isNotNull().alias("in_india"),
        "state", "district", "pincode")


def _grid_geo(spark: SparkSession, root: str, spec: GridSpec = DEFAULT_GRID) -> GridGeography:
    return GridGeography(Geography(spark, root), spec)


def boundary_scan(spark: SparkSession, root: str) -> DataFrame:
    """District polygons as one row per directed ring edge, with names."""
    return Geography(spark, root).edges


def boundary_dissolve(spark: SparkSession, root: str) -> DataFrame:
    """Outline of the union of all districts: edges belonging to exactly one polygon."""
    return Geography(spark, root).outline


def region_mask(spark: SparkSession, root: str, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Grid cells strictly inside the country; cells on a shared border are kept."""
    return _grid_geo(spark, root, spec).mask


def region_mask_buffered(spark: SparkSession, root: str, buffer: float = DEFAULT_BUFFER_DEG,
                         spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Grid cells inside the country or closer than ``buffer`` degrees to its outline."""
    return _grid_geo(spark, root, spec).buffered_mask(buffer)


def point_in_polygon_join(spark: SparkSession, root: str,
                          spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Every grid cell labelled with the lowest-id polygon strictly containing it."""
    return _grid_geo(spark, root, spec).labels


def nearest_postal_join(spark: SparkSession, root: str,
                        spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Nearest postal code within 0.6 degrees of each labelled grid cell."""
    return _grid_geo(spark, root, spec).pincodes


def master_project(spark: SparkSession, root: str, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """The location dimension of the masked grid."""
    return _grid_geo(spark, root, spec).dimension


def grid_keep_ids(spark: SparkSession, root: str, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """The default grid filtered to cell ids seen in landed weather responses."""
    seen = read_table(spark, root, "weather_responses").select("cell_id")
    return keep_ids(grid_generate(spark, spec), seen)


def grid_summary(spark: SparkSession, root: str, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Cell count and coordinate extent of the masked grid."""
    return summarize(_grid_geo(spark, root, spec).mask)


def mask_coverage(spark: SparkSession, root: str, resolutions=(1.0, 0.5, 0.25),
                  box: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Per resolution: cells of the box, cells the mask keeps, and the share saved."""
    geography = Geography(spark, root)
    parts = []
    for res in resolutions:
        spec = box.with_res(res)
        grid_geo = GridGeography(geography, spec)
        ids = grid_geo.kept_ids
        kept = ids.agg(F.count("*").alias("kept_cells"))
        parts.append(kept.select(F.lit(float(res)).alias("res"),
                                 F.lit(spec.n_cells).cast("long").alias("box_cells"),
                                 "kept_cells"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("res", "box_cells", "kept_cells",
                      (F.lit(1.0) - F.col("kept_cells") / F.col("box_cells")).alias("saved_share"))


def cell_batches(spark: SparkSession, root: str, size: int = CELLS_PER_REQUEST,
                 spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Masked cells grouped into consecutive request batches of ``size``."""
    return request_batches(_grid_geo(spark, root, spec).mask, size)


def source_coordinates(extracts: DataFrame) -> DataFrame:
    """Distinct (src_lat, src_lon) pairs where both are present."""
    return (extracts.where(F.col("src_lat").isNotNull() & F.col("src_lon").isNotNull())
            .select("src_lat", "src_lon").distinct())


def _aq_extracts(spark: SparkSession, root: str) -> DataFrame:
    from skymesh.plans.ingest_jobs import source_variables
    vars_ = source_variables(spark, root, AIR_QUALITY)
    return read_extracts(spark, table_path(root, "aq_extracts"), vars_)


def distinct_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct source coordinate pairs across the air-quality extracts."""
    return source_coordinates(_aq_extracts(spark, root))


def enrich_coordinates(geography: Geography, coords: DataFrame) -> DataFrame:
    """src_lat, src_lon, state, district, pincode for distinct coordinate pairs.

    The pairs feed several branches (containment, labels, nearest search), so
    they are checkpointed once: a small table instead of repeated scans of the
    fact rows they come from.
    """
    work_root(geography.spark)
    coords = coords.checkpoint()
    points = coords.select(F.struct("src_lat", "src_lon").alias("pid"),
                           F.col("src_lon").cast("double").alias("px"),
                           F.col("src_lat").cast("double").alias("py"))
    labelled = geography.label(points)
    near = geography.pincodes(labelled)
    return (labelled.join(near, "pid", "left")
            .select(F.col("pid.src_lat").alias("src_lat"), F.col("pid.src_lon").alias("src_lon"),
                    "state", "district", "pincode"))


def geo_enrich(spark: SparkSession, root: str) -> DataFrame:
    """State, district and pincode of each distinct source coordinate of the extracts."""
    return enrich_coordinates(Geography(spark, root),
                              source_coordinates(_aq_extracts(spark, root)))


def attach_labels(rows: DataFrame, labels: DataFrame, small: bool = False,
                  lineage=("data_type", "pipeline_run_id", "insertion_id", "inserted_at")) -> DataFrame:
    """Left-join coordinate labels to every row and keep lineage columns last.

    ``labels`` has one row per distinct coordinate; ``small`` says that they are
    few enough to broadcast.  Otherwise each coordinate's rows are dealt over
    ``COORDINATE_PARTS`` tasks, as one crowded cell may hold most of them, and rows
    without a coordinate, which match nothing, are dealt with them.
    """
    names, key = ["state", "district", "pincode"], ["src_lat", "src_lon"]
    if small:
        joined = rows.join(F.broadcast(labels), key, "left")
    else:
        part = F.pmod(F.xxhash64(*[c for c in rows.columns if c not in key]), F.lit(COORDINATE_PARTS))
        copies = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(COORDINATE_PARTS - 1).cast("long")))
        joined = rows.withColumn("part", part).join(labels.withColumn("part", copies), [*key, "part"], "left")
    body = [c for c in rows.columns if c not in lineage]
    return joined.select(*body, *names, *lineage)


def lineage_last(spark: SparkSession, root: str) -> DataFrame:
    """Every extract row with location labels, lineage columns last."""
    rows = _aq_extracts(spark, root)
    work_root(spark)
    labels = enrich_coordinates(Geography(spark, root), source_coordinates(rows)).checkpoint()
    return attach_labels(rows, labels, small=labels.count() <= MAX_BROADCAST_CELLS)
