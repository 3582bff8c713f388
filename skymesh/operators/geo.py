"""Planar geometry on polygon edge tables, written as equi-joins on tiles.

Points are ``(pid, px, py)`` with ``px`` the longitude and ``py`` the
latitude in degrees.  Polygons are their directed ring edges (see
:mod:`skymesh.sources.boundaries`).  Spark has no spatial join, and a bare
range predicate plans a nested loop, so every join below is an equi-join on a
tile or band number followed by an exact residual test:

* containment counts ray crossings per point and polygon with the even-odd
  rule, over the polygon's edges in the point's latitude band; a point on an
  edge is not inside;
* the dissolved outline is the set of undirected edges used exactly once;
* distances to edges and to other points use tiles at least as wide as the
  search radius, so a 3 x 3 neighbourhood is exhaustive.

Cross products of vertex coordinates are exact for binary fractions, so
points lying exactly on edges are found exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tile width used to pair points with the bounding boxes of polygons, and band
# height used to pair them with edges.  Both only change how work is split.
BOX_TILE_DEG = 1.0
EDGE_BAND_DEG = 0.25
OUTLINE_TILE_DEG = 0.5


def _cell(c, size: float) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(c / F.lit(float(size))).cast("long")


def _cross() -> Column:
    """Cross product of the edge vector and the vector from its start to the point."""
    return ((F.col("lon2") - F.col("lon1")) * (F.col("py") - F.col("lat1"))
            - (F.col("lat2") - F.col("lat1")) * (F.col("px") - F.col("lon1")))


def _on_segment() -> Column:
    return ((_cross() == 0)
            & F.col("px").between(F.least("lon1", "lon2"), F.greatest("lon1", "lon2"))
            & F.col("py").between(F.least("lat1", "lat2"), F.greatest("lat1", "lat2")))


def _ray_crosses() -> Column:
    """The ray from the point towards +lon crosses the edge (half-open in latitude)."""
    straddles = (F.col("lat1") > F.col("py")) != (F.col("lat2") > F.col("py"))
    return straddles & ((_cross() > 0) == (F.col("lat2") > F.col("lat1")))


def segment_distance() -> Column:
    """Planar distance in degrees from the point to the closest point of the edge."""
    dx = F.col("lon2") - F.col("lon1")
    dy = F.col("lat2") - F.col("lat1")
    length2 = dx * dx + dy * dy
    t = ((F.col("px") - F.col("lon1")) * dx + (F.col("py") - F.col("lat1")) * dy) / length2
    t = F.when(length2 == 0, F.lit(0.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), t)))
    return F.hypot(F.col("px") - (F.col("lon1") + t * dx), F.col("py") - (F.col("lat1") + t * dy))


def as_points(df: DataFrame, pid: str, lon: str, lat: str) -> DataFrame:
    return df.select(F.col(pid).alias("pid"), F.col(lon).cast("double").alias("px"),
                     F.col(lat).cast("double").alias("py"))


def outline_edges(edges: DataFrame) -> DataFrame:
    """Undirected edges used exactly once over all polygons, parts and rings.

    Shared edges, and edges repeated by overlapping copies, cancel.  The
    smaller endpoint in (lon, lat) order comes first.
    """
    first = (F.col("lon1") < F.col("lon2")) | ((F.col("lon1") == F.col("lon2"))
                                               & (F.col("lat1") <= F.col("lat2")))
    norm = edges.select(
        F.when(first, F.col("lon1")).otherwise(F.col("lon2")).alias("a_lon"),
        F.when(first, F.col("lat1")).otherwise(F.col("lat2")).alias("a_lat"),
        F.when(first, F.col("lon2")).otherwise(F.col("lon1")).alias("b_lon"),
        F.when(first, F.col("lat2")).otherwise(F.col("lat1")).alias("b_lat"))
    once = norm.groupBy("a_lon", "a_lat", "b_lon", "b_lat").count().where(F.col("count") == 1)
    return once.select(F.col("a_lon").alias("lon1"), F.col("a_lat").alias("lat1"),
                       F.col("b_lon").alias("lon2"), F.col("b_lat").alias("lat2"))


def polygon_boxes(edges: DataFrame) -> DataFrame:
    """Bounding box of each polygon (every vertex starts one of its edges)."""
    return edges.groupBy("polygon_id").agg(
        F.min("lon1").alias("min_lon"), F.max("lon1").alias("max_lon"),
        F.min("lat1").alias("min_lat"), F.max("lat1").alias("max_lat"))


def spread_rows(edges: DataFrame, radius: float = 0.0) -> int:
    """Rows of the largest table that the joins below make of ``edges`` by spreading them over tiles.

    ``radius`` is how far around an edge points are looked for."""
    def cells(low, high, tile, reach=0.0):
        return _cell(high + F.lit(reach), tile) - _cell(low - F.lit(reach), tile) + 1

    lon, lat = [(F.least(f"{c}1", f"{c}2"), F.greatest(f"{c}1", f"{c}2")) for c in ("lon", "lat")]
    tile = max(radius, OUTLINE_TILE_DEG)
    tiled = edges.agg(F.sum(cells(*lat, EDGE_BAND_DEG)), F.sum(cells(*lon, tile, radius) * cells(*lat, tile, radius))).first()
    boxes = polygon_boxes(edges).agg(F.sum(
        cells(F.col("min_lon"), F.col("max_lon"), BOX_TILE_DEG) * cells(F.col("min_lat"), F.col("max_lat"), BOX_TILE_DEG))).first()
    return max(n or 0 for n in (*tiled, *boxes))


def _maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def containment(points: DataFrame, edges: DataFrame, box_tile: float = BOX_TILE_DEG,
                band: float = EDGE_BAND_DEG, small_edges: bool = False) -> DataFrame:
    """Per point: ``polygon_id``, the lowest id of the polygons strictly containing
    it (NULL if none), and ``on_edge``, whether it lies on an edge of any polygon.

    Points whose box test finds no polygon get no row.  ``small_edges`` says
    the edge table has been counted and is small enough to broadcast, which
    turns both joins into map-side lookups.
    """
    boxes = polygon_boxes(edges)
    box_tiles = (boxes.select("*", F.explode(F.sequence(_cell("min_lon", box_tile),
                                                        _cell("max_lon", box_tile))).alias("tx"))
                 .select("*", F.explode(F.sequence(_cell("min_lat", box_tile),
                                                   _cell("max_lat", box_tile))).alias("ty")))
    candidates = (points.select("pid", "px", "py", _cell("px", box_tile).alias("tx"),
                                _cell("py", box_tile).alias("ty"))
                  .join(_maybe_broadcast(box_tiles, small_edges), ["tx", "ty"])
                  .where(F.col("px").between(F.col("min_lon"), F.col("max_lon"))
                         & F.col("py").between(F.col("min_lat"), F.col("max_lat")))
                  .select("pid", "px", "py", "polygon_id", _cell("py", band).alias("band")))
    edge_bands = edges.select(
        "polygon_id", "lon1", "lat1", "lon2", "lat2",
        F.explode(F.sequence(_cell(F.least("lat1", "lat2"), band),
                             _cell(F.greatest("lat1", "lat2"), band))).alias("band"))
    pairs = candidates.join(_maybe_broadcast(edge_bands, small_edges), ["polygon_id", "band"])
    per_polygon = (pairs.groupBy("pid", "polygon_id")
                   .agg(F.sum(_ray_crosses().cast("int")).alias("crossings"),
                        F.max(_on_segment()).alias("on_edge")))
    inside = (F.pmod(F.col("crossings"), F.lit(2)) == 1) & ~F.col("on_edge")
    return per_polygon.groupBy("pid").agg(
        F.min(F.when(inside, F.col("polygon_id"))).alias("polygon_id"),
        F.max("on_edge").alias("on_edge"))


def points_on_segments(points: DataFrame, segments: DataFrame,
                       tile: float = OUTLINE_TILE_DEG, small_segments: bool = False) -> DataFrame:
    """Distinct ``pid`` of points lying exactly on one of ``segments``."""
    seg_tiles = (segments.select("lon1", "lat1", "lon2", "lat2",
                                 F.explode(F.sequence(_cell(F.least("lon1", "lon2"), tile),
                                                      _cell(F.greatest("lon1", "lon2"), tile)))
                                 .alias("tx"))
                 .select("*", F.explode(F.sequence(_cell(F.least("lat1", "lat2"), tile),
                                                   _cell(F.greatest("lat1", "lat2"), tile)))
                         .alias("ty")))
    keyed = points.select("pid", "px", "py", _cell("px", tile).alias("tx"),
                          _cell("py", tile).alias("ty"))
    return (keyed.join(_maybe_broadcast(seg_tiles, small_segments), ["tx", "ty"])
            .where(_on_segment()).select("pid").distinct())


def points_near_segments(points: DataFrame, segments: DataFrame, radius: float,
                         tile: float | None = None, small_segments: bool = False) -> DataFrame:
    """Distinct ``pid`` of points whose distance to some segment is below ``radius``."""
    tile = max(radius, OUTLINE_TILE_DEG) if tile is None else tile
    if tile < radius:
        raise ValueError("tiles must be at least as wide as the radius")
    r = F.lit(float(radius))
    seg_tiles = (segments.select("lon1", "lat1", "lon2", "lat2",
                                 F.explode(F.sequence(_cell(F.least("lon1", "lon2") - r, tile),
                                                      _cell(F.greatest("lon1", "lon2") + r, tile)))
                                 .alias("tx"))
                 .select("*", F.explode(F.sequence(_cell(F.least("lat1", "lat2") - r, tile),
                                                   _cell(F.greatest("lat1", "lat2") + r, tile)))
                         .alias("ty")))
    keyed = points.select("pid", "px", "py", _cell("px", tile).alias("tx"),
                          _cell("py", tile).alias("ty"))
    return (keyed.join(_maybe_broadcast(seg_tiles, small_segments), ["tx", "ty"])
            .where(segment_distance() < r)
            .select("pid").distinct())


def mask_points(points: DataFrame, inside: DataFrame, outline: DataFrame,
                small_outline: bool = False) -> DataFrame:
    """``pid`` of points inside the dissolved region.

    A point is kept when some polygon contains it, or when it lies on an edge
    of some polygon but on no outline edge (a border shared by neighbours).
    ``inside`` is the result of :func:`containment` for ``points``.
    """
    contained = inside.where(F.col("polygon_id").isNotNull()).select("pid")
    border = (inside.where(F.col("polygon_id").isNull() & F.col("on_edge")).select("pid")
              .join(points, "pid"))
    on_outline = points_on_segments(border, outline, small_segments=small_outline)
    shared = border.select("pid").join(on_outline, "pid", "left_anti")
    return contained.unionByName(shared)


def nearest_neighbour(queries: DataFrame, candidates: DataFrame, value: str, cap: float,
                      tile: float, per_task: int = 200_000) -> DataFrame:
    """For each query point the candidate with the smallest planar distance, kept
    when the distance is at most ``cap``: pid, ``value``, distance.  Equal
    distances go to the lowest ``value``.

    ``candidates`` has ``lat``, ``lon`` and ``value``.  Candidates at one spot
    are pre-aggregated to their lowest value.  Candidates are counted per tile
    (one row per non-empty tile, bounded by the area searched); a tile holding
    more than ``per_task`` candidates is split into salts, and each query
    point is copied only to the non-empty tiles of its 3 x 3 neighbourhood,
    once per salt of that tile.
    """
    if tile < cap:
        raise ValueError("tiles must be at least as wide as the search cap")
    spots = (candidates.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
             .groupBy("lat", "lon").agg(F.min(value).alias(value))
             .select(value, F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"),
                     _cell("lon", tile).alias("tx"), _cell("lat", tile).alias("ty")))
    tiles = (spots.groupBy("tx", "ty").count()
             .select("tx", "ty", F.ceil(F.col("count") / F.lit(per_task)).cast("int")
                     .alias("salts")))
    salted = (spots.join(F.broadcast(tiles), ["tx", "ty"])
              .withColumn("salt", F.pmod(F.xxhash64("c_lat", "c_lon"), F.col("salts")))
              .drop("salts"))
    around = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                       for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    spread = (queries.select("pid", "px", "py", F.explode(around).alias("o"))
              .select("pid", "px", "py", (_cell("px", tile) + F.col("o.dx")).alias("tx"),
                      (_cell("py", tile) + F.col("o.dy")).alias("ty"))
              .join(F.broadcast(tiles), ["tx", "ty"])
              .select("pid", "px", "py", "tx", "ty",
                      F.explode(F.sequence(F.lit(0).cast("long"),
                                           (F.col("salts") - 1).cast("long"))).alias("salt")))
    dlat = F.col("py") - F.col("c_lat")
    dlon = F.col("px") - F.col("c_lon")
    dist = F.sqrt(dlat * dlat + dlon * dlon)
    near = (spread.join(salted, ["tx", "ty", "salt"])
            .select("pid", dist.alias("distance"), value)
            .where(F.col("distance") <= F.lit(float(cap))))
    best = near.groupBy("pid").agg(F.min(F.struct("distance", value)).alias("best"))
    return best.select("pid", F.col("best." + value).alias(value),
                       F.col("best.distance").alias("distance"))
