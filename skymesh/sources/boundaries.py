"""District polygons exploded to directed ring edges.

A polygon has parts; a part has rings (ring 0 the outline, later rings
holes); a ring is a list of vertices.  Every ring is treated as closed, and
rings with fewer than three distinct vertices carry no area and give no edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_COLUMNS = ("lon1", "lat1", "lon2", "lat2")


def ring_edges(boundaries: DataFrame) -> DataFrame:
    """One row per directed edge: polygon_id, state, district, part_idx, ring_idx,
    edge_idx, lon1, lat1, lon2, lat2.

    Edge ``v`` joins vertex ``v`` to vertex ``v + 1``; an unclosed ring gets a
    closing edge and a closed ring's repeated last vertex adds none.
    """
    parts = boundaries.select("polygon_id", "state", "district",
                              F.posexplode("parts").alias("part_idx", "part"))
    rings = parts.select("polygon_id", "state", "district", "part_idx",
                         F.posexplode("part").alias("ring_idx", "ring"))
    closed = (F.size("ring") > 1) & (F.get("ring", F.size("ring") - 1) == F.get("ring", F.lit(0)))
    open_ring = rings.select(
        "polygon_id", "state", "district", "part_idx", "ring_idx",
        F.when(closed, F.slice("ring", 1, F.size("ring") - 1)).otherwise(F.col("ring")).alias("pts"))
    usable = open_ring.where(F.size(F.array_distinct("pts")) >= 3)
    m = F.size("pts")
    edges = usable.select(
        "polygon_id", "state", "district", "part_idx", "ring_idx",
        F.posexplode("pts").alias("edge_idx", "p1"), "pts")
    return edges.select(
        "polygon_id", "state", "district",
        F.col("part_idx").cast("int").alias("part_idx"),
        F.col("ring_idx").cast("int").alias("ring_idx"),
        F.col("edge_idx").cast("int").alias("edge_idx"),
        F.col("p1.lon").alias("lon1"), F.col("p1.lat").alias("lat1"),
        F.get("pts", F.pmod(F.col("edge_idx") + 1, m)).getField("lon").alias("lon2"),
        F.get("pts", F.pmod(F.col("edge_idx") + 1, m)).getField("lat").alias("lat2"))


def polygon_names(boundaries: DataFrame) -> DataFrame:
    return boundaries.select("polygon_id", "state", "district")
