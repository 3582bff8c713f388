"""Gridded hourly weather and air-quality processing on Spark.

The package lays a latitude/longitude grid over a region, masks and labels it
with distributed point-in-polygon and nearest-neighbour joins, flattens landed
hourly series into typed fact tables with lineage, checks them against data
quality rules and keeps them current with idempotent upserts, resumable
backfills and a streaming load.
"""

__version__ = "0.1.0"
