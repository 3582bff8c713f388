"""Join helpers that broadcast a side only when its size has a proven bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymesh.operators.grid import GridSpec

# Grid-derived tables (one row per cell, under ~100 bytes a row) are broadcast
# up to this many cells, about 50 MB; larger grids use a shuffled join, where
# adaptive execution splits skewed partitions such as a crowded city cell.
MAX_BROADCAST_CELLS = 500_000


def bounded_by_grid(dim: DataFrame, spec: GridSpec) -> DataFrame:
    """``dim`` with a broadcast hint when the grid bounds it to a small size."""
    return F.broadcast(dim) if spec.n_cells <= MAX_BROADCAST_CELLS else dim


def semi_join_cells(df: DataFrame, cells: DataFrame, spec: GridSpec) -> DataFrame:
    """Rows of ``df`` whose cell_id is one of ``cells``."""
    return df.join(bounded_by_grid(cells.select("cell_id"), spec), "cell_id", "left_semi")
