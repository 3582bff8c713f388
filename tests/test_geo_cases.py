"""Containment, mask, buffer and nearest-point rules on hand-made polygons."""

import tempfile

from pyspark.sql import functions as F

from geo_fixtures import postal_row, ring, write_folder
from skymesh.operators.grid import GridSpec
from skymesh.plans.geo_jobs import Geography, GridGeography

# A 0..4 x 0..4 degree box at 0.5 degrees: points are multiples of 0.5.
BOX = GridSpec(lat_min=0.0, lat_max=4.0, lon_min=0.0, lon_max=4.0, res=0.5)


def cell_of(lon, lat):
    return int(round(lat / 0.5)) * BOX.n_lon + int(round(lon / 0.5))


def grid_geo(spark, polygons, postal=()):
    folder = write_folder(spark, tempfile.mkdtemp(prefix="geo-"), polygons, postal)
    return GridGeography(Geography(spark, folder), BOX)


def kept(g):
    return {r.cell_id for r in g.mask.collect()}


def labels(g):
    return {r.cell_id: (r.polygon_id, r.state, r.district) for r in g.labels.collect()}


def test_shared_edge_is_kept_with_null_labels(spark):
    west = [ring((0.5, 0.5), (2, 0.5), (2, 2.5), (0.5, 2.5))]
    east = [ring((2, 0.5), (3.5, 0.5), (3.5, 2.5), (2, 2.5))]
    g = grid_geo(spark, [(1, "A", "west", [west]), (2, "A", "east", [east])])
    on_border = cell_of(2.0, 1.5)
    assert on_border in kept(g)
    assert labels(g)[on_border] == (None, None, None)
    assert cell_of(0.5, 1.5) not in kept(g)  # on the outer edge
    assert cell_of(1.0, 1.0) in kept(g) and labels(g)[cell_of(1.0, 1.0)][0] == 1
    dim = {r.cell_id: r for r in g.dimension.collect()}
    assert dim[on_border].in_india is False and dim[cell_of(1.0, 1.0)].in_india is True


def test_hole_island_and_unclosed_ring(spark):
    outline = ring((0.25, 0.25), (3.25, 0.25), (3.25, 3.25), (0.25, 3.25))
    hole = ring((1.25, 1.25), (2.25, 1.25), (2.25, 2.25), (1.25, 2.25))
    island = ring((3.75, 3.75), (3.9375, 3.75), (3.9375, 3.9375), close=False)
    island_sq = ring((3.75, 0.25), (3.9375, 0.25), (3.9375, 0.75), (3.75, 0.75), close=False)
    g = grid_geo(spark, [(7, "S", "D", [[outline, hole], [island_sq], [island]])])
    m = kept(g)
    assert cell_of(1.5, 1.5) not in m  # in the hole
    assert cell_of(1.0, 1.0) in m
    assert cell_of(0.5, 0.5) in m
    # The unclosed island square still encloses nothing on the lattice but yields edges.
    edges = g.geo_.edges.where(F.col("part_idx") == 1).count()
    assert edges == 4


def test_hole_filled_by_other_district_is_kept(spark):
    outline = ring((0.25, 0.25), (3.25, 0.25), (3.25, 3.25), (0.25, 3.25))
    hole = ring((1.25, 1.25), (2.25, 1.25), (2.25, 2.25), (1.25, 2.25))
    filler = ring((1.25, 1.25), (2.25, 1.25), (2.25, 2.25), (1.25, 2.25))
    g = grid_geo(spark, [(1, "S", "outer", [[outline, hole]]), (2, "S", "inner", [[filler]])])
    assert cell_of(1.5, 1.5) in kept(g)
    assert labels(g)[cell_of(1.5, 1.5)][0] == 2


def test_overlap_takes_lowest_polygon_id(spark):
    a = [ring((0.25, 0.25), (2.25, 0.25), (2.25, 2.25), (0.25, 2.25))]
    b = [ring((0.75, 0.75), (3.25, 0.75), (3.25, 3.25), (0.75, 3.25))]
    g = grid_geo(spark, [(9, "B", "b", [b]), (4, "A", "a", [a])])
    assert labels(g)[cell_of(1.5, 1.5)] == (4, "A", "a")
    assert labels(g)[cell_of(3.0, 3.0)] == (9, "B", "b")


def test_buffer_keeps_points_near_the_outline(spark):
    square = [ring((1, 1), (3, 1), (3, 3), (1, 3))]
    g = grid_geo(spark, [(1, "S", "D", [square])])
    # Point 0.25 outside a straight edge is not on the lattice, so use 0.5 away with buffer 0.75.
    buffered = {r.cell_id for r in g.buffered_mask(0.75).collect()}
    assert cell_of(0.5, 2.0) in buffered and cell_of(0.5, 2.0) not in kept(g)
    assert cell_of(0.0, 2.0) not in buffered
    assert {r.cell_id for r in g.buffered_mask(0).collect()} == kept(g)


def test_nearest_postal_cap_ties_and_missing_state(spark):
    square = [ring((0.25, 0.25), (3.75, 0.25), (3.75, 1.75), (0.25, 1.75))]
    postal = [postal_row("000200", 1.0, 1.5),    # 0.5 from (1.0, 1.0)
              postal_row("000100", 1.5, 3.0),    # 0.5 from (3.0, 1.0): equal distance ...
              postal_row("000099", 0.5, 3.0),    # ... to this one; the lower pincode wins
              postal_row("012345", 3.125, 2.0),  # 0.625 from (2.0, 2.5) only
              postal_row("000300", None, 2.0)]
    g = grid_geo(spark, [(1, "S", "D", [square])], postal)
    pins = {r.cell_id: (r.pincode, r.distance) for r in g.pincodes.collect()}
    assert pins[cell_of(1.0, 1.0)] == ("000200", 0.5)
    assert pins[cell_of(3.0, 1.0)] == ("000099", 0.5)
    assert pins[cell_of(2.0, 2.5)] == (None, None)  # no state there
    assert pins[cell_of(2.0, 1.5)] == (None, None)  # nearest is 0.707 away


def test_point_quarter_degree_outside_is_kept_by_half_degree_buffer(spark):
    square = [ring((0.75, 1), (3, 1), (3, 3), (0.75, 3))]
    g = grid_geo(spark, [(1, "S", "D", [square])])
    point = cell_of(0.5, 2.0)
    assert point not in kept(g)
    assert point in {r.cell_id for r in g.buffered_mask(0.5).collect()}
    assert labels(g)[point] == (None, None, None)
