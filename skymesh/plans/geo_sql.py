"""Reference SQL (DuckDB dialect) for the grid and location jobs.

Each statement reads the landed tables as views named after them and states
the result by brute force: every point is tested against every edge, with no
tiles or bands, so it checks the tiled Spark joins independently.
"""


def grid_cte(res: float = 0.5, name: str = "grid") -> str:
    """The default box (latitude 6.5 to 37.5, longitude 68.0 to 97.5) at ``res`` degrees."""
    import math
    n_lat = math.ceil((37.5 + 1e-9 - 6.5) / res)
    n_lon = math.ceil((97.5 + 1e-9 - 68.0) / res)
    return f"""{name} AS (
  SELECT CAST(i AS INTEGER) AS cell_id,
         CAST(round(6.5 + (i // {n_lon}) * {res}, 4) AS DOUBLE) AS lat,
         CAST(round(68.0 + (i % {n_lon}) * {res}, 4) AS DOUBLE) AS lon
  FROM range({n_lat * n_lon}) t(i))"""


EDGES_CTE = """parts AS (
  SELECT polygon_id, state, district, generate_subscripts(parts, 1) - 1 AS part_idx,
         unnest(parts) AS part
  FROM boundaries),
rings AS (
  SELECT polygon_id, state, district, part_idx, generate_subscripts(part, 1) - 1 AS ring_idx,
         unnest(part) AS ring
  FROM parts),
open_rings AS (
  SELECT *, CASE WHEN len(ring) > 1 AND ring[len(ring)] = ring[1]
                 THEN ring[1:len(ring) - 1] ELSE ring END AS pts
  FROM rings),
edge_rows AS (
  SELECT polygon_id, state, district, part_idx, ring_idx,
         generate_subscripts(pts, 1) - 1 AS edge_idx, pts
  FROM open_rings WHERE len(list_distinct(pts)) >= 3),
edges AS (
  SELECT CAST(polygon_id AS INTEGER) AS polygon_id, state, district,
         CAST(part_idx AS INTEGER) AS part_idx, CAST(ring_idx AS INTEGER) AS ring_idx,
         CAST(edge_idx AS INTEGER) AS edge_idx,
         pts[edge_idx + 1].lon AS lon1, pts[edge_idx + 1].lat AS lat1,
         pts[(edge_idx + 1) % len(pts) + 1].lon AS lon2,
         pts[(edge_idx + 1) % len(pts) + 1].lat AS lat2
  FROM edge_rows)"""

OUTLINE_CTE = """normalized AS (
  SELECT CASE WHEN lon1 < lon2 OR (lon1 = lon2 AND lat1 <= lat2) THEN lon1 ELSE lon2 END AS a_lon,
         CASE WHEN lon1 < lon2 OR (lon1 = lon2 AND lat1 <= lat2) THEN lat1 ELSE lat2 END AS a_lat,
         CASE WHEN lon1 < lon2 OR (lon1 = lon2 AND lat1 <= lat2) THEN lon2 ELSE lon1 END AS b_lon,
         CASE WHEN lon1 < lon2 OR (lon1 = lon2 AND lat1 <= lat2) THEN lat2 ELSE lat1 END AS b_lat
  FROM edges),
outline AS (
  SELECT a_lon AS lon1, a_lat AS lat1, b_lon AS lon2, b_lat AS lat2
  FROM normalized GROUP BY ALL HAVING count(*) = 1)"""


def _cross(px: str, py: str, e: str = "e") -> str:
    return (f"(({e}.lon2 - {e}.lon1) * ({py} - {e}.lat1) - ({e}.lat2 - {e}.lat1) * ({px} - {e}.lon1))")


def _on_segment(px: str, py: str, e: str = "e") -> str:
    return (f"({_cross(px, py, e)} = 0 AND {px} BETWEEN least({e}.lon1, {e}.lon2) "
            f"AND greatest({e}.lon1, {e}.lon2) AND {py} BETWEEN least({e}.lat1, {e}.lat2) "
            f"AND greatest({e}.lat1, {e}.lat2))")


def containment_cte(points: str, pid: str, px: str, py: str, name: str = "inside") -> str:
    """Per point: lowest polygon strictly containing it, and whether it lies on any edge."""
    crosses = (f"(((e.lat1 > p.{py}) <> (e.lat2 > p.{py})) AND "
               f"(({_cross('p.' + px, 'p.' + py)} > 0) = (e.lat2 > e.lat1)))")
    return f"""{name}_pairs AS (
  SELECT p.{pid} AS pid, e.polygon_id,
         sum(CASE WHEN {crosses} THEN 1 ELSE 0 END) AS crossings,
         bool_or({_on_segment('p.' + px, 'p.' + py)}) AS on_edge
  FROM {points} p, edges e GROUP BY ALL),
{name} AS (
  SELECT pid, min(CASE WHEN crossings % 2 = 1 AND NOT on_edge THEN polygon_id END) AS polygon_id,
         bool_or(on_edge) AS on_edge
  FROM {name}_pairs GROUP BY pid)"""


def mask_cte(grid: str = "grid", name: str = "mask") -> str:
    return f"""{containment_cte(grid, 'cell_id', 'lon', 'lat', name + '_in')},
{name}_outline_hits AS (
  SELECT DISTINCT g.cell_id FROM {grid} g, outline e WHERE {_on_segment('g.lon', 'g.lat')}),
{name} AS (
  SELECT g.cell_id, g.lat, g.lon FROM {grid} g JOIN {name}_in i ON i.pid = g.cell_id
  WHERE i.polygon_id IS NOT NULL
     OR (i.on_edge AND g.cell_id NOT IN (SELECT cell_id FROM {name}_outline_hits)))"""


LABELS_CTE = f"""{containment_cte('grid', 'cell_id', 'lon', 'lat', 'grid_in')},
labels AS (
  SELECT g.cell_id, g.lat, g.lon, i.polygon_id, b.state, b.district
  FROM grid g LEFT JOIN grid_in i ON i.pid = g.cell_id
  LEFT JOIN boundaries b ON b.polygon_id = i.polygon_id)"""

POSTAL_NEAREST_CTE = """candidates AS (
  SELECT pincode, lat, lon FROM postal_points WHERE lat IS NOT NULL AND lon IS NOT NULL),
ranked AS (
  SELECT l.cell_id, c.pincode,
         sqrt((l.lat - c.lat) * (l.lat - c.lat) + (l.lon - c.lon) * (l.lon - c.lon)) AS distance
  FROM labels l, candidates c WHERE l.state IS NOT NULL),
nearest AS (
  SELECT cell_id, pincode, distance FROM (
    SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY distance, pincode) AS rn
    FROM ranked WHERE distance <= 0.6) WHERE rn = 1)"""

BOUNDARY_SCAN_SQL = f"""WITH {EDGES_CTE}
SELECT * FROM edges"""

BOUNDARY_DISSOLVE_SQL = f"""WITH {EDGES_CTE}, {OUTLINE_CTE}
SELECT * FROM outline"""

POINT_IN_POLYGON_SQL = f"""WITH {EDGES_CTE}, {grid_cte()}, {LABELS_CTE}
SELECT * FROM labels"""

REGION_MASK_SQL = f"""WITH {EDGES_CTE}, {OUTLINE_CTE}, {grid_cte()}, {mask_cte()}
SELECT * FROM mask"""

REGION_MASK_BUFFERED_SQL = f"""WITH {EDGES_CTE}, {OUTLINE_CTE}, {grid_cte()}, {mask_cte()},
near AS (
  SELECT DISTINCT g.cell_id FROM grid g, outline e,
    LATERAL (SELECT e.lon2 - e.lon1 AS dx, e.lat2 - e.lat1 AS dy) d,
    LATERAL (SELECT CASE WHEN d.dx * d.dx + d.dy * d.dy = 0 THEN 0.0 ELSE
               least(1.0, greatest(0.0, ((g.lon - e.lon1) * d.dx + (g.lat - e.lat1) * d.dy)
                                        / (d.dx * d.dx + d.dy * d.dy))) END AS t) tt
  WHERE sqrt(pow(g.lon - (e.lon1 + tt.t * d.dx), 2) + pow(g.lat - (e.lat1 + tt.t * d.dy), 2)) < 0.5)
SELECT * FROM grid WHERE cell_id IN (SELECT cell_id FROM mask) OR cell_id IN (SELECT cell_id FROM near)"""

NEAREST_POSTAL_SQL = f"""WITH {EDGES_CTE}, {grid_cte()}, {LABELS_CTE}, {POSTAL_NEAREST_CTE}
SELECT g.cell_id, n.pincode, n.distance FROM grid g LEFT JOIN nearest n USING (cell_id)"""

MASTER_CTE = f"""{EDGES_CTE}, {OUTLINE_CTE}, {grid_cte()}, {mask_cte()}, {LABELS_CTE},
{POSTAL_NEAREST_CTE},
master AS (
  SELECT m.cell_id, CAST(m.lat AS FLOAT) AS latitude, CAST(m.lon AS FLOAT) AS longitude,
         CAST(0.5 AS FLOAT) AS resolution_deg, l.state IS NOT NULL AS in_india,
         l.state, l.district, n.pincode
  FROM mask m JOIN labels l USING (cell_id) LEFT JOIN nearest n USING (cell_id))"""

MASTER_PROJECT_SQL = f"""WITH {MASTER_CTE}
SELECT * FROM master"""

GRID_KEEP_IDS_SQL = f"""WITH {grid_cte()}
SELECT * FROM grid WHERE cell_id IN (SELECT cell_id FROM weather_responses)"""

GRID_SUMMARY_SQL = f"""WITH {EDGES_CTE}, {OUTLINE_CTE}, {grid_cte()}, {mask_cte()}
SELECT count(*) AS n_cells, min(lat) AS lat_min, max(lat) AS lat_max,
       min(lon) AS lon_min, max(lon) AS lon_max FROM mask"""

MASK_COVERAGE_SQL = f"""WITH {EDGES_CTE}, {OUTLINE_CTE},
{grid_cte(1.0, 'g1')}, {mask_cte('g1', 'm1')},
{grid_cte(0.5, 'g2')}, {mask_cte('g2', 'm2')},
{grid_cte(0.25, 'g3')}, {mask_cte('g3', 'm3')}
SELECT 1.0::DOUBLE AS res, (SELECT count(*) FROM g1) AS box_cells, (SELECT count(*) FROM m1) AS kept_cells,
       1 - (SELECT count(*) FROM m1) / (SELECT count(*) FROM g1) AS saved_share
UNION ALL
SELECT 0.5, (SELECT count(*) FROM g2), (SELECT count(*) FROM m2),
       1 - (SELECT count(*) FROM m2) / (SELECT count(*) FROM g2)
UNION ALL
SELECT 0.25, (SELECT count(*) FROM g3), (SELECT count(*) FROM m3),
       1 - (SELECT count(*) FROM m3) / (SELECT count(*) FROM g3)"""

CELL_BATCHES_SQL = f"""WITH {EDGES_CTE}, {OUTLINE_CTE}, {grid_cte()}, {mask_cte()}
SELECT cell_id, CAST((r - 1) // 50 AS INTEGER) AS batch_id, r AS position
FROM (SELECT cell_id, row_number() OVER (ORDER BY cell_id) AS r FROM mask)"""

DISTINCT_COORDINATES_SQL = """SELECT DISTINCT src_lat, src_lon FROM aq_extracts
WHERE src_lat IS NOT NULL AND src_lon IS NOT NULL"""

GEO_ENRICH_CTE = f"""{EDGES_CTE},
coords AS (
  SELECT src_lat, src_lon, CAST(src_lat AS DOUBLE) AS py, CAST(src_lon AS DOUBLE) AS px,
         row_number() OVER () AS pid
  FROM (SELECT DISTINCT src_lat, src_lon FROM aq_extracts
        WHERE src_lat IS NOT NULL AND src_lon IS NOT NULL)),
{containment_cte('coords', 'pid', 'px', 'py', 'coord_in')},
coord_labels AS (
  SELECT c.pid, c.src_lat, c.src_lon, c.px, c.py, b.state, b.district
  FROM coords c LEFT JOIN coord_in i ON i.pid = c.pid
  LEFT JOIN boundaries b ON b.polygon_id = i.polygon_id),
coord_near AS (
  SELECT pid, pincode FROM (
    SELECT l.pid, p.pincode, row_number() OVER (
             PARTITION BY l.pid
             ORDER BY sqrt((l.py - p.lat) * (l.py - p.lat) + (l.px - p.lon) * (l.px - p.lon)),
                      p.pincode) AS rn
    FROM coord_labels l, postal_points p
    WHERE l.state IS NOT NULL AND p.lat IS NOT NULL AND p.lon IS NOT NULL
      AND sqrt((l.py - p.lat) * (l.py - p.lat) + (l.px - p.lon) * (l.px - p.lon)) <= 0.6)
  WHERE rn = 1),
enriched AS (
  SELECT l.src_lat, l.src_lon, l.state, l.district, n.pincode
  FROM coord_labels l LEFT JOIN coord_near n USING (pid))"""

GEO_ENRICH_SQL = f"""WITH {GEO_ENRICH_CTE}
SELECT * FROM enriched"""

LINEAGE_LAST_SQL = f"""WITH {GEO_ENRICH_CTE}
SELECT a.cell_id, a.src_lat, a.src_lon, a.time AS valid_time,
       a.pm10, a.pm2_5, a.carbon_monoxide, a.nitrogen_dioxide, a.sulphur_dioxide, a.ozone,
       a.aerosol_optical_depth, a.dust, a.uv_index, a.us_aqi, a.us_aqi_pm2_5, a.us_aqi_pm10,
       a.us_aqi_nitrogen_dioxide, a.us_aqi_ozone, a.us_aqi_sulphur_dioxide,
       a.us_aqi_carbon_monoxide, a.european_aqi, e.state, e.district, e.pincode,
       a.data_type, a.pipeline_run_id, a.insertion_id, a.inserted_at
FROM aq_extracts a LEFT JOIN enriched e ON a.src_lat = e.src_lat AND a.src_lon = e.src_lon"""
