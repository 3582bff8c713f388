"""Spatial operators against brute force on random dyadic inputs."""

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from skymesh.operators import geo

dyadic = st.integers(0, 64).map(lambda k: k / 16)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(dyadic, dyadic), min_size=1, max_size=25),
       st.lists(st.tuples(dyadic, dyadic), min_size=1, max_size=12), st.integers(1, 4))
def test_nearest_equals_brute_force(spark, spots, queries, per_task):
    cands = spark.createDataFrame(
        [(f"{i:06d}", lat, lon) for i, (lat, lon) in enumerate(spots)] +
        [(f"{i + 500:06d}", lat, lon) for i, (lat, lon) in enumerate(spots[:3])],
        "pincode string, lat double, lon double")
    q = spark.createDataFrame([(i, lon, lat) for i, (lat, lon) in enumerate(queries)],
                              "pid int, px double, py double")
    got = {r.pid: (r.pincode, r.distance) for r in
           geo.nearest_neighbour(q, cands, "pincode", 0.6, 0.625, per_task=per_task).collect()}
    rows = [(r.pincode, r.lat, r.lon) for r in cands.collect()]
    for i, (lat, lon) in enumerate(queries):
        best = min(((math.sqrt((lat - a) ** 2 + (lon - b) ** 2), p) for p, a, b in rows))
        if best[0] <= 0.6:
            assert got[i] == (best[1], best[0])
        else:
            assert i not in got


def _brute_inside(px, py, rings):
    crossings, on_edge = 0, False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
            if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                on_edge = True
            if (y1 > py) != (y2 > py) and (cross > 0) == (y2 > y1):
                crossings += 1
    return crossings % 2 == 1 and not on_edge, on_edge


def test_containment_equals_brute_force(spark):
    rng = random.Random(7)
    for trial in range(3):
        polygons = []
        for pid in range(1, 4):
            cx, cy = rng.randint(8, 56) / 16, rng.randint(8, 56) / 16
            ring = []
            for k in range(rng.randint(3, 9)):
                ang = 2 * math.pi * k / 9
                r = rng.randint(4, 20) / 16
                ring.append((round((cx + r * math.cos(ang)) * 16) / 16,
                             round((cy + r * math.sin(ang)) * 16) / 16))
            polygons.append((pid, ring))
        edges = spark.createDataFrame(
            [(pid, x1, y1, x2, y2) for pid, ring in polygons
             for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1])],
            "polygon_id int, lon1 double, lat1 double, lon2 double, lat2 double")
        pts = [(i, rng.randint(0, 64) / 16, rng.randint(0, 64) / 16) for i in range(200)]
        points = spark.createDataFrame(pts, "pid int, px double, py double")
        got = {r.pid: (r.polygon_id, r.on_edge) for r in
               geo.containment(points, edges, box_tile=0.5, band=0.125,
                               small_edges=trial % 2 == 0).collect()}
        for pid, px, py in pts:
            inside = [p for p, ring in polygons if _brute_inside(px, py, [ring])[0]]
            on = any(_brute_inside(px, py, [ring])[1] for _, ring in polygons)
            want = (min(inside) if inside else None, on)
            assert got.get(pid, (None, False)) == want, (pid, px, py)


def _fact_rows(draw_rows, day0=1):
    import datetime as dt
    utc = dt.timezone.utc
    return [(cell, 10.0, 70.0, dt.datetime(2024, 6, day0 + hour // 24, hour % 24, 30, tzinfo=utc),
             value, 1.0, kind, "p", "i", dt.datetime(2024, 7, 1, tzinfo=utc))
            for cell, hour, kind, value in draw_rows]


key_rows = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 60),
                              st.sampled_from(["historical", "forecast"]),
                              st.one_of(st.none(), st.floats(-5, 5, width=32))),
                    max_size=12, unique_by=lambda r: r[:3])


@settings(max_examples=5, deadline=None)
@given(key_rows, key_rows)
def test_upsert_laws(spark, stored_rows, batch_rows):
    from pyspark.sql import types as T
    from skymesh.session import new_run_dir
    from skymesh.sinks.store import read_facts, upsert_facts, write_facts
    from skymesh.sources.catalog import Variable, fact_schema
    schema = fact_schema([Variable(0, "pm10", "real"), Variable(1, "dust", "real")])
    loose = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    path = new_run_dir(spark, "t-law")
    write_facts(spark.createDataFrame(_fact_rows(stored_rows), loose), path)
    batch = spark.createDataFrame(_fact_rows(batch_rows), loose).drop("dust")
    upsert_facts(spark, batch, path, schema)
    def rows():
        got = [tuple(r) for r in read_facts(spark, path, schema).select(*schema.names).collect()]
        return sorted(got, key=lambda r: [(v is None, 0 if v is None else v) for v in r])

    first = rows()
    upsert_facts(spark, batch, path, schema)
    again = rows()
    assert first == again
    import datetime as dt
    stored = {(c, h, k): (v, 1.0) for c, h, k, v in stored_rows}
    want = dict(stored)
    for c, h, k, v in batch_rows:
        want[(c, h, k)] = (v, stored[(c, h, k)][1] if (c, h, k) in stored else None)
    got = {}
    for r in first:
        hour = int((r[3] - dt.datetime(2024, 6, 1, 0, 30)).total_seconds() // 3600)
        got[(r[0], hour, r[6])] = (r[4], r[5])
    assert set(got) == set(want)
    for key, (pm10, dust) in want.items():
        g_pm10, g_dust = got[key]
        assert (g_pm10 is None) == (pm10 is None) and g_dust == dust
        assert pm10 is None or abs(g_pm10 - pm10) < 1e-6
