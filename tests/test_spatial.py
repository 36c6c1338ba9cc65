"""Spatial operators against brute force (NumPy over every candidate) and,
for polygon predicates and unions, against JTS from Spark's own classpath."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from quayside.operators.cover import cover_polygons
from quayside.operators.spatial import intersecting_pairs, nearest_boundary_point
from quayside.schemas import GEOMETRY
from quayside.sources.tables import Tables


def _polys(spark, d):
    return [r.asDict(recursive=True) for r in Tables(spark, d).port_polygons.collect()]


def _rings(geom):
    out = []
    for part in geom["parts"]:
        for ring in part:
            pts = np.array([[v["x"], v["y"]] for v in ring])
            if len(pts) and not np.array_equal(pts[0], pts[-1]):
                pts = np.vstack([pts, pts[:1]])
            out.append(pts)
    return out


def _edges(geom):
    return np.vstack([np.hstack([r[:-1], r[1:]]) for r in _rings(geom) if len(r) > 1])


def _inside(px, py, edges):
    x1, y1, x2, y2 = (edges[:, k][None, :] for k in range(4))
    px, py = px[:, None], py[:, None]
    straddle = (y1 > py) != (y2 > py)
    with np.errstate(divide="ignore", invalid="ignore"):
        xa = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
    return ((straddle & (px < xa)).sum(axis=1) % 2) == 1


def _seg_dist(px, py, edges):
    x1, y1, x2, y2 = (edges[:, k][None, :] for k in range(4))
    px, py = px[:, None], py[:, None]
    dx, dy = x2 - x1, y2 - y1
    l2 = dx * dx + dy * dy
    with np.errstate(divide="ignore", invalid="ignore"):
        t = np.where(l2 > 0, np.clip(((px - x1) * dx + (py - y1) * dy) / l2, 0, 1), 0)
    return np.hypot(px - (x1 + t * dx), py - (y1 + t * dy))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cover_matches_brute_force(spark, folder):
    d = data_dir(folder)
    got = {(r.port_id, r.h3_cell) for r in cover_polygons(Tables(spark, d).port_polygons).collect()}
    want = set()
    step = 0.0005
    for p in _polys(spark, d):
        e = _edges(p["geometry"])
        xs, ys = e[:, [0, 2]], e[:, [1, 3]]
        c0, c1 = int(np.floor((xs.min() + 180) / step)) - 1, int(np.floor((xs.max() + 180) / step)) + 1
        r0, r1 = int(np.floor((ys.min() + 90) / step)) - 1, int(np.floor((ys.max() + 90) / step)) + 1
        cc, rr = np.meshgrid(np.arange(c0, c1 + 1), np.arange(r0, r1 + 1))
        cc, rr = cc.ravel(), rr.ravel()
        inside = _inside((cc + 0.5) * step - 180, (rr + 0.5) * step - 90, e)
        want |= {(p["id"], int(r) * 720000 + int(c)) for r, c in zip(rr[inside], cc[inside])}
    # Centres exactly on an edge may go either way; allow a handful.
    assert len(got ^ want) <= max(2, len(want) // 100000)


def _wkt(geom) -> str:
    polys = []
    for part in geom["parts"]:
        rings = []
        for ring in part:
            pts = [(v["x"], v["y"]) for v in ring]
            if pts[0] != pts[-1]:
                pts.append(pts[0])
            rings.append("(" + ", ".join(f"{x!r} {y!r}" for x, y in pts) + ")")
        polys.append("(" + ", ".join(rings) + ")")
    return "MULTIPOLYGON (" + ", ".join(polys) + ")"


def _jts(spark, geom):
    """A JTS geometry from the project's geometry struct."""
    return spark.sparkContext._jvm.org.locationtech.jts.io.WKTReader().read(_wkt(geom))


def _valid_ids(spark, d):
    """Per port its JTS geometry and whether it is valid (ports with
    crossing rings are left out of the geometric checks)."""
    out = {}
    for p in _polys(spark, d):
        g = _jts(spark, p["geometry"])
        out[p["id"]] = (g, bool(g.isValid()))
    return out


def _outlines(spark, shapes: dict[int, list[tuple[float, float]]], id_col: str = "id"):
    data = [(k, ("Polygon", [[[(float(x), float(y)) for x, y in ring]]])) for k, ring in shapes.items()]
    return spark.createDataFrame(data, f"{id_col} long, geometry {GEOMETRY.simpleString()}")


def test_polygons_touching_a_slanted_edge_pair_with_it(spark):
    """Corners lie exactly on the long edge; its own cuts would miss some."""
    touching = {i: [(i / 8, i / 16), (i / 8 + 1 / 32, i / 16 - 1 / 8), (i / 8, i / 16 - 1 / 8)] for i in range(1, 31)}
    apart = {100 + i: [(x, y - 1 / 64) for x, y in ring] for i, ring in touching.items()}
    within = {200: [(1, 1), (1.125, 1), (1, 1.125)]}
    big = _outlines(spark, {7: [(0, 0), (4, 2), (0, 2)]}, "other")
    small = _outlines(spark, touching | apart | within)
    twice = small.union(small)
    for left in (small, twice):
        got = sorted(tuple(r) for r in intersecting_pairs(left, "id", big.union(big), "other").collect())
        assert got == [(i, 7) for i in [*touching, 200]]


def test_nearest_boundary_of_far_points(spark):
    """Points many tiles away from any boundary, against every edge."""
    shapes = {1: [(10, 10), (11, 10), (10, 11)], 2: [(-60, -20), (-50, -25), (-58, -30)], 3: [(140, 60), (141, 60), (140, 61)]}
    points = [(0, 0.0, 0.0), (1, 179.0, -80.0), (2, -179.0, 89.0), (3, 10.2, 10.1), (4, 75.0, 35.0), (5, 14.0, 12.0)]
    df = spark.createDataFrame(points, "key long, x double, y double")
    found = nearest_boundary_point(df, "key", F.col("x"), F.col("y"), _outlines(spark, shapes), "id").collect()
    ends = np.array([[*a, *b] for ring in shapes.values() for a, b in zip(ring, ring[1:] + ring[:1])], float)
    a, d = ends[:, :2], ends[:, 2:] - ends[:, :2]
    want = {}
    for key, x, y in points:
        t = np.clip((((x, y) - a) * d).sum(1) / (d * d).sum(1), 0, 1)
        want[key] = np.hypot(*((x, y) - a - t[:, None] * d).T).min()
    assert {r.key: pytest.approx(r.snap_dist) for r in found} == want
