"""Planar geometry as column expressions, in degrees.

Geometries are ``struct<type, parts: array<array<array<struct<x, y>>>>>``:
parts, then rings (the first ring of a part is its outline, later ones holes),
then vertices. Rings may be stored open; every operator here closes them.
Edges are ``struct<x1, y1, x2, y2>``. Inside-tests use the even-odd rule over
all rings of all parts, so holes are excluded.

Everything is built from Spark's higher-order functions and stays in the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Degrees per metre used by the project's planar buffers (111,111 m per degree).
METRES_PER_DEGREE = 111_111.0
RING_TYPE = "array<struct<x:double,y:double>>"


def metres_to_degrees(m: float) -> float:
    return m / METRES_PER_DEGREE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vertex(x, y) -> Column:
    return F.struct(_col(x).cast("double").alias("x"), _col(y).cast("double").alias("y"))


def all_rings(geom) -> Column:
    """Every ring of every part, in stored order."""
    return F.flatten(_col(geom).getField("parts"))


def let(value, fn) -> Column:
    """``fn(v)`` with ``value`` evaluated once and bound to ``v``: keeps a
    sub-expression used several times from being copied into the plan."""
    return F.get(F.transform(F.array(value), fn), 0)


def close_ring(ring) -> Column:
    """The ring with its first vertex repeated at the end when it is open."""
    return let(
        _col(ring),
        lambda r: F.when(F.size(r) == 0, r)
        .when(F.element_at(r, 1) == F.element_at(r, -1), r)
        .otherwise(F.concat(r, F.array(F.element_at(r, 1)))),
    )


def ring_edges(ring) -> Column:
    """Edges between consecutive vertices of a (closed) ring."""

    def pairs(r):
        k = F.greatest(F.size(r) - 1, F.lit(0))
        return F.zip_with(
            F.slice(r, 1, k),
            F.slice(r, 2, k),
            lambda a, b: F.struct(
                a.getField("x").alias("x1"), a.getField("y").alias("y1"),
                b.getField("x").alias("x2"), b.getField("y").alias("y2"),
            ),
        )

    return let(_col(ring), pairs)


def polygon_edges(geom) -> Column:
    """All edges of all closed rings of a geometry."""
    return F.flatten(F.transform(all_rings(geom), lambda r: ring_edges(close_ring(r))))


def crosses_ray(e: Column, px: Column, py: Column) -> Column:
    """Whether edge ``e`` crosses the ray from (px, py) towards +x
    (half-open in y, so a closed ring is crossed an even number of times)."""
    straddles = (e.getField("y1") > py) != (e.getField("y2") > py)
    x_at = e.getField("x1") + (py - e.getField("y1")) * (e.getField("x2") - e.getField("x1")) / (
        e.getField("y2") - e.getField("y1")
    )
    return F.when(straddles, px < x_at).otherwise(F.lit(False))


def inside_edges(edges, px, py) -> Column:
    """Even-odd inside-test of (px, py) against an array of edges."""
    px, py = _col(px), _col(py)
    return F.aggregate(_col(edges), F.lit(False), lambda acc, e: acc != crosses_ray(e, px, py))


def segment_distance(px, py, x1, y1, x2, y2) -> Column:
    """Planar distance from a point to a segment."""
    t = segment_param(px, py, x1, y1, x2, y2)
    qx = x1 + t * (x2 - x1)
    qy = y1 + t * (y2 - y1)
    return F.hypot(px - qx, py - qy)


def segment_param(px, py, x1, y1, x2, y2) -> Column:
    """Position in [0, 1] along the segment of the point nearest (px, py)."""
    dx = x2 - x1
    dy = y2 - y1
    l2 = dx * dx + dy * dy
    t = ((px - x1) * dx + (py - y1) * dy) / l2
    return F.when(l2 > 0, F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))).otherwise(F.lit(0.0))


def edge_distance(e: Column, px: Column, py: Column) -> Column:
    return segment_distance(px, py, e.getField("x1"), e.getField("y1"), e.getField("x2"), e.getField("y2"))


def boundary_distance(edges, px, py) -> Column:
    """Smallest planar distance from (px, py) to any edge (null if none)."""
    px, py = _col(px), _col(py)
    return F.array_min(F.transform(_col(edges), lambda e: edge_distance(e, px, py)))


def ring_length(ring) -> Column:
    """Planar length of a closed ring."""
    return F.aggregate(
        ring_edges(ring),
        F.lit(0.0),
        lambda acc, e: acc + F.hypot(e.getField("x2") - e.getField("x1"), e.getField("y2") - e.getField("y1")),
    )


def ring_signed_area(ring) -> Column:
    """Shoelace signed area of a closed ring (positive when anticlockwise)."""
    return F.aggregate(
        ring_edges(ring),
        F.lit(0.0),
        lambda acc, e: acc + (e.getField("x1") * e.getField("y2") - e.getField("x2") * e.getField("y1")),
    ) / F.lit(2.0)


def disc(x, y, radius_deg: float, segments: int = 64) -> Column:
    """Polygon approximating a circle: ``segments`` equal arcs, vertex j at
    angle 2*pi*j/segments, last vertex equal to the first."""
    x, y = _col(x), _col(y)
    ring = F.transform(
        F.sequence(F.lit(0), F.lit(segments)),
        lambda j: F.when(j == segments, vertex(x + F.lit(radius_deg), y)).otherwise(
            vertex(
                x + F.lit(radius_deg) * F.cos(j * F.lit(2 * math.pi / segments)),
                y + F.lit(radius_deg) * F.sin(j * F.lit(2 * math.pi / segments)),
            )
        ),
    )
    return F.struct(F.lit("Polygon").alias("type"), F.array(F.array(ring)).alias("parts"))


def bbox(geom) -> Column:
    """struct<xmin, ymin, xmax, ymax> of all vertices."""
    pts = F.flatten(all_rings(geom))
    xs = F.transform(pts, lambda p: p.getField("x"))
    ys = F.transform(pts, lambda p: p.getField("y"))
    return F.struct(
        F.array_min(xs).alias("xmin"),
        F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"),
        F.array_max(ys).alias("ymax"),
    )


def first_vertex(geom) -> Column:
    return F.try_element_at(F.try_element_at(F.try_element_at(_col(geom).getField("parts"), F.lit(1)), F.lit(1)), F.lit(1))


def part_first_vertices(geom) -> Column:
    """The first vertex of every part's outline."""
    return F.filter(
        F.transform(_col(geom).getField("parts"), lambda part: F.try_element_at(F.try_element_at(part, F.lit(1)), F.lit(1))),
        lambda v: v.isNotNull(),
    )


def first_outline(geom) -> Column:
    """The outline (first ring) of the first part, closed."""
    return close_ring(F.coalesce(
        F.try_element_at(F.try_element_at(_col(geom).getField("parts"), F.lit(1)), F.lit(1)), F.array().cast(RING_TYPE)
    ))


def edge_length(e: Column) -> Column:
    return F.hypot(e.getField("x2") - e.getField("x1"), e.getField("y2") - e.getField("y1"))


def running_lengths(edges) -> Column:
    """Running planar length at the end of each edge of an edge array."""
    return F.aggregate(
        F.transform(_col(edges), edge_length),
        F.array().cast("array<double>"),
        lambda acc, l: F.concat(acc, F.array(F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0.0)) + l)),
    )


def area(geom) -> Column:
    """Planar area: per part the outline's area minus its holes' (absolute
    shoelace per ring), summed over parts."""

    def part_area(part):
        ring_areas = F.transform(part, lambda r: F.abs(ring_signed_area(close_ring(r))))
        outline = F.coalesce(F.try_element_at(ring_areas, F.lit(1)), F.lit(0.0))
        holes = F.aggregate(F.slice(ring_areas, F.lit(2), F.size(ring_areas)), F.lit(0.0), lambda acc, a: acc + a)
        return outline - holes

    return F.aggregate(F.transform(_col(geom).getField("parts"), part_area), F.lit(0.0), lambda acc, a: acc + a)


def perimeter(geom) -> Column:
    """Summed planar length of all (closed) rings of all parts."""
    return F.aggregate(F.transform(all_rings(geom), lambda r: ring_length(close_ring(r))), F.lit(0.0), lambda acc, a: acc + a)


def distinct_vertex_count(geom) -> Column:
    """Vertices at distinct positions, counted per ring and summed."""
    return F.aggregate(
        F.transform(all_rings(geom), lambda r: F.size(F.array_distinct(r))), F.lit(0), lambda acc, a: acc + a
    )


def ring_count(geom) -> Column:
    return F.size(all_rings(geom))


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def segments_intersect(a: Column, b: Column) -> Column:
    """Whether two closed segments (struct x1, y1, x2, y2) share a point."""
    ax1, ay1, ax2, ay2 = (a.getField(k) for k in ("x1", "y1", "x2", "y2"))
    bx1, by1, bx2, by2 = (b.getField(k) for k in ("x1", "y1", "x2", "y2"))
    o1 = _orient(ax1, ay1, ax2, ay2, bx1, by1)
    o2 = _orient(ax1, ay1, ax2, ay2, bx2, by2)
    o3 = _orient(bx1, by1, bx2, by2, ax1, ay1)
    o4 = _orient(bx1, by1, bx2, by2, ax2, ay2)
    boxes = (
        (F.greatest(F.least(ax1, ax2), F.least(bx1, bx2)) <= F.least(F.greatest(ax1, ax2), F.greatest(bx1, bx2)))
        & (F.greatest(F.least(ay1, ay2), F.least(by1, by2)) <= F.least(F.greatest(ay1, ay2), F.greatest(by1, by2)))
    )
    collinear = (o1 == 0) & (o2 == 0)
    return (o1 * o2 <= 0) & (o3 * o4 <= 0) & (~collinear | boxes)


def _nonzero_edges(ring) -> Column:
    return F.filter(ring_edges(close_ring(ring)), lambda e: (e.getField("x1") != e.getField("x2")) | (e.getField("y1") != e.getField("y2")))


def ring_self_crosses(ring) -> Column:
    """Whether two non-adjacent edges of a closed ring share a point
    (zero-length edges from repeated vertices are ignored)."""

    def crosses(edges):
        m = F.size(edges)
        idx = F.sequence(F.lit(0), F.greatest(m - 1, F.lit(0)))
        return F.when(m > 3, F.exists(
            idx,
            lambda i: F.exists(
                F.filter(idx, lambda j: (j > i + 1) & ~((i == 0) & (j == m - 1))),
                lambda j: segments_intersect(F.get(edges, i), F.get(edges, j)),
            ),
        )).otherwise(F.lit(False))

    return let(_nonzero_edges(ring), crosses)


def has_open_ring(geom) -> Column:
    return F.exists(all_rings(geom), lambda r: F.coalesce(F.try_element_at(r, F.lit(1)) != F.try_element_at(r, F.lit(-1)), F.lit(False)))


def has_few_vertices(geom, minimum: int = 4) -> Column:
    """Some ring has fewer than ``minimum`` vertices once closed."""
    return F.exists(all_rings(geom), lambda r: F.size(close_ring(r)) < minimum)


def self_crossing(geom) -> Column:
    return F.exists(all_rings(geom), ring_self_crosses)
