"""Planar polygon union per group, for merging overlapping ports.

Spark has no polygon union, so each group of overlapping polygons (a few
ports; groups come from the overlap graph and run in parallel) is unioned
in a grouped-map pandas function:

1. all ring edges of the group are split where they meet another edge
   (crossings, touching endpoints and collinear overlaps);
2. a piece lies on the union's boundary when exactly one of two points just
   left and right of its midpoint is inside some member (even-odd rule, so
   holes count as outside); it is oriented with the union on its left and
   coincident copies are kept once;
3. pieces are chained into rings; anticlockwise rings are outlines, the
   clockwise ones holes, each hole going to the smallest outline holding it.

The result is a Polygon or MultiPolygon in the project's geometry struct.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.schemas import GEOMETRY

_KEY_DIGITS = 9
# An edge's end this near to another edge, in degrees, lies on it.
_NEAR = 1e-9
_SIDE_EPS = 1e-9
# Edges or points compared with all edges of a group at a time.
_BLOCK = 256


def _rings_of(geometry) -> list[np.ndarray]:
    """Closed rings of a geometry value (dict or Row) as (n, 2) arrays."""
    rings = []
    parts = geometry["parts"] if geometry is not None else None
    for part in parts if parts is not None else []:
        for ring in part if part is not None else []:
            if ring is None or len(ring) == 0:
                continue
            pts = np.array([[v["x"], v["y"]] for v in ring], dtype=float)
            if not np.array_equal(pts[0], pts[-1]):
                pts = np.vstack([pts, pts[:1]])
            if len(pts) >= 4:
                rings.append(pts)
    return rings


def _edges(rings: list[np.ndarray]) -> np.ndarray:
    if not rings:
        return np.zeros((0, 4))
    return np.vstack([np.hstack([r[:-1], r[1:]]) for r in rings])


def _inside(points: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Even-odd test of each point against one polygon's edges."""
    x1, y1, x2, y2 = edges.T
    out = np.zeros(len(points), dtype=bool)
    for lo in range(0, len(points), _BLOCK):
        px, py = points[lo : lo + _BLOCK, 0:1], points[lo : lo + _BLOCK, 1:2]
        k, e = np.nonzero((y1 > py) != (y2 > py))
        right = px[k, 0] < x1[e] + (py[k, 0] - y1[e]) * (x2[e] - x1[e]) / (y2[e] - y1[e])
        out[lo : lo + _BLOCK] = np.bincount(k[right], minlength=len(px)) % 2 == 1
    return out


def _neighbours(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of different edges whose boxes meet."""
    low = np.minimum(edges[:, 0:2], edges[:, 2:4]) - 10 * _NEAR
    high = np.maximum(edges[:, 0:2], edges[:, 2:4]) + 10 * _NEAR
    found = []
    for lo in range(0, len(edges), _BLOCK):
        block = slice(lo, lo + _BLOCK)
        meet = (low[block, None, 0] <= high[None, :, 0]) & (low[None, :, 0] <= high[block, None, 0])
        meet &= (low[block, None, 1] <= high[None, :, 1]) & (low[None, :, 1] <= high[block, None, 1])
        i, j = np.nonzero(meet)
        found.append(np.stack((i + lo, j))[:, i + lo != j])
    i, j = np.concatenate(found, axis=1)
    return i, j


def _split_params(edges: np.ndarray) -> list[list[float]]:
    """Per edge, the parameters in (0, 1) where other edges meet it."""
    cuts: list[list[float]] = [[] for _ in edges]
    p, d = edges[:, 0:2], edges[:, 2:4] - edges[:, 0:2]
    cross = lambda v, w: v[:, 0] * w[:, 1] - v[:, 1] * w[:, 0]
    length = np.sqrt(np.maximum((d * d).sum(axis=1), 1e-300))
    i, j = _neighbours(edges)
    denom = cross(d[i], d[j])
    slanted = np.abs(denom) > 1e-14 * length[i] * length[j]

    a, b = i[slanted], j[slanted]
    t = cross(p[b] - p[a], d[b]) / denom[slanted]
    u = cross(p[b] - p[a], d[a]) / denom[slanted]
    near_a, near_b = _NEAR / length[a], _NEAR / length[b]
    meet = (t >= -near_a) & (t <= 1 + near_a) & (u >= -near_b) & (u <= 1 + near_b)
    for k, at in zip(a[meet], t[meet]):
        cuts[k].append(float(at))

    # Collinear overlaps: endpoints of one edge lying on the other.
    a, b = i[~slanted], j[~slanted]
    for end in (edges[b, 0:2], edges[b, 2:4]):
        w = end - p[a]
        on = np.abs(cross(w, d[a])) / length[a] <= 1e-12 * np.maximum(1.0, np.abs(p[a]).max(axis=1, initial=0))
        on &= length[a] > 1e-150
        for k, at in zip(a[on], (w[on] * d[a[on]]).sum(axis=1) / length[a[on]] ** 2):
            cuts[k].append(float(at))
    return cuts


def _key(x: float, y: float) -> tuple[float, float]:
    return (round(x, _KEY_DIGITS), round(y, _KEY_DIGITS))


def union_polygons(geometries: list) -> dict | None:
    """Union of a list of geometry values as a geometry dict (None if the
    union is empty)."""
    members = [_rings_of(g) for g in geometries]
    member_edges = [_edges(r) for r in members]
    edges = np.vstack([e for e in member_edges if len(e)]) if any(len(e) for e in member_edges) else np.zeros((0, 4))
    if len(edges) == 0:
        return None
    cuts = _split_params(edges)
    pieces = []
    for k, e in enumerate(edges):
        ts = sorted({0.0, 1.0, *[min(max(c, 0.0), 1.0) for c in cuts[k]]})
        a = e[0:2]
        d = e[2:4] - e[0:2]
        pts = [a + tt * d for tt in ts]
        pts[-1] = e[2:4]
        for s, t in zip(pts[:-1], pts[1:]):
            if _key(*s) != _key(*t):
                pieces.append((s[0], s[1], t[0], t[1]))
    pieces = np.array(pieces, dtype=float)
    mid = (pieces[:, 0:2] + pieces[:, 2:4]) / 2
    d = pieces[:, 2:4] - pieces[:, 0:2]
    norm = np.hypot(d[:, 0], d[:, 1])[:, None]
    left_n = np.hstack([-d[:, 1:2], d[:, 0:1]]) / norm
    eps = _SIDE_EPS * max(1.0, float(np.abs(edges).max()))
    left_pts, right_pts = mid + eps * left_n, mid - eps * left_n
    in_left = np.zeros(len(pieces), dtype=bool)
    in_right = np.zeros(len(pieces), dtype=bool)
    for me in member_edges:
        in_left |= _inside(left_pts, me)
        in_right |= _inside(right_pts, me)
    keep = in_left != in_right
    flip = keep & in_right
    pieces = pieces[keep]
    flip = flip[keep]
    pieces[flip] = pieces[flip][:, [2, 3, 0, 1]]

    # Chain pieces into rings (union interior on the left of each piece).
    outgoing: dict[tuple, list[int]] = {}
    seen = set()
    uniq = []
    for row in pieces:
        k = (_key(row[0], row[1]), _key(row[2], row[3]))
        if k not in seen:
            seen.add(k)
            uniq.append(row)
    pieces = np.array(uniq)
    for idx, row in enumerate(pieces):
        outgoing.setdefault(_key(row[0], row[1]), []).append(idx)
    used = np.zeros(len(pieces), dtype=bool)
    rings = []
    for start in range(len(pieces)):
        if used[start]:
            continue
        ring = [pieces[start][0:2]]
        cur = start
        first_key = _key(pieces[start][0], pieces[start][1])
        while True:
            used[cur] = True
            end = pieces[cur][2:4]
            ring.append(end)
            end_key = _key(end[0], end[1])
            if end_key == first_key:
                break
            cands = [c for c in outgoing.get(end_key, []) if not used[c]]
            if not cands:
                raise ValueError(f"the outline of a union does not close at {end_key}")
            if len(cands) > 1:
                din = pieces[cur][2:4] - pieces[cur][0:2]
                # Sharpest right turn keeps touching rings apart.
                def turn(c):
                    dout = pieces[c][2:4] - pieces[c][0:2]
                    return np.arctan2(din[0] * dout[1] - din[1] * dout[0], din[0] * dout[0] + din[1] * dout[1])
                cands.sort(key=turn)
            cur = cands[0]
        if len(ring) >= 4 and _key(*ring[0]) == _key(*ring[-1]):
            ring[-1] = ring[0]
            rings.append(np.array(ring))
    if not rings:
        return None

    def signed_area(r):
        return 0.5 * float(np.sum(r[:-1, 0] * r[1:, 1] - r[1:, 0] * r[:-1, 1]))

    outlines = [r for r in rings if signed_area(r) > 0]
    holes = [r for r in rings if signed_area(r) < 0]
    parts = [[o] for o in outlines]
    for h in holes:
        # A point just inside the union beside the hole's first piece: it is
        # strictly within the outline that holds the hole.
        d0 = h[1] - h[0]
        probe = ((h[0] + h[1]) / 2 + eps * np.array([-d0[1], d0[0]]) / np.hypot(d0[0], d0[1]))[None, :]
        best = None
        for pi_, o in enumerate(outlines):
            if _inside(probe, _edges([o]))[0] and (best is None or signed_area(o) < signed_area(outlines[best])):
                best = pi_
        if best is not None:
            parts[best].append(h)

    def ring_value(r):
        return [{"x": float(x), "y": float(y)} for x, y in r]

    parts_value = [[ring_value(r) for r in part] for part in parts]
    return {"type": "Polygon" if len(parts_value) == 1 else "MultiPolygon", "parts": parts_value}


def union_by_group(members: DataFrame, group_col: str, geometry_col: str = "geometry") -> DataFrame:
    """``(group_col, geometry)``: the union of the member geometries of each
    group, one grouped-map task per group. Geometries cross into Python as
    JSON text, which keeps ragged ring lists intact."""
    out_schema = f"{group_col} long, geometry_json string"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        geom = union_polygons([json.loads(g) for g in pdf["geometry_json"]])
        return pd.DataFrame({group_col: [int(pdf[group_col].iloc[0])], "geometry_json": [json.dumps(geom)]})

    packed = members.select(F.col(group_col).cast("long").alias(group_col), F.to_json(geometry_col).alias("geometry_json"))
    unions = packed.groupBy(group_col).applyInPandas(run, out_schema)
    return unions.select(group_col, F.from_json("geometry_json", GEOMETRY).alias("geometry"))
