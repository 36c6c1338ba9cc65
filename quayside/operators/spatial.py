"""Spatial joins as equi-joins on a coarse tile grid.

Every join here explodes each side onto the tiles (squares of ``tile``
degrees) its extent touches, equi-joins on the tile id, keeps each candidate
pair once, and only then runs the exact test. Nearest-neighbour search runs in
levels of growing tile size: a point whose nearest segment lies within one
tile of it is final; the rest (few) go on to the next, coarser level.

Join sides here come from the port and gazetteer tables, which stay small
as reports grow; no broadcast is forced, adaptive execution broadcasts a
side once its measured size is under the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import geodesic
from quayside.functions import geometry as geo
from quayside.operators.sizing import materialize

# Planar buffer of the port tests: 15 km at 111,111 m per degree.
NEAR_RADIUS_DEG = geo.metres_to_degrees(15_000)

# Tile grid offset so that tile ids are non-negative.
_X0, _Y0 = -180.0, -90.0


def _tile_range(lo: Column, hi: Column, origin: float, tile: float) -> Column:
    return F.sequence(
        F.floor((lo - F.lit(origin)) / F.lit(tile)).cast("long"),
        F.floor((hi - F.lit(origin)) / F.lit(tile)).cast("long"),
    )


def explode_box_tiles(df: DataFrame, box: Column, tile: float, pad: float = 0.0) -> DataFrame:
    """``df`` once per tile touched by ``box`` (struct xmin, ymin, xmax, ymax)
    grown by ``pad``, with columns ``_tr`` and ``_tc``."""
    rows = _tile_range(box.getField("ymin") - F.lit(pad), box.getField("ymax") + F.lit(pad), _Y0, tile)
    cols = _tile_range(box.getField("xmin") - F.lit(pad), box.getField("xmax") + F.lit(pad), _X0, tile)
    return df.select("*", F.explode(rows).alias("_tr")).select("*", F.explode(cols).alias("_tc"))


def point_tile(df: DataFrame, x: Column, y: Column, tile: float) -> DataFrame:
    return df.withColumns(
        {
            "_tr": F.floor((y - F.lit(_Y0)) / F.lit(tile)).cast("long"),
            "_tc": F.floor((x - F.lit(_X0)) / F.lit(tile)).cast("long"),
        }
    )


def polygon_table(polygons: DataFrame, id_col: str, geometry_col: str = "geometry") -> DataFrame:
    """``(_pid, _edges, _box, _verts)``: closed-ring edges, bounding box and
    the first vertex of each part, computed once per polygon."""
    g = F.col(geometry_col)
    return polygons.select(
        F.col(id_col).alias("_pid"),
        geo.polygon_edges(g).alias("_edges"),
        geo.bbox(g).alias("_box"),
        geo.part_first_vertices(g).alias("_verts"),
    )


def near_or_inside(edges: Column, px: Column, py: Column, radius: float) -> Column:
    """Inside by the even-odd rule, or planar boundary distance below ``radius``."""
    inside = geo.inside_edges(edges, px, py)
    if radius <= 0:
        return inside
    return inside | F.coalesce(geo.boundary_distance(edges, px, py) < F.lit(radius), F.lit(False))


def points_near_polygons(
    points: DataFrame,
    point_key: str,
    x: Column,
    y: Column,
    polygons: DataFrame,
    polygon_id: str,
    radius: float = NEAR_RADIUS_DEG,
    tile: float = 0.5,
) -> DataFrame:
    """Pairs ``(point_key, polygon_id)`` where the point is inside the
    polygon or closer than ``radius`` degrees to its boundary."""
    polys = polygon_table(polygons, polygon_id)
    tiles = explode_box_tiles(polys.select("_pid", "_box"), F.col("_box"), tile, pad=radius).select(
        "_pid", "_tr", "_tc"
    )
    pts = point_tile(points.select(F.col(point_key).alias("_key"), x.alias("_x"), y.alias("_y")), F.col("_x"), F.col("_y"), tile)
    cand = pts.join(tiles, ["_tr", "_tc"]).select("_key", "_x", "_y", "_pid").dropDuplicates(["_key", "_pid"])
    edges = polys.select("_pid", "_edges")
    hit = cand.join(edges, "_pid").where(near_or_inside(F.col("_edges"), F.col("_x"), F.col("_y"), radius))
    return hit.select(F.col("_key").alias(point_key), F.col("_pid").alias(polygon_id))


# Room for rounding when an edge is placed on tiles, in degrees.
_PLACING_PAD = 1e-9


def _box_of(x1: str, y1: str, x2: str, y2: str) -> Column:
    return F.struct(
        F.least(x1, x2).alias("xmin"), F.least(y1, y2).alias("ymin"),
        F.greatest(x1, x2).alias("xmax"), F.greatest(y1, y2).alias("ymax"),
    )


def _edges_on_tiles(polygons: DataFrame, id_col: str, tile: float) -> DataFrame:
    """``(_pid, e, _tr, _tc)``: every boundary edge, uncut, on each tile it
    passes. Pieces no longer than ``tile`` only tell which tiles those are."""
    edges = boundary_segments(polygons, id_col).where(F.col("x1").isNotNull())
    pieces = split_segments(edges.withColumn("e", F.struct("x1", "y1", "x2", "y2")), tile)
    return explode_box_tiles(pieces, _box_of("x1", "y1", "x2", "y2"), tile, pad=_PLACING_PAD).select("_pid", "e", "_tr", "_tc")


def _corners_inside(corners: DataFrame, polygons: DataFrame, id_col: str, band: float) -> DataFrame:
    """The rows ``(_l, _r)`` of ``corners (_l, _r, _pid, v)`` whose point ``v``
    lies inside polygon ``_pid`` by the even-odd rule. A point meets only the
    edges that pass its horizontal band, and its ray crossings are counted."""
    bands = _tile_range(F.least("y1", "y2"), F.greatest("y1", "y2"), _Y0, band)
    edges = boundary_segments(polygons, id_col).where(F.col("y1") != F.col("y2"))
    edges = edges.select("_pid", F.struct("x1", "y1", "x2", "y2").alias("e"), F.explode(bands).alias("_band"))
    points = corners.withColumn("_band", F.floor((F.col("v.y") - F.lit(_Y0)) / F.lit(band)).cast("long"))
    crossed = points.join(edges, ["_pid", "_band"]).where(geo.crosses_ray(F.col("e"), F.col("v.x"), F.col("v.y")))
    return crossed.groupBy("_l", "_r", "v").agg((F.count("*") % 2).alias("odd")).where("odd = 1").select("_l", "_r")


def intersecting_pairs(
    left: DataFrame,
    left_id: str,
    right: DataFrame,
    right_id: str,
    tile: float = 1.0,
    edge_tile: float = 0.1,
) -> DataFrame:
    """Pairs ``(left_id, right_id)`` of polygons sharing at least one point
    (touching included, holes excluded): an edge of one meets an edge of the
    other, or a part of one lies inside the other (tested by the part's first
    vertex).

    Rows that share an id are polygons of their own; the id pairs if any does.

    Edges meet on the fine tiles they pass. Inside tests are made for polygons
    whose boxes overlap, against the edges at the point's height. So no row or
    task holds a whole outline, however detailed it is."""

    def shapes(polygons: DataFrame, id_col: str) -> DataFrame:
        key = F.struct(F.col(id_col).alias("id"), F.xxhash64("geometry").alias("shape"))
        return polygons.select(key.alias("key"), "geometry").dropDuplicates(["key"])

    left, right = shapes(left, left_id), shapes(right, right_id)
    one = _edges_on_tiles(left, "key", edge_tile).select(F.col("_pid").alias("_l"), F.col("e").alias("a"), "_tr", "_tc")
    other = _edges_on_tiles(right, "key", edge_tile).select(F.col("_pid").alias("_r"), F.col("e").alias("b"), "_tr", "_tc")
    meeting = one.join(other, ["_tr", "_tc"]).where(geo.segments_intersect(F.col("a"), F.col("b"))).select("_l", "_r")

    lp, rp = polygon_table(left, "key"), polygon_table(right, "key")

    def on_tiles(polys: DataFrame, name: str) -> DataFrame:
        spread = explode_box_tiles(polys.select("_pid", "_box", "_verts"), F.col("_box"), tile)
        return spread.select(F.col("_pid").alias(name), F.col("_box").alias(f"{name}b"), F.col("_verts").alias(f"{name}v"), "_tr", "_tc")

    boxes_meet = (
        (F.col("_lb.xmin") <= F.col("_rb.xmax"))
        & (F.col("_rb.xmin") <= F.col("_lb.xmax"))
        & (F.col("_lb.ymin") <= F.col("_rb.ymax"))
        & (F.col("_rb.ymin") <= F.col("_lb.ymax"))
    )
    near = on_tiles(lp, "_l").join(on_tiles(rp, "_r"), ["_tr", "_tc"]).where(boxes_meet).dropDuplicates(["_l", "_r"])
    left_corners = near.select("_l", "_r", F.col("_r").alias("_pid"), F.explode("_lv").alias("v"))
    right_corners = near.select("_l", "_r", F.col("_l").alias("_pid"), F.explode("_rv").alias("v"))
    hit = (
        meeting.unionByName(_corners_inside(left_corners, right, "key", edge_tile))
        .unionByName(_corners_inside(right_corners, left, "key", edge_tile))
    )
    return hit.select(F.col("_l.id").alias("_left"), F.col("_r.id").alias("_right")).distinct().toDF(left_id, right_id)


def boundary_segments(polygons: DataFrame, id_col: str, geometry_col: str = "geometry") -> DataFrame:
    """One row per boundary edge of every ring: ``(_pid, x1, y1, x2, y2)``."""
    return polygons.select(
        F.col(id_col).alias("_pid"), F.explode(geo.polygon_edges(F.col(geometry_col))).alias("e")
    ).select("_pid", "e.*")


def split_segments(segs: DataFrame, max_len: float) -> DataFrame:
    """Cuts each segment ``(x1, y1, x2, y2)`` into equal collinear pieces no
    longer than ``max_len``, so a piece's box touches at most 2 x 2 tiles of
    that size. The nearest point on the pieces is the nearest on the segment."""
    n = F.greatest(F.ceil(F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")) / F.lit(max_len)), F.lit(1)).cast("int")
    d = segs.select("*", F.explode(F.sequence(F.lit(0), n - 1)).alias("_i"), n.alias("_n"))

    def at(i, a, b):
        return F.when(i == F.col("_n"), F.col(b)).otherwise(F.col(a) + (F.col(b) - F.col(a)) * i / F.col("_n"))

    i0, i1 = F.col("_i"), F.col("_i") + 1
    return d.select(
        *[c for c in segs.columns if c not in ("x1", "y1", "x2", "y2")],
        at(i0, "x1", "x2").alias("x1"),
        at(i0, "y1", "y2").alias("y1"),
        at(i1, "x1", "x2").alias("x2"),
        at(i1, "y1", "y2").alias("y2"),
    )


# Tile sizes of the nearest-boundary levels. Points with no boundary within the
# last one search the tiles that can hold their nearest.
NEAREST_LEVELS = (0.1, 2.0)


def _tiles_in_reach(points: DataFrame, tiles: DataFrame, tile: float) -> DataFrame:
    """``points (_key, _x, _y)`` once per tile that can hold their nearest
    segment: those nearer than the far corner of the tile whose far corner is
    nearest. ``tiles (_tr, _tc)`` has one row per tile with a segment, at most
    as many as the world has tiles, so it may be broadcast."""
    x0, y0 = F.col("_tc") * F.lit(tile) + F.lit(_X0), F.col("_tr") * F.lit(tile) + F.lit(_Y0)
    beside_x = F.greatest(x0 - F.col("_x"), F.col("_x") - x0 - F.lit(tile), F.lit(0.0))
    beside_y = F.greatest(y0 - F.col("_y"), F.col("_y") - y0 - F.lit(tile), F.lit(0.0))
    far_x = F.greatest(F.abs(F.col("_x") - x0), F.abs(F.col("_x") - x0 - F.lit(tile)))
    far_y = F.greatest(F.abs(F.col("_y") - y0), F.abs(F.col("_y") - y0 - F.lit(tile)))
    tiles = F.broadcast(tiles)
    reach = points.join(tiles, F.col("_x").isNotNull()).groupBy("_key", "_x", "_y").agg(F.min(F.hypot(far_x, far_y)).alias("_reach"))
    return reach.join(tiles, F.hypot(beside_x, beside_y) <= F.col("_reach") + F.lit(_PLACING_PAD)).drop("_reach")


def nearest_boundary_point(
    points: DataFrame,
    point_key: str,
    x: Column,
    y: Column,
    polygons: DataFrame,
    polygon_id: str,
    levels: tuple[float, ...] = NEAREST_LEVELS,
) -> DataFrame:
    """Per point, the nearest point on any polygon boundary by planar
    distance (ties by smaller x, then y): ``(point_key, snap_x, snap_y,
    snap_dist)``. Points without any boundary are absent."""
    segs = boundary_segments(polygons, polygon_id).where(F.col("x1").isNotNull())

    def on_tiles(tile: float) -> DataFrame:
        return explode_box_tiles(split_segments(segs, tile), _box_of("x1", "y1", "x2", "y2"), tile, pad=_PLACING_PAD)

    def nearest(candidates: DataFrame) -> DataFrame:
        t = geo.segment_param(F.col("_x"), F.col("_y"), F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
        qx = F.col("x1") + t * (F.col("x2") - F.col("x1"))
        qy = F.col("y1") + t * (F.col("y2") - F.col("y1"))
        found = F.struct(F.hypot(F.col("_x") - qx, F.col("_y") - qy).alias("d"), qx.alias("x"), qy.alias("y"))
        # Each level's answers feed both the result and the next level's
        # pending points: store them once, which also keeps plans short.
        return materialize(candidates.groupBy("_key").agg(F.min(found).alias("b")))

    placed = points.select(F.col(point_key).alias("_key"), x.alias("_x"), y.alias("_y"))
    pending = materialize(placed.where(F.col("_x").isNotNull() & F.col("_y").isNotNull()))
    around = F.array(*[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc")) for dr in (-1, 0, 1) for dc in (-1, 0, 1)])
    results = []
    for tile in levels:
        p = point_tile(pending, F.col("_x"), F.col("_y"), tile).select("*", F.explode(around).alias("_n")).select(
            "_key", "_x", "_y", (F.col("_tr") + F.col("_n.dr")).alias("_tr"), (F.col("_tc") + F.col("_n.dc")).alias("_tc")
        )
        done = nearest(p.join(on_tiles(tile), ["_tr", "_tc"])).where(F.col("b.d") <= F.lit(tile))
        results.append(done)
        pending = pending.join(done.select("_key"), "_key", "left_anti")
    pending = materialize(pending)
    if not pending.isEmpty():
        tile = levels[-1]
        occupied = materialize(on_tiles(tile).select("_tr", "_tc").distinct())
        results.append(nearest(_tiles_in_reach(pending, occupied, tile).join(on_tiles(tile), ["_tr", "_tc"])))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(F.col("_key").alias(point_key), F.col("b.x").alias("snap_x"), F.col("b.y").alias("snap_y"), F.col("b.d").alias("snap_dist"))


def within_metres_pairs(
    left: DataFrame,
    left_lat: str,
    left_lon: str,
    right: DataFrame,
    right_lat: str,
    right_lon: str,
    max_m: float,
    tile: float = 0.5,
) -> DataFrame:
    """All (left row, right row) pairs within ``max_m`` metres (WGS84),
    with ``distance``. The left side is spread over the tiles within reach,
    widened in longitude by latitude; longitudes wrap at 180."""
    dlat = max_m / 110_000.0
    ncols = int(round(360.0 / tile))
    right_t = right.withColumns(
        {
            "_tr": F.floor((F.col(right_lat) - F.lit(_Y0)) / F.lit(tile)).cast("long"),
            "_tc": F.pmod(F.floor((F.col(right_lon) - F.lit(_X0)) / F.lit(tile)).cast("long"), F.lit(ncols)),
        }
    )
    lat = F.col(left_lat)
    far_lat = F.least(F.abs(lat) + F.lit(dlat), F.lit(90.0))
    cosv = F.cos(F.radians(far_lat))
    dlon = F.when(cosv > F.lit(1e-6), F.lit(dlat) / cosv).otherwise(F.lit(360.0))
    dlon = F.least(dlon, F.lit(180.0))
    rows = _tile_range(lat - F.lit(dlat), lat + F.lit(dlat), _Y0, tile)
    lon = F.col(left_lon)
    c0 = F.floor((lon - dlon - F.lit(_X0)) / F.lit(tile)).cast("long")
    c1 = F.floor((lon + dlon - F.lit(_X0)) / F.lit(tile)).cast("long")
    c1 = F.least(c1, c0 + F.lit(ncols - 1))
    left_t = (
        left.select("*", F.explode(rows).alias("_tr"))
        .select("*", F.explode(F.array_distinct(F.transform(F.sequence(c0, c1), lambda c: F.pmod(c, F.lit(ncols))))).alias("_tc"))
    )
    j = left_t.join(right_t, ["_tr", "_tc"]).drop("_tr", "_tc")
    d = geodesic.geodesic_distance(F.col(left_lat), F.col(left_lon), F.col(right_lat), F.col(right_lon))
    return j.withColumn("distance", d).where(F.col("distance") <= F.lit(max_m))
