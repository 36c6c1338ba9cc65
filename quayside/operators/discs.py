"""Areas of equal discs around grid cells: which cells belong together, and the
outline of their discs.

Cells are dealt into square blocks so small that all cells of a block are
linked. A block meets the cells within reach in one bounded group; there it
finds the blocks that it is linked to, and the arcs of its own circles that no
other disc covers. Everything after that works on blocks and arcs only: most
cells of a busy area lie inside it and have none.

The radius is chosen so that no three circles around cell centres meet in a
point (their common radii squared leave a gap there). So each arc ends where
exactly one other circle goes on, and arcs are joined by names, not by
comparing coordinates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import grid
from quayside.operators.components import connected_components
from quayside.operators.sizing import materialize
from quayside.schemas import GEOMETRY

RESOLUTION = 11
COLUMNS = grid.COLUMNS[RESOLUTION]
STEP = grid.step_degrees(RESOLUTION)

#: Cells are linked if their centres are at most this many cell sides apart.
REACH = 18

#: Radius of a disc in cell sides: half the reach, and as much more as keeps
#: circles from meeting in threes.
RADIUS = math.sqrt(81.0652)

#: Cells per side of a block. Cells of a block are linked: 8 * 8 * 2 <= 18 * 18.
BLOCK = 9
BLOCK_COLUMNS = COLUMNS // BLOCK

#: Corners of a full circle's polygon.
CORNERS = 64

ARC = "cell long, after long, before long, points array<struct<x:double,y:double>>"


def uncovered_arcs(directions: np.ndarray, distances: np.ndarray) -> Iterator[tuple[int, float, int, float]]:
    """The arcs of a circle that other discs leave free, anticlockwise: the
    disc that the arc comes out of, its angle there, the disc that it goes
    into and that angle. ``directions`` and ``distances`` lead to the others."""
    half = np.arccos(distances / (2 * RADIUS))
    start = np.mod(directions - half, 2 * math.pi)
    order = np.argsort(start)
    n = len(order)
    start = np.concatenate((start[order], start[order] + 2 * math.pi))
    end = start + 2 * np.tile(half[order], 2)
    furthest = np.maximum.accumulate(end)
    which = np.maximum.accumulate(np.where(end == furthest, np.arange(2 * n), 0))
    for k in np.flatnonzero(start[n:] > furthest[n - 1 : -1]).tolist():
        last = k + n - 1
        yield int(order[which[last] % n]), float(furthest[last]), int(order[k]), float(start[k + n])


def arc_points(cell: int, start: float, end: float) -> list[dict[str, float]]:
    steps = max(1, math.ceil((end - start) / (2 * math.pi / CORNERS)))
    angles = np.linspace(start, end, steps + 1)
    x = (cell % COLUMNS + 0.5 + RADIUS * np.cos(angles)) * STEP - 180
    y = (cell // COLUMNS + 0.5 + RADIUS * np.sin(angles)) * STEP - 90
    return [{"x": a, "y": b} for a, b in zip(x.tolist(), y.tolist(), strict=True)]


def _block_of(cells: np.ndarray) -> np.ndarray:
    return cells // COLUMNS // BLOCK * BLOCK_COLUMNS + cells % COLUMNS // BLOCK


def links_and_arcs(block: int, near: np.ndarray) -> tuple[list[int], list[dict]]:
    """The blocks with a higher number that ``block`` is linked to, and the free
    arcs of its cells. ``near`` has all cells of the blocks within reach."""
    owner = _block_of(near)
    own = near[owner == block]
    dy = near[None, :] // COLUMNS - own[:, None] // COLUMNS
    dx = near[None, :] % COLUMNS - own[:, None] % COLUMNS
    squared = dx * dx + dy * dy
    linked = squared <= REACH * REACH
    blocks = np.unique(owner[linked.any(axis=0)])
    # Four discs one cell away cover the whole circle.
    enclosed = (squared == 1).sum(axis=1) == 4
    arcs = []
    for i in np.flatnonzero(~enclosed):
        cell, others = int(own[i]), np.flatnonzero(linked[i] & (squared[i] > 0))
        if not len(others):
            arcs.append({"cell": cell, "after": cell, "before": cell, "points": arc_points(cell, 0.0, 2 * math.pi)})
            continue
        for a, start, b, end in uncovered_arcs(np.arctan2(dy[i, others], dx[i, others]), np.sqrt(squared[i, others])):
            arcs.append({
                "cell": cell, "after": int(near[others[a]]), "before": int(near[others[b]]), "points": arc_points(cell, start, end)
            })
    return blocks[blocks > block].tolist(), arcs


def chained_rings(arcs: pd.DataFrame) -> list[list[dict[str, float]]]:
    """Joins the arcs of an area into closed rings. The arc that goes into disc
    ``before`` is continued by the one on that disc that comes out of this."""
    begins = {key: i for i, key in enumerate(zip(arcs["cell"], arcs["after"], strict=True))}
    cells, ahead, points = arcs["cell"].tolist(), arcs["before"].tolist(), arcs["points"].tolist()
    rings, used = [], set()
    for first in range(len(arcs)):
        ring, at = [], first
        while at not in used:
            used.add(at)
            ring.extend(points[at][:-1])
            at = begins[ahead[at], cells[at]]
        if ring:
            rings.append([*ring, ring[0]])
    return rings


def _twice_area(ring: list[dict[str, float]]) -> float:
    x0, y0 = ring[0]["x"], ring[0]["y"]
    return sum((a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0) for a, b in zip(ring, ring[1:], strict=False))


def disc_areas(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Areas of the discs around the distinct cells ``(h3_cell)``: the cells'
    areas ``(h3_cell, area_id)`` and the outlines ``(area_id, geometry)``.

    Cells are in one area if they are linked, directly or through others. Its
    id is its smallest cell; its geometry one polygon, with holes where the
    discs leave gaps. There is no wrap at 180 degrees.
    """
    by = lambda c: F.floor(c / BLOCK).cast("long")
    row, col = F.floor(F.col("h3_cell") / COLUMNS), F.col("h3_cell") % COLUMNS
    dealt = materialize(cells.select("h3_cell", by(row).alias("row"), by(col).alias("col")))
    width = math.ceil(REACH / BLOCK)
    shifts = F.sequence(F.lit(-width), F.lit(width))
    reached = (
        dealt.groupBy("row", "col").agg(F.collect_list("h3_cell").alias("cells"))  # 81 at most
        .select("*", F.explode(shifts).alias("dy"))
        .select("*", F.explode(shifts).alias("dx"))
        .select((F.col("row") + F.col("dy")).alias("row"), (F.col("col") + F.col("dx")).alias("col"), "cells", ((F.col("dx") == 0) & (F.col("dy") == 0)).alias("own"))
    )
    around = reached.groupBy("row", "col").agg(F.flatten(F.collect_list("cells")).alias("near"), F.max("own").alias("own")).where("own")
    number = (F.col("row") * BLOCK_COLUMNS + F.col("col")).alias("block")

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [links_and_arcs(b, np.sort(near)) for b, near in zip(batch["block"], batch["near"], strict=True)]
            yield pd.DataFrame({"block": batch["block"], "linked": [x for x, _ in found], "arcs": [x for _, x in found]})

    seen = materialize(around.select(number, "near").mapInPandas(look, f"block long, linked array<long>, arcs array<struct<{ARC.replace(' long', ':long').replace(' array', ':array')}>>"))
    edges = seen.select(F.col("block").alias("a"), F.explode(F.concat(F.array("block"), "linked")).alias("b"))
    groups = materialize(connected_components(edges)).select(F.col("node").alias("block"), "component")
    placed = dealt.select("h3_cell", number).join(groups, "block")
    names = placed.groupBy("component").agg(F.min("h3_cell").alias("area_id"))

    def outline(arcs: pd.DataFrame) -> pd.DataFrame:
        rings = sorted(chained_rings(arcs), key=_twice_area, reverse=True)  # outlines turn left, holes right
        return pd.DataFrame({"component": arcs["component"].iloc[:1], "rings": [rings]})

    arcs = seen.join(groups, "block").select("component", F.inline("arcs"))
    rings = arcs.groupBy("component").applyInPandas(outline, "component long, rings array<array<struct<x:double,y:double>>>")
    geometry = F.struct(F.lit("Polygon").alias("type"), F.array("rings").alias("parts")).cast(GEOMETRY).alias("geometry")
    return placed.join(names, "component").select("h3_cell", "area_id"), rings.join(names, "component").select("area_id", geometry)
