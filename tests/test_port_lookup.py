"""Reports meet ports through the cells they come from, not the whole cover."""

from __future__ import annotations

import pytest

from quayside.operators.cover import cover_polygons, cover_spans, visited_cells
from quayside.plans import calls, voyages
from quayside.schemas import GEOMETRY


def _squares(spark, corners):
    ring = lambda x, y, side: [{"x": x + dx, "y": y + dy} for dx, dy in ((0.0, 0.0), (side, 0.0), (side, side), (0.0, side), (0.0, 0.0))]
    rows = [(i, {"parts": [[ring(x, y, side)]]}) for i, (x, y, side) in enumerate(corners, 1)]
    return spark.createDataFrame(rows, f"id long, geometry {GEOMETRY.simpleString()}")


def test_ports_are_found_for_visited_cells_only(spark):
    # The second port lies over a corner of the first, across block borders.
    ports = _squares(spark, [(10.0001, 50.0001, 0.2), (10.1501, 50.1501, 0.1)])
    spans = cover_spans(ports)
    assert spans.count() == 400 + 200
    cells = {(r.port_id, r.h3_cell) for r in cover_polygons(ports).collect()}
    assert len(cells) == 400 * 400 + 200 * 200
    ends = {c for r in spans.collect() for c in (r.first_cell - 1, r.first_cell, r.last_cell, r.last_cell + 1)}
    visited = ends | {c for _, c in cells if c % 97 == 0}
    reports = spark.createDataFrame([(c,) for c in [*visited, *visited, None]], "h3_cell long")
    got = [tuple(r) for r in visited_cells(spans, reports).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(port, cell) for port, cell in cells if cell in visited}
