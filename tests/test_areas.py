"""Areas around stops against a brute-force search over all pairs of cells."""

from __future__ import annotations

import random

import numpy as np
from conftest import data_dir

from quayside.operators.discs import COLUMNS, STEP
from quayside.plans.areas import derive_port_areas_job, port_areas
from quayside.sources.tables import Tables

REPORTS = "MMSI long, h3_cell long, SOG double"
ORIGIN = 250_000 * COLUMNS + 300_000


def groups(cells: np.ndarray) -> dict[int, set[int]]:
    """Cells at most 18 apart belong together; spreading from each new one."""
    left, out = set(cells.tolist()), {}
    while left:
        todo = [left.pop()]
        group = set(todo)
        while todo:
            rest = np.array(sorted(left))
            c = todo.pop()
            far = (rest // COLUMNS - c // COLUMNS) ** 2 + (rest % COLUMNS - c % COLUMNS) ** 2 if len(rest) else rest
            near = set(rest[far <= 324].tolist())
            left -= near
            group |= near
            todo += near
        out[min(group)] = group
    return out


def inside(geometry, x, y) -> np.ndarray:
    odd = np.zeros(len(x), bool)
    for ring in geometry["parts"][0]:
        p = np.array([(v["x"], v["y"]) for v in ring])
        for (x1, y1), (x2, y2) in zip(p, p[1:], strict=False):
            if y1 != y2:
                odd ^= ((y1 > y) != (y2 > y)) & (x < x1 + (y - y1) * (x2 - x1) / (y2 - y1))
    return odd


def check(areas, stops: set[tuple[int, int]]) -> None:
    want = groups(np.unique([c for _, c in stops]))
    assert {r["area_id"]: r["cells"] for r in areas} == {k: len(v) for k, v in want.items()}
    rng = np.random.default_rng(3)
    for r in areas:
        group = np.array(sorted(want[r["area_id"]]))
        assert r["vessels"] == len({m for m, c in stops if c in want[r["area_id"]]})
        cx, cy = (group % COLUMNS + 0.5) * STEP - 180, (group // COLUMNS + 0.5) * STEP - 90
        radius = 500 / 111_111
        x = rng.uniform(cx.min() - 2 * radius, cx.max() + 2 * radius, 4000)
        y = rng.uniform(cy.min() - 2 * radius, cy.max() + 2 * radius, 4000)
        covered = np.zeros(4000, bool)
        for a, b in zip(cx, cy, strict=True):
            covered |= (x - a) ** 2 + (y - b) ** 2 <= radius**2
        assert (inside(r["geometry"], x, y) != covered).sum() <= 0.01 * covered.sum() + 3


def test_areas_of_odd_shapes(spark):
    rng = random.Random(2)
    at = lambda r, c: ORIGIN + r * COLUMNS + c
    ring = [at(int(60 * np.sin(t)), int(60 * np.cos(t))) for t in np.linspace(0, 6.28, 50)]  # leaves a hole
    chain = [at(300 + 18 * i, 5) for i in range(12)]  # discs that only just touch
    apart = [at(300, 200), at(300, 219), at(330, 200), at(343, 213)]  # 19 and 18.4 apart
    block = [at(r, c) for r in range(500, 540) for c in range(30)]
    cloud = [at(700 + rng.randrange(150), rng.randrange(150)) for _ in range(120)]
    stops = {(i % 4, c) for i, c in enumerate([*ring, *chain, *apart, *block, *cloud])} | {(9, c) for c in chain}
    rows = [(*s, 0.0) for s in sorted(stops)] * 2 + [(1, at(900, 900), 0.1), (1, None, 0.0), (1, at(900, 901), None)]
    areas = port_areas(spark.createDataFrame(rows, REPORTS)).collect()
    check(areas, stops)
    assert any(len(r["geometry"]["parts"][0]) > 1 for r in areas)
    assert port_areas(spark.createDataFrame([], REPORTS)).count() == 0


def test_areas_of_reports(spark):
    d = data_dir("odd")
    stops = {tuple(r) for r in Tables(spark, d).ais_reports.where("SOG = 0 and h3_cell is not null").select("MMSI", "h3_cell").collect()}
    check(derive_port_areas_job(spark, d).collect(), stops)
