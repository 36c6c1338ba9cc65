"""Reports whose cut-offs or inputs the table folders do not reach."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir

from quayside import session
from quayside.operators.components import connected_components
from quayside.operators.union import union_polygons
from quayside.plans import calls
from quayside.plans.incremental import PortCallStore, update_from_table
from quayside.sources.tables import Tables


def test_reports_meet_a_cover_of_hexadecimal_text(spark):
    cover = spark.createDataFrame([(1, "fF"), (1, "10"), (2, "ff"), (3, "1")], "port_id long, cell string")
    reports = spark.createDataFrame([(7, 255), (7, 255), (8, 16), (9, None), (9, 2)], "MMSI long, h3_cell long")
    got = {tuple(r) for r in calls.reports_per_port(reports, cover).collect()}
    assert got == {(1, 2, 3, 2), (2, 1, 2, 1), (3, 1, 0, 0)}


def test_long_chains_and_lone_nodes_form_components(spark):
    edges = [(i, i + 1) for i in range(1, 75)] + [(90, 90), (None, 1)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"))
    sizes = got.groupBy("component").agg(F.count("*").alias("n")).collect()
    assert {tuple(r) for r in sizes} == {(1, 75), (90, 1)}


def test_only_local_sessions_get_a_folder_of_their_own():
    assert session.local_scratch("local[4]")
    with pytest.raises(RuntimeError, match="share"):
        session.local_scratch("spark://host:7077")


def test_late_reports_of_read_days_are_taken_in(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.01"))
    cover = calls.port_cover(t.port_polygons)
    store = PortCallStore(spark, str(tmp_path / "store"))
    assert update_from_table(store, t.ais_reports.where("pmod(hash(TIMESTAMPUTC), 3) > 0"), cover)
    assert update_from_table(store, t.ais_reports, cover)
    assert not update_from_table(store, t.ais_reports, cover)
    assert_same_rows(store.calls(), calls.port_calls(t.ais_reports, cover).toPandas())


def test_union_of_slanted_neighbours_is_whole():
    rng = random.Random(3)
    for _ in range(200):
        turn, east, north = rng.uniform(0, 3), rng.uniform(-90, 90), rng.uniform(-60, 60)
        x, want, members = 0.0, 0.0, []
        for _ in range(3):
            w, h, y = rng.uniform(0.005, 0.03), rng.uniform(0.005, 0.03), rng.uniform(-0.004, 0.004)
            corners = [(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)]
            ring = [
                {"x": east + a * math.cos(turn) - b * math.sin(turn), "y": north + a * math.sin(turn) + b * math.cos(turn)}
                for a, b in corners
            ]
            members.append({"type": "Polygon", "parts": [[ring]]})
            x, want = x + w, want + w * h
        area = 0.0
        for part in union_polygons(members)["parts"]:
            for ring in part:
                area += sum(p["x"] * q["y"] - q["x"] * p["y"] for p, q in zip(ring, ring[1:])) / 2
        assert abs(abs(area) - want) < 1e-6 * want


def test_union_of_detailed_outlines():
    """Two rings of 10,000 edges each, one shifted by half its radius."""
    def ring(cx):
        angle = np.linspace(0, 2 * np.pi, 10_001)
        return {"type": "Polygon", "parts": [[[{"x": cx + np.cos(a), "y": np.sin(a)} for a in angle[:-1]]]]}

    union = union_polygons([ring(0.0), ring(0.5)])
    xy = np.array([[v["x"], v["y"]] for v in union["parts"][0][0]])
    area = abs((xy[:-1, 0] * xy[1:, 1] - xy[1:, 0] * xy[:-1, 1]).sum() / 2)
    overlap = 2 * np.arccos(0.25) - 0.25 * np.sqrt(4 - 0.25)
    assert len(union["parts"]) == 1 and abs(area - (2 * np.pi - overlap)) < 1e-5
