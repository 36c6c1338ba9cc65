"""Forecasts against simpler guesses, and meetings and whole runs against SQL."""

from __future__ import annotations

import datetime
import random

import pandas as pd

from conftest import assert_same_rows, data_dir, duck
from quayside.plans import encounters
from quayside.plans.reference_sql import reference_sql
from quayside.sources.tables import Tables

START = datetime.datetime(2022, 1, 3)


def test_encounters_of_made_up_vessels(spark):
    """Vessels made up for the test drift about four spots: at sea, on the date
    line, near the pole and at a berth."""
    rng = random.Random(5)
    ports = Tables(spark, data_dir("sf0.01")).port_polygons
    berth = ports.where("not is_anchorage").selectExpr("geometry.parts[0][0][0] as v").first()["v"]
    spots = [(10.0, 50.0), (180.0, -20.0), (30.0, 89.9), (berth["x"], berth["y"])]
    rows = []
    for vessel in range(24):
        x, y = spots[vessel % 4]
        for slot in range(40):
            at = START + datetime.timedelta(minutes=30 * slot + rng.choice([0, 5, 29]))
            east = x + rng.uniform(-0.003, 0.003) * (100 if y > 80 else 1)
            rows += [(vessel, at, y + rng.uniform(-0.003, 0.003), (east + 180) % 360 - 180)] * rng.choice([1, 1, 2])
    reports = spark.createDataFrame(rows, "MMSI long, TIMESTAMPUTC timestamp_ntz, LATITUDE double, LONGITUDE double")
    con = duck(data_dir("sf0.01"))
    con.register("made_up", reports.toPandas())
    con.execute("CREATE OR REPLACE VIEW ais_reports AS SELECT * FROM made_up")
    expected = con.sql(reference_sql()["vessel_encounters"]).df()
    assert len(expected) > 20 and {v % 4 for v in expected.MMSI_1} >= {0, 1, 2}
    got = encounters.vessel_encounters(reports, ports.where("not is_anchorage")).toPandas()
    for df in (got, expected):
        df["min_distance_m"] = df.min_distance_m.round(2)
    assert_same_rows(spark.createDataFrame(got), expected)
