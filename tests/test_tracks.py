"""Tracks of shared vessel ids against a comparison of all pairs of reports."""

from __future__ import annotations

import datetime
import random

import pytest
from quayside.plans import tracks

START = datetime.datetime(2022, 1, 1)
DDL = "MMSI long, TIMESTAMPUTC timestamp_ntz, LATITUDE double, LONGITUDE double, SOG double"


def made_up_reports(kind: str) -> list[tuple]:
    """Reports made up for the test: spread at random, or from ships at anchor
    whose distance is right at the limit."""
    rng = random.Random(11)
    rows = []
    for vessel in range(5):
        for i in range(160):
            if kind == "spread":
                at = START + datetime.timedelta(minutes=rng.randrange(60 * 30))
                lat, lon = rng.uniform(-1.5, 1.5) + 20 * vessel, (rng.uniform(-1.5, 1.5) + 180 + 180) % 360 - 180
            else:
                at = START + datetime.timedelta(minutes=4 * i)
                lat, lon = rng.uniform(-0.002, 0.002), (i % 3) * (0.4491 + 0.002 * vessel) + rng.uniform(-0.002, 0.002)
            rows += [(vessel, at, lat, lon, 0.0)] * rng.choice([1, 1, 2])
    hours = lambda n: START + datetime.timedelta(hours=n)
    # Exactly two hours apart, and a position that cannot be.
    return rows + [(9, hours(0), 5.0, 5.0, 0.0), (9, hours(2), 5.0, 5.0, 1.0), (9, hours(5), 5.0, 5.0, 1.0), (9, hours(3), 91.0, 5.0, 1.0)]


def test_only_stretches_with_leaps_are_mixed(spark):
    # Made up for the test: a ship that passes midnight, is silent for three hours and goes
    # on; and two ships with one id, twenty degrees apart, that take turns after midnight.
    late = START + datetime.timedelta(hours=22)
    at = lambda hours: late + datetime.timedelta(hours=hours)
    alone = [(1, at(h), 5.0, 5.0 + h / 10, 0.0) for h in (0, 1, 1, 3, 6, 7)]
    shared = [(2, at(h), 5.0, 5.0 + 20 * (h in (3, 5)), 0.0) for h in (0, 1, 2, 3, 4, 5, 9)]
    rows = tracks.with_stretch(spark.createDataFrame(alone + shared + [(None, at(0), 5.0, 5.0, 0.0)], DDL)).collect()
    seconds = lambda hours: int((at(hours) - datetime.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    got = sorted((r.MMSI, r.TIMESTAMPUTC, r.start.us, r.mixed) for r in rows if r.MMSI)
    want = [(1, at(h), seconds(6 if h > 3 else 0), False) for h in (0, 1, 3, 6, 7)]
    assert got == want + [(2, at(h), seconds(9 if h == 9 else 0), h < 9) for h in (0, 1, 2, 3, 4, 5, 9)]
    assert [r.mixed for r in rows if r.MMSI is None] == [True]
