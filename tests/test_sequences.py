"""Sequences per vessel on small made-up tables: odd rows, and how often a plan reads its reports."""

from __future__ import annotations

import datetime
import random
import re
from quayside.plans import cargo, voyages

START = datetime.datetime(2022, 1, 3)
REPORT = "MMSI long, TIMESTAMPUTC timestamp_ntz, LONGITUDE double, LATITUDE double, h3_cell long, MAXDRAUGHT double, DESTINATION string"


def at(minutes):
    return None if minutes is None else START + datetime.timedelta(minutes=minutes)


def reads(df) -> int:
    """How often the plan that ran reads the reports. What comes from a shuffle
    that an earlier part of the plan has written is not read again."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return len(re.findall(r"Scan ExistingRDD\[[^]]*MAXDRAUGHT", plan))


def made_up_reports(spark):
    """Vessels made up for the test go between two ports and the sea; some
    reports come twice, some have no vessel, time, cell or draught."""
    rng = random.Random(3)
    rows = []
    for vessel in [1, 2, 3, None]:
        for step in range(120):
            minutes = None if rng.random() < 0.05 else step * 25 + rng.choice([0, 5])
            cell = rng.choice([None, 9]) if rng.random() < 0.1 else 1 + step // 15 % 3
            row = (vessel, at(minutes), 10 + step / 1000, 50.0, cell, rng.choice([None, 0.0, 7.5, 8.0, 9.0]), rng.choice("AB"))
            rows += [row] * rng.choice([1, 1, 2])
    return spark.createDataFrame(rows, REPORT)


def test_draughts_before_and_after_share_the_reports(spark):
    reports = made_up_reports(spark)
    visits = spark.createDataFrame(
        [(vessel, at(300), at(540)) for vessel in (1, 2, 3)], "MMSI long, arrival timestamp_ntz, departure timestamp_ntz"
    )
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with many stays
    try:
        # Each direction reduces the reports to one per chunk; both look into the same chunks.
        assert reads(cargo.loading_at_ports(visits, reports)) == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_voyages_pass_over_reports_without_vessel_or_time(spark):
    cover = spark.range(1, 3).selectExpr("id as h3_cell", "id as port_id")
    reports = made_up_reports(spark)
    whole = reports.where("MMSI is not null and TIMESTAMPUTC is not null")
    found, want = [sorted((*r[:5], round(r.distance_m, 3)) for r in voyages.voyages(df, cover).collect()) for df in (reports, whole)]
    assert found == want and len(found) > 5


def test_voyages_shuffle_whole_reports_once(spark):
    cover = spark.range(1, 3).selectExpr("id as h3_cell", "id as port_id")
    # The second read only lists the hours in which each vessel reports.
    assert reads(voyages.voyages(made_up_reports(spark), cover)) == 2
