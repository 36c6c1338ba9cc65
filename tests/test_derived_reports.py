"""Approximate reports against exact answers computed with pandas."""

from __future__ import annotations

import datetime
import math

import numpy as np
from pyspark.sql import functions as F

from conftest import assert_same_rows
from quayside.operators import windows
from quayside.plans import density
from quayside.sources.tables import Tables


def _rank_ok(values, got, q, tol):
    """``got`` is a member of ``values`` whose rank is within ``tol`` of n of
    the exact rank ceil(q * n)."""
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    target = max(1, math.ceil(q * n))
    lo = np.searchsorted(v, got, "left") + 1
    hi = np.searchsorted(v, got, "right")
    return got in set(v) and (lo - tol * n - 1 <= target <= hi + tol * n + 1)



def test_window_summary_moves_each_report_twice_at_most(spark):
    rows = [(1, datetime.datetime(2024, 1, 1, 6 + i // 60, i % 60), float(i % 7)) for i in range(400)]
    reports = spark.createDataFrame(rows, "MMSI long, TIMESTAMPUTC timestamp_ntz, COG double")
    doubles, longs = ("LATITUDE", "LONGITUDE", "SOG", "TRUEHEADING", "ROT", "MAXDRAUGHT"), ("h3_cell", "NAVSTATUSCODE")
    reports = reports.withColumns(
        {c: F.lit(0.0) for c in doubles} | {c: F.lit(5).cast("long") for c in longs}
        | {"SHIPANDCARGOTYPECODE": F.lit(70), "DESTINATION": F.lit(None).cast("string")}
    )
    summary = windows.window_summary(reports)
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
    full = summary.where("number_of_messages = 360").collect()
    assert [(r.window_start.hour, r.window_start.minute) for r in full] == [(6, 0), (6, 30)]
    assert all((r.cog_iqr, r.number_of_h3_cells, r.destination_count, r.moored) == (4.0, 1, 1, True) for r in full)


def test_density_map_gets_more_tasks_for_more_reports(spark, sf001):
    reports = Tables(spark, sf001).ais_reports.limit(3000).localCheckpoint()
    few, many = (density.traffic_density(reports, reports_per_task=n) for n in (3000, 100))
    assert few.rdd.getNumPartitions() < many.rdd.getNumPartitions() == 30
    assert_same_rows(many, few.toPandas())
