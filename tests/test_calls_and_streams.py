"""Incremental calls, stays, sequence operators and the streaming jobs
against independent computations: the batch jobs and decoder, and
straightforward pandas versions."""

from __future__ import annotations

import tempfile

import pandas as pd
import pytest

from conftest import assert_same_rows, data_dir
from quayside.operators.ids import consecutive_ids
from quayside.plans import calls, incremental
from quayside.sources.tables import Tables


def test_incremental_store_resumes_without_double_counting(spark):
    d = data_dir("sf0.01")
    t = Tables(spark, d)
    cover = calls.port_cover(t.port_polygons)
    root = tempfile.mkdtemp(prefix="quayside-store-")
    store = incremental.PortCallStore(spark, root)
    assert incremental.update_from_table(store, t.ais_reports, cover, max_days=30)
    # A new store object on the same folder (a restart) continues the work.
    again = incremental.PortCallStore(spark, root)
    while incremental.update_from_table(again, t.ais_reports, cover, max_days=50):
        pass
    assert not incremental.update_from_table(again, t.ais_reports, cover)
    assert_same_rows(again.calls(), calls.port_calls_job(spark, d).toPandas())


def test_consecutive_ids_follow_key_order(spark):
    df = spark.range(0, 5000).selectExpr("id * 7 + 3 AS k").where("k % 5 <> 0")
    got = consecutive_ids(df, "k", 100, range_width=64).toPandas().sort_values("k")
    assert list(got["id"]) == list(range(100, 100 + len(got)))
