"""Port calls: where each vessel stopped, and each change of port.

Plan: the port cell cover is built from the polygon table as spans of cells, in
which the cells that reports come from are looked up; stationary reports are
filtered at the Parquet scan (``SOG = 0``, ``h3_cell`` not null) and joined to
these cells; the first stop per vessel and right-closed 5-day bucket is a
partial (map-side) aggregation; the previous port is a ``lag`` over the
vessel's bucket rows, which are few per vessel however many reports it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions import grid
from quayside.functions import time as tm
from quayside.functions.labels import ship_type_label
from quayside.operators.cover import cover_polygons, cover_spans, span_cells, visited_cells
from quayside.operators.sizing import stored_once
from quayside.session import scratch_dir
from quayside.sources import csv as csv_io
from quayside.sources.tables import Tables

BUCKET = 5 * tm.DAY_US

CALL_COLUMNS = [
    "MMSI",
    "LONGITUDE",
    "LATITUDE",
    "SHIPANDCARGOTYPECODE",
    "TIMESTAMPUTC_PORTCALL",
    "port_id",
    "prev_port_id",
]


def port_cover(polygons: DataFrame, resolution: int = 11, reports: DataFrame | None = None) -> DataFrame:
    """The (port_id, h3_cell) cover; with ``reports``, only of the cells that
    these come from, which is all that a join with them needs. Its spans are
    materialized once per application for an unchanged polygon table."""
    spans = stored_once(polygons, f"cover{resolution}", lambda: cover_spans(polygons, resolution))
    return span_cells(spans) if reports is None else visited_cells(spans, reports)


def reports_per_port(reports: DataFrame, cover: DataFrame) -> DataFrame:
    """Cells, reports and vessels of each port of ``cover`` (``port_id``, and
    ``cell`` as hexadecimal text). Reports are counted per cell and vessel
    before they meet the cover; a port without reports has 0 of them."""
    cells = cover.select("port_id", grid.cell_hex_to_long("cell").alias("h3_cell"))
    seen = reports.where("h3_cell is not null").groupBy("h3_cell", "MMSI").agg(F.count("*").alias("reports"))
    # The cover grows with port area and may not be broadcast, however small its source is.
    found = cells.hint("merge").join(seen, "h3_cell").groupBy("port_id").agg(F.sum("reports").alias("reports"), F.countDistinct("MMSI").alias("vessels"))
    return (
        cells.groupBy("port_id")
        .agg(F.count("*").alias("cells"))
        .join(found, "port_id", "left")
        .select("port_id", "cells", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("reports", "vessels")])
    )


def stationary_reports(reports: DataFrame) -> DataFrame:
    """Reports with speed exactly 0 and a cell (pushed into the scan)."""
    return reports.where((F.col("SOG") == 0) & F.col("h3_cell").isNotNull()).select(
        "MMSI", "TIMESTAMPUTC", "LONGITUDE", "LATITUDE", "h3_cell", "SHIPANDCARGOTYPECODE"
    )


def stops_in_ports(reports: DataFrame, cover: DataFrame) -> DataFrame:
    """Stationary reports inside a port; a cell of two ports gives a stop per port."""
    return stationary_reports(reports).join(cover, "h3_cell")


def first_stop_per_bucket(stops: DataFrame, every_us: int = BUCKET, scope_cols: list[str] | None = None) -> DataFrame:
    """Per vessel and right-closed bucket ``(s, s + every]`` (s a multiple of
    ``every`` since 1970-01-01), the first stop by time, port id, longitude,
    latitude, ship type (a known one first). ``scope_cols`` further split the grouping (for instance a day)."""
    scope_cols = scope_cols or []
    first = F.min(
        F.struct(
            F.col("TIMESTAMPUTC").alias("TIMESTAMPUTC_PORTCALL"),
            "port_id",
            "LONGITUDE",
            "LATITUDE",
            F.col("SHIPANDCARGOTYPECODE").isNull().alias("untyped"),
            "SHIPANDCARGOTYPECODE",
        )
    ).alias("first")
    bucket = tm.right_closed_start_micros("TIMESTAMPUTC", every_us).alias("_bucket_us")
    rows = stops.select("*", bucket).groupBy("MMSI", *scope_cols, "_bucket_us").agg(first)
    return rows.select(
        "MMSI",
        *scope_cols,
        tm.from_epoch_micros("_bucket_us").alias("bucket_start"),
        "first.LONGITUDE",
        "first.LATITUDE",
        "first.SHIPANDCARGOTYPECODE",
        "first.TIMESTAMPUTC_PORTCALL",
        "first.port_id",
    )


def with_previous_port(buckets: DataFrame) -> DataFrame:
    """Adds ``prev_port_id``: the port of the vessel's preceding bucket row."""
    w = Window.partitionBy("MMSI").orderBy("TIMESTAMPUTC_PORTCALL", "port_id")
    return buckets.withColumn("prev_port_id", F.lag("port_id").over(w))


def port_changes(calls: DataFrame, keep_first: bool = False) -> DataFrame:
    """Keeps rows whose previous port differs. A null previous port fails the
    test unless ``keep_first`` (null-safe comparison)."""
    if keep_first:
        cond = ~F.col("port_id").eqNullSafe(F.col("prev_port_id"))
    else:
        cond = F.col("prev_port_id").isNotNull() & (F.col("port_id") != F.col("prev_port_id"))
    return calls.where(cond).select(*CALL_COLUMNS)


def port_calls(
    reports: DataFrame,
    cover: DataFrame,
    every_us: int = BUCKET,
    keep_first: bool = False,
    scope: str | None = None,
) -> DataFrame:
    """Port calls: one row per change of port per vessel.

    ``scope='day'`` computes buckets separately within each calendar day of
    reports (as when each day's file is processed alone); the previous port
    is still taken over all days.
    """
    stops = stops_in_ports(reports, cover)
    scope_cols = []
    if scope == "day":
        stops = stops.withColumn("_day", tm.utc_day("TIMESTAMPUTC"))
        scope_cols = ["_day"]
    elif scope is not None:
        raise ValueError(f"unknown scope {scope!r}")
    buckets = first_stop_per_bucket(stops, every_us, scope_cols)
    return port_changes(with_previous_port(buckets), keep_first=keep_first)


def port_to_port_moves(calls: DataFrame) -> DataFrame:
    """Moves and distinct vessels per ordered (from, to) port pair."""
    return calls.groupBy(
        F.col("prev_port_id").alias("from_port_id"), F.col("port_id").alias("to_port_id")
    ).agg(F.count("*").alias("moves"), F.countDistinct("MMSI").alias("vessels"))


def monthly_calls_per_country(calls: DataFrame, polygons: DataFrame) -> DataFrame:
    """Calls and distinct vessels per port country and calendar month."""
    countries = polygons.select(
        F.col("id").alias("port_id"), F.upper(F.trim("country_code")).alias("country_code")
    )
    return (
        calls.join(countries, "port_id")
        .groupBy("country_code", tm.month_start("TIMESTAMPUTC_PORTCALL").alias("month"))
        .agg(F.count("*").alias("calls"), F.countDistinct("MMSI").alias("vessels"))
    )


def vessel_port_sequences(calls: DataFrame) -> DataFrame:
    """Per vessel and calendar month of call: the ports called at in time
    order, the number of calls and the first and last call time."""
    return (
        calls.groupBy("MMSI", tm.month_start("TIMESTAMPUTC_PORTCALL").alias("month"))
        .agg(
            F.sort_array(F.collect_list(F.struct("TIMESTAMPUTC_PORTCALL", "port_id"))).alias("_c"),
            F.count("*").alias("calls"),
            F.min("TIMESTAMPUTC_PORTCALL").alias("first_call"),
            F.max("TIMESTAMPUTC_PORTCALL").alias("last_call"),
        )
        .select("MMSI", "month", F.transform("_c", lambda c: c.getField("port_id")).alias("ports"), "calls", "first_call", "last_call")
    )


def ship_type_counts(calls: DataFrame, port_id: int | None = 16, min_count: int = 500) -> DataFrame:
    """Calls per ship-type code at a port, codes 1..99 with at least
    ``min_count`` calls (the cut applies per code, before labelling)."""
    if port_id is not None:
        calls = calls.where(F.col("port_id") == port_id)
    counts = (
        calls.where(F.col("SHIPANDCARGOTYPECODE").isNotNull())
        .groupBy("SHIPANDCARGOTYPECODE")
        .agg(F.count("*").alias("count"))
    )
    return counts.where(F.col("SHIPANDCARGOTYPECODE").between(1, 99) & (F.col("count") >= min_count)).select(
        "SHIPANDCARGOTYPECODE", ship_type_label("SHIPANDCARGOTYPECODE").alias("label"), "count"
    )


# Jobs over a folder of tables -------------------------------------------------


def _calls_from_tables(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    t = Tables(spark, tables_dir)
    return port_calls(t.ais_reports, port_cover(t.port_polygons, reports=stationary_reports(t.ais_reports)), **kw)


def port_calls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Port calls, written as CSV with a header and read back."""
    calls = _calls_from_tables(spark, tables_dir)
    out = scratch_dir(spark, "port_calls_csv")
    csv_io.write_port_calls_csv(calls, out)
    return csv_io.read_port_calls_csv(spark, out)


def port_calls_keep_first_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _calls_from_tables(spark, tables_dir, keep_first=True)


def port_calls_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _calls_from_tables(spark, tables_dir, scope="day")


def first_stop_per_bucket_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    stops = stops_in_ports(t.ais_reports, port_cover(t.port_polygons, reports=stationary_reports(t.ais_reports)))
    return first_stop_per_bucket(stops)


def port_cell_cover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cover_polygons(Tables(spark, tables_dir).port_polygons)


def port_to_port_moves_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return port_to_port_moves(_calls_from_tables(spark, tables_dir))


def monthly_calls_per_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return monthly_calls_per_country(_calls_from_tables(spark, tables_dir), t.port_polygons)


def ship_type_mix_from_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ship_type_counts(_calls_from_tables(spark, tables_dir), port_id=16)


def vessel_port_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly port sequences from the port calls of the reports, each
    vessel's first call included."""
    return vessel_port_sequences(_calls_from_tables(spark, tables_dir, keep_first=True))
