"""First port areas, drawn from where vessels stand still.

Useful where no port table exists yet: every cell with a stationary report
gets a disc of 500 m, and discs that overlap make up one area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.discs import disc_areas
from quayside.operators.sizing import materialize
from quayside.session import scratch_dir
from quayside.sources import geojson
from quayside.sources.tables import Tables


def port_areas(reports: DataFrame) -> DataFrame:
    """``(area_id, cells, vessels, geometry)``: areas of cells where vessels
    report speed 0, with the numbers of these cells and vessels."""
    stops = materialize(reports.where("SOG = 0 and h3_cell is not null").select("MMSI", "h3_cell").distinct())
    members, outlines = disc_areas(stops.select("h3_cell").distinct())
    members = materialize(members)
    counts = members.groupBy("area_id").agg(F.count("*").alias("cells"))
    vessels = stops.join(members, "h3_cell").groupBy("area_id").agg(F.countDistinct("MMSI").alias("vessels"))
    return counts.join(vessels, "area_id").join(outlines, "area_id").select("area_id", "cells", "vessels", "geometry")


def derive_port_areas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The areas, written as GeoJSON features and read back."""
    path = scratch_dir(spark, "port_areas")
    geojson.write_features(port_areas(Tables(spark, tables_dir).ais_reports), path)
    return geojson.read_features(spark, path, "area_id BIGINT, cells BIGINT, vessels BIGINT")
