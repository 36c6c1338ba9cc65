"""Meetings of two vessels away from berths, as when cargo goes from ship to ship."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions import time as tm
from quayside.functions.geodesic import earth_position, geodesic_distance
from quayside.operators.spatial import points_near_polygons
from quayside.sources.tables import Tables

SLOT_US = 30 * tm.MINUTE_US
MEETING_M = 500.0
MIN_SLOTS = 4
#: Edge of the cubes in which vessels look for each other, in metres.
CUBE_M = 2_000.0


def places_per_slot(reports: DataFrame, slot_us: int = SLOT_US) -> DataFrame:
    """``(MMSI, slot, LONGITUDE, LATITUDE)``: where each vessel first reported
    from in each slot of time (numbered since 1970-01-01)."""
    placed = reports.where(F.col("LATITUDE").between(-90, 90) & F.col("LONGITUDE").between(-180, 180))
    slot = F.floor(tm.epoch_micros("TIMESTAMPUTC") / F.lit(slot_us)).cast("long").alias("slot")
    first = F.min(F.struct("TIMESTAMPUTC", "LONGITUDE", "LATITUDE")).alias("first")
    return placed.groupBy("MMSI", slot).agg(first).select("MMSI", "slot", "first.LONGITUDE", "first.LATITUDE")


def vessel_encounters(
    reports: DataFrame, berths: DataFrame, within_m: float = MEETING_M, min_slots: int = MIN_SLOTS, slot_us: int = SLOT_US
) -> DataFrame:
    """``(MMSI_1, MMSI_2, first_slot, slots, min_distance_m)`` per encounter: a
    run of at least ``min_slots`` successive slots in which two vessels are at
    most ``within_m`` metres apart and neither is inside a polygon of ``berths``.

    A vessel has one place per slot, so an id that many ships share weighs no
    more than others. Places at berths go first, as ships lie close together
    there. The rest meet in cubes of space, which have no seams at the poles or
    at 180 degrees: each place is once in its own cube, and once in every cube
    within reach, to be found by others.
    """
    places = places_per_slot(reports, slot_us).withColumn("_key", F.struct("MMSI", "slot"))
    at_berth = points_near_polygons(places, "_key", F.col("LONGITUDE"), F.col("LATITUDE"), berths, "id", radius=0.0)
    free = places.join(at_berth.select("_key").distinct(), "_key", "left_anti").drop("_key")

    def cube(axis: str, shift: float = 0.0) -> Column:
        return F.floor((F.col(f"_at.{axis}") + F.lit(shift)) / F.lit(CUBE_M)).cast("long")

    free = free.withColumn("_at", earth_position("LATITUDE", "LONGITUDE"))
    home = free.select("slot", F.struct("MMSI", "LONGITUDE", "LATITUDE").alias("a"), *[cube(c).alias(c) for c in "xyz"])
    # Room for rounding beside the distance itself.
    reach = math.ceil(within_m) + 1.0
    seen = free.select("slot", F.struct("MMSI", "LONGITUDE", "LATITUDE").alias("b"), "_at")
    for axis in "xyz":
        seen = seen.select("*", F.explode(F.sequence(cube(axis, -reach), cube(axis, reach))).alias(axis))
    distance = geodesic_distance(F.col("a.LATITUDE"), F.col("a.LONGITUDE"), F.col("b.LATITUDE"), F.col("b.LONGITUDE"))
    met = (
        home.join(seen.drop("_at"), ["slot", "x", "y", "z"])
        .where("a.MMSI < b.MMSI")
        .select(F.col("a.MMSI").alias("MMSI_1"), F.col("b.MMSI").alias("MMSI_2"), "slot", distance.alias("distance"))
        .where(F.col("distance") <= F.lit(within_m))
    )
    # Successive slots less their rank give the same number all along a run.
    run = F.col("slot") - F.row_number().over(Window.partitionBy("MMSI_1", "MMSI_2").orderBy("slot"))
    return (
        met.withColumn("_run", run)
        .groupBy("MMSI_1", "MMSI_2", "_run")
        .agg(F.min("slot").alias("first"), F.count("*").alias("slots"), F.min("distance").alias("min_distance_m"))
        .where(F.col("slots") >= min_slots)
        .select("MMSI_1", "MMSI_2", tm.from_epoch_micros(F.col("first") * F.lit(slot_us)).alias("first_slot"), "slots", "min_distance_m")
    )


# Jobs over a folder of tables -------------------------------------------------


def vessel_encounters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return vessel_encounters(t.ais_reports, t.port_polygons.where("not is_anchorage"))
