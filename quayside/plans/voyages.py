"""Voyages between ports, and whether ships went where they said.

A voyage lies between two successive stays of a vessel at different berth
ports. Its length is the difference of how far the vessel had come along its
track at the two stays, which is summed up in time chunks, so a transponder id
that many ships share is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import time as tm
from quayside.operators.sequences import chunk_of, islands, latest_known, with_previous, with_track_length
from quayside.operators.spatial import points_near_polygons
from quayside.plans.calls import port_calls, port_cover, stationary_reports
from quayside.plans.gazetteer import point_x, point_y
from quayside.plans.quality import clean_destination
from quayside.plans.stays import MAX_GAP_US, MIN_REPORTS, ORDER, area_cover
from quayside.sources.tables import Tables


def voyages(reports: DataFrame, cover: DataFrame, max_gap_us: int = MAX_GAP_US, min_reports: int = MIN_REPORTS) -> DataFrame:
    """One row per voyage: ``MMSI, from_port_id, to_port_id, departure, arrival,
    hours, distance_m``. Departure is the last report of the stay before,
    arrival the first one of the stay after. Reports without a valid position
    add nothing to the distance. ``cover`` has one port per cell at most."""
    r = reports.dropDuplicates().select("MMSI", *ORDER, "h3_cell").join(cover, "h3_cell", "left").drop("h3_cell")
    # Reports without vessel or time are on no voyage. The joins below would drop them
    # from some of their inputs only, and those without a port from others; with equal
    # inputs, the track lengths and the stays come from one shuffle of the reports.
    r = r.withColumn("_chunk", chunk_of(ORDER[0])).where(F.col("MMSI").isNotNull() & F.col("_chunk").isNotNull())
    tracked, chunks = with_track_length(r, ["MMSI"], [*ORDER, "port_id"], "LATITUDE", "LONGITUDE")
    runs = islands(
        tracked, ["MMSI"], ORDER, "port_id", max_gap_us, first_cols=["LONGITUDE", "LATITUDE", "_sailed"], last_cols=["_sailed"]
    ).where(F.col("rows") >= min_reports)
    before = lambda name: chunks.select("MMSI", F.col("_chunk").alias(f"_{name}"), F.col("before").alias(name))
    stays = (
        runs.select("*", chunk_of("start").alias("_to_first"), chunk_of("end").alias("_to_last"))
        .join(before("to_first"), ["MMSI", "_to_first"])
        .join(before("to_last"), ["MMSI", "_to_last"])
        .select(
            "MMSI", "port_id", "start", "end", "first.LONGITUDE", "first.LATITUDE",
            (F.col("to_first") + F.col("first._sailed")).alias("to_first"),
            (F.col("to_last") + F.col("last._sailed")).alias("to_last"),
        )
    )
    pairs = with_previous(stays, ["MMSI"], ["start", "LONGITUDE", "LATITUDE"], ["port_id", "end", "to_last"], out="left")
    return pairs.where(F.col("left.port_id") != F.col("port_id")).select(
        "MMSI",
        F.col("left.port_id").alias("from_port_id"),
        F.col("port_id").alias("to_port_id"),
        F.col("left.end").alias("departure"),
        F.col("start").alias("arrival"),
        ((tm.epoch_micros("start") - tm.epoch_micros("left.end")) / F.lit(float(tm.HOUR_US))).alias("hours"),
        (F.col("to_first") - F.col("left.to_last")).alias("distance_m"),
    )


def calls_against_destination(calls: DataFrame, reports: DataFrame, ports: DataFrame, wpi: DataFrame) -> DataFrame:
    """Adds to each port call the destination that the vessel had ``declared``
    by then, and whether it is a port-index name in or near the port
    (``as_declared``; null if nothing was declared)."""
    said = reports.select("MMSI", F.col("TIMESTAMPUTC").alias("TIMESTAMPUTC_PORTCALL"), clean_destination("DESTINATION").alias("declared"))
    declared = latest_known(calls, said, ["MMSI"], "TIMESTAMPUTC_PORTCALL", "declared")
    near = points_near_polygons(wpi, "world_port_index_number", point_x(), point_y(), ports, "id")
    names = wpi.select("world_port_index_number", clean_destination("main_port_name").alias("declared"))
    names = near.join(names, "world_port_index_number").select(F.col("id").alias("port_id"), "declared", F.lit(True).alias("named")).distinct()
    return (
        calls.join(declared, ["MMSI", "TIMESTAMPUTC_PORTCALL"])
        .join(names, ["port_id", "declared"], "left")
        .withColumn("as_declared", F.when(F.col("declared").isNotNull(), F.coalesce("named", F.lit(False))))
        .drop("named")
    )


# Jobs over a folder of tables -------------------------------------------------


def voyages_between_ports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return voyages(t.ais_reports, area_cover(t.port_polygons, anchorage=False, reports=t.ais_reports))


def calls_against_destination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    calls = port_calls(t.ais_reports, port_cover(t.port_polygons, reports=stationary_reports(t.ais_reports)))
    return calls_against_destination(calls, t.ais_reports, t.port_polygons, t.wpi_ports).select(
        "MMSI", "TIMESTAMPUTC_PORTCALL", "port_id", "prev_port_id", "declared", "as_declared"
    )
