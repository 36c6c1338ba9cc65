"""Whether vessels loaded or unloaded at a port, going by their draught."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.sequences import nearest_known
from quayside.operators.sizing import materialize
from quayside.plans.stays import area_cover, berth_stays
from quayside.sources.tables import Tables


def loading_at_ports(stays: DataFrame, reports: DataFrame) -> DataFrame:
    """Adds ``draught_before``, the vessel's last known draught before arrival,
    ``draught_after``, its first known one after departure, and ``cargo``:
    loaded, unloaded, unchanged, or null where a draught is missing.

    A draught of 0 is what transponders send when none was entered, so it is
    not known.
    """
    known = reports.where("MAXDRAUGHT <> 0")
    last = nearest_known(stays, known, ["MMSI"], "arrival", "TIMESTAMPUTC", "MAXDRAUGHT", "draught_before")
    first = nearest_known(stays, known, ["MMSI"], "departure", "TIMESTAMPUTC", "MAXDRAUGHT", "draught_after", later=True)
    before, after = F.col("draught_before"), F.col("draught_after")
    cargo = F.when(after > before, "loaded").when(after < before, "unloaded").when(after == before, "unchanged")
    return (
        stays.join(last, ["MMSI", "arrival"])
        .join(first, ["MMSI", "departure"])
        .withColumn("cargo", cargo)
    )


# Jobs over a folder of tables -------------------------------------------------


def loading_at_ports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    stays = materialize(berth_stays(t.ais_reports, area_cover(t.port_polygons, anchorage=False, reports=t.ais_reports)))
    return loading_at_ports(stays, t.ais_reports).select(
        "MMSI", "port_id", "arrival", "departure", "draught_before", "draught_after", "cargo"
    )
