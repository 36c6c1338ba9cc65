"""Reports over position reports: speed quantiles, busiest stationary cells
and stationary clusters outside every known port (missing-port candidates)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import time as tm
from quayside.plans.calls import port_cover
from quayside.sources.tables import Tables

MOVING_SOG_MIN = 0.5
SOG_NA = 102.3
MIN_VESSELS = 3


def speed_quantiles(reports: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per ship type and month: moving reports and approximate median and 90th
    percentile of speed (rank error at most 1/accuracy of the group)."""
    moving = reports.where(
        (F.col("SOG") > MOVING_SOG_MIN) & (F.col("SOG") < SOG_NA) & F.col("SHIPANDCARGOTYPECODE").isNotNull()
    )
    q = F.percentile_approx("SOG", [0.5, 0.9], accuracy)
    return (
        moving.groupBy("SHIPANDCARGOTYPECODE", tm.month_start("TIMESTAMPUTC").alias("month"))
        .agg(F.count("*").alias("reports"), q.alias("_q"))
        .select("SHIPANDCARGOTYPECODE", "month", "reports", F.col("_q")[0].alias("sog_p50"), F.col("_q")[1].alias("sog_p90"))
    )


def stationary(reports: DataFrame) -> DataFrame:
    return reports.where((F.col("SOG") == 0) & F.col("h3_cell").isNotNull())


def busiest_cells(reports: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` cells by stationary reports. Counts are exact partial
    aggregates per cell; the top-k is a distributed take-ordered."""
    return (
        stationary(reports)
        .groupBy("h3_cell")
        .agg(F.count("*").alias("reports_approx"))
        .orderBy(F.col("reports_approx").desc(), F.col("h3_cell"))
        .limit(top)
    )


def stops_outside_ports(reports: DataFrame, polygons: DataFrame, min_vessels: int = MIN_VESSELS) -> DataFrame:
    """Cells with stationary reports outside every port cover, visited by at
    least ``min_vessels`` vessels."""
    port_cells = port_cover(polygons, reports=stationary(reports))
    s = (
        stationary(reports)
        .where((F.col("LATITUDE") != 91) & (F.col("LONGITUDE") != 181))
        .join(port_cells, "h3_cell", "left_anti")
        .dropDuplicates()
    )
    return (
        s.groupBy("h3_cell")
        .agg(
            F.count("*").alias("reports"),
            F.countDistinct("MMSI").alias("vessels"),
            F.min("TIMESTAMPUTC").alias("first_seen"),
            F.max("TIMESTAMPUTC").alias("last_seen"),
        )
        .where(F.col("vessels") >= min_vessels)
    )


# Jobs over a folder of tables -------------------------------------------------


def approx_speed_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speed_quantiles(Tables(spark, tables_dir).ais_reports)


def approx_busiest_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_cells(Tables(spark, tables_dir).ais_reports)


def stops_outside_ports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stops_outside_ports(t.ais_reports, t.port_polygons)
