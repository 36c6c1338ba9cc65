"""Where ships spend their time: hours per map cell, with the way between
reports filled in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import time as tm
from quayside.functions.labels import ship_type_label
from quayside.operators.sequences import chunk_of, with_previous
from quayside.operators.sizing import deal, tasks_for
from quayside.sources.tables import Tables

MAX_LEG_US = 2 * tm.HOUR_US
MAX_LEG_DEGREES = 1.0
CELLS_PER_DEGREE = 100
#: Most legs pass through a few cells, so a task holds some times as many sums.
REPORTS_PER_TASK = 100_000
ORDER = ["TIMESTAMPUTC", "LONGITUDE", "LATITUDE", "SHIPANDCARGOTYPECODE"]


def _crossings(a: Column, b: Column) -> Column:
    """The parts of the way from ``a`` to ``b`` at which it meets a whole number."""
    lo, hi = F.ceil(F.least(a, b)).cast("long"), F.floor(F.greatest(a, b)).cast("long")
    lines = F.when((a != b) & (lo <= hi), F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))
    return F.transform(lines, lambda line: (line - a) / (b - a))


def traffic_density(reports: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE, reports_per_task: int = REPORTS_PER_TASK) -> DataFrame:
    """``(month, category, row, col, hours)``: the time that vessels spent in
    each map cell, by the month and ship category of the report that a leg
    starts with.

    A leg joins two successive reports of a vessel that are at most two hours
    and one degree apart. It is cut where it passes from one cell to the next;
    each piece counts for the cell that holds its middle. Repeated reports make
    legs without duration, which add nothing.

    The number of tasks grows with the reports. Pieces are summed per vessel and
    hour where they arise, so that a busy cell does not burden the task it goes to.
    """
    tasks = tasks_for(reports, reports_per_task)
    placed = reports.where(F.col("LATITUDE").between(-90, 90) & F.col("LONGITUDE").between(-180, 180)).select("MMSI", *ORDER)
    placed = deal(placed.withColumn("hour", chunk_of("TIMESTAMPUTC")), tasks, "MMSI", "hour")
    legs = with_previous(placed.withColumn("_chunk", F.col("hour")), ["MMSI"], ORDER, ORDER, out="start")
    duration = tm.epoch_micros("TIMESTAMPUTC") - tm.epoch_micros("start.TIMESTAMPUTC")
    near = lambda c: F.abs(F.col(c) - F.col(f"start.{c}")) <= F.lit(MAX_LEG_DEGREES)
    legs = legs.where((duration > 0) & (duration <= F.lit(MAX_LEG_US)) & near("LATITUDE") & near("LONGITUDE"))
    grid = lambda c, origin: (F.col(c) + F.lit(origin)) * F.lit(cells_per_degree)
    legs = legs.select(
        "MMSI", "hour",
        tm.month_start("start.TIMESTAMPUTC").alias("month"),
        ship_type_label("start.SHIPANDCARGOTYPECODE").alias("category"),
        (duration / F.lit(float(tm.HOUR_US))).alias("hours"),
        grid("start.LATITUDE", 90.0).alias("y1"), grid("LATITUDE", 90.0).alias("y2"),
        grid("start.LONGITUDE", 180.0).alias("x1"), grid("LONGITUDE", 180.0).alias("x2"),
    )
    y1, y2, x1, x2 = (F.col(c) for c in ("y1", "y2", "x1", "x2"))
    ends = F.array(F.lit(0.0), F.lit(1.0))
    legs = legs.withColumn("cuts", F.array_sort(F.concat(ends, _crossings(y1, y2), _crossings(x1, x2))))
    pairs = F.zip_with(F.slice("cuts", F.lit(1), F.size("cuts") - 1), F.slice("cuts", F.lit(2), F.size("cuts") - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    pieces = legs.select("MMSI", "hour", "month", "category", "hours", "y1", "y2", "x1", "x2", F.explode(pairs).alias("p"))
    middle = (F.col("p.a") + F.col("p.b")) / 2
    pieces = pieces.where("p.b > p.a").select(
        "MMSI", "hour", "month", "category",
        F.floor(y1 + middle * (y2 - y1)).cast("long").alias("row"),
        F.floor(x1 + middle * (x2 - x1)).cast("long").alias("col"),
        ((F.col("p.b") - F.col("p.a")) * F.col("hours")).alias("hours"),
    )
    cell = ["month", "category", "row", "col"]
    hourly = pieces.groupBy("MMSI", "hour", *cell).agg(F.sum("hours").alias("hours"))
    return deal(hourly, tasks, *cell).groupBy(*cell).agg(F.sum("hours").alias("hours"))


# Jobs over a folder of tables -------------------------------------------------


def traffic_density_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic_density(Tables(spark, tables_dir).ais_reports)
