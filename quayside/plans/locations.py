"""Named port locations: load a headerless CSV, derive each point's grid
cell at resolution 10, and append to a stored table kept ordered by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import grid
from quayside.sources import csv as csv_io

RESOLUTION = 10


def index_points(points: DataFrame, resolution: int = RESOLUTION) -> DataFrame:
    """Adds ``h3_cell``, the grid cell of (longitude, latitude)."""
    return points.withColumn("h3_cell", grid.cell_of("longitude", "latitude", resolution))


def write_sorted_table(df: DataFrame, path: str, key: str = "name") -> None:
    """Appends ``df`` to the Parquet table at ``path``, range-partitioned and
    sorted by ``key`` so that files hold disjoint, ordered name ranges."""
    df.repartitionByRange(key).sortWithinPartitions(key).write.mode("append").parquet(path)


def load_port_locations(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Read the CSV with its declared schema, add cells, append to the table
    and return the stored table."""
    points = csv_io.read_locations_csv(spark, csv_path)
    write_sorted_table(index_points(points), table_path)
    return spark.read.parquet(table_path).select("name", "longitude", "latitude", "h3_cell")
