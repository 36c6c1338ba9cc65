"""An archive of position reports, stored by calendar day."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions import time as tm


def write_days(reports: DataFrame, path: str) -> None:
    """Adds reports to the archive, each under its own UTC day
    (``day=2021-03-04``). Small days get one file, large ones several."""
    reports.withColumn("day", tm.utc_day("TIMESTAMPUTC")).hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)


def read_years(spark: SparkSession, path: str, years: Iterable[int]) -> DataFrame:
    """The reports of the chosen calendar years, with ``year``. Files of other
    years are not opened; a year without reports gives no rows."""
    columns = schemas.AIS_REPORTS.fieldNames()
    stored = spark.read.schema(f"{schemas.AIS_REPORTS.toDDL()}, day date").parquet(path)
    year = F.year("day")
    return stored.where(year.isin(*years)).select(*columns, year.alias("year"))
