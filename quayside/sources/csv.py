"""CSV sources and sinks: port-call logs and named port locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quayside import schemas

_NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

PORT_CALLS_CSV = T.StructType(
    [
        T.StructField("MMSI", T.LongType()),
        T.StructField("LONGITUDE", T.DoubleType()),
        T.StructField("LATITUDE", T.DoubleType()),
        T.StructField("SHIPANDCARGOTYPECODE", T.IntegerType()),
        T.StructField("TIMESTAMPUTC_PORTCALL", T.TimestampNTZType()),
        T.StructField("port_id", T.LongType()),
        T.StructField("prev_port_id", T.LongType()),
    ]
)


def write_port_calls_csv(calls: DataFrame, path: str) -> None:
    """Write port calls as CSV with a header row (microsecond times)."""
    (
        calls.write.mode("errorifexists")
        .option("header", True)
        .option("timestampNTZFormat", _NTZ_FORMAT)
        .csv(path)
    )


def read_port_calls_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read port calls written by :func:`write_port_calls_csv`."""
    return (
        spark.read.schema(PORT_CALLS_CSV)
        .option("header", True)
        .option("timestampNTZFormat", _NTZ_FORMAT)
        .csv(path)
    )


def read_call_records_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Logged port calls as CSV; the call time stays text (it mixes formats)."""
    return spark.read.schema(schemas.CALL_RECORDS).option("header", header).csv(path)


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    df.write.mode("errorifexists").option("header", header).csv(path)


def read_locations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Named port points as a headerless CSV: name, longitude, latitude.
    Values are kept as typed (names are not trimmed)."""
    return (
        spark.read.schema(schemas.PORT_LOCATIONS)
        .option("header", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_locations_csv(points: DataFrame, path: str) -> None:
    """Named port points as a headerless CSV, values written as they are."""
    (
        points.select("name", "longitude", "latitude")
        .write.mode("errorifexists")
        .option("header", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
