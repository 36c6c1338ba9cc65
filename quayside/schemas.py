"""Declared schemas of every input table; readers apply them instead of
inferring types."""

from __future__ import annotations

from pyspark.sql import types as T

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(VERTEX)
GEOMETRY = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("parts", T.ArrayType(T.ArrayType(RING))),
    ]
)

AIS_COLUMNS = [
    "MMSI",
    "TIMESTAMPUTC",
    "LATITUDE",
    "LONGITUDE",
    "h3_cell",
    "SOG",
    "COG",
    "TRUEHEADING",
    "ROT",
    "NAVSTATUSCODE",
    "SHIPANDCARGOTYPECODE",
    "MAXDRAUGHT",
    "DESTINATION",
]

AIS_REPORTS = T.StructType(
    [
        T.StructField("MMSI", T.LongType()),
        T.StructField("TIMESTAMPUTC", T.TimestampNTZType()),
        T.StructField("LATITUDE", T.DoubleType()),
        T.StructField("LONGITUDE", T.DoubleType()),
        T.StructField("h3_cell", T.LongType()),
        T.StructField("SOG", T.DoubleType()),
        T.StructField("COG", T.DoubleType()),
        T.StructField("TRUEHEADING", T.DoubleType()),
        T.StructField("ROT", T.DoubleType()),
        T.StructField("NAVSTATUSCODE", T.LongType()),
        T.StructField("SHIPANDCARGOTYPECODE", T.IntegerType()),
        T.StructField("MAXDRAUGHT", T.DoubleType()),
        T.StructField("DESTINATION", T.StringType()),
    ]
)

AIS_MESSAGES = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("kafka_timestamp", T.TimestampNTZType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

PORT_POLYGONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("is_anchorage", T.BooleanType()),
        T.StructField("geometry", GEOMETRY),
    ]
)

WPI_PORTS = T.StructType(
    [
        T.StructField("world_port_index_number", T.LongType()),
        T.StructField("main_port_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("geometry", GEOMETRY),
    ]
)

CITIES = T.StructType([T.StructField("name", T.StringType()), T.StructField("geometry", GEOMETRY)])

LAND = T.StructType([T.StructField("land_id", T.LongType()), T.StructField("geometry", GEOMETRY)])

COUNTRIES = T.StructType([T.StructField("adm0_a3", T.StringType()), T.StructField("geometry", GEOMETRY)])

PORT_LOCATIONS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
    ]
)

CALL_RECORDS = T.StructType(
    [
        T.StructField("MMSI", T.LongType()),
        T.StructField("LONGITUDE", T.DoubleType()),
        T.StructField("LATITUDE", T.DoubleType()),
        T.StructField("SHIPANDCARGOTYPECODE", T.IntegerType()),
        T.StructField("TIMESTAMPUTC_PORTCALL", T.StringType()),
        T.StructField("port_id", T.LongType()),
        T.StructField("prev_port_id", T.LongType()),
    ]
)

TABLES = {
    "ais_reports": AIS_REPORTS,
    "ais_messages": AIS_MESSAGES,
    "port_polygons": PORT_POLYGONS,
    "wpi_ports": WPI_PORTS,
    "cities": CITIES,
    "land": LAND,
    "countries": COUNTRIES,
    "port_locations": PORT_LOCATIONS,
    "call_records": CALL_RECORDS,
}
