"""The GeoJSON layers the port table is made from, as one typed table."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.geojson import read_feature_collection

#: Columns of the feature table besides ``layer`` and ``geometry``.
COLUMNS = {
    "id": "long", "name": "string", "country_code": "string", "is_anchorage": "boolean",
    "latitude": "double", "longitude": "double",
}

#: Per layer, the property that fills each column and is so named in its file.
PROPERTIES = {
    "port_polygons": {"id": "id", "country_code": "country_code", "is_anchorage": "is_anchorage"},
    "wpi_ports": {
        "id": "World Port Index Number", "name": "Main Port Name", "latitude": "Latitude", "longitude": "Longitude",
    },
    "cities": {"name": "name"},
    "land": {"id": "land_id"},
    "countries": {"country_code": "adm0_a3"},
}


def read_layer(spark: SparkSession, path: str, layer: str) -> DataFrame:
    """One row per feature of a layer's files; columns it lacks are null."""
    named = PROPERTIES[layer]
    features = read_feature_collection(spark, path, ", ".join(f"`{p}` {COLUMNS[c]}" for c, p in named.items()))
    columns = [(F.col(f"`{named[c]}`") if c in named else F.lit(None)).cast(t).alias(c) for c, t in COLUMNS.items()]
    return features.select(F.lit(layer).alias("layer"), *columns, "geometry")


def read_layers(spark: SparkSession, folder: str) -> DataFrame:
    """All layers of ``folder``, which holds ``<layer>.geojson`` for each."""
    return reduce(DataFrame.unionByName, [read_layer(spark, os.path.join(folder, f"{n}.geojson"), n) for n in PROPERTIES])
