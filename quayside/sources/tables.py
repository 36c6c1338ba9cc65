"""Parquet table access with declared schemas.

A table folder holds one ``<name>.parquet`` per table (a file or a folder of
part files). Each reader applies the schema from ``quayside.schemas`` so that
types never depend on inference.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quayside import schemas


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


class Tables:
    """The tables of one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
