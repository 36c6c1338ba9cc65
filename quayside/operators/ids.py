"""Consecutive ids in key order without a single-partition window.

``row_number()`` over the whole table moves every row into one task. Here
rows are numbered within ranges of the key (one window partition per
range), each range's offset is the running total of the counts of the
ranges before it (one row per range, so a tiny table), and id = start +
offset + number within the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_ids(df: DataFrame, key: str, start: int, out: str = "id", range_width: int = 1024) -> DataFrame:
    """Adds ``out`` = ``start``, ``start + 1``, ... in ascending ``key`` order
    (``key`` an integer column with unique values)."""
    d = df.withColumn("_range", F.floor(F.col(key) / F.lit(range_width)).cast("long"))
    d = d.withColumn("_rn", F.row_number().over(Window.partitionBy("_range").orderBy(key)))
    counts = d.groupBy("_range").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).select("_range", F.coalesce("_before", F.lit(0)).alias("_before"))
    d = d.join(offsets, "_range")
    return d.withColumn(out, (F.lit(start) + F.col("_before") + F.col("_rn") - 1).cast("long")).drop(
        "_range", "_rn", "_before"
    )
