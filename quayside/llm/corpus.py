"""Reading the text tables and numbering rows without one task seeing them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

#: Rows that one window partition numbers, about.
CHUNK_ROWS = 200_000


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def number_rows(df: DataFrame, total: int, within: str | None = None, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Adds ``number`` = 0, 1, 2, ... over all rows, or over the rows of each
    value of ``within``.

    The number depends on the rows' values alone, so a repeated run or a
    recomputed task gives the same ones. Rows are dealt by a hash of their
    values into chunks of about ``chunk_rows``; each chunk is numbered by
    itself and starts where the ones before it end. ``df`` is read twice, so
    it should be stored, and wide rows need smaller chunks. Equal rows take neighbouring numbers.
    """
    keys = ["_chunk"] + ([within] if within else [])
    chunks = total // chunk_rows + 1
    names = df.columns
    dealt = df.withColumn("_chunk", F.pmod(F.xxhash64(*names), F.lit(chunks)))
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    if within:
        before = Window.partitionBy(within).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*keys).agg(F.count("*").alias("_rows")).select(
        *keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")
    )
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*names)) - 1
    numbered = dealt.withColumn("_place", place).join(starts, keys)
    return numbered.select(*names, (F.col("_start") + F.col("_place")).alias("number"))
