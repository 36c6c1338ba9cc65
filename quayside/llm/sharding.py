"""Reproducible shuffled shards whose places can be computed.

Rows are numbered, and a keyed permutation of the numbers 0 to n - 1 gives
each row its place in the shuffled order: place ``p`` is slot ``p // shards``
of shard ``p % shards``. So shard sizes differ by at most one row, and a
reader who knows the number of rows can compute where any row went, or with
the inverse which row lies in a slot.

The permutation is a Feistel network over pairs of digits, ``a * b >= n``;
places from ``n`` on are sent through it again until they fall below ``n``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.corpus import number_rows, read_corpus
from quayside.llm.spans import let
from quayside.operators.sizing import materialize

SHARDS = 40
SEED = 20_240_229
ROUNDS = 4

#: Times a place is sent through the network, at most. Up to 4,096 rows it
#: never takes more; beyond, each time fails with a chance below 1 in 64.
WALKS = 64


def _digits(rows: int) -> tuple[int, int]:
    a = math.isqrt(max(rows, 1) - 1) + 1
    return a, -(-max(rows, 1) // a)


def _walk(number: Column, rows: int, once) -> Column:
    """Applies ``once`` to ``number`` until the result is below ``rows``."""
    again = lambda at, time: F.when((time > 1) & (at < rows), at).otherwise(once(at))
    end = lambda at: F.when(at < rows, at).otherwise(F.raise_error(F.lit("the permutation did not end")).cast("long"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(WALKS)), number.cast("long"), again, end)


def permuted(number: Column, rows: int, seed: int = SEED) -> Column:
    """The place of row ``number`` (0 to ``rows - 1``) in the shuffled order."""
    a, b = _digits(rows)

    def once(x: Column) -> Column:
        pair = F.struct(F.floor(x / b).alias("l"), (x % b).alias("r"))
        for k in range(ROUNDS):
            pair = let(pair, lambda p, k=k: F.struct(F.pmod(p["l"] + F.pmod(F.xxhash64(p["r"], F.lit(seed + 2 * k)), F.lit(a)), F.lit(a)).alias("l"), p["r"].alias("r")))
            pair = let(pair, lambda p, k=k: F.struct(p["l"].alias("l"), F.pmod(p["r"] + F.pmod(F.xxhash64(p["l"], F.lit(seed + 2 * k + 1)), F.lit(b)), F.lit(b)).alias("r")))
        return let(pair, lambda p: p["l"] * b + p["r"])

    return _walk(number, rows, once)


def original(place: Column, rows: int, seed: int = SEED) -> Column:
    """The row number that ``permuted`` sends to ``place``."""
    a, b = _digits(rows)

    def once(x: Column) -> Column:
        pair = F.struct(F.floor(x / b).alias("l"), (x % b).alias("r"))
        for k in reversed(range(ROUNDS)):
            pair = let(pair, lambda p, k=k: F.struct(p["l"].alias("l"), F.pmod(p["r"] - F.pmod(F.xxhash64(p["l"], F.lit(seed + 2 * k + 1)), F.lit(b)), F.lit(b)).alias("r")))
            pair = let(pair, lambda p, k=k: F.struct(F.pmod(p["l"] - F.pmod(F.xxhash64(p["r"], F.lit(seed + 2 * k)), F.lit(a)), F.lit(a)).alias("l"), p["r"].alias("r")))
        return let(pair, lambda p: p["l"] * b + p["r"])

    return _walk(place, rows, once)


def shard_rows(df: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Adds ``number``, ``shard`` and ``slot`` to every row of ``df``.

    Shard sizes differ by at most one; slots count from 0 without gaps. The
    same rows and seed always give the same places. Nulls are values like any
    other; equal rows get places of their own; an empty table stays empty.
    Columns called ``number``, ``shard`` or ``slot`` must be renamed before.
    """
    taken = {"number", "shard", "slot"} & set(df.columns)
    if taken:
        raise ValueError(f"rename these columns first: {sorted(taken)}")
    stored = materialize(df.select(F.struct("*").alias("row")))
    rows = stored.count()
    place = number_rows(stored, rows).withColumn("place", permuted(F.col("number"), rows, seed))
    return place.select(
        "row.*",
        "number",
        (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).alias("slot"),
    )


def document_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    digests = read_corpus(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_rows(digests).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
