"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents are linked when theirs differ in at
most ``max_distance`` bits. The fingerprint is cut into so few segments that
two linked ones agree in some segment up to a single bit. Each segment is
indexed once for every bit left out of it, so linked fingerprints share at
least one index key and meet in an equality join, which checks the distance
before it gives out a pair.
"""

from __future__ import annotations

from itertools import pairwise, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.corpus import read_corpus
from quayside.operators.components import connected_components
from quayside.operators.sizing import materialize

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set if more than half of the text's word shingles have it set
    in their 64-bit hash. A-Z are lower-cased; words end at ASCII white space.
    A text without words has fingerprint 0, one with few words a single shingle."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1]
    shingles = map(joined.__getitem__, map(slice, starts.tolist(), ends[size - 1 :].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts))
    ones = np.zeros(BITS, np.int64)
    for part in np.split(hashes, range(65536, len(hashes), 65536)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed long with the same bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    return of(text)


def segments(max_distance: int) -> list[tuple[int, int]]:
    """First bit and end of each segment. ``max_distance`` differing bits leave
    one of them with at most one."""
    count = max_distance // 2 + 1
    edges = [BITS * i // count for i in range(count + 1)]
    return list(pairwise(edges))


def bit_mask(low: int, high: int, without: int | None = None) -> Column:
    """The bits from ``low`` to ``high - 1``, as a signed long."""
    mask = (1 << high) - (1 << low) - (0 if without is None else 1 << without)
    return F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("long")


def index_keys(bits: Column, max_distance: int = MAX_DISTANCE) -> Column:
    """For each segment and each bit left out of it, that bit's number and the
    rest of the segment."""
    return F.array(
        *[
            F.struct(F.lit(bit).cast("byte").alias("bit"), bits.bitwiseAND(bit_mask(low, high, bit)).alias("rest"))
            for low, high in segments(max_distance)
            for bit in range(low, high)
        ]
    )


def first_shared(differing: Column, bit: Column, max_distance: int) -> Column:
    """Whether ``bit`` marks the first of the index keys that two fingerprints
    share, given where they differ. So each pair is given out once."""
    chosen, earlier = F.lit(False), F.lit(True)
    for low, high in segments(max_distance):
        here = differing.bitwiseAND(bit_mask(low, high))
        chosen = chosen | (earlier & (bit >= low) & (bit < high) & ((here != 0) | (bit == low)))
        earlier = earlier & (F.bit_count(here) > 1)
    return chosen


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``(a, b)`` of ids whose fingerprints differ in 1 to
    ``max_distance`` bits, each once. ``prints`` has one row ``(bits, id)`` per
    fingerprint."""
    keyed = prints.select("bits", "id", F.explode(index_keys(F.col("bits"), max_distance)).alias("key"))
    one = keyed.select(F.col("key.bit").alias("bit"), F.col("key.rest").alias("rest"), "bits", "id")
    other = one.toDF("bit2", "rest2", "bits2", "id2")
    differing = F.col("bits").bitwiseXOR(F.col("bits2"))
    near = (F.col("bits") < F.col("bits2")) & (F.bit_count(differing) <= max_distance)
    same_key = (F.col("bit") == F.col("bit2")) & (F.col("rest") == F.col("rest2"))
    pairs = one.join(other, same_key & near & first_shared(differing, F.col("bit"), max_distance))
    return pairs.select(F.col("id").alias("a"), F.col("id2").alias("b"))


def duplicate_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``documents``.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest
    ``doc_id`` that links of near fingerprints lead to. Null and empty texts
    share fingerprint 0 and so form a group. A row without ``doc_id`` gets its
    group's ``component_id``, or null if no member has an id. Other columns of
    ``documents`` are ignored; an empty table gives an empty result.

    Documents with the same fingerprint enter the search once, so groups of
    exact copies cost nothing there.
    """
    prints = materialize(documents.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("bits")))
    distinct = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("id")))
    groups = connected_components(links(distinct.where("id is not null"), max_distance))
    named = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "bits", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of each group the row with the
    smallest ``doc_id`` stays, with all its columns. Rows without an id cannot
    stand for a group and stay; of rows that share an id one stays."""
    groups = materialize(duplicate_groups(documents).select("doc_id", "component_id"))
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = documents.join(copies, "doc_id", "left_anti").select(*documents.columns)
    if groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def near_duplicate_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return duplicate_groups(read_corpus(spark, tables_dir, "documents"))
