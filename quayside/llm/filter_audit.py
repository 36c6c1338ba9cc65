"""What each of several filters removes, for every order of applying them.

A document is described by the set of filters that it fails, a bit each. The
documents of a part are first counted by that set, so at most 32 cells are left
of a part, however many documents it has. Each cell then walks through all
orders; its results, weighted with its counts, are added up place by place.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.corpus import read_corpus
from quayside.llm.spans import let
from quayside.operators.sizing import materialize

FEWEST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SYMBOLS = "[#$%&*|]"
BLANK = r"[\x20\x09-\x0D]+"

#: Few words; few distinct words; many capitals; symbols; a copy of an earlier text.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

RESULTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failed_by_text(text: Column) -> Column:
    """Bits of the filters A to D that a text fails."""
    words = F.array_remove(F.split(text, BLANK), "")
    counted = let(words, lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]++", ""))

    def bits(n: Column) -> Column:
        fails = [
            n["all"] < FEWEST_WORDS,
            100 * n["distinct"] < LEAST_DISTINCT_PERCENT * n["all"],
            100 * capitals.cast("long") > MOST_CAPITALS_PERCENT * F.length(text),
            text.rlike(SYMBOLS),
        ]
        return reduce(Column.__add__, [F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)])

    return let(counted, bits)


def mask_cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, mask, n, good, toxic)``: documents, and labelled ones among them,
    by language and failed filters."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        failed_by_text(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flag = lambda c: F.coalesce(F.col(c), F.lit(False)).cast("long").alias(c)
    rows = materialize(rows.join(known, "doc_id", "left").select("doc_id", "part", "mask", "digest", flag("good"), flag("toxic")))
    # Of equal texts all but one are copies: count all as copies, then take one back.
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "part", "mask", "good", "toxic")).alias("first")
    firsts = rows.groupBy("digest").agg(first).select("first.*")
    cells = lambda df, mask, sign: df.groupBy("part", mask.alias("mask")).agg(
        *[(sign * F.sum(c)).alias(name) for name, c in (("n", F.lit(1)), ("good", F.col("good")), ("toxic", F.col("toxic")))]
    )
    mask = F.col("mask")
    added = cells(rows, mask + COPY, 1).unionByName(cells(firsts, mask + COPY, -1)).unionByName(cells(firsts, mask, 1))
    return added.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")]).where("n > 0")


def walked(orders: Column, filters: str) -> Column:
    """The results of a cell (columns ``mask``, ``n``, ``good``, ``toxic``) for
    every order and step, in one array."""
    none = F.array().cast(f"array<struct<{','.join(f'{c}:bigint' for c in RESULTS)}>>")

    def step(order: Column):
        def go(state: Column, at: Column) -> Column:
            bit = F.expr("1").cast("long") * F.pow(F.lit(2), F.instr(F.lit(filters), F.substring(order, at, 1)) - 1).cast("long")
            fails = F.col("mask").bitwiseAND(bit) != 0
            there = state["there"]
            if_so = lambda met, n: F.when(met, F.col(n)).otherwise(F.lit(0)).cast("long")
            now = (
                if_so(there & ~fails, "n"), if_so(there & fails, "n"), if_so(~there & fails, "n"),
                if_so(F.col("mask") == bit, "n"), if_so(there & fails, "good"), if_so(there & fails, "toxic"),
            )
            made = F.struct(*[v.alias(c) for c, v in zip(RESULTS, now, strict=True)])
            return F.struct((there & ~fails).alias("there"), F.concat(state["made"], F.array(made)).alias("made"))

        return go

    start = F.struct(F.lit(True).alias("there"), none.alias("made"))
    steps = F.sequence(F.lit(1), F.lit(len(filters)))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(steps, start, step(order), lambda s: s["made"])))


def filter_interactions(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row for each ``part``, ``filter_order`` and ``step`` from the cells
    ``(part, mask, n, good, toxic)``, where bit i of ``mask`` is set if filter
    ``filters[i]`` fails.

    ``removed`` documents go at this step and ``kept`` ones stay after it;
    ``redundant`` ones fail but went earlier; ``unique_fails`` fail no other
    filter; ``good_lost`` and ``toxic_lost`` are labelled ones among the
    removed. ``shapley`` adds up what the step's filter removes in all orders.
    The orders are n! for n filters, so this is for a handful of them.
    """
    names = ["".join(p) for p in permutations(filters)]
    orders = F.lit(names)
    add = lambda x, y: F.zip_with(x, y, lambda a, b: F.struct(*[(a[c] + b[c]).alias(c) for c in RESULTS]))
    # A part has a cell for each set of filters at most, so this list is short.
    lists = cells.select("part", walked(orders, filters).alias("made")).groupBy("part").agg(F.collect_list("made").alias("lists"))
    total = F.aggregate(F.slice("lists", 2, 1 << len(filters)), F.get("lists", 0), add)
    rows = lists.select("part", F.posexplode(total).alias("at", "made")).select(
        "part",
        F.get(orders, F.floor(F.col("at") / len(filters)).cast("int")).alias("filter_order"),
        (F.col("at") % len(filters) + 1).cast("int").alias("step"),
        "made.*",
    )
    own = Window.partitionBy("part", F.expr("substring(filter_order, step, 1)"))
    return rows.withColumn("shapley", F.sum("removed").over(own))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`filter_interactions` of the five filters, for each language.

    Null texts count as empty, a null language as an empty name. Of documents
    with equal texts the one with the smallest id is no copy, one of them if
    ids repeat. Documents without a label are neither good nor toxic; other
    columns are ignored; an empty table gives no rows.
    """
    return filter_interactions(mask_cells(documents, labels))


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the filters of a corpus depend on their order."""
    return audit_filters(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "labels"))
