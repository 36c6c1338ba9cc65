"""Finding patterns in texts with their positions, as Spark SQL expressions.

Positions count characters (code points) from 0; an end is exclusive. Work is
linear in the text: patterns must not backtrack over long runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before and after a match that may hold words about it.
CONTEXT = 40

#: Matches whose score is below this are dropped.
THRESHOLD = 0.5

BLOCK = 256

SPAN = "array<struct<start:int,rank:int,end:int,kind:string,score:double,value:string>>"


@dataclass(frozen=True)
class Kind:
    """A kind of span: its pattern, and the score of a match from its text
    and the lower-cased words just before and after it."""

    name: str
    pattern: str
    score: Callable[[Column, Column], Column]


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array of integers ``combine`` of all values before
    it, from 0. Blocks are combined by themselves first, so very many stay cheap."""
    empty = F.array().cast("array<int>")

    def within(block: Column, start: Column) -> Column:
        state = F.struct(start.alias("at"), empty.alias("out"))
        add = lambda s, n: F.struct(combine(s["at"], n).alias("at"), F.concat(s["out"], F.array(s["at"])).alias("out"))
        return F.aggregate(block, state, add)

    def one_block(state: Column, number: Column) -> Column:
        done = within(F.slice(values, number * BLOCK + 1, F.lit(BLOCK)), state["at"])
        return let(done, lambda d: F.struct(d["at"].alias("at"), F.concat(state["out"], d["out"]).alias("out")))

    blocks = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int"))
    return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), empty.alias("out")), one_block, lambda s: s["out"])


def in_blocks(text: Column) -> Column:
    """The text cut into ``BLOCK`` characters each, so that a place in it is
    found without counting from the start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}+"), F.lit(0))


def between(blocks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a text that is cut into ``blocks``."""
    first, last = F.floor(start / BLOCK).cast("int"), F.floor(end / BLOCK).cast("int")
    block = lambda at: F.coalesce(F.get(blocks, at), F.lit(""))
    # Cutting a slice out takes time with the whole array, so near ends do without.
    near = F.when(last == first, block(first)).otherwise(F.concat(block(first), block(last)))
    part = F.when(last <= first + 1, near).otherwise(F.array_join(F.slice(blocks, first + 1, last - first + 1), ""))
    return F.substring(part, start % BLOCK + 1, end - start)


def around(blocks: Column, start: Column, end: Column) -> Column:
    """The lower-cased ``CONTEXT`` characters before and after a place in a text
    that is cut into ``blocks``, whatever else was found there."""

    def cut(at: Column, length: Column) -> Column:
        block = F.floor(at / BLOCK).cast("int")
        both = F.concat(F.coalesce(F.get(blocks, block), F.lit("")), F.coalesce(F.get(blocks, block + 1), F.lit("")))
        return F.substring(both, at % BLOCK + 1, length)

    first = F.greatest(start - CONTEXT, F.lit(0))
    return F.lower(F.concat_ws("\n", cut(first, start - first), cut(end, F.lit(CONTEXT))))


def _scored(kind: Kind, rank: int, values: Column, gaps: Column, blocks: Column) -> Column:
    """The spans of one kind from its matches and the texts around them."""
    lengths = F.zip_with(values, F.slice(gaps, F.lit(1), F.size(values)), lambda v, g: F.length(v) + F.length(g))
    joined = F.arrays_zip(values.alias("value"), gaps.alias("gap"), running(lengths, Column.__add__).alias("at"))

    def span(m: Column) -> Column:
        start = m["at"] + F.length(m["gap"])
        end = start + F.length(m["value"])
        return F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(kind.name).alias("kind"),
            kind.score(m["value"], around(blocks, start, end)).alias("score"),
            m["value"].alias("value"),
        )

    spans = F.transform(F.slice(joined, F.lit(1), F.size(values)), span)
    good = F.filter(spans, lambda s: s["score"] >= THRESHOLD)
    return F.when(F.size(values) > 0, good).otherwise(F.array().cast(SPAN))


def with_spans(documents: DataFrame, kinds: list[Kind]) -> DataFrame:
    """``(row, spans)``: each row of ``documents`` as a struct, whatever its
    columns are called, and the spans found in its ``text`` by start, then in
    the order of ``kinds``. A null or empty text has none."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    df = documents.select(F.struct("*").alias("row"))
    names = [str(i) for i in range(len(kinds))]
    values = [F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)).alias(f"v{i}") for i, k in zip(names, kinds)]
    df = df.select("row", *values)
    # The texts between matches are only cut out where there are matches.
    gaps = [F.when(F.size(f"v{i}") > 0, F.split(text, k.pattern, -1)).alias(f"g{i}") for i, k in zip(names, kinds)]
    matched = reduce(or_, [F.size(f"v{i}") > 0 for i in names])
    blocks = F.when(matched, in_blocks(text)).alias("blocks")
    df = df.select("*", *gaps, blocks)
    found = [_scored(k, int(i), F.col(f"v{i}"), F.col(f"g{i}"), F.col("blocks")) for i, k in zip(names, kinds)]
    return df.select("row", F.array_sort(F.concat(*found)).alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span, or run of overlapping spans, replaced by the
    name of its first kind, such as ``<EMAIL>``."""
    ends = F.transform(spans, lambda s: s["end"])
    placed = F.zip_with(spans, running(ends, F.greatest), lambda s, done: F.struct(done.alias("done"), s["start"], s["kind"]))
    first = F.filter(placed, lambda p: p["start"] >= p["done"])

    def cut(blocks: Column) -> Column:
        kept = lambda p: F.concat(between(blocks, p["done"], p["start"]), F.lit("<"), F.upper(p["kind"]), F.lit(">"))
        return F.concat(F.array_join(F.transform(first, kept), ""), between(blocks, F.array_max(ends), F.size(blocks) * BLOCK))

    return F.when(F.size(spans) > 0, let(in_blocks(text), cut)).otherwise(text)
