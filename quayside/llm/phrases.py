"""Phrases whose words stand together more often than apart.

Every run of up to three words is known by a fingerprint, the difference of
two prefix sums of a polynomial over the text's bytes, so a block of text is
hashed in a few array operations. A first pass counts the fingerprints of words
and pairs over the corpus. The frequent ones go into a filter of fixed size,
with which a second pass finds the places of phrases that can be frequent.
There each fingerprint keeps the place of one occurrence; the others are
compared with it in the text, and only then the phrase itself is cut out and
counted. So equal fingerprints of different phrases change no count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.corpus import read_corpus
from quayside.operators.sizing import materialize

LONGEST = 3
LEAST_COUNT = 10
TOP = 2_000

#: A phrase goes if a longer one around it has at least this share of its count.
COVERED_PERCENT = 50

#: Bits of the filter. A fuller filter lets more phrases through to the exact
#: count; it never holds one back.
FILTER_BITS = 27
PAGE_BITS = 1 << 16

#: Bytes hashed at a time. Blocks end where no phrase goes on.
BLOCK = 1_000_000

#: Fingerprints, and phrases, that a task adds up before it hands them on.
HELD = 1_000_000
HELD_PHRASES = 250_000

#: Groups that each pick their best phrases before a language's best are picked.
PICKING_GROUPS = 32

BASE = 0x9E3779B97F4A7C15
WORD_ENDS, PIECE_ENDS = b" \t", b".,;:!?\n\x0b\x0c\r"
LETTERS = bytes.maketrans(
    bytes(range(65, 91)) + WORD_ENDS + PIECE_ENDS, bytes(range(97, 123)) + b" " * len(WORD_ENDS) + b"\n" * len(PIECE_ENDS)
)


@cache
def _powers(base: int) -> np.ndarray:
    steps = np.full(2 * BLOCK, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. n - 1`` modulo 2 ** 64."""
    known = _powers(base)
    if n <= len(known):
        return known[:n]
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def blocks(texts: Iterable[str | None]) -> Iterator[bytes]:
    """The texts in lower case with single blanks between words and line ends
    between pieces, in blocks that cut no piece."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= BLOCK:
            yield from _cut("\n".join(held))
            held, size = [], 0
    yield from _cut("\n".join(held))


def _cut(text: str) -> Iterator[bytes]:
    data = text.encode("utf-8", "replace").translate(LETTERS)
    while b"  " in data:
        data = data.replace(b"  ", b" ")
    start = 0
    while start < len(data):
        end = data.find(b"\n", start + BLOCK)
        end = len(data) if end < 0 else end
        yield b"\n" + data[start:end] + b"\n"
        start = end


class Grams:
    """The words of a block, and the fingerprints of its runs of words."""

    def __init__(self, block: bytes, seed: int):
        self.bytes = np.frombuffer(block, np.uint8)
        n = len(block)
        self.prefix = np.zeros(n + 1, np.uint64)
        np.cumsum(self.bytes * powers(BASE, n), out=self.prefix[1:])
        self.back = powers(pow(BASE, -1, 1 << 64), n)
        self.seed = np.uint64(seed)
        apart = (self.bytes == 32) | (self.bytes == 10)
        edges = np.flatnonzero(apart[1:] != apart[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.next = (self.starts[1:] - self.ends[:-1] == 1) & (self.bytes[self.ends[:-1]] == 32)

    def first_words(self, length: int) -> np.ndarray:
        """Numbers of the words at which a run of ``length`` words begins."""
        n = len(self.starts) - length + 1
        whole = np.ones(max(n, 0), bool)
        for k in range(length - 1):
            whole &= self.next[k : k + len(whole)]
        return np.flatnonzero(whole)

    def fingerprints(self, first: np.ndarray, length: int) -> np.ndarray:
        start = self.starts[first]
        x = (self.prefix[self.ends[first + length - 1]] - self.prefix[start]) * self.back[start] + self.seed
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(29))


def same_text(text: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the ``lengths[i] > 0`` bytes at ``a[i]`` and at ``b[i]`` are equal."""
    if not len(a):
        return np.zeros(0, bool)
    begins = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    equal = text[np.repeat(a, lengths) + within] == text[np.repeat(b, lengths) + within]
    return np.logical_and.reduceat(equal, begins)


def count_texts(block: bytes, grams: Grams, first: np.ndarray, length: int, found: np.ndarray, counts: Counter) -> None:
    """Adds the phrases of ``length`` words that begin at ``first`` and have the
    fingerprints ``found``."""
    order = np.argsort(found, kind="stable")
    found, first = found[order], first[order]
    start, end = grams.starts[first], grams.ends[first + length - 1]
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    heads = np.flatnonzero(new)
    head = heads[np.cumsum(new) - 1]  # the occurrence that stands for each fingerprint
    alike = new | (end - start == end[head] - start[head])
    others = np.flatnonzero(alike & ~new)
    alike[others] = same_text(grams.bytes, start[others], start[head[others]], (end - start)[others])
    times = np.add.reduceat(alike.astype(np.int64), heads) if len(heads) else heads
    for s, e, n in zip(start[heads].tolist(), end[heads].tolist(), times.tolist(), strict=True):
        counts[block[s:e]] += n
    for i in np.flatnonzero(~alike).tolist():
        counts[block[start[i] : end[i]]] += 1


def _by_language(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, bytes, Grams]]:
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            for block in blocks(rows["text"]):
                yield lang, block, Grams(block, crc32(lang.encode("utf-8", "replace")) << 31)


def _fingerprint_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(fingerprint, n)`` of the words and pairs."""

    def added(held: list[np.ndarray]) -> pd.DataFrame:
        found, n = np.unique(np.concatenate(held), return_counts=True)
        return pd.DataFrame({"fingerprint": found.view(np.int64), "n": n})

    held, size = [], 0
    for _, _, grams in _by_language(batches):
        for length in range(1, LONGEST):
            held.append(grams.fingerprints(grams.first_words(length), length))
            size += len(held[-1])
        if size >= HELD:
            yield added(held)
            held, size = [], 0
    if held:
        yield added(held)


def frequent_filter(texts: DataFrame, least: int, bits: int) -> np.ndarray:
    """A bit for each value of a fingerprint's first ``bits`` bits, eight to a
    byte: whether a word or pair with such a fingerprint occurs ``least`` times.
    The driver gets it in ready pages, never the fingerprints."""
    counted = texts.mapInPandas(_fingerprint_counts, "fingerprint long, n long").groupBy("fingerprint").agg(F.sum("n").alias("n"))
    place = F.shiftrightunsigned("fingerprint", 64 - bits).alias("place")
    places = counted.where(F.col("n") >= least).select(place).distinct().withColumn("page", F.floor(F.col("place") / PAGE_BITS))
    size = min(PAGE_BITS, 1 << bits)

    def page(rows: pd.DataFrame) -> pd.DataFrame:
        set_bits = np.zeros(size, bool)
        set_bits[rows["place"].to_numpy() % PAGE_BITS] = True
        return pd.DataFrame({"page": rows["page"].iloc[:1], "bits": [np.packbits(set_bits, bitorder="little").tobytes()]})

    pages = np.zeros(((1 << bits) // size, size // 8), np.uint8)
    for row in places.groupBy("page").applyInPandas(page, "page long, bits binary").collect():
        pages[row["page"]] = np.frombuffer(row["bits"], np.uint8)
    return pages.ravel()


def passing(found: np.ndarray, filter_bytes: np.ndarray, bits: int) -> np.ndarray:
    place = found >> np.uint64(64 - bits)
    return filter_bytes[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def phrase_counts(documents: DataFrame, least: int = LEAST_COUNT, bits: int = FILTER_BITS) -> DataFrame:
    """``(lang, phrase, n)``: how often each word, and each run of two or three
    words, occurs in a language, if at least ``least`` times. The empty phrase
    has the number of all words."""
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    sent = texts.sparkSession.sparkContext.broadcast(frequent_filter(texts, least, bits))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, Counter] = {}

        def handed_on() -> Iterator[pd.DataFrame]:
            for lang, counts in held.items():
                yield pd.DataFrame({"lang": lang, "phrase": list(counts), "n": list(counts.values())})
            held.clear()

        for lang, block, grams in _by_language(batches):
            counts = held.setdefault(lang, Counter())
            counts[b""] += len(grams.starts)
            common = np.zeros(0, bool)  # whether the shorter run at a word can be frequent
            for length in range(1, LONGEST + 1):
                first = grams.first_words(length)
                if length > 1:
                    first = first[common[first] & common[first + 1]]
                found = grams.fingerprints(first, length)
                if length < LONGEST:
                    passed = passing(found, sent.value, bits)
                    first, found = first[passed], found[passed]
                    common = np.zeros(len(grams.starts) + 1, bool)
                    common[first] = True
                count_texts(block, grams, first, length, found, counts)
            if sum(map(len, held.values())) >= HELD_PHRASES:
                yield from handed_on()
        yield from handed_on()

    counted = texts.mapInPandas(count, "lang string, phrase binary, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= least) | (F.length("phrase") == 0)).withColumn("phrase", F.col("phrase").cast("string"))


def _cuts(phrase: Column) -> Column:
    """The two parts of a phrase, for each place where it can be cut."""

    def cut(k: Column) -> Column:
        first = F.array_join(F.slice(F.split(phrase, " "), F.lit(1), k), " ")
        return F.struct(k.alias("k"), first.alias("first"), F.substring(phrase, F.length(first) + 2, F.length(phrase)).alias("rest"))

    return F.transform(F.sequence(F.lit(1), F.size(F.split(phrase, " ")) - 1), cut)


def scored(counts: DataFrame) -> DataFrame:
    """``(lang, phrase, a, l, r, score)`` of the phrases of ``counts`` that no
    longer one covers. ``score`` is a million times a * a / (l * r), rounded
    down, at the cut where that is least."""
    phrases = counts.where(F.instr("phrase", " ") > 0)
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    parts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.inline(_cuts(F.col("phrase"))))
    parts = parts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    exact = lambda c: f"cast({c} as decimal(18, 0))"
    score = F.expr(f"({exact('a')} * {exact('a')} * 1000000) div ({exact('l')} * {exact('r')})")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("weakest")
    best = parts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    inner = F.array(*[_inner(F.col("phrase"), side) for side in (0, 1)])
    around = phrases.where(F.size(F.split("phrase", " ")) == LONGEST).select("lang", F.explode(inner).alias("phrase"), "n")
    covering = around.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    free = F.col("longer").isNull() | (100 * F.col("longer") < COVERED_PERCENT * F.col("a"))
    return best.join(covering, ["lang", "phrase"], "left").where(free).drop("longer")


def _inner(phrase: Column, side: int) -> Column:
    """A phrase without its last word (0) or its first one (1)."""
    return F.array_join(F.slice(F.split(phrase, " "), F.lit(1 + side), F.size(F.split(phrase, " ")) - 1), " ")


def frequent_phrases(documents: DataFrame, top: int = TOP, least: int = LEAST_COUNT, bits: int = FILTER_BITS) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of two or
    three words of each language by ``score``, then by count ``a``, then in
    byte order. ``l`` and ``r`` count the two parts of the phrase, ``n`` all
    words of the language.

    Words end at blanks and tabs, phrases also at ``.,;:!?`` and line ends; A-Z
    count as a-z. A null language is called ``und``. Null and empty texts have
    no words, repeated rows count each time, other columns are ignored. A
    language or table without frequent phrases gives no rows.
    """
    counts = materialize(phrase_counts(documents, least, bits))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    group = F.pmod(F.xxhash64("phrase"), F.lit(PICKING_GROUPS))
    within = Window.partitionBy("lang", "picking").orderBy(*best)
    picked = scored(counts).withColumn("picking", group).withColumn("rank", F.row_number().over(within)).where(F.col("rank") <= top)
    ranked = picked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    words = counts.where(F.length("phrase") == 0).select("lang", "n")
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def frequent_phrases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases that stand out in each language of the documents."""
    return frequent_phrases(read_corpus(spark, tables_dir, "documents"))
