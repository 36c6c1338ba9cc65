"""Secrets in texts: assignments, access keys, long hexadecimal strings, and
strings that look random.

Two character Markov models, one of secrets and one of ordinary strings, are
counted from labelled samples. A long string whose transitions are much
likelier under the first model than under the second is reported as random.
Ordinary strings are the words of the documents and what people make of words:
names with underscores or hyphens, dated paths, and rulers.
Everything runs as Spark SQL expressions; only the two bounded tables of
transition counts reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.corpus import read_corpus
from quayside.llm.spans import Kind, listed, of_kind, with_spans

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Characters of strings that may be random; others do not occur in candidates.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"

#: Log-odds that a candidate is ordinary before its characters are looked at.
PRIOR = 10.0

#: Observations that the frequency of single characters counts for.
BACKOFF = 5.0

#: Names are made of every so many neighbouring words of a sample document.
EACH_PAIR = 16

#: Length of a ruler, such as a row of hyphens.
RULER = 30

#: Documents from which labelled samples are taken, at most.
SAMPLE_DOCUMENTS = 5_000

BASE_KINDS = [
    Kind(
        "assign",
        ASSIGNMENT,
        lambda value, before: F.when(F.length(F.regexp_extract(value, ASSIGNMENT, 2)) >= 6, 0.9).otherwise(0.0),
    ),
    Kind("access", r"AKIA[A-Z0-9]{16,}+", lambda value, before: F.lit(0.9)),
    Kind("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+", lambda value, before: F.lit(0.9)),
]

BASE = tuple(kind.name for kind in BASE_KINDS)


def labelled_samples(documents: DataFrame, max_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``(value, secret)`` from at most ``max_documents`` documents: what the
    fixed patterns find is secret; words, and names and paths made of two
    neighbouring words, are not."""
    ids = documents.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    sample = documents.select("doc_id", "text").join(F.broadcast(ids.distinct()), "doc_id")
    found = with_spans(sample, BASE_KINDS).select(F.explode("spans").alias("span"))
    secrets = found.select(F.regexp_extract("span.value", "[A-Za-z0-9+/_=-]+$", 0).alias("value"), F.lit(True).alias("secret"))
    words = sample.select(F.regexp_extract_all("text", F.lit(r"\b[A-Za-z]{4,}\b"), F.lit(0)).alias("words"))
    places = F.when(F.size("words") > 1, F.sequence(F.lit(1), F.size("words") - 1, F.lit(EACH_PAIR))).otherwise(F.array().cast("array<int>"))
    pairs = F.transform(places, lambda i: identifiers(F.get("words", i - 1), F.get("words", i)))
    rulers = F.array(*[F.repeat(F.lit(c), F.lit(RULER)) for c in "-=_+/"])
    ordinary = words.select(F.explode(F.concat("words", F.flatten(pairs), rulers)).alias("value"))
    return secrets.union(ordinary.select("value", F.lit(False)))


def identifiers(one: Column, other: Column) -> Column:
    """Names and paths as people form them from two words, with numbers as they
    occur in dates and versions."""
    number = F.pmod(F.xxhash64(one, other), F.lit(3650))
    day = F.date_format(F.date_add(F.lit("2015-01-01").cast("date"), number.cast("int")), "yyyy/MM/dd")
    joined = [F.concat(one, F.lit(sep), other) for sep in "_-/"]
    return F.array(*joined, F.concat(one, F.initcap(other)), F.concat(F.lit("/"), day, F.lit("/"), one, F.lit("-"), other), F.concat(one, F.lit("_v"), (number % 20).cast("string")))


def transition_ratios(samples: DataFrame) -> list[float]:
    """For each pair of characters the log of how much likelier the second
    follows the first in secrets than in ordinary words. What follows a rare
    character is taken from how often characters occur at all; without samples
    every ratio is 0."""
    pairs = samples.select(
        "secret",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.length("value") - 1, F.lit(1))),
                lambda i: F.substring(F.col("value"), i, F.lit(2)),
            )
        ).alias("pair"),
    )
    seen = pairs.where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")).groupBy("secret", "pair").count().collect()
    counts = {(r["secret"], r["pair"]): r["count"] for r in seen}
    chances = {}
    for secret in (True, False):
        single = {b: 0.5 + sum(counts.get((secret, a + b), 0) for a in ALPHABET) for b in ALPHABET}
        total = sum(single.values())
        for a in ALPHABET:
            row = [counts.get((secret, a + b), 0) + BACKOFF * single[b] / total for b in ALPHABET]
            chances |= {(secret, a + b): n / sum(row) for b, n in zip(ALPHABET, row, strict=True)}
    return [math.log(chances[True, a + b] / chances[False, a + b]) for a in ALPHABET for b in ALPHABET]


def random_kind(ratios: list[float]) -> Kind:
    """Long strings that the Markov models take for secrets."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")

    def score(value: Column, before: Column) -> Column:
        def add(total: Column, i: Column) -> Column:
            code = lambda at: F.instr(F.lit(ALPHABET), F.substring(value, at, F.lit(1))) - 1
            return total + F.element_at(table, (code(i) * len(ALPHABET) + code(i + 1) + 1).cast("int"))

        places = F.sequence(F.lit(1), F.length(value) - 1)
        return F.aggregate(places, F.lit(0.0), add, lambda total: 1 / (1 + F.exp(PRIOR - total)))

    return Kind("random", CANDIDATE, score)


def find_secrets(documents: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """``(row, spans)``: every row with its spans, each with kind, start, end,
    score and value. A string may be listed under several kinds. ``samples``
    (``value``, ``secret``) train the models; without them they are taken from
    ``documents``. Null and empty texts have no spans; other columns may be
    null and have any name; an empty table gives an empty result."""
    ratios = transition_ratios(labelled_samples(documents) if samples is None else samples)
    return with_spans(documents, [*BASE_KINDS, random_kind(ratios)])


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of secrets in every document."""
    found = find_secrets(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"))
    spans = F.col("spans")
    return found.select(
        "row.doc_id",
        *[F.size(of_kind(spans, k)).cast("long").alias(f"n_{k}") for k in BASE],
        F.sha2(listed(of_kind(spans, *BASE)), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )
