"""Quality rules: counts that need no model, and a trained text classifier.

A document fails outright if it has too few words or repeats itself too much.
Of the rest, a calibrated model of hashed words and character n-grams, fitted
to labelled quality, keeps those it gives at least ``KEEP_FROM``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.corpus import read_corpus
from quayside.llm.hashed_text import TextModel, fit_on, words_of

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
KEEP_FROM = 0.5

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, evidence double"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three words found at least twice."""
    if len(words) < 4:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) > 1_000_000:  # keeps the products below within 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    runs = pairs[:-1] * len(number) + ids[2:]
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    hit = np.zeros(len(words), bool)
    starts = np.concatenate((order[1:][same], order[:-1][same]))
    for k in range(3):
        hit[starts + k] = True
    return int(hit.sum())


def measures(text: str | None, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, repeated words."""
    text = text or ""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def judge(documents: DataFrame, model: TextModel) -> DataFrame:
    """``(row, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    probability, base_failed, kept)`` for every row. Null and empty texts have
    no words and fail; other columns may be null and have any name."""

    @F.pandas_udf(MEASURES)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score = model.scorer()
        for texts in batches:
            rows = [(*measures(t, words), score(words)) for t in texts for words in [words_of(t)]]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in MEASURES.split(", ")])

    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    rows = documents.select(F.struct("*").alias("row"))
    found = rows.select("row", measured("row.text").alias("m")).select("row", "m.*")
    return found.select(
        *[c for c in found.columns if c != "evidence"],
        (1 / (1 + F.exp(-F.col("evidence")))).alias("probability"),
        failed.alias("base_failed"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= KEEP_FROM))


def document_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    documents = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_on(documents, read_corpus(spark, tables_dir, "labels"), F.col("quality") == 1)
    return judge(documents, model).select("row.doc_id", "*").drop("row")
