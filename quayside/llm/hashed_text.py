"""A linear text model over hashed word and character n-gram features.

A document's vector is the mean of its words' features: the word itself and
character n-grams from its start and end, each hashed to one of ``BUCKETS``
weights. A word equal to the one before it counts as a feature of
its own. Because the score of a document is a mean over its words, scoring
needs one weight sum per distinct word, which workers remember.

The model is a logistic regression fitted on a bounded sample of labelled
documents, then calibrated on a held-out fifth of the sample so that its
outputs are probabilities (Platt scaling).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 17
MASK = BUCKETS - 1
REPEATED = 0  # bucket of the "same word again" feature
SCALE = 30.0  # puts means of rare features in the range of the intercept
REMEMBERED_WORDS = 300_000

#: Features found in fewer training documents get no weight.
LEAST_DOCUMENTS = 3

# Documents used for fitting, at most; labelled rows beyond it are not needed.
MAX_TRAINING_ROWS = 8_000


def word_buckets(word: bytes) -> list[int]:
    low = word.lower()
    parts = (b"=" + low, b"^" + low[:4], b"^" + low[:6], b"^" + low[:8], b"<" + word[:2], b">" + word[-2:])
    return [crc32(p) & MASK for p in parts]


def document_vector(text: str | None) -> tuple[list[int], list[float]]:
    """Bucket numbers and values of one document; no words, no features."""
    words = words_of(text)
    if not words:
        return [], []
    sums: Counter[int] = Counter()
    for word, times in Counter(words).items():
        for b in word_buckets(word):
            sums[b] += times
    sums[REPEATED] += sum(a == b for a, b in pairwise(words))
    return list(sums), [SCALE * v / len(words) for v in sums.values()]


@dataclass(frozen=True)
class TextModel:
    weights: np.ndarray  # per bucket, calibrated
    intercept: float

    def scorer(self) -> Callable[[list[bytes]], float]:
        """A function from a document's words to its calibrated log-odds of the
        positive label. It remembers the scores of words, up to a bound."""
        weights = self.weights.tolist()
        known: dict[bytes, float] = {}

        def score(words: list[bytes]) -> float:
            total = 0.0
            for word in words:
                w = known.get(word)
                if w is None:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    w = known[word] = sum(map(weights.__getitem__, word_buckets(word)))
                total += w
            total += weights[REPEATED] * sum(map(bytes.__eq__, words, words[1:]))
            return self.intercept + SCALE * total / max(1, len(words))

        return score


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, split at ASCII white space; null has none."""
    return (text or "").encode("utf-8", "replace").split()


def _descend(rows, cols, vals, y, n_cols: int, penalty: float, passes: int, batch: int) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient steps over batches of documents, with a
    rate of its own for each weight. ``rows`` must be sorted."""
    w, b = np.zeros(n_cols), 0.0
    m, v, mb, vb, t = np.zeros(n_cols), np.zeros(n_cols), 0.0, 0.0, 0
    starts = list(range(0, len(y), batch))
    edges = np.searchsorted(rows, [*starts, len(y)])
    for number in range(passes):
        rate = 0.1 * (1 - number / passes)
        for start, (i, j) in zip(starts, pairwise(edges)):
            t += 1
            own, c, x = rows[i:j] - start, cols[i:j], vals[i:j]
            n = min(batch, len(y) - start)
            z = np.bincount(own, x * w[c], n) + b
            err = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[start : start + n]) / n
            g, gb = np.bincount(c, x * err[own], n_cols) + penalty * w, err.sum()
            m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
            mb, vb = 0.9 * mb + 0.1 * gb, 0.99 * vb + 0.01 * gb * gb
            a, c2 = 1 - 0.9**t, 1 - 0.99**t
            w = w - rate * (m / a) / (np.sqrt(v / c2) + 1e-6)
            b = b - rate * (mb / a) / (np.sqrt(vb / c2) + 1e-6)
    return w, float(b)


def fit(vectors: list[tuple[list[int], list[float]]], labels: list[int], passes: int = 80) -> TextModel:
    """Fits and calibrates the model. Every fifth vector is held out for the
    calibration. With a single class in ``labels`` the model is a constant."""
    y = np.asarray(labels, float)
    if not len(y) or y.min() == y.max():
        rate = (y.sum() + 1) / (len(y) + 2)
        return TextModel(np.zeros(BUCKETS), float(np.log(rate / (1 - rate))))
    held = np.arange(len(y)) % 5 == 4
    if not 0 < y[held].sum() < held.sum():
        held[:] = True
    columns = [np.asarray(c, np.int32) for c, _ in vectors]
    documents = np.zeros(BUCKETS, np.int32)
    for c in columns:
        documents[c] += 1
    # Rare features are left out before the rest is joined, which saves memory.
    common = [documents[c] >= LEAST_DOCUMENTS for c in columns]
    rows = np.repeat(np.arange(len(y), dtype=np.int32), [np.count_nonzero(k) for k in common])
    cols = np.concatenate([c[k] for c, k in zip(columns, common)])
    vals = np.concatenate([np.asarray(v, np.float32)[k] for (_, v), k in zip(vectors, common)])
    used = ~held if (~held).any() else held
    keep = used[rows]
    number = (np.cumsum(used) - 1).astype(np.int32)
    w, b = _descend(number[rows[keep]], cols[keep], vals[keep], y[used], BUCKETS, 1e-6, passes, 500)
    keep = held[rows]
    z = (np.bincount(rows[keep], vals[keep] * w[cols[keep]], len(y)) + b)[held]
    idx = np.arange(held.sum())
    slope, shift = _descend(idx, np.zeros(len(idx), int), z / 10, y[held], 1, 1e-3, 400, len(idx))
    return TextModel(w * slope[0] / 10, b * slope[0] / 10 + shift)


def fit_on(documents: DataFrame, labels: DataFrame, label: Column, max_rows: int = MAX_TRAINING_ROWS) -> TextModel:
    """Fits ``label`` (a condition on ``labels``) from the documents' texts.

    At most ``max_rows`` labelled documents are used, those whose hashed id is
    smallest. One task fits their feature vectors; the driver gets the weights.
    """
    chosen = (
        labels.select("doc_id", label.cast("int").alias("y"))
        .where(F.col("doc_id").isNotNull() & F.col("y").isNotNull())
        .orderBy(F.xxhash64("doc_id"), "doc_id", "y")
        .limit(max_rows)
    )
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def vectors(batches):
        for batch in batches:
            made = [(np.asarray(c, np.int32), np.asarray(v, np.float32)) for c, v in map(document_vector, batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "y": batch["y"], "cols": [c for c, _ in made], "vals": [v for _, v in made]})

    def train(batches):
        got = pd.concat([pd.DataFrame(columns=["doc_id", "y", "cols", "vals"]), *batches])
        got = got.sort_values(["doc_id", "y"], kind="stable")
        model = fit(list(zip(got["cols"], got["vals"], strict=True)), got["y"].tolist())
        yield pd.DataFrame({"weights": [model.weights.astype("<f8").tobytes()], "intercept": [model.intercept]})

    made = rows.mapInPandas(vectors, "doc_id long, y int, cols array<int>, vals array<float>")
    fitted = made.repartition(1).mapInPandas(train, "weights binary, intercept double").first()
    if fitted is None:
        return fit([], [])
    return TextModel(np.frombuffer(fitted["weights"], "<f8"), fitted["intercept"])


def logit_column(model: TextModel, text: Column) -> Column:
    """Calibrated log-odds of each text, scored in Arrow batches.

    Marked as not deterministic, so that a filter on the score does not make
    Spark score each text a second time in a worker of its own.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = model.scorer()
        for texts in batches:
            yield pd.Series([of(words_of(t)) for t in texts], dtype="float64")

    return score.asNondeterministic()(text)
