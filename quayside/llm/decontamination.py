"""Finding benchmark passages in training documents.

A benchmark item is looked for by its windows: every run of ``WINDOW`` words,
or the whole item if it is shorter. A document that contains a window contains
its rarest word, so only that word is looked up (the prefix a set join needs
when all of the window must be found). A hit gives the place where the window
would start; it must fit in the document, and is then compared word by word.
Rarity is counted over all documents.

The benchmark is read in blocks of bounded size, each sent to all executors,
so it may be larger than any machine's memory.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.corpus import read_corpus
from quayside.operators.sizing import materialize

WINDOW = 13

#: A document is contaminated if at least one word in this many is hit.
HIT_SHARE = 20

#: Characters of benchmark text that one pass over the documents looks for. Its
#: windows take some seventy times as much memory in each worker.
BLOCK_BYTES = 2_000_000

#: A-Z become lower case, other ASCII characters but a-z and 0-9 end a word.
LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())

FOUND = "n_words long, n_hit long, hits binary, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(LETTERS).split()


def blocks_of(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items with their words, in blocks; items without id or words are left out."""
    block, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    for row in rows.where("item is not null and text is not null").distinct().toLocalIterator():
        words = words_of(row["text"])
        if words:
            block.append((row["item"], words))
            size += len(row["text"])
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def windows_of(block: list[tuple[str, list[bytes]]]) -> dict[tuple[bytes, ...], set[str]]:
    """The items of every distinct window."""
    items = defaultdict(set)
    for item, words in block:
        for start in range(max(1, len(words) - WINDOW + 1)):
            items[tuple(words[start : start + WINDOW])].add(item)
    return items


def word_counts(documents: DataFrame, vocabulary: frozenset[bytes]) -> Counter[bytes]:
    """How often each word of ``vocabulary`` occurs in all documents."""
    wanted = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        for batch in batches:
            seen: Counter[bytes] = Counter()
            for text in batch["text"]:
                seen.update(filter(wanted.value.__contains__, words_of(text)))
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    counted = documents.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return Counter({bytes(r["word"]): r["n"] for r in counted.collect()})


def _probes(block: list[tuple[str, list[bytes]]], counts: Counter[bytes]) -> dict[bytes, list]:
    """For each window's rarest word: its place in the window, the window's
    words and its items."""
    probes = defaultdict(list)
    for window, items in windows_of(block).items():
        place = min(range(len(window)), key=lambda i: (counts[window[i]], window[i]))
        probes[window[place]].append((place, list(window), sorted(items)))
    return dict(probes)


def mark(words: list[bytes], probes: dict[bytes, list]) -> tuple[np.ndarray | None, set[str]]:
    """Which words lie in a window that occurs, and the items of those windows."""
    if probes.keys().isdisjoint(words):
        return None, set()
    hits, found = np.zeros(len(words), bool), set()
    for at, word in enumerate(words):
        for place, window, items in probes.get(word, ()):
            start = at - place
            if start >= 0 and start + len(window) <= len(words) and words[start : start + len(window)] == window:
                hits[start : start + len(window)] = True
                found.update(items)
    return (hits, found) if found else (None, found)


def probe_sets(documents: DataFrame, benchmark: DataFrame, block_bytes: int) -> Iterator[dict[bytes, list]]:
    """The probes of each block of the benchmark; an empty set if it has none."""
    none = True
    for block in blocks_of(benchmark, block_bytes):
        none = False
        yield _probes(block, word_counts(documents, frozenset(w for _, words in block for w in words)))
    if none:
        yield {}


def find_benchmark(documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(row, n_words, n_hit, items, contaminated)`` for every row.

    ``items`` holds the ids, as sorted strings, of items with a window in the
    text. Null and empty texts have no words; other columns may be null and
    have any name; with an empty benchmark nothing is hit.
    """
    sent = documents.sparkSession.sparkContext.broadcast
    nothing = F.struct(F.lit(None).cast("binary").alias("hits"), F.array().cast("array<string>").alias("items"))
    df = documents.select(F.struct("*").alias("row"), nothing.alias("found"))
    for number, block in enumerate(probe_sets(documents, benchmark, block_bytes)):
        df = df.select("row", _look(sent(block))("row.text", "found.hits", "found.items").alias("found"))
        if number:  # only one block at a time lies in an executor's memory
            df = materialize(df)
    found = df.select("row", "found.n_words", "found.n_hit", "found.items")
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words")))


def _look(probes):
    """Looks for a block's windows and adds to what earlier blocks have found."""

    @F.pandas_udf(FOUND)
    def look(texts: pd.Series, earlier: pd.Series, earlier_items: pd.Series) -> pd.DataFrame:
        rows = []
        for text, bits, items in zip(texts, earlier, earlier_items, strict=True):
            words = words_of(text)
            hits, found = mark(words, probes.value)
            if hits is not None:
                old = np.frombuffer(bits, np.uint8) if bits else np.uint8(0)
                bits = (np.packbits(hits) | old).tobytes()
            n_hit = int(np.bitwise_count(np.frombuffer(bits, np.uint8)).sum()) if bits else 0
            rows.append((len(words), n_hit, bits, sorted(found.union(items))))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "hits", "items"])

    return look


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    return find_benchmark(documents, benchmark).where("not contaminated").select("row.*")


def benchmark_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    documents = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark(documents, read_corpus(spark, tables_dir, "benchmark"))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
