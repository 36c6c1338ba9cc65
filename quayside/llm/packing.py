"""Packing tokenised documents into sequences of a fixed number of tokens.

Documents longer than a sequence are cut; every piece then has a length from 1
to the capacity, so all that decides a good packing is how many pieces there
are of each length. That histogram is small whatever the corpus, and the plan
is made on it:

1. large lengths are sorted and split into groups of about equally many
   pieces, each rounded up to its longest length (linear grouping);
2. configurations of the few rounded lengths are chosen that fill a sequence
   best, and used as often as the pieces allow;
3. real pieces take the places of their group, which leaves some room;
4. small pieces go, longest first, where they fit best.

The plan lists runs of like sequences. Pieces of a length are numbered, and
each finds its sequence and offset by joining its number with the runs.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left, insort
from collections import defaultdict, deque
from collections.abc import Callable
from functools import cache
from itertools import pairwise
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.corpus import CHUNK_ROWS, number_rows, read_corpus
from quayside.operators.sizing import materialize

CAPACITY = 1024
END_OF_TEXT = 2

#: Groups of large lengths. Fewer make a shorter plan and waste more by rounding
#: up: 256 cost one sequence in a thousand against exact lengths.
GROUPS = 256

#: Lengths up to this share of the capacity are small.
SMALL_SHARE = 1 / 4

#: How the vocabulary splits texts before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The vocabulary's special token, as texts may hold it.
SPECIAL_TOKEN = "<|endoftext|>"

#: White space of this length is too long for the fast encoder.
LONG_BLANK = 100_000

#: Pieces that are numbered together when they carry their token ids, some 4 KB each.
CHUNK_ROWS_WITH_IDS = 5_000

#: Documents whose pieces are handed on together.
DOCUMENTS_AT_ONCE = 500

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def has_long_blank(text: str) -> bool:
    """Whether white space runs on for ``LONG_BLANK`` characters or more."""
    return len(text) >= LONG_BLANK and any(m.end() - m.start() >= LONG_BLANK for m in re.finditer(r"\s+", text))


def encoder(tokenizer_dir: str) -> Callable[[str], list[int]]:
    """The token ids of a text under the byte-level vocabulary; a special token
    in the text gets its own id.

    The rank file is the fast way to the ids. It knows no special tokens, and
    its pattern search fails on very long white space; such texts go through
    the full tokenizer, which is loaded when the first one comes."""
    import tiktoken

    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cache
    def full():
        from tokenizers import Tokenizer

        return Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))

    def encode(text: str) -> list[int]:
        if SPECIAL_TOKEN in text or has_long_blank(text):
            return full().encode(text).ids
        return fast.encode_ordinary(text)

    return encode


def cuts(tokens: int, capacity: int) -> list[int]:
    """Where a document's pieces start and end: full ones, and before them a
    shorter one if the length asks for it."""
    first = tokens % capacity
    return ([0] if first else []) + list(range(first, tokens + 1, capacity))


def tokenised_pieces(documents: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """One row per piece of each document: its tokens and the end token, cut
    to ``capacity``. ``with_ids`` adds the token ids. A null text is empty."""

    def cut(batches):
        encode = encoder(tokenizer_dir)
        # Few documents at a time: their token ids take more memory than their texts.
        for batch in (b[i : i + DOCUMENTS_AT_ONCE] for b in batches for i in range(0, len(b), DOCUMENTS_AT_ONCE)):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array([*encode(text or ""), END_OF_TEXT], "<u4")
                for n, (a, b) in enumerate(pairwise(cuts(len(ids), capacity))):
                    piece = ids[a:b]
                    rows.append((doc_id, n, a, b - a, crc32(piece.tobytes()), *([piece.astype("i4")] if with_ids else [])))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])])
            yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    text_rows = documents.select("doc_id", "text")
    return text_rows.mapInPandas(cut, PIECES + (", ids array<int>" if with_ids else ""))


def rounded_groups(counts: dict[int, int], groups: int) -> list[list[int]]:
    """Lengths in descending order, split into groups of about equally many
    pieces. A group is rounded up to its first length."""
    share = sum(counts.values()) / max(1, groups)
    out: list[list[int]] = []
    room = 0.0
    for length in sorted(counts, reverse=True):
        if room <= 0:
            out.append([])
            room += share
        out[-1].append(length)
        room -= counts[length]
    return out


def configurations(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Chooses ``(lengths, times)`` so that every counted length is placed.

    The longest length left opens a sequence; the one or two lengths that fill
    its room best follow, until nothing fits. The configuration is used as
    often as the counts allow, so at least one length runs out each time.
    """
    left, chosen = dict(counts), []
    while left:
        sizes = np.array(sorted(left))
        config, room = [int(sizes[-1])], capacity - int(sizes[-1])
        while True:
            free = np.array([s for s in sizes.tolist() if s <= room and left[s] > config.count(s)])
            if not len(free):
                break
            pairs = free[:, None] + free[None, :]
            pairs[pairs > room] = 0
            if len(free) and left[int(free[-1])] and pairs.max() > free[-1]:
                i, j = np.unravel_index(pairs.argmax(), pairs.shape)
                add = [int(free[max(i, j)]), int(free[min(i, j)])]
                if add[0] == add[1] and left[add[0]] < config.count(add[0]) + 2:
                    add = add[:1]
            else:
                add = [int(free[-1])]
            config += add
            room -= sum(add)
        times = min(left[s] // config.count(s) for s in set(config))
        chosen.append((config, times))
        for s in set(config):
            left[s] -= times * config.count(s)
            if not left[s]:
                del left[s]
    return chosen


def substituted(groups: list[list[int]], counts: dict[int, int], chosen: list[tuple[list[int], int]]) -> list[tuple[list[int], int]]:
    """Puts real lengths in the places of their group; a configuration splits
    where one of its places changes to the next length."""
    stock = {g[0]: deque([length, counts[length]] for length in g) for g in groups}
    out = []
    for config, times in chosen:
        places = []
        for size in config:
            runs, need = [], times
            while need:
                length, have = stock[size][0]
                take = min(need, have)
                runs.append((length, take))
                need -= take
                stock[size][0][1] -= take
                if take == have:
                    stock[size].popleft()
            places.append(deque(runs))
        while times:
            step = min(p[0][1] for p in places)
            out.append(([p[0][0] for p in places], step))
            times -= step
            for p in places:
                length, have = p.popleft()
                if have > step:
                    p.appendleft((length, have - step))
    return out


def fill_small(bins: list[tuple[list[int], int]], small: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Places small lengths, longest first, each in the least room that takes it."""
    by_room: dict[int, list[tuple[list[int], int]]] = defaultdict(list)
    for lengths, times in bins:
        by_room[capacity - sum(lengths)].append((lengths, times))
    rooms = sorted(by_room)

    def put(lengths: list[int], times: int) -> None:
        room = capacity - sum(lengths)
        if not by_room[room] and room not in rooms:
            insort(rooms, room)
        by_room[room].append((lengths, times))

    for length in sorted(small, reverse=True):
        need = small[length]
        while need:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                if need >= each:
                    put([length] * each, need // each)
                if need % each:
                    put([length] * (need % each), 1)
                break
            room = rooms[at]
            lengths, times = by_room[room].pop()
            if not by_room[room]:
                rooms.pop(at)
            each = min(room // length, max(1, need // times))
            used = min(times, need // each)
            if used < times:
                put(lengths, times - used)
            put(lengths + [length] * each, used)
            need -= used * each
    return [b for same in by_room.values() for b in same]


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(length, first, last, sequence, offset)``: pieces ``first`` to
    ``last - 1`` of ``length`` go to ``sequence`` and those after it, at
    ``offset``. Sequences are numbered from 0."""
    border = int(capacity * SMALL_SHARE)
    large = {s: n for s, n in counts.items() if s > border}
    small = {s: n for s, n in counts.items() if s <= border}
    grouped = rounded_groups(large, groups)
    chosen = configurations({g[0]: sum(large[s] for s in g) for g in grouped}, capacity)
    bins = fill_small(substituted(grouped, large, chosen), small, capacity)
    runs, sequence = [], 0
    placed: dict[int, int] = defaultdict(int)
    for lengths, times in bins:
        offset = 0
        for length in lengths:
            runs.append((length, placed[length], placed[length] + times, sequence, offset))
            placed[length] += times
            offset += length
        sequence += times
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to each piece (a ``length`` from 1 to
    ``capacity``). Offsets have no gaps; equal rows get places of their own; an
    empty table stays empty."""
    stored = materialize(pieces)
    counts = {r["length"]: r["count"] for r in stored.groupBy("length").count().collect()}
    runs = pieces.sparkSession.createDataFrame(
        packing_plan(counts, capacity), "_length long, _first long, _last long, _sequence long, offset long"
    )
    numbered = number_rows(stored, sum(counts.values()), within="length", chunk_rows=chunk_rows)
    # The plan's size depends on the capacity, not on the corpus.
    at = (F.col("length") == F.col("_length")) & (F.col("number") >= F.col("_first")) & (F.col("number") < F.col("_last"))
    return numbered.join(F.broadcast(runs), at).select(
        *pieces.columns, (F.col("_sequence") + F.col("number") - F.col("_first")).alias("sequence_id"), "offset"
    )


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in the packed sequences.
    ``tokenizer_dir`` holds the vocabulary and defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = tokenised_pieces(documents, folder, with_ids=with_ids)
    return pack(pieces, chunk_rows=CHUNK_ROWS_WITH_IDS if with_ids else CHUNK_ROWS)


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 1,024 tokens."""
    return pack_documents(read_corpus(spark, tables_dir, "documents"))
