"""Near duplicates, shards, packed sequences and inherited licences."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from importlib import resources
from zlib import crc32

import corpus_pipeline
import numpy as np
from llm.rows import documents, mixed_texts
from pyspark.sql import functions as F

from quayside.llm import licences, packing, sharding, simhash

WORDS = [f"w{i} " for i in range(40)]


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    base = [[rng.choice(WORDS) for _ in range(120)] for _ in range(12)]
    texts = mixed_texts(WORDS, 60)
    for words in base:
        for _ in range(8):
            changed = list(words)
            changed[rng.randrange(120)] = "new "
            texts.append("".join(changed))
    texts += [texts[70]] * 5
    prints = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    df = documents(spark, texts)
    got = simhash.duplicate_groups(df).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(group))
    assert all(int(r["fingerprint"], 16) == prints[r["doc_id"]] for r in got)
    kept = simhash.one_per_group(df.union(df.where("doc_id < 3")))
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


def test_rows_without_id_stay(spark):
    df = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b"), (4, "a b")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0) for r in simhash.one_per_group(df).collect()) == [0, 0, 3]
    assert simhash.duplicate_groups(df.where("false")).count() == 0


def test_every_place_is_taken_once_and_can_be_undone(spark):
    for rows in (1, 2, 7, 1000):
        ids = spark.range(rows).select("id", sharding.permuted(F.col("id"), rows).alias("place"))
        back = ids.select("id", "place", sharding.original(F.col("place"), rows).alias("back")).collect()
        assert sorted(r["place"] for r in back) == list(range(rows))
        assert all(r["back"] == r["id"] for r in back)


def test_shards_are_even_gapless_and_repeatable(spark):
    df = spark.createDataFrame([(i // 2 or None, "x" * (i % 7)) for i in range(1003)], "doc_id long, text string")
    got = sharding.shard_rows(df, 10).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert {len(s) for s in slots.values()} == {100, 101}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(got) == Counter(sharding.shard_rows(df.repartition(7), 10).collect())
    assert sharding.shard_rows(df.where("false")).count() == 0


def test_plan_places_every_piece_near_the_bound():
    rng = random.Random(1)
    lengths = Counter(rng.randint(1, 1024) for _ in range(20_000))
    bins = defaultdict(list)
    for length, first, last, sequence, offset in packing.packing_plan(lengths):
        for i in range(last - first):
            bins[sequence + i].append((offset, length))
    assert Counter(length for b in bins.values() for _, length in b) == lengths
    for b in bins.values():
        end = 0
        for offset, length in sorted(b):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(bins) <= 1.01 * sum(k * n for k, n in lengths.items()) / 1024
    assert packing.packing_plan({}) == []


def test_packed_pieces_hold_the_documents_tokens(spark):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "<|endoftext|> é 😀\n\n x", *mixed_texts(["the ", "straße ", "12 ", "\n", "  ", "!?"], 30), "word " * 3000]
    got = packing.pack_documents(documents(spark, texts), with_ids=True).collect()
    pieces = defaultdict(list)
    for r in sorted(got, key=lambda r: r["start"]):
        pieces[r["doc_id"]].append(r)
        assert r["ids_crc32"] == crc32(np.array(r["ids"], "<u4").tobytes())
        assert r["length"] == len(r["ids"]) <= 1024
    for i, text in enumerate(texts):
        ids = [*coder.encode(text or "").ids, 2]
        assert [t for r in pieces[i] for t in r["ids"]] == ids
        assert [r["piece"] for r in pieces[i]] == list(range(len(pieces[i])))
        assert all(r["length"] == 1024 for r in pieces[i][1:])
    assert packing.pack_documents(documents(spark, [])).count() == 0


def test_pipeline_gives_the_token_ids(spark):
    coder = packing.encoder(os.environ["TOKENIZER_DIR"])
    got = corpus_pipeline.packing(spark, documents(spark, ["some text", None]), "").collect()
    assert {r["doc_id"]: r["ids"] for r in got} == {0: [*coder("some text"), 2], 1: [2]}


def test_special_tokens_and_very_long_blanks_are_encoded():
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = packing.encoder(os.environ["TOKENIZER_DIR"])
    assert 50256 in encode("a<|endoftext|>b")
    for text in ("a <|endoftext|>\n\nb", " " * 1_200_000 + "x", "x" + "\n" * 1_200_000):
        assert encode(text) == coder.encode(text).ids


def test_headers_and_full_licence_texts_are_found(spark):
    texts = resources.files("quayside.llm") / "licence_texts"
    header = """/* tool.c
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
"""
    files = [("src/tool.c", header + "int main() { return 0; }\n" * 50), ("src/other.c", "int x;")]
    for name in ("MIT", "Apache-2.0", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0"):
        files += [(f"{name}/LICENSE", (texts / f"{name}.txt").read_text("utf-8")), (f"{name}/code", "x")]
    got = licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()
    want = {path: path.split("/")[0] for path, _ in files} | {"src/tool.c": "GPL-2.0", "src/other.c": None}
    assert {r["row"]["path"]: r["licence"] for r in got} == want


def test_licences_are_found_and_inherited(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/x.txt", "some prose without notice"),
        ("a/b/y.txt", "long prose " * 20 + "\nLicensed under the Apache License, Version 2.0."),
        ("a/b/c/z.txt", None),
        ("a/b/c/own/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("a/b/c/own/code", ""),
        ("other/w.txt", "a driving licence is needed to drive a car"),
        (None, "text"),
    ]
    got = licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r["row"]["path"]: (r["licence"], r["from_directory"]) for r in got} == {
        "a/LICENSE": ("MIT", None),
        "a/x.txt": ("MIT", "a"),
        "a/b/y.txt": ("Apache-2.0", None),
        "a/b/c/z.txt": ("MIT", "a"),
        "a/b/c/own/COPYING": ("GPL-3.0", None),
        "a/b/c/own/code": ("GPL-3.0", "a/b/c/own"),
        "other/w.txt": (None, None),
        None: (None, None),
    }
