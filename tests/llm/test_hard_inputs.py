"""Broken pages, very many spans and clashing names: right results in little time."""

from __future__ import annotations

import random
import string
import time

import pytest
from llm.rows import documents
from pyspark.sql import functions as F

from quayside.llm import personal_data, secret_scan, sharding, site_quality, web_archive


@pytest.mark.parametrize("part", ["<a ", "<title>", "<title ", "<p ", "<a href=", "<a href=\"", "<!--", "<script", "</script ", "<style>", "href=' "])
def test_broken_pages_take_little_time(part):
    start = time.monotonic()
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>seen</p>" + part.encode() * (3_000_000 // len(part))
    records = web_archive.derived("id", "http://example.org/", None, page)
    assert records[1][-1].startswith(b"seen")
    assert time.monotonic() - start < 10


def test_links_and_titles_of_ordinary_pages():
    page = """HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<head><title>A &amp; b</title></head><body>
    <a href="/x?a=1&amp;b=2">one</a> <a class=c href='/y'>two</a> <A HREF=/z>three</A> <a name="n">four</a>"""
    about = web_archive.json.loads(web_archive.derived(None, None, None, page.encode())[0][-1])
    assert about["title"] == "A & b"
    assert about["links"] == ["/x?a=1&b=2", "/y", "/z"]


def test_very_many_spans_are_redacted_soon(spark):
    n = 30_000
    text = "é a@b.cd" * n  # made up for the test
    df = documents(spark, [text, "a@b.cd"])
    start = time.monotonic()
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(df).collect()}
    assert clean[1] == "<EMAIL>"
    assert clean[0].count("<EMAIL>") == n
    assert clean[0].replace("<EMAIL>", "").strip("é ") == ""
    assert time.monotonic() - start < 60


def test_shards_keep_columns_of_any_name(spark):
    df = spark.createDataFrame([(i, i + 1, i + 2, "x") for i in range(50)], "_chunk long, _p long, _place long, row string")
    got = sharding.shard_rows(df, 4)
    assert got.columns == [*df.columns, "number", "shard", "slot"]
    assert sorted(tuple(r)[:4] for r in got.collect()) == sorted(map(tuple, df.collect()))


def test_ordinary_names_are_not_secrets(spark):
    """The documents train both models; the secrets in them are made up."""
    rng = random.Random(6)
    words = "shipping container harbour vessel anchor cargo manifest terminal customs pilot inspection tonnage".split()
    texts = [" ".join(rng.choice(words) for _ in range(60)) + f" token={''.join(rng.choices(string.ascii_letters + string.digits, k=32))}" for _ in range(200)]
    ordinary = [
        "-" * 60, "=" * 40, "https://example.org/2024/03/17/harbour-inspection-report", "container_manifest_terminal_v2",
        "vessel-cargo-inspection-customs", "CargoTonnageInspectionTerminal",
    ]
    secrets = ["q7ZkV0bRt81LxN4sPwMdc2Yh", "Zx81kQv0LmN4tRw7PsYd3HgB"]
    found = secret_scan.find_secrets(documents(spark, [*texts, *ordinary, *secrets])).select("row.doc_id", F.expr("exists(spans, s -> s.kind = 'random')").alias("random"))
    got = {r["doc_id"]: r["random"] for r in found.collect()}
    assert [got[len(texts) + i] for i in range(len(ordinary) + len(secrets))] == [False] * len(ordinary) + [True] * len(secrets)


def test_paths_lean_on_their_host_as_far_as_its_paths_agree(spark):
    """Hosts differ much, paths within a host not at all: a new path is judged
    like its host."""
    rows = [(h, f"p{p}", 4.0 if h < "e" else -4.0) for h in "abcdefgh" for p in range(20) for _ in range(20)] + [("a", "new", -4.0), ("h", "new", 4.0)]
    rates = site_quality.site_rates(spark.createDataFrame(rows, "host string, path string, evidence double"))
    shifts = {(r["host"], r["path"]): r["shift"] for r in rates.collect()}
    assert shifts["a", "new"] > 0.9 * shifts["a", "p1"] > 0
    assert shifts["h", "new"] < 0.9 * shifts["h", "p1"] < 0
