"""Quality models on held-out rows, benchmark search and derived web records."""

from __future__ import annotations

import json
import random
import re
from collections import Counter, defaultdict

import pytest
from conftest import data_dir
from llm.rows import documents, mixed_texts
from pyspark.sql import functions as F

from quayside.llm import decontamination, hashed_text, quality_rules, site_quality, web_archive
from quayside.llm.corpus import read_corpus


@pytest.fixture(scope="module")
def labelled(spark):
    folder = data_dir("sf0.1")
    return read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels")


def test_held_out_documents_are_judged_right(spark, labelled):
    docs, labels = labelled
    training, held = labels.where("doc_id % 4 <> 0"), labels.where("doc_id % 4 = 0")
    kept = site_quality.keep_acceptable(docs, training).select("doc_id", F.lit(True).alias("kept"))
    got = held.join(kept, "doc_id", "left").select(site_quality.acceptable().alias("good"), F.coalesce("kept", F.lit(False)).alias("kept"))
    table = Counter((r["good"], r["kept"]) for r in got.collect())
    assert table[True, False] <= 0.03 * (table[True, False] + table[True, True])
    assert table[False, True] <= 0.3 * (table[False, False] + table[False, True])


def test_sparse_sites_lean_on_the_level_above(spark):
    rows = [("a", "x", 3.0)] * 200 + [("b", "x", -3.0)] * 200 + [("a", "new", 0.0), ("c", "x", 0.0)]
    shifts = {
        (r["host"], r["path"]): r["shift"]
        for r in site_quality.site_rates(spark.createDataFrame(rows, "host string, path string, evidence double")).collect()
    }
    assert shifts["a", "x"] > shifts["a", "new"] > shifts["c", "x"] > shifts["b", "x"]


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    times = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if times[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_rule_measures_equal_plain_counts(spark):
    texts = mixed_texts(["a ", "b ", "é  ", "#x|\n", "\n", "\t", "long "])
    model = hashed_text.fit([], [])
    got = quality_rules.judge(documents(spark, texts), model).collect()
    assert len(got) == len(texts)
    for r in got:
        n = measured(texts[r["row"]["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == n
        assert r["base_failed"] == (n[0] < 50 or 100 * n[4] > 50 * n[0])
        assert not (r["base_failed"] and r["kept"])


def test_without_labels_everything_is_kept(spark, labelled):
    df = documents(spark, ["some text", None, ""])
    assert site_quality.keep_acceptable(df, labelled[1].where("false")).count() == 3


def test_a_filter_on_the_score_scores_each_text_once(spark, capsys):
    labels = spark.createDataFrame([(0, 1, 0), (1, 0, 0)], "doc_id long, quality int, toxic int")
    site_quality.keep_acceptable(documents(spark, ["some text", None, ""]), labels).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython [") == 1


def test_benchmark_hits_equal_a_plain_search(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(12)]
    items = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([1, 3, 13, 20])))) for i in range(10, 40)]
    items += [(None, "w1"), (41, None), (42, "..."), (10, "W1, w2! w3")]
    texts = [None, "", "é", *(" ".join(rng.choice(words) for _ in range(rng.choice([1, 9, 80]))) for _ in range(80))]
    texts += ["pad " * 300 + items[k][1].upper() + " pad" * 9 for k in range(20)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        w = re.findall(r"[a-z0-9]+", (text or "").lower())
        for k in range(max(1, len(w) - 12) if w and item is not None else 0):
            windows[tuple(w[k : k + 13])].add(str(item))
    for block_bytes in (10**6, 200):
        got = decontamination.find_benchmark(documents(spark, texts), benchmark, block_bytes).collect()
        assert len(got) == len(texts)
        for r in got:
            w = re.findall(r"[a-z0-9é]+", (texts[r["row"]["doc_id"]] or "").lower())
            at = [(k, x) for x in windows for k in range(len(w) - len(x) + 1) if tuple(w[k : k + len(x)]) == x]
            hit = {k + i for k, x in at for i in range(len(x))}
            assert (r["n_words"], r["n_hit"]) == (len(w), len(hit))
            assert r["items"] == sorted(set().union(*(windows[x] for _, x in at)))
            assert r["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(w))
    assert decontamination.drop_contaminated(documents(spark, texts), benchmark.where("false")).count() == len(texts)


def test_derived_records_name_their_response(spark):
    html = '<html><head><title>A &amp; B</title><style>x</style></head><body><p>One<br>two &lt;3</p><a href="/u">go</a></body></html>'
    rows = [
        ("<urn:1>", "http://a/", "2024-01-01T00:00:00Z", b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + html.encode()),
        ("<urn:2>", None, None, b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG"),
        (None, "http://b/", None, None),
    ]
    df = spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary")
    got = {(r["refers_to"], r["record_type"]): r for r in web_archive.derive_records(df).collect()}
    assert set(got) == {("<urn:1>", "metadata"), ("<urn:1>", "conversion"), ("<urn:2>", "metadata"), (None, "metadata")}
    text, about = got["<urn:1>", "conversion"], json.loads(got["<urn:1>", "metadata"]["block"])
    assert text["block"].decode() == "One\ntwo <3\ngo"
    assert (about["title"], about["links"]) == ("A & B", ["/u"])
    assert text["source_payload_digest"] == web_archive.digest(html.encode())
    assert "WARC-Refers-To: <urn:1>\r\n" in text["header"]
    assert f"Content-Length: {len(text['block'])}\r\n" in text["header"]
    assert web_archive.derive_records(df.where("false")).count() == 0


def test_text_after_a_head_without_end_tag_stays():
    for page in (
        "<head><title>T</title><meta charset=utf-8><body><p>One",
        "<head><title>T</title><script>a</script><p>One</p>",
        "<html><head><style>x</style><title>T</title>One",
        "<head><title>T</head><body>One",
    ):
        assert web_archive.plain_text(page) == "One"
