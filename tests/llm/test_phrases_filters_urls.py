"""Phrases, filter audits and page rules against plain Python on small tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from llm.rows import documents, mixed_texts

from quayside.llm import filter_audit, phrases, url_filter

PARTS = ["New ", "york ", "new york, ", "\tcity", " ", "  ", ". ", "\n", "of the ", "straße ", "THE ", "a", "b ", "été\r", "\x00 ", "\xa0"]


def expected_phrases(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for k in (1, 2, 3):
                counts[lang].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    out = []
    for lang, f in counts.items():
        made = []
        for p, a in f.items():
            if len(p) == 1 or a < least:
                continue
            cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            longer = [n for q, n in f.items() if n >= least and len(q) == len(p) + 1 and p in (q[1:], q[:-1])]
            if not any(100 * n >= 50 * a for n in longer):
                made.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(made)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("top", [5, 2000])
def test_phrases_equal_plain_counts(spark, top):
    df = documents(spark, mixed_texts(PARTS, 200))
    rows = [(r["text"], r["lang"]) for r in df.collect()]
    want = expected_phrases(rows, 10, top)
    assert len({r[0] for r in want}) == 2
    assert sorted(map(tuple, phrases.frequent_phrases(df, top).collect())) == want


def test_a_full_filter_changes_nothing(spark):
    df = documents(spark, mixed_texts(PARTS, 60))
    full = phrases.frequent_phrases(df, bits=6).collect()
    assert full and sorted(full) == sorted(phrases.frequent_phrases(df).collect())


def test_equal_fingerprints_do_not_mix_phrases():
    block = b"\none two one six ten one\n"
    grams = phrases.Grams(block, 0)
    counts = Counter()
    first = grams.first_words(1)
    phrases.count_texts(block, grams, first, 1, np.zeros(len(first), np.uint64), counts)
    assert counts == Counter(block.split())


def test_long_texts_are_cut_between_pieces(monkeypatch):
    text = "one two three. " * 50
    whole = list(phrases.blocks([text, None, "", text]))
    monkeypatch.setattr(phrases, "BLOCK", 40)
    cut = list(phrases.blocks([text, None, "", text]))
    assert len(cut) > 20
    count = lambda blocks: sum(len(phrases.Grams(b, 0).first_words(3)) for b in blocks)
    assert count(cut) == count(whole) == 100


def test_no_phrases_in_nothing(spark):
    df = documents(spark, [None, "", "a b c"])
    assert phrases.frequent_phrases(df).count() == 0
    assert phrases.frequent_phrases(df.where("false")).count() == 0


def failing(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    out = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
    out += "C" * (100 * len(re.findall("[A-Z]", text)) > 3 * len(text))
    return out + "D" * bool(re.search("[#$%&*|]", text))


def expected_audit(rows, labels):
    smallest = {}
    for doc, text, _ in rows:
        smallest[text or ""] = min(doc, smallest.get(text or "", doc))
    parts = defaultdict(list)
    for doc, text, lang in rows:
        fails = failing(text or "") + "E" * (smallest[text or ""] < doc)
        parts[lang or ""].append((fails, *labels.get(doc, (0, 0))))
    out = {}
    for part, docs in parts.items():
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            there = list(docs)
            for step, letter in enumerate(order, 1):
                gone = [d for d in there if letter in d[0]]
                there = [d for d in there if letter not in d[0]]
                shapley[letter] += len(gone)
                out[part, order, step] = [
                    len(there), len(gone), sum(letter in d[0] for d in docs) - len(gone), sum(d[0] == letter for d in docs),
                    sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone),
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def test_audit_equals_walking_every_order(spark):
    texts = mixed_texts(["word ", "Other ", "x\t", "y z ", "$", "é ", *[f"w{i} " for i in range(300)]], 150)
    texts += texts[:40] + ["same " * 300] * 5
    df = documents(spark, texts)
    labels = {i: (i % 2, int(i % 7 == 0)) for i in range(0, 180, 3)} | {6: (None, None)}
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    want = expected_audit([(r["doc_id"], r["text"], r["lang"]) for r in df.collect()], labels)
    got = filter_audit.audit_filters(df, table).collect()
    assert {(r["part"], r["filter_order"], r["step"]): list(r[3:]) for r in got} == want
    assert len(got) == len(want) == 1200
    assert filter_audit.audit_filters(df.where("false"), table).count() == 0


URLS = [
    None, "", "no address", "http://example.org/es/1", "https://A.Example.ORG/es/", "http://example.org/en/19?x=/es/", "http://example.org/en/2",
    "http://org/", "http://org", "http://borg/x", "http://notexample.org/es/", "https://x.com/fr/#a", "https://x.com/de", "https://x.com/de/", "ftp://com/en/",
    "http://casino-win.net/", "http://occasion.net/", "http://poker.com/fr/1", "http://a.org?q=://b.com/de/", "http://x.com/fr/\n" + "y" * 50_000, "://a.com/de/",
]


def expected_verdict(url, rules, words):
    rest = (url or "").partition("://")[2]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), re.match("[^/?#]*", rest)[0])
    path = re.match("[^?#]*", rest[len(host) :])[0]
    fits = []
    for rule, verdict in rules:
        rule = rule if "/" in rule else rule + "/"
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(rule), len(name), verdict, rule))
    _, _, verdict, rule = max(fits, default=(0, 0, None, None))
    bad = set(re.split("[^a-z0-9]+", host)) & set(words)
    return host, path, rule, verdict or ("block" if bad else "allow")


@pytest.mark.parametrize("rules", [list(url_filter.PAGE_RULES.items()), [("example.org", "block"), ("x.com/f", "allow"), ("x.com/f", "block"), ("fr", "allow")], []])
def test_longest_rule_decides(spark, rules):
    pages = spark.createDataFrame([(i, u, "mine", "mine") for i, u in enumerate(URLS * 2)], "page_id long, url string, host string, rule string")
    table = spark.createDataFrame([*rules, (None, "block"), ("net", None)], "address string, verdict string")
    got = {r["row"]["page_id"]: tuple(r[1:]) for r in url_filter.judge_urls(pages, table).collect()}
    assert got == {i: expected_verdict(u, rules, url_filter.BLOCKED_WORDS) for i, u in enumerate(URLS * 2)}
    assert url_filter.judge_urls(pages.where("false"), table).count() == 0
