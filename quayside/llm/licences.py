"""The licence of every file, from its own text or from a directory above it.

Sentences that speak of licences are compared with templates of well-known
notices by the cosine of their TF-IDF vectors, and whole source headers and
licence texts with theirs. A file takes the licence of what is most similar. A
file that consists mostly of such sentences or of a licence's full text is a
licence file: it also covers its directory and everything below, unless a
directory in between has a licence file of its own.

The comparison runs inside each row; only directory names are joined, and texts
move only if the table of directories is too large to send to all executors.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.corpus import read_corpus
from quayside.llm.licence_passages import stated_passages
from quayside.llm.spans import let
from quayside.operators.sizing import materialize

#: Common wordings of licence notices, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This library is licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "This program is licensed under the GNU Affero General Public License, version 3",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "Licensed under a Creative Commons Attribution 4.0 licence, CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under a Creative Commons Attribution-ShareAlike 4.0 licence, CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0",
}

#: Words that every licence notice has, and where a text is cut into sentences.
NOTICE = r"(?i)licen[sc]e|public domain"
SENTENCE_END = r"\n|(?<=[.!?;])\s+(?=[A-Z])"

#: Least cosine with a template.
SIMILAR = 0.6

#: Share of a file's words in licence sentences from which on it is a licence file.
LICENCE_FILE_SHARE = 0.5

STATED = "array<struct<best:struct<similarity:double,licence:string>,words:int>>"

TERM = r"[a-z0-9]+(?:\.[0-9]+)*"


def template_weights() -> tuple[dict[str, float], float, list[dict]]:
    """Inverse document frequencies over the templates, the one of a term that
    none has, and the templates as unit vectors."""
    words = {name: re.findall(TERM, text.lower()) for name, text in TEMPLATES.items()}
    spread = Counter(term for terms in words.values() for term in set(terms))
    idf = {term: math.log((1 + len(words)) / (1 + n)) + 1 for term, n in spread.items()}
    vectors = []
    for name, terms in words.items():
        weights = {term: n * idf[term] for term, n in Counter(terms).items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        vectors.append({"licence": name, "weights": {term: w / norm for term, w in weights.items()}})
    return idf, math.log(1 + len(words)) + 1, vectors


def closest_template(sentence: Column) -> Column:
    """``struct<similarity, licence>`` of the template nearest to a sentence."""
    idf, rare, vectors = template_weights()
    known = F.from_json(F.lit(json.dumps(idf)), "map<string,double>")
    templates = F.from_json(F.lit(json.dumps(vectors)), "array<struct<licence:string,weights:map<string,double>>>")
    words = F.regexp_extract_all(F.lower(sentence), F.lit(TERM), F.lit(0))

    def vector(terms: Column) -> Column:
        weight = lambda t: F.size(F.filter(terms, lambda x: x == t)) * F.coalesce(F.element_at(known, t), F.lit(rare))
        return F.transform(F.array_distinct(terms), lambda t: F.struct(t.alias("term"), weight(t).alias("weight")))

    def total(entries: Column, value) -> Column:
        return F.aggregate(entries, F.lit(0.0), lambda s, e: s + value(e))

    def cosines(v: Column) -> Column:
        norm = F.sqrt(total(v, lambda e: e["weight"] * e["weight"]))
        shared = lambda t: total(v, lambda e: e["weight"] * F.coalesce(F.element_at(t["weights"], e["term"]), F.lit(0.0)))
        return F.array_max(
            F.transform(templates, lambda t: F.struct((shared(t) / norm).alias("similarity"), t["licence"].alias("licence")))
        )

    return let(let(words, vector), cosines)


def own_licences(files: DataFrame) -> DataFrame:
    """``(row, directory, own, is_licence_file)``: the licence that a file's own
    text states, if any."""
    text = F.col("row.text")
    sentences = F.filter(F.split(text, SENTENCE_END), lambda s: s.rlike(NOTICE))
    rows = files.select(F.struct("*").alias("row"))
    rows = rows.select("row", F.when(text.rlike(NOTICE), sentences).alias("notices"))
    stated = F.filter(
        F.transform("notices", lambda s: F.struct(closest_template(s).alias("best"), F.size(F.split(s, r"\s+")).alias("words"))),
        lambda s: s["best"]["similarity"] >= SIMILAR,
    )
    whole = F.coalesce(stated_passages(text, SIMILAR), F.array().cast(STATED))
    rows = rows.select("row", F.coalesce(stated, F.array().cast(STATED)).alias("stated"), whole.alias("whole"))
    in_notices = F.aggregate("stated", F.lit(0), lambda n, s: n + s["words"])
    words = F.greatest(in_notices, F.array_max(F.transform("whole", lambda s: s["words"])))
    return rows.select(
        "row",
        F.regexp_extract(F.coalesce("row.path", F.lit("")), "^(.*)/", 1).alias("directory"),
        F.array_max(F.transform(F.concat("stated", "whole"), lambda s: s["best"])).alias("own"),
        ((words > 0) & (words >= LICENCE_FILE_SHARE * F.size(F.split(text, r"\s+")))).alias("is_licence_file"),
    )


def inherited_licences(owned: DataFrame) -> DataFrame:
    """``(directory, from_directory, inherited)`` for each directory with a
    licence file in it or above it; the nearest one counts, and of several
    files in a directory the one most like its template."""
    declared = owned.where("is_licence_file").groupBy("directory").agg(F.max("own").alias("own"))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    pairs = owned.select("directory").distinct().select("directory", F.explode(F.array_distinct(above)).alias("from_directory"))
    declared = declared.select(F.col("directory").alias("from_directory"), F.col("own.licence").alias("licence"))
    nearest = F.max(F.struct(F.length("from_directory").alias("depth"), "from_directory", "licence")).alias("nearest")
    found = pairs.join(declared, "from_directory").groupBy("directory").agg(nearest)
    return found.select("directory", "nearest.from_directory", F.col("nearest.licence").alias("inherited"))


def with_inherited(owned: DataFrame) -> DataFrame:
    """Completes the rows of ``own_licences`` with licences from directories:
    ``(row, licence, similarity, from_directory)``."""
    inherited = inherited_licences(owned.select("directory", "own", "is_licence_file"))
    return owned.join(inherited, "directory", "left").select(
        "row",
        F.coalesce("own.licence", "inherited").alias("licence"),
        "own.similarity",
        F.when(F.col("own").isNull(), F.col("from_directory")).alias("from_directory"),
    )


def scan_licences(files: DataFrame) -> DataFrame:
    """``(row, licence, similarity, from_directory)`` for every row of ``files``,
    which has a ``path`` and a ``text``.

    ``from_directory`` names the directory of an inherited licence and is null
    for a file's own. Both are null without a licence. Null and empty texts can
    only inherit; a null path lies in the top directory; other columns may be
    null and have any name.
    """
    return with_inherited(own_licences(files))


def document_licences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence of every document, with source and language as directories."""
    part = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("unknown"))
    documents = read_corpus(spark, tables_dir, "documents")
    files = documents.select("doc_id", "text", F.concat_ws("/", part("source"), part("lang"), part("doc_id")).alias("path"))
    # What is stored and joined holds no texts.
    names = F.struct("row.doc_id", "row.path").alias("row")
    owned = materialize(own_licences(files).select(names, "directory", "own", "is_licence_file"))
    return with_inherited(owned).select("row.doc_id", "row.path", "licence", "similarity", "from_directory")
