"""Source headers and full licence texts, found as whole passages of a file.

A passage starts at words that name the licence and its version, and is as long
as its template. The two are compared by the cosine of their sets of words, so
line breaks, comment marks and names of owners do not matter.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.llm.spans import let

TERM = r"[a-z0-9]+(?:\.[0-9]+)*"

#: Every text with a passage has one of these, whatever stands between the words.
HINT = (
    r"(?i)redistribution\W+and\W+use\W+in|permission\W+is\W+hereby\W+granted|general\W+public\W+license"
    r"|apache\W+license|mozilla\W+public\W+license|cc0\W+1\.0|4\.0\W+international"
)

PASSAGE = "array<struct<best:struct<similarity:double,licence:string>,words:int>>"


@dataclass(frozen=True)
class Passage:
    licence: str
    #: Pattern of its first words, in lower case with single blanks.
    opening: str
    template: str
    #: Whether it is a licence's full text and not the header of a source file.
    full: bool


def gnu_headers() -> list[Passage]:
    out = []
    for licence, name, version in (
        ("GPL-2.0", "gnu general public license", "2"),
        ("GPL-3.0", "gnu general public license", "3"),
        ("LGPL-2.1", "gnu lesser general public license", "2.1"),
        ("LGPL-3.0", "gnu lesser general public license", "3"),
        ("AGPL-3.0", "gnu affero general public license", "3"),
    ):
        number = re.escape(version) + r"(?:\.0)?(?= |$)"
        opening = rf"under the terms of (?:the {name}(?: \S+){{0,12}}? (?:version|v) {number}|version {number} of the {name})"
        grant = (
            f"under the terms of the {name} as published by the free software foundation either version {version} "
            "of the license or at your option any later version"
        )
        rest = (
            " this program is distributed in the hope that it will be useful but without any warranty without even the "
            "implied warranty of merchantability or fitness for a particular purpose see the "
            f"{name} for more details you should have received a copy of the {name} along with this program"
        )
        out += [Passage(licence, opening, grant, False), Passage(licence, opening, grant + rest, False)]
    return out


APACHE_HEADER = (
    "licensed under the apache license version 2.0 the license you may not use this file except in compliance with the "
    "license you may obtain a copy of the license at http www apache org licenses license 2.0"
)
MPL_HEADER = (
    "subject to the terms of the mozilla public license v 2.0 if a copy of the mpl was not distributed with this file "
    "you can obtain one at http mozilla org mpl 2.0"
)

#: Licence, the file with its text, and its first words. The AGPL differs from
#: the GPL, and the Creative Commons licences from each other, in their title
#: and a few sections, so they share a text.
FULL_TEXTS = [
    ("Apache-2.0", "Apache-2.0", "apache license version 2.0 january 2004"),
    ("MIT", "MIT", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("GPL-2.0", "GPL-2.0", "gnu general public license version 2 june 1991"),
    ("GPL-3.0", "GPL-3.0", "gnu general public license version 3 29 june 2007"),
    ("LGPL-2.1", "LGPL-2.1", "gnu lesser general public license version 2.1 february 1999"),
    ("LGPL-3.0", "LGPL-3.0", "gnu lesser general public license version 3 29 june 2007"),
    ("AGPL-3.0", "GPL-3.0", "gnu affero general public license version 3 19 november 2007"),
    ("BSD-3-Clause", "BSD-3-Clause", "redistribution and use in source and binary forms(?=(?: \\S+){0,120}? endorse or promote)"),
    ("BSD-2-Clause", "BSD-3-Clause", "redistribution and use in source and binary forms(?!(?: \\S+){0,120}? endorse or promote)"),
    ("MPL-2.0", "MPL-2.0", "mozilla public license version 2.0 1 definitions"),
    ("CC-BY-4.0", "CC-BY-SA-4.0", "(?<!\\S)attribution 4.0 international"),
    ("CC-BY-SA-4.0", "CC-BY-SA-4.0", "attribution sharealike 4.0 international"),
    ("CC-BY-NC-4.0", "CC-BY-SA-4.0", "attribution noncommercial 4.0 international"),
    ("CC0-1.0", "CC0-1.0", "cc0 1.0 universal"),
]


def passages() -> list[Passage]:
    texts = files("quayside.llm") / "licence_texts"
    out = [
        *gnu_headers(),
        Passage("Apache-2.0", "licensed under the apache license version 2.0", APACHE_HEADER, False),
        Passage("MPL-2.0", "subject to the terms of the mozilla public license v(?:ersion)? 2.0", MPL_HEADER, False),
    ]
    for licence, name, opening in FULL_TEXTS:
        words = " ".join(re.findall(TERM, (texts / f"{name}.txt").read_text("utf-8").lower()))
        own = next(o for _, n, o in FULL_TEXTS if n == name and re.search(o, words))
        template = words[re.search(own, words).start() :]
        if licence == "BSD-2-Clause":
            template = re.sub(r" 3 neither the name.*?written permission", "", template)
        out.append(Passage(licence, opening, template, True))
    return out


def stated_passages(text: Column, similar: float) -> Column:
    """The passages of ``text`` that are like their template: its licence and
    similarity, and the number of words, which is 0 for a header."""

    table = [
        {
            "licence": p.licence,
            "pattern": rf"(?:{p.opening})(?: \S+){{0,{len(p.template.split())}}}+",
            "known": sorted(set(p.template.split())),
            "full": p.full,
        }
        for p in passages()
    ]
    known = F.from_json(F.lit(json.dumps(table)), "array<struct<licence:string,pattern:string,known:array<string>,full:boolean>>")

    def compared(words: Column, p: Column) -> Column:
        def result(found: Column) -> Column:
            shared = F.size(F.array_intersect(found, p["known"]))
            cosine = shared / F.sqrt(F.size(F.array_distinct(found)) * F.size(p["known"]))
            best = F.struct(cosine.alias("similarity"), p["licence"].alias("licence"))
            return F.struct(best.alias("best"), F.when(p["full"], F.size(found)).otherwise(0).alias("words"))

        return let(F.split(F.call_function("regexp_extract", words, p["pattern"], F.lit(0)), " "), result)

    words = F.array_join(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)), " ")
    found = let(words, lambda w: F.transform(known, lambda p: compared(w, p)))
    like = F.filter(found, lambda s: s["best"]["similarity"] >= similar)
    return F.when(text.rlike(HINT), like.cast(PASSAGE)).otherwise(F.array().cast(PASSAGE))
