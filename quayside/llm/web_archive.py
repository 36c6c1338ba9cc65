"""Metadata and plain-text records derived from archived web responses.

Each HTTP response of a web archive gives a ``metadata`` record (JSON with its
status, headers, title and links) and, if it holds text, a ``conversion``
record with the plain text. Both name the response they were made from, its
address, its date and its digests, so they can be stored apart from it.
"""

from __future__ import annotations

import json
import re
from base64 import b32encode
from hashlib import sha1
from html import unescape
from uuid import NAMESPACE_URL, uuid5

import pandas as pd
from pyspark.sql import DataFrame

RECORDS = (
    "record_type string, record_id string, refers_to string, target_uri string, date string, content_type string, "
    "content_length long, block_digest string, source_payload_digest string, source_headers map<string,string>, "
    "header string, block binary"
)

# Every pattern that finds a start also finds an end, if need be that of the
# page, as browsers do. So no part of a broken page is searched twice.

#: Elements whose content is not text of the page. Of a head these are all that
#: holds text, so it does not matter where the head ends or whether it says so.
UNSEEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<script\b.*?(?:</script\s*>|\Z)"
    r"|<(style|template|noscript|title)\b.*?(?:</\1\s*>|(?=</head\s*>|<body\b)|\Z)",
    re.I | re.S,
)
BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|main|aside|pre|blockquote)\b[^>]*+(?:>|\Z)", re.I)
TAG = re.compile(r"<[a-z/!?][^>]*+(?:>|\Z)", re.I)
BLANKS = re.compile(r"[ \t\r\f\v\xa0]+")
LINES = re.compile(r" ?\n[ \n]*")
TITLE = re.compile(r"<title\b[^>]*+(?:>|\Z)(.*?)(?:</title|</head|<body|\Z)", re.I | re.S)
ANCHOR = re.compile(r"<a\b[^>]*+(?:>|\Z)", re.I)
HREF = re.compile(r"""\bhref\s*+=\s*+(?:"([^"]*)"|'([^']*)'|["']?([^\s>"']+))""", re.I)


def digest(data: bytes) -> str:
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers (names in lower case, repeated ones joined) and body."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("iso-8859-1").split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            headers[name] = f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
    return status, headers, body


def decoded(body: bytes, content_type: str) -> str:
    charset = re.search(r"charset=[\"']?([\w.:-]+)", content_type, re.I)
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def plain_text(html: str) -> str:
    """The visible text: one line per block element, single blanks."""
    text = TAG.sub("", BREAK.sub("\n", UNSEEN.sub("", html)))
    return LINES.sub("\n", BLANKS.sub(" ", unescape(text))).strip()


def derived(record_id: str | None, uri: str | None, date: str | None, block: bytes | None) -> list[tuple]:
    """The records made from one response."""
    status, headers, body = split_response(block or b"")
    kind = headers.get("content-type", "")
    is_html = "html" in kind.lower()
    html = decoded(body, kind) if is_html or kind.lower().startswith("text/") else None
    about = {"status": status, "headers": headers, "title": None, "links": []}
    if is_html:
        title = TITLE.search(html)
        about["title"] = unescape(title[1]).strip() if title else None
        links = (HREF.search(tag) for tag in ANCHOR.findall(html))
        about["links"] = [unescape("".join(m.groups(""))) for m in links if m]
    payload = digest(body)
    made = [("metadata", "application/json", json.dumps(about, ensure_ascii=False).encode("utf-8", "replace"))]
    if html is not None:
        text = plain_text(html) if is_html else html
        made.append(("conversion", "text/plain; charset=UTF-8", text.encode("utf-8", "replace")))
    out = []
    for record_type, content_type, content in made:
        name = f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{record_id} {uri} {record_type}')}>"
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": name,
            "WARC-Refers-To": record_id,
            "WARC-Target-URI": uri,
            "WARC-Date": date,
            "WARC-Block-Digest": digest(content),
            "Content-Type": content_type,
            "Content-Length": len(content),
        }
        header = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
        out.append(
            (record_type, name, record_id, uri, date, content_type, len(content), fields["WARC-Block-Digest"], payload, headers, header, content)
        )
    return out


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of ``responses``, which has the columns
    ``record_id``, ``target_uri``, ``date`` (strings) and ``block`` (the HTTP
    message as bytes, body not compressed).

    ``header`` and ``block``, followed by two line ends, make up a record of a
    WARC file. Record ids follow from the response's id and address, so a
    repeated run gives the same ones, and repeated responses equal records. An
    empty or null response gives metadata only, and so do bodies that are not
    text. Null fields are left out of the header; other columns are ignored.
    """
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def build(batches):
        for batch in batches:
            rows = [r for row in zip(*(batch[c] for c in batch.columns), strict=True) for r in derived(*row)]
            yield pd.DataFrame(rows, columns=names)

    return responses.select("record_id", "target_uri", "date", "block").mapInPandas(build, RECORDS)
