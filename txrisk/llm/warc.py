"""Metadata and plain-text records derived from archived web responses (WARC 1.1).

Each response gives a metadata record (title, language, size of the text and
the response's own HTTP headers) and a conversion record (the page's text).
Both name the response they refer to, keep its address and date, and carry the
digest of their own block; record ids follow from the response's, so reruns
write the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.session import ship_package

COLUMNS = ("record_id", "record_type", "refers_to", "target_uri", "warc_date", "source_payload_digest",
           "block_digest", "content_length", "record")
_TYPES = {c: "long" if c == "content_length" else "string" for c in COLUMNS}

# A closed head ends before the body; one that is left open ends at the first thing that cannot stand in a head.
_HEAD = (
    r"<head\b[^<]*+(?:<(?!/?head\b|body\b)[^<]*+)*+</head\s*>"
    r"|<head\b[^>]*>(?:\s+|<!--.*?-->|<(?:meta|link|base)\b[^>]*>"
    r"|<title\b[^>]*>(?:[^<]*+(?:<(?!/?(?:title|head|body)\b)[^<]*+)*+</title\s*>|[^<]*+)"
    r"|<(?P<inner>script|style|noscript|template)\b.*?</(?P=inner)\s*>)*+")
# One pass over the page: comments, the head, elements without text, then single tags; other open ends reach to the end.
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|{_HEAD}|<(?P<hidden>script|style|noscript|template)\b.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<tag>/?[a-z][a-z0-9]*|!|\?)[^>]*(?:>|\Z)", re.S | re.I)
# An open tag that nothing closes reaches to the end, so that no part of a page is searched for each of them again.
_TITLE = re.compile(r"<title[^>]*+(?:>|\Z)", re.I)
_TITLE_END = re.compile(r"</title", re.I)
_HTML = re.compile(r"<html[^>]*+", re.I)
_LANG = re.compile(r".*\blang=[\"']?([A-Za-z-]+)", re.S | re.I)
_INLINE = frozenset("a abbr b bdi bdo cite code em font i kbd mark q s samp small span strong sub sup tt u var".split())


def page_text(page: str) -> str:
    """Readable text of an HTML page; each block on its own line."""
    gap = lambda m: "" if (m["tag"] or "").strip("/").lower() in _INLINE else "\n"
    lines = html.unescape(_MARKUP.sub(gap, page)).split("\n")
    return "\n".join(filter(None, (" ".join(x.split()) for x in lines)))


def page_title(page: str) -> str:
    """Text of the first title that is closed, else empty."""
    start = _TITLE.search(page)
    end = start and _TITLE_END.search(page, start.end())
    return html.unescape(page[start.end():end.start()]) if end else ""


def page_language(page: str) -> str:
    """The language that the page's html element declares, else empty."""
    found = (_LANG.match(tag[0]) for tag in _HTML.finditer(page))
    return next((m[1] for m in found if m), "")


def digest(block: bytes) -> str:
    """A labelled digest as archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def split_response(content: str) -> tuple[str, list[tuple[str, str]], str]:
    """Status line, headers and body of an HTTP response; without a header block all is body."""
    if not content.startswith("HTTP/"):
        return "", [], content
    head, _, body = content.partition("\r\n\r\n")
    status, *lines = head.split("\r\n")
    return status, [(k.strip(), v.strip()) for k, _, v in (x.partition(":") for x in lines)], body


def write_record(kind: str, refers_to: str, uri: str, date: str, content_type: str, block: str) -> dict:
    """A record with its headers, as a row of ``COLUMNS``."""
    data = block.encode("utf-8", "replace")
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>"
    head = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", refers_to), ("WARC-Target-URI", uri),
            ("WARC-Date", date), ("WARC-Block-Digest", digest(data)), ("Content-Type", content_type),
            ("Content-Length", str(len(data)))]
    lines = "".join(f"{k}: {_one_line(v)}\r\n" for k, v in head if v)
    return {"record_id": record_id, "record_type": kind, "refers_to": refers_to, "target_uri": uri, "warc_date": date,
            "block_digest": digest(data), "content_length": len(data), "record": f"WARC/1.1\r\n{lines}\r\n{block}\r\n\r\n"}


def _one_line(value: str) -> str:
    return " ".join(value.split())


def derive(record_id: str, uri: str, date: str, content: str, payload_digest: str = "") -> list[dict]:
    """The metadata and the conversion record of one response.

    ``payload_digest`` is the response's own; without one, its decoded body is digested.
    """
    status, headers, body = split_response(content)
    text = page_text(body)
    source = payload_digest or digest(body.encode("utf-8", "replace"))
    fields = [("title", page_title(body)), ("language", page_language(body)),
              ("text-characters", str(len(text))), ("source-payload-digest", source), ("source-status", status),
              *((f"source-header-{k.lower()}", v) for k, v in headers)]
    block = "".join(f"{k}: {_one_line(v)}\r\n" for k, v in fields if v)
    made = [write_record("metadata", record_id, uri, date, "application/warc-fields", block),
            write_record("conversion", record_id, uri, date, "text/plain; charset=utf-8", text)]
    return [x | {"source_payload_digest": source} for x in made]


def derived_records(responses: DataFrame) -> DataFrame:
    """Two records per response, as rows of ``COLUMNS``.

    ``responses`` has record_id, target_uri, warc_date and content (the HTTP
    response as text).  If it also has payload_digest, that digest is passed on
    as it is; one is computed where it is null or empty.  Other nulls count as
    empty; a header without value is left out.  Equal responses give equal records.
    """
    ship_package(responses.sparkSession)
    source = ["record_id", "target_uri", "warc_date", "content"]
    source += [c for c in responses.columns if c == "payload_digest"]
    rows = responses.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in source])
    schema = pa.schema([(c, pa.int64() if t == "long" else pa.string()) for c, t in _TYPES.items()])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 256):
                rows = whole.slice(i, 256)
                made = [x for row in zip(*(c.to_pylist() for c in rows.columns)) for x in derive(*row)]
                yield pa.RecordBatch.from_pylist(made, schema=schema)

    return rows.mapInArrow(convert, ", ".join(f"{c} {t}" for c, t in _TYPES.items()))
