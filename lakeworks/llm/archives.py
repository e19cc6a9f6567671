"""Derived records of a web archive.

Every response record of a WARC archive gets a metadata record, with what its
headers and page say about it as JSON, and if it is a page of text, a
conversion record with its plain text. Both refer to the response and name
each other; target, date and the digest of the payload are carried over, and
each new block has a digest of its own.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.pages import _TOKEN, INLINE
from lakeworks.llm.words import pieces

_LINK = re.compile(r"""<a\s[^>]*?\bhref\s*=\s*["']?([^\s"'>]+)""", re.I)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.I | re.S)
_FIELDS = ("record_id", "type", "refers_to", "concurrent_to", "target_uri", "date", "payload_digest", "block_digest", "content_type")
SCHEMA = ", ".join(f"{f} string" for f in _FIELDS) + ", content_length long, block string"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def derived_id(source: str, kind: str) -> str:
    """A record id that depends on the source record only, so a rerun links alike."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source}')}>"


def plain_text(page: str) -> str:
    """All text of a page, a line for each block, without markup and scripts."""
    from html import unescape

    parts = []
    for token in _TOKEN.finditer(page):
        raw, _, name, _, plain = token.groups()
        if plain:
            parts.append(plain.replace("\n", " "))
        elif not raw and name and name.lower() not in INLINE:
            parts.append("\n")
        elif name and name.lower() == "br":
            parts.append("\n")
    lines = (" ".join(line.split()) for line in unescape("".join(parts)).split("\n"))
    return "\n".join(line for line in lines if line)


def http_headers(text: str) -> tuple[str, dict[str, str]]:
    """Status line and headers (names in lower case; of repeated ones all
    values, comma-joined) of an HTTP response's head."""
    status, *lines = text.split("\r\n") if text else [""]
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            headers[name] = f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
    return status, headers


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "payload"):
        rows = []
        for r in batch.to_pylist():
            payload = r["payload"] or ""
            status, headers = http_headers(r["http_headers"] or "")
            kind = headers.get("content-type", "").partition(";")[0].strip().lower()
            is_page = kind in ("text/html", "application/xhtml+xml")
            carried = digest(payload.encode()) if r["payload_digest"] is None else r["payload_digest"]
            source = r["record_id"] or " ".join((r["target_uri"] or "", r["date"] or "", r["http_headers"] or "", digest(payload.encode())))
            title = _TITLE.search(payload) if is_page else None
            about = {"status": status, "headers": headers, "title": plain_text(title[1]) if title else None,
                     "links": _LINK.findall(payload) if is_page else [], "payload-length": len(payload.encode()), "payload-digest": carried}
            made = [("metadata", "application/json", json.dumps(about, ensure_ascii=False))]
            if kind.startswith("text/") or is_page:
                made.append(("conversion", "text/plain", plain_text(payload) if is_page else payload))
            ids = [derived_id(source, m[0]) for m in made]
            for i, (name, content, block) in enumerate(made):
                other = ids[1 - i] if len(ids) == 2 else None
                rows.append((ids[i], name, r["record_id"], other, r["target_uri"], r["date"], carried, digest(block.encode()), content, len(block.encode()), block))
        columns = list(zip(*rows, strict=True)) or [()] * 11
        yield pa.record_batch([pa.array(c, pa.int64() if i == 9 else pa.string()) for i, c in enumerate(columns)], [*_FIELDS, "content_length", "block"])


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of the responses (record_id,
    target_uri, date, http_headers, payload_digest, payload), all strings.

    A missing digest is computed from the payload. Null headers or payloads
    count as empty; a response without a text content type has no conversion.
    Without a record id, the new ids follow from all of the response. A
    repeated response has its records repeated. Other columns are ignored.
    """
    names = ["record_id", "target_uri", "date", "http_headers", "payload_digest", "payload"]
    return responses.select(*[F.col(n).cast("string") for n in names]).mapInArrow(_derive, SCHEMA)


def warc_bytes(record: dict) -> bytes:
    """One derived record in the WARC/1.0 format."""
    headers = {"WARC-Type": record["type"], "WARC-Record-ID": record["record_id"], "WARC-Refers-To": record["refers_to"], "WARC-Concurrent-To": record["concurrent_to"],
               "WARC-Target-URI": record["target_uri"], "WARC-Date": record["date"], "WARC-Payload-Digest": record["payload_digest"], "WARC-Block-Digest": record["block_digest"],
               "Content-Type": record["content_type"], "Content-Length": record["content_length"]}
    head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return head.encode() + b"\r\n" + record["block"].encode() + b"\r\n\r\n"
