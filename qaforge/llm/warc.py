"""Builds the derived records of a web archive: page metadata and plain text.

Every response record gives a ``metadata`` record, a JSON object with the HTTP
status, headers, title and links, and a ``conversion`` record with the page's
visible text. Both name the response they refer to and repeat its address, date,
source headers and payload digest, so either can be used without the original.
Chunked and compressed bodies are unpacked first.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qaforge.llm.html_text import render

LINK = re.compile(r"""<a\s[^>]*?href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.I | re.S)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)
PLAIN_PATH = re.compile(r"(?:/[\w%-]+)+")
SITE = re.compile(r"https?://[^/?#]+")
SCHEMA = """record_id string, record_type string, refers_to string, target_uri string, warc_date string,
    payload_digest string, block_digest string, content_type string, headers string, block string, source_headers string"""


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def parse_http(message: bytes) -> tuple[int | None, list[list[str]], bytes]:
    """Status, headers in order and body of an HTTP response; a bare body has neither."""
    head, gap, body = message.partition(b"\r\n\r\n")
    if not head.startswith(b"HTTP/") or not gap:
        return None, [], message
    first, *lines = head.decode("latin-1").split("\r\n")
    status = first.split(" ")[1:2]
    headers = [[k.strip(), v.strip()] for k, _, v in (x.partition(":") for x in lines)]
    return int(status[0]) if status and status[0].isdigit() else None, headers, body


def unchunk(body: bytes) -> bytes:
    """The body without chunk sizes; as it is if it has none, as some crawlers remove them but keep the header."""
    parts, at = [], 0
    while at < len(body):
        end = body.find(b"\r\n", at)
        size = body[at:end].partition(b";")[0].strip() if 0 <= end < at + 1000 else b""
        if not re.fullmatch(rb"[0-9A-Fa-f]{1,15}", size):
            return b"".join(parts) if parts else body
        n = int(size, 16)
        if n == 0:
            break
        parts.append(body[end + 2:end + 2 + n])
        at = end + 2 + n + 2
    return b"".join(parts)


def decompress(body: bytes, encoding: str) -> bytes:
    """The body without one content encoding.

    Text that was stored unpacked under its old header stays as it is, a damaged stream gives
    what can be read of it, and an encoding other than gzip and deflate gives nothing.
    """
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        return b""
    for form in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS) if encoding == "deflate" else (zlib.MAX_WBITS | 32,):
        unpack, parts = zlib.decompressobj(form), []
        try:
            for at in range(0, len(body), 1 << 16):
                parts.append(unpack.decompress(body[at:at + (1 << 16)]))
        except zlib.error:
            pass
        if any(parts):
            return b"".join(parts)
    return body if body.lstrip()[:1] == b"<" else b""


def _decoded(body: bytes, headers: list[list[str]]) -> str:
    named = CHARSET.search(next((v for k, v in headers if k.lower() == "content-type"), ""))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _link(href: str, base: str) -> str:
    """The address a link leads to; plain paths, the most frequent kind, need no parsing."""
    if PLAIN_PATH.fullmatch(href) and (site := SITE.match(base)):
        return site[0] + href
    try:
        return urljoin(base, unescape(href).strip())
    except ValueError:
        return href


def derive(record_id: str | None, uri: str | None, date: str | None, message: bytes | None,
           payload: str | None = None, record_headers: str | None = None) -> list[tuple]:
    """The metadata and the conversion record of one response."""
    status, headers, body = parse_http(message or b"")
    encodings = {k.lower(): v.lower() for k, v in headers if k.lower() in ("transfer-encoding", "content-encoding")}
    if "chunked" in encodings.get("transfer-encoding", ""):
        body = unchunk(body)
    payload = payload or digest(body)
    for encoding in reversed(encodings.get("content-encoding", "").split(",")):
        body = decompress(body, encoding.strip())
    html = _decoded(body, headers)
    lines = [x.partition(":") for x in (record_headers or "").splitlines() if ":" in x]
    source = json.dumps([[k.strip(), v.strip()] for k, _, v in lines] + headers)
    title = TITLE.search(html)
    links = dict.fromkeys(_link(next(x for x in m.groups() if x is not None), uri or "") for m in LINK.finditer(html))
    about = {"status": status, "headers": headers, "title": " ".join(unescape(title[1]).split()) if title else None, "links": list(links)}
    out = []
    for kind, content_type, text in (("metadata", "application/json", json.dumps(about, ensure_ascii=False)),
                                     ("conversion", "text/plain; charset=utf-8", render(html))):
        block = text.encode("utf-8", "replace")
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id}#{kind}')}>"
        named = {"WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": record_id, "WARC-Target-URI": uri, "WARC-Date": date,
                 "WARC-Payload-Digest": payload, "WARC-Block-Digest": digest(block), "WARC-Source-Headers": source,
                 "Content-Type": content_type, "Content-Length": str(len(block))}
        lines = "\r\n".join(["WARC/1.0", *[f"{k}: {' '.join(v.split())}" for k, v in named.items() if v is not None]])
        out.append((own, kind, record_id, uri, date, payload, named["WARC-Block-Digest"], content_type, lines, block.decode(), source))
    return out


def build_derivatives(responses: DataFrame, payload_digest: str | None = None, record_headers: str | None = None) -> DataFrame:
    """Two linked records for each response record.

    ``responses`` needs ``record_id``, ``target_uri``, ``warc_date`` (strings) and
    ``http`` (binary: the HTTP message). ``payload_digest`` and ``record_headers`` name
    columns with the source record's own digest, else computed, and its header lines.
    ``source_headers`` of the result lists these and the HTTP headers. ``headers`` and ``block`` of the result,
    joined by a blank line and followed by two line breaks, are the record as it
    stands in a file. Null columns leave their header out; a null or empty message
    gives records without links and text. Repeated responses give equal records.
    An empty table gives no rows; further columns are ignored.
    """
    names = [x.split()[0] for x in SCHEMA.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r for values in zip(*(c.to_pylist() for c in batch.columns)) for r in derive(*values)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)] if rows else [pa.array([], pa.string())] * len(names), names)

    return responses.select(*[F.col(c).cast("string").alias(c) for c in ("record_id", "target_uri", "warc_date")],
                            F.col("http").cast("binary").alias("http"),
                            *[(F.col(c) if c else F.lit(None)).cast("string").alias(name) for name, c in
                              (("payload_digest", payload_digest), ("record_headers", record_headers))]).mapInArrow(run, SCHEMA)
