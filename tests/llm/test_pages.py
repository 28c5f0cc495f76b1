"""Pages with spans, style rules and broken tags, and archive records with packed bodies. All pages are made up."""

import gzip
import json
import time
import zlib

import pytest

from qaforge.llm import warc
from qaforge.llm.html_text import render


@pytest.mark.parametrize("page, shown", [
    ("<table><tr><td colspan=2>Both</td><td>C</td></tr><tr><td rowspan=2>a</td><td>b</td><td>c</td></tr><tr><td>d</td><td>e</td></tr></table>",
     "Both  C\na  b  c\n   d  e"),
    ("<table><tr><td colspan='2'>a long heading</td><td>x</td></tr><tr><td>1<td>2<td>3</table>", "a long heading  x\n1  2            3"),
    ("<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d</table>", "a  b\n   c\n   d"),
    ("<style>/* .b{} */ .ad, #x {display: none} @media print {p {display:none}}</style><p>a</p><p class='big ad'>b</p><b id=x>c</b>d", "a\n\nd"),
    ("<style>p.n{display:none} p.n{display:block}</style><p class=n>a", "a"),
    ("a<dialog>b</dialog><dialog open>c</dialog>", "ac"), ("a<!-- b > c", "a"), ("a > b <!c", "a > b"), ("a <b", "a <b")])
def test_what_a_page_shows(page, shown):
    assert render(page) == shown


@pytest.mark.parametrize("piece", ["<div>", '<a href="', '<a ">"', "<p>a<table><div>", "<ul><li>a", "<td colspan=9 rowspan=0>a", "<style>display"])
def test_time_of_broken_pages_grows_with_their_length(piece):
    took = []
    for size in (200_000, 800_000):
        started = time.process_time()
        render(piece * (size // len(piece)) + '">')
        took.append(time.process_time() - started)
    assert took[1] < 8 * took[0] + 1


PAGE = "<title>Tést</title><p>Some text</p>".encode()
RAW = zlib.compressobj(wbits=-15)
CHUNKED = b"5;x=1\r\n" + PAGE[:5] + b"\r\n%x\r\n" % (len(PAGE) - 5) + PAGE[5:] + b"\r\n0\r\n\r\n"


@pytest.mark.parametrize("header, body, text", [
    ("Content-Encoding: gzip", gzip.compress(PAGE), "Some text"), ("Content-Encoding: deflate", zlib.compress(PAGE), "Some text"),
    ("Content-Encoding: deflate", RAW.compress(PAGE) + RAW.flush(), "Some text"), ("Transfer-Encoding: chunked", CHUNKED, "Some text"),
    ("Transfer-Encoding: chunked", PAGE, "Some text"), ("Content-Encoding: gzip", PAGE, "Some text"), ("Content-Encoding: br", b"\x8b\x01", ""),
    ("Content-Encoding: gzip", b"\x1f\x8b\x08", "")])
def test_packed_bodies(header, body, text):
    meta, conversion = warc.derive("<urn:uuid:1>", "http://a.example/", None, f"HTTP/1.1 200 OK\r\n{header}\r\n\r\n".encode() + body)
    assert conversion[9] == text
    assert json.loads(meta[9])["title"] == ("Tést" if text else None)


def test_source_headers_and_digest_are_kept(spark):
    rows = spark.createDataFrame([("<urn:uuid:1>", "u", "d", b"HTTP/1.1 200 OK\r\nServer: s\r\n\r\nx", "sha1:ABC", "WARC-IP-Address: 192.0.2.1\r\n")],
                                 "record_id string, target_uri string, warc_date string, http binary, sum string, headers string")
    got = warc.build_derivatives(rows, "sum", "headers").collect()
    assert len(got) == 2
    for r in got:
        assert r.payload_digest == "sha1:ABC" and json.loads(r.source_headers) == [["WARC-IP-Address", "192.0.2.1"], ["Server", "s"]]
        assert f"WARC-Source-Headers: {r.source_headers}" in r.headers
