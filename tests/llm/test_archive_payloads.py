"""Packed responses give the same text as plain ones."""

import gzip
import zlib

import pytest

from quarry.llm import archive

# A made-up page.
PAGE = "<title>Tea</title><p>Grüner Tee</p><p>and more</p>".encode() * 50


def chunked(body):
    parts = [body[i:i + 1000] for i in range(0, len(body), 1000)]
    return b"".join(b"%x;note\r\n%s\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


RAW = zlib.compressobj(wbits=-15)
PACKED = [
    ("Content-Encoding: gzip", gzip.compress(PAGE)), ("Content-Encoding: deflate", zlib.compress(PAGE)),
    ("Content-Encoding: deflate", RAW.compress(PAGE) + RAW.flush()), ("Transfer-Encoding: chunked", chunked(PAGE)),
    ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", chunked(gzip.compress(PAGE))),
    ("Content-Encoding: gzip", gzip.compress(PAGE[:1000]) + gzip.compress(PAGE[1000:])),
    ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", PAGE)]  # unpacked by the crawler already


@pytest.mark.parametrize("header, body", PACKED)
def test_packed_bodies_give_the_plain_text(header, body):
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n{header}\r\n\r\n".encode() + body
    about, text = archive.derived_records("<urn:x>", "http://example.org", None, block)
    assert text["content"] == archive.plain_text(PAGE.decode())
    assert about["source_digest"] == archive.digest(body)


def test_unknown_packing_has_metadata_only_and_given_digests_stay(spark):
    block = b"HTTP/1.1 200 OK\r\nContent-Encoding: br\r\n\r\n\x01\x02"
    rows = [("a", "http://example.org", None, block, "sha1:GIVEN"), ("b", "http://example.org", None, block, None), ("c", None, None, None, None)]
    made = archive.build_derivatives(spark.createDataFrame(
        rows, "record_id string, target_uri string, date string, block binary, payload_digest string")).collect()
    assert [(r.refers_to, r.warc_type, r.source_digest) for r in made if r.refers_to != "c"] == [
        ("a", "metadata", "sha1:GIVEN"), ("b", "metadata", archive.digest(b"\x01\x02"))]
    assert [r.warc_type for r in made if r.refers_to == "c"] == ["metadata", "conversion"]
