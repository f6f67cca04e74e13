"""Derive metadata and plain text from archived web responses.

Each WARC response record gives a metadata record, which describes the response and its
links, and, if it holds text, a conversion record with that text. Both name the response in
WARC-Refers-To and carry its HTTP headers and payload digest, so they can be traced and
checked without the page itself. Responses are handled one by one, without a shuffle.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = ("warc_type string, record_id string, refers_to string, target_uri string, date string, content_type string, "
          "source_status int, source_headers map<string,string>, source_digest string, block_digest string, "
          "content string, record binary")

# Of a head only the title and these elements hold text, so it doesn't matter where the head ends. An svg may close itself.
_HIDDEN = re.compile(r"""<!--.*?(?:-->|\Z)|<svg\b(?:[^>"']|"[^"]*"|'[^']*')*+(?<=/)>"""
                     r"|<(script|style|template|noscript|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>", re.S | re.I)
_TAG = r"""[^>"']*+(?:(?:"[^"]*"|'[^']*')[^>"']*+)*+>"""
_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|head"
                    r"|header|hr|li|main|nav|ol|option|p|pre|section|table|td|th|tr|ul)\b" + _TAG, re.I)
_OTHER = re.compile(r"</?[a-z]" + _TAG, re.I)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)
_LINK = re.compile(r"""<(a|area|link|img|script|iframe)\b[^>]*?\s(?:href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_CHARSET = re.compile(rb"""<meta\b[^>]*?charset\s*=\s*["']?([\w.:-]+)""", re.I)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Status, headers by lower-case name (repeated ones joined by commas) and body of an HTTP response.

    A block that does not begin as one is all body.
    """
    if not block.startswith(b"HTTP/"):
        return None, {}, block
    head, _, body = block.partition(b"\r\n\r\n")
    first, *lines = head.decode("latin-1").split("\r\n")
    status = re.match(r"\S+\s+(\d{3})\b", first)
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            headers[name] = f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
    return int(status[1]) if status else None, headers, body


def _unchunked(body: bytes) -> bytes:
    """A chunked body in one piece; one that holds no chunks, as some crawlers store it, stays as it is."""
    parts, at = [], 0
    while size := _CHUNK_SIZE.match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts) if parts else body


def _inflated(body: bytes) -> bytes:
    """A gzip or deflate body unpacked, as far as it is whole; one that is not packed stays as it is."""
    for window in (47, -15):  # with a gzip or zlib header, and without any
        parts, rest = [], body
        try:
            while rest:
                unpack = zlib.decompressobj(window)
                parts.append(unpack.decompress(rest))
                rest = unpack.unused_data
        except zlib.error:
            pass
        if any(parts):
            return b"".join(parts)
    return body


def payload(headers: dict[str, str], body: bytes) -> bytes | None:
    """The body as it was before it was packed for transfer; None if it is packed in a way not known here."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _unchunked(body)
    for coding in reversed(re.split(r"[\s,]+", headers.get("content-encoding", "").lower())):
        if coding in ("gzip", "x-gzip", "deflate"):
            body = _inflated(body)
        elif coding not in ("", "identity"):
            return None
    return body


def decoded(body: bytes, content_type: str) -> str:
    """The body as text in the charset of its header, else of its meta tag, else UTF-8; wrong bytes are replaced."""
    named = re.search(r"charset\s*=\s*[\"']?([\w.:-]+)", content_type, re.I)
    inside = _CHARSET.search(body[:4096])
    for charset in (named and named[1], inside and inside[1].decode("ascii", "replace"), "utf-8"):
        try:
            return body.decode(charset, "replace") if charset else body.decode("utf-8")
        except (LookupError, UnicodeDecodeError):
            continue
    return body.decode("utf-8", "replace")


def plain_text(page: str) -> str:
    """What a page shows, one line for each block of text, white space collapsed."""
    page = _OTHER.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page)))
    lines = (" ".join(line.split()) for line in html.unescape(page).split("\n"))
    return "\n".join(line for line in lines if line)


def warc_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """One WARC/1.0 record; fields without a value are left out."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.0", *lines, f"Content-Length: {len(block)}"])
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def derived_records(record_id: str | None, target_uri: str | None, date: str | None, block: bytes | None,
                    payload_digest: str | None = None) -> Iterator[dict]:
    """The metadata record of one response and, for HTML or plain text, its conversion record."""
    status, headers, body = split_response(block or b"")
    source, body = payload_digest or digest(body), payload(headers, body)
    refers_to = record_id or f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {date} {source}')}>"
    kind = headers.get("content-type", "text/html")
    media = kind.partition(";")[0].strip().lower()
    page = decoded(body, kind) if body is not None and media in ("text/html", "application/xhtml+xml", "text/plain") else None
    about: dict = {"status": status, "headers": headers, "payload_digest": source, "payload_length": None if body is None else len(body)}
    if page is not None and media != "text/plain":
        title = _TITLE.search(page)
        about["title"] = " ".join(html.unescape(title[1]).split()) if title else None
        about["links"] = [{"tag": tag.lower(), "url": html.unescape(a or b or c)} for tag, a, b, c in _LINK.findall(page)]
    made = [("metadata", "application/json", json.dumps(about, ensure_ascii=False))]
    if page is not None:
        made.append(("conversion", "text/plain", page if media == "text/plain" else plain_text(page)))
    for warc_type, content_type, content in made:
        data = content.encode("utf-8", "replace")
        own_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {warc_type}')}>"
        fields = {"WARC-Type": warc_type, "WARC-Record-ID": own_id, "WARC-Refers-To": refers_to,
                  "WARC-Target-URI": target_uri, "WARC-Date": date, "WARC-Block-Digest": digest(data),
                  "WARC-Source-Payload-Digest": source, "Content-Type": content_type}
        yield {"warc_type": warc_type, "record_id": own_id, "refers_to": refers_to, "target_uri": target_uri, "date": date,
               "content_type": content_type, "source_status": status, "source_headers": list(headers.items()),
               "source_digest": source, "block_digest": digest(data), "content": content, "record": warc_record(fields, data)}


_TYPES = pa.schema([(n, pa.string()) for n in ("warc_type", "record_id", "refers_to", "target_uri", "date", "content_type")]
                   + [("source_status", pa.int32()), ("source_headers", pa.map_(pa.string(), pa.string()))]
                   + [(n, pa.string()) for n in ("source_digest", "block_digest", "content")] + [("record", pa.binary())])


def build_derivatives(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of WARC responses (record_id, target_uri, date, block).

    ``block`` is the whole HTTP response. A NULL or empty block counts as an empty page. A
    response without record_id gets one from its address, date and payload. Media types other
    than HTML and plain text have metadata only, and so have bodies packed otherwise than chunked, by gzip or by deflate.
    A further column ``payload_digest``, the digest that the response's own record gives, is kept as it is; where it
    is missing or NULL, the digest of the body as stored takes its place. Repeated responses give repeated records
    with the same ids. Other columns are ignored.
    """
    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256).to_pylist()
                yield pa.RecordBatch.from_pylist([record for r in rows for record in derived_records(**r)], schema=_TYPES)

    given = F.col("payload_digest").cast("string") if "payload_digest" in responses.columns else F.lit(None).cast("string")
    return responses.select(*(F.col(c).cast("string") for c in ("record_id", "target_uri", "date")),
                            F.col("block").cast("binary"), given.alias("payload_digest")).mapInArrow(derive, SCHEMA)
