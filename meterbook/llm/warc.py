"""Derivatives of web archives: metadata and plain text for every archived response.

A response record holds what a server sent: an HTTP header and a body.  From
each one come a metadata record, with the source's headers, digests and title as
JSON, and a conversion record with the page's text.  Both are complete WARC
records that name the response they come from in WARC-Refers-To, and that
repeat its address, date and payload digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.html import Node, own_texts, parse

Headers = list[tuple[str, str]]


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_headers(data: bytes) -> tuple[str, Headers, bytes]:
    """First line, named fields in order, and what follows the empty line.  Folded lines are joined."""
    head, _, rest = data.partition(b"\r\n\r\n")
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    return first, [(k.strip(), v.strip()) for k, c, v in (line.partition(":") for line in lines) if c], rest


def field(headers: Headers, name: str, default: str = "") -> str:
    return next((v for k, v in headers if k.lower() == name.lower()), default)


def body_text(headers: Headers, body: bytes) -> str:
    """The body as text, without transfer and content encodings; what can't be decoded stays as it is."""
    if "chunked" in field(headers, "Transfer-Encoding").lower():
        parts, rest = [], body
        while (size := re.match(rb"\s*([0-9a-fA-F]+)[^\r\n]*\r\n", rest)) and int(size[1], 16):
            parts.append(rest[size.end():size.end() + int(size[1], 16)])
            rest = rest[size.end() + int(size[1], 16):]
        body = b"".join(parts) or body
    try:
        encoding = field(headers, "Content-Encoding").lower()
        body = gzip.decompress(body) if "gzip" in encoding else zlib.decompress(body) if "deflate" in encoding else body
    except (OSError, EOFError, zlib.error):
        pass
    charset = re.search(r"charset\s*=\s*[\"']?([\w-]+)", field(headers, "Content-Type") + " " + body[:1024].decode("ascii", "replace"), re.I)
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def page_lines(node: Node) -> Iterator[str]:
    """All text of a page that readers see, block by block."""
    for part in own_texts(node):
        if isinstance(part, str):
            yield part
        elif part.tag != "head":
            yield from page_lines(part)


def _record(kind: str, source: Headers, content_type: str, block: bytes) -> tuple[str, bytes]:
    """A new record that refers to its source; the same source always gives the same identifier."""
    of = field(source, "WARC-Record-ID")
    own = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {of}').urn}>"
    lines = [("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", of),
             *((n, field(source, n)) for n in ("WARC-Target-URI", "WARC-Date", "WARC-Payload-Digest") if field(source, n)),
             ("WARC-Block-Digest", digest(block)), ("Content-Type", content_type), ("Content-Length", str(len(block)))]
    return own, ("WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines) + "\r\n").encode() + block + b"\r\n\r\n"


def derive(record: bytes) -> list[tuple[str, str, str, str, bytes]]:
    """(type, identifier, refers to, payload digest, record) of both derivatives; none of a record that is no HTTP response."""
    version, source, rest = split_headers(record)
    if not version.startswith("WARC/") or field(source, "WARC-Type") != "response" or not field(source, "WARC-Record-ID"):
        return []
    length = field(source, "Content-Length")
    block = rest[:int(length)] if length.isdigit() else rest.removesuffix(b"\r\n\r\n")
    status, headers, body = split_headers(block)
    if not status.startswith("HTTP/"):
        return []
    text = body_text(headers, body)
    title = re.search(r"<title[^>]*>(.*?)</title", text, re.S | re.I)
    stated, found = field(source, "WARC-Payload-Digest"), digest(body)
    about = {"source": [list(h) for h in source], "status": status, "headers": [list(h) for h in headers], "title": " ".join(title[1].split()) if title else None,
             "payload_digest": found, "payload_intact": stated == found if stated else None, "payload_length": len(body)}
    plain = "\n".join(page_lines(parse(text))) if "html" in field(headers, "Content-Type", "text/html") else text
    made = (("metadata", "application/json", json.dumps(about, ensure_ascii=False)), ("conversion", "text/plain", plain))
    records = [(kind, *_record(kind, source, form, data.encode("utf-8", "replace"))) for kind, form, data in made]
    return [(kind, own, field(source, "WARC-Record-ID"), stated or found, record) for kind, own, record in records]


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "type", "record_id", "refers_to", "payload_digest", "record"]
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            found = [(i, *d) for i, r in enumerate(part.column(1)) if r.is_valid for d in derive(r.as_py())]
            columns = list(zip(*found)) if found else [[]] * 6
            kinds = (pa.string(), pa.string(), pa.string(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(columns[0], pa.int64())), *map(pa.array, columns[1:], kinds)], names)


def derivatives(records: DataFrame, id: str, record: str = "record") -> DataFrame:
    """Two rows per response record: id, type, record_id, refers_to, payload_digest, record.

    ``record`` holds whole WARC records.  Null ones, records of other types and responses without an
    identifier or an HTTP header have no derivatives.  Repeated records give repeated rows.
    """
    chosen = records.select(F.col(id).alias("id"), F.col(record).cast("binary").alias("record"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(_derive, f"id {kind}, type string, record_id string, refers_to string, payload_digest string, record binary").withColumnRenamed("id", id)
