"""Secrets in texts, also where they are wrapped in other encodings.

A text is the first layer.  What is encoded in a layer makes new ones: the layer with
its URL and Unicode escapes resolved, and the content of every base64 value,
unpacked if it is compressed.  New layers go on a worklist and are searched in the same way,
until none is left.  A layer that was seen before isn't searched again, so that values that
unpack to themselves come to an end.  Each layer knows which part of the text every one of its
characters stands for, and its secrets are reported there.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.text import slices

#: Kinds of secrets with their patterns, the group that tells how long a secret is and the least length.
KINDS = {
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
ESCAPES = re.compile(r"%[0-9A-Fa-f]{2}(?:%[0-9A-Fa-f]{2})*|\\u[0-9A-Fa-f]{4}(?:\\u[0-9A-Fa-f]{4})*")
#: Base64 of either alphabet; shorter values hold no secret.
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
UNPACK = ((b"\x1f\x8b", lambda: zlib.decompressobj(31)), (b"x", zlib.decompressobj), (b"BZh", bz2.BZ2Decompressor), (b"\xfd7zXZ", lzma.LZMADecompressor))
#: Bytes and units that are no text become one character each.
HANDLING = {"utf-8": "surrogateescape", "utf-16-be": "surrogatepass"}
#: Unpacked values are searched in pieces of so many bytes, which overlap.
PIECE, OVERLAP = 4 << 20, 256 << 10
SECRET = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("plain", pa.bool_())])


class Layer:
    """A text in which character i stands for the characters from first[i] to end[i] of the original."""

    def __init__(self, text: str, first: np.ndarray | None = None, end: np.ndarray | None = None) -> None:
        self.text, self.first, self.end = text, first, end

    def span(self, a: int, b: int) -> tuple[int, int]:
        return (a, b) if self.first is None else (int(self.first[a]), int(self.end[b - 1]))

    def ends(self) -> tuple[np.ndarray, np.ndarray]:
        places = np.arange(len(self.text) + 1)
        return (places[:-1], places[1:]) if self.first is None else (self.first, self.end)


def _places(text: str, encoding: str) -> np.ndarray:
    """The first byte of each character in an encoded text, with the end of the text as last."""
    if encoding == "utf-8" and text.isascii():
        return np.arange(len(text) + 1)
    return np.cumsum([0, *(len(c.encode(encoding, HANDLING[encoding])) for c in text)])


def _resolved(layer: Layer) -> Iterator[Layer]:
    """The layer with its escapes resolved, if it has any."""
    escapes = list(ESCAPES.finditer(layer.text))
    if not escapes:
        return
    first, end = layer.ends()
    parts, firsts, ends, at = [], [], [], 0
    for match in escapes:
        a, b = match.span()
        # Bytes of either encoding, and how many characters of an escape stand for one of them.
        encoding, mark, width = ("utf-8", "%", 3) if match.group()[0] == "%" else ("utf-16-be", "\\u", 3)
        text = bytes.fromhex(match.group().replace(mark, "")).decode(encoding, HANDLING[encoding])
        places = a + width * _places(text, encoding)
        parts += [layer.text[at:a], text]
        firsts += [first[at:a], first[places[:-1]]]
        ends += [end[at:a], end[places[1:] - 1]]
        at = b
    yield Layer("".join([*parts, layer.text[at:]]), np.concatenate([*firsts, first[at:]]), np.concatenate([*ends, end[at:]]))


def _pieces(data: bytes) -> Iterator[bytes]:
    """What compressed data unpack to, in pieces; nothing if they aren't compressed.  Damaged data end where they can't be read."""
    make = next((m for magic, m in UNPACK if data.startswith(magic)), None)
    if make is None:
        return
    unpacker, rest, before = make(), data, b""
    try:
        while not unpacker.eof:
            piece = unpacker.decompress(rest, PIECE)
            rest = getattr(unpacker, "unconsumed_tail", b"")
            if not piece:
                break
            yield before + piece
            before = piece[-OVERLAP:]
    except (zlib.error, OSError, lzma.LZMAError, EOFError):
        return


def _contents(layer: Layer) -> Iterator[Layer]:
    """What the base64 values of a layer hold, if it is text or compressed."""
    for match in ENCODED.finditer(layer.text):
        value = match.group().rstrip("=").translate({45: 43, 95: 47})
        try:
            data = base64.b64decode(value + "=" * (-len(value) % 4))
        except binascii.Error:
            continue
        packed = False
        for piece in _pieces(data):
            packed, text = True, piece.decode("utf-8", "surrogateescape")
            yield Layer(text, *(np.broadcast_to(x, len(text)) for x in layer.span(*match.span())))
        if not packed:
            try:
                text = data.decode()
            except UnicodeDecodeError:
                continue
            # Three bytes take four characters, so that two bytes can share one.
            places, (first, end) = _places(text, "utf-8"), layer.ends()
            yield Layer(text, first[match.start() + places[:-1] * 4 // 3], end[match.start() + (places[1:] * 4 + 2) // 3 - 1])


def secrets_in(text: str) -> list[tuple[int, int, str, bool]]:
    """All secrets as (start, end, kind, plain), in order of start, kind and end; plain ones stand in the text itself."""
    found, seen, work = {}, set(), [iter([Layer(text)])]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        plain = len(work) == 1
        if not plain:
            known = hashlib.sha256(layer.text.encode("utf-8", "surrogatepass")).digest(), layer.span(0, len(layer.text)) if layer.text else None
            if known in seen:
                continue
            seen.add(known)
        for k, (pattern, group, least) in enumerate(KINDS.values()):
            for match in pattern.finditer(layer.text):
                if match.end(group) - match.start(group) >= least:
                    start, end = layer.span(*match.span())
                    found.setdefault((start, k, end), plain)
        work.append(chain(_resolved(layer), _contents(layer)))
    kinds = list(KINDS)
    return [(start, end, kinds[k], plain) for (start, k, end), plain in sorted(found.items())]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in slices(batch.column(1)):
            found = [[dict(zip(SECRET.names, secret)) for secret in secrets_in(text)] for text in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(found, pa.list_(SECRET))], ["id", "secrets"])


def secrets(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: id and secrets, a list of (start, end, kind, plain).

    ``start`` and ``end`` count characters of the whole text; ``kind`` is one of `KINDS`.  Secrets
    that aren't ``plain`` were found in another layer, and the span is that of the
    characters that encode them.  Secrets in the text itself are all listed, whatever
    the other layers hold.  Null and empty texts have none; rows that repeat or have a null id are
    returned like any other.  In compressed values, only a secret or an encoded value longer than `OVERLAP`
    can be missed.
    """
    kind = docs.schema[id].dataType.simpleString()
    chosen = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    found = chosen.mapInArrow(_scan, f"id {kind}, secrets array<struct<start:long,end:long,kind:string,plain:boolean>>")
    return found.withColumnRenamed("id", id)
