"""Token counts of whole texts with a given tokenizer, whatever their length.

Long texts are encoded in overlapping chunks.  Where the encodings of two
chunks have the same words with the same tokens in the overlap, away from both
cut edges, tokenization no longer depends on where a chunk began, as words are
split off from left to right; the chunks are joined there.  If the overlap has
no such place, it is doubled, up to a chunk that holds both.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from meterbook.llm.text import slices

CHUNK_CHARS, OVERLAP_CHARS = 1 << 15, 256


@lru_cache(1)
def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _words(encoding: Encoding, at: int, low: int, high: int) -> dict[tuple[int, int, tuple[int, ...]], int]:
    """Words within a part of the text, as (start, end, tokens), with their first token; ``at`` is where the chunk begins."""
    words, ids, spans = encoding.word_ids, encoding.ids, encoding.offsets
    out, first = {}, 0
    for k in range(1, len(ids) + 1):
        if k == len(ids) or words[k] != words[first]:
            start, end = spans[first][0] + at, spans[k - 1][1] + at
            if first and words[first] is not None and low < start and end < high:
                out[start, end, tuple(ids[first:k])] = first
            first = k
            if start >= high:
                break
    return out


def encode(tokenizer: Tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[int]:
    """The tokens of a text, the same as from one call, without begin or end tokens."""
    one = lambda a, b: tokenizer.encode(text[a:b], add_special_tokens=False)
    edge = 1 + max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    ids, begin, end, kept = [], 0, min(chunk, len(text)), 0
    left = one(begin, end)
    while end < len(text):
        shared = overlap
        while True:
            start = max(begin, end - shared)
            stop = min(len(text), end + max(chunk, end - start) - min(shared, chunk // 2))
            right = one(start, stop)
            if start == begin:
                break
            ours = _words(left, begin, start + edge, end - edge)
            theirs = _words(right, start, start + edge, end - edge)
            common = next((w for w in theirs if w in ours), None)
            if common:
                ids += left.ids[kept:ours[common]]
                kept = theirs[common]
                break
            shared *= 2
        left, begin, end = right, start, stop
    return ids + left.ids[kept:]


def _count(definition: str, chunk: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            for at, part in slices(batch.column(1)):
                texts = part.to_pylist()
                short = [t for t in texts if len(t) <= chunk]
                counts = iter([len(e) for e in tokenizer.encode_batch_fast(short, add_special_tokens=False)])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(texts)), pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array([next(counts) if len(t) <= chunk else len(encode(tokenizer, t, chunk)) for t in texts], pa.int64())],
                    ["id", "n_bytes", "n_tokens"])
    return run


def token_counts(docs: DataFrame, tokenizer_file: str, id: str = "doc_id", text: str = "text", *, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """One row per document: id, n_bytes (UTF-8), n_tokens.

    ``tokenizer_file`` is a tokenizer definition in JSON on this machine; tasks get its
    content.  Begin and end tokens aren't added, and the strings of special tokens
    within a text are read as those tokens.  Null texts count as empty ones, with no
    tokens.  Every input row gives one row, with its id, null ids and repeated rows included.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    chosen = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(_count(definition, chunk_chars), f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id)
