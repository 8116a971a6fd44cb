"""Benchmark passages in documents, by a prefix-filtered containment join.

A benchmark item is cut into windows of consecutive words.  A document holds a
window only if it holds every shingle of it, so one shingle a window is enough
to find all places where it may stand: its rarest, by the number of documents
that have it.  The place of the shingle then tells where the window would
begin.  It has to lie within the document, and all its words are compared.

The benchmark is taken in blocks of about `BLOCK_BYTES` of different texts at most.  Each block
goes to every task and all documents pass by it; its size doesn't depend on
that of either table.  More blocks mean more passes in the same tasks, without
a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.text import ALPHANUMERIC, Lookup, run_hashes, shingle_hashes, slices, word_hashes, words_left

BLOCK_BYTES = 4 << 20
SHINGLE = 3
SPAN = pa.struct([("first", pa.int64()), ("end", pa.int64())])


class Windows:
    """The distinct windows of a block of items, and the items that each comes from."""

    def __init__(self, items: pa.Table, size: int) -> None:
        self.size, self.ids = size, items["ids"].to_pylist()
        texts = next((t for _, t in slices(items["text"], 1 << 40)), pa.array([], pa.large_string()))
        self.words, firsts = word_hashes(texts, ALPHANUMERIC)
        self.left = words_left(firsts)
        counts = np.diff(firsts)
        hashes, begins = shingle_hashes(self.words, firsts, size)
        _, first, window = np.unique(hashes, return_index=True, return_inverse=True)
        starts = self.left >= size
        starts[firsts[:-1][(counts > 0) & (counts < size)]] = True
        self.start = np.flatnonzero(starts)[first]
        self.length = np.minimum(self.left[self.start], size)
        pairs = np.unique(np.stack([window, np.repeat(np.arange(len(counts)), np.diff(begins))]), axis=1)
        self.item, self.item_from = pairs[1], np.searchsorted(pairs[0], np.arange(len(first) + 1))

    def shingles(self) -> dict[int, np.ndarray]:
        """By length, the sorted shingles of all windows; short windows are shingles themselves."""
        out = {}
        for n in range(1, SHINGLE + 1):
            near = self.length >= SHINGLE if n == SHINGLE else self.length == n
            if near.any():
                inside = np.unique((self.start[near, None] + np.arange(self.size))[np.arange(self.size) <= self.length[near, None] - n])
                out[n] = np.unique(run_hashes(self.words, self.left, n)[inside])
        return out

    def choose(self, found_in: dict[int, np.ndarray]) -> None:
        """Keep for each window its rarest shingle; ``found_in`` has the number of documents for each of `shingles`."""
        self.prefix, self.offset = {}, np.zeros(len(self.start), np.int64)
        for n, keys in self.shingles().items():
            near = np.flatnonzero(self.length >= SHINGLE if n == SHINGLE else self.length == n)
            hashes = run_hashes(self.words, self.left, n)
            least = np.full(len(near), np.iinfo(np.int64).max)
            for k in range(self.size - n + 1):
                fits = np.flatnonzero(k <= self.length[near] - n)
                count = found_in[n][np.searchsorted(keys, hashes[self.start[near[fits]] + k])]
                rarer = fits[count < least[fits]]
                least[rarer], self.offset[near[rarer]] = count[count < least[fits]], k
            chosen = hashes[self.start[near] + self.offset[near]]
            order = np.argsort(chosen, kind="stable")
            keys, begins = np.unique(chosen[order], return_index=True)
            self.prefix[n] = Lookup(keys), np.append(begins, len(order)), near[order]

    def occurrences(self, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows in documents, as first word and number of the window."""
        left, starts, windows = words_left(firsts), [], []
        begin = np.repeat(firsts[:-1], np.diff(firsts))
        for n, (lookup, begins, order) in self.prefix.items():
            at, key = lookup.find(run_hashes(words, left, n))
            at, key = at[left[at] >= n], key[left[at] >= n]
            many = begins[key + 1] - begins[key]
            window = order[np.repeat(begins[key] - np.cumsum(many) + many, many) + np.arange(many.sum())]
            start = np.repeat(at, many) - self.offset[window]
            fits = start >= np.repeat(begin[at], many)
            start, window = start[fits], window[fits]
            fits = self.length[window] <= left[start]
            start, window = start[fits], window[fits]
            for k in range(self.size):
                inside = k < self.length[window]
                same = ~inside
                same[inside] = words[start[inside] + k] == self.words[self.start[window[inside]] + k]
                start, window = start[same], window[same]
            starts.append(start)
            windows.append(window)
        return np.concatenate([np.zeros(0, np.int64), *starts]), np.concatenate([np.zeros(0, np.int64), *windows])


def _count(shingles: dict[int, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For every shingle of the benchmark, how many of the documents of a task have it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = {n: Lookup(keys) for n, keys in shingles.items()}
        counts = {n: np.zeros(len(keys), np.int64) for n, keys in shingles.items()}
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                words, firsts = word_hashes(texts, ALPHANUMERIC)
                left = words_left(firsts)
                doc = np.repeat(np.arange(len(texts)), np.diff(firsts))
                for n, lookup in lookups.items():
                    at, key = lookup.find(run_hashes(words, left, n))
                    once = np.unique(doc[at] * len(lookup.keys) + key)
                    counts[n] += np.bincount(once % len(lookup.keys), minlength=len(lookup.keys))
        for n, count in counts.items():
            at = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), n, np.int64)), pa.array(at), pa.array(count[at])], ["n", "shingle", "docs"])
    return run


def _mark(windows: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the windows of a block to what earlier blocks found."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                part = batch.slice(at, len(texts))
                words, firsts = word_hashes(texts, ALPHANUMERIC)
                start, window = windows.occurrences(words, firsts)
                edge = np.bincount(start, minlength=len(words) + 1) - np.bincount(start + windows.length[window], minlength=len(words) + 1)
                hit = np.cumsum(edge)[:len(words)] > 0
                items = [set(x) for x in part.column("items").to_pylist()]
                for i, spans in enumerate(part.column("spans").to_pylist()):
                    for span in spans:
                        hit[firsts[i] + span["first"]:firsts[i] + span["end"]] = True
                doc = np.searchsorted(firsts, start, "right") - 1
                for d, w in np.unique(np.stack([doc, window]), axis=1).T:
                    items[d].update(*(windows.ids[k] for k in windows.item[windows.item_from[w]:windows.item_from[w + 1]]))
                spans = [[] for _ in items]
                for i in np.unique(np.searchsorted(firsts, np.flatnonzero(hit), "right") - 1):
                    turns = np.flatnonzero(np.diff(np.concatenate([[0], hit[firsts[i]:firsts[i + 1]].astype(np.int8), [0]])))
                    spans[i] = [{"first": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1), pa.array(np.diff(firsts)), pa.array(spans, pa.list_(SPAN)),
                    pa.array([sorted(x) for x in items], pa.list_(pa.string()))], ["id", "text", "n_words", "spans", "items"])
    return run


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", *,
                       item_id: str = "item_id", item_text: str = "text", window_words: int = 10) -> DataFrame:
    """One row per document: id, n_words, spans, items.

    ``spans`` are the runs of words (first, end) that windows of the benchmark cover,
    ``items`` the ids, as sorted strings, of the items that those windows come from.
    Words are runs of ASCII letters, digits and all characters beyond ASCII, A-Z
    read as a-z.  An item with fewer than ``window_words`` words is one window; one
    without words, null text included, is none.  The windows of an item with a null id
    count, but ``items`` can't name it.  Null and empty texts have no words, an
    empty benchmark covers nothing, and repeated rows are all returned.
    """
    chosen = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("string").alias("text")).where("text is not null")
    items = items.groupBy("text").agg(F.collect_set("id").alias("ids"))  # without null ids
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) * 2 // BLOCK_BYTES
    out = chosen.withColumns({"n_words": F.lit(0).cast("long"), "spans": F.array().cast("array<struct<first:long,end:long>>"),
                              "items": F.array().cast("array<string>")})
    for block in range(blocks):
        windows = Windows(items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow(), window_words)
        shingles = windows.shingles()
        counts = {n: np.zeros(len(keys), np.int64) for n, keys in shingles.items()}
        found = chosen.select("text").mapInArrow(_count(shingles), "n long, shingle long, docs long")
        for n, shingle, count in found.groupBy("n", "shingle").agg(F.sum("docs")).collect():
            counts[n][shingle] = count
        windows.choose(counts)
        out = out.mapInArrow(_mark(windows), out.schema)
    return out.select(F.col("id").alias(id), "n_words", "spans", "items")
