"""Stretches of a text that repeat themselves at once, found on its grammar.

The texts of a batch are compressed by Re-Pair: pairs of neighbouring symbols are
replaced by a new symbol, the most frequent ones first, until no pair is frequent.  All
pairs that are more frequent than those they overlap are replaced in one round.
What remains of each text is paired up until one symbol stands for all of it.

Every run lies across the middle of some symbol's expansion.  So each different
symbol is searched once for runs across its middle, however often it occurs.  The runs are
carried over to all places of the symbol, and those within a longer run of the same period
are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.text import BASE, SPACED, mix64, range_hashes, run_hashes, slices, word_spans, words_left

#: Pairs are counted in so many buckets.  Those that share one pass for more frequent than
#: they are, which changes the grammar but not the runs.
BUCKETS = 1 << 20
#: A number for each byte value, letters of either case apart.
_VALUES = np.random.default_rng(12).integers(1, 2**63, 256, dtype=np.uint64)
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _frequent(pairs: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Pairs that occur more than once and more often than those they overlap; of equal ones in a row, every other one."""
    bucket = (pairs >> np.uint64(44)).astype(np.int64)
    seen = np.bincount(bucket[inside], minlength=BUCKETS)[bucket]
    rank = np.zeros(len(pairs) + 2, np.uint64)
    rank[1:-1] = np.where(inside & (seen > 1), seen.astype(np.uint64) << np.uint64(32) | pairs & np.uint64(0xFFFFFFFF), 0)
    top = np.flatnonzero((rank[1:-1] > 0) & (rank[1:-1] >= rank[:-2]) & (rank[1:-1] >= rank[2:]))
    return _every_other(top)


def _every_other(places: np.ndarray) -> np.ndarray:
    row = np.concatenate([[True], np.diff(places) > 1])[:len(places)]
    start = np.flatnonzero(row)
    return places[(places - np.repeat(places[start], np.diff(np.append(start, len(places))))) % 2 == 0]


def derivation(words: np.ndarray, firsts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every place of every symbol that stands for ``least`` words or more, as (symbol, start, middle, end)."""
    symbol, start = words.copy(), np.arange(len(words))
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    out, frequent = [], True
    while len(symbol) > 1:
        inside = text[1:] == text[:-1]
        if not inside.any():
            break
        pairs = mix64(symbol[:-1] * np.uint64(BASE) + symbol[1:])
        at = _frequent(pairs, inside) if frequent else _every_other(np.flatnonzero(inside))
        # Rare pairs are left to the second phase.
        frequent = frequent and len(at) * 16 > len(symbol)
        end = np.append(start[1:], len(words))
        long = at[end[at + 1] - start[at] >= least]
        out.append((pairs[long], start[long], start[long + 1], end[long + 1]))
        symbol[at] = pairs[at]
        keep = np.ones(len(symbol), bool)
        keep[at + 1] = False
        symbol, start, text = symbol[keep], start[keep], text[keep]
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)


class Extensions:
    """How far the words from two places on, or before them, are the same."""

    def __init__(self, words: np.ndarray) -> None:
        self.powers = np.full(len(words) + 1, BASE, np.uint64)
        self.powers[0] = 1
        self.powers = np.cumprod(self.powers)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * self.powers[:-1])])

    def reach(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """For places a < b, the number of equal words, at most ``most``."""
        length, shift = np.zeros(len(a), np.int64), self.powers[b - a]
        for k in reversed(range(int(most.max(initial=0)).bit_length())):
            there = np.minimum(length + (1 << k), most)
            i, j = (a - there, b - there) if back else (a + there, b + there)
            same = (self.sums[i] - self.sums[a]) * shift == self.sums[j] - self.sums[b]
            length = np.where(same, there, length)
        return length


def _matches(grams: np.ndarray, own: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Other places in [low, high) that have the gram of the place ``own``, as (index of own, place)."""
    order = np.argsort(grams, kind="stable")
    new = np.concatenate([[True], grams[order][1:] != grams[order][:-1]])[:len(order)]
    group = np.empty(len(grams), np.int64)
    group[order] = np.cumsum(new)
    sorted_places = group[order] * len(grams) + order
    # Most grams have no neighbour of their kind as near as that.
    before, after = np.full(len(grams), -1), np.full(len(grams), len(grams))
    same = ~new[1:]
    before[order[1:][same]], after[order[:-1][same]] = order[:-1][same], order[1:][same]
    near = np.flatnonzero((before[own] >= low) | (after[own] < high))
    a, b = (np.searchsorted(sorted_places, group[own[near]] * len(grams) + x[near]) for x in (low, high))
    index = np.repeat(near, b - a)
    place = order[np.repeat(a - np.cumsum(b - a) + b - a, b - a) + np.arange((b - a).sum())]
    other = place != own[index]
    return index[other], place[other]


def _first(*columns: np.ndarray) -> np.ndarray:
    """Places of the smallest row for each value of all columns but the last, in order."""
    order = np.lexsort(columns[::-1])
    turn = np.zeros(max(0, len(order) - 1), bool)
    for c in columns[:-1]:
        turn |= np.diff(c[order]) != 0
    return order[np.concatenate([[True], turn])[:len(order)]]


def runs(words: np.ndarray, firsts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of the texts as (start, end, period), in order of start and period.

    Positions count the words of all texts together.
    """
    symbol, start, middle, end = derivation(words, firsts, least)
    _, once, kind = np.unique(symbol, return_index=True, return_inverse=True)
    s, m, e = start[once], middle[once], end[once]
    # Half of a run agrees with its other half, and half of that stands on one side of the middle.
    size = -(-least // 4)
    grams = run_hashes(words, words_left(firsts), size)
    node, own = np.tile(np.arange(len(s)), 2), np.concatenate([m, m - size])
    fits = (own >= s[node]) & (own + size <= e[node])
    node, own = node[fits], own[fits]
    index, place = _matches(grams, own, s[node], e[node] - size + 1)
    node, a, b = node[index], np.minimum(place, own[index]), np.maximum(place, own[index])
    extensions = Extensions(words)
    left, right, period = a - extensions.reach(a, b, a - s[node], back=True), b + extensions.reach(a, b, e[node] - b), b - a
    long = right - left >= np.maximum(least, 2 * period)
    node, left, right, period = node[long], left[long] - s[node[long]], right[long] - s[node[long]], period[long]
    once = _first(node, left, right, period)
    node, left, right, period = node[once], left[once], right[once], period[once]

    places = np.argsort(kind, kind="stable")
    begins = np.searchsorted(kind[places], np.arange(len(s) + 1))
    many = begins[node + 1] - begins[node]
    at = start[places[np.repeat(begins[node] - np.cumsum(many) + many, many) + np.arange(many.sum())]]
    left, right, period = np.repeat(left, many) + at, np.repeat(right, many) + at, np.repeat(period, many)
    order = np.lexsort((-right, left, period))
    reach = np.maximum.accumulate(period[order] * (len(words) + 1) + right[order])
    order = order[np.concatenate([[True], np.diff(reach) > 0])[:len(order)]]
    left, right, period = left[order], right[order], period[order]
    once = _first(left, right, period)
    once = once[np.lexsort((period[once], left[once]))]
    return left[once], right[once], period[once]


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by a blank."""
    kept = np.flatnonzero(keep)
    counts = np.searchsorted(kept, firsts)
    chosen, body = np.zeros(len(data) + 1, np.int8), np.append(data, np.uint8(32))
    np.add.at(chosen, starts[kept], 1)
    np.add.at(chosen, ends[kept], -1)
    chosen = np.cumsum(chosen, dtype=np.int8).astype(bool)
    last = np.zeros(len(kept), bool)
    last[counts[1:][np.diff(counts) > 0] - 1] = True
    chosen[ends[kept[~last]]], body[ends[kept[~last]]] = True, 32
    size = np.concatenate([[0], np.cumsum(ends[kept] - starts[kept] + ~last)])
    return pa.Array.from_buffers(pa.large_string(), len(firsts) - 1, [None, pa.py_buffer(size[counts]), pa.py_buffer(body[chosen])])


def _repetitions(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                data, starts, ends, firsts = word_spans(texts, SPACED)
                left, right, period = runs(range_hashes(_VALUES[data], starts, ends), firsts, least)
                again = np.zeros(len(starts) + 1, np.int64)
                np.add.at(again, left + period, 1)
                np.add.at(again, right, -1)
                text = np.searchsorted(firsts, left, "right") - 1
                found = pa.StructArray.from_arrays([pa.array(left - firsts[text]), pa.array(right - left), pa.array(period)], fields=list(RUN))
                offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(texts)), pa.ListArray.from_arrays(pa.array(offsets), found),
                    _collapsed(data, starts, ends, firsts, np.cumsum(again[:-1]) == 0).cast(pa.string())], ["id", "runs", "collapsed"])
    return run


def periodic_runs(docs: DataFrame, id: str = "doc_id", text: str = "text", *, least_words: int = 12) -> DataFrame:
    """One row per row of ``docs``: id, runs, collapsed.

    A run is a stretch of words, parted by white space, in which the words ``period``
    apart are the same, at least twice as long as its smallest period and ``least_words``
    long, and not to be extended on either side.  ``runs`` lists all of them as (start, length,
    period), counted in words, by start and period.  ``collapsed`` is the text with every run cut to
    its first period, the words joined by one blank.  Texts without runs keep all their words; null and
    empty texts have no runs and collapse to an empty text.  Rows that repeat or have a null id are
    returned like any other.
    """
    kind = docs.schema[id].dataType.simpleString()
    chosen = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    found = chosen.mapInArrow(_repetitions(least_words), f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.withColumnRenamed("id", id)
