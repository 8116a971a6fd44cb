"""Near-duplicate texts by circulant MinHash.

Two permutations make the whole signature.  The first scatters a text's
shingles over a universe of 2**32 places.  The second is used once for each
coordinate, shifted round the universe by one more place each time; the
coordinate is the smallest value that it gives to any shingle.  Texts that
agree on all coordinates of a band are candidates.

Candidates form groups, and a group's texts are compared within tasks:
signatures first, then the whole shingle sets, until the group's links are
known.  Groups beyond `BLOCK_TEXTS` texts or `BLOCK_SHINGLES` shingles are cut
into blocks, and a task gets two blocks, so that no group, however large, has
to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterbook.llm.graph import components
from meterbook.llm.storage import checkpointed
from meterbook.llm.text import SPACED, mix64, shingle_hashes, slices, word_hashes

BANDS, ROWS = 25, 5
#: Share of equal coordinates below which a pair isn't compared in full.  At a similarity
#: of 0.8 a pair stays below it less than once in a million times.
SCREEN_MARGIN = 0.2
BLOCK_TEXTS, BLOCK_SHINGLES = 4096, 4_000_000

SKETCH = "id long, n_shingles long, key long, bands array<long>, signature binary"


def permute(places: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of the 32-bit numbers, given by two odd factors; works in place."""
    places ^= places >> np.uint32(16)
    places *= np.uint32(first)
    places ^= places >> np.uint32(15)
    places *= np.uint32(second)
    places ^= places >> np.uint32(16)
    return places


def signatures(shingles: np.ndarray, begins: np.ndarray, coordinates: int) -> np.ndarray:
    """One row of coordinates for each text; ``begins`` has the first shingle of each, none being empty."""
    places = permute(shingles.astype(np.uint32), 0x21F0AAAD, 0x735A2D97)
    out = np.empty((len(begins), coordinates), np.uint32)
    for k in range(coordinates):
        out[:, k] = np.minimum.reduceat(permute(places + np.uint32(k), 0x7FEB352D, 0x846CA68B), begins)
    return out


def set_keys(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A 64-bit number for each set of shingles, whatever their order."""
    return mix64(np.add.reduceat(mix64(shingles + np.uint64(1)), begins)).view(np.int64)


def _sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text of a run."""
    shingles, firsts = shingle_hashes(*word_hashes(texts, SPACED), size)
    return [np.unique(shingles[a:b]) for a, b in zip(firsts[:-1], firsts[1:])]


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                sets = _sets(texts, size)
                counts = np.array([len(s) for s in sets])
                full = np.flatnonzero(counts)
                bands = np.zeros((len(sets), BANDS), np.int64)
                marks = np.zeros((len(sets), BANDS * ROWS), np.uint8)
                keys = np.zeros(len(sets), np.int64)
                if len(full):
                    every = np.concatenate([sets[i] for i in full])
                    begins = np.concatenate([[0], np.cumsum(counts[full])[:-1]])
                    signed = signatures(every, begins, BANDS * ROWS)
                    marks[full] = signed.astype(np.uint8)
                    band = np.tile(np.arange(BANDS, dtype=np.uint64), (len(full), 1))
                    for r in range(ROWS):
                        band = mix64(band + signed[:, r::ROWS])
                    bands[full] = band.view(np.int64)
                    keys[full] = set_keys(every, begins)
                ends = np.arange(0, len(sets) * BANDS + 1, BANDS, dtype=np.int32)
                width = BANDS * ROWS
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(texts)), pa.array(counts.astype(np.int64)), pa.array(keys),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel())),
                    pa.Array.from_buffers(pa.binary(), len(sets), [None, pa.py_buffer(np.arange(0, len(sets) * width + 1, width, dtype=np.int32)), pa.py_buffer(marks)]),
                ], ["id", "n_shingles", "key", "bands", "signature"])
    return run


def _root(parent: np.ndarray, x: int) -> int:
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def _links(size: int, similarity: float):
    """Links within the groups of a cell, enough of them to connect all texts that links connect."""
    def run(table: pa.Table) -> pa.Table:
        table = table.take(np.lexsort((table["key"].to_numpy(), table["grp"].to_numpy())))
        sets = [s for _, texts in slices(table["text"]) for s in _sets(texts, size)]
        # An id may have several rows, of which one with this very set is wanted.
        keys = table["key"].to_numpy()
        wanted = np.flatnonzero([len(s) > 0 and set_keys(s, [0])[0] == k for s, k in zip(sets, keys)])
        wanted = wanted[np.unique(keys[wanted], return_index=True)[1]]
        wanted.sort()
        table, sets = table.take(wanted), [sets[i] for i in wanted]
        group, block, keys = (table[c].to_numpy() for c in ("grp", "block", "key"))
        marks = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(sets), BANDS * ROWS)
        counts = np.array([len(s) for s in sets])
        parent, found = np.arange(len(sets)), []
        ends = np.searchsorted(group, group, "right")
        across = len(sets) > 0 and table["low"][0] != table["high"][0]
        least = (similarity - SCREEN_MARGIN) * marks.shape[1]
        for i in range(len(sets)):
            rest = slice(i + 1, ends[i])
            likely = (marks[rest] == marks[i]).sum(1) >= least
            likely &= np.minimum(counts[rest], counts[i]) >= similarity * np.maximum(counts[rest], counts[i]) - 1e-9
            if across:
                likely &= block[rest] != block[i]
            for j in np.flatnonzero(likely) + i + 1:
                a, b = _root(parent, i), _root(parent, j)
                if a != b:
                    both = counts[i] + counts[j]
                    shared = both - len(np.unique(np.concatenate([sets[i], sets[j]])))
                    if shared * 100 >= round(similarity * 100) * (both - shared):
                        parent[max(a, b)] = min(a, b)
                        found.append((keys[i], keys[j]))
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})
    return run


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", *, shingle_words: int = 5,
                    similarity: float = 0.8) -> DataFrame:
    """One row per document: id, n_shingles, class_id, component_id, kept.

    Documents whose shingle sets have a Jaccard similarity of at least ``similarity``
    (in whole hundredths) are linked.  ``class_id`` is the smallest id with the same set,
    ``component_id`` the smallest id that links reach, and ``kept`` marks the documents
    that have it.  Documents without words, null texts included, and rows with a
    null id are linked with nothing: their class and component are their own id.
    Rows that share an id may lie in different components.  An empty table gives
    an empty result.
    """
    chosen = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    sketches = checkpointed(chosen.mapInArrow(_sketches(shingle_words), SKETCH))
    classes = checkpointed(
        sketches.where("n_shingles > 0 and id is not null").groupBy("key")
        .agg(F.min(F.struct("id", "n_shingles", "bands", "signature")).alias("first")).select("key", "first.*"))

    # A text has one row for each band, so that a band's window never holds more than 1 / BANDS of these rows.
    candidates = (classes.select("key", F.explode("bands").alias("band"))
                  .select(F.col("key").alias("a"), F.min("key").over(Window.partitionBy("band")).alias("b")))
    groups = components(candidates).select(F.col("node").alias("key"), F.col("component").alias("grp"))
    members = checkpointed(groups.join(classes.drop("bands"), "key"))
    links = _cells(members).join(chosen, "id").groupBy("pack", "low", "high").applyInArrow(
        _links(shingle_words, similarity), "a long, b long")

    joined = components(links).select(F.col("node").alias("key"), "component").join(classes.select("key", "id"), "key")
    smallest = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    joined = joined.join(smallest, "component").select("key", "component_id")
    labels = classes.select("key", F.col("id").alias("class_id")).join(joined, "key", "left")
    own = F.when(F.col("id").isNotNull() & (F.col("n_shingles") > 0), F.coalesce("component_id", "class_id")).otherwise(F.col("id"))
    return (sketches.select("id", "n_shingles", "key").join(labels, "key", "left")
            .select(F.col("id").alias(id), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
                    own.alias("component_id"), own.eqNullSafe(F.col("id")).alias("kept")))


def _cells(members: DataFrame) -> DataFrame:
    """Where the members of candidate groups are compared: small groups share a pack, large ones get a cell for two blocks."""
    total = members.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    packs = 1 + total[0] * 4 // BLOCK_TEXTS + total[1] * 4 // BLOCK_SHINGLES
    sizes = members.groupBy("grp").agg(F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    return (members.join(sizes, "grp")
            .withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("key", "id", "grp", "block", "signature", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    F.when(F.col("blocks") > 1, F.col("grp")).otherwise(F.pmod(F.xxhash64("grp"), F.lit(packs))).alias("pack")))
