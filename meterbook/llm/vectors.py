"""Near-duplicate vectors by a robust-pruned neighbour graph.

Vectors are dealt to the shards of their nearest cluster centres, several each, so
that shards overlap.  Every shard builds a flat graph: a vector's neighbours are
its nearest ones, pruned so that no neighbour hides behind a closer one, and a few
random ones that keep far groups reachable.  The neighbour lists of a vector from all
its shards are united.  Then every vector is searched for in its shards: greedily from
the shard's medoid, and wherever the search comes within range of the vector, on
through all neighbours that are in range too.  Similarities are computed in double
precision, so no pair below the limit is linked.

A pair counts in the first shard that both vectors share, which knows their neighbours
from all others.  Tasks return numbers of links and a spanning forest, never pairs.
Where `MOST_SHARDS` shards would be too large, each is dealt to smaller ones round
vectors of its own, so a shard's size doesn't grow with the table.  Only groups of
vectors that are nearly all alike stay larger than `CELL`: they are cut into blocks,
and a task gets two of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.graph import components
from meterbook.llm.storage import checkpointed

SHARD, MOST_SHARDS, SAMPLE = 400, 4096, 20_000
CELL, PART = 2048, 16_384
NEAR, FAR, CANDIDATES, ALPHA = 16, 6, 48, 1.2
#: Best vectors that a search goes on from, and vectors that are searched for at once.
BEAM, QUERIES = 12, 128
#: Vectors whose links are audited, how many links a vector of no large group has at most, and the share to be found.
AUDITED, FEW, RECALL = 1000, 50, 0.97


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of unit length from lists of equal length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def centres(sample: np.ndarray, n: int) -> np.ndarray:
    """Cluster centres of unit length by a few rounds of k-means."""
    found = sample[np.random.default_rng(1).choice(len(sample), n, replace=False)]
    for _ in range(8):
        nearest = (sample @ found.T).argmax(1)
        total = np.zeros_like(found)
        np.add.at(total, nearest, sample)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        found = np.where(length > 0, total / np.maximum(length, 1e-300), found)
    return found


def overlap_needed(sample: np.ndarray, middles: np.ndarray, similarity: float, least: int) -> int:
    """In how many shards every vector must be, so that nearly all pairs of just that similarity share one.

    It is tried with vectors of the sample, each moved towards another one.
    """
    chance = np.random.default_rng(2)
    one, other = sample[chance.integers(0, len(sample), (2, AUDITED))]
    aside = other - (one * other).sum(1, keepdims=True) * one
    length = np.linalg.norm(aside, axis=1)
    one, aside = one[length > 1e-6], (aside / np.maximum(length, 1e-6)[:, None])[length > 1e-6]
    moved = similarity * one + np.sqrt(max(0.0, 1 - similarity ** 2)) * aside
    near, far = (np.argsort(-(x @ middles.T), axis=1, kind="stable") for x in (one, moved))
    overlap = min(least, len(middles))
    while overlap < len(middles) and len(one):
        if np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(near[:, :overlap], far[:, :overlap])]) >= (1 + RECALL) / 2:
            break
        overlap += 1
    return overlap


def _deal(middles: np.ndarray, overlap: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                near = np.argsort(-(matrix(part.column(1)) @ middles.T), axis=1, kind="stable")[:, :overlap]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(np.sort(near, axis=1)), pa.list_(pa.int64()))], ["id", "vector", "shards"])
    return run


def _deal_again(overlap: int, similarity: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(rows: pa.Table, middles: pa.Table) -> pa.Table:
        near = [[{"far": 0.0, "shard": -1 - s}] for s in rows["shard"].to_pylist()]
        if rows.num_rows and middles.num_rows:
            middles = middles.sort_by("middle")
            names, centre = middles["middle"].to_numpy(), matrix(middles["centre"])
            # Vectors that are near one another make one middle, so that their group isn't parted.
            apart = np.array([not (centre[:k] @ centre[k] >= similarity).any() for k in range(len(centre))])
            names, centre = names[apart], centre[apart]
            for at in range(0, rows.num_rows, 2048):
                far = 1 - matrix(rows["vector"].slice(at, 2048)) @ centre.T
                best = np.argsort(far, axis=1, kind="stable")[:, :overlap]
                near[at:at + len(far)] = [[{"far": f[k], "shard": names[k]} for k in b] for f, b in zip(far, best)]
        return pa.table({"id": rows["id"], "vector": rows["vector"], "near": pa.array(near, pa.list_(pa.struct([("far", pa.float64()), ("shard", pa.int64())])))})
    return run


def _smaller_shards(dealt: DataFrame, overlap: int, similarity: float) -> DataFrame:
    """The same rows, with the nearest of the shards that each shard is dealt to; these are named for the vector in their middle."""
    placed = checkpointed(dealt.select("id", "vector", F.explode("shards").alias("shard")))
    sizes = placed.groupBy("shard").agg(F.count("*").alias("size"))
    parts = F.ceil(F.col("size") / PART)
    placed = placed.join(F.broadcast(sizes), "shard").withColumn("part", F.pmod(F.xxhash64("id", F.lit(2)), parts))  # at most MOST_SHARDS sizes
    middles = (placed.where(F.pmod(F.xxhash64("id", F.lit(3)), "size") < F.least(F.ceil(F.col("size") / SHARD), F.lit(MOST_SHARDS)))
               .select(F.col("shard").alias("of"), F.col("id").alias("middle"), F.col("vector").alias("centre"),
                       F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("place")))
    near = placed.groupBy("shard", "part").cogroup(middles.groupBy("of", "place")).applyInArrow(
        _deal_again(overlap, similarity), "id long, vector array<double>, near array<struct<far:double,shard:long>>")
    near = near.groupBy("id").agg(F.first("vector").alias("vector"), F.array_sort(F.flatten(F.collect_list("near"))).alias("near"))
    return near.select("id", "vector", F.slice(F.array_distinct("near.shard"), 1, overlap).alias("shards"))


def neighbours(vectors: np.ndarray) -> np.ndarray:
    """For every vector, up to NEAR pruned and FAR random neighbours; -1 fills up."""
    n = len(vectors)
    out = np.full((n, NEAR + FAR), -1)
    if n < 2:
        return out
    alike = vectors @ vectors.T
    np.fill_diagonal(alike, -np.inf)
    k = min(CANDIDATES, n - 1)
    near = np.argpartition(-alike, k - 1, axis=1)[:, :k]
    near = np.take_along_axis(near, np.argsort(-np.take_along_axis(alike, near, 1), axis=1), 1)
    distance = np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(alike, near, 1)))
    open_, chosen = np.ones((n, k), bool), np.zeros(n, np.int64)
    for c in range(k):
        take = np.flatnonzero(open_[:, c] & (chosen < NEAR))
        out[take, chosen[take]] = near[take, c]
        chosen[take] += 1
        apart = np.sqrt(np.maximum(0, 2 - 2 * alike[near[take, c][:, None], near[take]]))
        open_[take] &= ALPHA * apart > distance[take]
    out[:, NEAR:] = np.random.default_rng(n).integers(0, n, (n, FAR))
    return out


def in_range(vectors: np.ndarray, graph: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (searched vector, found vector) that are at least that similar, by search from the medoid."""
    medoid = int((vectors @ vectors.mean(0)).argmax())
    found = [_search_from(medoid, vectors[at:at + QUERIES], vectors, graph, similarity) for at in range(0, len(vectors), QUERIES)]
    return np.concatenate([q + k * QUERIES for k, (q, _) in enumerate(found)]), np.concatenate([v for _, v in found])


def _search_from(start: int, wanted: np.ndarray, vectors: np.ndarray, graph: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    n = len(vectors)
    seen = np.zeros(len(wanted) * n, bool)
    best = np.full((len(wanted), BEAM), -np.inf)
    query, node = np.arange(len(wanted)), np.full(len(wanted), start)
    found: list[np.ndarray] = []
    while len(query):
        pair = query * n + node
        seen[pair] = True
        alike = np.concatenate([np.einsum("ij,ij->i", wanted[query[k:k + 16384]], vectors[node[k:k + 16384]]) for k in range(0, len(query), 16384)])
        found.append(pair[alike >= similarity])
        # A step goes on from what is in range and from what is among the best so far.
        better = np.flatnonzero(alike > best[query, -1])
        better = better[np.lexsort((-alike[better], query[better]))]
        rank = np.arange(len(better)) - np.searchsorted(query[better], query[better])
        better, rank = better[rank < BEAM], rank[rank < BEAM]
        fresh = np.full(best.shape, -np.inf)
        fresh[query[better], rank] = alike[better]
        best = -np.sort(-np.concatenate([best, fresh], axis=1), axis=1)[:, :BEAM]
        on = (alike >= similarity) | (alike >= best[query, -1])
        ahead = np.zeros(len(seen), bool)
        for k in range(graph.shape[1]):
            near = graph[node[on], k]
            ahead[(query[on] * n + near)[near >= 0]] = True
        ahead &= ~seen
        pair = np.flatnonzero(ahead)
        query, node = pair // n, pair % n
    pairs = np.concatenate(found)
    return pairs // n, pairs % n


def _graph(table: pa.Table) -> pa.Table:
    graph, ids = neighbours(matrix(table["vector"])), table["id"].to_numpy()
    return pa.table({"id": ids, "near": pa.array([ids[row[row >= 0]] for row in graph], pa.list_(pa.int64()))})


def _search(similarity: float) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, vectors, n = table["id"].to_numpy(), matrix(table["vector"]), table.num_rows
        lists = table["near"].to_pylist()
        flat = np.array([v for row in lists for v in row], np.int64)
        place = np.minimum(np.searchsorted(ids, flat), n - 1)
        owner = np.repeat(np.arange(n), [len(row) for row in lists])
        there = ids[place] == flat
        owner, place = np.concatenate([owner[there], place[there]]), np.concatenate([place[there], owner[there]])
        order = np.unique(owner * n + place)
        owner, place = order // n, order % n
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        graph = np.full((n, int(rank.max(initial=0)) + 1), -1)
        graph[owner, rank] = place
        one, other = in_range(vectors, graph, similarity)
        # Neighbours in range count even where the search didn't get to them.
        close = np.concatenate([np.einsum("ij,ij->i", vectors[owner[k:k + 16384]], vectors[place[k:k + 16384]]) for k in range(0, len(owner), 16384)] or [np.zeros(0)])
        one, other = np.concatenate([one, owner[close >= similarity]]), np.concatenate([other, place[close >= similarity]])
        pair = np.unique(np.concatenate([one * n + other, other * n + one]))
        one, other = pair // n, pair % n
        shards = table["shards"].to_pylist()
        most = max(map(len, shards))
        shards = np.array([row + row[-1:] * (most - len(row)) for row in shards])
        common = np.full(len(one), np.iinfo(np.int64).max)
        for k in range(shards.shape[1]):
            mine = shards[one, k]
            common = np.minimum(common, np.where((shards[other] == mine[:, None]).any(1), mine, common))
        counts = (one != other) & (common == table["shard"][0].as_py())
        block = table["block"].to_numpy()
        if table["low"][0] != table["high"][0]:
            counts &= block[one] != block[other]
        one, other = one[counts], other[counts]
        label = np.arange(n)
        while True:
            least = label.copy()
            np.minimum.at(least, one, label[other])
            if (least == label).all():
                break
            label = least
        return pa.table({"id": ids, "links": np.bincount(one, minlength=n), "first": ids[label]})
    return run


def _cells(dealt: DataFrame) -> DataFrame:
    """Rows for every task that needs a vector: one for each shard, several where shards are cut into blocks."""
    placed = dealt.withColumn("shard", F.explode("shards"))
    sizes = placed.groupBy("shard").agg(F.when(F.count("*") > CELL, F.ceil(F.count("*") * 2 / CELL)).otherwise(1).alias("blocks"))
    return (placed.join(sizes, "shard")
            .withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks"))


def _brute(queries: np.ndarray, similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(queries), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                total += (queries @ matrix(batch.column(0).slice(at, 4096)).T >= similarity).sum(1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(queries))), pa.array(total)], ["query", "n"])
    return run


def _recall(wanted: dict[int, int], got: dict[int, int]) -> float:
    """The mean share of its links that a vector has, over those with few links or over the others, whichever is lower."""
    shares = [(n > FEW, min(1.0, got.get(id, 0) / n)) for id, n in wanted.items()]
    return min((float(np.mean([s for m, s in shares if m == many])) for many in {m for m, _ in shares}), default=1.0)


def near_duplicates(rows: DataFrame, id: str = "vec_id", vector: str = "embedding", *, similarity: float = 0.95, overlap: int = 2) -> DataFrame:
    """One row per vector: id, n_links, component_id, kept.

    ``n_links`` is the number of other vectors with a cosine of at least ``similarity``,
    ``component_id`` the smallest id that links reach, and ``kept`` marks the vectors that
    have it.  Vectors that are null, zero, of another length than most, or have null
    or non-finite components are linked with nothing, and so are rows with a null
    id, whose component is null.  Of rows that share an id, one counts.

    Every vector is in ``overlap`` shards, or in more if pairs of just that similarity
    would be parted too often.  After each run, the links of `AUDITED` vectors are
    compared with those among all rows, vector by vector, so that large groups don't
    hide what others miss.  If vectors with few or with many links lack more than
    1 - `RECALL` of them on average, the run is repeated with twice the overlap.
    """
    every = rows.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    usual = every.where("size(vector) > 0").groupBy(F.size("vector")).count().orderBy(F.desc("count"), F.desc("size(vector)")).first()
    sound = every.where(F.col("id").isNotNull() & (F.size("vector") == (usual[0] if usual else 0))
                        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
    sound = checkpointed(sound.dropDuplicates(["id"]))
    n = sound.count()
    if not n:
        return every.select(F.col("id").alias(id), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    sample = matrix(sound.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()["vector"])
    middles = centres(sample, min(MOST_SHARDS, len(sample), 1 + n // SHARD))
    audited = sound.orderBy(F.xxhash64("id", F.lit(1))).limit(AUDITED).toArrow()
    # Pairs on the very limit may be rounded to either side of it.
    truth = sound.select("vector").mapInArrow(_brute(matrix(audited["vector"]), similarity + 1e-12), "query long, n long").groupBy("query").agg(F.sum("n")).collect()
    ids = audited["id"].to_pylist()
    wanted = {ids[query]: n - 1 for query, n in truth if n > 1}
    overlap = overlap_needed(sample, middles, similarity, overlap)
    while True:
        dealt = sound.mapInArrow(_deal(middles, overlap), "id long, vector array<double>, shards array<long>")
        cells = checkpointed(_cells(_smaller_shards(dealt, overlap, similarity) if n > SHARD * MOST_SHARDS else dealt))
        graph = cells.groupBy("shard", "low", "high").applyInArrow(_graph, "id long, near array<long>")
        graph = graph.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
        links = checkpointed(cells.join(graph, "id").groupBy("shard", "low", "high").applyInArrow(_search(similarity), "id long, links long, first long"))
        totals = links.groupBy("id").agg(F.sum("links").alias("n_links"))
        got = dict(totals.where(F.col("id").isin(list(wanted))).collect()) if wanted else {}
        if overlap == len(middles) or _recall(wanted, got) >= RECALL:
            break
        overlap = min(2 * overlap, len(middles))
    reached = components(links.select(F.col("id").alias("a"), F.col("first").alias("b"))).withColumnRenamed("node", "id")
    component = F.coalesce("component", "id")
    return (every.join(totals, "id", "left").join(reached, "id", "left")
            .select(F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")))
