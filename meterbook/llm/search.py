"""The best documents for each of many queries, by one pass of an automaton over the texts.

All terms of the queries make one Aho-Corasick automaton.  Every term in it stands
between two blanks, and texts are read with blanks for all that isn't part of a term, so
that only whole terms match.  A scan counts them straight from the text; no index of the
documents is made.  A first scan finds how many documents hold each term and how long
the documents are, a second one scores them.  Each task keeps the best few documents
of every query, so that hardly any rows are shuffled.

Queries are taken in blocks of about `BLOCK_BYTES` of text, which bounds the automaton.
Each block scans the documents anew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterbook.llm.text import ALPHANUMERIC, slices

BLOCK_BYTES = 2 << 20
#: Scores that are added up at a time.
CELLS = 1 << 20
#: What each byte of a text is read as: A-Z as a-z, and a blank for what belongs to no term.
PLAIN = bytes(b + 32 if 0x41 <= b <= 0x5A else b if ALPHANUMERIC[b] else 32 for b in range(256))


def _plain(text: str) -> bytes:
    return b" %b " % text.encode().translate(PLAIN)


class Terms:
    """The terms of a block of queries, numbered, and which queries have them how often."""

    def __init__(self, queries: list[str]) -> None:
        self.queries, held, numbers = len(queries), [], {}
        for q, text in enumerate(queries):
            held += ((numbers.setdefault(term, len(numbers)), q) for term in _plain(text).decode().split(" ") if term)
        self.terms = list(numbers)
        pairs, self.repeats = np.unique(np.array(held, np.int64).reshape(-1, 2), axis=0, return_counts=True)
        self.query = pairs[:, 1]
        self.begins = np.searchsorted(pairs[:, 0], np.arange(len(numbers) + 1))

    def counter(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Counts terms in texts: the length of each text in terms, and text, term and count of those known here."""
        automaton = ahocorasick.Automaton()
        for k, term in enumerate(self.terms):
            automaton.add_word(f" {term} ", k)
        automaton.make_automaton()
        number = itemgetter(1)

        def count(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
            lengths, found = np.zeros(len(texts), np.int64), [np.zeros(0, np.int64)]
            for i, text in enumerate(texts.to_pylist()):
                plain = _plain(text)
                blank = np.frombuffer(plain, np.uint8) == 32
                lengths[i] = np.count_nonzero(blank[:-1] & ~blank[1:])
                if self.terms:
                    found.append(np.fromiter(map(number, automaton.iter(plain.decode())), np.int64) + i * len(self.terms))
            places, counts = np.unique(np.concatenate(found), return_counts=True)
            return lengths, *np.divmod(places, max(1, len(self.terms))), counts
        return count


def _statistics(terms: Terms) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """In how many documents each term is; after the last term, the number of documents with terms and of all their terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = terms.counter(), np.zeros(len(terms.terms) + 2, np.int64)
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                lengths, _, term, _ = count(texts)
                total[:-2] += np.bincount(term, minlength=len(terms.terms))
                total[-2:] += np.count_nonzero(lengths), lengths.sum()
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["place", "n"])
    return run


def _best(query: np.ndarray, doc: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores of each query, those of equal scores with the smallest documents."""
    order = np.lexsort((doc, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < most]


def _scores(terms: Terms, keys: pa.Array, total: np.ndarray, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best documents of a task for every query; queries are named by ``keys``."""
    docs, length = int(total[-2]), int(total[-1])
    weight = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * int(n) + 1))) for n in total[:-2]], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, best = terms.counter(), np.zeros((3, 0), np.int64)
        least = np.ones(terms.queries, np.int64)
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                ids = batch.column(0).slice(at, len(texts)).to_numpy()
                lengths, doc, term, tf = count(texts)
                long = np.array([25 + 75 * n * docs // length for n in lengths.tolist()] if length else lengths, np.int64)
                part = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * long[doc]))
                step = max(1, CELLS // max(1, terms.queries))
                for start in range(0, len(texts), step):
                    a, b = np.searchsorted(doc, (start, start + step))
                    many = terms.begins[term[a:b] + 1] - terms.begins[term[a:b]]
                    where = np.repeat(terms.begins[term[a:b]] - np.cumsum(many) + many, many) + np.arange(many.sum())
                    score = np.zeros(step * terms.queries, np.int64)
                    np.add.at(score, np.repeat((doc[a:b] - start) * terms.queries, many) + terms.query[where], np.repeat(part[a:b], many) * terms.repeats[where])
                    near, query = np.nonzero(score.reshape(step, -1) >= least)
                    best = np.concatenate([best, (query, ids[near + start], score.reshape(step, -1)[near, query])], axis=1)
                    best = best[:, _best(*best, most)]
                    full = np.flatnonzero(np.bincount(best[0], minlength=terms.queries) == most)
                    least[full] = best[2][np.searchsorted(best[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([keys.take(pa.array(best[0])), pa.array(best[1]), pa.array(best[2])], ["key", "doc", "score"])
    return run


def ranked_documents(docs: DataFrame, queries: DataFrame, id: str = "doc_id", text: str = "text", *,
                     query_id: str = "item_id", query_text: str = "text", most: int = 10) -> DataFrame:
    """The ``most`` best documents for each query: query_id, rank, id, score.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII, A-Z read as a-z.
    A document scores more for terms that it repeats and that few documents have, and less
    the longer it is; the score is a whole number above 0.  Of equal scores the smaller
    id comes first.  Queries without terms that any document has, null texts included, give no rows,
    nor do empty tables.  Repeated queries count once.  Queries that share an id, null included, but not the text are
    ranked each by itself.  Documents that share an id are ranked each by itself; those
    without an id count as part of the collection but are never found.
    """
    chosen = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    asked = queries.select(F.col(query_id).alias("item"), F.col(query_text).cast("string").alias("text")).where("text is not null")
    asked = asked.withColumn("key", F.md5("text")).distinct()
    texts = asked.select("key", "text").distinct()
    blocks = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) * 2 // BLOCK_BYTES
    found = None
    for block in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).toArrow()
        terms = Terms(part["text"].to_pylist())
        total = np.zeros(len(terms.terms) + 2, np.int64)
        for place, n in chosen.select("text").mapInArrow(_statistics(terms), "place long, n long").groupBy("place").agg(F.sum("n")).collect():
            total[place] = n
        keys = part["key"].combine_chunks()
        best = chosen.where("id is not null").mapInArrow(_scores(terms, keys, total, most), "key string, doc long, score long")
        found = best if found is None else found.union(best)
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "doc"))
    ranked = found.withColumn("rank", place).where(F.col("rank") <= most)
    return asked.select("item", "key").join(ranked, "key").select(
        F.col("item").alias(query_id), "rank", F.col("doc").alias(id), "score")
