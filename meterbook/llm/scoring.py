"""Language-model scores of documents by stupid backoff, from n-gram counts of the whole collection.

A word scores the share of its predecessor's occurrences that it follows; where nothing stands before it, it
backs off to a fixed part of its own frequency.  The logarithm of a document's score is a sum over the
logarithms of counts, those of its word pairs less those of their first words.  So pairs and words are
counted and scored alike: each document has one row for every n-gram, the rows are partitioned by
the n-gram's hash, and there they meet their count.

Frequent words make up most of that, but only `FREQUENT` of them can be the most frequent ones.  Every task
has the counts of these, whatever the size of the collection, and adds them up by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterbook.llm.text import SPACED, mix64, slices, word_hashes

FREQUENT = 1 << 20
#: Hashes of n-grams lose the last of their eight bytes, so that their rows take less room in the shuffle.
SPARED = np.uint64(8)


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the words of every run of texts occur; word 0 stands for all of them."""
    for batch in batches:
        for _, texts in slices(batch.column(0)):
            words, n = np.unique(word_hashes(texts, SPACED)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(words, np.uint64(0)).view(np.int64)), pa.array(np.append(n, n.sum()))], ["word", "n"])


def _per_text(text: np.ndarray, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place of every different n-gram of each text, text by text, and which of them each place has."""
    order = np.lexsort((gram, text))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(text[order]) != 0) | (gram[order][1:] != gram[order][:-1])
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


def _grams(frequent: np.ndarray, counts: np.ndarray, start: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (n, weight, id, gram): the logarithm of the gram's count counts ``weight`` times for the document.

    One more row for each document has minus its number of words as ``n``, and as weight what is known already.
    """
    logs = np.log(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                words, firsts = word_hashes(texts, SPACED)
                text = np.repeat(np.arange(len(texts)), np.diff(firsts))
                # Each word is the context of the next one; the first one counts for itself.
                weight = np.full(len(words), -1.0)
                filled = np.diff(firsts) > 0
                weight[firsts[1:][filled] - 1] += 1
                weight[firsts[:-1][filled]] += 1
                once, which = _per_text(text, words)
                n, weight, owner, words_once = np.bincount(which, minlength=len(once)), np.bincount(which, weight, len(once)), text[once], words[once]
                place = np.minimum(np.searchsorted(frequent, words_once), max(0, len(frequent) - 1))
                usual = frequent[place] == words_once if len(frequent) else np.zeros(len(once), bool)
                known = np.bincount(owner[usual], weight[usual] * logs[place[usual]], len(texts)) + start * filled
                parts = [(n[~usual], weight[~usual], owner[~usual], words_once[~usual])]
                pair = np.flatnonzero(text[1:] == text[:-1])
                grams = mix64(mix64(words[pair]) + words[pair + 1])
                once, which = _per_text(text[pair], grams)
                n = np.bincount(which, minlength=len(once))
                parts.append((n, n.astype(float), text[pair[once]], grams[once]))
                parts.append((-np.diff(firsts), known, np.arange(len(texts)), mix64(np.arange(len(texts), dtype=np.uint64) + words.sum())))
                n, weight, text, grams = (np.concatenate(x) for x in zip(*parts))
                yield pa.RecordBatch.from_arrays([pa.array(n), pa.array(weight), batch.column(0).take(pa.array(text + at)), pa.array((grams >> SPARED).view(np.int64))],
                                                 ["n", "weight", "id", "gram"])
    return run


def backoff_scores(docs: DataFrame, id: str = "doc_id", text: str = "text", *, backoff: float = 0.4) -> DataFrame:
    """One row per id: id, n_words, log_score (the sum over all words, natural logarithm) and perplexity.

    Words are parted by white space, A-Z read as a-z.  Documents without words, null
    texts included, have a log_score of 0 and no perplexity.  Rows that share an id, null included,
    are scored as one document.  An empty table gives an empty result.
    """
    chosen = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    words = chosen.select("text").mapInArrow(_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT + 1).toArrow()
    frequent, counts = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    total = max(1, counts[frequent == 0].sum())
    frequent, counts = frequent[frequent != 0], counts[frequent != 0]
    order = np.argsort(frequent)
    grams = chosen.mapInArrow(_grams(frequent[order], counts[order], float(np.log(backoff / total))), "n long, weight double, id long, gram long")
    # A document has an n-gram once, so that none has more rows than there are documents: one in hundreds.
    seen = F.sum("n").over(Window.partitionBy("gram"))
    scored = grams.withColumn("log_score", F.when(F.col("n") <= 0, F.col("weight")).otherwise(F.col("weight") * F.log(seen)))
    scores = scored.groupBy("id").agg(F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("n_words"), F.sum("log_score").alias("log_score"))
    return scores.select(F.col("id").alias(id), "n_words", "log_score", F.exp(-F.col("log_score") / F.nullif("n_words", F.lit(0))).alias("perplexity"))
