"""Toxicity of whole texts, read through the noise that hides words.

Words are often disguised by look-alike characters ("1d10t"), spacing
("i d i o t", "i.d.i.o.t") or repetition ("idioooot").  A disguised word is taken for
the output of a noisy channel: each of its characters may stand for one of
several letters or for none, which gives a lattice.  The Viterbi algorithm finds
the reading that is likeliest under a character trigram model of the whole
corpus, and the restored text is scored.

Scores come from rules: words and word beginnings that mark toxic texts in
labelled ones.  Rules are chosen one after another, each to explain most of the toxic
texts that earlier rules leave, and a text's score joins the precisions of those it has.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.storage import checkpointed
from meterbook.llm.text import ALPHANUMERIC, SPACED, Lookup, slices, span_hashes, word_spans

#: Letters of the character model; everything else is a word's edge.  Capitals are read as small letters.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
#: What a character may stand for in a disguised word.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "abcdefghijklmnopqrstuvwxyz"}
SEPARATORS = "._-"
#: Costs, as natural logarithms: a look-alike, an edge read from a character that isn't a letter, a letter said again.
SWAP, EDGE, REPEAT = 0.5, 6.0, 6.0
#: Lengths in bytes of the word beginnings that may become rules, besides whole words.
BEGINNINGS = (4, 5, 6, 7)
#: Clean texts that each rule is taken to have besides those seen, so that one rare rule alone doesn't condemn a text.
DOUBT = 3
TOXIC_SAMPLE, CLEAN_SAMPLE = 2000, 6000

_place = np.zeros(0x110000, np.uint8)
for k, letter in enumerate(LETTERS, 1):
    _place[ord(letter)] = _place[ord(letter.upper()) if len(letter.upper()) == 1 else ord(letter)] = k
N = len(LETTERS) + 1


def _trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(N**3, np.int64)
    for batch in batches:
        for _, texts in slices(batch.column(0)):
            text = "  ".join(["", *texts.to_pylist(), ""])
            places = _place[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)].astype(np.int64)
            counts += np.bincount(places[:-2] * N * N + places[1:-1] * N + places[2:], minlength=N**3)
    at = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["trigram", "n"])


def character_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Natural logarithms of the chance of each letter after two others, counted over all texts.

    The table has one entry for each trigram of `LETTERS` and the edge, however many texts there are.
    """
    found = docs.select(F.col(text).cast("string")).mapInArrow(_trigrams, "trigram long, n long").groupBy("trigram").agg(F.sum("n"))
    counts = np.full((N, N, N), 0.0)
    for trigram, n in found.collect():
        counts.flat[trigram] = n
    pairs, single = counts.sum(0), counts.sum((0, 1)) + 1
    single = single / single.sum()
    pairs = (pairs + 5 * single) / (pairs.sum(1, keepdims=True) + 5)
    return np.log((counts + 5 * pairs) / (counts.sum(2, keepdims=True) + 5)).astype(np.float32)


class Decoder:
    """Restores disguised words by the likeliest path through their lattice."""

    def __init__(self, model: np.ndarray) -> None:
        self.model = model.tolist()
        self.restore = lru_cache(1 << 16)(self._restore)

    def _lattice(self, word: str) -> list[list[tuple[tuple[int, ...], float]]]:
        """For each run of equal characters, its readings as letters (0: an edge) with their costs."""
        spelled = re.fullmatch(rf"\w(?:([ {SEPARATORS}])\w)(?:\1\w)+", word) is not None
        out = []
        for run in re.finditer(r"(.)\1*", word, re.S):
            char, times = run[1], len(run[0])
            own = int(_place[ord(char)])
            if own:
                readings = [((own,) * min(times, 2), 0.0), *([((own,), REPEAT if times == 2 else 0.0)] if times > 1 else [])]
            elif spelled and char in SEPARATORS + " ":
                readings = [((), 0.0), ((0,), EDGE)]
            elif char in LOOKALIKES:
                likely = [int(_place[ord(c)]) for c in LOOKALIKES[char]]
                readings = [((c,) * n, SWAP + REPEAT * (n < times < 3)) for c in likely for n in range(1, min(times, 2) + 1)] + [((0,), EDGE)]
            else:
                readings = [((0,), 0.0)]
            out.append(readings)
        return [*out, [((0,), 0.0)]]

    def _restore(self, word: str) -> str:
        paths = {(0, 0): (0.0, None)}
        for readings in self._lattice(word):
            after: dict[tuple[int, int], tuple[float, object]] = {}
            for (a, b), (cost, path) in paths.items():
                for letters, price in readings:
                    x, y, total, way = a, b, cost + price, path
                    for c in letters:
                        if c or y:  # edges in a row are one
                            total -= self.model[x][y][c]
                            x, y, way = y, c, (c, way)
                    if (x, y) not in after or total < after[x, y][0]:
                        after[x, y] = total, way
            paths = after
        letters, way = [], min(paths.values(), key=lambda p: p[0])[1]
        while way:
            letters.append(" " if way[0] == 0 else LETTERS[way[0] - 1])
            way = way[1]
        return "".join(reversed(letters)).strip()


_LETTER, _MARK, _SEPARATOR, _SIGN = (np.zeros(256, bool) for _ in range(4))
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xC4)]] = True
_MARK[[ord(c) for c in LOOKALIKES if ord(c) < 128]] = True
_SEPARATOR[[ord(c) for c in SEPARATORS]] = True
_SIGN[[ord("$"), ord("@")]] = True


def _disguised(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Words whose lattice has more than one path, as (text, first word, last word); several words if letters are spaced out."""
    def within(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[ends] - total[starts]

    letter = _LETTER[data]
    mark = _MARK[data]
    again = np.zeros(len(data), bool)
    again[2:] = letter[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
    letters, separators = within(letter), within(_SEPARATOR[data])
    odd = (letters > 0) & ((within(mark) > 0) | (within(again) > 0)) | (separators > 1) & (letters > 0) & (letters + within(mark) <= separators + 1)
    single = np.append((ends - starts == 1) & (letter | mark)[starts], False)
    text = np.append(np.repeat(np.arange(len(firsts) - 1), np.diff(firsts)), -1)
    edges = np.flatnonzero(np.concatenate([[True], (single[1:] != single[:-1]) | (text[1:] != text[:-1])]))
    runs = [(a, b) for a, b in zip(edges, edges[1:]) if single[a] and b - a > 2]
    for a, b in runs:
        odd[a:b] = False
        yield text[a], a, b - 1
    for k in np.flatnonzero(odd):
        yield text[k], k, k


def _cores(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As `word_spans`, but without the signs around words; words of signs alone fall away."""
    data, starts, ends, firsts = word_spans(texts, SPACED)
    inner = np.flatnonzero(ALPHANUMERIC[data])
    first, last = np.searchsorted(inner, starts), np.searchsorted(inner, ends)
    some = first < last
    begin, end = inner[first[some]], inner[last[some] - 1] + 1
    starts, ends = starts[some], ends[some]
    begin -= (begin - starts == 1) & _SIGN[data[begin - 1]]  # "$illy" and "cla$$"
    end = np.where((end < ends) & (ends - end < 3) & _SIGN[data[np.minimum(end, len(data) - 1)]], ends, end)
    return data, begin, end, np.concatenate([[0], np.cumsum(some)])[firsts]


def _features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of every word and of its beginnings, one row per word; 0 for a beginning that is no shorter than the word."""
    spans = [span_hashes(data, starts, np.minimum(ends, starts + n)) for n in BEGINNINGS]
    return np.stack([span_hashes(data, starts, ends), *(np.where(ends - starts > n, h ^ np.uint64(n), 0) for n, h in zip(BEGINNINGS, spans))], axis=1)


def restored_features(texts: pa.Array, decoder: Decoder) -> tuple[np.ndarray, np.ndarray]:
    """Features of the words of restored texts, with the text of each word; disguised words give way to what they hide."""
    data, starts, ends, firsts = _cores(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(firsts))
    keep, hidden, owner = np.ones(len(starts), bool), [], []
    for doc, a, b in _disguised(data, starts, ends, firsts):
        keep[a:b + 1] = False
        word = data[starts[a]:ends[b]].tobytes().decode("utf-8", "replace").lower()
        hidden.append(decoder.restore(" ".join(word.split())))
        owner.append(doc)
    features = _features(data, starts[keep], ends[keep])
    if not hidden:
        return features, text
    restored = next(t for _, t in slices(pa.array(hidden), 1 << 40))
    data, starts, ends, firsts = word_spans(restored, SPACED)
    return np.concatenate([features, _features(data, starts, ends)]), np.concatenate([text[keep], np.repeat(np.array(owner), np.diff(firsts))])


@dataclass
class Rules:
    """Features that mark toxic texts, with the chance that each gives, and that of texts without any."""

    features: np.ndarray
    chances: np.ndarray
    base: float


def _sample_features(model: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(model)
        for batch in batches:
            for at, texts in slices(batch.column(2)):
                features, text = restored_features(texts, decoder)
                for i in range(len(texts)):
                    own = np.unique(features[text == i])
                    own = own[own > 0].view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), batch.column(0)[at + i].as_py(), np.int64)),
                                                      pa.array(np.full(len(own), batch.column(1)[at + i].as_py(), np.int64)), pa.array(own)], ["id", "toxic", "feature"])
    return run


def _sampled(marks: DataFrame, toxic_sample: int, clean_sample: int) -> DataFrame:
    """At most so many rows of either mark, those first by a hash of their id."""
    toxic, clean = (marks.where(F.col("toxic") == mark).orderBy(F.xxhash64("id"), "id").limit(most)
                    for mark, most in ((1, toxic_sample), (0, clean_sample)))
    return toxic.union(clean)


def learn(labelled: DataFrame, model: np.ndarray) -> Rules:
    """Rules from a bounded sample of rows (id, text, toxic 0 or 1).

    What reaches this process are the features that at least two of the toxic
    texts and hardly any clean ones have.
    """
    found = labelled.select("id", "toxic", "text").repartition(16, "id").mapInArrow(_sample_features(model), "id long, toxic long, feature long")
    found = checkpointed(found)
    n_toxic, n_clean = (found.where(F.col("toxic") == k).select("id").distinct().count() for k in (1, 0))
    if not n_toxic:
        return Rules(np.zeros(0, np.uint64), np.zeros(0), 0.5 / (n_clean + 1))
    least = max(2, 0.002 * n_toxic)
    counts = found.groupBy("feature").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    telling = checkpointed(counts.where((F.col("t") >= least) & (F.col("t") / n_toxic > 40 * F.col("c") / max(1, n_clean))))
    clean = {f: c for f, c in telling.select("feature", "c").collect()}
    texts = defaultdict(list)
    for text, feature in found.where("toxic = 1").join(telling, "feature").select("id", "feature").collect():
        texts[feature].append(text)

    # Each rule halves what is left to explain of its texts, so gains only fall and the queue's order is nearly right.
    left = defaultdict(lambda: 1.0)
    features, chances = [], []

    def gain(feature: int) -> float:
        return sum(left[t] for t in texts[feature]) * math.log((len(texts[feature]) + 0.5) / (clean[feature] + 0.5))

    queue = [(-gain(f), f) for f in texts]
    heapq.heapify(queue)
    while queue:
        feature = heapq.heappop(queue)[1]
        if queue and -(now := gain(feature)) > queue[0][0]:
            heapq.heappush(queue, (-now, feature))
        elif sum(left[t] for t in texts[feature]) >= least:
            own = texts[feature]
            features.append(feature)
            chances.append(len(own) / (len(own) + clean[feature] + DOUBT))
            for text in own:
                left[text] /= 2
    unexplained = n_toxic - sum(x < 1 for x in left.values())
    found = np.array(features, np.int64).view(np.uint64)
    order = np.argsort(found)
    return Rules(found[order], np.array(chances)[order], min((unexplained + 0.5) / (unexplained + n_clean + 1), 0.45))


def _score(model: np.ndarray, rules: Rules) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder, lookup, doubts = Decoder(model), Lookup(rules.features), np.log1p(-rules.chances)
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                features, text = restored_features(texts, decoder)
                place, rule = lookup.find(features.ravel())
                once = np.unique(np.stack([text[place // features.shape[1]], rule]), axis=1)
                doubt = np.bincount(once[0], doubts[once[1]], len(texts)) + np.log1p(-rules.base)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(-np.expm1(doubt))], ["id", "score"])
    return run


def toxicity(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", *, toxic: str = "toxic",
             toxic_sample: int = TOXIC_SAMPLE, clean_sample: int = CLEAN_SAMPLE) -> DataFrame:
    """One row per document: id and score, from 0 to 1, higher for texts that look more toxic.

    ``labels`` has the id and a toxic mark of 0 or 1 for the documents to learn from;
    see `learn` for how many are read.  Rows with other marks, or without a
    document, are ignored.  Nothing but the text enters a score.  Null and empty
    texts get the score of texts without any toxic feature; so do all texts if no
    label is toxic.  Every input row gives one row.
    """
    model = character_model(docs, text)
    chosen = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    marks = labels.select(F.col(id).alias("id"), F.col(toxic).cast("int").alias("toxic")).where("toxic in (0, 1) and id is not null")
    rules = learn(_sampled(marks, toxic_sample, clean_sample).join(chosen, "id"), model)
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(_score(model, rules), f"id {kind}, score double").withColumnRenamed("id", id)
