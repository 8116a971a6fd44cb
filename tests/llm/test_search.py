import random
from collections import Counter
from math import floor, log

from meterbook.llm import search
from meterbook.llm.search import ranked_documents

PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def best(docs, queries, words, most=10):
    """Rank, document and score for each query by scoring every document."""
    own = [(i, Counter(words(t, PATTERN))) for i, t in docs]
    own = [(i, c, c.total()) for i, c in own]
    many, total = sum(n > 0 for *_, n in own), sum(n for *_, n in own)
    out = set()
    for name, text in set(queries):
        scores = []
        for i, counts, n in own:
            length = 25 + 75 * n * many // total if total else 0
            score = sum(floor(1000 * log((2 * many + 2) / (2 * sum(t in c for _, c, _ in own) + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 8 * length)) for t in words(text, PATTERN) if counts[t])
            scores += [(-score, i)] if score and i is not None else []
        out |= {(name, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most])}
    return out


def check(spark, words, docs, queries):
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(4)
    found = ranked_documents(table, spark.createDataFrame(queries, "item_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(best(docs, queries, words), key=str)


def test_ranks_equal_those_of_scoring_every_document(spark, words, monkeypatch):
    pick = random.Random(4)
    terms = ["the", "The", "x1", "é", "É", "zebra", "long-word", "end.", "a_b", "¿qué", "ab", "b"]
    text = lambda n: pick.choice([" ", ", ", "\n"]).join(pick.choice(terms) for _ in range(n))
    docs = [(i, text(pick.choice([1, 5, 30, 80]))) for i in range(150)]
    docs += [(i + 200, docs[i][1]) for i in range(40)] + [(900, None), (901, ""), (902, "?!"), (903, "zebra " * 40000), (None, "zebra"), (3, "again")]
    queries = [(k, text(pick.choice([1, 2, 8]))) for k in range(25)] + [(30, None), (31, ""), (32, "unheard-of"), (None, "zebra"), (0, "again"), (0, "again")]
    check(spark, words, docs, queries)
    monkeypatch.setattr(search, "BLOCK_BYTES", 100)  # several blocks of queries
    monkeypatch.setattr(search, "CELLS", 50)
    check(spark, words, docs, queries)


def test_empty_tables(spark, words):
    check(spark, words, [], [(1, "a")])
    check(spark, words, [(1, "a")], [])
    check(spark, words, [(1, None)], [(1, "a")])
