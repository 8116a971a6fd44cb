import random

from meterbook.llm import decontaminate
from meterbook.llm.decontaminate import benchmark_passages

PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def covered(text, items, words, size=10):
    """Positions of words that windows of the items cover, and the items, by looking everywhere."""
    own, hit, names = words(text, PATTERN), set(), set()
    for name, item in items:
        parts = words(item, PATTERN)
        for k in range(max(1, len(parts) - size + 1) if parts else 0):
            window = parts[k:k + size]
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    names.add(name)
    return len(own), hit, sorted(str(n) for n in names if n is not None)


def check(spark, words, docs, items):
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(docs)], "doc_id long, text string, items int").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for row in benchmark_passages(table, benchmark).collect():
        expected = covered(docs[row.doc_id], items, words)
        assert (row.n_words, {k for s in row.spans for k in range(s.first, s.end)}, row["items"]) == expected, docs[row.doc_id]


def test_windows_equal_those_found_by_looking_everywhere(spark, words, monkeypatch):
    chance = random.Random(3)
    text = lambda n: " ".join(chance.choice(["a", "b", "The", "x1", "é", "long-word", "end."]) for _ in range(n))
    items = [(k, text(chance.choice([0, 1, 2, 3, 9, 10, 11, 25]))) for k in range(30)] + [(3, "again and again"), (4, "again and again"), (None, "no name here"), (77, None), (78, "!?")]
    docs = [text(60) for _ in range(20)] + [f"{text(5)} {items[k][1].upper()}, {text(5)}" for k in range(30)] + [None, "", "again, AND again", "no name here", "x " * 30000]
    check(spark, words, docs, items)
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 200)  # several passes
    check(spark, words, docs, items)


def test_empty_tables(spark, words):
    check(spark, words, ["a b c"], [(1, None)])
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert benchmark_passages(empty, spark.createDataFrame([(1, "a b")], "item_id long, text string")).collect() == []
