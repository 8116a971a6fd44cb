import random

import numpy as np

from meterbook.llm.repetitions import periodic_runs, runs


def plain_runs(words, least=12):
    """(start, length, period) of every run, by trying all periods everywhere."""
    best = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, 2 * q):
                best.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((s, n, q) for (s, n), q in best.items())


def collapse(words, found):
    dropped = {i for s, n, q in found for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts(pick):
    """Texts of few different words, of repeated phrases and of nested repeats."""
    for k in range(250):
        words = [pick.choice("ab" if k % 2 else "abcdefgh") for _ in range(pick.choice([0, 1, 11, 12, 13, 40, 90]))]
        for _ in range(pick.choice([0, 1, 3])):
            at = pick.randrange(len(words) + 1)
            phrase = words[at:at + pick.choice([1, 2, 5, 9])] or ["x"]
            words[at:at] = phrase * pick.choice([1, 2, 5])
        yield words


def test_runs_equal_those_of_trying_all_periods():
    pick = random.Random(8)
    for least in (12, 5, 2):
        texts = list(made_up_texts(pick))
        numbers = {w: n for w, n in zip("abcdefghx", np.random.default_rng(3).integers(1, 2**63, 9, dtype=np.uint64))}
        firsts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        left, right, period = runs(np.array([numbers[w] for t in texts for w in t], np.uint64), firsts, least)
        found = [[] for _ in texts]
        for t, s, e, q in zip(np.searchsorted(firsts, left, "right") - 1, left, right, period):
            found[t].append((s - firsts[t], e - s, q))
        for text, own in zip(texts, found):
            assert own == plain_runs(text, least), text


def test_texts_are_collapsed(spark):
    pick = random.Random(9)
    texts = dict(enumerate(pick.choice([" ", "\n", " \t "]).join(t) for t in made_up_texts(pick)))
    texts |= {900: None, 901: "", 902: " \n ", 903: "Ha ha " * 10, 904: "é " * 30 + "end", 905: "again " * 30000, 906: "one two three four five " * 4000 + "one two"}
    docs = spark.createDataFrame([(*t, 1) for t in texts.items()] + [(None, texts[903], 1), (3, texts[3], 1)], "doc_id long, text string, runs int").repartition(3)
    rows = periodic_runs(docs).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        words = (texts[903 if row.doc_id is None else row.doc_id] or "").split()
        found = [tuple(r) for r in row.runs]
        assert found == ([(0, len(words), {905: 1, 906: 5}[row.doc_id])] if row.doc_id in (905, 906) else plain_runs(words))
        assert row.collapsed == collapse(words, found)


def test_no_rows(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id string, text string")).collect() == []
