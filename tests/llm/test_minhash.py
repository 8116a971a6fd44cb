import random

import pytest

from meterbook.llm.graph import components
from meterbook.llm.minhash import near_duplicates

SCHEMA = "doc_id long, text string, id string, component string"  # the last two clash with the operator's own names


def shingles(words, size):
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def test_components_of_chains_stars_and_repeats(spark, connected):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (60, 61), (61, 60), (60, 61)]
    rows = components(spark.createDataFrame(links + [(None, 3)], "a long, b long")).collect()
    linked = {n for link in links if link[0] != link[1] for n in link}
    assert dict(rows) == {n: c for n, c in connected({n for link in links for n in link}, links).items() if n in linked}
    assert len(rows) == len(linked)


@pytest.mark.parametrize("size", [4, 5])
def test_links_equal_those_of_all_pairs(spark, words, connected, size):
    chance = random.Random(size)
    texts = [" ".join(chance.choice("abcdefgh") + str(chance.randrange(300)) for _ in range(chance.choice([3, 30, 80, 200]))) for _ in range(25)]
    rows = list(enumerate(texts))
    for _ in range(90):  # copies with a few words changed, near the limit of similarity
        copy = chance.choice(texts).split()
        for _ in range(chance.randrange(6)):
            copy[chance.randrange(len(copy))] = "changed" + str(chance.randrange(99))
        rows.append((len(rows), " ".join(copy)))
    rows += [(500, None), (501, ""), (502, " \n\t"), (503, "One two"), (504, "one  TWO"), (505, "one two three"), (506, "É x"), (507, "é x"),
             (508, "same " * 5000), (509, "same " * 4000)]
    sets = {i: shingles(words(t), size) for i, t in rows}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    expected = connected(sets, links)
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA).repartition(5)
    found = {r.doc_id: r for r in near_duplicates(docs, shingle_words=size).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(s), expected[i], expected[i] == i) for i, s in sets.items()}


def test_groups_larger_than_a_block_are_cut(spark, monkeypatch, prose):
    from meterbook.llm import minhash
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", 8)
    base = prose(1, 120).split()
    docs = spark.createDataFrame([(k, " ".join(base[:100 + k % 20] + [f"end{k}"])) for k in range(60)], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(docs).collect()} == {0}


def test_null_and_repeated_ids_and_no_rows(spark, prose):
    text = prose(2, 60)
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (3, text), (5, None)], "doc_id long, text string")
    rows = near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in rows) == [(0, None, True), (3, 3, True), (4, 3, False), (4, 3, False), (5, 5, True)]
    assert near_duplicates(docs.limit(0)).collect() == []
