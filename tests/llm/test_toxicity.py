import random

import pytest

from meterbook.llm.toxicity import Decoder, character_model, toxicity

# All texts are made up for these tests; "grobble" and "snarfy" stand for insults.
BAD = ["grobble", "snarfy"]


@pytest.fixture(scope="module")
def docs(spark):
    chance = random.Random(8)
    plain = ["river", "stone", "morning", "garden", "letter", "winter", "music", "table", "window", "silver", "market", "paper"]
    rows = []
    for k in range(400):
        words = [chance.choice(plain) for _ in range(40)]
        if k % 5 == 0:
            words[3], words[20] = chance.choice(BAD), chance.choice(BAD)
        rows.append((k, " ".join(words), 0.5))
    rows += [(1000, "you gr0bbl3 river", 0.5), (1001, "s n a r f y stone", 0.5), (1002, "g.r.o.b.b.l.e", 0.5), (1003, "snaaaarfy", 0.5),
             (1004, "the 10 stones cost $5!!", 0.5), (1005, None, 0.5), (1006, "", 0.5), (1007, "garden " * 40000 + "Snarfy!!", 0.5), (None, "grobble", 0.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double")


def test_scores_of_plain_and_disguised_words(spark, docs):
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(200)] + [(201, None), (None, 1), (9999, 1)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity(docs, labels).collect()}
    assert all((score[k] >= 0.5) == (k % 5 == 0) for k in range(400))
    assert all(score[k] >= 0.5 for k in (1000, 1001, 1002, 1003, 1007, None))
    assert all(0 <= score[k] < 0.5 for k in (1004, 1005, 1006)) and len(score) == 409


def test_without_toxic_labels_or_rows(spark, docs):
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert {r.score >= 0.5 for r in toxicity(docs, labels).collect()} == {False}
    assert toxicity(docs.limit(0), labels.limit(0)).collect() == []


def test_plain_words_stay(docs):
    decoder = Decoder(character_model(docs))
    assert [decoder.restore(w) for w in ("river", "letter", "m0rn1ng", "w-i-n-d-o-w")] == ["river", "letter", "morning", "window"]
