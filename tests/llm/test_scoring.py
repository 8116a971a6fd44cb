from collections import Counter
from math import exp, isclose, log

import pytest

from meterbook.llm import scoring
from meterbook.llm.scoring import backoff_scores


@pytest.mark.parametrize("frequent", [1 << 20, 2])
def test_scores_against_counts(spark, words, monkeypatch, frequent):
    monkeypatch.setattr(scoring, "FREQUENT", frequent)
    texts = {1: "the cat sat on the mat", 2: "The cat ran", 3: "on the mat", 4: None, 5: "", 6: "unseen", 7: "the the the " * 9000}
    own = {k: words(t) for k, t in texts.items()}
    single = Counter(w for t in own.values() for w in t)
    pairs = Counter(p for t in own.values() for p in zip(t, t[1:]))
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, n int").repartition(3)
    rows = {r.doc_id: r for r in backoff_scores(docs).collect()}
    for k, t in own.items():
        score = sum(log(pairs[v, w] / single[v]) if v else log(0.4 * single[w] / sum(single.values())) for v, w in zip([None, *t], t))
        assert rows[k].n_words == len(t) and isclose(rows[k].log_score, score, rel_tol=1e-9, abs_tol=1e-9)
        assert rows[k].perplexity is None if not t else isclose(rows[k].perplexity, exp(-score / len(t)), rel_tol=1e-9)


def test_repeated_and_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a")], "doc_id long, text string")
    assert {r.doc_id: r.n_words for r in backoff_scores(docs).collect()} == {1: 4, None: 1}
    assert backoff_scores(docs.limit(0)).collect() == []
