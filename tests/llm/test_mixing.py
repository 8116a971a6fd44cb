from collections import defaultdict

import pytest

from meterbook.llm import mixing
from meterbook.llm.mixing import mix


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Targets by handing out what exceeds a limit again until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    out, free = {}, set(names)
    while free:
        rest = share * sum(sizes.values()) - sum(out.values())
        level = rest / sum(weight[s] for s in free)
        over = [s for s in free if level * weight[s] > most * sizes[s]]
        if not over:
            out |= {s: level * weight[s] for s in free}
            break
        out |= {s: most * sizes[s] for s in over}
        free -= set(over)
    return out


@pytest.mark.parametrize("shard_words", [1 << 20, 2000])
def test_sources_reach_their_targets(spark, monkeypatch, shard_words):
    monkeypatch.setattr(mixing, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(mixing, "GROUP", 8)  # with small shards, the larger sources have several groups
    rows = [(k, "word " * (k * 7919 % 300), ["hot", "b", "é", None, "tiny"][0 if k % 3 else k % 5]) for k in range(1500)]
    rows += [(None, "a b c", "b"), (9, "x", "b"), (9, "x", "b"), (5000, None, "b"), (5001, "", None), (5002, "w " * 60000, "hot")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int")
    found = mix(docs.repartition(7)).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    for r in found:
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r["size"] and r.source_size == sizes[r.source]
    expected = targets(sizes)
    for r in found:
        assert abs(r.target - expected[r.source]) < 1e-6 * max(1, r.target)
    assert all(abs(taken[s] - expected[s]) <= 0.02 * expected[s] + 50 for s in sizes)
    again = mix(docs.repartition(2)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found)) and len(found) == len(rows)


def test_no_words_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert [r.taken for r in mix(docs).collect()] == [0, 0]
    assert mix(docs.limit(0)).collect() == []
