"""Drawn tokens against the weights computed by hand."""

import math
from collections import Counter, defaultdict

import pytest

from rigflow.llm.mixing import Goal, mix_sources, run_source_mixture


def weights(tokens, exponent):
    powers = {s: (n / sum(tokens.values())) ** exponent for s, n in tokens.items()}
    return {s: p / sum(powers.values()) for s, p in powers.items()}


def evenness(w):
    return -sum(x * math.log(x) for x in w.values()) / math.log(len(w))


def made_up_documents(spark):
    rows = [(i, "a" if i % 10 else None if i % 20 else "b", "word " * (i % 7 + 1), i % 3) for i in range(4000)]
    return spark.createDataFrame([*rows, (5000, "empty", None, 0), (5001, "b", " \n", 0)], "doc_id long, source string, text string, block long")


@pytest.mark.parametrize("goal", [Goal(0.9, 6.0, 1.0), Goal(1.0, 2.5, 0.8), Goal(0.1, 4.0, 2.0)])
def test_weights_and_blocks(spark, goal):
    docs = made_up_documents(spark)
    rows = docs.collect()
    tokens, size = Counter(), {r.doc_id: len((r.text or "").split()) for r in rows}
    for r in rows:
        if size[r.doc_id]:
            tokens[r.source] += size[r.doc_id]
    budget = goal.budget * sum(tokens.values())
    repeats = lambda e: max(budget * w / tokens[s] for s, w in weights(tokens, e).items())
    steps = [i / 2000 for i in range(2001)]
    even = [e for e in steps if evenness(weights(tokens, e)) >= goal.evenness - 1e-12]
    few = [e for e in steps if repeats(e) <= goal.repeats]
    expected = weights(tokens, max(max(even), min(few)))

    drawn = mix_sources(docs, goal).collect()
    got, blocks = Counter(), defaultdict(Counter)
    for r in drawn:
        got[r.source] += size[r.doc_id]
        blocks[r.source, r.block][r.doc_id] += 1
    for s, w in expected.items():
        assert got[s] == pytest.approx(budget * w, abs=8 + 0.002 * budget)
        last = max(b for x, b in blocks if x == s)
        whole = {i for i, r in ((r.doc_id, r) for r in rows) if r.source == s and size[i]}
        assert all(set(blocks[s, b]) == whole for b in range(last))
        assert all(set(blocks[s, b].values()) == {1} for b in range(last + 1))
    assert all(0 <= r.place <= 1 for r in drawn)
    half = Counter()
    for r in drawn:
        half[r.source] += size[r.doc_id] * (r.place < 0.5)
    assert all(half[s] == pytest.approx(got[s] / 2, rel=0.25) for s in expected)


def test_empty_and_impossible(spark):
    docs = made_up_documents(spark)
    assert mix_sources(docs.limit(0)).collect() == []
    assert mix_sources(docs.where("text is null")).collect() == []
    with pytest.raises(ValueError):
        mix_sources(docs, Goal(budget=5.0))


def test_documents(spark, sf001):
    assert run_source_mixture(spark, sf001).count() > 500
