"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from rigflow.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, top):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        found = []
        for i, c in counts:
            if c:
                m = 50 + 50 * c.total() * n_docs // length
                score = sum(
                    math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                    for t in set(terms(text)) if c[t]
                )
                if score > 0:
                    found.append((-score, i))
        out += [(item, k + 1, i, -score) for k, (score, i) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("block", [search.BLOCK, 4])
def test_ranking_equals_scoring_everything(spark, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK", block)
    rng = random.Random(2)
    vocabulary = [f"W{i}" for i in range(60)] + ["É", "the", "9"]
    text = lambda n: " ".join(rng.choice(vocabulary[: rng.randrange(1, 64)]) for _ in range(n))
    docs = [(i, text(rng.randrange(40))) for i in range(900)] + [(i, "the w1 w2 w3 the") for i in range(900, 1300)]
    docs += [(2000, None), (2001, ""), (2002, "-!"), (5, docs[5][1]), (5, docs[5][1]), (2003, text(20_000))]
    items = [(i, text(rng.randrange(1, 30))) for i in range(12)] + [(20, ""), (21, None), (22, "unseen words"), (23, "the w3")]
    found = search.best_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame([*items, (None, "w1")], "item_id int, text string"),
    )
    assert sorted(map(tuple, found.collect())) == brute_force(docs, items, 50)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert search.best_documents(docs, items.limit(0)).collect() == []
    assert search.best_documents(docs.limit(0), items).collect() == []


def test_documents(spark, sf001):
    docs, items = (sorted(map(tuple, spark.read.parquet(f"{sf001}/{t}.parquet").select(*c).collect())) for t, c in (("documents", ["doc_id", "text"]), ("benchmark", ["item_id", "text"])))
    assert sorted(map(tuple, search.run_lexical_search(spark, sf001).collect())) == brute_force(docs, items, 50)
