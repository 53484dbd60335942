"""Removed bytes against a search with a set of all passages seen so far."""

import hashlib
import random

import pytest

from rigflow.llm import repeats
from rigflow.llm.repeats import remove_repeats, run_repeated_passages


def plain_removal(rows):
    seen, out = set(), {}
    for key, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            passage = data[i : i + 100]
            if passage in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(passage)
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(gone)))
        out[key] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("searched", [5000, 3])
def test_equals_plain_removal(spark, monkeypatch, searched):
    monkeypatch.setattr(repeats, "SEARCHED", searched)
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [text(n) for n in (60, 99, 100, 101, 130, 300, 900)] + ["ab" * 200, "x" * 333]
    rows = [(None, shared[5]), (1000, None), (1001, ""), (1002, "x" * 20_000), (1003, shared[4])]
    rows += [(i * 3 - 50, "".join(rng.choice([text(rng.randrange(80)), rng.choice(shared), rng.choice(shared)[7:-5]]) for _ in range(rng.randrange(6)))) for i in range(150)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "spans long, text string, key int").repartition(7)
    got = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in remove_repeats(docs, "spans").collect()}
    assert got == plain_removal(rows)
    again = remove_repeats(docs.where("spans = 1003").union(docs.where("spans = 1003")), "spans").collect()
    assert len(again) == 2 and all(r.n_removed == 0 for r in again)
    assert remove_repeats(docs.limit(0), "spans").collect() == []


def test_documents(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    expected = {k: (n, gone, spans, hashlib.sha256(kept).hexdigest()) for k, (n, gone, spans, kept) in plain_removal(rows).items()}
    assert {r[0]: tuple(r)[1:] for r in run_repeated_passages(spark, sf001).collect()} == expected
