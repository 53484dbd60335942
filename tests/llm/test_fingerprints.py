"""Fingerprints of copies, near copies and edits."""

import hashlib

from pyspark.sql import functions as F

from rigflow.llm.fingerprints import fingerprint, learn_lexicon, likeness, run_document_fingerprints, with_next


def test_documents(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    rows = {r.doc_id: r for r in run_document_fingerprints(spark, sf001).collect()}
    assert rows.keys() == texts.keys()
    order = sorted(texts, reverse=True)
    by_text = {}
    for i, following in zip(order, order[1:] + order[:1]):
        half = len(texts[i]) // 2
        edited = texts[i][: len(texts[i]) - half] + texts[following][:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].n_chars == len(texts[i])
        assert by_text.setdefault(texts[i], rows[i].fingerprint) == rows[i].fingerprint
    mean = lambda c: sum(getattr(r, c) for r in rows.values()) / len(rows)
    assert mean("near_edited") > 0.1 > 0.05 > mean("near_next")
    assert len({r.fingerprint for r in rows.values()}) > 0.95 * len(set(texts.values()))


def test_odd_texts(spark):
    rows = [(1, None), (1, ""), (2, "..."), (3, "one two three"), (4, "one two  THREE!"), (5, "é " * 50_000), (6, "other")]
    docs = spark.createDataFrame(rows, "id int, text string")
    for lexicon in (learn_lexicon(docs), learn_lexicon(docs.limit(0)), learn_lexicon(docs, rarest=0.1, commonest=1.0)):
        a, b, c, d, e, f, g = [r[0] for r in docs.select(fingerprint(F.col("text"), lexicon)).collect()]
        assert a == b and d == e and len({a, c, d, f, g}) == 5
    pairs = spark.createDataFrame([("0" * 248 + "1" * 8, "0" * 240 + "2" * 8 + "1" * 8)], "a string, b string")
    assert pairs.select(likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("a"))).first() == (0.5, 1.0)


def test_next_row(spark):
    for keys in ([7], [1, 2, 3], [5, None, -3, 10**12, 6, 7, 8], list(range(0, 3000, 7))):
        rows = spark.createDataFrame([(k, str(k)) for k in keys], "key long, v string").repartition(3)
        order = sorted(keys, key=lambda k: (k is None, -(k or 0)))
        assert dict(with_next(rows, "key", ["v"]).select("key", "next_v").collect()) == {k: str(n) for k, n in zip(order, order[1:] + order[:1])}
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (0, "c")], "key long, v string")
    assert sorted(r.next_v for r in with_next(rows, "key", ["v"]).collect()).count("c") == 1
    assert with_next(rows.limit(0), "key", ["v"]).collect() == []
