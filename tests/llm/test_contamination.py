"""Winnowed overlap against a plain search for every run of words."""

import hashlib
import random
import re

from rigflow.llm.contamination import contamination, drop_contaminated, run_benchmark_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, span=13):
    mine, hit, found = split(text), set(), set()
    for item, other in items:
        theirs = split(other)
        length = min(len(theirs), span)
        if not length or item is None:
            continue
        windows = {tuple(theirs[i : i + length]) for i in range(len(theirs) - length + 1)}
        for i in range(len(mine) - length + 1):
            if tuple(mine[i : i + length]) in windows:
                hit.update(range(i, i + length))
                found.add(str(item))
    return len(mine), len(hit), sorted(found)


def made_up_texts():
    rng = random.Random(3)
    vocabulary = ["Alpha", "béta", "x1", "don", "t", "ÉÉ", "q", "zulu", "9"] + [f"w{i}" for i in range(40)]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", "  ", ", ", "\n", "'"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 12, 13, 14, 30]))) for i in range(30)] + [(99, None), (100, "..."), (None, text(20)), (1, text(15))]
    docs = [(None, None), (1, ""), (2, "!!"), (2, "!!")]
    for i in range(60):
        parts = [text(rng.randrange(0, 60))]
        for _ in range(rng.randrange(3)):
            words = split(rng.choice(items)[1])
            at = rng.randrange(len(words) + 1)
            parts += [" ".join(words[at : at + rng.randrange(5, 40)]), text(rng.randrange(5))]
        docs.append((i, " ".join(parts)))
    docs.append((70, text(30_000) + items[5][1]))
    return docs, items


def test_overlap_equals_plain_search(spark):
    docs, items = made_up_texts()
    found = contamination(
        spark.createDataFrame(docs, "doc_id long, text string").withColumnRenamed("doc_id", "n_hit"),
        spark.createDataFrame(items, "item_id long, text string"),
        ["n_hit"],
    )
    got = sorted((tuple(r) for r in found.toDF("id", "words", "hit", "items").collect()), key=repr)
    assert got == sorted(((i, *brute_force(t, items)) for i, t in docs), key=repr)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert contamination(docs, items.limit(0), ["doc_id"]).collect() == [(1, 3, 0, [])]
    assert contamination(docs.limit(0), items, ["doc_id"]).collect() == []
    assert drop_contaminated(docs, items).collect() == []
    assert drop_contaminated(docs, items.limit(0)).collect() == [(1, "a b c")]


def test_documents(spark, sf001):
    rows = run_benchmark_contamination(spark, sf001).collect()
    items = [tuple(r) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").collect()]
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    assert len(rows) == len(texts)
    some = [r for r in rows if r.n_hit][:40] + rows[:40]
    for r in some:
        words, hit, found = brute_force(texts[r.doc_id], items)
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert tuple(r)[1:] == (words, hit, len(found), digest, hit > 0 and 20 * hit >= words)
