"""Near copies against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rigflow.llm import similar
from rigflow.llm.components import components

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    w = WORD.findall((text or "").lower())
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else {text or ""})


def all_pairs(rows):
    sets = [runs(t) for _, t in rows]
    links, parent = [0] * len(rows), list(range(len(rows)))
    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links[i], links[j] = links[i] + 1, links[j] + 1
                parent[max(root(i), root(j))] = min(root(i), root(j))
    names = {}
    for i, (key, _) in enumerate(rows):
        names[root(i)] = min(names.get(root(i), key), key)
    return sorted((key, names[root(i)], links[i]) for i, (key, _) in enumerate(rows))


def made_up_texts():
    rng = random.Random(6)
    text = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passage, rows = text(60), [None, "", "", "!!", "!!", "one two", "One  two!", "one two three", "x " * 60_000]
    for _ in range(60):
        base = text(rng.choice([6, 30, 200, 400]))
        for _ in range(rng.choice([1, 2, 5, 20])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = "edited"
            rows.append(" ".join(copy))
    rows += [" ".join(text(100) + passage) for _ in range(40)]
    return list(enumerate(rows))


@pytest.mark.parametrize("block", [2000, 7])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similar, "BLOCK", block)
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "set long, text string, key string").repartition(5)
    got = sorted(tuple(r) for r in similar.near_copies(docs, "set").collect())
    expected = all_pairs(rows)
    assert sum(a != b for a, b in zip(got, expected, strict=True)) <= 2


def test_buckets_across_batches():
    """Chains of alike sketches in one bucket stay linked however its rows are cut into batches; the sketches are made up."""
    rng = np.random.default_rng(2)
    rows = []
    for chain in range(30):
        sketch = rng.integers(1, 1 << 16, similar.PLACES, dtype=np.uint16)
        for step in range(6):  # neighbours differ in 12 of 64 places, the ends in 60
            rows.append((chain * 10 + step, sketch.copy()))
            sketch[step * 12 : step * 12 + 12] = rng.integers(1, 1 << 16, len(sketch[step * 12 : step * 12 + 12]), dtype=np.uint16)
    rows = [rows[i] for i in rng.permutation(len(rows))]
    for size in (1, 7, len(rows)):
        batches = [
            pa.RecordBatch.from_arrays([pa.array([8] * len(part)), pa.array([k for k, _ in part]), pa.array([s.tobytes() for _, s in part])], ["bucket", "set", "sketch"])
            for part in (rows[i : i + size] for i in range(0, len(rows), size))
        ]
        root = {k: k for k, _ in rows}
        def find(k):
            while root[k] != k:
                k = root[k]
            return k
        for edges in similar._link(iter(batches)):
            for a, b in zip(*(edges.column(c).to_pylist() for c in ("a", "b"))):
                root[max(find(a), find(b))] = min(find(a), find(b))
        assert {k: find(k) for k in root} == {k: k // 10 * 10 for k in root}


def test_recall_by_text_length(spark):
    """Pairs at the threshold or just above it, by the number of five-word runs in the longer text."""
    rng = random.Random(4)
    rows = []
    for size in (5, 10, 15, 30, 50, 64, 65, 80, 200):
        for i in range(400):
            words = [f"w{rng.randrange(10**9)}" for _ in range(size + 4)]
            rows += [(f"{size} {i} a", " ".join(words)), (f"{size} {i} b", " ".join(words[: len(words) - size // 5]))]
    found = similar.near_copies(spark.createDataFrame(rows, "doc_id string, text string")).where("n_links = 1")
    linked = dict(found.groupBy(F.split("doc_id", " ")[0].cast("int")).agg(F.count("*") / 800).collect())
    assert len(linked) == 9
    assert min(linked.values()) >= 0.985, linked


def test_one_of_each_stays(spark):
    rows = [(3, "a b c", None), (1, "A b c", 1), (1, "A b c", 1), (None, None, 2), (7, "", 3), (8, "else", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id int")
    assert {tuple(r) for r in similar.keep_one_of_each(docs).collect()} == {(1, "A b c", 1), (7, "", 3), (8, "else", 3)}
    assert similar.keep_one_of_each(docs.limit(0)).collect() == []


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(7, 7), (200, 3), (3, 200)]
    got = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 100 for i in range(100, 161)} | {i: 5 for i in range(5, 40)} | {3: 3, 200: 3}
