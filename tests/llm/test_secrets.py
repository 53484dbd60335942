"""Secret spans against Python's regular expressions; all credentials here are made up for the test."""

import hashlib
import random
import re
import string

from pyspark.sql import functions as F

from rigflow.llm.secrets import known_secrets, learn_ratios, log_ratios, redact_secrets, run_secret_scan, scan
from rigflow.llm.spans import labelled

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS, HEX = re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+")


def plain_spans(text):
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in HEX.finditer(text) if len(m[0]) >= 32]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def made_up_texts():
    rng = random.Random(5)
    pieces = ["password", "PASSWD", "Secret", "token", "api_key", "APIKEY", "'", '"', " ", "  ", ":", "=", "AKIA", "AKIAAKIA", "é𝒳", "\n", "x", "abc.def-1",
              "0123456789abcdef", "deadbeef", "ABCDEFGH12345678", "token=token:abcdefghij", "K"]
    texts = [None, "", "token=short", "a" * 100_000, 'é token = "0123456789abcdef0123456789abcdef0123"']
    return texts + ["".join(rng.choice(pieces) for _ in range(rng.randrange(40))) for _ in range(500)]


def test_known_forms_equal_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = dict(docs.select("id", labelled(known_secrets(F.col("text")), by_start=True)).collect())
    assert got == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_random_tokens_and_redaction(spark, sf001):
    rng = random.Random(9)
    made_up = lambda: "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(32)) + "7x"
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("text")
    ratios = learn_ratios(docs)
    unseen = [made_up() for _ in range(200)]
    ordinary = [f"{w}_{w[::-1]}_and_the_other_{i}" for i, w in enumerate(["station", "there", "heating", "ration"] * 50)]
    rows = spark.createDataFrame([(x,) for x in unseen + ordinary], "text string")
    hits = {r.text for r in rows.where(F.size(scan(F.col("text"), ratios)["random"]) > 0).collect()}
    assert len(hits & set(unseen)) > 190 and len(hits & set(ordinary)) < 5
    before = spark.createDataFrame([(1, "é token: abcdefgh1 é", 20, "a"), (2, None, None, None), (2, "clean", 5, "b")], "id int, text string, n_chars long, spans string")
    assert redact_secrets(before).collect() == [(1, "é <secret> é", 12, "a"), (2, None, None, None), (2, "clean", 5, "b")]
    assert redact_secrets(before.limit(0)).collect() == []


def test_words_of_all_texts_count(spark):
    words = spark.range(12_000).select(F.translate(F.lpad(F.col("id").cast("string"), 5, "0"), "0123456789", "abcdefghij").alias("value"))
    assert learn_ratios(words.toDF("text")) == log_ratios(words.limit(0), words)


def test_documents(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    rows = run_secret_scan(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert set(expected.split(",")) - {""} <= set(r.spans.split(","))
