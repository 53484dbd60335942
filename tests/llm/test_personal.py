"""Spans of personal data against Python's regular expressions; all addresses and numbers are made up for the test."""

import hashlib
import random
import re

from rigflow.llm.personal import personal_data, run_personal_data
from rigflow.llm.spans import labelled
from pyspark.sql import functions as F

KINDS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(x) <= 255 for x in value.split(".")),
        "card": lambda: 16 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 8 <= len(digits) <= 15,
    }[kind]()


def plain_spans(text):
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in KINDS.items() for m in p.finditer(text or "") if holds(k, m[0]))


def made_up_texts():
    rng = random.Random(2)
    pieces = ["a", "é", "𝒳", "@", ".", "-", " ", "  ", "+", "(", ")", "1", "23", "256", "192.168.0.1", "0001", "4111111111111111", "4111-1111 1111 1111",
              "x_y%", "mail", ".com", "_", "\n", "+1 (555) 555-0100", "7" * 20]
    texts = [None, "", "a@b@c.de", "a@b.com_x@y.z", "1.2.3.4.5.6.7.8"]
    return texts + ["".join(rng.choice(pieces) for _ in range(rng.randrange(30))) for _ in range(1500)]


#: None of these holds personal data; Python's patterns take minutes to find that out.
LONG_TEXTS = ["1234" * 20_000, "x" * 100_000 + "@", "1 " * 30_000]


def test_known_forms_equal_plain_search(spark):
    expected = {t: plain_spans(t) for t in made_up_texts()} | dict.fromkeys(LONG_TEXTS, "")
    texts = list(expected)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "email int, text string, context int")
    found = personal_data(docs, ["email"]).toDF("id", *KINDS, "context")
    got = dict(found.select("id", labelled({k: F.col(k) for k in KINDS}, by_start=False)).collect())
    for i, text in enumerate(texts):
        assert got[i] == expected[text], (i, text)


def test_cues_find_unseen_identifiers(spark):
    rows = [(f"they wrote contact: user{i}@example.com and left {i}00000{i} stones",) for i in range(20)]
    rows += [("see contact: AB-123456-99",), ("see contact: AB-123456-99",), ("they left 12345678 stones, and left again",)]
    found = personal_data(spark.createDataFrame(rows, "text string"), ["text"]).where(F.size("context") > 0).collect()
    assert [(r.text, [x.value for x in r.context]) for r in found] == [("see contact: AB-123456-99", ["AB-123456-99"])] * 2


def test_believed_identifiers_make_new_cues(spark):
    rows = [f"contact: user{i}@example.com" for i in range(20)]
    for before, after, kind in (("contact", "passport", "AB"), ("passport", "permit", "CD")):  # no seed follows the last two
        rows += [f"{word}: {kind}-123456-{i}" for word in (before, after) for i in range(4)]
    rows += ["permit: EF-777777-1", "stones: 12345678", "stones: AB-123456-1", "stones: AB-123456-2"]
    found = personal_data(spark.createDataFrame([(r,) for r in rows], "text string"), ["text"]).where(F.size("context") > 0)
    assert sorted(r.text for r in found.collect()) == sorted(r for r in rows if "@" not in r and "stones" not in r)


def test_documents(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    rows = run_personal_data(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.base_sha256 == hashlib.sha256(plain_spans(texts[r.doc_id]).encode()).hexdigest()
